"""Properties that hold whatever the data: partition independence, funnel order, count identities."""

from pyspark.sql import functions as F

from flightline import schema as S
from flightline.operators import cleaning, joins, reports
from flightline.operators import quality as Q
from flightline.plans import quality, tables
from flightline.sources import files
from tests.helpers import frame_rows, rows_equal


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    typed = tables.load_flights(spark, sf_small)
    airports, airlines = tables.clean_airports(spark, sf_small), tables.clean_airlines(spark, sf_small)
    base = joins.enrich_flights(cleaning.clean_flights(typed), airports, airlines)
    shuffled = joins.enrich_flights(cleaning.clean_flights(typed.repartition(13, "TAIL_NUMBER")), airports,
                                    airlines)
    for report in [reports.airline_avg_delay, reports.airport_cancellation_rate, reports.airline_scorecard]:
        assert rows_equal(frame_rows(report(base)), frame_rows(report(shuffled)))


def test_funnel_never_rises(spark, sf_small):
    rows = quality.cleaning_funnel(spark, sf_small).collect()
    order = {"flights": ["raw", "distinct", "non_blank", "origin_joined", "destination_joined", "enriched"],
             "airports": ["raw", "distinct", "complete", "clean"], "airlines": ["raw", "distinct", "complete", "clean"]}
    counts = {(r.table_name, r.stage): r.row_count for r in rows}
    for table, stages in order.items():
        values = [counts[(table, s)] for s in stages]
        assert values == sorted(values, reverse=True)


def test_delay_directions_add_up(spark, sf_small):
    enriched = tables.enrich_flights(spark, sf_small)
    rates = {r.DAY_PART: r for r in reports.day_part_delay_rates(enriched).collect()}
    early = dict(frame_rows(reports.day_part_delay_counts(enriched, "early")))
    late = dict(frame_rows(reports.day_part_delay_counts(enriched, "late")))
    for part, r in rates.items():
        assert r.early + r.on_time + r.late == r.flights
        assert early.get(part, 0) == r.early and late.get(part, 0) == r.late


def test_hours_per_flight_matches_totals(spark, sf_small):
    enriched = tables.enrich_flights(spark, sf_small)
    per_flight = reports.airline_hours_per_flight(enriched)
    assert per_flight.count() == enriched.where(F.col("CANCELLED") == 0).count()
    pairs = per_flight.select("Airline_Name", "hours_in_flights").distinct()
    assert rows_equal(frame_rows(pairs), frame_rows(reports.airline_flight_hours(enriched)))


def test_duplicates_explain_funnel(spark, sf_small):
    dups = quality.duplicate_flight_rows(spark, sf_small)
    extra = dups.agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    counts = {(r.table_name, r.stage): r.row_count for r in quality.cleaning_funnel(spark, sf_small).collect()}
    assert extra == counts[("flights", "raw")] - counts[("flights", "distinct")]


def test_quarantine_partitions_input(spark, sf_small):
    raw = files.read_raw(spark, files.table_path(spark, sf_small, "flights"), columns=S.FLIGHT_COLUMNS)
    accepted, quarantined = Q.quarantine_flights(raw)
    assert accepted.count() + quarantined.count() == raw.count()
    assert accepted.schema == S.FLIGHT_SCHEMA
