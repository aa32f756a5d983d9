"""The batch job end to end: reports, export replacement, the hours task and the file outputs."""

import os

from pyspark.sql import functions as F

from flightline import schema as S
from flightline.operators import reports as R
from flightline.plans import export, quality, reports, tables
from flightline.session import stored
from flightline.sources.stores import CatalogTable
from tests.helpers import frame_rows, rows_equal


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reports_and_export(spark, sf_small, scratch):
    store = CatalogTable(spark, "batch_export", os.path.join(scratch, "batch_export"))
    result = export.flight_reports_task(spark, sf_small, store, n=1000)
    enriched = tables.enrich_flights(spark, sf_small)
    assert result.export.count() == 1000
    assert result.export.schema == S.ENRICHED_SCHEMA
    # Every exported row occurs in the enriched table, no more often than there.
    assert result.export.exceptAll(enriched).count() == 0
    assert set(result.reports) == {"top_delayed_airlines", "airport_cancellation_rate", "top_cancellation_airports",
                                   "long_haul_listing", "day_part_listing", "day_part_early_counts"}
    assert rows_equal(frame_rows(result.reports["top_delayed_airlines"]),
                      frame_rows(reports.top_delayed_airlines(spark, sf_small)), ordered=True)
    counts = {(r.table_name, r.stage): r.row_count for r in result.counts.collect()}
    assert counts[("flights", "enriched")] == enriched.count()
    # A rerun replaces the export rather than adding to it.
    export.flight_reports_task(spark, sf_small, store, n=1000)
    assert store.read().count() == 1000


def test_hours_task_reads_the_export(spark, sf_small, scratch):
    store = CatalogTable(spark, "hours_export", os.path.join(scratch, "hours_export"))
    hours = export.exported_airline_hours(spark, sf_small, store)
    assert rows_equal(frame_rows(hours), frame_rows(reports.export_scope_flight_hours(spark, sf_small)))


def test_partitioned_write_replaces(spark, sf_small, scratch):
    out = os.path.join(scratch, "by_date")
    export.write_enriched_partitioned(spark, sf_small, out)
    back = export.write_enriched_partitioned(spark, sf_small, out)
    assert back.schema == S.ENRICHED_SCHEMA
    assert _same(back, tables.enrich_flights(spark, sf_small))
    assert any(name.startswith("DATE=") for name in os.listdir(out))


def test_quarantine_outputs(spark, sf_small, scratch):
    acc, bad = os.path.join(scratch, "accepted"), os.path.join(scratch, "quarantined")
    quarantined = quality.write_quarantine(spark, sf_small, acc, bad)
    accepted = spark.read.parquet(acc)
    raw_rows = tables.load_flights(spark, sf_small).count()
    assert accepted.count() + quarantined.count() == raw_rows
    assert quarantined.where(F.col("reason") == "blank").count() > 0
    assert set(quarantined.columns) == set(S.FLIGHT_COLUMNS) | {"reason"}


def test_grouped_flights_give_the_same_reports(spark):
    # Made up: several names that are missing, delays that are missing or not a number, and rows that come twice.
    rows = [("Blue", "Main", "Night", 0, -2.5), ("Blue", "Main", "Night", 1, 4.0), ("Blue", "Main", "Night", 1, 4.0), ("Blue", "Main", "Morning", 0, 0.0),
            ("Red", "Main", "Morning", None, -1.0), ("Red", None, None, 2, None), (None, "Side", "Night", 0, 7.0), (None, None, "Night", 1, -3.0),
            ("Odd", "Side", "Evening", 0, float("nan")), ("Odd", "Side", "Evening", 0, -1.0), ("None", "Side", "Unknown", 1, None)]
    columns = "Airline_Name string, Origin_Airport_Name string, DAY_PART string, CANCELLED int, DEPARTURE_DELAY double"
    early, late = (lambda df, k=k, **how: R.day_part_delay_counts(df, k, **how) for k in ("early", "late"))
    for flights in [df.withColumn("DATE", F.lit("2025-01-01").cast("date")) for df in (spark.createDataFrame(rows, columns), spark.createDataFrame([], columns))]:
        grouped = R.grouped_flights(flights)
        for report in [R.airline_avg_delay, R.airport_cancellation_rate, R.top_delayed_airlines, R.top_cancellation_airports, early, late]:
            found, want = report(grouped, grouped=True), report(flights)
            assert found.dtypes == want.dtypes
            assert rows_equal(frame_rows(found), frame_rows(want), ordered=report in (R.top_delayed_airlines, R.top_cancellation_airports, early, late))


def test_small_reports_share_one_pass(spark, sf_small, scratch, monkeypatch):
    kept = []
    monkeypatch.setattr(export, "stored", lambda rows, name: kept.append(name) or stored(rows, name))
    result = export.flight_reports_task(spark, sf_small, CatalogTable(spark, "grouped_export", os.path.join(scratch, "grouped_export")), n=10)
    assert "grouped-flights" in kept
    for name in ["airport_cancellation_rate", "top_cancellation_airports", "day_part_early_counts"]:
        assert rows_equal(frame_rows(result.reports[name]), frame_rows(getattr(reports, name)(spark, sf_small)))


def test_export_sorts_only_dates_that_it_can_hold(spark, sf_small):
    # Made up: the first date becomes the year 0, flights with a number that 7 divides lose their date, and some come twice.
    flights = tables.enrich_flights(spark, sf_small).where("DATE < '2025-01-20'").withColumn("DATE", F.expr(
        "CASE WHEN FLIGHT_NUMBER % 7 = 0 THEN NULL WHEN DATE = '2025-01-01' THEN DATE'0000-01-01' ELSE DATE END"))
    flights = stored(flights.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("FLIGHT_NUMBER") % 2))).drop("copy"), "dated-flights")
    grouped, dated, total = R.grouped_flights(flights).localCheckpoint(), flights.where("DATE IS NOT NULL").count(), flights.count()
    assert R.flights_of_first_dates(flights, grouped, 5).count() < dated < total
    for n in [0, 1, 5, dated, dated + 1, total + 1]:
        text = [F.col(c).cast("string") for c in S.ENRICHED_COLUMNS]
        found, want = (R.export_slice(flights, n, grouped=g).select(*text) for g in (grouped, None))
        assert frame_rows(found) == frame_rows(want)
