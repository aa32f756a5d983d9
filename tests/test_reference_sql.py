"""Every job that has a plain-SQL statement beside it gives the same rows as DuckDB on that SQL."""

import pytest

from flightline.plans import analytics, export, flight_times, network, quality, reports, rotation, tables
from tests.helpers import duck, frame_rows, rows_equal, sql_rows

MODULES = [tables, reports, analytics, quality, rotation, network, flight_times]
# Reports whose row order is part of the result.
ORDERED = {"top_delayed_airlines", "top_cancellation_airports", "long_haul_listing", "day_part_listing",
           "day_part_early_counts", "day_part_late_counts", "airline_flight_hours", "export_slice",
           "export_scope_flight_hours", "top_disrupted_airport_days", "busiest_routes_top"}


def _pairs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and name.lower()[:-4] in vars(mod):
                job = name.lower()[:-4]
                out.append(pytest.param(getattr(mod, job), getattr(mod, name), job, id=job))
    return out


PAIRS = _pairs()


def test_every_statement_has_a_job():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("job,sql,name", PAIRS)
def test_job_matches_sql(spark, sf_small, job, sql, name):
    df = job(spark, sf_small)
    cols, want = sql_rows(duck(sf_small), sql)
    assert df.columns == cols
    assert rows_equal(frame_rows(df), want, ordered=name in ORDERED)


@pytest.mark.parametrize("name", ["clean_flights", "enrich_flights", "airport_scorecard", "aircraft_rotation_legs",
                                  "quarantine_bad_flights", "schema_conformance", "conflicting_dimension_codes"])
def test_odd_rows(spark, odd_dir, name):
    mod = next(m for m in MODULES if hasattr(m, name))
    df = getattr(mod, name)(spark, odd_dir)
    _, want = sql_rows(duck(odd_dir), getattr(mod, name.upper() + "_SQL"))
    assert rows_equal(frame_rows(df), want)


def test_export_round_trip(spark, sf_small):
    back = export.export_to_database(spark, sf_small)
    _, want = sql_rows(duck(sf_small), reports.EXPORT_SLICE_SQL)
    assert rows_equal(frame_rows(back), want)
    again = export.export_to_database(spark, sf_small)
    assert again.count() == len(want)
    hours = export.query_exported_hours(spark)
    _, want_hours = sql_rows(duck(sf_small), reports.EXPORT_SCOPE_FLIGHT_HOURS_SQL)
    assert rows_equal(frame_rows(hours), want_hours)
