"""Physical plans: broadcasts for the lookups, bounded top-k, no Python in the hot path, pushdown."""

import pytest

from flightline.plans import analytics, export, reports, tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_join_broadcasts(spark, sf_small):
    p = plan(tables.enrich_flights(spark, sf_small))
    assert p.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in p


def test_top_k_is_bounded(spark, sf_small):
    for df in [reports.top_delayed_airlines(spark, sf_small), reports.top_cancellation_airports(spark, sf_small),
               analytics.busiest_routes_top(spark, sf_small), reports.export_slice(spark, sf_small)]:
        assert "TakeOrderedAndProject" in plan(df)


def test_flight_hours_has_no_window(spark, sf_small):
    assert "Window" not in plan(reports.airline_flight_hours(spark, sf_small))


@pytest.mark.parametrize("job", [reports.airline_avg_delay, analytics.route_performance, tables.enrich_flights,
                                 analytics.airline_scorecard, reports.airline_hours_per_flight])
def test_no_python_evaluation(spark, sf_small, job):
    p = plan(job(spark, sf_small))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_partial_aggregation_before_shuffle(spark, sf_small):
    p = plan(reports.airline_avg_delay(spark, sf_small))
    assert "partial_avg" in p


def test_column_pruning_reaches_scan(spark, sf_small):
    df = tables.load_flights(spark, sf_small).select("DATE", "AIRLINE")
    p = plan(df)
    assert "ReadSchema: struct<DATE:string,AIRLINE:string>" in p


def test_export_merges_through_bounded_fan_in(spark, sf_small):
    p = plan(reports.export_slice(spark, sf_small))
    assert "TakeOrderedAndProject" in p
    assert p.count("Filter (_pos") == 2
    assert "Exchange hashpartitioning(DATE" in p


def test_flights_are_laid_out_by_date_before_they_get_lookup_columns(spark, sf_small):
    p = plan(export.enriched_by_date(spark, sf_small, 4))
    layout = p.index("Exchange rangepartitioning(DATE")
    assert 0 < p.rindex("BroadcastHashJoin") < layout
    assert "hashpartitioning" not in p[:p.index("BroadcastHashJoin")]
