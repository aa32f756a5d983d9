"""Reports stay exact when one key holds a third of all rows, and combine that key map-side."""

import pytest
from pyspark.sql import functions as F

from flightline.operators import reports
from flightline.operators import rotation as ROT
from flightline.plans import tables
from tests.helpers import frame_rows, rows_equal


@pytest.fixture(scope="module")
def skewed(spark, sf_small):
    enriched = tables.enrich_flights(spark, sf_small)
    hub = enriched.groupBy("ORIGIN_AIRPORT").count().orderBy(F.desc("count"), "ORIGIN_AIRPORT").first()
    total = enriched.count()
    # Repeat the busiest origin's rows until it holds about a third of the table.
    copies = max(2, int((total / 2) // hub["count"]))
    hot = enriched.where(F.col("ORIGIN_AIRPORT") == hub["ORIGIN_AIRPORT"]) \
        .withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("_k")
    rest = enriched.where(F.col("ORIGIN_AIRPORT") != hub["ORIGIN_AIRPORT"])
    df = hot.unionByName(rest)
    return df, hub["ORIGIN_AIRPORT"], df.toPandas()


def test_hot_key_share(skewed):
    df, hub, pdf = skewed
    assert (pdf.ORIGIN_AIRPORT == hub).mean() > 0.3


def test_route_performance_exact(skewed):
    df, _, pdf = skewed
    want = pdf.groupby(["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]).agg(
        flights=("DEPARTURE_DELAY", "size"), cancelled=("CANCELLED", lambda c: int((c == 1).sum())),
        avg_departure_delay=("DEPARTURE_DELAY", "mean")).reset_index()
    got = reports.route_performance(df).select("ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "flights", "cancelled",
                                                "avg_departure_delay")
    assert rows_equal(frame_rows(got), [tuple(r) for r in want.itertuples(index=False)])


def test_carrier_share_exact(skewed):
    df, hub, pdf = skewed
    sub = pdf[pdf.ORIGIN_AIRPORT == hub]
    shares = (sub.groupby("Airline_Name").size() / len(sub)).to_dict()
    got = {r.Airline_Name: r.share for r in reports.airport_carrier_share(df).where(F.col("ORIGIN_AIRPORT") == hub)
           .collect()}
    assert got.keys() == shares.keys() and all(abs(got[k] - shares[k]) < 1e-12 for k in got)


def test_hot_key_combined_before_shuffle(skewed):
    df, _, _ = skewed
    for report in [reports.route_performance(df), reports.airport_scorecard(df), ROT.tail_utilization(df)]:
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "partial_count" in plan
