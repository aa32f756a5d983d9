"""Approximate per-group statistics with mergeable sketches.

Spark's ``percentile_approx`` (a Greenwald-Khanna summary) and
``approx_count_distinct`` (HyperLogLog++) build a small summary per group on
the map side and merge summaries after the shuffle, so a group holding a large
share of the rows costs one bounded summary, never the group's rows in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 1/accuracy is the relative rank error of percentile_approx: 1e-4 here,
# well inside a one-percentile-point tolerance.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch; 1% keeps a 5%
# bound more than four standard deviations away.
DISTINCT_RSD = 0.01


def delay_quantiles_by_airline(enriched: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate departure-delay percentiles per airline over operated flights."""
    q = F.percentile_approx("DEPARTURE_DELAY", list(quantiles), PERCENTILE_ACCURACY)
    agg = enriched.where(F.col("CANCELLED") == 0).groupBy("Airline_Name").agg(
        F.count(F.lit(1)).alias("flights"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return agg.select("Airline_Name", "flights", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def distinct_tails_by_airline(enriched: DataFrame) -> DataFrame:
    """Approximate number of distinct aircraft per airline."""
    return enriched.groupBy("Airline_Name").agg(
        F.approx_count_distinct("TAIL_NUMBER", DISTINCT_RSD).cast("bigint").alias("distinct_tails"))
