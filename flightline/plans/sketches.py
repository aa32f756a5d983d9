"""Approximate per-airline statistics from mergeable sketches.

Each function takes a Spark session and a data folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightline.operators import sketches as SK
from flightline.plans.tables import enrich_flights


def delay_quantiles_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile departure delay per airline (operated flights)."""
    return SK.delay_quantiles_by_airline(enrich_flights(spark, data_dir))


def distinct_tails_by_airline_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct aircraft each airline flew."""
    return SK.distinct_tails_by_airline(enrich_flights(spark, data_dir))
