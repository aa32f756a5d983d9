"""Predictive jobs: cancellation risk and arrival delay from schedule facts.

Each function takes a Spark session and a data folder and returns the scored
most recent flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightline.operators import models as M
from flightline.plans.tables import enrich_flights


def cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of cancellation for each flight of the last three months, learned from earlier ones."""
    return M.cancellation_model(enrich_flights(spark, data_dir))


def arrival_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted arrival delay for each flown flight of the last three months."""
    return M.arrival_delay_model(enrich_flights(spark, data_dir))
