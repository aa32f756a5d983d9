"""The batch job's reports over the enriched flight table.

Each function takes a Spark session and a data folder holding ``flights``,
``airports`` and ``airlines`` and returns the report as a DataFrame.  The
``*_SQL`` constants state each report in plain SQL for comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightline.operators import joins
from flightline.operators import reports as R
from flightline.schema import ENRICHED_COLUMNS
from flightline.plans.tables import clean_airlines, enrich_flights, with_cleaning


def airline_avg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay per airline name over all enriched flights."""
    return R.airline_avg_delay(enrich_flights(spark, data_dir))


def top_delayed_airlines(spark: SparkSession, data_dir: str, n: int | None = 5) -> DataFrame:
    """The ``n`` airline names with the highest mean departure delay."""
    return R.top_delayed_airlines(enrich_flights(spark, data_dir), n)


def airport_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, cancellations and cancelled percentage per departure airport name."""
    return R.airport_cancellation_rate(enrich_flights(spark, data_dir))


def top_cancellation_airports(spark: SparkSession, data_dir: str, n: int | None = 10) -> DataFrame:
    """The ``n`` departure airports with the highest cancelled percentage (the first chart)."""
    return R.top_cancellation_airports(enrich_flights(spark, data_dir), n)


def long_haul_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flights with distance and long-haul flag, long-haul and longest first."""
    return R.long_haul_listing(enrich_flights(spark, data_dir))


def day_part_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flights with departure hour and day part, by label then hour."""
    return R.day_part_listing(enrich_flights(spark, data_dir))


def day_part_early_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early departures per day part, ranked (the second chart's data)."""
    return R.day_part_delay_counts(enrich_flights(spark, data_dir), "early")


def day_part_late_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late departures per day part, ranked: which time of day runs late most."""
    return R.day_part_delay_counts(enrich_flights(spark, data_dir), "late")


def airline_flight_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total flying hours per airline name over operated flights."""
    return R.airline_flight_hours(enrich_flights(spark, data_dir))


def airline_hours_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every operated flight with its airline's total flying hours."""
    few = joins.is_small(clean_airlines(spark, data_dir))
    return R.airline_hours_per_flight(enrich_flights(spark, data_dir), few_airlines=few)


def export_slice(spark: SparkSession, data_dir: str, n: int | None = 10000) -> DataFrame:
    """The reproducible export: the first ``n`` enriched rows in the total export order."""
    return R.export_slice(enrich_flights(spark, data_dir), n)


def export_scope_flight_hours(spark: SparkSession, data_dir: str, n: int = 10000) -> DataFrame:
    """Flying hours per airline over the reproducible export slice only."""
    return R.airline_flight_hours(export_slice(spark, data_dir, n))


_HOURS = ('CASE WHEN DEPARTURE_HOUR <= ARRIVAL_HOUR THEN ARRIVAL_HOUR - DEPARTURE_HOUR '
          'WHEN DEPARTURE_HOUR > ARRIVAL_HOUR THEN ARRIVAL_HOUR + 24 - DEPARTURE_HOUR END')
_EXPORT_ORDER = ", ".join(f'"{c}" ASC NULLS LAST' for c in ENRICHED_COLUMNS)

AIRLINE_AVG_DELAY_SQL = with_cleaning(
    "SELECT Airline_Name, avg(DEPARTURE_DELAY) AS avg_departure_delay FROM enriched GROUP BY Airline_Name")
TOP_DELAYED_AIRLINES_SQL = with_cleaning(
    "SELECT Airline_Name, avg(DEPARTURE_DELAY) AS avg_departure_delay FROM enriched GROUP BY Airline_Name "
    "ORDER BY avg_departure_delay DESC, Airline_Name ASC LIMIT 5")
AIRPORT_CANCELLATION_RATE_SQL = with_cleaning(
    "SELECT Origin_Airport_Name, CAST(count(*) AS BIGINT) AS total, "
    "CAST(count_if(CANCELLED = 1) AS BIGINT) AS cancelled, "
    "round(CAST(count_if(CANCELLED = 1) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100, 2) AS per_cancelled "
    "FROM enriched GROUP BY Origin_Airport_Name")
TOP_CANCELLATION_AIRPORTS_SQL = with_cleaning(
    "SELECT Origin_Airport_Name, "
    "round(CAST(count_if(CANCELLED = 1) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100, 2) AS per_cancelled "
    "FROM enriched GROUP BY Origin_Airport_Name ORDER BY per_cancelled DESC, Origin_Airport_Name ASC LIMIT 10")
LONG_HAUL_LISTING_SQL = with_cleaning(
    "SELECT DISTINCT Airline_Name, FLIGHT_NUMBER, DISTANCE, Origin_Airport_Name, IS_LONG_HAUL FROM enriched "
    "ORDER BY IS_LONG_HAUL DESC NULLS LAST, DISTANCE DESC NULLS LAST, Airline_Name ASC NULLS LAST, "
    "FLIGHT_NUMBER ASC NULLS LAST, Origin_Airport_Name ASC NULLS LAST")
DAY_PART_LISTING_SQL = with_cleaning(
    "SELECT DISTINCT Airline_Name, FLIGHT_NUMBER, DEPARTURE_HOUR, Origin_Airport_Name, DAY_PART FROM enriched "
    "ORDER BY DAY_PART DESC NULLS LAST, DEPARTURE_HOUR DESC NULLS LAST, Airline_Name ASC NULLS LAST, "
    "FLIGHT_NUMBER ASC NULLS LAST, Origin_Airport_Name ASC NULLS LAST")
DAY_PART_EARLY_COUNTS_SQL = with_cleaning(
    "SELECT DAY_PART, CAST(count(*) AS BIGINT) AS count_day_part FROM enriched WHERE DEPARTURE_DELAY < 0 "
    "GROUP BY DAY_PART ORDER BY count_day_part DESC, DAY_PART ASC")
DAY_PART_LATE_COUNTS_SQL = with_cleaning(
    "SELECT DAY_PART, CAST(count(*) AS BIGINT) AS count_day_part FROM enriched WHERE DEPARTURE_DELAY > 0 "
    "GROUP BY DAY_PART ORDER BY count_day_part DESC, DAY_PART ASC")
AIRLINE_FLIGHT_HOURS_SQL = with_cleaning(
    f"SELECT Airline_Name, sum({_HOURS}) AS hours_in_flights FROM enriched WHERE CANCELLED = 0 "
    "GROUP BY Airline_Name ORDER BY Airline_Name DESC")
AIRLINE_HOURS_PER_FLIGHT_SQL = with_cleaning(
    f"SELECT *, sum({_HOURS}) OVER (PARTITION BY Airline_Name) AS hours_in_flights FROM enriched "
    "WHERE CANCELLED = 0")
EXPORT_SLICE_SQL = with_cleaning(f"SELECT * FROM enriched ORDER BY {_EXPORT_ORDER} LIMIT 10000")
EXPORT_SCOPE_FLIGHT_HOURS_SQL = with_cleaning(
    f"SELECT Airline_Name, sum({_HOURS}) AS hours_in_flights FROM "
    f"(SELECT * FROM enriched ORDER BY {_EXPORT_ORDER} LIMIT 10000) WHERE CANCELLED = 0 "
    "GROUP BY Airline_Name ORDER BY Airline_Name DESC")
