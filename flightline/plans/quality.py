"""Data-quality reports on the delivered inputs and the cleaning stages.

Each function takes a Spark session and a data folder and returns a report;
the ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightline import schema as S
from flightline.operators import joins
from flightline.operators import quality as Q
from flightline.plans import tables
from flightline.plans.tables import with_cleaning
from flightline.session import checkpoint_root
from flightline.sources import files


def _raw(spark: SparkSession, data_dir: str, name: str, fields) -> DataFrame:
    return files.read_raw(spark, files.table_path(spark, data_dir, name), columns=[n for n, _ in fields])


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input column: target type, missing values and values failing their reading rule."""
    parts = [Q.schema_conformance(_raw(spark, data_dir, name, fields), fields, name)
             for name, fields in [("flights", S.FLIGHT_TYPES), ("airports", S.AIRPORT_TYPES),
                                  ("airlines", S.AIRLINE_TYPES)]]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def cleaning_funnel(spark: SparkSession, data_dir: str, counted: DataFrame | None = None) -> DataFrame:
    """Row counts of each input at every cleaning and join stage.

    Jobs that already hold the distinct typed flights with their copies pass them as ``counted``.
    """
    counted = Q.counted_rows(tables.load_flights(spark, data_dir)) if counted is None else counted
    airports, airlines = tables.clean_airports(spark, data_dir), tables.clean_airlines(spark, data_dir)
    flights = Q.flight_funnel(counted, airports, airlines, broadcast=joins.broadcast_if_bounded)
    dims = Q.cleaning_funnel(
        Q.dimension_funnel_stages("airports", tables.load_airports(spark, data_dir), airports)
        + Q.dimension_funnel_stages("airlines", tables.load_airlines(spark, data_dir), airlines))
    return flights.unionByName(dims)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight key values matching no clean airport or airline, with their flight counts."""
    return Q.orphan_keys(tables.clean_flights(spark, data_dir), tables.clean_airports(spark, data_dir),
                         tables.clean_airlines(spark, data_dir), broadcast=joins.broadcast_if_bounded)


def duplicate_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flight rows delivered more than once, with the number of copies."""
    return Q.duplicate_flight_rows(tables.load_flights(spark, data_dir))


def conflicting_flight_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights reported more than once with differing values."""
    return Q.conflicting_flight_reports(tables.load_flights(spark, data_dir))


def conflicting_dimension_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup codes arriving with several distinct rows, and the name cleaning keeps."""
    airports = Q.conflicting_dimension_codes(tables.load_airports(spark, data_dir),
                                             tables.clean_airports(spark, data_dir), "Airport", "airports")
    airlines = Q.conflicting_dimension_codes(tables.load_airlines(spark, data_dir),
                                             tables.clean_airlines(spark, data_dir), "AIRLINE", "airlines")
    return airports.unionByName(airlines)


def quarantine_bad_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw flights into the clean flight table and a quarantine table, both in the shared folder.

    Returns the quarantined rows, blank or unreadable, with the reason.
    """
    root = checkpoint_root(spark)
    return write_quarantine(spark, data_dir, f"{root}/accepted_flights", f"{root}/quarantined_flights")


def write_quarantine(spark: SparkSession, data_dir: str, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Validate the raw flights, writing accepted typed rows and quarantined rows.

    Each output is one pass without a shuffle; keeping validated rows for both would write the whole input once more.
    Both are replaced on a rerun.  Returns the quarantined rows read back.
    """
    raw = _raw(spark, data_dir, "flights", S.FLIGHT_TYPES)
    accepted, quarantined = Q.quarantine_flights(raw)
    accepted.write.mode("overwrite").parquet(accepted_path)
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def delay_cause_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late operated flights whose recorded causes do not add up to the arrival delay."""
    return Q.delay_cause_consistency(tables.clean_flights(spark, data_dir))


def flight_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flight rows breaking each field rule of the data dictionary."""
    return Q.flight_rule_violations(tables.load_flights(spark, data_dir))


_FLIGHT_COLS = ", ".join(f'"{c}"' for c in S.FLIGHT_COLUMNS)


def _conformance_sql_part(table: str, fields, typed_source: str) -> str:
    selects = []
    for n, t in fields:
        if table == "flights":
            typed = f'"{n}"'
            raw = f'"raw_{n}"'
        else:
            typed = raw = f'"{n}"'
        selects.append(f"SELECT '{table}' AS table_name, '{n}' AS column_name, '{t}' AS target_type, "
                       f"CAST(count_if({raw} IS NULL) AS BIGINT) AS null_count, "
                       f"CAST(count_if({raw} IS NOT NULL AND {typed} IS NULL) AS BIGINT) AS cast_failures "
                       f"FROM {typed_source}")
    return " UNION ALL ".join(selects)


_TYPED_ROWS = "raw_typed_flights"

SCHEMA_CONFORMANCE_SQL = with_cleaning(
    "SELECT * FROM (" + _conformance_sql_part("flights", S.FLIGHT_TYPES, _TYPED_ROWS) + " UNION ALL "
    + _conformance_sql_part("airports", S.AIRPORT_TYPES, "airports") + " UNION ALL "
    + _conformance_sql_part("airlines", S.AIRLINE_TYPES, "airlines") + ")")

CLEANING_FUNNEL_SQL = with_cleaning("""
, o AS (SELECT f.* FROM clean_flights f JOIN clean_airports a ON f.ORIGIN_AIRPORT = a.IATA_CODE),
od AS (SELECT o.* FROM o JOIN clean_airports a ON o.DESTINATION_AIRPORT = a.IATA_CODE)
SELECT 'flights' AS table_name, 'raw' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM flights
UNION ALL SELECT 'flights', 'distinct', count(*) FROM distinct_flights
UNION ALL SELECT 'flights', 'non_blank', count(*) FROM clean_flights
UNION ALL SELECT 'flights', 'origin_joined', count(*) FROM o
UNION ALL SELECT 'flights', 'destination_joined', count(*) FROM od
UNION ALL SELECT 'flights', 'enriched', count(*) FROM enriched
UNION ALL SELECT 'airports', 'raw', count(*) FROM airports
UNION ALL SELECT 'airports', 'distinct', count(*) FROM (SELECT DISTINCT * FROM airports)
UNION ALL SELECT 'airports', 'complete', count(*) FROM complete_airports
UNION ALL SELECT 'airports', 'clean', count(*) FROM clean_airports
UNION ALL SELECT 'airlines', 'raw', count(*) FROM airlines
UNION ALL SELECT 'airlines', 'distinct', count(*) FROM (SELECT DISTINCT * FROM airlines)
UNION ALL SELECT 'airlines', 'complete', count(*) FROM complete_airlines
UNION ALL SELECT 'airlines', 'clean', count(*) FROM clean_airlines""")

ORPHAN_KEYS_SQL = with_cleaning("""
SELECT 'origin' AS role, ORIGIN_AIRPORT AS code, CAST(count(*) AS BIGINT) AS flights FROM clean_flights
WHERE ORIGIN_AIRPORT IS NULL OR ORIGIN_AIRPORT NOT IN (SELECT IATA_CODE FROM clean_airports) GROUP BY 2
UNION ALL
SELECT 'destination', DESTINATION_AIRPORT, count(*) FROM clean_flights
WHERE DESTINATION_AIRPORT IS NULL OR DESTINATION_AIRPORT NOT IN (SELECT IATA_CODE FROM clean_airports) GROUP BY 2
UNION ALL
SELECT 'airline', AIRLINE, count(*) FROM clean_flights
WHERE AIRLINE IS NULL OR AIRLINE NOT IN (SELECT IATA_CODE FROM clean_airlines) GROUP BY 2""")

DUPLICATE_FLIGHT_ROWS_SQL = with_cleaning(
    f"SELECT {_FLIGHT_COLS}, CAST(count(*) AS BIGINT) AS copies FROM typed_flights "
    f"GROUP BY ALL HAVING count(*) >= 2")

_IDENTITY = ", ".join(f'"{c}"' for c in S.FLIGHT_IDENTITY)
CONFLICTING_FLIGHT_REPORTS_SQL = with_cleaning(
    f", v AS (SELECT {_FLIGHT_COLS}, count(*) AS copies FROM typed_flights GROUP BY ALL) "
    f"SELECT {_IDENTITY}, CAST(sum(copies) AS BIGINT) AS reports, CAST(count(*) AS BIGINT) AS versions "
    f"FROM v GROUP BY ALL HAVING count(*) >= 2")

CONFLICTING_DIMENSION_CODES_SQL = with_cleaning("""
, ap AS (SELECT IATA_CODE, count(*) AS variants FROM (SELECT DISTINCT * FROM airports) GROUP BY 1 HAVING count(*) >= 2),
al AS (SELECT IATA_CODE, count(*) AS variants FROM (SELECT DISTINCT * FROM airlines) GROUP BY 1 HAVING count(*) >= 2)
SELECT 'airports' AS table_name, ap.IATA_CODE, CAST(variants AS BIGINT) AS variants, c.Airport AS kept_name
FROM ap LEFT JOIN clean_airports c ON ap.IATA_CODE = c.IATA_CODE
UNION ALL
SELECT 'airlines', al.IATA_CODE, CAST(variants AS BIGINT), c.AIRLINE
FROM al LEFT JOIN clean_airlines c ON al.IATA_CODE = c.IATA_CODE""")

_FAIL_PARTS = ", ".join(
    f"CASE WHEN \"raw_{n}\" IS NOT NULL AND \"{n}\" IS NULL THEN '{n}' END"
    for n, ty in S.FLIGHT_TYPES if ty != "string")
QUARANTINE_BAD_FLIGHTS_SQL = with_cleaning(
    "SELECT * FROM (SELECT " + ", ".join(f'"raw_{c}" AS "{c}"' for c in S.FLIGHT_COLUMNS) + ", "
    + "CASE WHEN " + " AND ".join(f'"raw_{c}" IS NULL' for c in S.BLANK_TEST_COLUMNS) + " THEN 'blank' "
    + f"WHEN concat_ws(',', {_FAIL_PARTS}) <> '' THEN concat_ws(',', {_FAIL_PARTS}) END AS reason "
    + f"FROM {_TYPED_ROWS}) WHERE reason IS NOT NULL")

DELAY_CAUSE_CONSISTENCY_SQL = with_cleaning(
    "SELECT * FROM (SELECT DATE, AIRLINE, FLIGHT_NUMBER, TAIL_NUMBER, ORIGIN_AIRPORT, DESTINATION_AIRPORT, "
    "ARRIVAL_DELAY, AIR_SYSTEM_DELAY + SECURITY_DELAY + AIRLINE_DELAY + LATE_AIRCRAFT_DELAY + WEATHER_DELAY "
    "AS cause_sum FROM clean_flights WHERE CANCELLED = 0 AND DIVERTED = 0 AND ARRIVAL_DELAY >= 15) "
    "WHERE cause_sum <> ARRIVAL_DELAY")

FLIGHT_RULE_VIOLATIONS_SQL = with_cleaning("""
SELECT 'cancelled_without_reason' AS rule, CAST(count_if(CANCELLED = 1 AND CANCELLATION_REASON IS NULL) AS BIGINT) AS violations FROM typed_flights
UNION ALL SELECT 'reason_not_cancelled', count_if(CANCELLATION_REASON IS NOT NULL AND (CANCELLED IS NULL OR CANCELLED <> 1)) FROM typed_flights
UNION ALL SELECT 'reason_unknown', count_if(CANCELLATION_REASON IS NOT NULL AND CANCELLATION_REASON NOT IN ('A', 'B', 'C', 'D')) FROM typed_flights
UNION ALL SELECT 'hour_out_of_range', count_if(coalesce(DEPARTURE_HOUR < 0 OR DEPARTURE_HOUR > 23, false) OR coalesce(ARRIVAL_HOUR < 0 OR ARRIVAL_HOUR > 23, false)) FROM typed_flights
UNION ALL SELECT 'same_origin_destination', count_if(ORIGIN_AIRPORT = DESTINATION_AIRPORT) FROM typed_flights
UNION ALL SELECT 'day_of_week_mismatch', count_if(DATE IS NOT NULL AND DAY_OF_WEEK IS NOT NULL AND DAY_OF_WEEK <> CAST(isodow(DATE) AS VARCHAR)) FROM typed_flights""")
