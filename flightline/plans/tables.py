"""Loading, cleaning and enriching the three inputs of a data folder.

These are the building blocks every report starts from.  A data folder holds
``flights``, ``airports`` and ``airlines`` as Parquet or delimited text.

The ``*_SQL`` constants state the same tables in plain SQL (DuckDB dialect,
over views named ``flights``, ``airports`` and ``airlines`` holding the raw
inputs); the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightline import schema as S
from flightline.operators import cleaning, joins
from flightline.sources import files


def load_flights(spark: SparkSession, data_dir: str, multiline: bool = True) -> DataFrame:
    """Every delivered flight row in the fixed 20-column typed schema.

    ``multiline=False`` lets Spark split a delimited file whose fields hold no line breaks.
    """
    return files.load_flights(spark, data_dir, multiline)


def load_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport lookup, typed, with every row kept."""
    return files.load_airports(spark, data_dir)


def load_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airline lookup, typed, with every row kept."""
    return files.load_airlines(spark, data_dir)


def clean_flights(spark: SparkSession, data_dir: str, multiline: bool = True) -> DataFrame:
    """Typed flights, deduplicated, without blank rows, numbers zero-filled."""
    return cleaning.clean_flights(load_flights(spark, data_dir, multiline))


def clean_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete airport rows, one deterministic row per code."""
    return cleaning.clean_dimension(load_airports(spark, data_dir))


def clean_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete airline rows, one deterministic row per code."""
    return cleaning.clean_dimension(load_airlines(spark, data_dir))


def enrich_flights(spark: SparkSession, data_dir: str, multiline: bool = True) -> DataFrame:
    """Clean flights star-joined to both airports and the airline, with derived fields."""
    return joins.enrich_flights(clean_flights(spark, data_dir, multiline), clean_airports(spark, data_dir),
                                clean_airlines(spark, data_dir))


# ------------------------------------------------------------------ reference SQL

# Space, tab, line feed, carriage return, form feed and vertical tab.
_SQL_WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _sql_read(name: str, type_name: str) -> str:
    t = f'trim("{name}", {_SQL_WHITE_SPACE})'
    if type_name == "date":
        return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN TRY_CAST({t} AS DATE) END")
    if type_name == "int":
        return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.0*)?') "
                f"THEN TRY_CAST(regexp_extract({t}, '^[+-]?[0-9]+') AS INTEGER) END")
    if type_name == "double":
        return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                f"THEN TRY_CAST({t} AS DOUBLE) WHEN {t} = 'NaN' THEN CAST('NaN' AS DOUBLE) END")
    return f'"{name}"'


def _sql_fill(name: str, type_name: str) -> str:
    if type_name == "double":
        return f'CASE WHEN "{name}" IS NULL OR isnan("{name}") THEN 0.0 ELSE "{name}" END'
    if type_name == "int":
        return f'coalesce("{name}", 0)'
    if name == "DAY_OF_WEEK":
        return f"coalesce(\"{name}\", '0')"
    return f'"{name}"'


_TYPED = ",\n    ".join(f'{_sql_read(n, t)} AS "{n}"' for n, t in S.FLIGHT_TYPES)
_RAW_AND_TYPED = ",\n    ".join(
    [f'"{n}" AS "raw_{n}"' for n in S.FLIGHT_COLUMNS] + [f'{_sql_read(n, t)} AS "{n}"' for n, t in S.FLIGHT_TYPES])
_FILLED = ",\n    ".join(f'{_sql_fill(n, t)} AS "{n}"' for n, t in S.FLIGHT_TYPES)
_BLANK = " AND ".join(f'"{c}" IS NULL' for c in S.BLANK_TEST_COLUMNS)
_ENRICHED_FLIGHT_COLS = ", ".join(
    f'f."{n}" AS "Airline_Code"' if n == "AIRLINE" else f'f."{n}"' for n in S.FLIGHT_COLUMNS)

# Common table expressions naming every stage of cleaning and enrichment.
CLEANING_CTES_SQL = f"""
typed_flights AS (
  SELECT
    {_TYPED}
  FROM flights
),
raw_typed_flights AS (
  SELECT
    {_RAW_AND_TYPED}
  FROM flights
),
distinct_flights AS (SELECT DISTINCT * FROM typed_flights),
non_blank_flights AS (SELECT * FROM distinct_flights WHERE NOT ({_BLANK})),
clean_flights AS (
  SELECT
    {_FILLED}
  FROM non_blank_flights
),
complete_airports AS (
  SELECT DISTINCT * FROM airports
  WHERE IATA_CODE IS NOT NULL AND Airport IS NOT NULL AND City IS NOT NULL
    AND Latitude IS NOT NULL AND Longitude IS NOT NULL
),
clean_airports AS (
  SELECT IATA_CODE, Airport, City, Latitude, Longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY IATA_CODE ORDER BY Airport, City, Latitude, Longitude) AS rn
    FROM complete_airports) WHERE rn = 1
),
complete_airlines AS (
  SELECT DISTINCT * FROM airlines WHERE IATA_CODE IS NOT NULL AND AIRLINE IS NOT NULL
),
clean_airlines AS (
  SELECT IATA_CODE, AIRLINE FROM (
    SELECT *, row_number() OVER (PARTITION BY IATA_CODE ORDER BY AIRLINE) AS rn
    FROM complete_airlines) WHERE rn = 1
),
enriched AS (
  SELECT {_ENRICHED_FLIGHT_COLS},
    o.IATA_CODE AS Origin_IATA_CODE, o.Airport AS Origin_Airport_Name, o.City AS Origin_City,
    o.Latitude AS Origin_Latitude, o.Longitude AS Origin_Longitude,
    d.IATA_CODE AS Destination_IATA_CODE, d.Airport AS Destination_Airport_Name, d.City AS Destination_City,
    d.Latitude AS Destination_Latitude, d.Longitude AS Destination_Longitude,
    a.IATA_CODE AS Airline_IATA_CODE, a.AIRLINE AS Airline_Name,
    CASE WHEN f.DISTANCE > 1000 THEN TRUE END AS IS_LONG_HAUL,
    CASE WHEN f.DEPARTURE_HOUR IS NULL THEN 'Unknown'
         WHEN f.DEPARTURE_HOUR <= 3 OR f.DEPARTURE_HOUR >= 21 THEN 'Night'
         WHEN f.DEPARTURE_HOUR <= 8 THEN 'Morning'
         WHEN f.DEPARTURE_HOUR <= 14 THEN 'Daytime'
         ELSE 'Evening' END AS DAY_PART
  FROM clean_flights f
  JOIN clean_airports o ON f.ORIGIN_AIRPORT = o.IATA_CODE
  JOIN clean_airports d ON f.DESTINATION_AIRPORT = d.IATA_CODE
  JOIN clean_airlines a ON f.AIRLINE = a.IATA_CODE
)"""


def with_cleaning(select_sql: str) -> str:
    """Prefix a SELECT with the cleaning and enrichment stages as named CTEs."""
    return f"WITH {CLEANING_CTES_SQL}\n{select_sql}"


LOAD_FLIGHTS_SQL = with_cleaning("SELECT * FROM typed_flights")
LOAD_AIRPORTS_SQL = "SELECT IATA_CODE, Airport, City, Latitude, Longitude FROM airports"
LOAD_AIRLINES_SQL = "SELECT IATA_CODE, AIRLINE FROM airlines"
CLEAN_FLIGHTS_SQL = with_cleaning("SELECT * FROM clean_flights")
CLEAN_AIRPORTS_SQL = with_cleaning("SELECT * FROM clean_airports")
CLEAN_AIRLINES_SQL = with_cleaning("SELECT * FROM clean_airlines")
ENRICH_FLIGHTS_SQL = with_cleaning("SELECT * FROM enriched")
