"""Column layouts of the raw inputs and of the enriched flight table."""

from __future__ import annotations

from pyspark.sql import types as T

# Flight columns in delivery order, with the type each takes once read.
FLIGHT_TYPES: list[tuple[str, str]] = [
    ("DATE", "date"),
    ("DAY_OF_WEEK", "string"),
    ("AIRLINE", "string"),
    ("FLIGHT_NUMBER", "int"),
    ("TAIL_NUMBER", "string"),
    ("ORIGIN_AIRPORT", "string"),
    ("DESTINATION_AIRPORT", "string"),
    ("DEPARTURE_DELAY", "double"),
    ("DISTANCE", "double"),
    ("ARRIVAL_DELAY", "double"),
    ("DIVERTED", "int"),
    ("CANCELLED", "int"),
    ("CANCELLATION_REASON", "string"),
    ("AIR_SYSTEM_DELAY", "double"),
    ("SECURITY_DELAY", "double"),
    ("AIRLINE_DELAY", "double"),
    ("LATE_AIRCRAFT_DELAY", "double"),
    ("WEATHER_DELAY", "double"),
    ("DEPARTURE_HOUR", "int"),
    ("ARRIVAL_HOUR", "double"),
]
FLIGHT_COLUMNS: list[str] = [name for name, _ in FLIGHT_TYPES]

# Reports of flight times; all times are minutes since midnight at the start of DATE.
FLIGHT_TIME_TYPES: list[tuple[str, str]] = [
    ("DATE", "date"),
    ("AIRLINE", "string"),
    ("FLIGHT_NUMBER", "bigint"),
    ("TAIL_NUMBER", "string"),
    ("ORIGIN_AIRPORT", "string"),
    ("DESTINATION_AIRPORT", "string"),
    ("SCHEDULED_DEPARTURE", "bigint"),
    ("ACTUAL_DEPARTURE", "bigint"),
    ("SCHEDULED_ARRIVAL", "bigint"),
    ("ACTUAL_ARRIVAL", "bigint"),
    ("CANCELLED", "bigint"),
    ("REVISION", "bigint"),
]
FLIGHT_TIME_COLUMNS: list[str] = [name for name, _ in FLIGHT_TIME_TYPES]

AIRPORT_TYPES: list[tuple[str, str]] = [
    ("IATA_CODE", "string"),
    ("Airport", "string"),
    ("City", "string"),
    ("Latitude", "double"),
    ("Longitude", "double"),
]
AIRPORT_COLUMNS: list[str] = [name for name, _ in AIRPORT_TYPES]

AIRLINE_TYPES: list[tuple[str, str]] = [
    ("IATA_CODE", "string"),
    ("AIRLINE", "string"),
]
AIRLINE_COLUMNS: list[str] = [name for name, _ in AIRLINE_TYPES]

# The six fields whose joint absence marks a flight row as blank.
BLANK_TEST_COLUMNS: list[str] = [
    "DATE", "AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DISTANCE", "DEPARTURE_HOUR",
]

# Fields that identify one flight when the same flight is reported several times.
FLIGHT_IDENTITY: list[str] = [
    "DATE", "AIRLINE", "FLIGHT_NUMBER", "TAIL_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
    "DEPARTURE_HOUR",
]

# The five recorded causes of arrival delay.
DELAY_CAUSES: list[str] = [
    "AIR_SYSTEM_DELAY", "SECURITY_DELAY", "AIRLINE_DELAY", "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY",
]

# Header spellings of the dimension key as delivered, mapped to the column name used here.
KEY_HEADER_ALIASES: dict[str, str] = {"IATA CODE": "IATA_CODE"}

AIRPORT_ROLE_FIELDS: list[tuple[str, str]] = [
    ("IATA_CODE", "IATA_CODE"),
    ("Airport", "Airport_Name"),
    ("City", "City"),
    ("Latitude", "Latitude"),
    ("Longitude", "Longitude"),
]

ENRICHED_TYPES: list[tuple[str, str]] = (
    [("Airline_Code" if n == "AIRLINE" else n, t) for n, t in FLIGHT_TYPES]
    + [(f"Origin_{alias}", t) for (src, alias), (_, t) in zip(AIRPORT_ROLE_FIELDS, AIRPORT_TYPES)]
    + [(f"Destination_{alias}", t) for (src, alias), (_, t) in zip(AIRPORT_ROLE_FIELDS, AIRPORT_TYPES)]
    + [("Airline_IATA_CODE", "string"), ("Airline_Name", "string"),
       ("IS_LONG_HAUL", "boolean"), ("DAY_PART", "string")]
)
ENRICHED_COLUMNS: list[str] = [name for name, _ in ENRICHED_TYPES]

_SIMPLE = {
    "string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType(),
    "date": T.DateType(), "boolean": T.BooleanType(), "bigint": T.LongType(),
}


def struct_type(fields: list[tuple[str, str]]) -> T.StructType:
    """Build a nullable StructType from (name, simple type name) pairs."""
    return T.StructType([T.StructField(n, _SIMPLE[t], True) for n, t in fields])


def text_schema(columns: list[str]) -> T.StructType:
    """All-string schema: how delimited text is read before the reading rules apply."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


FLIGHT_SCHEMA = struct_type(FLIGHT_TYPES)
FLIGHT_TIME_SCHEMA = struct_type(FLIGHT_TIME_TYPES)
AIRPORT_SCHEMA = struct_type(AIRPORT_TYPES)
AIRLINE_SCHEMA = struct_type(AIRLINE_TYPES)
ENRICHED_SCHEMA = struct_type(ENRICHED_TYPES)
