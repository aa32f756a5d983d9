"""A small hand-built flight set whose answers are worked out by hand.

All codes, names and numbers below are made up for the test.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from flightline import schema as S
from flightline.operators import cleaning, joins, quality, reports
from flightline.sources.files import apply_types

AIRLINES = [("AA", "Alpha"), ("AA", "Alpha"), ("BB", "Beta alt"), ("BB", "Beta"), ("CC", None), ("DD", "Gamma")]
AIRPORTS = [("AAA", "Port A", "Aton", 10.0, 20.0), ("BBB", "Port B", "Beton", 11.0, 21.0),
            ("CCC", "Port C", "Ceton", None, 22.0), ("DDD", "Port A", "Deton", 12.0, 23.0)]
# FLIGHT_NUMBER, DATE, AIRLINE, ORIGIN, DESTINATION, DEPARTURE_DELAY, DISTANCE, CANCELLED, DEP_HOUR, ARR_HOUR
FLIGHTS = [
    ("1", "2024-01-01", "AA", "AAA", "BBB", "10.0", "1000.0", "0", "3", "5.0"),
    ("1", "2024-01-01", "AA", "AAA", "BBB", "10.0", "1000.0", "0", "3", "5.0"),
    ("2", "2024-01-01", "AA", "AAA", "BBB", "-5.0", "1001.0", "0", "4", "4.0"),
    ("3", "2024-01-01", "AA", "BBB", "AAA", "20.0", "2000.0", "0", "21", "1.0"),
    ("4", "2024-01-01", "AA", "AAA", "BBB", None, "500.0", "1", "9", None),
    ("5", "2024-01-02", "BB", "DDD", "BBB", "-2.0", "300.0", "0", "15", None),
    ("6", "2024-01-02", "BB", "BBB", "AAA", "30.0", "300.0", "0", None, "2.0"),
    ("7", "2024-01-02", "BB", "BBB", "AAA", "-1.0", "300.0", "0", "20", "22.0"),
    ("8", "2024-01-02", "BB", "AAA", "10666", "99.0", "300.0", "0", "8", "10.0"),
    ("9", "2024-01-03", "AA", "CCC", "AAA", "99.0", "300.0", "0", "8", "10.0"),
    ("10", "2024-01-03", "CC", "AAA", "BBB", "99.0", "300.0", "0", "8", "10.0"),
    ("11", None, None, None, None, "99.0", None, "0", None, "10.0"),
    ("12", None, "DD", "BBB", "AAA", None, "700.0", "1", "14", None),
]
FLIGHT_FIELDS = ["FLIGHT_NUMBER", "DATE", "AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DEPARTURE_DELAY",
                 "DISTANCE", "CANCELLED", "DEPARTURE_HOUR", "ARRIVAL_HOUR"]


@pytest.fixture(scope="module")
def inputs(spark):
    raw = spark.createDataFrame(FLIGHTS, ", ".join(f"{c} string" for c in FLIGHT_FIELDS))
    typed = apply_types(raw, S.FLIGHT_TYPES)
    airports = apply_types(spark.createDataFrame(AIRPORTS, "IATA_CODE string, Airport string, City string, "
                                                           "Latitude double, Longitude double"), S.AIRPORT_TYPES)
    airlines = apply_types(spark.createDataFrame(AIRLINES, "IATA_CODE string, AIRLINE string"), S.AIRLINE_TYPES)
    clean = cleaning.clean_flights(typed)
    ca, cl = cleaning.clean_dimension(airports), cleaning.clean_dimension(airlines)
    enriched = joins.enrich_flights(clean, ca, cl)
    return dict(typed=typed, clean=clean, airports=ca, airlines=cl, enriched=enriched)


def test_funnel(inputs):
    assert inputs["typed"].count() == 13
    assert cleaning.dedupe_rows(inputs["typed"]).count() == 12
    assert inputs["clean"].count() == 11
    got = sorted(r.FLIGHT_NUMBER for r in inputs["enriched"].collect())
    assert got == [1, 2, 3, 4, 5, 6, 7, 12]


def test_clean_dimensions(inputs):
    assert sorted(map(tuple, inputs["airlines"].collect())) == [("AA", "Alpha"), ("BB", "Beta"), ("DD", "Gamma")]
    assert sorted(r.IATA_CODE for r in inputs["airports"].collect()) == ["AAA", "BBB", "DDD"]


def test_orphan_keys(inputs):
    got = sorted(map(tuple, quality.orphan_keys(inputs["clean"], inputs["airports"], inputs["airlines"]).collect()),
                 key=lambda r: (r[0], r[1] or ""))
    # Flight 11 is blank, so cleaning removed it before the check.
    assert got == [("airline", "CC", 1), ("destination", "10666", 1), ("origin", "CCC", 1)]


def test_orphan_null_code(spark, inputs):
    extra = inputs["clean"].limit(1).withColumn("ORIGIN_AIRPORT", F.lit(None).cast("string"))
    got = quality.orphan_keys(extra, inputs["airports"], inputs["airlines"]).collect()
    assert [tuple(r) for r in got if r.role == "origin"] == [("origin", None, 1)]


def test_long_haul_and_day_part(inputs):
    rows = {r.FLIGHT_NUMBER: r for r in inputs["enriched"].collect()}
    assert {n for n, r in rows.items() if r.IS_LONG_HAUL} == {2, 3}
    assert all(r.IS_LONG_HAUL is None for n, r in rows.items() if n not in (2, 3))
    parts = {n: r.DAY_PART for n, r in rows.items()}
    assert parts == {1: "Night", 3: "Night", 6: "Night", 2: "Morning", 4: "Daytime", 12: "Daytime",
                     5: "Evening", 7: "Evening"}


def test_top_delayed(inputs):
    got = [tuple(r) for r in reports.top_delayed_airlines(inputs["enriched"]).collect()]
    assert got == [("Beta", 9.0), ("Alpha", 6.25), ("Gamma", 0.0)]


def test_top_cancellation(inputs):
    got = [tuple(r) for r in reports.top_cancellation_airports(inputs["enriched"]).collect()]
    assert got[:2] == [("Port A", 25.0), ("Port B", 25.0)]


def test_day_part_counts(inputs):
    early = [tuple(r) for r in reports.day_part_delay_counts(inputs["enriched"], "early").collect()]
    late = [tuple(r) for r in reports.day_part_delay_counts(inputs["enriched"], "late").collect()]
    assert early == [("Evening", 2), ("Morning", 1)]
    assert late == [("Night", 3)]


def test_flight_hours(inputs):
    got = [tuple(r) for r in reports.airline_flight_hours(inputs["enriched"]).collect()]
    assert got == [("Beta", 13.0), ("Alpha", 6.0)]


def test_undated_flight_kept(inputs):
    assert inputs["enriched"].where(F.col("DATE").isNull()).count() == 1
    assert inputs["enriched"].where(F.col("DATE") == datetime.date(2024, 1, 1)).count() == 4
