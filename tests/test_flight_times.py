"""Flight times: corrections, turnarounds and journeys on small feeds made up for the tests, against plain searches."""

import itertools
import random
from datetime import date

import pytest

from flightline import schema as S
from flightline.operators import connections, feeds
from flightline.plans import flight_times, tables
from tests.helpers import duck, frame_rows, rows_equal, sql_rows

DAY = date(2025, 3, 1)


def legs(spark, rows):
    """A feed from (tail, origin, destination, planned departure, departure, planned arrival, arrival), with defaults for the rest."""
    return spark.createDataFrame([(DAY, "AA", 1, t, o, d, sd, ad, sa, aa, 0, 0) for t, o, d, sd, ad, sa, aa in rows], S.FLIGHT_TIME_SCHEMA)


def timetable(seed, count=40):
    """Planned legs between four airports, flown by a few aircraft that need not be where they leave."""
    rng = random.Random(seed)
    found = {}
    for _ in range(count):
        tail, start = f"N{rng.randrange(9)}", rng.randrange(0, 1500, 10)
        found[tail, start] = (tail, *rng.sample("ABCD", 2), start, start, start + rng.randrange(20, 300, 10), None)
    return list(found.values())


def test_earliest_arrivals_against_all_journeys(spark):
    rows = timetable(3, 25)
    best = {}

    def travel(airport, ready):
        for _, origin, to, start, _, end, _ in rows:
            if origin == airport and start >= ready:
                if to != "A" and end < best.get(to, 1 << 30):
                    best[to] = end
                travel(to, end + 30)

    travel("A", -(1 << 30))
    got = connections.earliest_arrivals(legs(spark, rows), "A")
    assert {r.airport: r.arrival_minute for r in got.collect()} == best
    assert connections.earliest_arrivals(legs(spark, rows).limit(0)).count() == 0


def test_connection_range_is_inclusive(spark):
    rows = [("N1", "A", "B", 0, 0, 100, 100), ("N2", "B", "A", 140, 140, 200, 200), ("N1", "B", "C", 150, 150, 200, 200)]
    rows += [(f"N{k}", "B", "C", at, at, at + 60, at + 60) for k, at in enumerate([129, 130, 280, 281], 3)]
    assert frame_rows(connections.missed_connections(legs(spark, rows))) == [("B", "AA", 2, 0, 0.0)]
    late = [("N1", "A", "B", 0, 0, 100, 111), *rows[1:]]
    assert frame_rows(connections.missed_connections(legs(spark, late))) == [("B", "AA", 2, 1, 0.5)]


def test_ids_take_the_code_with_most_votes(spark):
    flights = spark.createDataFrame(
        [(DAY, "N1", 1, 10, o, d) for o, d in [("11", "22"), ("11", "22"), ("11", "X"), ("33", "Y"), (None, "")]],
        "DATE date, TAIL_NUMBER string, FLIGHT_NUMBER int, DEPARTURE_HOUR int, ORIGIN_AIRPORT string, DESTINATION_AIRPORT string")
    feed = legs(spark, [("N1", "A", "B", 600, 600, 700, 700), ("N1", "C", "B", 601, 601, 700, 700), ("N1", "C", "D", 630, 630, 700, 700)])
    codes = feeds.airport_of_ids(flights, feed)
    assert sorted(frame_rows(codes)) == [("11", "C", 6), ("22", "B", 4), ("33", "C", 2)]
    fixed = frame_rows(feeds.with_airport_codes(flights, codes).select("ORIGIN_AIRPORT", "DESTINATION_AIRPORT"))
    assert sorted(fixed, key=str) == sorted([("C", "B"), ("C", "B"), ("C", "X"), ("C", "Y"), (None, "")], key=str)


def test_delay_model_beats_the_mean(spark, sf_medium):
    scored = flight_times.next_departure_delay_model(spark, sf_medium).toPandas()
    error = ((scored.departure_delay - scored.predicted_delay) ** 2).mean() ** 0.5
    assert error < 0.95 * scored.departure_delay.std()


@pytest.mark.parametrize("name", ["clean_flight_times", "flight_feed_reconciliation", "repair_airport_codes", "peak_aircraft_on_ground",
                                  "minimum_fleet_size", "missed_connections"])
def test_odd_feeds(spark, odd_dir, name):
    _, want = sql_rows(duck(odd_dir), getattr(flight_times, f"{name.upper()}_SQL"))
    assert rows_equal(frame_rows(getattr(flight_times, name)(spark, odd_dir)), want)


def test_split_reading_gives_the_same_flights(spark, sf_small, scratch):
    spark.read.parquet(f"{sf_small}/flights.parquet").write.option("header", True).option("escape", '"').csv(f"{scratch}/delivered/flights.csv")
    whole, split = (tables.load_flights(spark, f"{scratch}/delivered", multiline=m) for m in (True, False))
    assert rows_equal(frame_rows(whole), frame_rows(split))
