"""Jobs over the feed of flight times: corrected legs, turnarounds, connections, fleets, and the feed as a check.

Each function takes a Spark session and a data folder and returns a DataFrame;
the ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightline import schema as S
from flightline.operators import connections as C
from flightline.operators import feeds, models
from flightline.operators import flight_times as T
from flightline.operators.joins import broadcast_if_bounded
from flightline.plans import tables
from flightline.plans.tables import CLEANING_CTES_SQL
from flightline.session import checkpoint_root, stored
from flightline.sources import files


def current_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrected legs, computed where they are used and not written."""
    return T.current_legs(files.load_flight_times(spark, data_dir))


def clean_flight_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected flight times, one row per leg, from the table that this job writes to the shared folder."""
    root = checkpoint_root(spark)
    return write_flight_times(spark, data_dir, f"{root}/clean_flight_times", f"{root}/rejected_flight_times")


def write_flight_times(spark: SparkSession, data_dir: str, clean_path: str, rejected_path: str) -> DataFrame:
    """Write the corrected legs, and every rejected report with its reason; a rerun replaces both.

    Returns the legs read back. Corrections need a shuffle and rejected reports don't, so each output reads the feed.
    """
    times = files.load_flight_times(spark, data_dir)
    T.rejected_reports(times).write.mode("overwrite").parquet(rejected_path)
    T.current_legs(times).write.mode("overwrite").parquet(clean_path)
    return spark.read.schema(S.FLIGHT_TIME_SCHEMA).parquet(clean_path)


def airport_turnaround_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport and hour: minutes of delay added between an aircraft's arrival and its next departure."""
    return T.airport_turnaround_delay(current_legs(spark, data_dir))


def delay_chain_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports where delays began that spread over the aircraft's later flights of the day."""
    return T.delay_chain_origins(current_legs(spark, data_dir))


def route_flight_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """True flight duration per airline and route against the scheduled one."""
    return T.route_flight_duration(current_legs(spark, data_dir))


def peak_aircraft_on_ground(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most aircraft that stood at each airport at once, and when."""
    return T.peak_aircraft_on_ground(current_legs(spark, data_dir))


def minimum_fleet_size(spark: SparkSession, data_dir: str, turn_minutes: int = 30) -> DataFrame:
    """The fewest aircraft that could fly each airline's schedule of a date, against the number used."""
    return T.minimum_fleet_size(current_legs(spark, data_dir), turn_minutes)


def missed_connections(spark: SparkSession, data_dir: str, min_minutes: int = 30, max_minutes: int = 180) -> DataFrame:
    """How many planned connections late or cancelled flights broke, per airport and airline."""
    return C.missed_connections(current_legs(spark, data_dir), min_minutes, max_minutes)


def earliest_arrivals(spark: SparkSession, data_dir: str, source: str | None = None, change_minutes: int = 30) -> DataFrame:
    """The earliest time to reach every airport from ``source`` (default: the busiest) on each date."""
    return C.earliest_arrivals(current_legs(spark, data_dir), source, change_minutes)


def next_departure_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted delay of an aircraft's next departure once it has landed, for the last three months."""
    return models.next_departure_delay_model(current_legs(spark, data_dir))


def flight_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs of the feed that the flight file lacks or reports differently."""
    return feeds.disagreeing_legs(current_legs(spark, data_dir), tables.load_flights(spark, data_dir))


def repair_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flights with numeric airport ids replaced by the codes that the feed of flight times reveals.

    Writes the table of ids and the corrected flights to the shared folder, replacing those of earlier runs,
    and returns the flights read back.
    """
    root = checkpoint_root(spark)
    flights = stored(tables.clean_flights(spark, data_dir), "flights-with-ids")
    feeds.airport_of_ids(flights, current_legs(spark, data_dir)).write.mode("overwrite").parquet(f"{root}/airport_ids")
    codes = broadcast_if_bounded(spark.read.parquet(f"{root}/airport_ids"))
    feeds.with_airport_codes(flights, codes).write.mode("overwrite").parquet(f"{root}/flights_with_codes")
    return spark.read.schema(S.FLIGHT_SCHEMA).parquet(f"{root}/flights_with_codes")


# ------------------------------------------------------------------ the same results in plain SQL

_REQUIRED = " AND ".join(f"{c} IS NOT NULL" for c in T.REQUIRED)
_TIES = ", ".join(f"{c} NULLS LAST" for c in S.FLIGHT_TIME_COLUMNS if c not in [*T.LEG_KEY, "REVISION"])
_HOUR = "CAST(((floor(SCHEDULED_DEPARTURE / 60.0)::BIGINT % 24) + 24) % 24 AS INTEGER)"

LEGS_CTES_SQL = f"""
usable_times AS (
  SELECT * FROM flight_times
  WHERE {_REQUIRED} AND SCHEDULED_ARRIVAL > SCHEDULED_DEPARTURE AND NOT coalesce(ACTUAL_ARRIVAL <= ACTUAL_DEPARTURE, FALSE)
),
legs AS (
  SELECT * EXCLUDE (place) FROM (
    SELECT *, row_number() OVER (PARTITION BY DATE, TAIL_NUMBER, SCHEDULED_DEPARTURE ORDER BY REVISION DESC NULLS LAST, {_TIES}) AS place
    FROM usable_times) WHERE place = 1
),
departed AS (
  SELECT *, ACTUAL_DEPARTURE - SCHEDULED_DEPARTURE AS delay,
    row_number() OVER (PARTITION BY DATE, TAIL_NUMBER ORDER BY SCHEDULED_DEPARTURE) AS place
  FROM legs WHERE ACTUAL_DEPARTURE IS NOT NULL
)"""


def _with_legs(select_sql: str) -> str:
    return f"WITH RECURSIVE {LEGS_CTES_SQL}\n{select_sql}"


CLEAN_FLIGHT_TIMES_SQL = _with_legs("SELECT * FROM legs")

AIRPORT_TURNAROUND_DELAY_SQL = _with_legs(f"""
, turned AS (
  SELECT b.ORIGIN_AIRPORT AS airport, {_HOUR.replace("SCHEDULED", "b.SCHEDULED")} AS hour,
    (b.ACTUAL_DEPARTURE - a.ACTUAL_ARRIVAL) - (b.SCHEDULED_DEPARTURE - a.SCHEDULED_ARRIVAL) AS added
  FROM departed a JOIN departed b ON a.DATE = b.DATE AND a.TAIL_NUMBER = b.TAIL_NUMBER AND a.place + 1 = b.place
    AND a.DESTINATION_AIRPORT = b.ORIGIN_AIRPORT
  WHERE a.ACTUAL_ARRIVAL IS NOT NULL)
SELECT airport, hour, count(*) AS turnarounds, CAST(sum(added) AS BIGINT) AS added_minutes, avg(added) AS avg_added_minutes
FROM turned GROUP BY airport, hour""")

DELAY_CHAIN_ORIGINS_SQL = _with_legs("""
, late AS (
  SELECT *, place - row_number() OVER (PARTITION BY DATE, TAIL_NUMBER ORDER BY place) AS chain FROM departed WHERE delay >= 15),
chains AS (
  SELECT arg_min(ORIGIN_AIRPORT, place) AS ORIGIN_AIRPORT, count(*) - 1 AS later, sum(delay) - arg_min(delay, place) AS minutes
  FROM late GROUP BY DATE, TAIL_NUMBER, chain)
SELECT ORIGIN_AIRPORT, count(*) AS chains, CAST(sum(later) AS BIGINT) AS knock_on_flights, CAST(sum(minutes) AS BIGINT) AS knock_on_minutes
FROM chains GROUP BY ORIGIN_AIRPORT""")

ROUTE_FLIGHT_DURATION_SQL = _with_legs("""
SELECT AIRLINE, ORIGIN_AIRPORT, DESTINATION_AIRPORT, count(*) AS flights,
  avg(SCHEDULED_ARRIVAL - SCHEDULED_DEPARTURE) AS avg_scheduled_minutes, avg(ACTUAL_ARRIVAL - ACTUAL_DEPARTURE) AS avg_actual_minutes
FROM legs WHERE ACTUAL_DEPARTURE IS NOT NULL AND ACTUAL_ARRIVAL IS NOT NULL GROUP BY ALL""")

PEAK_AIRCRAFT_ON_GROUND_SQL = _with_legs("""
, flown AS (
  SELECT *, (DATE - DATE '1970-01-01') * 1440 AS midnight, row_number() OVER (PARTITION BY TAIL_NUMBER ORDER BY DATE, SCHEDULED_DEPARTURE) AS turn
  FROM legs WHERE ACTUAL_DEPARTURE IS NOT NULL),
stays AS (
  SELECT b.ORIGIN_AIRPORT AS airport, a.midnight + a.ACTUAL_ARRIVAL AS arrival, b.midnight + b.ACTUAL_DEPARTURE AS departure
  FROM flown a JOIN flown b ON a.TAIL_NUMBER = b.TAIL_NUMBER AND a.turn + 1 = b.turn AND a.DESTINATION_AIRPORT = b.ORIGIN_AIRPORT
  WHERE b.midnight + b.ACTUAL_DEPARTURE > a.midnight + a.ACTUAL_ARRIVAL),
present AS (
  SELECT m.airport, m.arrival AS minute, count(*) AS aircraft
  FROM (SELECT DISTINCT airport, arrival FROM stays) m JOIN stays s ON s.airport = m.airport AND s.arrival <= m.arrival AND s.departure > m.arrival
  GROUP BY ALL),
peaks AS (SELECT *, row_number() OVER (PARTITION BY airport ORDER BY aircraft DESC, minute) AS place FROM present)
SELECT airport, aircraft AS peak_aircraft, DATE '1970-01-01' + CAST(floor(minute / 1440.0) AS INTEGER) AS peak_date,
  CAST(minute - floor(minute / 1440.0) * 1440 AS INTEGER) AS peak_minute
FROM peaks WHERE place = 1""")

MINIMUM_FLEET_SIZE_SQL = _with_legs("""
, planned AS (SELECT * FROM legs WHERE AIRLINE IS NOT NULL),
short AS (
  SELECT d.DATE, d.AIRLINE, d.ORIGIN_AIRPORT, d.SCHEDULED_DEPARTURE,
    (SELECT count(*) FROM planned x WHERE x.DATE = d.DATE AND x.AIRLINE = d.AIRLINE AND x.ORIGIN_AIRPORT = d.ORIGIN_AIRPORT
       AND x.SCHEDULED_DEPARTURE <= d.SCHEDULED_DEPARTURE)
    - (SELECT count(*) FROM planned x WHERE x.DATE = d.DATE AND x.AIRLINE = d.AIRLINE AND x.DESTINATION_AIRPORT = d.ORIGIN_AIRPORT
       AND x.SCHEDULED_ARRIVAL + 30 <= d.SCHEDULED_DEPARTURE) AS missing
  FROM planned d),
airports AS (SELECT DATE, AIRLINE, ORIGIN_AIRPORT, greatest(max(missing), 0) AS missing FROM short GROUP BY ALL),
needs AS (SELECT DATE, AIRLINE, sum(missing) AS aircraft_needed FROM airports GROUP BY ALL),
used AS (SELECT DATE, AIRLINE, count(*) AS legs, count(DISTINCT TAIL_NUMBER) AS aircraft_used FROM planned GROUP BY ALL)
SELECT DATE, AIRLINE, legs, aircraft_used, CAST(aircraft_needed AS BIGINT) AS aircraft_needed FROM used JOIN needs USING (DATE, AIRLINE)""")

MISSED_CONNECTIONS_SQL = _with_legs("""
, pairs AS (
  SELECT a.DESTINATION_AIRPORT AS airport, a.AIRLINE,
    CASE WHEN a.CANCELLED = 1 OR b.CANCELLED = 1 THEN TRUE ELSE b.ACTUAL_DEPARTURE - a.ACTUAL_ARRIVAL < 30 END AS missed
  FROM legs a JOIN legs b ON a.DATE = b.DATE AND a.AIRLINE = b.AIRLINE AND a.DESTINATION_AIRPORT = b.ORIGIN_AIRPORT
  WHERE a.TAIL_NUMBER <> b.TAIL_NUMBER AND a.ORIGIN_AIRPORT <> b.DESTINATION_AIRPORT
    AND b.SCHEDULED_DEPARTURE - a.SCHEDULED_ARRIVAL BETWEEN 30 AND 180)
SELECT airport, AIRLINE, count(*) AS connections, CAST(count_if(missed) AS BIGINT) AS missed, count_if(missed) / count(*) AS missed_share
FROM pairs WHERE missed IS NOT NULL GROUP BY airport, AIRLINE""")

EARLIEST_ARRIVALS_SQL = _with_legs("""
, start AS (SELECT ORIGIN_AIRPORT AS code FROM legs GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
journeys AS (
  SELECT DATE, DESTINATION_AIRPORT AS airport, SCHEDULED_ARRIVAL AS arrival FROM legs JOIN start ON ORIGIN_AIRPORT = code
  UNION
  SELECT l.DATE, l.DESTINATION_AIRPORT, l.SCHEDULED_ARRIVAL
  FROM journeys j JOIN legs l ON l.DATE = j.DATE AND l.ORIGIN_AIRPORT = j.airport AND l.SCHEDULED_DEPARTURE >= j.arrival + 30)
SELECT DATE, airport, min(arrival) AS arrival_minute FROM journeys WHERE airport <> (SELECT code FROM start) GROUP BY DATE, airport""")

_WITH_BOTH = f"WITH {LEGS_CTES_SQL}, {CLEANING_CTES_SQL}"

FLIGHT_FEED_RECONCILIATION_SQL = f"""{_WITH_BOTH}
, own AS (SELECT *, {_HOUR} AS hour, coalesce(CANCELLED, 0) AS flag, coalesce(ACTUAL_DEPARTURE - SCHEDULED_DEPARTURE, 0) AS delay FROM legs),
judged AS (
  SELECT o.DATE, o.TAIL_NUMBER, o.SCHEDULED_DEPARTURE, o.ORIGIN_AIRPORT, o.DESTINATION_AIRPORT, count(f.CANCELLED) AS matches,
    count(*) FILTER (WHERE f.CANCELLED = o.flag AND f.DEPARTURE_DELAY = o.delay) AS agreeing
  FROM own o LEFT JOIN clean_flights f ON f.DATE = o.DATE AND f.TAIL_NUMBER = o.TAIL_NUMBER AND f.ORIGIN_AIRPORT = o.ORIGIN_AIRPORT
    AND f.DESTINATION_AIRPORT = o.DESTINATION_AIRPORT AND f.DEPARTURE_HOUR = o.hour
  GROUP BY ALL)
SELECT DATE, TAIL_NUMBER, SCHEDULED_DEPARTURE, ORIGIN_AIRPORT, DESTINATION_AIRPORT, CASE WHEN matches = 0 THEN 'missing' ELSE 'differs' END AS status
FROM judged WHERE agreeing = 0"""

REPAIR_AIRPORT_CODES_SQL = f"""{_WITH_BOTH}
, pairs AS (
  SELECT f.ORIGIN_AIRPORT AS from_id, l.ORIGIN_AIRPORT AS from_code, f.DESTINATION_AIRPORT AS to_id, l.DESTINATION_AIRPORT AS to_code
  FROM clean_flights f JOIN (SELECT *, {_HOUR} AS hour FROM legs) l
    ON f.DATE = l.DATE AND f.TAIL_NUMBER = l.TAIL_NUMBER AND f.FLIGHT_NUMBER = l.FLIGHT_NUMBER AND f.DEPARTURE_HOUR = l.hour),
votes AS (SELECT from_id AS id, from_code AS code FROM pairs UNION ALL SELECT to_id, to_code FROM pairs),
ranked AS (
  SELECT id, code, row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, code) AS place
  FROM votes WHERE regexp_full_match(id, '[0-9]+') GROUP BY id, code),
codes AS (SELECT id, code FROM ranked WHERE place = 1)
SELECT f.* REPLACE (coalesce(o.code, f.ORIGIN_AIRPORT) AS ORIGIN_AIRPORT, coalesce(d.code, f.DESTINATION_AIRPORT) AS DESTINATION_AIRPORT)
FROM clean_flights f LEFT JOIN codes o ON o.id = f.ORIGIN_AIRPORT LEFT JOIN codes d ON d.id = f.DESTINATION_AIRPORT"""
