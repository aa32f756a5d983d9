"""Aircraft utilisation and rotations: what each aircraft flies within a day.

Each function takes a Spark session and a data folder and returns a DataFrame;
the ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightline.operators import rotation as ROT
from flightline.plans.tables import enrich_flights, with_cleaning


def tail_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft: flights, operated flights, active days, miles and flying hours."""
    return ROT.tail_utilization(enrich_flights(spark, data_dir))


def aircraft_rotation_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aircraft's legs within a day, numbered, with where its previous leg arrived."""
    return ROT.aircraft_rotation_legs(enrich_flights(spark, data_dir))


def rotation_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs not leaving from where the aircraft's previous leg that day arrived."""
    return ROT.rotation_breaks(ROT.aircraft_rotation_legs(enrich_flights(spark, data_dir)))


def delay_by_leg_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay by the leg's position in the aircraft's day."""
    return ROT.delay_by_leg_number(enrich_flights(spark, data_dir))


def inbound_delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per departure airport: delay brought in by the aircraft's previous leg and carried into departure."""
    return ROT.inbound_delay_propagation(enrich_flights(spark, data_dir))


_HOURS = ('CASE WHEN DEPARTURE_HOUR <= ARRIVAL_HOUR THEN ARRIVAL_HOUR - DEPARTURE_HOUR '
          'WHEN DEPARTURE_HOUR > ARRIVAL_HOUR THEN ARRIVAL_HOUR + 24 - DEPARTURE_HOUR END')

TAIL_UTILIZATION_SQL = with_cleaning(
    "SELECT TAIL_NUMBER, CAST(count(*) AS BIGINT) AS flights, CAST(count_if(CANCELLED = 0) AS BIGINT) AS operated, "
    "CAST(count(DISTINCT DATE) AS BIGINT) AS days, sum(CASE WHEN CANCELLED = 0 THEN DISTANCE END) AS distance_miles, "
    f"sum(CASE WHEN CANCELLED = 0 THEN {_HOURS} END) AS flight_hours FROM enriched "
    "WHERE TAIL_NUMBER IS NOT NULL GROUP BY 1")

_LEGS_SQL = """
, legs AS (SELECT DISTINCT TAIL_NUMBER, DATE, DEPARTURE_HOUR, ORIGIN_AIRPORT, DESTINATION_AIRPORT FROM enriched
           WHERE TAIL_NUMBER IS NOT NULL AND DATE IS NOT NULL),
numbered AS (
  SELECT l.*,
    CAST(1 + (SELECT count(*) FROM legs p WHERE p.TAIL_NUMBER = l.TAIL_NUMBER AND p.DATE = l.DATE
                                          AND p.DEPARTURE_HOUR < l.DEPARTURE_HOUR) AS INTEGER) AS leg_number,
    (SELECT min(p.DESTINATION_AIRPORT) FROM legs p WHERE p.TAIL_NUMBER = l.TAIL_NUMBER AND p.DATE = l.DATE
       AND p.DEPARTURE_HOUR = (SELECT max(q.DEPARTURE_HOUR) FROM legs q WHERE q.TAIL_NUMBER = l.TAIL_NUMBER
                               AND q.DATE = l.DATE AND q.DEPARTURE_HOUR < l.DEPARTURE_HOUR)) AS previous_destination
  FROM legs l)"""

AIRCRAFT_ROTATION_LEGS_SQL = with_cleaning(_LEGS_SQL + "\nSELECT * FROM numbered")
ROTATION_BREAKS_SQL = with_cleaning(
    _LEGS_SQL + "\nSELECT * FROM numbered WHERE previous_destination IS NOT NULL "
    "AND previous_destination <> ORIGIN_AIRPORT")
DELAY_BY_LEG_NUMBER_SQL = with_cleaning(
    _LEGS_SQL + """
SELECT n.leg_number, CAST(count(*) AS BIGINT) AS flights, CAST(count_if(e.CANCELLED = 0) AS BIGINT) AS operated,
       avg(CASE WHEN e.CANCELLED = 0 THEN e.DEPARTURE_DELAY END) AS avg_departure_delay
FROM enriched e JOIN numbered n ON e.TAIL_NUMBER = n.TAIL_NUMBER AND e.DATE = n.DATE
  AND e.DEPARTURE_HOUR = n.DEPARTURE_HOUR AND e.ORIGIN_AIRPORT = n.ORIGIN_AIRPORT
  AND e.DESTINATION_AIRPORT = n.DESTINATION_AIRPORT
GROUP BY 1""")

INBOUND_DELAY_PROPAGATION_SQL = with_cleaning("""
, legs AS (SELECT TAIL_NUMBER, DATE, DEPARTURE_HOUR, ORIGIN_AIRPORT, DESTINATION_AIRPORT,
                  avg(DEPARTURE_DELAY) AS dep, avg(ARRIVAL_DELAY) AS arr
           FROM enriched WHERE TAIL_NUMBER IS NOT NULL AND DATE IS NOT NULL AND CANCELLED = 0 AND DIVERTED = 0
           GROUP BY 1, 2, 3, 4, 5),
hours AS (SELECT TAIL_NUMBER, DATE, DEPARTURE_HOUR, max(arr) AS hour_arr FROM legs GROUP BY 1, 2, 3),
inbound AS (
  SELECT l.*, (SELECT h.hour_arr FROM hours h WHERE h.TAIL_NUMBER = l.TAIL_NUMBER AND h.DATE = l.DATE
                 AND h.DEPARTURE_HOUR < l.DEPARTURE_HOUR ORDER BY h.DEPARTURE_HOUR DESC LIMIT 1) AS inb
  FROM legs l)
SELECT ORIGIN_AIRPORT, CAST(count(*) AS BIGINT) AS legs, avg(inb) AS avg_inbound_arrival_delay,
       avg(dep) AS avg_departure_delay, CAST(count_if(inb >= 15) AS BIGINT) AS late_inbound,
       CAST(count_if(inb >= 15 AND dep >= 15) AS BIGINT) AS late_inbound_late_departure,
       CASE WHEN count_if(inb >= 15) > 0 THEN count_if(inb >= 15 AND dep >= 15) / count_if(inb >= 15) END
         AS propagation_rate
FROM inbound WHERE inb IS NOT NULL GROUP BY 1""")
