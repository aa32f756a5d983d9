"""Operational analytics over the enriched flight table: delays, cancellations, routes, traffic.

Each function takes a Spark session and a data folder and returns a DataFrame;
the ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightline.operators import connections
from flightline.operators import quality as Q
from flightline.operators import reports as R
from flightline.plans.tables import enrich_flights, with_cleaning


def rolling_7day_airline_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline and date: flights and mean departure delay over that date and six days before."""
    return R.rolling_airline_delay(enrich_flights(spark, data_dir), 7)


def airline_monthly_delay_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airlines ranked within each calendar month by mean departure delay."""
    return R.airline_monthly_delay_rank(enrich_flights(spark, data_dir))


def airport_carrier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airline's share of departures at each airport, ranked within the airport."""
    return R.airport_carrier_share(enrich_flights(spark, data_dir))


def long_haul_share_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each airline's flights are long-haul (over 1,000 miles)."""
    return R.long_haul_share_by_airline(enrich_flights(spark, data_dir))


def day_part_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day part: early, on-time and late departures and the late share."""
    return R.day_part_delay_rates(enrich_flights(spark, data_dir))


def top_disrupted_airport_days(spark: SparkSession, data_dir: str, n: int | None = 20) -> DataFrame:
    """The ``n`` airport-days with the most cancelled departures."""
    return R.top_disrupted_airport_days(enrich_flights(spark, data_dir), n)


def diversion_rate_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of operated flights to each destination that were diverted."""
    return R.diversion_rate_by_destination(enrich_flights(spark, data_dir))


def airline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per airline: flights, cancelled %, mean delay, on-time share, flying hours."""
    return R.airline_scorecard(enrich_flights(spark, data_dir))


def airport_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per departure airport: name, departures, cancelled %, mean delay, top airline."""
    return R.airport_scorecard(enrich_flights(spark, data_dir))


def flight_number_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline code and flight number: flights, cancellations, mean departure delay."""
    return R.flight_number_performance(enrich_flights(spark, data_dir))


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per directed route: flights, cancellations, mean departure and arrival delays."""
    return R.route_performance(enrich_flights(spark, data_dir))


def busiest_routes_top(spark: SparkSession, data_dir: str, n: int | None = 20) -> DataFrame:
    """The ``n`` directed routes with the most operated flights."""
    return R.busiest_routes_top(enrich_flights(spark, data_dir), n)


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals, movements and traffic rank per airport code."""
    return R.airport_traffic(enrich_flights(spark, data_dir))


def airline_on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each airline's operated flights arriving less than 15 minutes late."""
    return R.airline_on_time_rate(enrich_flights(spark, data_dir))


def delay_cause_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes of arrival delay per airline by the five recorded causes."""
    return R.delay_cause_totals(enrich_flights(spark, data_dir))


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights per airline and reason, with each reason's share."""
    return R.cancellation_reasons(enrich_flights(spark, data_dir))


def daily_airline_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily flights and mean departure delay per airline."""
    return R.daily_airline_delay(enrich_flights(spark, data_dir))


def monthly_airport_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled percentage per departure airport name and calendar month."""
    return R.monthly_airport_cancellation_rate(enrich_flights(spark, data_dir))


def day_of_week_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, mean departure delay and late share per day of the week."""
    return R.day_of_week_delay(enrich_flights(spark, data_dir))


def hourly_departure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, cancellations and mean departure delay per departure hour."""
    return R.hourly_departure_profile(enrich_flights(spark, data_dir))


def city_pair_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, cancellations and mean departure delay between cities."""
    return R.city_pair_traffic(enrich_flights(spark, data_dir))


def disruption_anomaly_days(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Airport-days whose cancelled share is far above the airport's usual daily share."""
    return R.disruption_anomaly_days(enrich_flights(spark, data_dir), k)


def route_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: stated distance range against the great-circle distance."""
    return Q.route_distance_check(enrich_flights(spark, data_dir))


def route_on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per directed route: operated flights and the share arriving less than 15 minutes late."""
    return R.route_on_time_rate(enrich_flights(spark, data_dir))


def airline_monthly_delay_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline and month: mean departure delay and its change from the previous month."""
    return R.airline_monthly_delay_change(enrich_flights(spark, data_dir))


def late_aircraft_delay_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per departure airport: the share of delay-cause minutes due to late inbound aircraft."""
    return R.late_aircraft_delay_share(enrich_flights(spark, data_dir))


def airline_delay_against_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airline's mean departure delay beside what is usual at the same airports and times of day."""
    return R.airline_delay_against_peers(enrich_flights(spark, data_dir))


def delay_totals_with_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and delay minutes by airline, airport and month, with all subtotals."""
    return R.delay_totals_with_subtotals(enrich_flights(spark, data_dir))


def cancelled_flight_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours until the next flight on the same route for every cancelled flight."""
    return connections.cancelled_flight_alternatives(enrich_flights(spark, data_dir))


_HOURS = ('CASE WHEN DEPARTURE_HOUR <= ARRIVAL_HOUR THEN ARRIVAL_HOUR - DEPARTURE_HOUR '
          'WHEN DEPARTURE_HOUR > ARRIVAL_HOUR THEN ARRIVAL_HOUR + 24 - DEPARTURE_HOUR END')
_PCT = "round(CAST({p} AS DOUBLE) / CAST({t} AS DOUBLE) * 100, 2)"
_CNT = "CAST(count(*) AS BIGINT)"
_CANC = "CAST(count_if(CANCELLED = 1) AS BIGINT)"

ROLLING_7DAY_AIRLINE_DELAY_SQL = with_cleaning("""
, daily AS (SELECT Airline_Name, DATE, count(*) AS n, sum(DEPARTURE_DELAY) AS s FROM enriched
            WHERE DATE IS NOT NULL GROUP BY Airline_Name, DATE)
SELECT a.Airline_Name, a.DATE, CAST(sum(b.n) AS BIGINT) AS flights_7d, sum(b.s) / sum(b.n) AS avg_departure_delay_7d
FROM daily a JOIN daily b ON a.Airline_Name = b.Airline_Name AND b.DATE BETWEEN a.DATE - 6 AND a.DATE
GROUP BY a.Airline_Name, a.DATE""".replace("\n, daily", ", daily", 1))
AIRLINE_MONTHLY_DELAY_RANK_SQL = with_cleaning("""
, m AS (SELECT CAST(date_trunc('month', DATE) AS DATE) AS month, Airline_Name, avg(DEPARTURE_DELAY) AS avg_departure_delay
        FROM enriched WHERE DATE IS NOT NULL GROUP BY 1, 2)
SELECT month, Airline_Name, avg_departure_delay,
       CAST(rank() OVER (PARTITION BY month ORDER BY avg_departure_delay DESC) AS INTEGER) AS delay_rank FROM m""")
AIRPORT_CARRIER_SHARE_SQL = with_cleaning("""
, c AS (SELECT ORIGIN_AIRPORT, Airline_Name, count(*) AS flights FROM enriched GROUP BY 1, 2)
SELECT ORIGIN_AIRPORT, Airline_Name, CAST(flights AS BIGINT) AS flights,
       flights / sum(flights) OVER (PARTITION BY ORIGIN_AIRPORT) AS share,
       CAST(rank() OVER (PARTITION BY ORIGIN_AIRPORT ORDER BY flights DESC) AS INTEGER) AS carrier_rank FROM c""")
LONG_HAUL_SHARE_BY_AIRLINE_SQL = with_cleaning(
    f"SELECT Airline_Name, {_CNT} AS flights, CAST(count_if(IS_LONG_HAUL) AS BIGINT) AS long_haul, "
    "count_if(IS_LONG_HAUL) / count(*) AS long_haul_share FROM enriched GROUP BY Airline_Name")
DAY_PART_DELAY_RATES_SQL = with_cleaning(
    f"SELECT DAY_PART, {_CNT} AS flights, CAST(count_if(DEPARTURE_DELAY < 0) AS BIGINT) AS early, "
    "CAST(count_if(DEPARTURE_DELAY = 0) AS BIGINT) AS on_time, CAST(count_if(DEPARTURE_DELAY > 0) AS BIGINT) AS late, "
    "count_if(DEPARTURE_DELAY > 0) / count(*) AS late_share FROM enriched GROUP BY DAY_PART")
TOP_DISRUPTED_AIRPORT_DAYS_SQL = with_cleaning(
    f"SELECT ORIGIN_AIRPORT, DATE, {_CNT} AS flights, {_CANC} AS cancelled FROM enriched WHERE DATE IS NOT NULL "
    "GROUP BY 1, 2 ORDER BY cancelled DESC, flights DESC, ORIGIN_AIRPORT ASC, DATE ASC LIMIT 20")
DIVERSION_RATE_BY_DESTINATION_SQL = with_cleaning(
    f"SELECT DESTINATION_AIRPORT, {_CNT} AS flights, CAST(count_if(DIVERTED = 1) AS BIGINT) AS diverted, "
    "count_if(DIVERTED = 1) / count(*) AS diverted_share FROM enriched WHERE CANCELLED = 0 GROUP BY 1")
AIRLINE_SCORECARD_SQL = with_cleaning(
    f"SELECT Airline_Name, {_CNT} AS flights, {_PCT.format(p='count_if(CANCELLED = 1)', t='count(*)')} AS per_cancelled, "
    "avg(DEPARTURE_DELAY) AS avg_departure_delay, "
    "CASE WHEN count_if(CANCELLED = 0 AND DIVERTED = 0) > 0 THEN "
    "count_if(CANCELLED = 0 AND DIVERTED = 0 AND ARRIVAL_DELAY < 15) / count_if(CANCELLED = 0 AND DIVERTED = 0) END "
    f"AS on_time_share, sum(CASE WHEN CANCELLED = 0 THEN {_HOURS} END) AS hours_in_flights "
    "FROM enriched GROUP BY Airline_Name")
AIRPORT_SCORECARD_SQL = with_cleaning(f"""
, c AS (SELECT ORIGIN_AIRPORT, Airline_Name, count(*) AS n FROM enriched GROUP BY 1, 2),
t AS (SELECT ORIGIN_AIRPORT, Airline_Name AS top_airline FROM (
        SELECT *, row_number() OVER (PARTITION BY ORIGIN_AIRPORT ORDER BY n DESC, Airline_Name ASC) AS rn FROM c)
      WHERE rn = 1)
SELECT e.ORIGIN_AIRPORT, e.Origin_Airport_Name, {_CNT} AS departures,
       {_PCT.format(p='count_if(CANCELLED = 1)', t='count(*)')} AS per_cancelled,
       avg(DEPARTURE_DELAY) AS avg_departure_delay, any_value(t.top_airline) AS top_airline
FROM enriched e JOIN t ON e.ORIGIN_AIRPORT = t.ORIGIN_AIRPORT GROUP BY 1, 2""")
FLIGHT_NUMBER_PERFORMANCE_SQL = with_cleaning(
    f"SELECT Airline_Code, FLIGHT_NUMBER, {_CNT} AS flights, {_CANC} AS cancelled, "
    "avg(DEPARTURE_DELAY) AS avg_departure_delay FROM enriched GROUP BY 1, 2")
ROUTE_PERFORMANCE_SQL = with_cleaning(
    f"SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, {_CNT} AS flights, {_CANC} AS cancelled, "
    "avg(DEPARTURE_DELAY) AS avg_departure_delay, "
    "avg(CASE WHEN CANCELLED = 0 AND DIVERTED = 0 THEN ARRIVAL_DELAY END) AS avg_arrival_delay "
    "FROM enriched GROUP BY 1, 2")
BUSIEST_ROUTES_TOP_SQL = with_cleaning(
    f"SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, {_CNT} AS flights FROM enriched WHERE CANCELLED = 0 "
    "GROUP BY 1, 2 ORDER BY flights DESC, ORIGIN_AIRPORT ASC, DESTINATION_AIRPORT ASC LIMIT 20")
AIRPORT_TRAFFIC_SQL = with_cleaning("""
, m AS (SELECT ORIGIN_AIRPORT AS airport, 1 AS d, 0 AS a FROM enriched
        UNION ALL SELECT DESTINATION_AIRPORT, 0, 1 FROM enriched),
g AS (SELECT airport, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals FROM m GROUP BY airport)
SELECT airport, departures, arrivals, departures + arrivals AS movements,
       CAST(rank() OVER (ORDER BY departures + arrivals DESC) AS INTEGER) AS traffic_rank FROM g""")
AIRLINE_ON_TIME_RATE_SQL = with_cleaning(
    f"SELECT Airline_Name, {_CNT} AS operated, CAST(count_if(ARRIVAL_DELAY < 15) AS BIGINT) AS on_time, "
    "count_if(ARRIVAL_DELAY < 15) / count(*) AS on_time_share FROM enriched "
    "WHERE CANCELLED = 0 AND DIVERTED = 0 GROUP BY 1")
DELAY_CAUSE_TOTALS_SQL = with_cleaning(
    "SELECT Airline_Name, sum(AIR_SYSTEM_DELAY) AS air_system_minutes, sum(SECURITY_DELAY) AS security_minutes, "
    "sum(AIRLINE_DELAY) AS airline_minutes, sum(LATE_AIRCRAFT_DELAY) AS late_aircraft_minutes, "
    "sum(WEATHER_DELAY) AS weather_minutes, sum(AIR_SYSTEM_DELAY) + sum(SECURITY_DELAY) + sum(AIRLINE_DELAY) "
    "+ sum(LATE_AIRCRAFT_DELAY) + sum(WEATHER_DELAY) AS total_minutes FROM enriched GROUP BY 1")
CANCELLATION_REASONS_SQL = with_cleaning("""
, c AS (SELECT Airline_Name, CANCELLATION_REASON, count(*) AS cancelled FROM enriched WHERE CANCELLED = 1 GROUP BY 1, 2)
SELECT Airline_Name, CANCELLATION_REASON, CAST(cancelled AS BIGINT) AS cancelled,
       cancelled / sum(cancelled) OVER (PARTITION BY Airline_Name) AS share FROM c""")
DAILY_AIRLINE_DELAY_SQL = with_cleaning(
    f"SELECT DATE, Airline_Name, {_CNT} AS flights, avg(DEPARTURE_DELAY) AS avg_departure_delay "
    "FROM enriched GROUP BY 1, 2")
MONTHLY_AIRPORT_CANCELLATION_RATE_SQL = with_cleaning(
    f"SELECT CAST(date_trunc('month', DATE) AS DATE) AS month, Origin_Airport_Name, {_CNT} AS total, "
    f"{_CANC} AS cancelled, {_PCT.format(p='count_if(CANCELLED = 1)', t='count(*)')} AS per_cancelled "
    "FROM enriched WHERE DATE IS NOT NULL GROUP BY 1, 2")
DAY_OF_WEEK_DELAY_SQL = with_cleaning(
    f"SELECT DAY_OF_WEEK, {_CNT} AS flights, avg(DEPARTURE_DELAY) AS avg_departure_delay, "
    "count_if(DEPARTURE_DELAY > 0) / count(*) AS late_share FROM enriched GROUP BY 1")
HOURLY_DEPARTURE_PROFILE_SQL = with_cleaning(
    f"SELECT DEPARTURE_HOUR, {_CNT} AS flights, {_CANC} AS cancelled, avg(DEPARTURE_DELAY) AS avg_departure_delay "
    "FROM enriched GROUP BY 1")
CITY_PAIR_TRAFFIC_SQL = with_cleaning(
    f"SELECT Origin_City, Destination_City, {_CNT} AS flights, {_CANC} AS cancelled, "
    "avg(DEPARTURE_DELAY) AS avg_departure_delay FROM enriched GROUP BY 1, 2")
DISRUPTION_ANOMALY_DAYS_SQL = with_cleaning("""
, d AS (SELECT ORIGIN_AIRPORT, DATE, count(*) AS flights, count_if(CANCELLED = 1) AS cancelled,
               count_if(CANCELLED = 1) / count(*) AS cancelled_share FROM enriched WHERE DATE IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, avg(cancelled_share) OVER (PARTITION BY ORIGIN_AIRPORT) AS airport_mean_share,
             stddev_pop(cancelled_share) OVER (PARTITION BY ORIGIN_AIRPORT) AS airport_sd FROM d)
SELECT ORIGIN_AIRPORT, DATE, CAST(flights AS BIGINT) AS flights, CAST(cancelled AS BIGINT) AS cancelled,
       cancelled_share, airport_mean_share, airport_sd FROM s
WHERE airport_sd > 0 AND cancelled_share > airport_mean_share + 3 * airport_sd + 1e-9""")
ROUTE_DISTANCE_CHECK_SQL = with_cleaning(
    f"SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, {_CNT} AS flights, min(DISTANCE) AS min_distance, "
    "max(DISTANCE) AS max_distance, "
    "2 * 3958.8 * asin(sqrt(least(1.0, pow(sin(radians(any_value(Destination_Latitude) - any_value(Origin_Latitude)) / 2), 2) "
    "+ cos(radians(any_value(Origin_Latitude))) * cos(radians(any_value(Destination_Latitude))) "
    "* pow(sin(radians(any_value(Destination_Longitude) - any_value(Origin_Longitude)) / 2), 2)))) AS great_circle_miles "
    "FROM enriched GROUP BY 1, 2")

ROUTE_ON_TIME_RATE_SQL = with_cleaning(
    f"SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, {_CNT} AS operated, "
    "CAST(count_if(ARRIVAL_DELAY < 15) AS BIGINT) AS on_time, count_if(ARRIVAL_DELAY < 15) / count(*) AS on_time_share "
    "FROM enriched WHERE CANCELLED = 0 AND DIVERTED = 0 GROUP BY 1, 2")
AIRLINE_MONTHLY_DELAY_CHANGE_SQL = with_cleaning("""
, m AS (SELECT Airline_Name, CAST(date_trunc('month', DATE) AS DATE) AS month, CAST(count(*) AS BIGINT) AS flights,
               avg(DEPARTURE_DELAY) AS avg_departure_delay FROM enriched WHERE DATE IS NOT NULL GROUP BY 1, 2)
SELECT Airline_Name, month, flights, avg_departure_delay,
       lag(avg_departure_delay) OVER (PARTITION BY Airline_Name ORDER BY month) AS previous_avg_departure_delay,
       avg_departure_delay - lag(avg_departure_delay) OVER (PARTITION BY Airline_Name ORDER BY month) AS change
FROM m""")
LATE_AIRCRAFT_DELAY_SHARE_SQL = with_cleaning("""
, a AS (SELECT ORIGIN_AIRPORT,
               sum(AIR_SYSTEM_DELAY + SECURITY_DELAY + AIRLINE_DELAY + LATE_AIRCRAFT_DELAY + WEATHER_DELAY) AS cause_minutes,
               sum(LATE_AIRCRAFT_DELAY) AS late_aircraft_minutes FROM enriched GROUP BY 1)
SELECT ORIGIN_AIRPORT, cause_minutes, late_aircraft_minutes,
       CASE WHEN cause_minutes > 0 THEN late_aircraft_minutes / cause_minutes END AS late_aircraft_share FROM a""")

AIRLINE_DELAY_AGAINST_PEERS_SQL = with_cleaning("""
, compared AS (SELECT Airline_Name, DEPARTURE_DELAY, avg(DEPARTURE_DELAY) OVER (PARTITION BY ORIGIN_AIRPORT, DAY_PART) AS usual FROM enriched)
SELECT Airline_Name, count(*) AS flights, avg(DEPARTURE_DELAY) AS avg_departure_delay, avg(usual) AS usual_delay FROM compared GROUP BY Airline_Name""")

DELAY_TOTALS_WITH_SUBTOTALS_SQL = with_cleaning("""
, dated AS (SELECT Airline_Name, Origin_Airport_Name, CAST(date_trunc('month', DATE) AS DATE) AS month, DEPARTURE_DELAY FROM enriched),
totals AS (
  SELECT concat_ws(',', CASE WHEN grouping(Airline_Name) = 0 THEN 'Airline_Name' END,
      CASE WHEN grouping(Origin_Airport_Name) = 0 THEN 'Origin_Airport_Name' END, CASE WHEN grouping(month) = 0 THEN 'month' END) AS level,
    Airline_Name, Origin_Airport_Name, month, count(*) AS flights, sum(DEPARTURE_DELAY) AS delay_minutes
  FROM dated GROUP BY CUBE (Airline_Name, Origin_Airport_Name, month))
SELECT * REPLACE (CASE WHEN level = '' THEN 'total' ELSE level END AS level) FROM totals""")

CANCELLED_FLIGHT_ALTERNATIVES_SQL = with_cleaning("""
, timed AS (SELECT *, (DATE - DATE '1970-01-01') * 24 + DEPARTURE_HOUR AS hours FROM enriched WHERE DATE IS NOT NULL),
flown AS (SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, Airline_Code, hours FROM timed WHERE CANCELLED = 0 AND DIVERTED = 0)
SELECT DATE, Airline_Code, FLIGHT_NUMBER, ORIGIN_AIRPORT, DESTINATION_AIRPORT, DEPARTURE_HOUR,
  (SELECT min(f.hours) FROM flown f WHERE f.ORIGIN_AIRPORT = c.ORIGIN_AIRPORT AND f.DESTINATION_AIRPORT = c.DESTINATION_AIRPORT
     AND f.hours > c.hours) - hours AS wait_hours,
  (SELECT min(f.hours) FROM flown f WHERE f.ORIGIN_AIRPORT = c.ORIGIN_AIRPORT AND f.DESTINATION_AIRPORT = c.DESTINATION_AIRPORT
     AND f.Airline_Code = c.Airline_Code AND f.hours > c.hours) - hours AS own_airline_wait_hours
FROM timed c WHERE CANCELLED = 1""")
