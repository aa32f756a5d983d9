"""Aggregate reports over the enriched flight table.

Every report groups with built-in aggregate functions, so Spark plans a
map-side partial aggregate before the shuffle: a hub airport or a large airline
holding a big share of the rows is combined on the map side and never lands
whole in one task.  Rankings work on the small aggregated result, never on the
flight rows, and top-k reports keep the limit next to the sort so Spark plans
a bounded ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from flightline import schema as S
from flightline.functions.derived import elapsed_hours, percentage

ON_TIME_MINUTES = 15.0


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def cancelled_flag() -> Column:
    return F.col("CANCELLED") == 1


def operated_flag() -> Column:
    """Flown to its destination: neither cancelled nor diverted."""
    return (F.col("CANCELLED") == 0) & (F.col("DIVERTED") == 0)


def operated_flights(df: DataFrame) -> DataFrame:
    """Flights that were not cancelled (diverted flights stay in)."""
    return df.where(F.col("CANCELLED") == 0)


def filter_by_delay(df: DataFrame, direction: str = "early") -> DataFrame:
    """``early`` keeps departures before schedule (delay < 0), ``late`` after it (> 0)."""
    if direction == "early":
        return df.where(F.col("DEPARTURE_DELAY") < 0)
    if direction == "late":
        return df.where(F.col("DEPARTURE_DELAY") > 0)
    raise ValueError(f"direction must be 'early' or 'late', not {direction!r}")


# ---------------------------------------------------------------- the job's own reports

def grouped_flights(enriched: DataFrame) -> DataFrame:
    """Flights grouped by airline, by departure airport, by day part and by date, all in one pass.

    ``grouped_by`` names the column that a row is about, ``flights`` is the number of its flights and DEPARTURE_DELAY
    the sum of their delays. Cancelled flights stay apart from others, and early departures from late ones, so the sum
    has the sign of each delay in it. The reports below give the same results from these few rows, passed as ``grouped``.
    """
    names = ["Airline_Name", "Origin_Airport_Name", "DAY_PART", "DATE"]
    apart = {"CANCELLED": cancelled_flag().cast("int"), "_direction": F.signum("DEPARTURE_DELAY")}
    flights = enriched.select(*names, F.col("DEPARTURE_DELAY").alias("_delay"), *[c.alias(k) for k, c in apart.items()])
    grouped = flights.groupingSets([[name, *apart] for name in names], *names, *apart).agg(
        *[F.grouping(name).alias(f"_all_{name}") for name in names],
        F.count(F.lit(1)).alias("flights"), F.sum("_delay").alias("DEPARTURE_DELAY"))
    grouped_by = F.coalesce(*[F.when(F.col(f"_all_{name}") == 0, name) for name in names])
    return grouped.select(grouped_by.alias("grouped_by"), *names, "CANCELLED", "flights", "DEPARTURE_DELAY")


def _by(name: str, flights: DataFrame, grouped: bool) -> GroupedData:
    return (flights.where(F.col("grouped_by") == name) if grouped else flights).groupBy(name)


def airline_avg_delay(enriched: DataFrame, grouped: bool = False) -> DataFrame:
    """Mean departure delay per airline name, every row counted, not rounded."""
    delay = F.col("DEPARTURE_DELAY")
    mean = F.sum(delay) / F.sum(F.when(delay.isNotNull(), F.col("flights"))) if grouped else F.avg(delay)
    return _by("Airline_Name", enriched, grouped).agg(mean.alias("avg_departure_delay"))


def top_delayed_airlines(enriched: DataFrame, n: int | None = 5, grouped: bool = False) -> DataFrame:
    """Airline names by mean departure delay, highest first; ties to the smaller name."""
    ranked = airline_avg_delay(enriched, grouped).orderBy(F.desc("avg_departure_delay"), F.asc("Airline_Name"))
    return ranked.limit(n) if n is not None else ranked


def airport_cancellation_rate(enriched: DataFrame, grouped: bool = False) -> DataFrame:
    """Per departure airport name: flights, cancelled flights and the cancelled percentage."""
    total, cancelled = F.count(F.lit(1)), _count_if(cancelled_flag())
    if grouped:
        total, cancelled = F.sum("flights"), F.sum(F.when(cancelled_flag(), F.col("flights")).otherwise(0))
    agg = _by("Origin_Airport_Name", enriched, grouped).agg(total.alias("total"), cancelled.alias("cancelled"))
    return agg.withColumn("per_cancelled", percentage("cancelled", "total"))


def top_cancellation_airports(enriched: DataFrame, n: int | None = 10, grouped: bool = False) -> DataFrame:
    """Departure airports by cancelled percentage, highest first; ties to the smaller name."""
    ranked = airport_cancellation_rate(enriched, grouped).select("Origin_Airport_Name", "per_cancelled") \
        .orderBy(F.desc("per_cancelled"), F.asc("Origin_Airport_Name"))
    return ranked.limit(n) if n is not None else ranked


def long_haul_listing(enriched: DataFrame) -> DataFrame:
    """Distinct flights with distance and long-haul flag; long-haul and longest first."""
    cols = ["Airline_Name", "FLIGHT_NUMBER", "DISTANCE", "Origin_Airport_Name", "IS_LONG_HAUL"]
    return enriched.select(*cols).distinct().orderBy(
        F.desc_nulls_last("IS_LONG_HAUL"), F.desc_nulls_last("DISTANCE"),
        F.asc_nulls_last("Airline_Name"), F.asc_nulls_last("FLIGHT_NUMBER"),
        F.asc_nulls_last("Origin_Airport_Name"))


def day_part_listing(enriched: DataFrame) -> DataFrame:
    """Distinct flights with departure hour and day part, by day part label then hour."""
    cols = ["Airline_Name", "FLIGHT_NUMBER", "DEPARTURE_HOUR", "Origin_Airport_Name", "DAY_PART"]
    return enriched.select(*cols).distinct().orderBy(
        F.desc_nulls_last("DAY_PART"), F.desc_nulls_last("DEPARTURE_HOUR"),
        F.asc_nulls_last("Airline_Name"), F.asc_nulls_last("FLIGHT_NUMBER"),
        F.asc_nulls_last("Origin_Airport_Name"))


def day_part_delay_counts(enriched: DataFrame, direction: str = "early", grouped: bool = False) -> DataFrame:
    """Early (or late) departures per day part, most first: the day-part chart's data."""
    flights = F.sum("flights") if grouped else F.count(F.lit(1))
    return _by("DAY_PART", filter_by_delay(enriched, direction), grouped).agg(flights.alias("count_day_part")) \
        .orderBy(F.desc("count_day_part"), F.asc("DAY_PART"))


def flight_hours_column() -> Column:
    return elapsed_hours("DEPARTURE_HOUR", "ARRIVAL_HOUR")


def airline_flight_hours(enriched: DataFrame) -> DataFrame:
    """Total flying hours per airline name over operated flights, name descending.

    Written as a grouped sum rather than a partition-wide window followed by a
    distinct: the window would shuffle and sort every flight by airline.
    """
    return operated_flights(enriched).groupBy("Airline_Name") \
        .agg(F.sum(flight_hours_column()).alias("hours_in_flights")) \
        .orderBy(F.desc("Airline_Name"))


def airline_hours_per_flight(enriched: DataFrame, few_airlines: bool = False) -> DataFrame:
    """Every operated flight with its airline's total flying hours attached.

    The per-airline totals are aggregated first (partial aggregation absorbs a
    large airline) and joined back.  They hold at most one row per airline of the
    lookup, so callers that found the lookup small say ``few_airlines`` to broadcast them.
    """
    operated = operated_flights(enriched)
    totals = operated.groupBy("Airline_Name").agg(F.sum(flight_hours_column()).alias("hours_in_flights"))
    return operated.join(F.broadcast(totals) if few_airlines else totals, "Airline_Name", "inner") \
        .select(*S.ENRICHED_COLUMNS, "hours_in_flights")


def export_order() -> list[Column]:
    """All enriched columns ascending, nulls last: a total order for a reproducible export."""
    return [F.asc_nulls_last(c) for c in S.ENRICHED_COLUMNS]


# Number of partitions the export's top-n is merged through before its final merge.
EXPORT_FAN_IN = 64


def first_rows_per_partition(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Keep the first ``n`` rows of every partition under ``order``, without a shuffle.

    Each partition is sorted locally; ``monotonically_increasing_id`` then numbers
    its rows in that order from ``partition_id << 33``, so the position within the
    partition is the id minus that offset.
    """
    offset = F.shiftleft(F.spark_partition_id().cast("long"), 33)
    ranked = df.sortWithinPartitions(*order).withColumn("_pos", F.monotonically_increasing_id() - offset)
    return ranked.where(F.col("_pos") < n).drop("_pos")


def flights_of_first_dates(enriched: DataFrame, grouped: DataFrame, n: int) -> DataFrame:
    """The flights up to the date by which there are ``n``, or all flights if those with a date are fewer."""
    dates = _by("DATE", grouped.where("DATE IS NOT NULL"), True).agg(F.sum("flights").alias("flights"))
    so_far = dates.select("DATE", F.sum("flights").over(Window.orderBy("DATE")).alias("so_far"))
    last = so_far.where(F.col("so_far") >= n).agg(F.min("DATE").cast("string")).first()[0]
    return enriched if last is None else enriched.where(F.col("DATE") <= F.lit(last).cast("date"))


def export_slice(enriched: DataFrame, n: int | None = 10000, fan_in: int = EXPORT_FAN_IN,
                 grouped: DataFrame | None = None) -> DataFrame:
    """The first ``n`` enriched rows in the total export order (all rows when ``n`` is None).

    A three-level top-n.  A plain sort-then-limit sends the top ``n`` of every
    partition to one task, ``partitions * n`` rows, which grows with the data.
    Here every partition first keeps its own top ``n``; those rows are hashed
    into ``fan_in`` partitions that again keep their top ``n``; the final merge
    then sees at most ``fan_in * n`` rows.  The global top ``n`` survives every
    level, and rows equal in all columns are interchangeable, so the result is
    the multiset a global sort would give.

    The order starts with the date. Where the same flights are at hand as :func:`grouped_flights`, their number per
    date tells which dates can be in the result, and only flights of these are joined and sorted.
    """
    order = export_order()
    if n is None:
        return enriched.orderBy(*order)
    if grouped is not None:
        enriched = flights_of_first_dates(enriched, grouped, n)
    level1 = first_rows_per_partition(enriched, order, n)
    level2 = first_rows_per_partition(level1.repartition(fan_in, *S.ENRICHED_COLUMNS), order, n)
    return level2.orderBy(*order).limit(n)


# ---------------------------------------------------------------- wider analytics

def rolling_airline_delay(enriched: DataFrame, days: int = 7) -> DataFrame:
    """Per airline and date: flights and mean delay over that date and the ``days``-1 before.

    Flights are pre-aggregated to (airline, date) first; the range window then
    runs over at most one row per airline-day.
    """
    daily = enriched.where(F.col("DATE").isNotNull()).groupBy("Airline_Name", "DATE").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("DEPARTURE_DELAY").alias("_s"))
    day_no = F.datediff(F.col("DATE"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("Airline_Name").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select(
        "Airline_Name", "DATE",
        F.sum("_n").over(w).cast("bigint").alias(f"flights_{days}d"),
        (F.sum("_s").over(w) / F.sum("_n").over(w)).alias(f"avg_departure_delay_{days}d"))


def airline_monthly_delay_rank(enriched: DataFrame) -> DataFrame:
    """Airlines ranked within each calendar month by mean departure delay (ties share)."""
    monthly = enriched.where(F.col("DATE").isNotNull()) \
        .groupBy(F.trunc("DATE", "month").alias("month"), "Airline_Name") \
        .agg(F.avg("DEPARTURE_DELAY").alias("avg_departure_delay"))
    w = Window.partitionBy("month").orderBy(F.desc("avg_departure_delay"))
    return monthly.withColumn("delay_rank", F.rank().over(w).cast("int"))


def airport_carrier_share(enriched: DataFrame) -> DataFrame:
    """Each airline's share of an airport's departures, ranked within the airport."""
    counts = enriched.groupBy("ORIGIN_AIRPORT", "Airline_Name").agg(F.count(F.lit(1)).alias("flights"))
    per_airport = Window.partitionBy("ORIGIN_AIRPORT")
    ranked = Window.partitionBy("ORIGIN_AIRPORT").orderBy(F.desc("flights"))
    return counts.select(
        "ORIGIN_AIRPORT", "Airline_Name", "flights",
        (F.col("flights") / F.sum("flights").over(per_airport)).alias("share"),
        F.rank().over(ranked).cast("int").alias("carrier_rank"))


def long_haul_share_by_airline(enriched: DataFrame) -> DataFrame:
    """How many of each airline's flights are long-haul, and their share."""
    agg = enriched.groupBy("Airline_Name").agg(
        F.count(F.lit(1)).alias("flights"),
        _count_if(F.col("IS_LONG_HAUL")).alias("long_haul"))
    return agg.withColumn("long_haul_share", F.col("long_haul") / F.col("flights"))


def day_part_delay_rates(enriched: DataFrame) -> DataFrame:
    """Per day part: early, on-time and late departures and the late share."""
    d = F.col("DEPARTURE_DELAY")
    agg = enriched.groupBy("DAY_PART").agg(
        F.count(F.lit(1)).alias("flights"), _count_if(d < 0).alias("early"),
        _count_if(d == 0).alias("on_time"), _count_if(d > 0).alias("late"))
    return agg.withColumn("late_share", F.col("late") / F.col("flights"))


def airport_day_counts(enriched: DataFrame) -> DataFrame:
    """Flights and cancelled flights per departure airport and date (dated rows only)."""
    return enriched.where(F.col("DATE").isNotNull()).groupBy("ORIGIN_AIRPORT", "DATE").agg(
        F.count(F.lit(1)).alias("flights"), _count_if(cancelled_flag()).alias("cancelled"))


def top_disrupted_airport_days(enriched: DataFrame, n: int | None = 20) -> DataFrame:
    """Airport-days with the most cancelled departures."""
    ranked = airport_day_counts(enriched).select("ORIGIN_AIRPORT", "DATE", "flights", "cancelled") \
        .orderBy(F.desc("cancelled"), F.desc("flights"), F.asc("ORIGIN_AIRPORT"), F.asc("DATE"))
    return ranked.limit(n) if n is not None else ranked


def diversion_rate_by_destination(enriched: DataFrame) -> DataFrame:
    """Share of operated flights to each destination that were diverted."""
    agg = operated_flights(enriched).groupBy("DESTINATION_AIRPORT").agg(
        F.count(F.lit(1)).alias("flights"), _count_if(F.col("DIVERTED") == 1).alias("diverted"))
    return agg.withColumn("diverted_share", F.col("diverted") / F.col("flights"))


def airline_scorecard(enriched: DataFrame) -> DataFrame:
    """One row per airline: flights, cancelled %, mean delay, on-time share, flying hours."""
    op = operated_flag()
    agg = enriched.groupBy("Airline_Name").agg(
        F.count(F.lit(1)).alias("flights"),
        _count_if(cancelled_flag()).alias("_cancelled"),
        F.avg("DEPARTURE_DELAY").alias("avg_departure_delay"),
        _count_if(op).alias("_operated"),
        _count_if(op & (F.col("ARRIVAL_DELAY") < ON_TIME_MINUTES)).alias("_on_time"),
        F.sum(F.when(F.col("CANCELLED") == 0, flight_hours_column())).alias("hours_in_flights"))
    return agg.select(
        "Airline_Name", "flights", percentage("_cancelled", "flights").alias("per_cancelled"),
        "avg_departure_delay",
        F.try_divide(F.col("_on_time").cast("double"), F.col("_operated").cast("double")).alias("on_time_share"),
        "hours_in_flights")


def airport_scorecard(enriched: DataFrame) -> DataFrame:
    """One row per departure airport: name, departures, cancelled %, mean delay, top airline.

    Two chained aggregations and no join: flights are first combined per
    (airport, airline), then per airport, where the top airline is the
    ``min`` of (negated count, name), so ties go to the smaller name.
    """
    per_carrier = enriched.groupBy("ORIGIN_AIRPORT", "Origin_Airport_Name", "Airline_Name").agg(
        F.count(F.lit(1)).alias("_n"), _count_if(cancelled_flag()).alias("_c"),
        F.sum("DEPARTURE_DELAY").alias("_s"))
    per_airport = per_carrier.groupBy("ORIGIN_AIRPORT", "Origin_Airport_Name").agg(
        F.sum("_n").cast("bigint").alias("departures"), F.sum("_c").cast("bigint").alias("_cancelled"),
        F.sum("_s").alias("_delay"),
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("Airline_Name").alias("name"))).alias("_top"))
    return per_airport.select(
        "ORIGIN_AIRPORT", "Origin_Airport_Name", "departures",
        percentage("_cancelled", "departures").alias("per_cancelled"),
        (F.col("_delay") / F.col("departures")).alias("avg_departure_delay"), F.col("_top.name").alias("top_airline"))


def flight_number_performance(enriched: DataFrame) -> DataFrame:
    """Per airline code and flight number: flights, cancellations, mean departure delay."""
    return enriched.groupBy("Airline_Code", "FLIGHT_NUMBER").agg(
        F.count(F.lit(1)).alias("flights"), _count_if(cancelled_flag()).alias("cancelled"),
        F.avg("DEPARTURE_DELAY").alias("avg_departure_delay"))


def route_performance(enriched: DataFrame) -> DataFrame:
    """Per directed route: flights, cancellations, mean departure and arrival delay."""
    return enriched.groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").agg(
        F.count(F.lit(1)).alias("flights"), _count_if(cancelled_flag()).alias("cancelled"),
        F.avg("DEPARTURE_DELAY").alias("avg_departure_delay"),
        F.avg(F.when(operated_flag(), F.col("ARRIVAL_DELAY"))).alias("avg_arrival_delay"))


def busiest_routes_top(enriched: DataFrame, n: int | None = 20) -> DataFrame:
    """Directed routes with the most operated flights."""
    ranked = operated_flights(enriched).groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT") \
        .agg(F.count(F.lit(1)).alias("flights")) \
        .orderBy(F.desc("flights"), F.asc("ORIGIN_AIRPORT"), F.asc("DESTINATION_AIRPORT"))
    return ranked.limit(n) if n is not None else ranked


def airport_traffic(enriched: DataFrame) -> DataFrame:
    """Departures, arrivals and movements per airport code, with a traffic rank.

    Both counts come from one pass: each flight emits (origin, 1, 0) and
    (destination, 0, 1).  The rank is a window over the aggregated result,
    which has one row per airport code appearing in the flights.
    """
    moves = enriched.select(F.explode(F.array(
        F.struct(F.col("ORIGIN_AIRPORT").alias("airport"), F.lit(1).alias("d"), F.lit(0).alias("a")),
        F.struct(F.col("DESTINATION_AIRPORT").alias("airport"), F.lit(0).alias("d"), F.lit(1).alias("a")),
    )).alias("m")).select("m.*")
    agg = moves.groupBy("airport").agg(F.sum("d").cast("bigint").alias("departures"),
                                       F.sum("a").cast("bigint").alias("arrivals"))
    agg = agg.withColumn("movements", F.col("departures") + F.col("arrivals"))
    return agg.withColumn("traffic_rank", F.rank().over(Window.orderBy(F.desc("movements"))).cast("int"))


def airline_on_time_rate(enriched: DataFrame) -> DataFrame:
    """Share of each airline's operated flights arriving less than 15 minutes late."""
    agg = enriched.where(operated_flag()).groupBy("Airline_Name").agg(
        F.count(F.lit(1)).alias("operated"),
        _count_if(F.col("ARRIVAL_DELAY") < ON_TIME_MINUTES).alias("on_time"))
    return agg.withColumn("on_time_share", F.col("on_time") / F.col("operated"))


def delay_cause_totals(enriched: DataFrame) -> DataFrame:
    """Minutes of arrival delay per airline split by the five recorded causes."""
    names = ["air_system_minutes", "security_minutes", "airline_minutes", "late_aircraft_minutes",
             "weather_minutes"]
    agg = enriched.groupBy("Airline_Name").agg(
        *[F.sum(c).alias(n) for c, n in zip(S.DELAY_CAUSES, names)])
    total = F.col(names[0])
    for n in names[1:]:
        total = total + F.col(n)
    return agg.withColumn("total_minutes", total)


def cancellation_reasons(enriched: DataFrame) -> DataFrame:
    """Cancelled flights per airline and reason, with the reason's share of the airline."""
    counts = enriched.where(cancelled_flag()).groupBy("Airline_Name", "CANCELLATION_REASON") \
        .agg(F.count(F.lit(1)).alias("cancelled"))
    w = Window.partitionBy("Airline_Name")
    return counts.withColumn("share", F.col("cancelled") / F.sum("cancelled").over(w))


def daily_airline_delay(enriched: DataFrame) -> DataFrame:
    """Daily flights and mean departure delay per airline (undated rows form a null date)."""
    return enriched.groupBy("DATE", "Airline_Name").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("DEPARTURE_DELAY").alias("avg_departure_delay"))


def monthly_airport_cancellation_rate(enriched: DataFrame) -> DataFrame:
    """Cancelled percentage per departure airport name and calendar month."""
    agg = enriched.where(F.col("DATE").isNotNull()) \
        .groupBy(F.trunc("DATE", "month").alias("month"), "Origin_Airport_Name") \
        .agg(F.count(F.lit(1)).alias("total"), _count_if(cancelled_flag()).alias("cancelled"))
    return agg.withColumn("per_cancelled", percentage("cancelled", "total"))


def day_of_week_delay(enriched: DataFrame) -> DataFrame:
    """Flights, mean departure delay and late share per day-of-week text."""
    agg = enriched.groupBy("DAY_OF_WEEK").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("DEPARTURE_DELAY").alias("avg_departure_delay"),
        _count_if(F.col("DEPARTURE_DELAY") > 0).alias("_late"))
    return agg.select("DAY_OF_WEEK", "flights", "avg_departure_delay",
                      (F.col("_late") / F.col("flights")).alias("late_share"))


def hourly_departure_profile(enriched: DataFrame) -> DataFrame:
    """Flights, cancellations and mean departure delay per departure hour value."""
    return enriched.groupBy("DEPARTURE_HOUR").agg(
        F.count(F.lit(1)).alias("flights"), _count_if(cancelled_flag()).alias("cancelled"),
        F.avg("DEPARTURE_DELAY").alias("avg_departure_delay"))


def city_pair_traffic(enriched: DataFrame) -> DataFrame:
    """Flights, cancellations and mean delay between cities, airports of a city merged."""
    return enriched.groupBy("Origin_City", "Destination_City").agg(
        F.count(F.lit(1)).alias("flights"), _count_if(cancelled_flag()).alias("cancelled"),
        F.avg("DEPARTURE_DELAY").alias("avg_departure_delay"))


# Margin of the strict "above" test: a share equal to mean + k * sd in exact
# arithmetic must not pass because the deviation's last bit rounded down.
ANOMALY_MARGIN = 1e-9


def disruption_anomaly_days(enriched: DataFrame, k: float = 3.0) -> DataFrame:
    """Airport-days whose cancelled share is more than ``k`` standard deviations above usual.

    Mean and population deviation are windows over the airport-day aggregate:
    one row per airport and date, so a window partition holds one airport's dates.
    """
    days = airport_day_counts(enriched).withColumn(
        "cancelled_share", F.col("cancelled") / F.col("flights"))
    w = Window.partitionBy("ORIGIN_AIRPORT")
    stats = days.withColumns({
        "airport_mean_share": F.avg("cancelled_share").over(w),
        "airport_sd": F.stddev_pop("cancelled_share").over(w),
    })
    return stats.where((F.col("airport_sd") > 0)
                       & (F.col("cancelled_share") > F.col("airport_mean_share") + F.lit(k) * F.col("airport_sd")
                          + F.lit(ANOMALY_MARGIN))) \
        .select("ORIGIN_AIRPORT", "DATE", "flights", "cancelled", "cancelled_share",
                "airport_mean_share", "airport_sd")


def route_on_time_rate(enriched: DataFrame) -> DataFrame:
    """Per directed route: operated flights and the share arriving less than 15 minutes late."""
    agg = enriched.where(operated_flag()).groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").agg(
        F.count(F.lit(1)).alias("operated"),
        _count_if(F.col("ARRIVAL_DELAY") < ON_TIME_MINUTES).alias("on_time"))
    return agg.withColumn("on_time_share", F.col("on_time") / F.col("operated"))


def airline_monthly_delay_change(enriched: DataFrame) -> DataFrame:
    """Per airline and calendar month: mean departure delay and its change from the airline's previous month.

    The previous month is the airline's latest earlier month present; the lag
    runs over the monthly aggregate, one row per airline and month.
    """
    monthly = enriched.where(F.col("DATE").isNotNull()) \
        .groupBy("Airline_Name", F.trunc("DATE", "month").alias("month")) \
        .agg(F.count(F.lit(1)).alias("flights"), F.avg("DEPARTURE_DELAY").alias("avg_departure_delay"))
    w = Window.partitionBy("Airline_Name").orderBy("month")
    prev = F.lag("avg_departure_delay").over(w)
    return monthly.select("Airline_Name", "month", "flights", "avg_departure_delay",
                          prev.alias("previous_avg_departure_delay"),
                          (F.col("avg_departure_delay") - prev).alias("change"))


def late_aircraft_delay_share(enriched: DataFrame) -> DataFrame:
    """Per departure airport: delay-cause minutes and the share caused by late inbound aircraft.

    A high share means delay arriving with the aircraft from earlier legs, not
    delay created at the airport itself.  Null when no cause minutes were recorded.
    """
    total = F.col(S.DELAY_CAUSES[0])
    for c in S.DELAY_CAUSES[1:]:
        total = total + F.col(c)
    agg = enriched.groupBy("ORIGIN_AIRPORT").agg(
        F.sum(total).alias("cause_minutes"), F.sum("LATE_AIRCRAFT_DELAY").alias("late_aircraft_minutes"))
    return agg.withColumn("late_aircraft_share",
                          F.when(F.col("cause_minutes") > 0, F.col("late_aircraft_minutes") / F.col("cause_minutes")))


def airline_delay_against_peers(enriched: DataFrame) -> DataFrame:
    """Per airline name: mean departure delay beside the usual one at the same airports and times of day.

    Flights are summed per airline, airport and day part; what is usual is then worked out over these sums.
    """
    cells = enriched.groupBy("Airline_Name", "ORIGIN_AIRPORT", "DAY_PART").agg(
        F.count(F.lit(1)).alias("flights"), F.sum("DEPARTURE_DELAY").alias("delay"))
    peers = Window.partitionBy("ORIGIN_AIRPORT", "DAY_PART")
    usual = F.sum("delay").over(peers) / F.sum("flights").over(peers)
    return cells.withColumn("usual", usual * F.col("flights")).groupBy("Airline_Name").agg(
        F.sum("flights").alias("flights"), (F.sum("delay") / F.sum("flights")).alias("avg_departure_delay"),
        (F.sum("usual") / F.sum("flights")).alias("usual_delay"))


def delay_totals_with_subtotals(enriched: DataFrame) -> DataFrame:
    """Flights and delay minutes by airline, airport and month, with every subtotal and the grand total.

    The flights are summed once at the finest level; the eight levels come from these sums.
    """
    by = ["Airline_Name", "Origin_Airport_Name", "month"]
    finest = enriched.withColumn("month", F.trunc("DATE", "month")).groupBy(*by).agg(
        F.count(F.lit(1)).alias("flights"), F.sum("DEPARTURE_DELAY").alias("delay_minutes"))
    totals = finest.cube(*by).agg(
        *[F.grouping(c).alias(f"all_{c}") for c in by], F.sum("flights").alias("flights"), F.sum("delay_minutes").alias("delay_minutes"))
    named = F.concat_ws(",", *[F.when(F.col(f"all_{c}") == 0, c) for c in by])
    level = F.when(named == "", "total").otherwise(named)
    return totals.select(level.alias("level"), *by, "flights", "delay_minutes")
