"""Aircraft rotations: the sequence of legs an aircraft flies within one day.

Legs are distinct (tail, date, hour, origin, destination).  Windows run
partitioned by (tail, date) over the deduplicated legs, so a window partition
is bounded by the distinct hours and routes of one aircraft-day even when a
junk tail number carries a large share of the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightline.functions.derived import elapsed_hours

LEG_KEYS = ["TAIL_NUMBER", "DATE", "DEPARTURE_HOUR", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]


def number_legs(legs: DataFrame) -> DataFrame:
    """Add ``leg_number`` and ``previous_destination`` to distinct legs (plus any extra columns).

    ``leg_number`` is 1 plus the number of legs of the aircraft-day at a smaller
    hour (legs at one hour share it); ``previous_destination`` is the smallest
    destination among legs at the largest smaller hour.
    """
    by_hour = Window.partitionBy("TAIL_NUMBER", "DATE").orderBy("DEPARTURE_HOUR")
    # Rows at the same hour (a zero-width range) and rows at earlier hours: both
    # frames share the aircraft-day partitioning, so one shuffle serves all windows.
    same_hour = by_hour.rangeBetween(0, 0)
    before = by_hour.rangeBetween(Window.unboundedPreceding, -1)
    return legs.withColumn("_hour_min_dest", F.min("DESTINATION_AIRPORT").over(same_hour)) \
        .withColumn("leg_number", F.rank().over(by_hour).cast("int")) \
        .withColumn("previous_destination", F.last("_hour_min_dest").over(before)) \
        .drop("_hour_min_dest")


def aircraft_rotation_legs(enriched: DataFrame) -> DataFrame:
    """One row per distinct leg with its number in the aircraft's day and the previous arrival."""
    legs = enriched.where(F.col("TAIL_NUMBER").isNotNull() & F.col("DATE").isNotNull()) \
        .select(*LEG_KEYS).distinct()
    return number_legs(legs).select(*LEG_KEYS, "leg_number", "previous_destination")


def rotation_breaks(rotation_legs: DataFrame) -> DataFrame:
    """Legs not leaving from where the same aircraft's previous leg that day arrived."""
    return rotation_legs.where(F.col("previous_destination").isNotNull()
                               & (F.col("previous_destination") != F.col("ORIGIN_AIRPORT")))


def delay_by_leg_number(enriched: DataFrame) -> DataFrame:
    """Mean departure delay by leg position in the aircraft's day.

    Flights are first aggregated to their leg (row count, operated count, delay
    sum), the legs numbered, and the leg statistics summed per leg number, so
    no flight row is joined back to its leg.
    """
    legs = enriched.where(F.col("TAIL_NUMBER").isNotNull() & F.col("DATE").isNotNull()) \
        .groupBy(*LEG_KEYS).agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(F.col("CANCELLED") == 0).cast("bigint").alias("_operated"),
            F.sum(F.when(F.col("CANCELLED") == 0, F.col("DEPARTURE_DELAY"))).alias("_delay"))
    numbered = number_legs(legs)
    agg = numbered.groupBy("leg_number").agg(
        F.sum("_rows").cast("bigint").alias("flights"), F.sum("_operated").cast("bigint").alias("operated"),
        F.sum("_delay").alias("_delay"))
    return agg.select("leg_number", "flights", "operated",
                      F.try_divide(F.col("_delay"), F.col("operated").cast("double")).alias("avg_departure_delay"))


def tail_utilization(enriched: DataFrame) -> DataFrame:
    """Per aircraft: flights, operated flights, active days, miles and flying hours."""
    op = F.col("CANCELLED") == 0
    return enriched.where(F.col("TAIL_NUMBER").isNotNull()).groupBy("TAIL_NUMBER").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(op).cast("bigint").alias("operated"),
        F.count_distinct("DATE").alias("days"),
        F.sum(F.when(op, F.col("DISTANCE"))).alias("distance_miles"),
        F.sum(F.when(op, elapsed_hours("DEPARTURE_HOUR", "ARRIVAL_HOUR"))).alias("flight_hours"))


LATE_MINUTES = 15.0


def inbound_delay_propagation(enriched: DataFrame) -> DataFrame:
    """Per departure airport: how much delay aircraft bring in and carry into the next departure.

    Flown flights (neither cancelled nor diverted) with a tail number and date
    are first aggregated to legs (mean departure and arrival delay per leg).
    A leg's inbound delay is the largest arrival delay among the same
    aircraft's legs that day at the largest earlier departure hour.  Per origin
    airport, over legs with an inbound leg: their count, the mean inbound
    arrival delay, the mean departure delay, how many arrived late inbound
    (15 minutes or more), how many of those also departed late, and that
    share (null when no inbound leg was late).
    """
    flown = enriched.where(F.col("TAIL_NUMBER").isNotNull() & F.col("DATE").isNotNull()
                           & (F.col("CANCELLED") == 0) & (F.col("DIVERTED") == 0))
    legs = flown.groupBy(*LEG_KEYS).agg(F.avg("DEPARTURE_DELAY").alias("_dep"),
                                        F.avg("ARRIVAL_DELAY").alias("_arr"))
    by_hour = Window.partitionBy("TAIL_NUMBER", "DATE").orderBy("DEPARTURE_HOUR")
    same_hour = by_hour.rangeBetween(0, 0)
    before = by_hour.rangeBetween(Window.unboundedPreceding, -1)
    with_inbound = legs.withColumn("_hour_arr", F.max("_arr").over(same_hour)) \
        .withColumn("_inbound", F.last("_hour_arr").over(before)) \
        .where(F.col("_inbound").isNotNull())
    late_in = F.col("_inbound") >= LATE_MINUTES
    agg = with_inbound.groupBy("ORIGIN_AIRPORT").agg(
        F.count(F.lit(1)).alias("legs"),
        F.avg("_inbound").alias("avg_inbound_arrival_delay"),
        F.avg("_dep").alias("avg_departure_delay"),
        F.count_if(late_in).cast("bigint").alias("late_inbound"),
        F.count_if(late_in & (F.col("_dep") >= LATE_MINUTES)).cast("bigint").alias("late_inbound_late_departure"))
    return agg.withColumn("propagation_rate", F.try_divide(
        F.col("late_inbound_late_departure").cast("double"), F.col("late_inbound").cast("double")))
