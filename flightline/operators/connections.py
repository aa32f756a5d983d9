"""Journeys of passengers: broken connections, earliest arrivals and waits after a cancellation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightline.session import stored


def missed_connections(legs: DataFrame, min_minutes: int = 30, max_minutes: int = 180) -> DataFrame:
    """Per airport and airline: planned connections between two aircraft, and how many of them were missed.

    A connection leaves ``min_minutes`` to ``max_minutes`` after the planned arrival and does not go back. Departures
    are dealt into spans of time as long as this range; an arrival looks into the one or two spans that it reaches,
    so the legs of a hub's day are not all paired with each other.
    """
    legs = stored(legs.where("AIRLINE IS NOT NULL").drop("FLIGHT_NUMBER", "REVISION"), "connecting-legs")
    span = max_minutes - min_minutes + 1
    cancelled = F.coalesce(F.col("CANCELLED") == 1, F.lit(False)).alias("cancelled")
    opens, closes = F.col("SCHEDULED_ARRIVAL") + min_minutes, F.col("SCHEDULED_ARRIVAL") + max_minutes
    arriving = legs.select(
        "DATE", "AIRLINE", F.col("DESTINATION_AIRPORT").alias("airport"), F.col("TAIL_NUMBER").alias("tail"), F.col("ORIGIN_AIRPORT").alias("origin"),
        opens.alias("opens"), closes.alias("closes"), "ACTUAL_ARRIVAL", cancelled,
        F.explode(F.sequence(F.floor(opens / span), F.floor(closes / span))).alias("span"))
    leaving = legs.select(
        "DATE", "AIRLINE", F.col("ORIGIN_AIRPORT").alias("airport"), "TAIL_NUMBER", "DESTINATION_AIRPORT", "SCHEDULED_DEPARTURE", "ACTUAL_DEPARTURE",
        cancelled.alias("also_cancelled"), F.floor(F.col("SCHEDULED_DEPARTURE") / span).alias("span"))
    pairs = arriving.join(leaving, ["DATE", "AIRLINE", "airport", "span"]).where(
        "SCHEDULED_DEPARTURE BETWEEN opens AND closes AND tail != TAIL_NUMBER AND origin != DESTINATION_AIRPORT")
    missed = F.when(F.col("cancelled") | F.col("also_cancelled"), True).otherwise(F.col("ACTUAL_DEPARTURE") - F.col("ACTUAL_ARRIVAL") < min_minutes)
    counted = pairs.withColumn("missed", missed).where("missed IS NOT NULL").groupBy("airport", "AIRLINE").agg(
        F.count("*").alias("connections"), F.count_if("missed").alias("missed"))
    return counted.withColumn("missed_share", F.col("missed") / F.col("connections"))


def busiest_origin(legs: DataFrame) -> str | None:
    """The airport that most legs leave from, the smaller code among equals; None without legs."""
    most = legs.groupBy("ORIGIN_AIRPORT").count().orderBy(F.desc("count"), "ORIGIN_AIRPORT").first()
    return most and most.ORIGIN_AIRPORT


def earliest_arrivals(legs: DataFrame, source: str | None = None, change_minutes: int = 30) -> DataFrame:
    """Per DATE and airport: the earliest minute that scheduled legs can bring a traveller there from ``source``.

    Starts with the legs that leave the source, by default the busiest origin. Each step then boards what leaves
    ``change_minutes`` or more after an arrival that the step before made earlier, and ends when no arrival gets
    earlier: after as many steps as the longest of the best journeys has legs. All dates advance together.
    """
    timetable = stored(legs.select("DATE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "SCHEDULED_DEPARTURE", "SCHEDULED_ARRIVAL"), "timetable")
    source = source or busiest_origin(timetable)
    boarded = timetable.where(F.col("ORIGIN_AIRPORT") == source)
    onward = timetable.where(F.col("ORIGIN_AIRPORT") != source).withColumnRenamed("ORIGIN_AIRPORT", "airport")
    known = None
    while True:
        offers = boarded.where(F.col("DESTINATION_AIRPORT") != source).select(
            "DATE", F.col("DESTINATION_AIRPORT").alias("airport"), F.col("SCHEDULED_ARRIVAL").alias("arrival_minute"), F.lit(None).cast("long").alias("before"))
        offers = offers if known is None else offers.union(known.select("DATE", "airport", "arrival_minute", F.col("arrival_minute").alias("before")))
        best = offers.groupBy("DATE", "airport").agg(F.min("arrival_minute").alias("arrival_minute"), F.min("before").alias("before"))
        known = stored(best, "earliest-arrivals")
        earlier = known.where("before IS NULL OR arrival_minute < before")
        if earlier.isEmpty():
            return known.drop("before")
        boarded = earlier.join(onward, ["DATE", "airport"]).where(F.col("SCHEDULED_DEPARTURE") >= F.col("arrival_minute") + change_minutes)


def cancelled_flight_alternatives(enriched: DataFrame) -> DataFrame:
    """Every cancelled flight with the hours until the next flown one on its route: any airline, and its own.

    Flown flights only matter by route, airline and hour, so they are reduced to these before the flights of a
    route are run through from the last to the first; equal cancelled flights are counted and written out at the end.
    """
    cancelled = F.col("CANCELLED") == 1
    route = ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]
    rows = enriched.where(F.col("DATE").isNotNull() & (cancelled | ((F.col("CANCELLED") == 0) & (F.col("DIVERTED") == 0))))
    rows = rows.select("DATE", "Airline_Code", F.when(cancelled, F.col("FLIGHT_NUMBER")).alias("FLIGHT_NUMBER"), *route, "DEPARTURE_HOUR", cancelled.alias("cancelled"))
    hours = F.datediff("DATE", F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.col("DEPARTURE_HOUR")
    distinct = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")).withColumn("back", -hours)
    flown = F.when(~F.col("cancelled"), -F.col("back"))
    later = Window.partitionBy(*route).orderBy("back").rangeBetween(Window.unboundedPreceding, -1)
    own = Window.partitionBy(*route, "Airline_Code").orderBy("back").rangeBetween(Window.unboundedPreceding, -1)
    waits = distinct.withColumns({"wait_hours": F.min(flown).over(later) + F.col("back"), "own_airline_wait_hours": F.min(flown).over(own) + F.col("back")})
    each = waits.where("cancelled").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return each.select("DATE", "Airline_Code", "FLIGHT_NUMBER", *route, "DEPARTURE_HOUR", "wait_hours", "own_airline_wait_hours")
