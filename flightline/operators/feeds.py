"""The flight file and the feed of flight times held against each other.

Both name a flight by date and aircraft; the file knows the departure hour, the feed the minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightline.operators.cleaning import fill_numeric_nulls
from flightline.operators.flight_times import LEG_KEY, hour_of

ROUTE = ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]


def disagreeing_legs(legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Legs that no flight row confirms: ``missing`` without a row for them, else ``differs``.

    A row confirms a leg when it has the same cancellation flag and departure delay, missing ones counting as 0.
    The flights are reduced to what is compared before the join, so repeated rows don't multiply.
    """
    known = ["DATE", "TAIL_NUMBER", *ROUTE, "DEPARTURE_HOUR"]
    filed = fill_numeric_nulls(flights.select(*known, "CANCELLED", "DEPARTURE_DELAY")).distinct()
    delay = F.coalesce(F.col("ACTUAL_DEPARTURE") - F.col("SCHEDULED_DEPARTURE"), F.lit(0))
    own = legs.select(*LEG_KEY, *ROUTE, hour_of("SCHEDULED_DEPARTURE").alias("DEPARTURE_HOUR"), F.coalesce("CANCELLED", F.lit(0)).alias("flag"), delay.alias("delay"))
    agrees = (F.col("flag") == F.col("CANCELLED")) & (F.col("delay") == F.col("DEPARTURE_DELAY"))
    judged = own.join(filed, known, "left").groupBy(*LEG_KEY, *ROUTE).agg(F.max(agrees).alias("agrees"))
    status = F.when(F.col("agrees").isNull(), "missing").otherwise("differs")
    return judged.where("agrees IS NULL OR NOT agrees").select(*LEG_KEY, *ROUTE, status.alias("status"))


def is_numeric_id(code: str) -> Column:
    """Whether an airport field holds a number instead of a code."""
    return (F.translate(code, "0123456789", "") == "") & (F.col(code) != "")


def airport_of_ids(flights: DataFrame, legs: DataFrame) -> DataFrame:
    """(id, code, votes): the airport that each numeric id of the flights stands for.

    Every pair of a flight and a leg with the same date, aircraft, flight number and hour votes for the leg's
    airports. Flights are counted before the join, so repeated rows add votes but no pairs.
    """
    known = ["DATE", "TAIL_NUMBER", "FLIGHT_NUMBER", "DEPARTURE_HOUR"]
    coded = flights.where(is_numeric_id("ORIGIN_AIRPORT") | is_numeric_id("DESTINATION_AIRPORT")).groupBy(*known, *ROUTE).agg(F.count("*").alias("flights"))
    filed = coded.withColumnsRenamed({"ORIGIN_AIRPORT": "from", "DESTINATION_AIRPORT": "to"})
    timed = legs.select("DATE", "TAIL_NUMBER", "FLIGHT_NUMBER", hour_of("SCHEDULED_DEPARTURE").alias("DEPARTURE_HOUR"), *ROUTE)
    ends = F.explode(F.array(F.struct(F.col("from").alias("id"), F.col("ORIGIN_AIRPORT").alias("code")),
                             F.struct(F.col("to").alias("id"), F.col("DESTINATION_AIRPORT").alias("code"))))
    votes = filed.join(timed, known).select("flights", ends.alias("end")).select("flights", "end.*").where(is_numeric_id("id"))
    counted = votes.groupBy("id", "code").agg(F.sum("flights").alias("votes"))
    best = F.min(F.struct((-F.col("votes")).alias("fewer"), F.col("code"))).alias("best")
    return counted.groupBy("id").agg(best).select("id", "best.code", (-F.col("best.fewer")).alias("votes"))


def with_airport_codes(flights: DataFrame, codes: DataFrame) -> DataFrame:
    """The flights with numeric airport ids replaced by their codes; ids without one stay."""
    out = flights
    for column in ROUTE:
        out = out.join(codes.select(F.col("id").alias(column), F.col("code").alias("_code")), column, "left")
        out = out.withColumn(column, F.coalesce("_code", column)).drop("_code")
    return out.select(*flights.columns)
