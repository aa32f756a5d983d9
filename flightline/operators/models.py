"""Models learned from schedule facts: the chance of cancellation and the arrival delay.

Features are only what is known before departure: airline code, origin and
destination airport, month and weekday of the flight date, scheduled
departure hour (all one-hot encoded) and distance.  Rows are split by time:
the last ``test_months`` calendar months present are scored, the earlier
months train.  Training and scoring are Spark ML pipelines, so fitting is a
distributed gradient aggregation and scoring a per-row projection.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightline.operators.flight_times import turnarounds
from flightline.session import stored

CATEGORICAL = ["Airline_Code", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "_month", "_weekday", "_hour"]
ID_COLUMNS = ["DATE", "Airline_Code", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DEPARTURE_HOUR"]


def schedule_features(df: DataFrame) -> DataFrame:
    """Add the text-valued schedule features and a scaled distance."""
    return df.withColumns({
        "_month": F.month("DATE").cast("string"),
        "_weekday": (F.weekday("DATE") + 1).cast("string"),
        "_hour": F.col("DEPARTURE_HOUR").cast("string"),
        "_distance": F.col("DISTANCE") / F.lit(1000.0),
    })


def split_recent_months(df: DataFrame, test_months: int = 3) -> tuple[DataFrame, DataFrame]:
    """(train, test): test rows are dated in the last ``test_months`` calendar months present.

    Months without rows don't count. Raises ValueError if no earlier month is left to learn from.
    """
    dated = df.where(F.col("DATE").isNotNull())
    months = dated.select(F.trunc("DATE", "month").alias("month")).distinct().orderBy(F.desc("month")).limit(test_months + 1)
    recent = [row.month for row in months.collect()]
    if len(recent) <= test_months:
        raise ValueError(f"learning needs flights from before the last {test_months} months with flights")
    cutoff = F.lit(recent[test_months - 1])
    return dated.where(F.col("DATE") < cutoff), dated.where(F.col("DATE") >= cutoff)


# Held-out checks showed cancellations carry a stable airline effect while airport,
# hour and weekday effects do not carry over to later months (bad-weather days
# hit airports at random), so the cancellation model uses the airline only.
CANCELLATION_CATEGORICAL = ["Airline_Code"]


def _feature_stages(categorical: list[str] = CATEGORICAL) -> list:
    idx = [f"{c}_idx" for c in categorical]
    vec = [f"{c}_vec" for c in categorical]
    return [
        StringIndexer(inputCols=categorical, outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
        VectorAssembler(inputCols=vec + ["_distance"], outputCol="features"),
    ]


def cancellation_model(enriched: DataFrame, test_months: int = 3, reg: float = 0.01) -> DataFrame:
    """Learn P(cancelled) on earlier months and score the last ``test_months`` months.

    Returns one row per test row with its identifying columns, the label and ``p_cancel``.
    """
    needed = stored(enriched.select(*ID_COLUMNS, "DISTANCE", "CANCELLED"), "cancellation-rows")
    data = schedule_features(needed).withColumn("label", (F.col("CANCELLED") == 1).cast("double"))
    train, test = split_recent_months(data, test_months)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100)
    model = Pipeline(stages=_feature_stages(CANCELLATION_CATEGORICAL) + [lr]).fit(train)
    scored = model.transform(test)
    return scored.select(*ID_COLUMNS, "CANCELLED",
                         vector_to_array("probability")[1].alias("p_cancel"))


def arrival_delay_model(enriched: DataFrame, test_months: int = 3, reg: float = 0.01) -> DataFrame:
    """Learn arrival delay of flown flights on earlier months and predict the last months.

    Only flights neither cancelled nor diverted have an arrival delay to learn.
    """
    flown = enriched.where((F.col("CANCELLED") == 0) & (F.col("DIVERTED") == 0))
    needed = stored(flown.select(*ID_COLUMNS, "DISTANCE", "ARRIVAL_DELAY"), "arrival-delay-rows")
    data = schedule_features(needed).withColumn("label", F.col("ARRIVAL_DELAY"))
    train, test = split_recent_months(data, test_months)
    lin = LinearRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100,
                           predictionCol="predicted_delay")
    model = Pipeline(stages=_feature_stages() + [lin]).fit(train)
    return model.transform(test).select(*ID_COLUMNS, "ARRIVAL_DELAY", "predicted_delay")


GROUND_MINUTES = [0, 15, 30, 45, 60, 90, 120]  # ground times below which an aircraft may leave late


def next_departure_delay_model(legs: DataFrame, test_months: int = 3, reg: float = 0.01) -> DataFrame:
    """Predict how late an aircraft leaves again, once its inbound leg has landed.

    What counts most is the time left until the planned departure. Its effect bends: below the time that a
    turnaround takes, each minute less is a minute of delay. So the shortfall below several ground times enters,
    beside the delays of the inbound leg and the hour. Learns from earlier months and predicts the last ones.
    """
    turned = turnarounds(legs).where("ACTUAL_DEPARTURE IS NOT NULL").select(
        "DATE", "TAIL_NUMBER", "SCHEDULED_DEPARTURE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
        (F.col("ACTUAL_DEPARTURE") - F.col("SCHEDULED_DEPARTURE")).alias("departure_delay"),
        (F.col("SCHEDULED_DEPARTURE") - F.col("inbound.ACTUAL_ARRIVAL")).alias("left"),
        (F.col("inbound.ACTUAL_ARRIVAL") - F.col("inbound.SCHEDULED_ARRIVAL")).cast("double").alias("inbound_arrival_delay"),
        F.coalesce(F.col("inbound.ACTUAL_DEPARTURE") - F.col("inbound.SCHEDULED_DEPARTURE"), F.lit(0)).cast("double").alias("inbound_departure_delay"))
    rows = stored(turned, "turnarounds")
    shortfalls = {f"short_of_{m}": F.greatest(F.lit(m) - F.col("left"), F.lit(0)).cast("double") for m in GROUND_MINUTES}
    data = rows.withColumns(shortfalls | {"hour": F.pmod(F.col("SCHEDULED_DEPARTURE") / 60, F.lit(24.0))})
    train, test = split_recent_months(data, test_months)
    features = VectorAssembler(inputCols=[*shortfalls, "inbound_arrival_delay", "inbound_departure_delay", "hour"], outputCol="features")
    line = LinearRegression(featuresCol="features", labelCol="departure_delay", regParam=reg, predictionCol="predicted_delay")
    model = Pipeline(stages=[features, line]).fit(train)
    return model.transform(test).select("DATE", "TAIL_NUMBER", "SCHEDULED_DEPARTURE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "departure_delay", "predicted_delay")
