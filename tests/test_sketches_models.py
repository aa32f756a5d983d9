"""Approximate statistics within their bounds; models better than a constant on later months."""

import math

import numpy as np
from pyspark.sql import functions as F

from flightline.operators import models as M
from flightline.plans import models, sketches, tables


def test_quantiles_within_rank_bounds(spark, sf_small):
    enriched = tables.enrich_flights(spark, sf_small).toPandas()
    for row in sketches.delay_quantiles_by_airline(spark, sf_small).collect():
        v = np.sort(enriched[(enriched.Airline_Name == row.Airline_Name) & (enriched.CANCELLED == 0)]
                    .DEPARTURE_DELAY.values)
        n = len(v)
        assert n == row.flights
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = v[max(1, math.ceil((q - 0.01) * n)) - 1]
            hi = v[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= row[name] <= hi


def test_distinct_tails_within_five_percent(spark, sf_small):
    enriched = tables.enrich_flights(spark, sf_small).toPandas()
    for row in sketches.distinct_tails_by_airline_approx(spark, sf_small).collect():
        exact = enriched[enriched.Airline_Name == row.Airline_Name].TAIL_NUMBER.dropna().nunique()
        assert abs(row.distinct_tails - exact) <= 0.05 * exact


def test_cancellation_model_beats_constant(spark, sf_medium):
    scored = models.cancellation_model(spark, sf_medium)
    train, test = M.split_recent_months(tables.enrich_flights(spark, sf_medium))
    rate = train.agg(F.avg((F.col("CANCELLED") == 1).cast("double"))).first()[0]
    y, p = F.col("CANCELLED"), F.col("p_cancel")
    loss = scored.agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p)))).first()[0]
    base = scored.agg(F.avg(-(y * math.log(rate) + (1 - y) * math.log(1 - rate)))).first()[0]
    assert scored.count() == test.count()
    assert scored.where((p < 0) | (p > 1)).count() == 0
    assert loss < base


def test_delay_model_beats_constant(spark, sf_medium):
    scored = models.arrival_delay_model(spark, sf_medium)
    flown = tables.enrich_flights(spark, sf_medium).where("CANCELLED = 0 AND DIVERTED = 0")
    train, test = M.split_recent_months(flown)
    mean = train.agg(F.avg("ARRIVAL_DELAY")).first()[0]
    err = scored.agg(F.sqrt(F.avg(F.pow(F.col("ARRIVAL_DELAY") - F.col("predicted_delay"), 2)))).first()[0]
    base = scored.agg(F.sqrt(F.avg(F.pow(F.col("ARRIVAL_DELAY") - F.lit(mean), 2)))).first()[0]
    assert scored.count() == test.count()
    assert err < base
