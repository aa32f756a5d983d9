"""Derived fields: percentage rounding, elapsed hours, day parts, long-haul flag, great-circle miles."""

import math

from pyspark.sql import functions as F

from flightline.functions import day_part, elapsed_hours, great_circle_miles, is_long_haul, percentage


def _one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_percentage_divides_then_scales_then_rounds(spark):
    # As doubles 23 / 160 * 100 is 14.374999..., which rounds to 14.37 (exactly it would be 14.38).
    assert _one(spark, percentage(F.lit(23), F.lit(160))) == 14.37
    assert _one(spark, percentage(F.lit(1), F.lit(3))) == 33.33
    assert _one(spark, percentage(F.lit(1), F.lit(0))) is None


def test_elapsed_hours(spark):
    cases = [(3, 5.0, 2.0), (21, 1.0, 4.0), (15, 0.0, 9.0), (8, 8.0, 0.0), (23, 22.0, 23.0)]
    for dep, arr, want in cases:
        assert _one(spark, elapsed_hours(F.lit(dep), F.lit(arr))) == want


def test_day_part_boundaries(spark):
    want = {0: "Night", 3: "Night", 4: "Morning", 8: "Morning", 9: "Daytime", 14: "Daytime", 15: "Evening",
            20: "Evening", 21: "Night", 23: "Night", 24: "Night", -1: "Night"}
    for hour, label in want.items():
        assert _one(spark, day_part(F.lit(hour))) == label
    assert _one(spark, day_part(F.lit(None).cast("int"))) == "Unknown"


def test_long_haul_is_true_or_null(spark):
    assert _one(spark, is_long_haul(F.lit(1000.0))) is None
    assert _one(spark, is_long_haul(F.lit(1000.5))) is True
    assert _one(spark, is_long_haul(F.lit(10.0), otherwise=False)) is False


def test_great_circle_miles(spark):
    # A quarter of the equator.
    got = _one(spark, great_circle_miles(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(90.0)))
    assert abs(got - math.pi / 2 * 3958.8) < 1e-6
    assert _one(spark, great_circle_miles(F.lit(10.0), F.lit(20.0), F.lit(10.0), F.lit(20.0))) == 0.0
