"""Reading rules: how delivered text becomes typed values."""

import datetime
import math

from pyspark.sql import functions as F

from flightline.functions.reading import read_date, read_double, read_int, read_string
from flightline.sources.files import apply_types


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_doubles(spark):
    got = _apply(spark, read_double, ["-3.0", "1587", " 7", "NaN", "N/A", "unknown", "", None, "1e3", ".5", "7."])
    assert got[:3] == [-3.0, 1587.0, 7.0]
    assert math.isnan(got[3])
    assert got[4:8] == [None, None, None, None]
    assert got[8:] == [1000.0, 0.5, 7.0]


def test_ints(spark):
    got = _apply(spark, read_int, ["7", "7.0", " 7", "7.5", "x", "", None, "-2", "99999999999", "24"])
    assert got == [7, 7, 7, None, None, None, None, -2, None, 24]


def test_dates(spark):
    got = _apply(spark, read_date, ["2025-03-14", "2025-02-30", "2025-13-01", "2025/03/14", " 2025-01-02", "",
                                    None, "2025-3-4"])
    assert got == [datetime.date(2025, 3, 14), None, None, None, datetime.date(2025, 1, 2), None, None, None]


def test_strings_kept_exactly(spark):
    values = [" ab ", "Zürich", "x" * 210, None, "ap1 "]
    assert _apply(spark, read_string, values) == values


def test_surrounding_white_space_of_any_kind(spark):
    assert _apply(spark, read_int, ["\t7\n", "7\r", " \t-3.0 "]) == [7, 7, -3]
    assert _apply(spark, read_double, ["\t1.5\n", "1 .5", "\t"]) == [1.5, None, None]
    assert _apply(spark, read_date, ["\n2025-03-14\t"]) == [datetime.date(2025, 3, 14)]


def test_cast_only_spellings_are_rejected(spark):
    assert _apply(spark, read_double, ["7d", "1.0f", "Infinity", "-inf", "0x1p3", "+.5", "-5.", "1.5E-3"]) == \
        [None, None, None, None, None, 0.5, -5.0, 0.0015]
    assert _apply(spark, read_int, ["-5.", ".0", "+", "7.0.0", "1e3", "7.00"]) == [-5, None, None, None, None, 7]


def test_typing_keeps_generated_methods_compilable(spark):
    key = "spark.sql.codegen.hugeMethodLimit"
    raw = spark.createDataFrame([("7",)], "CANCELLED string")
    before = spark.conf.get(key, None)
    try:
        spark.conf.unset(key)
        apply_types(raw, [("CANCELLED", "int")])
        assert spark.conf.get(key) == "8000"
        spark.conf.set(key, "9000")  # a session's own choice stays
        apply_types(raw, [("CANCELLED", "int")])
        assert spark.conf.get(key) == "9000"
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)
