"""The reading rules agree with a direct statement of their grammar on generated text."""

import datetime
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightline.functions.reading import read_date, read_double, read_int

WS = " \t\n\r\f\v"
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
WHOLE = re.compile(r"[+-]?[0-9]+(\.0*)?")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")

# Text built from the characters that matter to the rules, plus a few that must be refused.
ALPHABET = "0123456789+-.eE xXdfN aInity/" + "\t"
TEXT = st.text(alphabet=ALPHABET, max_size=12)
DATES = st.builds(lambda y, m, d, pad: f"{pad}{y:04d}-{m:02d}-{d:02d}{pad}",
                  st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["", " ", "\t"]))


def expect_double(text):
    s = text.strip(WS)
    if DECIMAL.fullmatch(s):
        return float(s)
    return math.nan if s == "NaN" else None


def expect_int(text):
    s = text.strip(WS)
    if not WHOLE.fullmatch(s):
        return None
    v = int(s.split(".")[0])
    return v if -2**31 <= v < 2**31 else None


def expect_date(text):
    s = text.strip(WS)
    if not DATE.fullmatch(s):
        return None
    try:
        return datetime.date(int(s[:4]), int(s[5:7]), int(s[8:]))
    except ValueError:
        return None


def _read(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=80))
def test_numbers_follow_the_grammar(spark, values):
    for got, v in zip(_read(spark, read_double, values), values):
        assert _same(got, expect_double(v)), v
    for got, v in zip(_read(spark, read_int, values), values):
        assert got == expect_int(v), v


@SETTINGS
@given(st.lists(st.one_of(DATES, TEXT), min_size=1, max_size=80))
def test_dates_are_real_calendar_days(spark, values):
    for got, v in zip(_read(spark, read_date, values), values):
        assert got == expect_date(v), v
