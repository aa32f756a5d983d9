"""Cleaning of the typed inputs.

Flights: keep one copy of identical typed rows, drop blank rows, zero-fill
numbers.  The order matters: rows that differ only by null versus 0 both
survive deduplication and become identical after the fill.

Lookups: drop rows with any null, then keep one deterministic row per code, the
smallest by the remaining columns in schema order.  That choice is an
aggregation (``min`` of a struct) rather than a sorted window, so it runs with a
map-side partial aggregate and never sorts the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightline import schema as S


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each group of identical rows (null equals null).

    ``distinct`` plans as a partial aggregate before the shuffle, so a group of
    copies holding a large share of the table collapses on the map side.
    """
    return df.distinct()


def _cheap_first(df: DataFrame, cols: list[str]) -> list[str]:
    """Text columns first: Spark pushes this test below the typing projection,
    where a text column's null test is free and a typed column's repeats its
    parse; with short-circuit evaluation the parse then runs only for the rare
    rows whose text keys are all missing."""
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    return sorted(cols, key=lambda c: types.get(c) != "string")


def drop_blank_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop a row only when every one of ``cols`` is null; partly empty rows stay."""
    cols = _cheap_first(df, cols or S.BLANK_TEST_COLUMNS)
    return df.where(~F.expr(" AND ".join(f"`{c}` IS NULL" for c in cols)))


def is_blank(cols: list[str] | None = None):
    """Column that is true when every one of ``cols`` is null."""
    cols = cols or S.BLANK_TEST_COLUMNS
    return F.expr(" AND ".join(f"`{c}` IS NULL" for c in cols))


def fill_numeric_nulls(df: DataFrame, value: float = 0, day_of_week_fill: str | None = "0",
                       cols: list[str] | None = None) -> DataFrame:
    """Set null and NaN to ``value`` in numeric columns; optionally fill ``DAY_OF_WEEK``.

    Dates and the other text columns stay null.  One projection, no shuffle.
    """
    numeric = {f.name for f in df.schema.fields
               if f.dataType.typeName() in ("integer", "long", "double", "float", "short")}
    targets = set(cols) if cols is not None else numeric
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in targets and f.name in numeric:
            if f.dataType.typeName() in ("double", "float"):
                c = F.coalesce(F.nanvl(c, F.lit(float(value))), F.lit(float(value)))
            else:
                c = F.coalesce(c, F.lit(int(value)))
            c = c.cast(f.dataType)
        elif f.name == "DAY_OF_WEEK" and day_of_week_fill is not None:
            c = F.coalesce(c, F.lit(day_of_week_fill))
        out.append(c.alias(f.name))
    return df.select(*out)


def clean_flights(typed_flights: DataFrame) -> DataFrame:
    """Deduplicate, drop blank rows and zero-fill typed flights, in that order."""
    return fill_numeric_nulls(drop_blank_rows(dedupe_rows(typed_flights)))


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop every row with a null in any column; NaN is a value, not a null."""
    complete = F.lit(True)
    for name in df.columns:
        complete = complete & F.col(f"`{name}`").isNotNull()
    return df.where(complete)


def dedupe_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the smallest row by the other columns in schema order.

    Text compares by code point (Spark compares UTF-8 bytes, which orders the
    same way).  Written as ``min(struct(...))`` per key so the choice is
    deterministic and uses a partial aggregate, not a sort.
    """
    rest = [c for c in df.columns if c not in keys]
    best = F.min(F.struct(*[F.col(f"`{c}`") for c in rest])).alias("_best")
    agg = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(best)
    return agg.select(*[F.col(f"`{k}`") for k in keys], *[F.col(f"_best.`{c}`").alias(c) for c in rest]) \
        .select(*df.columns)


def clean_dimension(df: DataFrame, key: str = "IATA_CODE") -> DataFrame:
    """Drop incomplete lookup rows, then keep one deterministic row per code."""
    return dedupe_by_key(drop_incomplete_rows(df), [key])
