"""Comparison helpers for the tests."""

from __future__ import annotations

import math

import duckdb


def duck(data_dir: str):
    """A DuckDB connection with the raw tables of ``data_dir`` as views."""
    con = duckdb.connect()
    for t in ["flights", "flight_times", "airports", "airlines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def sql_rows(con, sql):
    res = con.execute(sql)
    return [d[0] for d in res.description], [tuple(r) for r in res.fetchall()]


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def values_equal(u, v, rel=1e-9) -> bool:
    if isinstance(u, float) and isinstance(v, float):
        if math.isnan(u) and math.isnan(v):
            return True
        return abs(u - v) <= rel * max(1.0, abs(u), abs(v))
    return u == v


def rows_equal(got, want, ordered=False) -> bool:
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    return len(got) == len(want) and all(
        len(a) == len(b) and all(values_equal(x, y) for x, y in zip(a, b)) for a, b in zip(got, want))


def frame_rows(df):
    return [tuple(r) for r in df.collect()]
