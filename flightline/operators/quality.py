"""Data-quality checks over the raw and typed inputs.

Each check is one or two aggregations producing a small report; wide reports
(one count per column or per rule) are computed in a single pass and reshaped
to rows with ``stack``, so a check never scans the input more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightline import schema as S
from flightline.functions.derived import great_circle_miles
from flightline.functions.reading import read_as
from flightline.operators import cleaning
from flightline.sources.files import apply_types


def _lit_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _stack(df: DataFrame, rows: list[list[str]], names: list[str]) -> DataFrame:
    """Unpivot one wide row into ``len(rows)`` rows using SQL ``stack``."""
    args = ", ".join(", ".join(r) for r in rows)
    return df.selectExpr(f"stack({len(rows)}, {args}) AS ({', '.join(names)})")


def row_count(df: DataFrame) -> DataFrame:
    """A one-row frame with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def schema_conformance(raw: DataFrame, fields: list[tuple[str, str]], table_name: str) -> DataFrame:
    """Per column: target type, missing values and values the reading rules turn to null.

    A value already stored with its target type never fails.
    """
    present = {f.name: f.dataType for f in raw.schema.fields}
    aggs = []
    for name, type_name in fields:
        if name in present:
            src = F.col(f"`{name}`")
            typed = read_as(src, type_name, present[name])
            aggs.append(F.count_if(src.isNull()).cast("bigint").alias(f"n_{name}"))
            aggs.append(F.count_if(src.isNotNull() & typed.isNull()).cast("bigint").alias(f"f_{name}"))
        else:
            aggs.append(F.count(F.lit(1)).cast("bigint").alias(f"n_{name}"))
            aggs.append(F.lit(0).cast("bigint").alias(f"f_{name}"))
    wide = raw.agg(*aggs)
    rows = [[_lit_str(table_name), _lit_str(n), _lit_str(t), f"`n_{n}`", f"`f_{n}`"] for n, t in fields]
    return _stack(wide, rows, ["table_name", "column_name", "target_type", "null_count", "cast_failures"])


def cleaning_funnel(stages: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Row count of each named stage as ``(table_name, stage, row_count)``.

    Stages are counted as separate aggregations and unioned; each count is a
    partial aggregate with a one-row shuffle.
    """
    parts = [row_count(df).select(F.lit(t).alias("table_name"), F.lit(s).alias("stage"), "row_count")
             for t, s, df in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_keys(clean_flights: DataFrame, clean_airports: DataFrame, clean_airlines: DataFrame,
                broadcast=None) -> DataFrame:
    """Flight key values matching no lookup code, per role, with how many flights carry each.

    One pass over the flights: left joins against the (broadcast) lookup keys
    flag each role's match, every unmatched role becomes one ``(role, code)``
    row, and one grouped count (combined map-side) finishes.  A null value
    matches nothing and is reported with a null code.
    """
    bc = broadcast or (lambda d: d)
    ap = bc(clean_airports.select(F.col("IATA_CODE").alias("_ap")))
    o, d = ap.alias("_o"), ap.alias("_d")
    al = bc(clean_airlines.select(F.col("IATA_CODE").alias("_al")))
    flagged = clean_flights.select("ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "AIRLINE") \
        .join(o, F.col("ORIGIN_AIRPORT") == F.col("_o._ap"), "left") \
        .join(d, F.col("DESTINATION_AIRPORT") == F.col("_d._ap"), "left") \
        .join(al, F.col("AIRLINE") == F.col("_al"), "left")

    def role(name: str, code: str, key: str):
        return F.when(F.col(key).isNull(), F.struct(F.lit(name).alias("role"), F.col(code).alias("code")))

    misses = F.array(role("origin", "ORIGIN_AIRPORT", "_o._ap"),
                     role("destination", "DESTINATION_AIRPORT", "_d._ap"),
                     role("airline", "AIRLINE", "_al"))
    rows = flagged.select(F.explode(F.filter(misses, lambda m: m.isNotNull())).alias("m")).select("m.*")
    return rows.groupBy("role", "code").agg(F.count(F.lit(1)).alias("flights"))


def duplicate_flight_rows(typed_flights: DataFrame) -> DataFrame:
    """Groups of identical typed rows with at least two members, with their size."""
    cols = [F.col(f"`{c}`") for c in typed_flights.columns]
    return typed_flights.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")) \
        .where(F.col("copies") >= 2)


def conflicting_flight_reports(typed_flights: DataFrame, identity: list[str] | None = None) -> DataFrame:
    """Identities reported with two or more distinct versions of the full row.

    Two aggregations and no join: rows are first counted per full version (a
    map-side combined group-by), then versions are counted per identity.
    """
    identity = identity or S.FLIGHT_IDENTITY
    versions = typed_flights.groupBy(*typed_flights.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_identity = versions.groupBy(*identity).agg(
        F.sum("_copies").cast("bigint").alias("reports"), F.count(F.lit(1)).alias("versions"))
    return per_identity.where(F.col("versions") >= 2)


def conflicting_dimension_codes(raw: DataFrame, clean: DataFrame, name_column: str,
                                table_name: str) -> DataFrame:
    """Lookup codes arriving with two or more distinct rows, and the name cleaning keeps."""
    variants = raw.distinct().groupBy("IATA_CODE").agg(F.count(F.lit(1)).alias("variants")) \
        .where(F.col("variants") >= 2)
    kept = clean.select("IATA_CODE", F.col(name_column).alias("kept_name"))
    return variants.join(kept, "IATA_CODE", "left").select(
        F.lit(table_name).alias("table_name"), "IATA_CODE", "variants", "kept_name")


def read_failures(raw: DataFrame, fields: list[tuple[str, str]]) -> Column:
    """Comma-joined names (input order) of columns whose non-null text fails its reading rule."""
    present = {f.name: f.dataType for f in raw.schema.fields}
    flags = []
    for name, type_name in fields:
        if type_name == "string" or name not in present:
            continue
        src = F.col(f"`{name}`")
        failed = src.isNotNull() & read_as(src, type_name, present[name]).isNull()
        flags.append(F.when(failed, F.lit(name)))
    return F.concat_ws(",", *flags)


def quarantine_flights(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw flight rows into (accepted typed rows, quarantined raw rows with a reason).

    A row is quarantined as ``blank`` when its six key fields are all missing,
    otherwise when some present value fails its reading rule; the reason then
    names the failing columns.  Accepted plus quarantined is every input row.
    """
    blank = F.expr(" AND ".join(f"`{c}` IS NULL" for c in S.BLANK_TEST_COLUMNS))
    failures = read_failures(raw, S.FLIGHT_TYPES)
    reason = F.when(blank, F.lit("blank")).when(failures != "", failures)
    flagged = raw.select(*[F.col(f"`{c}`") for c in S.FLIGHT_COLUMNS], reason.alias("reason"))
    quarantined = flagged.where(F.col("reason").isNotNull())
    accepted = apply_types(flagged.where(F.col("reason").isNull()).drop("reason"), S.FLIGHT_TYPES)
    return accepted, quarantined


def delay_cause_consistency(clean_flights: DataFrame, min_delay: float = 15.0) -> DataFrame:
    """Operated flights arriving late whose five causes do not add up to the arrival delay."""
    total = F.col(S.DELAY_CAUSES[0])
    for c in S.DELAY_CAUSES[1:]:
        total = total + F.col(c)
    late = clean_flights.where((F.col("CANCELLED") == 0) & (F.col("DIVERTED") == 0)
                               & (F.col("ARRIVAL_DELAY") >= min_delay))
    return late.select("DATE", "AIRLINE", "FLIGHT_NUMBER", "TAIL_NUMBER", "ORIGIN_AIRPORT",
                       "DESTINATION_AIRPORT", "ARRIVAL_DELAY", total.alias("cause_sum")) \
        .where(F.col("cause_sum") != F.col("ARRIVAL_DELAY"))


# Cancellation reasons named in the data dictionary: airline, weather, air system, security.
CANCELLATION_REASON_CODES = ["A", "B", "C", "D"]


def flight_rule_violations(typed_flights: DataFrame) -> DataFrame:
    """Rows breaking each field rule of the data dictionary, one row per rule.

    A null makes a test false unless the rule says otherwise.
    """
    reason, cancelled = F.col("CANCELLATION_REASON"), F.col("CANCELLED")
    dep, arr = F.col("DEPARTURE_HOUR"), F.col("ARRIVAL_HOUR")
    iso_weekday = (F.weekday("DATE") + 1).cast("string")
    rules = [
        ("cancelled_without_reason", (cancelled == 1) & reason.isNull()),
        ("reason_not_cancelled", reason.isNotNull() & (cancelled.isNull() | (cancelled != 1))),
        ("reason_unknown", reason.isNotNull() & ~reason.isin(*CANCELLATION_REASON_CODES)),
        ("hour_out_of_range", F.coalesce((dep < 0) | (dep > 23), F.lit(False))
         | F.coalesce((arr < 0) | (arr > 23), F.lit(False))),
        ("same_origin_destination", F.col("ORIGIN_AIRPORT") == F.col("DESTINATION_AIRPORT")),
        ("day_of_week_mismatch", F.col("DATE").isNotNull() & F.col("DAY_OF_WEEK").isNotNull()
         & (F.col("DAY_OF_WEEK") != iso_weekday)),
    ]
    wide = typed_flights.agg(*[F.count_if(F.coalesce(t, F.lit(False))).cast("bigint").alias(n)
                               for n, t in rules])
    return _stack(wide, [[_lit_str(n), f"`{n}`"] for n, _ in rules], ["rule", "violations"])


def route_distance_check(enriched: DataFrame) -> DataFrame:
    """Per route: flights, stated distance range and great-circle miles between the airports."""
    g = enriched.groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "Origin_Latitude", "Origin_Longitude",
                         "Destination_Latitude", "Destination_Longitude").agg(
        F.count(F.lit(1)).alias("flights"), F.min("DISTANCE").alias("min_distance"),
        F.max("DISTANCE").alias("max_distance"))
    return g.select("ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "flights", "min_distance", "max_distance",
                    great_circle_miles("Origin_Latitude", "Origin_Longitude", "Destination_Latitude",
                                       "Destination_Longitude").alias("great_circle_miles"))


def counted_rows(typed: DataFrame) -> DataFrame:
    """The distinct rows with the number of their ``_copies``."""
    return typed.groupBy(*[F.col(f"`{c}`") for c in typed.columns]).agg(F.count(F.lit(1)).alias("_copies"))


def flight_funnel(distinct: DataFrame, clean_airports: DataFrame, clean_airlines: DataFrame,
                  broadcast=None) -> DataFrame:
    """Flight row counts at each cleaning and join stage, from one pass over the flights.

    Takes typed rows as :func:`counted_rows` gives them, so the raw count is the
    sum of copies and the distinct count the number of rows.  These carry flags: not blank, origin found,
    destination found, airline found (left joins against the broadcast lookup
    keys), and one aggregation counts every stage: raw, distinct, non_blank,
    origin_joined, destination_joined, enriched.
    """
    bc = broadcast or (lambda d: d)
    ap = bc(clean_airports.select(F.col("IATA_CODE").alias("_ap")))
    o, d = ap.alias("_o"), ap.alias("_d")
    al = bc(clean_airlines.select(F.col("IATA_CODE").alias("_al")))
    flagged = distinct.select("ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "AIRLINE", "_copies",
                              (~cleaning.is_blank()).alias("_keep")) \
        .join(o, F.col("ORIGIN_AIRPORT") == F.col("_o._ap"), "left") \
        .join(d, F.col("DESTINATION_AIRPORT") == F.col("_d._ap"), "left") \
        .join(al, F.col("AIRLINE") == F.col("_al"), "left")
    keep = F.col("_keep")
    has_o, has_d, has_a = F.col("_o._ap").isNotNull(), F.col("_d._ap").isNotNull(), F.col("_al").isNotNull()
    wide = flagged.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("raw"),
        F.count(F.lit(1)).alias("distinct"),
        F.count_if(keep).cast("bigint").alias("non_blank"),
        F.count_if(keep & has_o).cast("bigint").alias("origin_joined"),
        F.count_if(keep & has_o & has_d).cast("bigint").alias("destination_joined"),
        F.count_if(keep & has_o & has_d & has_a).cast("bigint").alias("enriched"))
    stages = ["raw", "distinct", "non_blank", "origin_joined", "destination_joined", "enriched"]
    return _stack(wide, [["'flights'", _lit_str(st), f"`{st}`"] for st in stages],
                  ["table_name", "stage", "row_count"])


def dimension_funnel_stages(table_name: str, raw: DataFrame, clean: DataFrame):
    distinct = raw.distinct()
    return [(table_name, "raw", raw), (table_name, "distinct", distinct),
            (table_name, "complete", cleaning.drop_incomplete_rows(distinct)), (table_name, "clean", clean)]
