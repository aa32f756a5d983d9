"""Quality rules: texts whose statistics lie far outside those of their language and source.

Every (language, source) group gets a robust mean and covariance of its transformed text
statistics by the minimum covariance determinant method: each step re-estimates both from the three
quarters of the texts that lie closest so far, which never makes the determinant of the covariance
larger. After a few steps from several starts, the one with the least determinant goes on until
it falls no more, so that junk can't pull the estimate towards itself. Texts at a large
Mahalanobis distance go.
A small group is judged by the estimate of its language, and a small language by that of all texts.
Everything runs as built-in column functions and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightline.session import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
CORE_SHARE = 0.75  # part of a group that its estimate rests on
FIRST_STEPS = 2  # re-estimations from every start
STEPS = 20  # further ones from the best start, at most
LEAST_FALL = 1e-3  # fall of the determinant's logarithm that is worth another step
SAMPLE_PARTS = 16  # one start takes one of so many parts of a group
LEAST_SPREAD = 0.1  # standard deviation that a statistic has at least, so that near-constant ones reject nobody
LEAST_ROWS = 50  # texts that a language, or a source within it, needs for an estimate of its own
CUTOFF = 45.0  # squared distance from which a text is an outlier
ALL_TEXTS = "*"  # name of the group that holds every text
BROADCAST_GROUPS = 20_000  # groups whose estimates are sent to every executor; more are joined by a shuffle
MEDIAN_OF_CHI_SQUARE = {3: 2.366, 4: 3.357, 5: 4.351}  # by number of statistics

# Transformed statistics that texts are compared by.
STATISTICS = {
    "_word_length": "ln(word_chars / n_words)",
    "_symbols": "sqrt(n_symbols / n_words)",
    "_dup_lines": "sqrt(n_dup_lines / n_words)",
    "_repeats": "sqrt(n_repeat_words / n_words)",
}


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the statistics of each whole text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    A null text has no words. n_repeat_words counts the words inside three-word windows that occur
    twice or more. Each window becomes one number, its hash above its position, so that after one
    sort equal windows are neighbours; the bits for positions fit the length of the text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    edge = F.lit(" \t\n\x0b\f\r")
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.btrim(line, edge)) > 0)
    counted = (
        docs.withColumn("_words", F.when(F.length(F.btrim(whole, edge)) > 0, F.split(F.btrim(whole, edge), SPACE)).otherwise(F.array().cast("array<string>")))
        .withColumn("_lines", F.when(F.instr(whole, "\n") > 0, lines).otherwise(F.array().cast("array<string>")))
        .withColumn("n_symbols", F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_bits", F.length(F.bin("n_words")))
    )
    window = "shiftleft(xxhash64(word, _words[i + 1], _words[i + 2]), _bits) | i"
    numbered = counted.withColumn(
        "_windows", F.expr(f"sort_array(slice(transform(_words, (word, i) -> IF(i + 2 < n_words, {window}, NULL)), 1, greatest(size(_words) - 2, 0)))")
    )
    same = "shiftright(x, _bits) = shiftright(get(_windows, {}), _bits)"
    starts = f"filter(_windows, (x, k) -> coalesce({same.format('k - 1')}, false) OR coalesce({same.format('k + 1')}, false))"
    found = numbered.withColumn("_starts", F.expr(starts))
    at = found.withColumn("_starts", F.expr("sort_array(transform(_starts, x -> x & (shiftleft(1L, _bits) - 1)))"))
    covered = "aggregate(transform(_starts, (x, k) -> least(3L, coalesce(get(_starts, k + 1) - x, 3L))), 0L, (total, x) -> total + x)"
    return at.withColumn("n_repeat_words", F.expr(covered)).drop("_words", "_lines", "_bits", "_windows", "_starts")


def _factor(estimate: DataFrame, names: list[str]) -> DataFrame:
    """Add the Cholesky factor (columns ``_l<i><j>``) of each group's covariance, widened to the least spread."""
    for i in range(len(names)):
        for j in range(i + 1):
            rest = F.col(f"_c{i}{j}") - sum((F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}") for k in range(j)), F.lit(0.0))
            value = F.sqrt(F.greatest(rest, F.lit(0.0)) + LEAST_SPREAD**2) if i == j else rest / F.col(f"_l{j}{j}")
            estimate = estimate.withColumn(f"_l{i}{j}", value)
    return estimate


def _with_distance(rows: DataFrame, estimate: DataFrame, names: list[str], keys: list[str] | None = None) -> DataFrame:
    """Add the squared Mahalanobis distance of each row from its group's estimate, by forward substitution."""
    joined = rows.join(estimate, keys or "_group")
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"_m{i}") - sum((F.col(f"_l{i}{k}") * F.col(f"_z{k}") for k in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"_z{i}", rest / F.col(f"_l{i}{i}"))
    return joined.withColumn("_distance", sum((F.col(f"_z{i}") ** 2 for i in range(len(names))), F.lit(0.0)))


def _moments(names: list[str]) -> list[Column]:
    """Mean and covariance of the statistics, by column."""
    means = [F.avg(name).alias(f"_m{i}") for i, name in enumerate(names)]
    return means + [F.covar_pop(names[i], names[j]).alias(f"_c{i}{j}") for i in range(len(names)) for j in range(i + 1)]


def _sent(groups: DataFrame, few: bool) -> DataFrame:
    """Send a row per group to the rows, since a shuffle by group would put a large group in one task."""
    return F.broadcast(groups) if few else groups


def with_peers(rows: DataFrame) -> DataFrame:
    """Set ``_group`` to the group that each row is judged by, and add ``_groups``, those whose estimates it counts for.

    Rows come with their ``_language`` and, as ``_group``, the source within it.
    """
    sizes = stored(rows.groupBy("_language", "_group").agg(F.count("*").alias("_rows")), "group-sizes")
    languages = sizes.groupBy("_language").agg(F.sum("_rows").alias("_spoken"), F.min("_rows").alias("_least"))
    small_language = not languages.where(F.col("_spoken") < LEAST_ROWS).isEmpty()
    own = F.when(F.col("_rows") >= LEAST_ROWS, F.col("_group"))
    language = F.when((F.col("_least") < LEAST_ROWS) & (F.col("_spoken") >= LEAST_ROWS), F.col("_language"))
    everyone = F.lit(ALL_TEXTS if small_language else None).cast("string")
    peers = sizes.join(languages, "_language").select("_group", F.coalesce(own, language, everyone).alias("_judge"), F.array_compact(F.array(own, language, everyone)).alias("_groups"))
    peers = stored(peers, "group-peers")
    return rows.join(_sent(peers, peers.count() <= BROADCAST_GROUPS), "_group").drop("_group").withColumnRenamed("_judge", "_group")


def _starts(rows: DataFrame, names: list[str]) -> DataFrame:
    """First estimates of each group: from medians and quartiles, from all of its rows, and from a part of them."""
    middle = [F.percentile_approx(name, 0.5).alias(f"_m{i}") for i, name in enumerate(names)]
    spread = [F.percentile_approx(name, [0.25, 0.75]).alias(f"_q{i}") for i, name in enumerate(names)]
    quartiles = rows.groupBy("_group").agg(*middle, *spread)
    for i in range(len(names)):
        for j in range(i + 1):
            wide = (F.col(f"_q{i}")[1] - F.col(f"_q{i}")[0]) / 1.349
            quartiles = quartiles.withColumn(f"_c{i}{j}", wide**2 if i == j else F.lit(0.0))
    part = rows.where(F.pmod(F.xxhash64(*names), F.lit(SAMPLE_PARTS)) == 0)
    found = [quartiles.drop(*(f"_q{i}" for i in range(len(names)))), *(x.groupBy("_group").agg(*_moments(names)) for x in (rows, part))]
    numbered = [x.withColumn("_start", F.lit(k)) for k, x in enumerate(found)]
    return numbered[0].unionByName(numbered[1]).unionByName(numbered[2])


def least_determinant(rows: DataFrame, names: list[str]) -> DataFrame:
    """Mean (``_m<i>``), Cholesky factor (``_l<i><j>``) and ``_determinant`` (its logarithm) of each ``_group``'s core of rows."""
    factor = [f"_l{i}{j}" for i in range(len(names)) for j in range(i + 1)]
    kept = ["_group", "_start", *(f"_m{i}" for i in range(len(names))), *factor]
    determinant = sum((2 * F.log(f"_l{i}{i}") for i in range(len(names))), F.lit(0.0)).alias("_determinant")

    def estimated(moments: DataFrame) -> DataFrame:
        return stored(_factor(moments, names).select(*kept, determinant), "outlier-core")

    def step(estimate: DataFrame) -> DataFrame:
        keys = ["_group", "_start"]
        near = _with_distance(rows.join(_sent(estimate.select(*keys), few), "_group"), _sent(estimate, few), names, keys).select(*keys, "_distance", *names)
        limits = stored(near.groupBy(*keys).agg(F.percentile_approx("_distance", CORE_SHARE).alias("_limit")), "outlier-limits")
        core = near.join(_sent(limits, few), keys).where(F.col("_distance") <= F.col("_limit"))
        return estimated(core.groupBy(*keys).agg(*_moments(names)))

    estimate = estimated(_starts(rows, names))
    few = estimate.count() <= BROADCAST_GROUPS
    for _ in range(FIRST_STEPS):
        estimate = step(estimate)
    least = F.min_by(F.struct(*estimate.columns), "_determinant").alias("_least")
    best = stored(estimate.groupBy("_group").agg(least).select("_least.*"), "outlier-core")
    for _ in range(STEPS):
        further = step(best)
        before = best.select("_group", F.col("_determinant").alias("_before"))
        falling = not further.join(before, "_group").where(F.col("_determinant") < F.col("_before") - LEAST_FALL).isEmpty()
        if not falling:
            break
        best = stored(best.union(further).groupBy("_group").agg(least).select("_least.*"), "outlier-core")
    return best.drop("_start")


def robust_distances(judged: DataFrame, names: list[str]) -> DataFrame:
    """Add ``_distance``: the squared distance of each row's statistics from the core of its ``_group``.

    The core of a group comes from all rows that have it in ``_groups``. Distances are scaled so that
    their median among these is that of normal data.
    """
    rows = judged.select(F.explode("_groups").alias("_group"), *names)
    estimate = least_determinant(rows, names).drop("_determinant")
    few = estimate.count() <= BROADCAST_GROUPS
    measured = _with_distance(rows, _sent(estimate, few), names)
    scale = stored(measured.groupBy("_group").agg(F.percentile_approx("_distance", 0.5).alias("_median")), "outlier-scale")
    factor = F.greatest(F.col("_median") / MEDIAN_OF_CHI_SQUARE[len(names)], F.lit(1.0))
    return _with_distance(judged, _sent(estimate, few), names).join(_sent(scale, few), "_group").withColumn("_distance", F.col("_distance") / factor)


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its text statistics, ``base_failed`` and ``kept``.

    Texts with fewer than MIN_WORDS words, or with more than half of their words in repeated windows,
    fail at once and take no part in the estimates. The others are kept unless they are outliers
    among the documents of their language and source; a null language or source counts as one of its own.
    """
    language, source = (F.coalesce(F.concat(F.lit("="), F.col(x).cast("string")), F.lit("")) for x in ("lang", "source"))
    counted = text_statistics(docs.select("doc_id", "text", language.alias("_language"), F.concat_ws("\x00", language, source).alias("_group"))).drop("text")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = stored(counted.withColumn("base_failed", failed), "text-statistics")
    passed = rows.where(~F.col("base_failed")).withColumns({name: F.expr(x) for name, x in STATISTICS.items()})
    measured = robust_distances(with_peers(passed), list(STATISTICS))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = measured.select(*columns, (F.col("_distance") <= CUTOFF).alias("kept"), F.col("_distance").alias("distance"))
    return judged.unionByName(rows.where("base_failed").select(*columns, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance")))
