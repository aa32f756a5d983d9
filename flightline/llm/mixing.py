"""Mixing documents so that the domains' shares of all words match target weights.

A document may belong to several domains in part. A naive Bayes classifier, counted from a table of
labelled texts, gives every document a probability for each domain. Then each document gets a
rate, the number of times that it is used on average. Least squares keep the rates as near to 1 as the targets
allow: each domain has a price, a document's rate falls by the prices of its domains but not below a floor, and
gradient steps change the prices until the expected words of every domain meet its target.

Everything runs as built-in column functions and aggregations; between steps only one number per
domain reaches the driver.
"""

from __future__ import annotations

import logging
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightline.session import stored

log = logging.getLogger(__name__)

BUCKETS = 4096  # hashed words that the classifier tells apart
TRAINING_ROWS = 5_000  # labelled texts that it learns from, at most
STEPS = 40  # gradient steps, at most
TOLERANCE = 1e-3  # the steps end once every domain's words are as near to its target, in parts of it
SPACE = r"[\x20\x09-\x0D]+"


def _word_buckets(text: Column) -> Column:
    """The hashed words of a text; a text without words has one, that of the empty word."""
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r")), SPACE)
    return F.transform(words, lambda word: F.pmod(F.hash(word), F.lit(BUCKETS)))


def word_weights(labelled: DataFrame, domains: list[str]) -> dict[str, list[float]]:
    """For each domain, the log probability of every hashed word, from (text, domain) rows."""
    sample = labelled.where(F.col("domain").isin(domains)).orderBy(F.xxhash64("text", "domain")).limit(TRAINING_ROWS)
    counted = sample.select("domain", F.explode(_word_buckets(F.col("text"))).alias("bucket")).groupBy("domain", "bucket").count()
    counts = {domain: [1.0] * BUCKETS for domain in domains}
    for row in counted.collect():
        counts[row["domain"]][row["bucket"]] += row["count"]
    return {domain: [math.log(x / sum(own)) for x in own] for domain, own in counts.items()}


def _log_probability(weights: list[float]) -> Column:
    """Sum of the weights of a text's ``buckets``."""
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in weights)), ",").cast("array<double>")
    return F.aggregate("buckets", F.lit(0.0), lambda total, bucket: total + F.get(table, bucket))


def with_memberships(docs: DataFrame, weights: dict[str, list[float]]) -> DataFrame:
    """Add n_words and ``memberships``, the probability of each domain in the order of ``weights``; they replace columns of these names."""
    kept = F.struct(*[docs[name] for name in docs.columns if name not in ("n_words", "memberships")])
    worked = docs.select(kept.alias("document"), _word_buckets(docs["text"]).alias("buckets"))
    names = [f"log{k}" for k in range(len(weights))]
    for name, own in zip(names, weights.values(), strict=True):
        worked = worked.withColumn(name, _log_probability(own))
    top = F.greatest(*names) if len(names) > 1 else F.col(names[0])
    parts = F.array(*(F.exp(F.col(name) - top) for name in names))
    total = F.aggregate(parts, F.lit(0.0), lambda x, y: x + y)
    empty = F.length(F.btrim(F.coalesce("document.text", F.lit("")), F.lit(" \t\n\x0b\f\r"))) == 0
    count = F.when(empty, 0).otherwise(F.size("buckets")).cast("long")
    return worked.select("document.*", count.alias("n_words"), F.transform(parts, lambda x: x / total).alias("memberships"))


def fit_rates(members: DataFrame, targets: dict[str, float], floor: float = 0.0) -> Column:
    """The rate of each row of (n_words, memberships), as a column of that table.

    ``targets`` are the domains' shares. The total is the least at which no domain has to shrink. Rates never fall
    below ``floor``; texts without words have the rate 1. Domains whose share can't be met, since no or only few
    documents are mainly theirs, are logged with what they reach.
    """
    size = len(targets)
    member = [F.col("memberships")[k] for k in range(size)]

    def rate(prices: np.ndarray) -> Column:
        return F.greatest(F.lit(1.0) - sum((x * float(price) for x, price in zip(member, prices, strict=True)), F.lit(0.0)), F.lit(floor))

    def words(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each domain's words at these prices, and how they fall as prices rise."""
        own = rate(prices)
        # At the floor, a rate no longer falls. All are free to fall at first.
        moving = F.when(own > floor, F.col("n_words")).otherwise(0) if prices.any() else F.col("n_words")
        sums = [F.sum(own * x * F.col("n_words")) for x in member] + [F.sum(moving * x * y) for x in member for y in member]
        found = np.array([x or 0.0 for x in members.agg(*sums).first()])
        return found[:size], found[size:].reshape(size, size)

    shares = np.array(list(targets.values())) / sum(targets.values())
    prices = np.zeros(size)
    now, slopes = words(prices)
    present = (now > 0) & (shares > 0)
    goals = shares * max(now[present] / shares[present], default=0.0)

    def miss(reached: np.ndarray) -> np.ndarray:
        return np.where(present, reached - goals, 0.0) / np.maximum(goals, 1.0)

    for _ in range(STEPS):
        if abs(miss(now)).max(initial=0.0) <= TOLERANCE:
            break
        # The slopes lead to the targets at once, unless rates reach the floor on the way; then a shorter step is taken.
        step = np.linalg.lstsq(slopes + np.diag(1e-9 * now + 1e-9), miss(now) * np.maximum(goals, 1.0), rcond=None)[0]
        reached, steeper = words(prices + step)
        while np.square(miss(reached)).sum() >= np.square(miss(now)).sum() and abs(step).max() > TOLERANCE / 10:
            step = step / 4
            reached, steeper = words(prices + step)
        if np.square(miss(reached)).sum() >= np.square(miss(now)).sum():
            break
        prices, now, slopes = prices + step, reached, steeper
    for name, share, own, wanted in zip(targets, shares, now, goals, strict=True):
        if share > 0 and abs(own - wanted) > 10 * TOLERANCE * wanted or share > 0 and own == 0:
            log.warning("domain %s gets %.4f of all words, not %.4f", name, own / max(now.sum(), 1.0), share)
    return F.when(F.col("n_words") > 0, rate(prices)).otherwise(1.0)


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], floor: float = 1.0, columns: list[str] | None = None) -> DataFrame:
    """The documents with all their columns (or the given ones), and n_words, memberships, rate and copies.

    ``labelled`` has (text, domain) rows and ``targets`` the wanted share of each domain. ``copies`` is
    the whole number of uses of a document: its rate, rounded up or down by a hash of its id so that
    the average is kept. With a floor of 1 no document is lost. Texts without words get the rate 1.
    Texts are read whole, equal rows get equal rates, and columns with the names of added ones are replaced.
    """
    weights = word_weights(labelled.select("text", "domain"), list(targets))
    added = ("n_words", "memberships", "rate", "copies")
    kept = [name for name in columns or docs.columns if name not in added]
    members = stored(with_memberships(docs, weights).select(*kept, "n_words", "memberships"), "domain-members")
    chance = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003, F.lit(0.0))
    return members.withColumn("rate", fit_rates(members, targets, floor)).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))
