"""Connected components of sparse link tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightline.session import stored


def components(links: DataFrame) -> DataFrame:
    """(node, label): the smallest node that each linked node can reach, from (a, b) links.

    Each step takes the smallest label among the neighbours, then follows that label's own label,
    so that chains shorten by half. It ends when no label changes.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct()
    both = stored(both, "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label")), "labels")
    while True:
        seen = labels.select(F.col("node").alias("b"), F.col("label").alias("seen"))
        least = both.join(seen, "b").groupBy(F.col("a").alias("node")).agg(F.min("seen").alias("seen"))
        near = labels.join(least, "node").select("node", F.least("label", "seen").alias("near"), "label")
        further = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        step = near.join(further, "near").select("node", F.least("near", "far").alias("label"), F.col("label").alias("old"))
        step = stored(step, "labels")
        labels = step.select("node", "label")
        if step.where("label != old").isEmpty():
            return labels


def first_reachable(link: np.ndarray) -> np.ndarray:
    """For each member of a small group, the first one that it can reach by links, given as a square table."""
    np.fill_diagonal(link, True)
    label = np.arange(len(link))
    while True:
        lower = np.where(link, label, len(link)).min(axis=1)
        if (lower == label).all():
            return label
        label = lower
