"""Labelled training rows for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(key: str, parts: int) -> Column:
    """The fold of a row: crc32 of its key as text, modulo ``parts`` (null without a key)."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int, metadata: Column | None = None) -> DataFrame:
    """(doc_id, text, metadata, label) of at most ``limit`` labelled documents, the same ones on every run.

    Rows without a label or id are left out; a document labelled twice takes its higher label.
    The sample is drawn by a hash of the id before any text is read.
    """
    picked = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return docs.select("doc_id", "text", (F.lit(None).cast("long") if metadata is None else metadata).alias("metadata")).join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id"])
