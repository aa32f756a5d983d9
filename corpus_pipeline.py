"""From raw documents to a training mix: five stages, each over all that the one before it kept.

Every stage takes (spark, docs, folder) and returns documents, which are written as Parquet and
read back for the next stage. The last one adds how often each document enters the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightline.llm import queries
from flightline.llm.decontamination import without_leaks
from flightline.llm.line_dedup import remove_repeated_lines
from flightline.llm.near_duplicates import without_near_duplicates
from flightline.llm.quality_classifier import length_class, quality
from flightline.session import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = queries.quality_model(queries.table(spark, folder, "documents"), queries.table(spark, folder, "labels"))
    return docs.where(quality(model, metadata=length_class()) >= queries.SCORE_LIMIT)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of lines that an earlier place holds; documents without a word left go."""
    cut = remove_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without_leaks(docs, queries.table(spark, folder, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add how often each document is used (rate and copies), so that the languages get their shares."""
    kept = [name for name in docs.columns if name not in ("rate", "copies")]
    return queries.language_mix(docs, spark, folder).select(*kept, "rate", "copies")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("language mix", mix_languages),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
