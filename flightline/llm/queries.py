"""Jobs over a folder of text tables, one function of (spark, folder) per job.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightline.llm import (
    alignment,
    decontamination,
    labelled,
    line_dedup,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_outliers,
    repeated_passages,
    simhash,
    token_counts,
    toxicity,
    url_filter,
)
from flightline.session import stored

BATCH_BYTES = "4m"  # text that Spark hands to Python at a time
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 512  # tokens that a training sequence holds
SCORE_LIMIT = 0.3  # score from which a classifier says yes
NEAR_PERCENT = 85  # shared part of two documents' shingles that makes them near-duplicates
PASSAGE_BYTES = 50  # length from which a repeated passage is removed
LANGUAGE_SHARES = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
ALLOWED_PAGES = [("com", "/"), ("www.example.com", "/en/")]
BLOCKED_PAGES = [("example.com", "/en/"), ("net", "/es/"), ("net", "/fr/")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of the folder.

    Spark's Arrow batches are bounded by bytes for the session, since thousands of long texts in one batch
    would take up most of an executor's memory outside its heap.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= SCORE_LIMIT).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside a held-out quarter."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.coalesce(labelled.remainder("doc_id", 4) == 2, F.lit(False))
    sample = labelled.labelled_sample(docs, labels.where(~held_out), "toxic", toxicity.TRAINING_ROWS)
    return _scored(docs, held_out, toxicity.toxicity(toxicity.fit_toxicity(sample)))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training sequence."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    docs = table(spark, folder, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text"), definition).alias("n_tokens"),
    )
    return docs.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by its address."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, ALLOWED_PAGES, BLOCKED_PAGES).drop("url")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality_classifier.QualityModel:
    """Learn document quality from the labelled documents outside a held-out fifth."""
    trusted = labels.where(labelled.remainder("doc_id", 5) != 0)
    length = quality_classifier.length_class()
    return quality_classifier.fit_quality(labelled.labelled_sample(docs, trusted, "quality", quality_classifier.TRAINING_ROWS, length))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents outside a held-out fifth."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.coalesce(labelled.remainder("doc_id", 5) == 0, F.lit(False))
    score = quality_classifier.quality(quality_model(docs, labels), metadata=quality_classifier.length_class())
    return _scored(docs, held_out, score)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the statistics they are judged by."""
    return quality_outliers.judge_quality(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and the one document of it to keep."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), NEAR_PERCENT)


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, with a digest of what remains."""
    found = repeated_passages.remove_repeated_passages(table(spark, folder, "documents"), PASSAGE_BYTES)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id",
        (F.octet_length("rest") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("rest", 256).alias("kept_sha256"),
    )


def language_mix(docs: DataFrame, spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The documents, with how often to use each so that the languages get their shares of all words.

    ``columns`` are those to keep of the documents, all by default. The classifier learns a language's words from reviewed documents of good quality.
    """
    reviewed = table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(mixing.TRAINING_ROWS)
    labelled_docs = table(spark, folder, "documents").join(F.broadcast(reviewed), "doc_id").select("text", F.col("lang").alias("domain"))
    return mixing.mix_to_targets(docs, labelled_docs, LANGUAGE_SHARES, columns=columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The rates of all documents for the target mix of languages."""
    return language_mix(table(spark, folder, "documents"), spark, folder, ["doc_id", "lang", "source"])


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without runs of lines that an earlier place holds."""
    docs = table(spark, folder, "documents").select("doc_id", "text", F.length("text").alias("before"))
    return line_dedup.remove_repeated_lines(docs).select("doc_id", "text", (F.col("before") - F.length("text")).cast("long").alias("n_removed_chars"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents hold, and how well they agree."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal digits, and the group of near-duplicates that it belongs to."""
    found = simhash.simhash_groups(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers cover each document, with a digest of the groups that they form."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (TOKENIZER_FILE, PIECE_FILE)]
    with open(files[0], encoding="utf-8") as byte_level, open(files[1], "rb") as pieces:
        aligned = alignment.align_tokens(table(spark, folder, "documents"), byte_level.read(), pieces.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    kept = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    return alignment.with_link_counts(kept)
