"""Spelling variants: words one edit apart, and the common form that a rare word stands for.

Candidates come from asymmetric chunks. The shorter word of a pair (or the first of equally long ones) is cut into
two disjoint chunks, half its length each; the other contributes all its substrings of that length with their
places. One edit leaves one of the two chunks whole, moved by one place at most, so joining chunks with substrings
within that shift finds every pair, and only these pairs are compared in full.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightline.llm.word_arrays import slices
from flightline.session import stored

LEAST_LETTERS = 6
LEAST_COUNT = 5
FORM_FACTOR = 5  # how much more common the form of a word is than the word
TASK_WORDS = 500_000  # distinct words that a task counts before it passes them on
LIST_WORDS = 10_000  # words with one chunk in common that are compared in one task

# Letters A-Z, a-z and the second half of Latin-1, in which other characters become question marks.
_WORDS = re.compile(rb"[A-Za-z\xC0-\xFF]{%d,}" % LEAST_LETTERS)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def result(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array([w.decode("latin-1") for w in counts], pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    counts: Counter = Counter()
    for batch in slices(batches):
        for text in batch.column("text").to_pylist():
            counts.update(_WORDS.findall((text or "").encode("latin-1", "replace").lower()))
        if len(counts) > TASK_WORDS:
            yield result(counts)
            counts = Counter()
    yield result(counts)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): words of LEAST_LETTERS letters or more that occur at least LEAST_COUNT times; A-Z count as a-z."""
    counted = docs.select("text").mapInArrow(_counts, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _chunks(words: DataFrame) -> DataFrame:
    """Both chunks of each word."""
    half = F.floor(F.length("word") / 2).cast("int")
    parts = F.array(*[F.struct(F.lit(k).alias("chunk"), F.substring(F.col("word"), k * half + 1, half).alias("part")) for k in (0, 1)])
    return words.select(F.col("word").alias("a"), F.length("word").alias("letters"), F.inline(parts))


def _substrings(words: DataFrame) -> DataFrame:
    """The substrings of each word as long as the chunks of words with ``letters`` letters, where these could lie."""
    longer = F.explode(F.array(F.lit(0), F.lit(1)))  # letters that this word has more than the one with chunks
    sized = words.select(F.col("word").alias("b"), longer.alias("longer")).withColumn("letters", F.length("b") - F.col("longer"))
    half = F.floor(F.col("letters") / 2).cast("int")
    placed = sized.where(F.col("letters") >= LEAST_LETTERS).withColumn("place", F.explode(F.sequence(F.lit(0), F.length("b") - half)))
    chunk = F.when(F.col("place") <= F.col("longer"), 0).when(F.col("place").between(half, half + F.col("longer")), 1)
    return placed.select("b", "letters", chunk.alias("chunk"), F.substring(F.col("b"), F.col("place") + 1, half).alias("part")).where("chunk IS NOT NULL")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct words that differ by one inserted, deleted or replaced letter, each pair once.

    A chunk that very many words share is dealt over several tasks, each of which sees all its substrings.
    """
    key = ["letters", "chunk", "part"]
    chunks, substrings = stored(_chunks(words), "word-chunks"), _substrings(words)
    common = chunks.groupBy(*key).count().where(F.col("count") > LIST_WORDS).select(*key, F.ceil(F.col("count") / LIST_WORDS).alias("shares"))
    common = stored(common, "common-chunks")
    chunks = chunks.join(common, key, "left").withColumn("share", F.pmod(F.xxhash64("a"), F.coalesce("shares", F.lit(1)))).drop("shares")
    shares = F.sequence(F.lit(0).cast("long"), F.coalesce("shares", F.lit(1)) - 1)
    substrings = substrings.join(common, key, "left").withColumn("share", F.explode(shares)).drop("shares")
    one_edit = (F.levenshtein("a", "b", 1) == 1) & ((F.length("a") < F.length("b")) | (F.col("a") < F.col("b")))
    return chunks.join(substrings, [*key, "share"]).where(one_edit).select("a", "b").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms (word, form) lead to in the end. Each step doubles the way that is known."""
    found = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = stored(found.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        if found.where("moved").isEmpty():
            return found.select("word", "root")
        found = found.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """One row per word: word, form, root, n, n_near and form_n.

    ``form`` is the most frequent word one edit away (the first in code-point order among equals) if it is at least
    FORM_FACTOR times as frequent, and ``root`` the last word that forms lead to, the word itself without one.
    Texts are read whole, however long; null and empty ones have no words, repeated rows count each time, and other
    columns are ignored.
    """
    words = stored(word_counts(docs), "word-counts")
    pairs = stored(near_words(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near")).union(pairs.select("b", "a"))
    known = both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    most = F.min(F.struct((-F.col("near_n")).alias("rarer"), F.col("near").alias("form")))
    best = known.groupBy("word").agg(F.count("*").alias("n_near"), most.alias("most"))
    judged = words.join(best, "word", "left").withColumn("form_n", -F.col("most.rarer"))
    accepted = F.col("form_n") >= FORM_FACTOR * F.col("n")
    judged = judged.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(accepted, F.col("most.form")).alias("form"), F.when(accepted, F.col("form_n")).alias("form_n"))
    judged = stored(judged, "word-forms")
    ends = roots(judged.where("form IS NOT NULL"))
    return judged.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
