"""Text quality scores from a factorisation machine.

The features of a text are its hashed words, its structure (lengths, shares of capitals,
digits and marks, repetition) in steps, and a category of metadata. The machine gives every
feature a weight and a short vector; each pair of features interacts by the product of
their vectors. All pairs together cost linear time, since the sum over pairs is half of
(square of the sum minus sum of the squares), factor by factor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightline.llm.word_arrays import Words, by_text, row_sums, slices

WORD_BITS = 16  # hashed words: 2 ** WORD_BITS
STEPS = 32  # steps of each structure statistic
METADATA_VALUES = 1024  # hashed categories of metadata
FACTORS = 8
TRAINING_ROWS = 12_000  # labelled documents that a model learns from, at most
_STATISTICS = 11
_SIZE = (1 << WORD_BITS) + STEPS * _STATISTICS + METADATA_VALUES + 1
_UPPER, _DIGIT, _MARK, _STOP, _CALL, _LINE = (
    np.isin(np.arange(256), list(x))
    for x in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>=+~^_\\/{}[]", b".,;:", b"!?", b"\n")
)


def _structure(words: Words, distinct: np.ndarray) -> np.ndarray:
    """Structure statistics of each text, as steps from 0 to STEPS - 1."""
    rows, texts = words.text_of_word(), len(words.counts)
    edges = words.offsets

    def share_of_bytes(kind: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(kind[words.data]))
        return (sums[edges[1:]] - sums[edges[:-1]]) / np.maximum(np.diff(edges), 1)

    count = np.maximum(words.counts, 1)
    again = (words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1])
    shares = [share_of_bytes(x) for x in (_UPPER, _DIGIT, _MARK, _STOP, _CALL)]
    shares += [np.bincount(rows[1:][again], minlength=texts) / count, distinct / count, share_of_bytes(_LINE)]
    sizes = [np.log2(1 + words.counts), np.log2(1 + np.diff(edges)), 4 * np.log2(1 + np.diff(edges) / count)]
    steps = [(STEPS - 1) * np.sqrt(x) for x in shares] + sizes
    return np.clip(np.stack(steps, axis=1), 0, STEPS - 1).astype(np.int64)


def features(texts: pa.Array, metadata: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text row, feature and value of everything a text is scored by, in order of the text."""
    words = Words(texts, lower=False)
    count = len(texts)
    pairs, times = np.unique(words.text_of_word() << WORD_BITS | (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), return_counts=True)
    rows = pairs >> WORD_BITS
    steps = _structure(words, np.bincount(rows, minlength=count))
    kinds = np.asarray(metadata.fill_null(0)).astype(np.int64) % METADATA_VALUES
    first = 1 << WORD_BITS
    fixed = np.column_stack([steps + first + STEPS * np.arange(_STATISTICS), kinds + first + STEPS * _STATISTICS, np.full(count, _SIZE - 1)])
    all_rows = np.concatenate([rows, np.repeat(np.arange(count), fixed.shape[1])])
    ids = np.concatenate([pairs & (first - 1), fixed.ravel()])
    values = np.concatenate([np.sqrt(times / words.counts[rows]), np.ones(fixed.size)])
    order = np.argsort(all_rows, kind="stable")
    return all_rows[order], ids[order], values[order].astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Weight and vector of every feature; the last one is the bias."""

    weights: np.ndarray
    vectors: np.ndarray

    def score(self, texts: pa.Array, metadata: pa.Array) -> np.ndarray:
        """Probability that each text is of good quality."""
        rows, ids, values = features(texts, metadata)
        scaled = self.vectors[ids] * values[:, None]
        linear = row_sums(self.weights[ids] * values, rows, len(texts))
        pairs = (row_sums(scaled, rows, len(texts)) ** 2 - row_sums(scaled**2, rows, len(texts))).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(linear + pairs, -35, 35)))


def _fit(examples: list[tuple[int, np.ndarray, np.ndarray]], epochs: int, rate: float, decay: float) -> QualityModel:
    """Stochastic gradient steps on the log loss, each coordinate at its own falling rate."""
    weights = np.zeros(_SIZE, np.float32)
    vectors = np.random.default_rng(7).normal(0, 0.02, (_SIZE, FACTORS)).astype(np.float32)
    seen_w, seen_v = np.full(_SIZE, 1e-2, np.float32), np.full((_SIZE, FACTORS), 1e-2, np.float32)
    for _ in range(epochs):
        for label, ids, x in examples:
            own = vectors[ids]
            scaled = own * x[:, None]
            total = scaled.sum(axis=0)
            logit = weights[ids] @ x + ((total**2).sum() - (scaled**2).sum()) / 2
            error = 1 / (1 + np.exp(-np.clip(logit, -35, 35))) - label
            by_w = error * x + decay * weights[ids]
            by_v = error * x[:, None] * (total - scaled) + decay * own
            seen_w[ids] += by_w**2
            seen_v[ids] += by_v**2
            weights[ids] -= rate * by_w / np.sqrt(seen_w[ids])
            vectors[ids] -= rate * by_v / np.sqrt(seen_v[ids])
    return QualityModel(weights, vectors)


def fit_quality(sample: DataFrame, epochs: int = 4, rate: float = 0.05, decay: float = 1e-5) -> QualityModel:
    """Learn from (doc_id, text, label, metadata) rows, at most TRAINING_ROWS of them.

    Features are drawn from the texts in parallel; one task then learns from them in the
    order of a hash of the id. Without any rows every text scores about 0.5.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, ids, values = features(batch.column("text"), batch.column("metadata"))
            bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            parts = list(zip(bounds[:-1], bounds[1:], strict=True))
            ids, values = ids.astype(np.int32), values.astype(np.float32)
            packed = [pa.array([x[a:b].tobytes() for a, b in parts], pa.binary()) for x in (ids, values)]
            yield pa.record_batch([batch.column("place"), batch.column("label"), *packed], ["place", "label", "ids", "x"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (x for batch in batches for x in batch.to_pylist())
        model = _fit([(x["label"], np.frombuffer(x["ids"], np.int32), np.frombuffer(x["x"], np.float32)) for x in rows], epochs, rate, decay)
        yield pa.record_batch([[model.weights.tobytes()], [model.vectors.tobytes()]], ["weights", "vectors"])

    drawn = sample.select(F.xxhash64("doc_id").alias("place"), "label", "text", "metadata").limit(TRAINING_ROWS)
    found = drawn.mapInArrow(extract, "place long, label int, ids binary, x binary")
    model = found.repartition(1).sortWithinPartitions("place").mapInArrow(learn, "weights binary, vectors binary").first()
    if model is None:
        return _fit([], epochs, rate, decay)
    return QualityModel(np.frombuffer(model.weights, np.float32), np.frombuffer(model.vectors, np.float32).reshape(-1, FACTORS))


def length_class(length: str = "n_chars") -> Column:
    """Metadata category of a recorded text length: its power of two; 0 if it is missing."""
    return F.coalesce(F.floor(F.log2(F.greatest(F.col(length), F.lit(0)) + 1)) + 1, F.lit(0)).cast("long")


def quality(model: QualityModel, text: str = "text", metadata: Column | None = None) -> Column:
    """Quality score, 0 to 1, of each whole text; empty and null texts are scored by their structure alone."""
    return by_text(model.score, "double")(F.col(text), F.lit(0).cast("long") if metadata is None else metadata)
