"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

FTRL-proximal learns one weight per hashed feature, each at its own rate. Its L1
term leaves most weights at exactly zero, so that a model is a short list of
(feature, weight) pairs that travels to every executor with the scoring function.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightline.llm.word_arrays import PUNCTUATION, Words, by_text, mix, slices

BITS = 22  # hashed features: 2 ** BITS
TRAINING_ROWS = 20_000  # labelled documents that a model learns from, at most


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text row and hashed feature of every word, word pair and pair with one word skipped."""
    words = Words(texts, separators=PUNCTUATION)
    row, found, shift = words.text_of_word(), words.hashes, np.uint64(64 - BITS)
    rows, ids = [row], [found >> shift]
    for gap, seed in ((1, 1), (2, 2)):
        same = row[gap:] == row[:-gap]
        rows.append(row[gap:][same])
        ids.append(mix(found[:-gap][same] * np.uint64(3) + found[gap:][same], seed) >> shift)
    return np.concatenate(rows), np.concatenate(ids).astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """Nonzero weights by feature, in order of feature, and the bias."""

    ids: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; a text counts each of its features once."""
        table = np.zeros(1 << BITS, dtype=bool)
        table[self.ids] = True
        rows, ids = features(texts)
        hit = table[ids]
        pairs = np.unique(rows[hit] << BITS | ids[hit])
        weights = self.weights[np.searchsorted(self.ids, pairs & ((1 << BITS) - 1))]
        return 1 / (1 + np.exp(-np.clip(self.bias + np.bincount(pairs >> BITS, weights, len(texts)), -35, 35)))


def _fit(examples: list[tuple[int, np.ndarray]], epochs: int, alpha: float, beta: float, l1: float) -> ToxicityModel:
    """FTRL-proximal: z and n are the running gradient sums; weights follow from them in closed form.

    A feature of a single document can't pass the L1 term, so only repeated ones take part.
    """
    known, seen = np.unique(np.concatenate([ids for _, ids in examples] or [np.zeros(0, np.int64)]), return_counts=True)
    known = known[seen > 1]
    place = np.full(1 << BITS, -1)
    place[known] = np.arange(len(known))
    bias = len(known)
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)
    limits = np.append(np.full(bias, l1), 0)

    def weights(at: np.ndarray) -> np.ndarray:
        now = z[at]
        return -np.sign(now) * np.maximum(np.abs(now) - limits[at], 0) * alpha / (beta + np.sqrt(n[at]))

    for _ in range(epochs):
        for label, ids in examples:
            at = place[ids]
            at = np.append(at[at >= 0], bias)
            now, before = weights(at), n[at]
            gradient = 1 / (1 + np.exp(-np.clip(now.sum(), -35, 35))) - label
            after = before + gradient**2
            z[at] += gradient - (np.sqrt(after) - np.sqrt(before)) / alpha * now
            n[at] = after
    final = weights(np.arange(bias + 1))
    used = np.flatnonzero(final[:-1])
    return ToxicityModel(known[used], final[used], float(final[-1]))


def fit_toxicity(sample: DataFrame, epochs: int = 4, alpha: float = 1.0, beta: float = 1.0, l1: float = 6.0) -> ToxicityModel:
    """Learn from (doc_id, text, label) rows, at most TRAINING_ROWS of them.

    Features are drawn from the texts in parallel; one task then learns from them in the
    order of a hash of the id. Without any rows every text scores 0.5.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, ids = features(batch.column("text"))
            pairs = np.unique(rows << BITS | ids)
            bounds = np.searchsorted(pairs >> BITS, np.arange(batch.num_rows + 1))
            ids = (pairs & ((1 << BITS) - 1)).astype(np.uint32)
            found = [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.record_batch([batch.column("place"), batch.column("label"), pa.array(found, pa.binary())], ["place", "label", "ids"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(x["label"], np.frombuffer(x["ids"], np.uint32).astype(np.int64)) for batch in batches for x in batch.to_pylist()]
        model = _fit(examples, epochs, alpha, beta, l1)
        yield pa.record_batch([[model.ids.astype(np.int64).tobytes()], [model.weights.tobytes()], [model.bias]], ["ids", "weights", "bias"])

    drawn = sample.select(F.xxhash64("doc_id").alias("place"), "label", "text").limit(TRAINING_ROWS)
    found = drawn.mapInArrow(extract, "place long, label int, ids binary")
    model = found.repartition(1).sortWithinPartitions("place").mapInArrow(learn, "ids binary, weights binary, bias double").first()
    if model is None:
        return _fit([], epochs, alpha, beta, l1)
    return ToxicityModel(np.frombuffer(model.ids, np.int64), np.frombuffer(model.weights), model.bias)


def toxicity(model: ToxicityModel, text: str = "text") -> Column:
    """Toxicity score, 0 to 1, of each whole text; an empty or null text gets the model's base rate."""
    return by_text(model.score, "double")(F.col(text))
