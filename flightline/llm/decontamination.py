"""Training documents that hold passages of a benchmark, edited copies included.

Test items often share a prompt, so word n-grams that many items have say nothing about one of them: they
and their words don't count. The rarest other n-grams of every item are its seeds. A document that has a seed is aligned
with the item around that place by the Smith-Waterman method, which allows for changed, missing
and added words, and the best local alignment gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightline.llm.word_arrays import PUNCTUATION, Words, by_text, ngrams, ranges, slices

SEED_WORDS = 3
STRETCH_GRAMS = 10  # neighbouring n-grams of an item from which seeds are chosen
SEED_SHARE = 0.6  # part of them, the rarest, that are seeds
LEAST_SCORE = 0.5  # part of an item's own words that an alignment must keep, net of edits
QUOTED_WORDS = 50  # own words that are enough in any case, however long the item
SHARED_ITEMS = 10  # different items from which an n-gram belongs to none of them
LEAST_OWN = 5  # an item with fewer own words scores as if it had so many
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
BLOCK_ITEMS = 20_000  # test items that are sent to every executor at a time
BLOCK_BYTES = 8 << 20  # and their text, about
_FILTER_BITS = 22


class Items:
    """Word hashes and seed n-grams of test items."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        words = Words(pa.array(texts, pa.string()), separators=PUNCTUATION)
        self.ids = np.array(ids, np.int64)
        self.words = [words.hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
        grams = [ngrams(x, SEED_WORDS) for x in self.words]
        sizes = [len(x) for x in grams]
        self.own = [np.ones(len(x)) for x in self.words]  # 1 for each word that counts
        none = np.zeros(0, np.uint64)
        item = np.repeat(np.arange(len(grams)), sizes)
        self._index(np.concatenate([none, *grams]), item, ranges(np.zeros(len(sizes), np.int64), np.array(sizes, np.int64)))

    def _index(self, grams: np.ndarray, item: np.ndarray, offset: np.ndarray) -> None:
        order = np.argsort(grams, kind="stable")
        self.grams, self.item, self.offset = grams[order], item[order], offset[order].astype(np.int64)
        self.likely = np.zeros(1 << _FILTER_BITS, bool)
        self.likely[self.grams >> np.uint64(64 - _FILTER_BITS)] = True

    def leave_shared(self, items: dict[int, int]) -> None:
        """Drop the n-grams that many items have, and let their words not count."""
        shared = np.array([items.get(int(x), 0) >= SHARED_ITEMS for x in self.grams.view(np.int64)], bool)
        for item, offset in zip(self.item[shared], self.offset[shared], strict=True):
            self.own[item][offset : offset + SEED_WORDS] = 0
        self._index(self.grams[~shared], self.item[~shared], self.offset[~shared])

    def keep_rare(self, documents: dict[int, int]) -> None:
        """In each stretch of an item, keep the n-grams that the fewest documents have, so that quotes of any part have seeds."""
        often = np.array([documents.get(int(x), 0) for x in self.grams.view(np.int64)], np.int64)
        stretch = self.offset // STRETCH_GRAMS
        order = np.lexsort((self.offset, often, stretch, self.item))
        item, stretch = self.item[order], stretch[order]
        starts = np.flatnonzero(np.append(True, (item[1:] != item[:-1]) | (stretch[1:] != stretch[:-1]))[: len(order)])
        sizes = np.diff(np.append(starts, len(order)))
        rank = np.arange(len(order)) - np.repeat(starts, sizes)
        kept = order[rank < np.ceil(np.repeat(sizes, sizes) * SEED_SHARE)]
        self._index(self.grams[kept], self.item[kept], self.offset[kept])

    def found(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Word positions of texts where an n-gram of an item starts, and the n-grams."""
        grams, row = ngrams(words.hashes, SEED_WORDS), words.text_of_word()
        at = np.flatnonzero(self.likely[grams >> np.uint64(64 - _FILTER_BITS)])
        at = at[row[at] == row[at + SEED_WORDS - 1]]
        place = np.searchsorted(self.grams, grams[at])
        hit = self.grams[np.minimum(place, len(self.grams) - 1)] == grams[at] if len(self.grams) else np.zeros(0, bool)
        return at[hit], grams[at[hit]]

    def align(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text row, item, score) of every item that a text holds; the best score if it holds one repeatedly."""
        words = Words(texts, separators=PUNCTUATION)
        at, grams = self.found(words)
        first, last = (np.searchsorted(self.grams, grams, side) for side in ("left", "right"))
        seed = ranges(first, last - first)
        at, item = np.repeat(at, last - first), self.item[seed]
        row = words.text_of_word()[at]
        length = np.array([len(x) for x in self.words], np.int64)
        # Copies of an item that begin within the same stretch of its length are aligned together.
        stretch = (at - self.offset[seed] - words.bounds[row]) // np.maximum(length[item], 1)
        row, item, stretch = np.unique(np.stack([item, row, stretch]), axis=1)[[1, 0, 2]]
        score, enough = np.zeros(len(row)), np.zeros(len(row), bool)
        for own in np.unique(item):
            group = np.flatnonzero(item == own)
            size = length[own]
            begin = words.bounds[row[group]] + stretch[group] * size - size // 2
            position = begin[:, None] + np.arange(3 * size)
            inside = (position >= words.bounds[row[group]][:, None]) & (position < words.bounds[row[group] + 1][:, None])
            passage = np.where(inside, words.hashes[np.clip(position, 0, len(words.hashes) - 1)], np.uint64(0))
            kept = local_alignment(self.words[own], self.own[own], passage) / MATCH
            score[group] = kept / max(self.own[own].sum(), min(LEAST_OWN, size))
            enough[group] = kept >= QUOTED_WORDS
        hit = enough | (score >= LEAST_SCORE)
        pairs, place = np.unique(np.stack([row[hit], item[hit]]), axis=1, return_inverse=True)
        best = np.zeros(pairs.shape[1])
        np.maximum.at(best, place.ravel(), score[hit])
        return pairs[0], pairs[1], best


def local_alignment(item: np.ndarray, own: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best Smith-Waterman score of an item with each passage (a row of word hashes).

    Words that are not the item's ``own`` neither gain nor cost anything.
    """
    steps = -GAP * np.arange(passages.shape[1])
    above = np.zeros(passages.shape)
    best = np.zeros(len(passages))
    for word, counts in zip(item, own, strict=True):
        diagonal = np.concatenate([np.zeros((len(passages), 1)), above[:, :-1]], axis=1)
        now = np.maximum(np.maximum(diagonal + counts * np.where(passages == word, MATCH, MISMATCH), above + counts * GAP), 0)
        # A gap along the passage: each cell also takes the best one before it, less the way from there.
        above = np.maximum.accumulate(now + steps, axis=1) - steps
        best = np.maximum(best, above.max(axis=1))
    return best


def _item_blocks(docs: DataFrame, benchmark: DataFrame) -> Iterator[Items]:
    """The test items in blocks of a bounded number, each with its seeds chosen by all documents."""
    numbered = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").dropDuplicates()
    size = numbered.agg(F.count("*").alias("items"), F.sum(F.octet_length("text")).alias("bytes")).first()
    blocks = max(1, -(-size["items"] // BLOCK_ITEMS), -(-(size["bytes"] or 0) // BLOCK_BYTES))
    for block in range(blocks):
        rows = numbered.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        items = Items([x.item_id for x in rows], [x.text for x in rows])

        def count(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                words = Words(batch.column("text"), separators=PUNCTUATION)
                at, grams = items.found(words)
                pairs = np.unique(np.stack([grams, words.text_of_word()[at].astype(np.uint64)]), axis=1)
                known, times = np.unique(pairs[0], return_counts=True)
                yield pa.record_batch([pa.array(known.view(np.int64)), pa.array(times)], ["gram", "documents"])

        def texts_with(texts: DataFrame, count=count) -> dict[int, int]:
            counted = texts.select("text").mapInArrow(count, "gram long, documents long").groupBy("gram").agg(F.sum("documents").alias("documents"))
            return {x.gram: x.documents for x in counted.collect()}

        items.leave_shared(texts_with(numbered.select("text").distinct()))
        items.keep_rare(texts_with(docs))
        yield items


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score) of every test item that a document holds, edited or not, or quotes at length.

    The score is the part of the item's own words that the document keeps. Documents of any length are searched
    whole; repeated rows are reported each. Items with fewer than SEED_WORDS words, and null or empty texts, match nothing.
    """
    found = None
    for items in _item_blocks(docs, benchmark):

        def search(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                row, item, score = items.align(batch.column("text"))
                yield pa.record_batch([batch.column("doc_id").take(pa.array(row)), pa.array(items.ids[item]), pa.array(score)], ["doc_id", "item_id", "score"])

        part = docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, score double")
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no test item, with all their columns."""
    for items in _item_blocks(docs, benchmark):
        docs = docs.where(~_holds_item(items, F.col("text")))
    return docs


def _holds_item(items: Items, text: Column) -> Column:
    return by_text(lambda texts: np.isin(np.arange(len(texts)), items.align(texts)[0]), "boolean")(text)
