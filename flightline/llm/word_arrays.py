"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Each word gets a 64-bit hash of its bytes, so that
n-grams, shingles and lookups are array arithmetic instead of string handling.
The hash sums a random value per byte times a power of an odd base (modulo
2**64), which turns the hash of any slice into one subtraction of prefix sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\v\f\r"
SLICE_BYTES = 1 << 20  # texts are worked on in slices of about this size, which bounds a task's memory

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20_250_101).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
PUNCTUATION = bytes(x for x in range(128) if not chr(x).isalnum())  # every ASCII byte but letters and digits


@lru_cache(maxsize=4)
def _inside(separators: bytes) -> np.ndarray:
    """For each byte value, whether it belongs to words."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the base and of its inverse."""
    grow = np.full((2, size), 1, dtype=np.uint64)
    grow[0, 1:], grow[1, 1:] = _BASE, _INVERSE
    return np.multiply.accumulate(grow[0]), np.multiply.accumulate(grow[1])


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for positions below ``length`` at least."""
    return _powers(max(2 * SLICE_BYTES, 1 << int(length).bit_length()))


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values, so that every bit depends on every bit (and on the seed)."""
    x = values ^ np.uint64((seed * _BASE + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; a null text has none."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def cuts(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``limit`` bytes of text each, or one longer text."""
    _, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, last
        first = last


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        for first, last in cuts(batch.column(column), limit):
            yield batch.slice(first, last - first)


def by_text(score: Callable[..., np.ndarray], kind: str) -> Callable[..., Column]:
    """A column function that applies ``score`` to slices of a text column (and of further columns beside it).

    A slice gives one value per text.
    """

    @F.arrow_udf(kind)
    def scored(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            columns = columns if isinstance(columns, tuple) else (columns,)
            parts = [np.asarray(score(*(x.slice(a, b - a) for x in columns))) for a, b in cuts(columns[0])]
            yield pa.array(np.concatenate(parts) if parts else [])

    return scored


def row_sums(values: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Sum the values (or vectors) of each row; ``rows`` is in order and may skip some."""
    total = np.zeros((count, *values.shape[1:]))
    if len(rows):
        starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        total[rows[starts]] = np.add.reduceat(values, starts, axis=0)
    return total


def byte_hashes(data: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from starts and ends to the hashes of these slices of ``data``."""
    forward, back = powers(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * forward[: len(data)], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * back[starts])


class Words:
    """Words of a string column: byte ranges, hashes and the range of words of each text.

    ``separators`` are the ASCII bytes between words; A-Z count as a-z unless ``lower`` is false.
    """

    def __init__(self, column: pa.Array, lower: bool = True, separators: bytes = WHITE_SPACE) -> None:
        self.data, self.offsets = text_bytes(column)
        size = len(self.data)
        inside = _inside(separators)[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < size)]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.hashes = byte_hashes(self.data, _LOWER_VALUES if lower else _BYTE_VALUES)(self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.bounds)

    def text_of_word(self) -> np.ndarray:
        """For each word, the row of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring values, in order; runs ignore text borders."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    found = hashes[: len(hashes) - size + 1].copy()
    for step in range(1, size):
        found = found * np.uint64(_BASE) + hashes[step : len(hashes) - size + 1 + step]
    return mix(found, size)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
