"""Token counts of whole texts by byte-pair encoding over numpy arrays.

The pieces of a text ("pre-tokens") are cut by the encoder's pattern. All pieces that
a worker hasn't met before are then merged together: their symbols lie in one ragged
array, and each step merges the lowest-ranked pair of every piece at the same time.
What is left when no piece has a known pair are the tokens.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from flightline.llm.word_arrays import cuts

# The split pattern of byte-level vocabularies.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")  # a space that doesn't begin a piece
TABLE_BITS = 21  # slots of the merge table: 2 ** TABLE_BITS
KNOWN_BYTES = 128 << 20  # memory for the chunks whose counts a worker keeps; it starts anew beyond that
ENTRY_BYTES = 100  # what a kept chunk takes besides its text
LONG_CHUNK = 100  # letters from which a chunk isn't kept, since it hardly ever comes again
SLICE_BYTES = 4 << 20  # texts are counted in slices of about this size
_NEVER = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: itself if printable, else the next free one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [x for x in range(256) if x not in printable]
    return {chr(x): x for x in printable} | {chr(256 + k): x for k, x in enumerate(rest)}


class PairMerger:
    """The merge table of a byte-level BPE vocabulary, as sorted arrays."""

    def __init__(self, definition: str) -> None:
        """``definition``: the text of a tokenizer file with a byte-level BPE model."""
        content = json.loads(definition)
        ids = content["model"]["vocab"]
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for letter, byte in byte_letters().items():
            self.byte_ids[byte] = ids[letter]
        merges = [x.split(" ") if isinstance(x, str) else x for x in content["model"]["merges"]]
        left, right = np.array([[ids[a], ids[b]] for a, b in merges], dtype=np.int64).T
        made = np.array([ids[a + b] for a, b in merges], dtype=np.int64)
        # A merge may be done everywhere at once unless its product is part of an earlier-ranked pair.
        first_use = np.full(max(ids.values()) + 1, _NEVER)
        np.minimum.at(first_use, left, np.arange(len(left)))
        np.minimum.at(first_use, right, np.arange(len(left)))
        self.alone = first_use[made] < np.arange(len(made))
        self._index(left << 32 | right, made)
        special = [x["content"] for x in content.get("added_tokens", ()) if x["content"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def _index(self, pairs: np.ndarray, made: np.ndarray) -> None:
        """A table from hashed pairs to ranks; the few pairs that share a slot also stand in a sorted list."""
        self.pairs, self.made = pairs, made
        self.slots = np.full(1 << TABLE_BITS, -1, dtype=np.int32)
        slot = self._slot(pairs)
        self.slots[slot] = np.arange(len(pairs))
        shared = np.flatnonzero(np.bincount(slot, minlength=1 << TABLE_BITS)[slot] > 1)
        self.shared = shared[np.argsort(pairs[shared])]
        self.slots[slot[shared]] = -2

    @staticmethod
    def _slot(pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def ranks(self, symbols: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Rank of each symbol with its right neighbour of the same piece; beyond all ranks if there is none."""
        found = np.full(len(symbols), _NEVER)
        if len(symbols) > 1:
            pairs = symbols[:-1] << 32 | symbols[1:]
            rank = self.slots[self._slot(pairs)].astype(np.int64)
            unsure = np.flatnonzero(rank == -2)
            if len(unsure):
                at = np.searchsorted(self.pairs[self.shared], pairs[unsure])
                rank[unsure] = self.shared[np.minimum(at, len(self.shared) - 1)]
            known = (rank >= 0) & (self.pairs[rank] == pairs) & (row[1:] == row[:-1])
            found[:-1][known] = rank[known]
        return found

    def counts(self, pieces: list[bytes]) -> np.ndarray:
        """Tokens of each piece."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        counts = lengths.copy()
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        row = np.repeat(np.arange(len(pieces)), lengths)
        while len(symbols):
            rank = self.ranks(symbols, row)
            starts = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            sizes = np.diff(np.append(starts, len(row)))
            lowest = np.minimum.reduceat(rank, starts)
            least = np.repeat(lowest, sizes)
            hit = (rank == least) & (least < _NEVER)
            # In a run of overlapping pairs ("aaaa") every other one merges, from the left.
            at = np.flatnonzero(hit)
            new_run = np.append(True, np.diff(at) > 1)[: len(at)]
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            # Where the order of merges could matter, only the leftmost pair of a piece merges in a step.
            first = np.append(True, np.diff(row[at]) > 0)[: len(at)]
            at = at[first | ~self.alone[rank[at]]]
            symbols[at] = self.made[rank[at]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            live = np.repeat(lowest < _NEVER, sizes)
            done = starts[lowest == _NEVER]
            counts[row[done]] = sizes[lowest == _NEVER]
            symbols, row = symbols[keep & live], row[keep & live]
        return counts


class TokenCounter:
    """Counts tokens text by text, remembering the counts of chunks between spaces.

    A space followed by something else than white space always begins a piece. If a text has
    no other spaces, its chunks can be cut at them and counted on their own.
    """

    def __init__(self, merger: PairMerger) -> None:
        self.merger = merger
        self.spaced: dict[str, int] = {}  # tokens of a chunk with the space before it
        self.plain: dict[str, int] = {}  # tokens of a chunk as it is
        self.size = 0  # bytes that both take, roughly

    def _remember(self, known: dict[str, int], chunks: list[str], tokens: np.ndarray) -> None:
        known.update(zip(chunks, tokens.tolist(), strict=True))
        self.size += sum(map(sys.getsizeof, chunks)) + ENTRY_BYTES * len(chunks)

    def _forget(self, known: dict[str, int], chunks: set[str]) -> None:
        """Drop the long ones of these chunks."""
        for chunk in [x for x in chunks if len(x) >= LONG_CHUNK]:
            del known[chunk]
            self.size -= sys.getsizeof(chunk) + ENTRY_BYTES

    def _learn_spaced(self, chunks: set[str]) -> None:
        """Count new chunks with the space before them; joined by spaces, they are cut as if alone."""
        new = list(chunks.difference(self.spaced))
        if new:
            pieces = [x.encode() for x in PIECES.findall(" " + " ".join(new))]
            chunk = np.cumsum([x[0] == 32 for x in pieces]) - 1
            tokens = np.bincount(chunk, self.merger.counts(pieces)).astype(np.int64)
            self._remember(self.spaced, new, tokens)

    def _learn_plain(self, chunks: set[str]) -> None:
        """Count new chunks as they are."""
        new = list(chunks.difference(self.plain))
        cut = [PIECES.findall(chunk) for chunk in new]
        ends = np.cumsum([0, *map(len, cut)])
        tokens = np.cumsum(np.append(0, self.merger.counts([x.encode() for found in cut for x in found])))
        self._remember(self.plain, new, np.diff(tokens[ends]))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; 0 for null."""
        spaced: list[list[str]] = []
        plain: list[list[str]] = []
        extra = []
        for text in texts.to_pylist():
            special = self.merger.special
            parts = special.split(text) if text and special and special.search(text) else [text or ""]
            after, alone = [], []
            for part in parts:
                if LOOSE_SPACE.search(part):
                    alone += PIECES.findall(part)
                else:
                    first, *rest = part.split(" ")
                    alone.append(first)
                    after += rest
            spaced.append(after)
            plain.append(alone)
            extra.append(len(parts) - 1)
        spaced_chunks, plain_chunks = set().union(*spaced), set().union(*plain)
        self._learn_spaced(spaced_chunks)
        self._learn_plain(plain_chunks)
        of_spaced, of_plain = self.spaced.__getitem__, self.plain.__getitem__
        found = [sum(map(of_spaced, a)) + sum(map(of_plain, b)) + c for a, b, c in zip(spaced, plain, extra, strict=True)]
        self._forget(self.spaced, spaced_chunks)
        self._forget(self.plain, plain_chunks)
        if self.size > KNOWN_BYTES:
            self.spaced, self.plain, self.size = {}, {}, 0
        return np.array(found, dtype=np.int64)


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    """One counter for each worker process, so that later tasks know the chunks of earlier ones."""
    return TokenCounter(PairMerger(definition))


def token_count(text: Column, definition: str) -> Column:
    """Tokens of each whole text, without begin or end tokens; 0 for null.

    ``definition`` is the content of a tokenizer file with a byte-level BPE model. Its added
    tokens, such as an end-of-text mark, count as one token wherever their text occurs.
    """

    @F.arrow_udf("long")
    def counted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(definition)
        for column in columns:
            parts = [counter.count(column.slice(a, b - a)) for a, b in cuts(column, SLICE_BYTES)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.int64())

    return counted(text)
