"""Tokens of two tokenizers side by side: which tokens of one cover the same bytes as those of the other.

Both tokenizers cut the same bytes, so their tokens are compared by where they end. The ends that both have are
found by a galloping intersection: every end of the shorter list looks into the longer one, in steps that double
until they pass it, then by halving the last step. Common ends slice the tokens into groups, and the ranks of
neighbouring ends in the longer list give the range of tokens that each token overlaps.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flightline.llm.token_counts import byte_letters
from flightline.llm.word_arrays import ranges, slices
from flightline.session import stored

BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")  # neither tokenizer has a token across such a space, and both have one that starts there
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
KNOWN_WORDS = 400_000  # words whose tokens a worker remembers; it starts anew beyond that
KNOWN_LETTERS = 64  # longer words are not remembered
BROADCAST_LINKS = 1_000_000  # most frequent links whose counts are sent to every executor
ID_BITS = 20


class WordTokens:
    """Token ids of words by a byte-level BPE tokenizer (first) and a piece tokenizer (second), each with a space before the word."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        """``byte_level`` is the text of a tokenizer file, ``pieces`` the content of a piece model."""
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=pieces)
        letters = byte_letters()
        of_id = {i: bytes(letters[x] for x in token) for token, i in json.loads(byte_level)["model"]["vocab"].items() if all(x in letters for x in token)}
        self.first_bytes = [of_id.get(i, b"") for i in range(max(of_id) + 1)]
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes.fromhex(m[1]) if (m := BYTE_PIECE.fullmatch(x)) else x.replace("▁", " ").encode() for x in names]
        self.sizes = [np.array([len(x) for x in table]) for table in (self.first_bytes, self.second_bytes)]  # bytes of each token
        self.known: tuple[dict[str, bytes], dict[str, bytes]] = ({}, {})  # packed ids of words
        self.broken: set[str] = set()  # words that one of the tokenizers doesn't give back byte for byte

    def _learn(self, words: list[str]) -> None:
        spaced = [" " + word for word in words]
        data = "".join(spaced).encode()
        ends = np.cumsum([len(x.encode()) for x in spaced])
        first = [x.ids for x in self.first.encode_batch(spaced, add_special_tokens=False)]
        both = (first, self.first_bytes), (self.second.encode(words, num_threads=1), self.second_bytes)
        for known, size, (encoded, table) in zip(self.known, self.sizes, both, strict=True):
            ids = np.fromiter(chain.from_iterable(encoded), "<u4")
            cuts = np.cumsum([0, *map(len, encoded)]).tolist()
            known.update(zip(words, [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], strict=True))
            given_back = np.append(0, np.cumsum(size[ids]))[cuts[1:]]
            if not np.array_equal(given_back, ends) or b"".join(map(table.__getitem__, ids.tolist())) != data:
                self.broken.update(w for w, x, own in zip(words, spaced, encoded, strict=True) if b"".join(map(table.__getitem__, own)) != x.encode())

    def tokens(self, texts: list[str | None]) -> list[list[bytes]]:
        """For each tokenizer, the packed ids of each text; none if the text is empty or isn't given back byte for byte."""
        if len(self.known[0]) > KNOWN_WORDS:
            self.known, self.broken = ({}, {}), set()
        words = [BETWEEN_WORDS.split(text) if text else [] for text in texts]
        new = [word for word in set().union(*words) if word not in self.known[0]]
        self._learn(new)
        words = [found if self.broken.isdisjoint(found) else [] for found in words]
        packed = [[b"".join(map(known.__getitem__, found)) for found in words] for known in self.known]
        for word in new:
            if len(word) > KNOWN_LETTERS:
                self.broken.discard(word)
                for known in self.known:
                    del known[word]
        return packed


def gallop(ends: np.ndarray, longer: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each end, the first place in ``longer`` that is not before it. Both are in order; the search begins at ``start``.

    No end may lie beyond the last of ``longer``.
    """
    ahead = longer[start] < ends
    low, high = np.where(ahead, start + 1, 0), np.where(ahead, len(longer) - 1, start)  # the place lies in low..high
    for way, active in ((1, np.flatnonzero(ahead)), (-1, np.flatnonzero(~ahead))):
        step = 1
        while len(active):
            place = np.clip(start[active] + way * step, 0, len(longer) - 1)
            before = longer[place] < ends[active]
            low[active[before]] = place[before] + 1
            high[active[~before]] = place[~before]
            active = active[before if way == 1 else ~before & (place > 0)]
            step *= 2
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        before = longer[middle] < ends[active]
        low[active[before]] = middle[before] + 1
        high[active[~before]] = middle[~before]
        active = active[low[active] < high[active]]
    return high


def _group_texts(ids: list[np.ndarray], last: list[np.ndarray], texts: np.ndarray, of_group: np.ndarray) -> list[str]:
    """The groups of each text, written like ``7,12|9;4|1,3``: ids of the first tokenizer, a bar, ids of the second.

    ``last`` has the places of the last token of every group for either tokenizer, ``of_group`` the text of a group.
    """
    sizes = [np.diff(x, prepend=-1) for x in last]
    starts = np.cumsum(sizes[0] + sizes[1]) - sizes[0] - sizes[1]
    written = np.zeros(int(sizes[0].sum() + sizes[1].sum()), np.dtype([("id", "S7"), ("mark", "S1")]))
    written["mark"] = b","
    for first, size, own in ((starts, sizes[0], ids[0]), (starts + sizes[0], sizes[1], ids[1])):
        written["id"][ranges(first, size)] = np.arange(own.max(initial=0) + 1).astype("S7")[own]
    written["mark"][starts + sizes[0] - 1] = b"|"
    written["mark"][starts + sizes[0] + sizes[1] - 1] = b";"
    cuts = np.append(starts, len(written))[np.searchsorted(of_group, np.arange(len(texts) + 1))]
    return [written[a:b].tobytes().translate(None, b"\0").decode()[:-1] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _align(texts: np.ndarray, short: list[bytes], long: list[bytes], sizes: list[np.ndarray], swapped: bool) -> pa.Table:
    """Align texts of which the tokenizer of ``short`` made no more tokens; ``swapped`` if that is the second one."""
    ids = [np.frombuffer(b"".join(x), "<u4").astype(np.int64) for x in (short, long)]
    counts = [np.array([len(x) // 4 for x in packed], np.int64) for packed in (short, long)]
    ends = [np.cumsum(size[own]) for size, own in zip(sizes, ids, strict=True)]
    text = np.repeat(np.arange(len(texts)), counts[0])
    own_start, other_start = (np.cumsum(c) - c for c in counts)
    # The other list has passed about the same share of its ends here.
    share = (np.arange(len(text)) - own_start[text]) * counts[1][text] // np.maximum(counts[0][text], 1)
    place = gallop(ends[0], ends[1], other_start[text] + share)
    common = ends[1][place] == ends[0]
    group_ends = [np.flatnonzero(common), place[common]]
    # A token overlaps what ends behind its start, up to the first token that doesn't end before it.
    begin = np.append(0, (place + common)[:-1])[: len(place)]
    overlaps = place - begin + 1
    links = [np.repeat(ids[0], overlaps), ids[1][ranges(begin, overlaps)]]
    if swapped:
        ids, counts, group_ends, links = ids[::-1], counts[::-1], group_ends[::-1], links[::-1]
    keys, times = np.unique(np.repeat(text, overlaps) << 2 * ID_BITS | links[0] << ID_BITS | links[1], return_counts=True)
    bounds = np.searchsorted(keys >> 2 * ID_BITS, np.arange(len(texts) + 1)).astype(np.int32)
    low = (1 << ID_BITS) - 1
    fields = [pa.array((keys >> ID_BITS & low).astype(np.int32)), pa.array((keys & low).astype(np.int32)), pa.array(times.astype(np.int32))]
    of_group = text[common]
    return pa.table({
        "row": texts,
        "n_a": counts[0],
        "n_b": counts[1],
        "n_groups": np.bincount(of_group, minlength=len(texts)),
        "groups": pa.array(_group_texts(ids, group_ends, texts, of_group), pa.string()),
        "links": pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(fields, ["a", "b", "times"])),
    })


@lru_cache(maxsize=1)
def _word_tokens(byte_level: str, pieces: bytes) -> WordTokens:
    """One memory of words for each worker process."""
    return WordTokens(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, groups and links.

    The texts are cut, with a space before them, by a byte-level BPE tokenizer (a, the text of its file) and a piece
    tokenizer (b, the content of its model). ``groups`` are the shortest runs of tokens that cover the same bytes,
    written like ``7,12|9;4|1,3``; ``links`` has each pair of ids whose tokens overlap and how often they do. Texts
    that are null, empty or not given back byte for byte have no tokens. Long texts are aligned whole.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokens(byte_level, pieces)
        for batch in slices(batches):
            first, second = words.tokens(batch.column("text").to_pylist())
            longer = np.array([len(a) > len(b) for a, b in zip(first, second, strict=True)], bool)
            parts = []
            for swapped in (False, True):
                rows = np.flatnonzero(longer == swapped)
                own = [[packed[k] for k in rows] for packed in (first, second)]
                parts.append(_align(rows, *(own[::-1] if swapped else own), words.sizes[::-1] if swapped else words.sizes, swapped))
            found = pa.concat_tables(parts).sort_by("row").combine_chunks()
            yield from found.set_column(0, "doc_id", batch.column("doc_id")).to_batches()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(aligned, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, links array<struct<a:int,b:int,times:int>>")


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Add n_links, n_best and count_sum to aligned documents, and drop their links.

    The count of a link is the number of documents that have it. ``n_best`` are the overlaps whose link no other one
    of the same first id exceeds, ``count_sum`` adds up the counts of all overlaps. The counts of the most frequent
    links are sent to every executor, so only rare ones, which no document shares with very many others, are joined
    by a shuffle. The documents are best read from a table, since they are gone through twice.
    """
    numbered = aligned.withColumn("row", F.monotonically_increasing_id())
    links = numbered.select("row", F.inline("links"))
    counts = stored(links.groupBy("a", "b").agg(F.count("*").alias("count")), "link-counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = stored(counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best")), "best-links")
    limit = counts.select("count").orderBy(F.desc("count")).offset(BROADCAST_LINKS).first()
    frequent = counts if limit is None else counts.where(F.col("count") > limit["count"])
    known = links.join(F.broadcast(frequent), ["a", "b"], "left")
    if limit is not None:
        rare = known.where("count IS NULL").select("row", "a", "b", "times").join(counts.where(F.col("count") <= limit["count"]), ["a", "b"])
        known = known.where("count IS NOT NULL").unionByName(rare)
    sums = known.groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    joined = numbered.drop("links").join(sums, "row", "left").drop("row")
    return joined.fillna(0, ["n_links", "n_best", "count_sum"])
