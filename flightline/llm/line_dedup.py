"""Removal of runs of lines that an earlier place already holds.

A run is worth removing if it has RUN_WORDS words or RUN_LINES lines; shorter ones also recur by
chance. The shortest such runs are the windows of a winnowing: of each window, only the line with the
least hash is its fingerprint, and fingerprints are looked up among all texts. A repeated run holds a
whole window, so it shares that window's fingerprint with its copy. Around shared fingerprints, matches are
extended both ways: every window that has one is compared as a whole, and matching windows cover each
line of any longer run. So a repeated run goes as a whole, and only its first copy stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightline.llm.word_arrays import Words, mix, ngrams, slices
from flightline.session import stored

RUN_WORDS = 10
RUN_LINES = 3
BROADCAST_ROWS = 1_000_000  # shared fingerprints that are sent to every executor; more are joined by a shuffle
_ROW = "doc_id long, version long, gram long, position int, lines int, fingerprint long"


def _line_hashes(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text row, number of words and hash (of the words) of every line that has a word."""
    breaks = np.flatnonzero(words.data == ord("\n"))
    line = np.searchsorted(breaks, words.starts)
    row = words.text_of_word()
    new = np.flatnonzero(np.append(True, (line[1:] != line[:-1]) | (row[1:] != row[:-1]))[: len(line)])
    sizes = np.diff(np.append(new, len(line)))
    place = np.arange(len(line)) - np.repeat(new, sizes) if len(new) else new
    total = np.add.reduceat(mix(words.hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), new) if len(new) else words.hashes
    return row[new], sizes, total


def _shortest_runs(row: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each number of lines, where runs of that many start from which no line can be left out at one of the ends."""
    before = np.append(0, np.cumsum(sizes))
    for lines in range(1, RUN_LINES + 1):
        at = np.arange(max(0, len(row) - lines + 1))
        at = at[row[at] == row[at + lines - 1]]
        if lines < RUN_LINES:
            at = at[before[at + lines] - before[at] >= RUN_WORDS]
        shorter = np.minimum(before[at + lines - 1] - before[at], before[at + lines] - before[at + 1])
        yield lines, at[shorter < RUN_WORDS]


def _least_lines(hashes: np.ndarray, at: np.ndarray, lines: int) -> np.ndarray:
    """For each window of so many lines, where its line with the least hash is, the first among equals."""
    return at + np.argmin(hashes[at[:, None] + np.arange(lines)], axis=1) if len(at) else at


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least line of every window, once for each place."""
    for batch in slices(batches):
        row, sizes, hashes = _line_hashes(Words(batch.column("text"), lower=False))
        places = [_least_lines(hashes, at, lines) for lines, at in _shortest_runs(row, sizes)]
        yield pa.record_batch([pa.array(hashes[np.unique(np.concatenate(places))].view(np.int64))], ["fingerprint"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        row, sizes, hashes = _line_hashes(Words(batch.column("text"), lower=False))
        first = np.searchsorted(row, np.arange(batch.num_rows))
        for lines, at in _shortest_runs(row, sizes):
            text = pa.array(row[at])
            grams, position = ngrams(hashes, lines)[at].view(np.int64), (at - first[row[at]]).astype(np.int32)
            least = hashes[_least_lines(hashes, at, lines)].view(np.int64)
            columns = [batch.column("doc_id").take(text), batch.column("version").take(text), *map(pa.array, (grams, position, np.full(len(at), lines, np.int32), least))]
            yield pa.record_batch(columns, ["doc_id", "version", "gram", "position", "lines", "fingerprint"])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, version, runs): the runs of lines to remove, as ranges [start, end) of the lines with words.

    ``version`` is the hash of the text. The first place of a run, by doc_id and position, stays.
    """
    keyed = docs.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("version"), "text")
    shared = stored(keyed.mapInArrow(_fingerprints, "fingerprint long").groupBy("fingerprint").count().where("count > 1").select("fingerprint"), "shared-fingerprints")
    shared = F.broadcast(shared) if shared.count() <= BROADCAST_ROWS else shared
    found = stored(keyed.mapInArrow(_windows, _ROW).join(shared, "fingerprint").drop("fingerprint"), "line-windows")
    first = found.groupBy("gram").agg(F.min(F.struct("doc_id", "version", "position")).alias("first"), F.count("*").alias("places"))
    # Stored, so that the join can split the places of a very common line.
    first = stored(first.where("places > 1").drop("places"), "repeated-lines")
    later = found.join(first, "gram").where(F.struct("doc_id", "version", "position") > F.col("first"))
    same_text = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))
    # Within a text, copies start after the end of what they repeat.
    start = F.when(same_text, F.greatest(F.col("position"), F.col("first.position") + F.col("lines"))).otherwise(F.col("position"))
    runs = later.select("doc_id", "version", F.struct(start.alias("start"), (F.col("position") + F.col("lines")).alias("end")).alias("run"))
    return runs.where("run.start < run.end").groupBy("doc_id", "version").agg(F.collect_set("run").alias("runs"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, their text without the repeated runs of lines.

    Lines are equal if their words are. Lines without words stay. Rows without an id, and null texts,
    stay as they are; equal rows are treated alike. Texts that lose nothing stay byte for byte.
    """

    @F.arrow_udf("string")
    def shortened(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, runs in batches:
            out = []
            for text, own in zip(texts, runs, strict=True):
                own = own.as_py()
                text = text.as_py()
                if own and text:
                    lines = text.split("\n")
                    full = np.flatnonzero([bool(line.strip(" \t\n\v\f\r")) for line in lines])
                    gone = {int(k) for run in own for k in full[run["start"] : run["end"]]}
                    text = "\n".join(line for k, line in enumerate(lines) if k not in gone)
                out.append(text)
            yield pa.array(out, pa.string())

    runs = repeated_runs(docs).select(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), F.col("runs").alias("_runs"))
    joined = docs.join(runs, (docs["doc_id"] == F.col("_doc")) & (F.xxhash64(docs["text"]) == F.col("_version")), "left")
    return joined.select(*(shortened(docs["text"], F.col("_runs")).alias("text") if name == "text" else docs[name] for name in docs.columns))
