"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint bit is set when most shingle hashes of the text have it, so similar texts differ in few bits. Two
fingerprints that differ in at most four bits agree in at least four of their eight bytes. An inverted index by byte
position brings such pairs together: in its lists, the bytes that two fingerprints share at equal positions are
counted, pairs that reach four are kept, and their bits are compared.

One byte alone would put 1 of 256 fingerprints into a list. A list is therefore named by the bytes at three
positions, taken from the fewest triples of positions of which any four equal bytes contain one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flightline.llm.graph import components, first_reachable
from flightline.llm.word_arrays import slices, text_bytes
from flightline.session import stored

SHINGLE_WORDS = 4
HASH_SEED = 42
MOST_BITS = 4  # differing bits of linked fingerprints
SHARED_BYTES = 8 - MOST_BITS  # equal bytes that these are sure to have
PIECE = 1 << 16  # hashes whose bits are counted at a time
BLOCK = 2000  # fingerprints of a list that are compared with each other at once
TASK_ROWS = 200_000  # index entries that one task holds


def _list_positions() -> list[tuple[int, ...]]:
    """20 triples of byte positions; any four positions contain at least one.

    With the positions dealt into three groups, these are the triples within a group and those with two positions
    in a group and one in the next.
    """
    def counts(triple: tuple[int, ...]) -> list[int]:
        return [sum(x % 3 == group for x in triple) for group in range(3)]

    return [t for t in combinations(range(8), 3) if 3 in (c := counts(t)) or any(c[g] == 2 and c[(g + 1) % 3] == 1 for g in range(3))]


LIST_POSITIONS = _list_positions()


def fingerprint(text: bytes) -> int:
    """The fingerprint of a UTF-8 text; 0 without words. A-Z count as a-z, and fewer than four words are one shingle."""
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    last = min(SHINGLE_WORDS - 1, len(spaces))
    starts = [0, *(spaces[: len(spaces) - last] + 1).tolist()]
    ends = [*spaces[last:].tolist(), len(joined)]
    set_bits = np.zeros(64, np.int64)
    for first in range(0, len(starts), PIECE):
        shingles = (joined[a:b] for a, b in zip(starts[first : first + PIECE], ends[first : first + PIECE], strict=True))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        found = [fingerprint(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.record_batch([batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lists of the inverted index that each fingerprint belongs to."""
    for batch in batches:
        prints = np.ascontiguousarray(batch.column("fingerprint")).view(np.uint8).reshape(-1, 8).astype(np.int64)
        lists = [k << 24 | prints[:, a] << 16 | prints[:, b] << 8 | prints[:, c] for k, (a, b, c) in enumerate(LIST_POSITIONS)]
        yield pa.record_batch([pa.array(np.stack(lists, 1).ravel()), pa.array(np.repeat(np.asarray(batch.column("fingerprint")), len(lists)))], ["list", "fingerprint"])


def _linked(prints: np.ndarray) -> np.ndarray:
    """Which of the fingerprints are linked, as a square table."""
    parts = prints.view(np.uint8).reshape(-1, 8)
    shared = np.zeros((len(prints), len(prints)), np.uint8)
    for position in range(8):
        shared += parts[:, position, None] == parts[None, :, position]
    a, b = np.nonzero(shared >= SHARED_BYTES)
    near = np.bitwise_count(prints[a] ^ prints[b]) <= MOST_BITS
    shared[:] = 0
    shared[a[near], b[near]] = 1
    return shared.astype(bool)


def _compare(table: pa.Table) -> pa.Table:
    """Links (a, b) that connect what is linked within each list of a task."""
    table = table.sort_by("list")
    lists, prints = np.asarray(table.column("list")), np.asarray(table.column("fingerprint")).view(np.uint64)
    starts = np.flatnonzero(np.append(True, lists[1:] != lists[:-1]))
    found = [np.zeros((2, 0), np.uint64)]
    for a, b in zip(starts, np.append(starts[1:], len(lists)), strict=True):
        own = prints[a:b]
        label = first_reachable(_linked(own))
        moved = np.flatnonzero(label != np.arange(b - a))
        if len(moved):
            found.append(np.stack([own[moved], own[label[moved]]]))
    a, b = np.concatenate(found, axis=1).view(np.int64)
    return pa.table({"a": a, "b": b})


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints that differ in at most MOST_BITS bits.

    Lists longer than BLOCK are dealt into blocks, and every two blocks meet in a task of their own.
    """
    index = prints.select("fingerprint").mapInArrow(_index, "list long, fingerprint long")
    sizes = index.groupBy("list").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK)
    members = index.join(sizes, "list").select("list", "fingerprint", blocks.alias("blocks"), F.pmod(F.xxhash64("fingerprint"), blocks).alias("own"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where("blocks = 1 OR own != other")
    met = F.when(F.col("blocks") == 1, F.col("list")).otherwise(F.xxhash64("list", F.least("own", "other"), F.greatest("own", "other")))
    members = stored(members.select(met.alias("list"), "fingerprint"), "fingerprint-lists")
    tasks = 1 + members.count() // TASK_ROWS
    return members.groupBy(F.pmod(F.xxhash64("list"), F.lit(tasks)).alias("task")).applyInArrow(_compare, "a long, b long")


def simhash_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, fingerprint (64 bits as a long) and component_id.

    component_id is the smallest doc_id that links lead to. Texts without words, null ones included, have the
    fingerprint 0 and are linked like others. Texts are read whole, however long; repeated rows share a component;
    rows without an id stay, with a null component. Other columns are ignored.
    """
    prints = stored(docs.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id long, fingerprint long"), "fingerprints")
    distinct = prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    distinct = stored(distinct, "distinct-fingerprints")
    labels = components(near_fingerprints(distinct)).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    least = labelled.groupBy("label").agg(F.min("least").alias("component_id"))
    named = labelled.join(least, "label").select("fingerprint", "component_id")
    joined = prints.join(named, "fingerprint", "left")
    return joined.select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
