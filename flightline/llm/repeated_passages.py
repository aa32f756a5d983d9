"""Removal of passages that an earlier document already holds, found byte by byte.

The search sorts text positions by the bytes that follow them, one digit of bytes at a time,
most significant first, and only as deep as the length of a passage. Positions in a group
of their own are done; groups that stay equal to full depth are exactly the repeated passages.

1. The first digit is a gram of GRAM bytes, and only a few positions take part: every window
   of passage length is represented by the least of its grams, so equal windows always meet.
2. The second digit is all the bytes of the neighbouring windows with the same representative.
   Where they agree with an earlier document, every one of these windows is repeated.
3. Runs of windows whose gram occurs in differing surroundings travel as text to the task of their
   gram. There every window is sorted by its real bytes, DIGIT of them in each pass. After each pass,
   groups that a single document has to itself are dropped; what the last pass leaves is repeated.
   Windows of a widespread gram travel singly instead, with all their bytes as one digit, so that
   they spread over many tasks.

Digits of more than DIGIT bytes are compared as 64-bit hashes. Positions travel as packed arrays, sorted
inside tasks. Before each exchange a task settles what it can by itself, so that a passage which is in
every document reaches the next task only a few times per 16 MB of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightline.llm.word_arrays import byte_hashes, mix, ranges, slices, text_bytes

GRAM = 20
DIGIT = 8  # bytes by which one pass sorts windows
PART_BYTES = 8 << 20  # text that one group of documents holds
BUCKET_BYTES = 12 << 20  # text whose positions one sorting task takes
SETTLE_BYTES = 16 << 20  # text that a task settles by itself before an exchange
WITNESSES = 32  # surroundings of a gram that are sent on from there; a gram with as many is widespread
_PACKED = "bucket int, part int, a binary, b binary, c binary"
_OPEN, _SETTLED, _WIDESPREAD = 0, 1, 2
_SINGLE, _BLOCK = -1, -2  # stand for the part in rows to be compared: of single values, or of whole runs as text


class Runs:
    """Neighbouring windows of each text that share their least gram: first and last start, gram and whole hash."""

    def __init__(self, texts: pa.Array, length: int) -> None:
        self.data, self.offsets = text_bytes(texts)
        self.hashes = byte_hashes(self.data)
        size = len(self.data)
        starts, ends = self.offsets[:-1], self.offsets[1:]
        windows = np.maximum(ends - starts - length + 1, 0)
        if not windows.sum():
            self.row = self.first = self.last = np.zeros(0, np.int64)
            self.gram = self.whole = np.zeros(0, np.uint64)
            return
        bits = np.uint64(int(size).bit_length())
        at = np.arange(size - GRAM + 1)
        grams = self.hashes(at, at + GRAM)
        least, width, wanted = grams >> bits << bits | at.astype(np.uint64), 1, length - GRAM + 1
        while width < wanted:
            step = min(width, wanted - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        row = np.repeat(np.arange(len(starts)), windows)
        window = ranges(starts, windows)
        chosen = (least[window] & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
        new = np.append(True, (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1]))
        opens = np.flatnonzero(new)
        self.row, self.first, self.last = row[opens], window[opens], window[np.append(opens[1:], len(row)) - 1]
        self.gram, self.whole = grams[chosen[opens]], self.hashes(self.first, self.last + length)


def _part(ids: np.ndarray, parts: int) -> np.ndarray:
    """The group of documents that an id belongs to, as in _part_column."""
    return (ids ^ (ids >> 17)) % parts


def _part_column(parts: int):
    return F.pmod(F.col("doc_id").bitwiseXOR(F.shiftright("doc_id", 17)), F.lit(parts)).cast("int")


def _packed(keys: np.ndarray, columns: list[np.ndarray], part: int | None = None) -> pa.RecordBatch:
    """One row per key with the packed values of three columns; keys are parts of documents unless ``part`` is given."""
    order = np.argsort(keys, kind="stable")
    keys, columns = keys[order], [x[order] for x in columns]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    ends = np.append(starts, len(keys))[1:]
    found = keys[starts].astype(np.int32)
    own = pa.array(found if part is None else np.full(len(found), part, np.int32))
    packed = [pa.array([x[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()) for x in columns]
    return pa.record_batch([pa.array(found), own, *packed], ["bucket", "part", "a", "b", "c"])


def _unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in table.column(name).to_pylist() if x), kind)


def _sorted_groups(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by the keys (the last one matters least); where the first key is new, and where the first two are."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    flags = []
    for key in keys[:2]:
        own = key[order]
        new = new.copy()
        new[1:] |= own[1:] != own[:-1]
        flags.append(new)
    return order, flags[0], flags[-1]


def _judge(gram: np.ndarray, whole: np.ndarray, ids: np.ndarray):
    """Order of the runs; which ones an earlier document has too; how many surroundings their gram has, and which one it is."""
    order, new_gram, new_whole = _sorted_groups([gram, whole, ids])
    ids = ids[order]
    place = np.arange(len(order))
    later = ids > ids[np.maximum.accumulate(np.where(new_whole, place, 0))]
    starts = np.flatnonzero(new_gram)
    kinds = np.add.reduceat(new_whole.astype(np.int64), starts) if len(starts) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(order)))
    number = np.cumsum(new_whole)
    return order, later, np.repeat(kinds, sizes), number - np.repeat(number[starts], sizes), new_whole


def _verdicts(ids: np.ndarray, whole: np.ndarray, kind: np.ndarray, parts: int) -> pa.RecordBatch:
    return _packed(_part(ids, parts), [ids, whole, kind])


def _collect_runs(length: int, parts: int, buckets: int):
    """Runs of all texts by bucket of their gram, and verdicts on those that need no exchange."""

    def settle(found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        gram, whole, ids = (np.concatenate(x) for x in zip(*found, strict=True))
        order, later, kinds, number, new = _judge(gram, whole, ids)
        gram, whole, ids = gram[order], whole[order], ids[order]
        common = (kinds > WITNESSES) & ~later
        done = later | common
        yield _verdicts(ids[done], whole[done], np.where(later, _SETTLED, _WIDESPREAD)[done].astype(np.int8), parts)
        sent = new & (~common | (number < WITNESSES))
        by_doc = np.flatnonzero(sent)[np.argsort(ids[sent], kind="stable")]
        gram, whole, ids = gram[by_doc], whole[by_doc], ids[by_doc]
        yield _packed((gram % np.uint64(buckets)).astype(np.int64), [(gram >> np.uint64(32)).astype(np.uint32), whole, ids], _SINGLE)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in slices(batches):
            runs = Runs(batch.column("text"), length)
            found.append((runs.gram, runs.whole, np.asarray(batch.column("doc_id"))[runs.row]))
            size += int(runs.offsets[-1])
            if size >= SETTLE_BYTES:
                yield from settle(found)
                found, size = [], 0
        if found:
            yield from settle(found)

    return collect


def _compare_runs(parts: int):
    """Verdicts on the runs of a bucket: settled if an earlier document has the same, open if its gram has other surroundings."""

    def compare(table: pa.Table) -> pa.Table:
        passed = table.filter(pc.greater_equal(table.column("part"), 0))
        table = table.filter(pc.less(table.column("part"), 0))
        gram, whole, ids = _unpacked(table, "a", np.uint32), _unpacked(table, "b", np.uint64), _unpacked(table, "c", np.int64)
        order, later, kinds, _, _ = _judge(gram, whole, ids)
        done = later | (kinds > 1)
        kind = np.where(later, _SETTLED, np.where(kinds < WITNESSES, _OPEN, _WIDESPREAD))[done].astype(np.int8)
        return pa.concat_tables([passed, pa.Table.from_batches([_verdicts(ids[order][done], whole[order][done], kind, parts)], passed.schema)])

    return compare


def _collect_windows(length: int, parts: int, buckets: int):
    """Spans of settled runs, and the single windows of open ones by bucket of their bytes."""

    def collect(texts: pa.Table, verdicts: pa.Table) -> pa.Table:
        ids, whole, kind = _unpacked(verdicts, "a", np.int64), _unpacked(verdicts, "b", np.uint64), _unpacked(verdicts, "c", np.int8)
        keys = whole + mix(ids.view(np.uint64))
        settled, opened, widespread = (np.unique(keys[kind == x]) for x in (_SETTLED, _OPEN, _WIDESPREAD))
        spans, windows, blocks = [np.zeros((3, 0), np.int64)], [np.zeros((3, 0), np.int64)], []
        for batch in slices(iter(texts.select(["doc_id", "text"]).combine_chunks().to_batches())):
            runs = Runs(batch.column("text"), length)
            own = np.asarray(batch.column("doc_id"))[runs.row]
            keys = runs.whole + mix(own.view(np.uint64))
            begin = runs.offsets[:-1][runs.row]
            hit = np.isin(keys, settled)
            spans.append(np.stack([own[hit], (runs.first - begin)[hit], (runs.last - begin + length)[hit]]))
            single = np.isin(keys, widespread)
            left = np.flatnonzero(~hit & single)
            sizes = (runs.last - runs.first + 1)[left]
            at = ranges(runs.first[left], sizes)
            values = runs.hashes(at, at + length).view(np.int64)
            windows.append(np.stack([values, np.repeat(own[left], sizes), at - np.repeat(begin[left], sizes)]))
            left = np.flatnonzero(~hit & ~single & np.isin(keys, opened))
            blocks.append((runs.gram[left], own[left], (runs.first - begin)[left], _pieces(runs, left, length)))
        value, ids, start = np.concatenate(windows, axis=1)
        order, later = _later_windows(value, ids)
        value, ids, start = value[order], ids[order], start[order]
        spans.append(np.stack([ids[later], start[later], start[later] + length]))
        value, ids, start = value[~later], ids[~later], start[~later]
        blocks = _blocks(blocks, buckets)
        batches = [_spans(np.concatenate(spans, axis=1), parts), _packed(value % buckets, [value, ids, start], _SINGLE), blocks]
        return pa.Table.from_batches(batches)

    return collect


def _pieces(runs: Runs, chosen: np.ndarray, length: int) -> list[bytes]:
    """The text of the chosen runs."""
    whole = runs.data.tobytes()
    return [whole[a:b] for a, b in zip(runs.first[chosen].tolist(), (runs.last[chosen] + length).tolist(), strict=True)]


def _blocks(found: list[tuple], buckets: int) -> pa.RecordBatch:
    """Whole runs by bucket of their gram: their text, its lengths, and (id, start) pairs."""
    texts = np.array([x for part in found for x in part[3]] + [None], object)[:-1]
    gram, ids, start = (np.concatenate([part[k] for part in found] or [np.zeros(0, np.int64)]) for k in range(3))
    key = (gram.astype(np.uint64) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(key, kind="stable")
    bounds = np.append(np.flatnonzero(np.append(True, np.diff(key[order]) > 0)[: len(key)]), len(key))
    rows: list[list] = [[], [], [], [], []]
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        own = order[a:b]
        values = int(key[own[0]]), _BLOCK, b"".join(texts[own]), np.array([len(x) for x in texts[own]]).tobytes(), np.stack([ids[own], start[own]]).T.tobytes()
        for column, value in zip(rows, values, strict=True):
            column.append(value)
    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.record_batch([pa.array(x, kind) for x, kind in zip(rows, kinds, strict=True)], ["bucket", "part", "a", "b", "c"])


def _block_windows(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and start of every window of whole runs that an earlier document holds too."""
    data, sizes = _unpacked(table, "a", np.uint8), _unpacked(table, "b", np.int64)
    ids, start = _unpacked(table, "c", np.int64).reshape(-1, 2).T
    begin, windows = np.cumsum(sizes) - sizes, sizes - length + 1
    run = np.repeat(np.arange(len(sizes), dtype=np.int32), windows)
    at = ranges(begin, windows)
    later = later_by_digits(data, at, ids[run], length)
    run = run[later]
    return ids[run], at[later] - begin[run] + start[run]


def later_by_digits(data: np.ndarray, at: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """Which of the windows that start ``at`` these places of ``data`` a document with a smaller id holds too.

    A radix sort, most significant digit first: each pass sorts the groups that are left by their next
    DIGIT bytes (the last pass by the last ones) and drops the new groups that lie in one document only.
    """
    left, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for offset in [*range(0, length - DIGIT, DIGIT), length - DIGIT]:
        if not len(left):
            break
        digits = np.ndarray(len(data) - DIGIT + 1, ">u8", data, strides=(1,))
        digit = digits[at[left] + offset].astype(np.uint64)
        order = np.lexsort([digit, group])
        left, group, digit = left[order], group[order], digit[order]
        new = np.append(True, (group[1:] != group[:-1]) | (digit[1:] != digit[:-1]))
        starts = np.flatnonzero(new)
        own = ids[left]
        shared = np.minimum.reduceat(own, starts) < np.maximum.reduceat(own, starts)
        kept = np.repeat(shared, np.diff(np.append(starts, len(left))))
        left, group = left[kept], np.cumsum(new)[kept]
    order, later = _later_windows(group, ids[left])
    return left[order][later]


def _later_windows(value: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by value and id, and which windows an earlier document has too."""
    order, _, _ = _sorted_groups([value, ids])
    value, ids = value[order], ids[order]
    new = np.append(True, value[1:] != value[:-1])[: len(value)]
    return order, ids > ids[np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))]


def _spans(spans: np.ndarray, parts: int) -> pa.RecordBatch:
    """Spans by part of their document, each document's touching ones joined."""
    ids, start, end = spans[:, np.lexsort(spans[1::-1])]
    if len(ids):
        new = np.append(True, ids[1:] != ids[:-1])
        group = np.cumsum(new)
        span = int(end.max()) + 1
        reach = np.maximum.accumulate(group * span + end) - group * span
        new[1:] |= start[1:] > reach[:-1]
        starts = np.flatnonzero(new)
        ids, start, end = ids[starts], start[starts], np.maximum.reduceat(end, starts)
    return _packed(_part(ids, parts), [ids, start, end])


def _compare_windows(length: int, parts: int):
    """Spans of the windows that an earlier document holds too."""

    def compare(table: pa.Table) -> pa.Table:
        passed = table.filter(pc.greater_equal(table.column("part"), 0))
        table = table.filter(pc.less(table.column("part"), 0))
        single = table.filter(pc.equal(table.column("part"), _SINGLE))
        block = table.filter(pc.equal(table.column("part"), _BLOCK))
        value, ids, start = (_unpacked(single, name, np.int64) for name in "abc")
        order, later = _later_windows(value, ids)
        found = [(ids[order][later], start[order][later]), _block_windows(block, length)]
        ids, start = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.concat_tables([passed, pa.Table.from_batches([_spans(np.stack([ids, start, start + length]), parts)], passed.schema)])

    return compare


def _cut(texts: pa.Table, spans: pa.Table) -> pa.Table:
    """Each document with its joined spans and the bytes outside them."""
    found = np.stack([_unpacked(spans, name, np.int64) for name in "abc"])
    ids, start, end = found[:, np.argsort(found[0], kind="stable")]
    out: list[list] = [[], [], []]
    for batch in slices(iter(texts.select(["doc_id", "text"]).combine_chunks().to_batches())):
        data, offsets = text_bytes(batch.column("text"))
        for row, own in enumerate(batch.column("doc_id").to_pylist()):
            text = data[offsets[row] : offsets[row + 1]]
            a, b = (np.searchsorted(ids, own, side) if own is not None else 0 for side in ("left", "right"))
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, start[a:b], 1)
            np.add.at(edges, end[a:b], -1)
            gone = np.cumsum(edges)[:-1] > 0
            turns = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]])))
            out[0].append(own)
            out[1].append([{"start": x, "end": y} for x, y in turns.reshape(-1, 2).tolist()])
            out[2].append(text[~gone].tobytes())
    kinds = [pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()]
    return pa.table([pa.array(x, kind) for x, kind in zip(out, kinds, strict=True)], ["doc_id", "spans", "rest"])


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """One row per document: doc_id, ``spans`` (removed byte ranges) and ``rest`` (the remaining bytes).

    A byte is removed if it lies in a string of ``length`` bytes that also starts in a document with a
    smaller doc_id, as the texts were given. A null text is empty. Documents without an id stay whole.
    Rows with the same id count as one document, so that they lose nothing to each other. Texts of any
    length are searched whole.
    """
    known = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    size = known.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts, buckets = size // PART_BYTES | 1, size // BUCKET_BYTES + 1
    runs = known.mapInArrow(_collect_runs(length, parts, buckets), _PACKED)
    verdicts = runs.groupBy("bucket").applyInArrow(_compare_runs(parts), _PACKED)
    texts = known.withColumn("part", _part_column(parts)).repartition("part")
    windows = texts.groupBy("part").cogroup(verdicts.groupBy("part")).applyInArrow(_collect_windows(length, parts, buckets), _PACKED)
    spans = windows.groupBy("bucket").applyInArrow(_compare_windows(length, parts), _PACKED)
    schema = "doc_id long, spans array<struct<start: long, end: long>>, rest binary"
    cut = texts.groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(_cut, schema)
    none = F.array().cast("array<struct<start: long, end: long>>")
    whole = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return cut.union(docs.where("doc_id IS NULL").select("doc_id", none, whole))
