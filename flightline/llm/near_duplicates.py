"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Texts with equal shingle sets form one class, and only classes are compared. Every class
walks down several independent trees: a node is named by minwise tokens of the set, so that
similar sets tend to walk together. Nodes with few members are compared exhaustively on the
full sets; larger nodes branch again by a further token. A pair of sets with similarity s
ends in the same leaf of a tree of depth d with probability s**d, so branching ends at the depth
to which all trees together still find practically every link.

Nodes that are still large there hold groups of near-copies. They are dealt into parts that have a
few members in common, which mostly connects the whole group in one pass. Only members that are
not connected with most of their node yet are then compared with all of it, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightline.llm.graph import components, first_reachable
from flightline.session import stored
from flightline.llm.word_arrays import Words, mix, ngrams, slices

SHINGLE_WORDS = 5
TREES = 16
FIRST_DEPTH = 3  # tokens that name a tree's first nodes; the trees share none of these
FOUND_LINKS = 0.99  # part of the links that the trees must find at any depth
TOKENS = TREES * FIRST_DEPTH + 16  # minwise tokens of a set
LEAF_SETS = 1000  # members of a node that are compared exhaustively
SET_SHINGLES = 4000  # a node's size also counts its shingles: so many are as much as one member
PIVOTS = 8  # members that all parts of a large node have in common
BUCKET_BYTES = 8 << 20  # shingles that one task compares at a time
BROADCAST_ROWS = 1_000_000  # ids that are sent to every executor; more are joined by a shuffle

_RANDOM = np.random.default_rng(5)
_FLIPS, _FACTORS = _RANDOM.integers(0, 1 << 32, (2, TOKENS), dtype=np.uint32) | np.uint32(1)
_PATHS = np.stack([_RANDOM.permutation(TOKENS) for _ in range(TREES)])  # order in which each tree looks at the tokens
for _tree in range(TREES):
    _first = np.arange(_tree * FIRST_DEPTH, (_tree + 1) * FIRST_DEPTH)
    _PATHS[_tree] = np.append(_first, _PATHS[_tree][~np.isin(_PATHS[_tree], _first)])


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, and the bounds of each text's part.

    A text with fewer words than a shingle has one element, its whole word sequence; a text
    without words has none.
    """
    words = Words(texts)
    counts, starts = words.counts, words.bounds[:-1]
    rows, found = [], []
    for length in range(1, size + 1):
        grams = ngrams(words.hashes, length)
        of = np.flatnonzero(counts == length if length < size else counts >= size)
        parts = np.maximum(counts[of] - size + 1, 1)
        first = np.cumsum(parts) - parts
        at = np.arange(parts.sum()) + np.repeat(starts[of] - first, parts)
        rows.append(np.repeat(of, parts))
        found.append(grams[at])
    rows, found = np.concatenate(rows), np.concatenate(found)
    order = np.lexsort((found, rows))
    rows, found = rows[order], found[order]
    new = np.append(True, (rows[1:] != rows[:-1]) | (found[1:] != found[:-1]))[: len(rows)]
    return found[new], np.searchsorted(rows[new], np.arange(len(texts) + 1))


def _set_ids(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number per set that equal sets share; 0 for empty ones."""
    sums = np.append(np.uint64(0), np.cumsum(mix(sets, 1)))
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64), 2).astype(np.int64)


def _tokens(sets: np.ndarray, bounds: np.ndarray) -> list[bytes | None]:
    """The minwise tokens of each set: its least element under TOKENS different orders."""
    full = np.flatnonzero(np.diff(bounds))
    found = np.zeros((len(full), TOKENS), dtype=np.uint32)
    if len(full):
        short = (sets >> np.uint64(32)).astype(np.uint32)
        for k in range(TOKENS):
            found[:, k] = np.minimum.reduceat((short ^ _FLIPS[k]) * _FACTORS[k], bounds[full])
    out: list[bytes | None] = [None] * (len(bounds) - 1)
    for at, row in zip(full, found, strict=True):
        out[at] = row.tobytes()
    return out


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets, bounds = shingle_sets(batch.column("text"))
        columns = [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(_set_ids(sets, bounds)), pa.array(_tokens(sets, bounds), pa.binary())]
        yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_id", "tokens"])


def _first_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each set, its first node in every tree."""
    for batch in batches:
        tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint32).reshape(-1, TOKENS).astype(np.uint64)
        nodes = np.tile(np.arange(TREES, dtype=np.uint64), (len(tokens), 1))
        for depth in range(FIRST_DEPTH):
            nodes = mix(nodes + tokens[:, _PATHS[:, depth]] * np.uint64(0x9E3779B97F4A7C15), depth)
        set_id, n_shingles = (np.repeat(np.asarray(batch.column(name)), TREES) for name in ("set_id", "n_shingles"))
        columns = [set_id, n_shingles, np.tile(np.arange(TREES, dtype=np.int32), len(tokens)), nodes.ravel().view(np.int64)]
        yield pa.record_batch([pa.array(x) for x in columns], ["set_id", "n_shingles", "tree", "node"])


def _next_nodes(depth: int):
    """For each member of a node, the child that it walks to."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint32).reshape(-1, TOKENS).astype(np.uint64)
            own = tokens[np.arange(len(tokens)), _PATHS[np.asarray(batch.column("tree")), depth]]
            nodes = mix(np.asarray(batch.column("node")).view(np.uint64) + own * np.uint64(0x9E3779B97F4A7C15), depth)
            columns = [batch.column("set_id"), batch.column("n_shingles"), batch.column("tree"), pa.array(nodes.view(np.int64)), batch.column("tokens")]
            yield pa.record_batch(columns, ["set_id", "n_shingles", "tree", "node", "tokens"])

    return walk


_NODE = "set_id long, n_shingles long, tree int, node long"


def last_depth(percent: int) -> int:
    """The deepest branching at which the trees find nearly all links of this similarity."""
    depth = FIRST_DEPTH
    while 1 - (1 - (percent / 100) ** (depth + 1)) ** TREES >= FOUND_LINKS:
        depth += 1
    return depth


def _size(n_shingles: str = "n_shingles") -> Column:
    """Size of a group of sets: its members, or more if they are long."""
    return F.greatest(F.count("*"), F.ceil(F.sum(n_shingles) / SET_SHINGLES))


def _leaves(classes: DataFrame, deepest: int) -> tuple[DataFrame, DataFrame | None]:
    """(node, set_id) of the leaves with at least two members, and (node, set_id, n_shingles, size) of nodes that are too large for one."""
    nodes = classes.select("set_id", "n_shingles", "tokens").mapInArrow(_first_nodes, _NODE)
    found = None
    for depth in range(FIRST_DEPTH, deepest + 1):
        sizes = nodes.groupBy("node").agg(_size().alias("size"), F.count("*").alias("members")).where("members > 1").drop("members")
        nodes = stored(nodes.join(sizes, "node"), "tree-nodes")
        small = nodes.where(F.col("size") <= LEAF_SETS).select("node", "set_id")
        found = small if found is None else found.union(small)
        large = nodes.where(F.col("size") > LEAF_SETS)
        if large.isEmpty():
            return found, None
        if depth < deepest:
            if depth == FIRST_DEPTH:
                large = large.join(classes.select("set_id", "tokens"), "set_id")
            nodes = large.select("set_id", "n_shingles", "tree", "node", "tokens").mapInArrow(_next_nodes(depth), f"{_NODE}, tokens binary")
    # Trees often end in the same large group; one node of each composition is enough.
    made = large.groupBy("node").agg(F.bit_xor(F.xxhash64("set_id")).alias("members"), F.first("size").alias("size"))
    distinct = made.groupBy("members", "size").agg(F.min("node").alias("node")).select("node")
    return found, stored(large.select("node", "set_id", "n_shingles", "size").join(distinct, "node"), "large-nodes")


def _share(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("set_id"), blocks)


def _numbers(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))


def _parts(large: DataFrame) -> DataFrame:
    """(node, set_id): each large node in parts of its own that share PIVOTS members."""
    parted = large.withColumn("parts", F.ceil(2 * F.col("size") / LEAF_SETS))
    pivots = F.array(*[F.min(F.struct(F.xxhash64("set_id", F.lit(k)).alias("place"), F.col("set_id"))) for k in range(PIVOTS)])
    shared = parted.groupBy("node", "parts").agg(pivots.alias("pivots")).select("node", "parts", F.inline("pivots"))
    rows = parted.select("node", "set_id", _share(F.col("parts")).alias("part")).union(shared.select("node", "set_id", _numbers("parts").alias("part")))
    return rows.select(F.xxhash64("node", "part").alias("node"), "set_id").distinct()


def _unconnected(large: DataFrame, links: DataFrame) -> DataFrame | None:
    """(node, set_id): every member that links don't connect with most of its large node, beside each other member; None if there is none."""
    labels = components(links).select(F.col("node").alias("set_id"), "label")
    members = large.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    most = members.groupBy("node", "label").count().groupBy("node").agg(F.max_by("label", "count").alias("most"))
    apart = stored(members.join(most, "node").where("label != most").select("node", "set_id", "n_shingles"), "unconnected-sets")
    if apart.isEmpty():
        return None
    blocks = apart.groupBy("node").agg(F.ceil(2 * _size() / LEAF_SETS).alias("blocks"))
    both = blocks.join(large.select("node", F.ceil(2 * F.col("size") / LEAF_SETS).alias("parts")).distinct(), "node")
    own = apart.join(both, "node").select("node", "set_id", _share(F.col("blocks")).alias("block"), _numbers("parts").alias("part"))
    others = large.join(both, "node").select("node", "set_id", _numbers("blocks").alias("block"), _share(F.col("parts")).alias("part"))
    return own.union(others).select(F.xxhash64("node", "block", "part").alias("node"), "set_id").distinct()


def _compare(percent: int):
    """Link the sets of each leaf in a bucket: (a, b) joins every set to the first one that it can reach there."""

    def linked(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("node", "ascending"), ("set_id", "ascending")])
        nodes, ids = np.asarray(table.column("node")), np.asarray(table.column("set_id"))
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        sizes = np.array([len(x) for x in sets])
        starts = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
        pairs = [np.zeros((2, 0), np.int64)]
        for a, b in zip(starts, np.append(starts[1:], len(nodes)), strict=True):
            member = np.repeat(np.arange(b - a), sizes[a:b])
            known, column, times = np.unique(np.concatenate(sets[a:b]), return_inverse=True, return_counts=True)
            place = np.cumsum(times > 1) - 1
            use = times[column] > 1
            member, column = member[use], place[column[use]]
            order = np.argsort(column, kind="stable")
            member, column = member[order], column[order]
            common = np.zeros((b - a, b - a), np.float32)
            for first in range(0, int((times > 1).sum()), 4096):
                x, y = np.searchsorted(column, [first, first + 4096])
                holds = np.zeros((b - a, 4096), np.float32)
                holds[member[x:y], column[x:y] - first] = 1
                common += holds @ holds.T
            union = sizes[a:b, None] + sizes[None, a:b] - common
            label = first_reachable(100 * common >= percent * union)
            moved = np.flatnonzero(label != np.arange(b - a))
            pairs.append(np.stack([ids[a:b][moved], ids[a:b][label[moved]]]))
        a, b = np.concatenate(pairs, axis=1)
        return pa.table({"a": a, "b": b})

    return linked


def _links(docs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between set ids that connect all similar sets."""
    leaves, large = _leaves(classes, last_depth(percent))
    if large is None:
        return _compared(docs, classes, leaves, percent)
    links = stored(_compared(docs, classes, leaves.union(_parts(large)), percent), "set-links")
    rest = _unconnected(large, links)
    return links if rest is None else links.union(_compared(docs, classes, rest, percent))


def _compared(docs: DataFrame, classes: DataFrame, leaves: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar sets within each leaf (node, set_id)."""
    # Trees often bring the same members together; one leaf of each composition is enough.
    made = leaves.groupBy("node").agg(F.bit_xor(F.xxhash64("set_id")).alias("members"), F.count("*").alias("size"))
    distinct = made.groupBy("members", "size").agg(F.min("node").alias("node")).select("node")
    members = stored(leaves.join(distinct, "node").join(classes.select("set_id", "doc_id", "n_shingles"), "set_id"), "leaf-members")
    wanted = stored(members.select("doc_id", F.col("set_id").alias("wanted")).distinct(), "leaf-documents")
    volume, ids = members.agg(F.sum("n_shingles")).first()[0] or 0, wanted.count()
    wanted = F.broadcast(wanted) if ids <= BROADCAST_ROWS else wanted

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets, bounds = shingle_sets(batch.column("text"))
            found = _set_ids(sets, bounds)
            own = np.flatnonzero(found == np.asarray(batch.column("wanted")))
            packed = [sets[bounds[k] : bounds[k + 1]].tobytes() for k in own]
            yield pa.record_batch([pa.array(found[own]), pa.array(packed, pa.binary())], ["set_id", "shingles"])

    sets = docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(full_sets, "set_id long, shingles binary")
    sets = sets.dropDuplicates(["set_id"])
    buckets = max(1, volume * 8 // BUCKET_BYTES)
    bucketed = members.select("node", "set_id").join(sets, "set_id").withColumn("bucket", F.pmod(F.xxhash64("node"), F.lit(buckets)))
    return bucketed.groupBy("bucket").applyInArrow(_compare(percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if ``percent`` % of their joint shingles are common to both. component_id is
    the smallest doc_id that links lead to; that document is the one kept. Documents without words are
    linked with nothing. Rows without an id stay, with a null component.
    """
    summaries = stored(docs.select("doc_id", "text").mapInArrow(_summaries, "doc_id long, n_shingles long, set_id long, tokens binary"), "shingle-sets")
    full = summaries.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = full.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens"))
    classes = stored(classes, "set-classes")
    labels = components(_links(docs, classes, percent)).select(F.col("node").alias("set_id"), "label")
    firsts = classes.select("set_id", "doc_id").join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    least = firsts.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    named = stored(firsts.join(least, "label").select("set_id", "component_id"), "set-components")
    joined = summaries.drop("tokens").join(named, "set_id", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    found = joined.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents with all their columns, one of each group of near-duplicates."""
    gone = stored(near_duplicates(docs, percent).where("NOT kept").select("doc_id").distinct(), "duplicate-ids")
    return docs.join(F.broadcast(gone) if gone.count() <= BROADCAST_ROWS else gone, "doc_id", "left_anti")
