"""Near-duplicate documents by SimHash fingerprints, linked exactly through vantage-point trees.

Fingerprints that differ in a few bits are neighbours in Hamming space, and the distance to a
vantage point bounds the distance between two of them: if these differ by more than the limit,
the pair can't link. A tree of vantage points deals the fingerprints to shards; one that lies
within the limit of a boundary is also sent across it, so every link is found in some shard.
Shards search with a tree of their own and return a spanning forest, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import component_roots
from ..session import cut_lineage, ship_package

SHINGLE = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints of a shard, shards at most, and sampled fingerprints for each shard to place its boundary.
SHARD, SHARDS, SAMPLE = 2_000, 4_096, 16
_LEAF = 512


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The 64 bits that are set in over half the hashes of the text's word shingles.

    A-Z count as a-z, words are separated by ASCII white space, repeated shingles count each
    time. Fewer words than a shingle make one; none give 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:len(words) - size] + 1).tolist()]
    ends = ends[size - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:at + (1 << 16)], ends[at:at + (1 << 16)], strict=True)], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, text_hash, bits): the fingerprint of every row's whole text as a signed 64-bit number. Null is empty text."""
    ship_package(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py() or "", shingle) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(bits.view(np.int64))],
                                             ["doc_id", "text_hash", "bits"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
            .mapInArrow(hashed, "doc_id long, text_hash long, bits long"))


def _distance(points: np.ndarray, other) -> np.ndarray:
    return np.bitwise_count(points ^ other)


def vantage_tree(sample: np.ndarray, depth: int) -> list[tuple[int, int] | None]:
    """Vantage points and median radii of a complete tree over ``sample``: node i has children 2i+1 and 2i+2."""
    tree, random = [None] * (2 ** depth - 1), np.random.default_rng(7)
    parts = {0: sample}
    for node in range(len(tree)):
        part = parts.pop(node)
        if part.size:
            # Of a few candidates, the one whose distances spread the most separates best.
            options = part[random.integers(0, part.size, 8)]
            point = max(options, key=lambda p: _distance(part, p).std())
            away = _distance(part, point)
            tree[node] = int(point), int(np.median(away))
            parts[2 * node + 1], parts[2 * node + 2] = part[away <= tree[node][1]], part[away > tree[node][1]]
        else:
            parts[2 * node + 1] = parts[2 * node + 2] = part
    return tree


def _dealt(points: np.ndarray, tree: list, limit: int) -> Iterator[tuple[int, np.ndarray, bool]]:
    """(shard, points, whether they live there) for all shards: each point lives in one and visits those it may link to."""
    none = points[:0]
    todo = [(0, points, none)]
    while todo:
        node, home, guests = todo.pop()
        if node >= len(tree):
            yield node - len(tree), home, True
            yield node - len(tree), guests, False
        elif home.size or guests.size:
            if tree[node] is None:
                todo.append((2 * node + 1, home, guests))
                continue
            point, radius = tree[node]
            away, far = _distance(home, np.uint64(point)), _distance(guests, np.uint64(point))
            near = (away > radius) & (away <= radius + limit)
            todo.append((2 * node + 1, home[away <= radius], np.concatenate([home[near], guests[far <= radius + limit]])))
            todo.append((2 * node + 2, home[away > radius], guests[far.astype(int) > radius - limit]))


class Forest:
    """Disjoint sets over positions, joined many pairs at a time."""

    def __init__(self, size: int):
        self.above = np.arange(size)

    def roots(self, at: np.ndarray) -> np.ndarray:
        root = self.above[at]
        while (self.above[root] != root).any():
            root = self.above[root]
        self.above[at] = root
        return root

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        a, b = self.roots(a), self.roots(b)
        for x, y in np.unique(np.column_stack([a, b])[a != b], axis=0).tolist():
            while self.above[x] != x:
                x = self.above[x]
            while self.above[y] != y:
                y = self.above[y]
            self.above[max(x, y)] = min(x, y)


def link_shard(home: np.ndarray, guests: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges (point, root) that connect whatever links within ``home`` and between it and ``guests``."""
    points = np.concatenate([home, guests])
    forest, random = Forest(points.size), np.random.default_rng(11)
    todo = [(np.arange(home.size), np.arange(home.size, points.size), 0)]
    while todo:
        own, other, tries = todo.pop()
        if not own.size or own.size + other.size < 2:
            continue
        if own.size > _LEAF and tries < 4:
            point = points[random.choice(own)]
            away, far = _distance(points[own], point), _distance(points[other], point).astype(int)
            radius = int(np.median(away))
            inner, outer = own[away <= radius], own[away > radius]
            if outer.size < own.size // 8:
                todo.append((own, other, tries + 1))
                continue
            near = outer[_distance(points[outer], point) <= radius + limit]
            todo.append((inner, np.concatenate([near, other[far <= radius + limit]]), 0))
            todo.append((outer, other[far > radius - limit], 0))
            continue
        every = np.concatenate([own, other])
        step = max(1, (1 << 20) // every.size)
        for at in range(0, own.size, step):
            rows = own[at:at + step]
            i, j = np.nonzero(_distance(points[rows][:, None], points[every][None, :]) <= limit)
            forest.join(rows[i], every[j])
    root = forest.roots(np.arange(points.size))
    linked = root != np.arange(points.size)
    return points[linked], points[root[linked]]


def fingerprint_links(bits: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (u, v) between distinct fingerprints of ``bits``, connecting all that reach each other in steps of ``max_bits``.

    The top tree comes from a sample of at most ``SHARDS * SAMPLE`` fingerprints and only decides
    where the work is done. A shard holds its own fingerprints and those near its boundary; how
    many different ones fit into such a boundary zone is limited, however many copies exist.
    """
    spark = bits.sparkSession
    n = bits.count()
    depth = min(int(math.log2(SHARDS)), max(0, math.ceil(math.log2(max(1, n / SHARD)))))
    rows = bits.orderBy(F.xxhash64("bits"), "bits").limit(SAMPLE << depth).collect() if depth else []
    tree = vantage_tree(np.array([r[0] for r in rows], np.int64).view(np.uint64), depth)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, points, home in _dealt(batch["bits"].to_numpy(zero_copy_only=False).view(np.uint64), tree, max_bits):
                if points.size:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(points.size, shard, np.int32)), pa.array(points.view(np.int64)),
                         pa.array(np.full(points.size, home))], ["shard", "bits", "home"])

    def linked(group: pa.Table) -> pa.Table:
        points, home = group["bits"].to_numpy().view(np.uint64), group["home"].to_numpy()
        u, v = link_shard(np.sort(points[home]), np.sort(points[~home]), max_bits)
        return pa.table({"u": u.view(np.int64), "v": v.view(np.int64)})

    return (bits.select("bits").mapInArrow(dealt, "shard int, bits long, home boolean")
            .groupBy("shard").applyInArrow(linked, "u long, v long"))


def _groups(marked: DataFrame, max_bits: int) -> DataFrame:
    """(bits, group, first) for every fingerprint of ``marked``: its group's smallest fingerprint, and its own smallest id."""
    each = cut_lineage(marked.groupBy("bits").agg(F.min("doc_id").alias("first")))
    roots = component_roots(fingerprint_links(each, max_bits)).select(F.col("node").alias("bits"), F.col("component").alias("group"))
    return each.join(roots, "bits", "left").withColumn("group", F.coalesce("group", "bits"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; ``component_id``
    is the smallest id that a document reaches over any number of links, itself included.
    ``fingerprint`` is in 16 hexadecimal digits. Texts without words have fingerprint 0 and link
    like others. Copies are one fingerprint and cost one comparison; repeated rows stay, and rows
    without an id get the smallest id of their group, if it has any.
    """
    marked = cut_lineage(fingerprints(docs, shingle))
    member = _groups(marked, max_bits)
    smallest = member.groupBy("group").agg(F.min("first").alias("component_id"))
    classes = member.join(smallest, "group").select("bits", "component_id")
    return marked.join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id.

    Rows are told apart by id and text. An id that stands for several texts keeps one row in the
    group of each, and of rows that repeat both, one stays. A row without an id is chosen only
    where its group has no id at all.
    """
    marked = cut_lineage(fingerprints(docs, shingle))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    chosen = (marked.join(_groups(marked, max_bits).select("bits", "group"), "bits").groupBy("group").agg(F.min(row).alias("row"))
              .select(F.col("row.doc_id").alias("_id"), F.col("row.text_hash").alias("_hash")).distinct())
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return docs.join(chosen, same).dropDuplicates(["_id", "_hash"]).select(*docs.columns)
