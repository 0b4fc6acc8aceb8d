"""Near-duplicate documents by the word shingles they share, found through circulant MinHash.

Two permutations give all coordinates of a signature (Li and Li, 2022): the first one scatters
the shingles over a circle, the second one is laid around it and read from a start that moves on
by one place for each coordinate. So the coordinates of a shingle are neighbours in one table.
Signatures are cut into bands, and documents that agree in a band are candidates.

Texts with the same shingles are one set from the start. A band may still join thousands of
similar sets, and comparing them all with each other is not needed to know who reaches whom:

1. In every band, each set is compared with one leader, another one for each band.
2. Whatever these links join is a group. Only sets of different groups that share a band can
   still add something. They are compared inside the join, by size and by a bit map that bounds
   from above how many shingles two sets share, and the few pairs that pass are confirmed.

Every link is confirmed on the full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import component_roots
from ..session import ship_package, written

SHINGLE, PERCENT = 5, 80
#: Bands and coordinates in each: at a similarity of 0.85, two sets share no band once in a million pairs, at 0.8 once in 16,000.
BANDS, ROWS = 24, 5
#: Places on the circle, and 64-bit words of a set's bit map.
CIRCLE, MAP_WORDS = 1 << 20, 8
#: Sets of a band that one task compares with the others.
BLOCK = 4_000
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)
_MOST = 400_000


def _mixed(h: np.ndarray) -> np.ndarray:
    """A permutation of all 64-bit numbers that leaves no trace of their order."""
    h = (h ^ (h >> np.uint64(32))) * _FACTORS[4]
    h = (h ^ (h >> np.uint64(29))) * _FACTORS[3]
    return h ^ (h >> np.uint64(32))


class Shingles(dict):
    """Sets of word shingles as sorted 64-bit hashes; the hashes of words are remembered."""

    def __init__(self, size: int):
        super().__init__()
        self.size = size

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MOST:
            self.clear()
        self[word] = h = xxhash.xxh64_intdigest(word, 42)
        return h

    def of(self, text: str | None) -> np.ndarray:
        """The distinct shingles of ``text``: A-Z count as a-z, words lie between ASCII white space, too few make one shingle."""
        words = (text or "").encode("utf-8", "replace").lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        h = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        size = min(self.size, len(words))
        total = np.full(len(words) - size + 1, size, np.uint64)
        for at in range(size):
            total = _mixed(total * _FACTORS[0] + h[at:at + len(total)])
        return np.unique(total)


class Signatures:
    """Bands and bit maps of sets of shingles."""

    def __init__(self, bands: int = BANDS, rows: int = ROWS):
        self.bands, self.rows = bands, rows
        circle = np.random.default_rng(13).permutation(CIRCLE).astype(np.uint32)
        around = np.concatenate([circle, circle[:bands * rows]])
        self.from_place = np.lib.stride_tricks.sliding_window_view(around, bands * rows)
        self.powers = np.multiply.accumulate(np.full(rows, _FACTORS[1]))
        self.numbers = np.arange(bands, dtype=np.uint64) * _FACTORS[2]

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """The hash of each band of the signature."""
        places = (_mixed(shingles) >> np.uint64(44)).astype(np.int64)
        least = np.min([self.from_place[places[at:at + 8192]].min(0) for at in range(0, len(places), 8192)], axis=0)
        return _mixed((least.reshape(self.bands, self.rows) * self.powers).sum(1, dtype=np.uint64) + self.numbers)

    @staticmethod
    def bit_map(shingles: np.ndarray) -> np.ndarray:
        """Bits that each shingle flips one of: where two maps differ, so do the sets, at least as often."""
        bits = np.bincount((shingles % np.uint64(64 * MAP_WORDS)).astype(np.int64), minlength=64 * MAP_WORDS) & 1
        return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _sketches(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, text_hash, set, n, bands, map) for every row of ``docs``; ``set`` is a hash of all its shingles, null without any."""
    ship_package(docs.sparkSession)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, signatures = Shingles(shingle), Signatures()
        for batch in batches:
            sets, sizes, bands, maps = [], [], [], []
            for text in batch["text"]:
                found = shingles.of(text.as_py())
                sizes.append(found.size)
                sets.append(xxhash.xxh64_intdigest(found.tobytes(), 7) - (1 << 63) if found.size else None)
                bands.append(signatures.of(found).view(np.int64) if found.size else None)
                maps.append(signatures.bit_map(found) if found.size else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(sets, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(maps, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "set", "n", "bands", "map"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
            .mapInArrow(sketched, "doc_id long, text_hash long, set long, n long, bands array<long>, map array<long>"))


def _close(a: Column, b: Column, percent: int) -> Column:
    """Whether sets of ``a`` and ``b`` shingles can be as similar as ``percent`` asks."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


class Confirmed:
    """Confirms pairs of sets on their full shingles, which are read again from the texts that have candidates only."""

    def __init__(self, docs: DataFrame, sets: DataFrame, shingle: int, percent: int):
        self.docs, self.sets, self.shingle, self.percent = docs, sets, shingle, percent

    def shingles(self, pairs: DataFrame) -> DataFrame:
        """(set, shingles) of every set in ``pairs``."""
        size = self.shingle

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = Shingles(size)
            for batch in batches:
                found = [held.of(text.as_py()).view(np.int64) for text in batch["text"]]
                yield pa.RecordBatch.from_arrays([batch["set"], pa.array(found, pa.list_(pa.int64()))], ["set", "shingles"])

        asked = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        places = self.sets.join(asked, "set").select("set", F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
        texts = self.docs.select(F.col("doc_id").cast("long").alias("_id"), F.xxhash64("text").alias("_hash"), "text").alias("t")
        same = F.col("t._id").eqNullSafe(F.col("p._id")) & (F.col("t._hash") == F.col("p._hash"))
        found = texts.join(places.alias("p"), same).select("set", "text").mapInArrow(read, "set long, shingles array<long>")
        return written(found.dropDuplicates(["set"]), "candidate-shingles")

    def links(self, pairs: DataFrame) -> DataFrame:
        """(u, v): the ``pairs`` (a, b) that share enough shingles."""
        shingles = self.shingles(pairs)
        a, b = (shingles.select(F.col("set").alias(side), F.col("shingles").alias(f"_{side}")) for side in "ab")
        both = F.size(F.array_intersect("_a", "_b"))
        every = F.size("_a") + F.size("_b") - both
        return written(pairs.join(a, "a").join(b, "b").where(100 * both >= self.percent * every)
                       .select(F.col("a").alias("u"), F.col("b").alias("v")), "similar-sets")


def _leader_pairs(banded: DataFrame, percent: int) -> DataFrame:
    """(a, b): every set with the leader of each of its bands, where their sizes are close enough."""
    leader = F.min(F.struct(F.xxhash64("band", "set").alias("order"), "set", "n"))
    bands = banded.groupBy("band").agg(leader.alias("leader"), F.count("*").alias("sets")).where("sets > 1")
    return (banded.join(bands, "band").where(F.col("set") != F.col("leader.set"))
            .where(_close(F.col("n"), F.col("leader.n"), percent))
            .select(F.least("set", "leader.set").alias("a"), F.greatest("set", "leader.set").alias("b")).distinct())


def _remaining_pairs(banded: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """(a, b): sets that share a band but no group so far, and may be similar by size and bit map.

    A band's sets are dealt to blocks, and those outside its largest group visit every block.
    """
    member = banded.join(groups, "set", "left").withColumn("group", F.coalesce("group", "set"))
    each = member.groupBy("band", "group").agg(F.count("*").alias("n"))
    bands = (each.groupBy("band").agg(F.count("*").alias("groups"), F.sum("n").alias("sets"), F.max_by("group", F.struct("n", "group")).alias("main"))
             .where("groups > 1").select("band", "main", F.ceil(F.col("sets") / BLOCK).cast("int").alias("blocks")))
    member = written(member.join(bands, "band"), "open-bands")
    cells = [F.get("map", F.lit(at)).alias(f"m{at}") for at in range(MAP_WORDS)]
    home = member.select("band", F.expr("int(pmod(set, blocks))").alias("block"), "set", "n", "group", "main", *cells).alias("h")
    guests = (member.where(F.col("group") != F.col("main"))
              .select("band", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "set", "n", "group", *cells).alias("g"))
    apart = sum((F.bit_count(F.col(f"h.m{at}").bitwiseXOR(F.col(f"g.m{at}"))) for at in range(MAP_WORDS)), F.lit(0))
    # Shared shingles are at most (all - differing) / 2, and the rest of the pair's shingles at least the other half.
    every = F.col("h.n") + F.col("g.n")
    new = (F.col("h.group") != F.col("g.group")) & ((F.col("h.group") == F.col("h.main")) | (F.col("h.set") < F.col("g.set")))
    return (home.join(guests, (F.col("h.band") == F.col("g.band")) & (F.col("h.block") == F.col("g.block")) & new
                      & _close(F.col("h.n"), F.col("g.n"), percent) & (100 * (every - apart) >= percent * (every + apart)))
            .select(F.least("h.set", "g.set").alias("a"), F.greatest("h.set", "g.set").alias("b")).distinct())


def similar_documents(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents link when their sets of word shingles share at least ``percent`` per cent of all that
    either has. ``component_id`` is the smallest id that a document reaches over any number of
    links, itself included, and ``kept`` is true for the document with that id. A text without
    words has no shingles and links with nothing. Repeated rows stay; rows without an id belong to
    their group, and are kept only if nobody in it has an id.
    """
    rows = written(_sketches(docs, shingle), "minhash-sketches")
    sets = written(rows.where("set is not null").groupBy("set").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.min("doc_id").alias("smallest"),
        F.first("n").alias("n"), F.first("bands").alias("bands"), F.first("map").alias("map")), "minhash-sets")
    banded = sets.select("set", "n", "map", F.explode("bands").alias("band"))
    confirmed = Confirmed(docs, sets, shingle, percent)
    links = confirmed.links(written(_leader_pairs(banded, percent), "leader-pairs"))
    groups = component_roots(links).select(F.col("node").alias("set"), F.col("component").alias("group"))
    more = confirmed.links(written(_remaining_pairs(banded, groups, percent), "remaining-pairs"))
    groups = component_roots(links.unionByName(more)).select(F.col("node").alias("set"), F.col("component").alias("group"))
    member = sets.select("set", "smallest").join(groups, "set", "left").withColumn("group", F.coalesce("group", "set"))
    smallest = member.groupBy("group").agg(F.min("smallest").alias("component_id"))
    classes = member.join(smallest, "group").select("set", "component_id")
    found = rows.select("doc_id", "set", "n").join(classes, "set", "left")
    component = F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
