"""Draw the documents that look most like a target, by importance weights and a distributed radix sort.

Words and runs of words are hashed into buckets. A bucket's gain is the log of its share in the
target over its share in the corpus, and a document weighs the mean gain of its own. Gumbel noise
from a hash of the document's id turns the highest scores into a sample without replacement whose
odds follow the weights (Xie et al., 2023).

The order is made by counting, from the last digit of the key to the first. A pass counts the
digits within every block of rows; running totals of those counts tell each block where its rows
with a digit begin in the new order, and rows keep their old order within a digit. No task holds
more than a block or the counts of one digit, however many keys are equal.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_package, written

BUCKETS = 10_000
#: The longest run of words that is a feature, and the fewest words of a document that can be drawn.
LONGEST, MIN_WORDS = 1, 20
#: Bits of a digit at most, and of the places within a block of rows.
DIGIT_BITS, BLOCK_BITS = 12, 15
_MOST = 400_000

#: For UTF-8: digits, a-z and bytes of other characters as they are, A-Z in lower case, else a space.
_WORDS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


class Buckets(dict):
    """The bucket of each feature: the checksum of its bytes modulo ``count``, remembered."""

    def __init__(self, count: int, longest: int):
        super().__init__()
        self.count, self.longest = count, longest

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= _MOST:
            self.clear()
        self[feature] = bucket = zlib.crc32(feature) % self.count
        return bucket

    def of(self, text: str | None) -> tuple[int, np.ndarray]:
        """The number of words in ``text`` and the buckets of all its runs of up to ``longest`` words."""
        words = (text or "").encode("utf-8", "replace").translate(_WORDS).split()
        found = list(map(self.__getitem__, words))
        for size in range(2, self.longest + 1):
            found += [self[b" ".join(words[at:at + size])] for at in range(len(words) - size + 1)]
        return len(words), np.array(found, np.int64)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """How many features of all ``text`` fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = Buckets(buckets, longest), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(held.of(text.as_py())[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    ship_package(texts.sparkSession)
    rows = (texts.select("text").mapInArrow(counted, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in ``target`` to that in ``corpus``, counts starting at one."""
    s, t = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t)))
                     for a, b in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weights(docs: DataFrame, gain: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """(doc_id, n_words, n_features, weight) for every row of ``docs``: the mean gain of its features, rounded down."""
    sent = docs.sparkSession.sparkContext.broadcast(gain)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Buckets(len(sent.value), longest)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words, found = held.of(text.as_py())
                rows.append((words, found.size, int(sent.value[found].sum()) // max(1, found.size)))
            numbers = np.array(rows, np.int64).reshape(-1, 3).T.copy()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, numbers)], ["doc_id", "n_words", "n_features", "weight"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long"))


def _counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """``rows`` with ``_at`` changed to each row's place, from 0, when they are ordered by ``digit`` and then by ``_at``."""
    marked = rows.withColumns({"_digit": digit, "_block": F.shiftright("_at", BLOCK_BITS)})
    counts = marked.groupBy("_digit", "_block").agg(F.count("*").alias("_n"))

    def before(window: Window) -> Column:
        return F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    digits = (counts.groupBy("_digit").agg(F.sum("_n").alias("_n"))
              .select("_digit", before(Window.orderBy("_digit")).alias("_smaller")))
    starts = (counts.withColumn("_start", before(Window.partitionBy("_digit").orderBy("_block")))
              .join(F.broadcast(digits), "_digit").select("_digit", "_block", (F.col("_start") + F.col("_smaller")).alias("_start")))
    within = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_at")) - 1
    return cut_lineage(marked.join(starts, ["_digit", "_block"]).withColumn("_at", F.col("_start") + within).select(*rows.columns))


def radix_order(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with ``_at``: each row's place, from 0, in ascending order of the whole-number columns ``keys``.

    Rows with equal keys stand in any order, which is fixed once the result is computed. Keys
    must not be null. The number of passes follows from the range of the keys.
    """
    rows = cut_lineage(rows.withColumn("_at", F.monotonically_increasing_id()))
    ends = rows.agg(*[f(key) for key in keys for f in (F.min, F.max)]).first()
    for at in reversed(range(len(keys))):
        low, high = ends[2 * at] or 0, ends[2 * at + 1] or 0
        bits = max(1, (high - low).bit_length())
        value = F.col(keys[at]) - low if bits < 64 else F.col(keys[at]).bitwiseXOR(F.lit(-1 << 63))
        width = math.ceil(bits / math.ceil(bits / DIGIT_BITS))
        for shift in range(0, bits, width):
            rows = _counting_pass(rows, F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << width) - 1)))
    return rows


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, min_words: int = MIN_WORDS,
             buckets: int = BUCKETS, longest: int = LONGEST) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs``: ``percent`` of them drawn to resemble ``target``.

    ``score`` is ``weight`` plus noise. Of the rows with an id and at least ``min_words`` words, the
    highest scores are drawn, ties to the smaller id; ``rank`` counts them from 1 and is null for
    the rest. A null or empty text has no features and weight 0. Rows without an id have no score.
    Repeated rows take part each time. Both tables need a ``text``; other columns don't matter.
    """
    gain = gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), "doc_id"), 256), 1, 8), 16, 10).cast("long") + 0.5) / (1 << 32)
    scored = written(weights(docs, gain, longest).withColumns({
        "score": F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))), "_row": F.monotonically_increasing_id()}), "importance-weights")
    able = scored.where(F.col("score").isNotNull() & (F.col("n_words") >= min_words))
    drawn = percent * able.count() // 100
    # Scores are thousandths of a logarithm, so there are few different ones; only rows from the last one drawn on need an order.
    higher = F.coalesce(F.sum("_n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = (able.groupBy("score").agg(F.count("*").alias("_n")).withColumn("_higher", higher)
            .where(F.col("_higher") < drawn).agg(F.min("score")).first()[0])
    best = able.where(F.col("score") >= last).select("_row", (-F.col("score")).alias("_less"), "doc_id") if drawn else able.limit(0).select(
        "_row", F.col("score").alias("_less"), "doc_id")
    ranks = radix_order(best, "_less", "doc_id").where(F.col("_at") < drawn).select("_row", (F.col("_at") + 1).alias("rank"))
    return scored.join(ranks, "_row", "left").select("doc_id", "n_features", "weight", "score", "rank")
