"""Pack documents into fixed-length training sequences by best-two-fit.

Documents are tokenised and closed with an end token, longer ones are cut, and the pieces are
packed so that few tokens of a sequence stay unused. Packing needs only how many pieces there
are of each length, at most one number for each possible length however large the corpus, so
the packing plan is made from that histogram; the pieces then find their places by joins.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_package
from .tokens import ByteEncoder, opened

LENGTH = 1024
END = 2


def piece_starts(total: int, length: int = LENGTH) -> list[int]:
    """Where a document of ``total`` tokens is cut: only its first piece may be shorter than ``length``."""
    return [0, *range(total % length or length, total, length)]


def token_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """The pieces (doc_id, piece, start, length, ids_crc32) of every document of ``docs``.

    A document is the ids of its whole text by the rank file ``tokenizer``, then ``end``. ``start``
    counts the document's ids before the piece; the checksum is over its ids as little-endian
    unsigned 32-bit numbers. A null or empty text is one piece that holds only ``end``. Repeated
    rows give repeated pieces.
    """
    ship_package(docs.sparkSession)
    last = np.array([end], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = opened(tokenizer, ByteEncoder)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encoder.encode(text.as_py() or "") + last
                cuts = piece_starts(len(ids) // 4, length)
                for i, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(ids) // 4], strict=True)):
                    rows.append((doc_id, i, a, b - a, zlib.crc32(ids[4 * a:4 * b])))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def packing_plan(counts: dict[int, int], capacity: int = LENGTH) -> list[tuple[list[int], int]]:
    """Bins for ``counts[n]`` pieces of each length ``n``, as (lengths in one bin, number of such bins).

    Best-two-fit (Friesen and Langston, 1991): a bin takes the longest piece that fits until none
    does; then its smallest piece gives way to the two unpacked pieces that together fill the
    widened gap best, if they leave less room. Equal bins are made at once, as many as the counts
    allow, so the work depends on the number of lengths and not on the number of pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for n, k in counts.items():
        left[n] = k
    plan = []
    while (lengths := np.flatnonzero(left)).size:
        now, held, gap = left.copy(), [], capacity
        while (fits := np.flatnonzero(now[:gap + 1])).size:
            held.append(int(fits[-1]))
            now[held[-1]] -= 1
            gap -= held[-1]
        if gap and len(held) > 1:
            small, room = held[-1], gap + held[-1]
            one = np.flatnonzero(now[:room])
            best = (small, None)
            for a in one[::-1]:
                others = one[:np.searchsorted(one, min(a, room - a), "right")]
                if others.size and others[-1] == a and now[a] < 2:
                    others = others[:-1]
                if others.size and a + others[-1] > best[0]:
                    best = (int(a + others[-1]), (int(a), int(others[-1])))
                if best[0] == room or 2 * a <= best[0]:
                    break
            if best[1]:
                held[-1:] = best[1]
        used = np.bincount(held, minlength=capacity + 1)
        times = int((left[used > 0] // used[used > 0]).min())
        left -= times * used
        plan.append((held, times))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, where each piece starts in its sequence.

    ``pieces`` has ``length`` from 1 to ``capacity``. Pieces of equal length are interchangeable:
    they are numbered (in blocks, so that a length shared by many pieces is no single group) and
    the numbers are looked up in the plan. Sequences are filled without gaps from offset 0.
    """
    spark = pieces.sparkSession
    fixed = cut_lineage(pieces.withColumn("_row", F.monotonically_increasing_id()))
    fixed = fixed.withColumn("_block", F.shiftright("_row", 33))
    blocks = fixed.groupBy("length", "_block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("length", "_block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    counts = {r[0]: r[1] for r in fixed.groupBy("length").count().collect()}

    places, sequence, given = [], 0, dict.fromkeys(counts, 0)
    for held, times in packing_plan(counts, capacity):
        offsets, at = {}, 0
        for n in held:
            offsets.setdefault(n, []).append(at)
            at += n
        for n, where in offsets.items():
            places.append((n, given[n], given[n] + times * len(where), sequence, where))
            given[n] += times * len(where)
        sequence += times
    plan = spark.createDataFrame(places, "length long, _from long, _to long, _sequence long, _offsets array<long>")

    numbered = (fixed.join(blocks, ["length", "_block"])
                .withColumn("_n", F.col("_before") - 1 + F.row_number().over(
                    Window.partitionBy("length", "_block").orderBy("_row"))))
    nth = F.col("_n") - F.col("_from")
    return (numbered.join(F.broadcast(plan), "length").where("_n >= _from and _n < _to")
            .withColumn("sequence_id", F.col("_sequence") + F.floor(nth / F.size("_offsets")))
            .withColumn("offset", F.get("_offsets", (nth % F.size("_offsets")).cast("int")))
            .select(*pieces.columns, "sequence_id", "offset"))
