"""Global random order for training data by a two-pass external shuffle, cut into equal shards.

Records are scattered evenly over buckets small enough for memory, each bucket is shuffled by
itself (Fisher-Yates) and written, and the buckets laid end to end are a uniform shuffle of the
whole. Shards are equal stretches of that order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BUCKET_BYTES = 64 << 20
ROW_BYTES = 16


def shuffle_records(docs: DataFrame, path: str, seed: int, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` to ``path`` in random order; return the written table.

    The result has the columns of ``docs`` and ``_bucket``, ``_rank``: sorted by both, it is the
    shuffled data. A record's bucket comes from a seeded hash of its position in the input, so
    copies and frequent keys scatter as evenly as anything else. Within its bucket a task first
    restores the input order and then shuffles with a seed of its own, so that a task run again
    after a lost executor writes the same order. An empty table gives an empty table; nulls and
    repeated rows are records like all others.
    """
    size = docs.agg(F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + ROW_BYTES)).first()[0] or 0
    buckets = 1 + size // bucket_bytes
    place = F.monotonically_increasing_id()
    scattered = (docs.withColumn("_place", place)
                 .repartition(buckets, F.xxhash64(F.lit(seed), "_place"))
                 .sortWithinPartitions("_place").drop("_place")
                 .withColumn("_bucket", F.spark_partition_id()))

    def shuffled(batches):
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        order = np.random.default_rng([seed, table["_bucket"][0].as_py()]).permutation(len(table))
        for at in range(0, len(order), 2000):
            part = table.take(pa.array(order[at:at + 2000]))
            rank = pa.array(np.arange(at, at + len(part)), pa.int64())
            yield from part.append_column("_rank", rank).combine_chunks().to_batches()

    kinds = StructType([*scattered.schema, StructField("_rank", LongType())])
    scattered.mapInArrow(shuffled, kinds).write.parquet(path)
    return docs.sparkSession.read.schema(kinds).parquet(path)


def cut_shards(shuffled: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to the table of ``shuffle_records``.

    Shards are stretches of the shuffled order whose row counts differ by at most one; ``slot``
    counts from 0 within each. Only the row count of each bucket is gathered and broadcast: a
    few bytes for every ``BUCKET_BYTES`` of data.
    """
    counts = shuffled.groupBy("_bucket").agg(F.count("*").alias("n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"),
                           F.sum("n").over(Window.partitionBy()).alias("_all"))
    at = F.col("_start") + F.col("_rank")
    first = F.expr(f"(shard * _all + {shards - 1}) div {shards}")
    return (shuffled.join(F.broadcast(starts), "_bucket").withColumn("_at", at)
            .withColumn("shard", F.expr(f"int(_at * {shards} div _all)"))
            .withColumn("slot", F.col("_at") - first).drop("_start", "_all", "_at"))
