"""Table sinks: overwrite, partitioned writes and per-run batch deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.timeparts import batch_label


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", mode: str = "overwrite", rebalance: bool = True) -> None:
    """Write ``df`` as Parquet with Zstandard (or gzipped CSV with a header). With ``partition_by`` and dynamic
    partition overwrite, only the partitions present in ``df`` are replaced.

    Partitioned writes are rebalanced on the partition columns first: adaptive execution then
    splits a hot partition value over several tasks and merges small ones, so a feed or month
    holding a third of the rows is neither one straggler task nor thousands of tiny files.
    Pass ``rebalance=False`` when ``df`` is already range-partitioned on the partition values.
    """
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).option("compression", "gzip").csv(path)
    else:
        writer.format(fmt).option("compression", "zstd").save(path)


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None, **options) -> DataFrame:
    """Write ``df`` to ``path`` and return the table as stored, with the columns and types of ``df``.

    Reading with the known schema keeps text such as '007' in a partition column and makes an
    empty table readable. An empty text in a partition column is stored as null and comes back
    as ''; such columns are expected to hold no nulls.
    """
    write_table(df, path, partition_by, **options)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    texts = [c for c in partition_by or [] if df.schema[c].dataType == StringType()]
    return stored.withColumns({c: F.coalesce(c, F.lit("")) for c in texts}).select(*df.columns)


def write_batch_delta(df: DataFrame, path: str, run_time_col: str, label_col: str = "batch") -> None:
    """Keep each run's rows under a ``yyyy_MM_dd_H_m`` label of its run time.

    Partitions are overwritten dynamically, so rerunning a run replaces only its own label and
    adds nothing.
    """
    labelled = (df.withColumn(label_col, batch_label(run_time_col)).drop(run_time_col)
                .hint("rebalance", label_col))
    (labelled.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(label_col).parquet(path))
