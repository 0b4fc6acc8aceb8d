"""Incremental merge rules for stored history and newly landed batches.

Each rule is a pure function of (history, batch) so it serves the daily batch job, a
``foreachBatch`` stream and a full rebuild alike. Anti joins are null-safe where the key may
hold nulls, and the history side is only ever read, never overwritten in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OBSERVATION_KEY = ["station_id", "weather_variable", "datetime"]
FORECAST_VALUE_KEY = ["station_id", "weather_variable", "datetime", "nominal"]
DEFAULT_START = dt.datetime(2015, 1, 1)


def _null_safe(left: DataFrame, right: DataFrame, key: list[str]):
    cond = None
    for k in key:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def anti_join_null_safe(batch: DataFrame, history: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key never occurs in ``history``; null key parts match each other."""
    seen = history.select(*[F.col(k).alias(f"_h_{k}") for k in key]).distinct()
    cond = None
    for k in key:
        c = batch[k].eqNullSafe(seen[f"_h_{k}"])
        cond = c if cond is None else cond & c
    return batch.join(seen, cond, "left_anti")


def append_after_high_water(history: DataFrame, batch: DataFrame, time_col: str,
                            partition_cols: list[str] | None = None) -> DataFrame:
    """History plus batch rows strictly newer than the stored maximum time.

    The mark is table-wide, or per ``partition_cols`` (for example per granularity); with no
    stored rows for a partition every batch row of it is taken. Late rows at or before the mark
    are lost and repeats are kept. The marks are one row per partition, so the join is cheap.
    """
    parts = list(partition_cols or [])
    if not parts:
        history = history.withColumn("_all", F.lit(0))
        batch = batch.withColumn("_all", F.lit(0))
        parts = ["_all"]
    marks = history.groupBy(*parts).agg(F.max(time_col).alias("_mark"))
    cond = _null_safe(batch, marks, parts)
    joined = batch.join(marks, cond, "left").select(batch["*"], marks["_mark"])
    newer = joined.where(F.col("_mark").isNull() | (F.col(time_col) > F.col("_mark"))).drop("_mark")
    out = history.unionByName(newer.select(*history.columns))
    return out.drop("_all") if "_all" in out.columns else out


def append_new_observations(history: DataFrame, batch: DataFrame, key=OBSERVATION_KEY) -> DataFrame:
    """History plus batch rows with an unseen key, then without null values.

    Late rows for unseen keys are accepted, corrections of stored keys are ignored and repeats
    within the batch are all kept.
    """
    added = anti_join_null_safe(batch, history, key)
    return history.unionByName(added).where(F.col("nominal").isNotNull())


def append_changed_forecasts(history: DataFrame, batch: DataFrame, key=FORECAST_VALUE_KEY) -> DataFrame:
    """History plus batch rows whose (station, variable, target, value) was never stored."""
    return history.unionByName(anti_join_null_safe(batch, history, key))


def first_run_rows(rows: DataFrame, run_col: str, key: list[str]) -> DataFrame:
    """Rows of the earliest run in which their (null-safe) key occurs.

    Replaying runs in order with ``append_changed_forecasts`` stores exactly these rows; the
    window is per key, which holds one row per issue of one target, so it never grows with a
    hot station.
    """
    first = F.min(run_col).over(Window.partitionBy(*key))
    return rows.withColumn("_first_run", first).where(F.col(run_col) == F.col("_first_run")).drop("_first_run")


def first_valued_run_rows(rows: DataFrame, run_col: str, key: list[str]) -> DataFrame:
    """Non-null rows of the earliest run holding a non-null value for their key.

    This is what replaying runs in order with ``append_new_observations`` keeps: a key stored
    only with null values is dropped again and may be filled by a later run.
    """
    valued = rows.where(F.col("nominal").isNotNull())
    return first_run_rows(valued, run_col, key)


def extraction_window(history: DataFrame, now, time_col: str = "datetime",
                      partition_col: str = "granularity", partitions=("hourly", "daily"),
                      default_start: dt.datetime = DEFAULT_START) -> DataFrame:
    """Per history partition, the range the next fetch must cover.

    Start is the stored maximum (or ``default_start``) and end is ``now``, both cut to the
    minute.
    """
    from ..functions.timeparts import ntz, trunc_minute
    spark = history.sparkSession
    wanted = spark.createDataFrame([(p,) for p in partitions], f"{partition_col} string")
    marks = history.groupBy(partition_col).agg(F.max(time_col).alias("_mark"))
    return (wanted.join(marks, partition_col, "left")
            .select(partition_col,
                    trunc_minute(F.coalesce("_mark", ntz(default_start))).alias("start"),
                    trunc_minute(ntz(now)).alias("end")))
