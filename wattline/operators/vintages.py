"""Forecast vintage operators: latest flag, recency rank, lead days, collapse and id fill.

A forecast has two time axes: the target ``datetime`` and the issue ``file_datetime``. The
vintage key (target, type, station, variable) holds only as many rows as there were issues for
one target, so windows over it stay small even when one station dominates the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import written

LATEST_KEY = ["datetime", "type", "weather_station", "weather_variable"]
RECENCY_KEY = ["datetime", "date", "hour", "type", "weather_station", "weather_variable"]
COLLAPSE_KEY = ["datetime", "date", "hour", "type", "weather_station", "weather_variable",
                "nominal", "station_id", "last_fc"]


def _all_present(cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def flag_latest(df: DataFrame, key=LATEST_KEY, issued: str = "file_datetime", apart: tuple[str, ...] = ()) -> DataFrame:
    """``last_fc``: the row's issue time equals the newest issue of its vintage key.

    Tied rows are all latest; rows with a null key or a null issue time are not. ``apart`` names
    further columns that divide the windows.
    """
    newest = F.max(issued).over(Window.partitionBy(*key, *apart))
    flag = F.coalesce(_all_present(key) & (F.col(issued) == newest), F.lit(False))
    return df.withColumn("last_fc", flag)


def rank_recency(df: DataFrame, key=RECENCY_KEY, issued: str = "file_datetime", apart: tuple[str, ...] = ()) -> DataFrame:
    """``forecast_recency``: dense rank of the issue time within the key, newest first."""
    w = Window.partitionBy(*key, *apart).orderBy(F.col(issued).desc_nulls_last())
    rank = F.when(_all_present(key) & F.col(issued).isNotNull(), F.dense_rank().over(w))
    return df.withColumn("forecast_recency", rank.cast("int"))


def lead_days(df: DataFrame, target: str = "datetime", issued: str = "file_datetime") -> DataFrame:
    """``forecast_days_ap``: calendar days from issue to target, floored at 0, null-preserving."""
    days = F.datediff(F.to_date(target), F.to_date(issued))
    return df.withColumn("forecast_days_ap",
                         F.when(days.isNotNull(), F.greatest(days, F.lit(0))).cast("int"))


def annotate_vintages(df: DataFrame) -> DataFrame:
    """All three vintage columns. The recency window's key extends the latest-flag key, so
    both windows share one shuffle. Rows with an incomplete key are neither latest nor ranked;
    a hash spreads them, so that forecasts without a target time don't end up in one window."""
    spread = df.withColumn("_apart", F.when(~_all_present(LATEST_KEY), F.xxhash64(*df.columns)))
    apart = ("_apart",)
    return lead_days(rank_recency(flag_latest(spread, apart=apart), apart=apart)).drop("_apart")


def collapse_vintages(df: DataFrame, key=COLLAPSE_KEY, issued: str = "file_datetime") -> DataFrame:
    """One row per distinct key with no null in it, carrying the newest issue time."""
    return (df.where(_all_present(key))
            .groupBy(*key).agg(F.max(issued).alias(issued)))


def ids_by_name(df: DataFrame, name: str = "weather_station", id_col: str = "station_id") -> DataFrame:
    """One id per name (the largest of the name's non-null ids), stored as a table so that Spark
    plans the joins by its size. Partial aggregation keeps a hot name to one map-side combine."""
    return written(df.where(F.col(name).isNotNull() & F.col(id_col).isNotNull())
                   .groupBy(name).agg(F.max(id_col).alias("_filled_id")), "station-ids")


def fill_id_by_name(df: DataFrame, name: str = "weather_station", id_col: str = "station_id",
                    ids: DataFrame | None = None) -> DataFrame:
    """Give every row of a name the same id, taken from that name's rows that carry one.

    ``ids`` may be precomputed with ``ids_by_name`` from any frame holding the same
    (name, id) pairs; the facts are joined to it without being shuffled.
    """
    ids = ids_by_name(df, name, id_col) if ids is None else ids
    return (df.join(ids, on=name, how="left")
            .withColumn(id_col, F.col("_filled_id")).drop("_filled_id")
            .select(*df.columns))
