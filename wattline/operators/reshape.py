"""Generic table shaping: conform columns, wide to long, unions, station history scans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeparts import ntz


def conform(df: DataFrame, keep: list[str] | None = None, rename: dict[str, str] | None = None,
            drop: list[str] | None = None, lower: bool = False) -> DataFrame:
    """Select ``keep`` (all when None), rename, optionally lower-case every name, then drop
    the ``drop`` columns that are present (absent ones are ignored)."""
    out = df.select(*keep) if keep else df
    if rename:
        out = out.withColumnsRenamed(rename)
    if lower:
        out = out.toDF(*[c.lower() for c in out.columns])
    present = [c for c in (drop or []) if c in out.columns]
    return out.drop(*present) if present else out


def to_long(df: DataFrame, ids: list[str], measures: list[str], name: str = "weather_variable",
            value: str = "nominal", value_type: str = "double") -> DataFrame:
    """Wide measures as (``name``, ``value``) rows per id, null values kept. Measures are cast
    to one type first so the long column has a single type."""
    cast = df.select(*ids, *[F.col(m).cast(value_type).alias(m) for m in measures])
    return cast.unpivot(ids, measures, name, value)


def union_sources(*frames: DataFrame) -> DataFrame:
    """Union all rows by column name; columns a frame lacks are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Union by name, then drop whole-row repeats."""
    return union_sources(*frames).distinct()


def scan_station_history(records: DataFrame, stations: DataFrame, start=None, end=None,
                         granularity: str | None = None, exclude_modelled: bool = False) -> DataFrame:
    """Vendor records of the chosen ``stations`` (an ``id`` column) with ``start <= time <
    end``; the time bounds and granularity are pushed to the scan, the station choice is a
    semi join. ``exclude_modelled`` drops records flagged as modelled (unknown flags stay)."""
    out = records
    if start is not None:
        out = out.where(F.col("time") >= ntz(start))
    if end is not None:
        out = out.where(F.col("time") < ntz(end))
    if granularity is not None:
        out = out.where(F.col("granularity") == granularity)
    if exclude_modelled:
        out = out.where(~F.coalesce(F.col("modelled"), F.lit(False)))
    chosen = stations.select(F.col("id").alias("station")).distinct()
    return out.join(chosen, "station", "left_semi")
