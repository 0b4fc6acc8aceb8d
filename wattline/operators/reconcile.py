"""Reconciliation of repeated observations and overlapping demand feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OBSERVATION_KEY = ["datetime", "date", "hour", "type", "weather_station", "station_id", "weather_variable"]


def reconcile_observations(df: DataFrame, key=OBSERVATION_KEY) -> DataFrame:
    """One mean per observation key over the distinct values reported for it.

    Exact repeats (same key and value) count once, so 10, 10 and 40 give 25. Keys with a null
    part and groups whose mean is null are dropped.
    """
    present = F.lit(True)
    for k in key:
        present = present & F.col(k).isNotNull()
    distinct_values = df.select(*key, "nominal").where(present).distinct()
    return (distinct_values.groupBy(*key).agg(F.avg("nominal").alias("nominal"))
            .where(F.col("nominal").isNotNull()))


def override_by_key(df: DataFrame, key: str, overrides: DataFrame) -> DataFrame:
    """Replace columns for listed keys: every non-key column of ``overrides`` present in
    ``df`` takes the override's value where the key matches and the override is not null.

    ``overrides`` holds one row per key.
    """
    cols = [c for c in overrides.columns if c != key and c in df.columns]
    o = overrides.select(F.col(key).alias("_ok"), *[F.col(c).alias(f"_o_{c}") for c in cols])
    joined = df.join(o, df[key].eqNullSafe(o["_ok"]), "left")
    return joined.select(*[F.coalesce(F.col(f"_o_{c}"), df[c]).alias(c) if c in cols else df[c]
                           for c in df.columns])


def override_by_pattern(df: DataFrame, column: str, contains: str, values: dict) -> DataFrame:
    """Set ``values`` (column to value) on rows whose ``column`` contains the text ``contains``
    (case-sensitive), whatever they held before; other rows are unchanged."""
    hit = F.coalesce(F.col(column).contains(contains), F.lit(False))
    return df.withColumns({c: F.when(hit, F.lit(v)).otherwise(F.col(c)) for c, v in values.items()})
