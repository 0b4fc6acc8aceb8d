"""Station catalogue operators: strict alias lookup, catalogue selection and service tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def alias_lookup(stations: DataFrame) -> DataFrame:
    """One row per raw spelling listed in the catalogue's ``aliases``: ``(alias, name, station_id)``.

    A spelling listed by two different stations makes the job fail when the lookup is used.
    """
    exploded = stations.select("id", "name", "station_id", F.explode("aliases").alias("alias"))
    grouped = exploded.groupBy("alias").agg(
        F.count_distinct("id").alias("_stations"),
        F.min("name").alias("name"),
        F.min("station_id").alias("station_id"))
    # In a filter, which no pruning of columns can drop.
    unique = F.when(F.col("_stations") > 1, F.raise_error(F.concat(
        F.lit("station alias listed by several stations: "), F.col("alias"))).cast("boolean")).otherwise(True)
    return grouped.where(unique).select("alias", "name", "station_id")


def resolve_station_names(df: DataFrame, stations: DataFrame, raw: str = "weather_station",
                          name_out: str = "weather_station", id_out: str = "station_id") -> DataFrame:
    """Replace a raw station spelling with its canonical name and service id.

    The lookup is exact (case and spaces significant). An unknown spelling fails the job with
    its text in the message, so nothing is written.
    """
    lookup = alias_lookup(stations).select(
        F.col("alias").alias("_alias"), F.col("name").alias("_name"),
        F.col("station_id").alias("_sid"), F.lit(True).alias("_known"))
    joined = df.join(lookup, df[raw] == lookup["_alias"], "left")
    # A filter, so that the look-up also fails where only the rows are counted.
    known = F.when(F.col("_known").isNull() & F.col(raw).isNotNull(), F.raise_error(
        F.concat(F.lit("unknown station spelling: "), F.col(raw))).cast("boolean")).otherwise(True)
    out = joined.where(known).withColumn("_resolved_name", F.col("_name")).withColumn("_resolved_id", F.col("_sid"))
    keep = [c for c in df.columns if c not in (name_out, id_out) or c == raw]
    out = out.select(*keep, "_resolved_name", "_resolved_id")
    if raw == name_out:
        out = out.drop(raw)
    return (out.withColumnRenamed("_resolved_name", name_out)
            .withColumnRenamed("_resolved_id", id_out))


def strict_station_lookup(drops: DataFrame, stations: DataFrame) -> DataFrame:
    """Every distinct raw spelling with its canonical name and service id; fails on unknowns."""
    spellings = drops.select("weather_station").where(F.col("weather_station").isNotNull()).distinct()
    resolved = resolve_station_names(spellings.withColumn("_raw", F.col("weather_station")),
                                     stations, raw="_raw", name_out="name", id_out="station_id")
    return resolved.select("weather_station", "name", "station_id")


CATALOGUE_COLUMNS = ["station_id", "name", "country", "wmo", "icao", "kind", "longitude",
                     "latitude", "monthly_start", "monthly_end"]


def select_stations(stations: DataFrame, country: str | None = "KX", kind: str | None = None) -> DataFrame:
    """Stations of one country with a complete catalogue record, or stations of one kind."""
    if kind is not None:
        picked = stations.where(F.col("kind") == kind)
    else:
        complete = F.lit(True)
        for c in CATALOGUE_COLUMNS:
            complete = complete & F.col(c).isNotNull()
        picked = stations.where((F.col("country") == country) & complete)
    return picked.select("id", "station_id", "name", "country", "kind", "monthly_start", "monthly_end")


def forecast_services(stations: DataFrame) -> DataFrame:
    """Forecast service names with their type ('hourly' or 'daily'), station id and name."""
    hourly = stations.select(F.col("hourly_service").alias("service"), F.lit("hourly").alias("type"),
                             "station_id", F.col("name").alias("weather_station"))
    daily = stations.select(F.col("daily_service").alias("service"), F.lit("daily").alias("type"),
                            "station_id", F.col("name").alias("weather_station"))
    return hourly.unionByName(daily).where(F.col("service").isNotNull())


def station_names_by_id(stations: DataFrame) -> DataFrame:
    """One catalogue name per service station id."""
    return (stations.where(F.col("station_id").isNotNull())
            .groupBy("station_id").agg(F.min("name").alias("weather_station")))
