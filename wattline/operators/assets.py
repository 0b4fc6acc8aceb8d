"""Grid asset operators: consolidated substations, alias dictionaries and region roots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import dedupe_words, trim_unicode

TEXT_FIELDS = [("idequipo", "idequipo"), ("idubicacion", "ubicacionid"),
               ("nombreestacion", "nombreestacion"), ("estadoplanificacion", "planningstatus"),
               ("region", "region"), ("ubicacionmx", "ubicacionmx"), ("estadomx", "estadomx")]


def _joined_in_order(col: str, order: str) -> F.Column:
    items = F.array_sort(F.collect_list(F.when(F.col(col).isNotNull(), F.struct(order, col))))
    texts = F.transform(items, lambda s: s[col])
    return F.when(F.size(texts) > 0, dedupe_words(F.array_join(texts, " ")))


def consolidate_substations(substations: DataFrame) -> DataFrame:
    """One asset record per substation code.

    Earliest of each date, mean coordinates, and each text field's non-null values in
    ascending ``objectid`` order joined with a space and de-duplicated word by word. A code
    has a handful of asset rows, so the per-code lists stay small.
    """
    aggs = [F.min("fechacreada").alias("fechacreada"), F.min("fechamodifcjaa").alias("fechamodifcjaa"),
            F.min("fechadecomisionamiento").alias("fechadecomisionamiento")]
    aggs += [_joined_in_order(src, "objectid").alias(dst) for src, dst in TEXT_FIELDS]
    aggs += [F.avg("x").alias("x"), F.avg("y").alias("y")]
    return substations.where(F.col("nombrecorto").isNotNull()).groupBy("nombrecorto").agg(*aggs)


def global_row_number(df: DataFrame, order_cols: list[str], name: str = "rank") -> DataFrame:
    """Number rows 1..n in ``order_cols`` order without a single-partition window.

    Rows are range-partitioned on the order, numbered within each range, and offset by the row
    counts of the preceding ranges (one small row per range).
    """
    ranged = df.repartitionByRange(*order_cols).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols)))
    counts = local.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(offsets.select("_part", "_offset"), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_part", "_local", "_offset"))


def alias_candidates(consolidated: DataFrame) -> DataFrame:
    """Distinct non-null ``(alias, nombrecorto, kind)``: the code (0), station name (1) and
    location id (2) under which a consolidated substation may be named."""
    rows = consolidated.select(
        "nombrecorto",
        F.inline(F.array(
            F.struct(F.lit(0).alias("kind"), F.col("nombrecorto").alias("alias")),
            F.struct(F.lit(1).alias("kind"), F.col("nombreestacion").alias("alias")),
            F.struct(F.lit(2).alias("kind"), F.col("ubicacionid").alias("alias")))))
    return rows.where(F.col("alias").isNotNull()).distinct()


def alias_order(aliases: DataFrame) -> DataFrame:
    """Per distinct alias, its tie-break key: the smallest (kind, code) where it occurs."""
    return (aliases.groupBy("alias")
            .agg(F.min(F.struct("kind", "nombrecorto")).alias("_first"))
            .select("alias", F.col("_first.kind").alias("first_kind"),
                    F.col("_first.nombrecorto").alias("first_code")))


def alias_dictionary(consolidated: DataFrame) -> DataFrame:
    """Alias to code rows with a dense candidate rank shared by all codes of one alias."""
    aliases = alias_candidates(consolidated)
    ranked = global_row_number(alias_order(aliases), ["first_kind", "first_code", "alias"])
    pairs = aliases.select("alias", "nombrecorto").distinct()
    return pairs.join(ranked.select("alias", "rank"), "alias").select("alias", "nombrecorto", "rank")


def _trimmed_strings(df: DataFrame) -> DataFrame:
    return df.select(*[trim_unicode(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string"
                       else F.col(f.name) for f in df.schema.fields])


DEFAULT_PROVINCE_PREFIXES = ("REG-00", "REG-01", "REG-02")


def _in_provinces(col: F.Column, provinces) -> F.Column:
    if provinces is None:
        cond = F.lit(False)
        for p in DEFAULT_PROVINCE_PREFIXES:
            cond = cond | col.startswith(p)
        return F.coalesce(cond, F.lit(False))
    return F.coalesce(col.isin(list(provinces)), F.lit(False))


def select_region_roots(substations: DataFrame, mode: str = "capital", provinces=None) -> DataFrame:
    """Root substations and the attribute rows naming their regions.

    Capital mode: every 400 kV row; roots in the provinces steer traversal but are not
    ``attributed`` (they cannot win targets). Province mode: every row in the provinces.
    """
    subs = _trimmed_strings(substations)
    if mode == "capital":
        picked = subs.where(F.col("v1level") == "400 kV")
    elif mode == "province":
        picked = subs.where(_in_provinces(F.col("region"), provinces))
    else:
        raise ValueError(f"unknown root mode: {mode}")
    key = ["nombrecorto", "region", "fullname", "estadoplanificacion", "estadomx"]
    complete = F.lit(True)
    for k in key:
        complete = complete & F.col(k).isNotNull()
    attributed = (~_in_provinces(F.col("region"), provinces)) if mode == "capital" else F.lit(True)
    return (picked.where(complete).groupBy(*key).agg(F.count("nombreestacion").alias("names"))
            .withColumn("attributed", attributed))
