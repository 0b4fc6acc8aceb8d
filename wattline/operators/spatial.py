"""Spatial and text-containment joins without cross products.

``nearest`` is an exact k=1 nearest-neighbour join with all ties, on a pyramid of square
grids: every step is an equi-join on cell ids, so no pair of far-apart rows is ever formed.
Distances are planar, in the coordinate units (degrees here), with no cut-off.

``contains_join`` finds the rows whose text contains a needle by joining the needle's rarest
trigram against the trigrams of the row texts, then verifying containment on the much smaller
candidate set. It is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The finest grid has two to this power cells on a side; where places lie closer still, a cell holds several.
LEVELS = 42
#: Different places in a cell of the grid that the search starts from, at most.
PER_CELL = 4


def _finite(*columns: str) -> F.Column:
    ok = F.lit(True)
    for c in columns:
        ok = ok & F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False))
    return ok


def near_places(points: DataFrame, places: DataFrame) -> DataFrame | None:
    """(_lx, _ly, _rx, _ry): for every distinct point, places among which are all that lie nearest to it.

    None if either side is empty. Level 0 cells are the largest that hold at most ``PER_CELL``
    places wherever they lie most densely, so neither a cluster nor a stray place far away puts
    many into one cell; each level doubles the side, up to one cell for everything. A point takes
    the finest level at which its own cell holds a place. That one lies within sqrt(2) cell
    sides, so every place at least as near lies in the 5 x 5 block of cells around the point.
    Both steps are equi-joins on (level, cell); only the bounding box and the fullest cell of
    each level reach the driver.
    """
    box = (places.select(F.col("_rx").alias("x"), F.col("_ry").alias("y"), F.lit(1).alias("place"))
           .unionByName(points.select(F.col("_lx").alias("x"), F.col("_ly").alias("y"), F.lit(0).alias("place")))
           .agg(F.max("place"), F.min("place"), F.min("x"), F.max("x"), F.min("y"), F.max("y")).first())
    if box[0] != 1 or box[1] != 0:
        return None
    x0, y0 = box[2], box[4]
    finest = max(box[3] - x0, box[5] - y0, 1e-9) * 1.001 / 2 ** LEVELS

    def cell(c: str, origin: float) -> F.Column:
        return F.floor((F.col(c) - F.lit(origin)) / (F.lit(finest) * F.pow(F.lit(2.0), F.col("_L")))).cast("long")

    def in_cells(df: DataFrame, x: str, y: str, start: int, step: int = 1) -> DataFrame:
        levels = F.explode(F.sequence(F.lit(start), F.lit(LEVELS), F.lit(step)))
        return df.select("*", levels.alias("_L")).withColumn("_cx", cell(x, x0)).withColumn("_cy", cell(y, y0))

    fullest = (in_cells(places, "_rx", "_ry", 0, 2).groupBy("_L", "_cx", "_cy").agg(F.count("*").alias("n"))
               .groupBy("_L").agg(F.max("n").alias("n")).collect())
    start = max([r["_L"] for r in fullest if r["n"] <= PER_CELL], default=0)
    place_cells = in_cells(places, "_rx", "_ry", start)
    level = (in_cells(points, "_lx", "_ly", start).join(place_cells.select("_L", "_cx", "_cy").distinct(), ["_L", "_cx", "_cy"])
             .groupBy("_lx", "_ly").agg(F.min("_L").alias("_L")))
    around = F.sequence(F.lit(-2), F.lit(2))
    probe = (level.select("*", F.explode(around).alias("_dx")).select("*", F.explode(around).alias("_dy"))
             .withColumn("_cx", cell("_lx", x0) + F.col("_dx")).withColumn("_cy", cell("_ly", y0) + F.col("_dy")))
    return probe.join(place_cells, ["_L", "_cx", "_cy"]).select("_lx", "_ly", "_rx", "_ry")


def nearest(left: DataFrame, left_key: list[str], lx: str, ly: str,
            right: DataFrame, rx: str, ry: str, right_cols: list[str]) -> DataFrame:
    """For each distinct ``left_key`` point, every right row at the minimum planar distance.

    Returns ``left_key`` columns, ``right_cols`` and ``distance``. A coordinate that is null, NaN
    or infinite is no location: such right rows are never found, and such left points get one row
    with nulls, as all do if there are no right rows. Points and rows that share a place are
    compared once.
    """
    pts = left.select(*left_key, F.col(lx).alias("_lx"), F.col(ly).alias("_ly")).distinct()
    cands = right.select(*right_cols, F.col(rx).alias("_rx"), F.col(ry).alias("_ry")).where(_finite("_rx", "_ry"))
    pairs = near_places(pts.where(_finite("_lx", "_ly")).select("_lx", "_ly").distinct(), cands.select("_rx", "_ry").distinct())
    if pairs is None:
        none = [F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols]
        return pts.select(*left_key, *none, F.lit(None).cast("double").alias("distance"))
    away = (F.col("_lx") - F.col("_rx")) ** 2 + (F.col("_ly") - F.col("_ry")) ** 2
    best = (pairs.withColumn("_d2", away).withColumn("_m", F.min("_d2").over(Window.partitionBy("_lx", "_ly")))
            .where(F.col("_d2") == F.col("_m")).select("_lx", "_ly", "_rx", "_ry", F.sqrt("_d2").alias("distance")))
    found = best.join(cands, ["_rx", "_ry"]).select("_lx", "_ly", *[F.col(c).alias(f"_r_{c}") for c in right_cols], "distance")
    return pts.join(found, ["_lx", "_ly"], "left").select(*left_key, *[F.col(f"_r_{c}").alias(c) for c in right_cols], "distance")


def _grams(col: F.Column, k: int) -> F.Column:
    n = F.length(col)
    return F.when(n >= k, F.transform(F.sequence(F.lit(1), n - k + 1), lambda i: F.substring(col, i, k))) \
        .otherwise(F.array().cast("array<string>"))


def rarest_grams(needles: DataFrame, grams: DataFrame) -> DataFrame:
    """``needles`` with ``_g``: of the trigrams of ``_n``, the one that fewest rows of ``grams`` have.

    A needle of up to two characters is its own. One with a trigram that no row has can't be found
    anywhere and is left out. Needles with the same beginning so spread over many keys.
    """
    own = F.when(F.length("_n") < 3, F.array("_n")).otherwise(F.array_distinct(_grams(F.col("_n"), 3)))
    uses = grams.groupBy("_g").agg(F.count("*").alias("_uses"))
    keyed = needles.select("_n", F.explode(own).alias("_g")).join(uses, "_g", "left")
    rarest = keyed.groupBy("_n").agg(F.min(F.struct(F.coalesce("_uses", F.lit(0)).alias("uses"), "_g")).alias("_least"))
    return needles.join(rarest.where("_least.uses > 0").select("_n", "_least._g"), "_n")


def contains_join(needles: DataFrame, needle_col: str, table: DataFrame, key: str,
                  search_cols: list[str], carry: list[str]) -> DataFrame:
    """Rows of ``table`` in which the needle occurs (case-insensitive) in any ``search_cols``
    cell; a needle without a hit keeps one row with nulls. Every hit is kept."""
    lowered = table.select(key, *carry, *[F.lower(c).alias(f"_t{i}") for i, c in enumerate(search_cols)])
    texts = [F.col(f"_t{i}") for i in range(len(search_cols))]
    grams = F.array_distinct(F.flatten(F.array(*[
        F.concat(*[_grams(F.coalesce(t, F.lit("")), n) for n in (1, 2, 3)]) for t in texts], F.array(F.lit("")))))
    table_grams = lowered.select("*", F.explode(grams).alias("_g"))
    names = needles.select(needle_col).distinct()
    probe = names.select(needle_col, F.lower(needle_col).alias("_n")).where("_n is not null")
    hit_any = F.lit(False)
    for t in texts:
        hit_any = hit_any | F.coalesce(t.contains(F.col("_n")), F.lit(False))
    hits = (rarest_grams(probe, table_grams.select("_g")).join(table_grams, "_g").where(hit_any)
            .select(needle_col, key, *carry).distinct())
    return names.join(hits, needle_col, "left")
