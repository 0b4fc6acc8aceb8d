"""Regional demand jobs: nearest-asset lookups, regionalised feeds and the compiled table.

Readings are fact rows; substations, sites, labels and codes are dimensions. Every lookup
(label to code, code to region, site to nearest substation) is resolved on the small distinct
dimension first and the facts take one join to the result, so the heavy side is scanned and
shuffled as few times as possible. The compiled table is grouped once by its reading key.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.measures import without_nan
from ..functions.timeparts import month_start, trunc_hour
from ..operators import assets
from ..operators.reconcile import override_by_key
from ..operators.spatial import contains_join, nearest
from ..session import cut_lineage, latest_output, output_dir, written
from ..sources.manifest import folder_key, input_files, read_manifest, same_files
from ..sources.sinks import publish, write_table
from ..sources.tables import Tables
from . import demand, grid, weather

MAPPED_FEEDS = ("harbor", "valley", "lakes")
PROXIMITY_FEEDS = ("harbor", "lakes")
# Region of the feeds that serve one fixed area, as (region_code, region_name) per feed.
CONSTANT_REGIONS = {
    "delta": ("delta", "delta"),
    "ridge": ("ridge", "ridge"),
    "plateau": ("plateau", "plateau"),
    "mining": ("mining", "mining"),
}
UNCOMPILED_FEEDS = ("canyon",)
PRIORITY_FEED = "valley"
MINE_STREAM = "small_mines"

REDUCED_COLUMNS = ["date_time", "variables", "nombrecorto", "ubicacionid", "nombreestacion", "region",
                   "region_code", "region_name", "demanda_stream", "nominal"]
REGIONALISED_COLUMNS = ["date_time", "variables", "nominal", "excel_sheet", "excel_file", "feed",
                        "nombrecorto", "ubicacionid", "nombreestacion", "planningstatus", "region",
                        "x", "y", "region_code", "region_name", "demanda_stream"]
MINE_COLUMNS = [c for c in REGIONALISED_COLUMNS if c != "feed"]
MERGE_KEY = ["date_time", "variables", "nombrecorto", "ubicacionid", "nombreestacion",
             "planningstatus", "region", "region_code", "region_name"]
PLACE_KEY = MERGE_KEY[1:]
#: What tells the places of a reading: its feed and label, and its sheet or the mine's site.
LABEL = ["demanda_stream", "_part", "variables"]
LINEAGE = ["demanda_stream", "excel_sheet", "excel_file"]
#: Up to so many reading keys (without their time), and labels as mere numbers, are sent to every executor.
BROADCAST_PLACES = 1_000_000
BROADCAST_LABELS = 5_000_000
COMPILED_COLUMNS = MERGE_KEY + ["nominal", "x", "y", "demanda_stream", "excel_sheet", "excel_file"]
GROUP_TYPES = "date_time timestamp_ntz, _place long, nominal double, x double, y double, demanda_stream string, excel_sheet string, excel_file string, month date"
PLACE_TYPES = "_place long, variables string, " + ", ".join(f"{c} string" for c in PLACE_KEY[1:]) + ", _x double, _y double"
COMPILED_TYPES = (", ".join(f"{c} {'timestamp_ntz' if c == 'date_time' else 'double' if c in ('nominal', 'x', 'y') else 'string'}"
                            for c in COMPILED_COLUMNS) + ", month date")
COMPILED_INPUTS = ("meter_readings", "substations", "tag_dictionary", "grid_lines", "grid_joints",
                   "mapping_patches", "mine_readings", "site_gazetteer")
CANDIDATE_KEY = ["nombrecorto", "idubicacion", "estadoplanificacion", "region", "nombreestacion"]
CANDIDATE_COLUMNS = ["nombrecorto", "ubicacionid", "planningstatus", "region", "nombreestacion"]


# ---------------------------------------------------------------- nearest assets

def substation_candidates(substations: DataFrame) -> DataFrame:
    """Substation locations: mean x, y per five-column identity with all five present;
    identities without coordinates are left out."""
    present = F.lit(True)
    for k in CANDIDATE_KEY:
        present = present & F.col(k).isNotNull()
    return (substations.where(present).groupBy(*CANDIDATE_KEY)
            .agg(F.avg("x").alias("cx"), F.avg("y").alias("cy"))
            .where(F.col("cx").isNotNull() & F.col("cy").isNotNull())
            .select("nombrecorto", F.col("idubicacion").alias("ubicacionid"),
                    F.col("estadoplanificacion").alias("planningstatus"), "region",
                    "nombreestacion", "cx", "cy"))


def nearest_substation(spark: SparkSession, root: str) -> DataFrame:
    """Every gazetteer site with each substation location at the minimum planar distance."""
    t = Tables(spark, root)
    sites = t.site_gazetteer.select("site_id", "x", "y")
    near = nearest(sites, ["site_id"], "x", "y", substation_candidates(t.substations), "cx", "cy",
                   CANDIDATE_COLUMNS)
    return sites.join(near, "site_id", "left").select("site_id", "x", "y", *CANDIDATE_COLUMNS, "distance")


def region_locations(mapping: DataFrame, substations: DataFrame) -> DataFrame:
    """Distinct mapped regions located at the mean coordinates of their root's rows."""
    regions = grid.region_lookup(mapping).select("region_code", "region_name").distinct()
    roots = (substations.where(F.col("nombrecorto").isNotNull())
             .groupBy(F.col("nombrecorto").alias("region_code"))
             .agg(F.avg("x").alias("rx"), F.avg("y").alias("ry")))
    return (regions.join(roots, "region_code")
            .where(F.col("rx").isNotNull() & F.col("ry").isNotNull()))


def proximity_regions(mapping: DataFrame, substations: DataFrame) -> DataFrame:
    """Consolidated codes with coordinates that the mapping does not cover, each with the
    region whose root lies nearest (ties to the lowest region code, then name)."""
    codes = (assets.consolidate_substations(substations)
             .where(F.col("x").isNotNull() & F.col("y").isNotNull())
             .join(mapping.select(F.col("target").alias("nombrecorto")).distinct(), "nombrecorto", "left_anti")
             .select("nombrecorto", "x", "y"))
    near = nearest(codes, ["nombrecorto"], "x", "y", region_locations(mapping, substations), "rx", "ry",
                   ["region_code", "region_name"])
    w = Window.partitionBy("nombrecorto").orderBy(F.col("region_code").asc_nulls_last(),
                                                  F.col("region_name").asc_nulls_last())
    return (near.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("nombrecorto", "region_code", "region_name", "distance"))


def fill_region_by_proximity(spark: SparkSession, root: str) -> DataFrame:
    """Substations missing from the capital mapping with the nearest region."""
    t = Tables(spark, root)
    mapping = cut_lineage(grid.capital_mapping(t))
    return proximity_regions(mapping, t.substations)


# ---------------------------------------------------------------- regionalised feeds

def _constant(feed: F.Column, regions: dict[str, tuple[str, str]], part: int) -> F.Column:
    out = F.lit(None).cast("string")
    for name, values in regions.items():
        out = F.when(feed == name, F.lit(values[part])).otherwise(out)
    return out


def label_regions(labels: DataFrame, mapping: DataFrame, substations: DataFrame) -> DataFrame:
    """The label table with region_code and region_name of the mapped feeds.

    Mapped feeds take every mapping row of their code; the proximity feeds fall back to the
    nearest region for codes the mapping lacks. Other feeds get nulls here.
    """
    mapped = grid.region_lookup(mapping).select(
        F.col("target").alias("_code"), "region_code", "region_name", F.lit(False).alias("_prox"))
    prox = proximity_regions(mapping, substations).select(
        F.col("nombrecorto").alias("_code"), "region_code", "region_name", F.lit(True).alias("_prox"))
    lookup = mapped.unionByName(prox)
    feed = labels["feed"]
    cond = ((labels["nombrecorto"] == lookup["_code"]) & feed.isin(list(MAPPED_FEEDS))
            & (~lookup["_prox"] | feed.isin(list(PROXIMITY_FEEDS))))
    return labels.join(lookup, cond, "left").drop("_code", "_prox")


def resolved_labels(t: Tables) -> DataFrame:
    """The stored label table of all feeds (codes and attributes per distinct label)."""
    return written(demand.label_table(demand.tagged_readings(t.meter_readings), t.substations,
                                      t.tag_dictionary), "label-codes")


def region_labels(t: Tables, tagged: DataFrame, mapping: DataFrame, labels: DataFrame | None = None,
                  overrides: DataFrame | None = None,
                  names: list[tuple[str, str, str]] | None = None,
                  moves: list[tuple[str, str, str, str]] | None = None,
                  pattern_overrides: list[tuple[str, str, dict]] | None = None) -> DataFrame:
    """The stored label table of the ``tagged`` readings with regions and all corrections, which
    ``regionalised_readings`` describes. ``labels`` may be a label table already resolved."""
    if labels is None:
        labels = demand.label_table(tagged, t.substations, t.tag_dictionary)
    for feed_name, text, values in pattern_overrides or []:
        hit = (F.col("feed") == feed_name) & F.coalesce(F.col("variables").contains(text), F.lit(False))
        labels = labels.withColumns({c: F.when(hit, F.lit(v)).otherwise(F.col(c)) for c, v in values.items()})
        if "nombrecorto" in values:
            # A rewritten code brings its own consolidated attributes.
            attrs = assets.consolidate_substations(t.substations).select(*demand.ATTRIBUTE_COLUMNS)
            labels = labels.drop(*demand.ATTRIBUTE_COLUMNS[1:]).join(attrs, "nombrecorto", "left")
    regions = label_regions(labels, mapping, t.substations)
    if overrides is not None:
        regions = override_by_key(regions, "nombrecorto", overrides)
    for corrections, columns in ((names, ["nombreestacion"]), (moves, ["region_code", "region_name"])):
        for feed_name, code, *values in corrections or []:
            hit = F.col("feed").eqNullSafe(F.lit(feed_name)) & F.col("nombrecorto").eqNullSafe(F.lit(code))
            regions = regions.withColumns({c: F.when(hit, F.lit(v)).otherwise(F.col(c))
                                           for c, v in zip(columns, values, strict=True)})
    return written(regions, "label-regions")


def in_regions(tagged: DataFrame, regions: DataFrame, constants: dict[str, tuple[str, str]] = CONSTANT_REGIONS) -> DataFrame:
    """``tagged`` rows with the station and region of their label, or the region of their fixed-area feed."""
    feed = F.col("feed")
    return (demand.attach_labels(tagged, regions, demand.ATTRIBUTE_COLUMNS + ["region_code", "region_name"])
            .withColumn("region_code", F.coalesce(F.col("region_code"), _constant(feed, constants, 0)))
            .withColumn("region_name", F.coalesce(F.col("region_name"), _constant(feed, constants, 1))))


def regionalised_readings(t: Tables, mapping: DataFrame,
                          constants: dict[str, tuple[str, str]] = CONSTANT_REGIONS,
                          labels: DataFrame | None = None, **corrections) -> DataFrame:
    """Located readings with regions; the mining feed keeps only its unbilled exports.

    Fixed-area feeds take their constant region on the fact rows themselves (the mining
    feed's labels are never resolved, so they are absent from the label table).

    ``overrides`` (one row per ``nombrecorto`` with any of the attribute or region columns)
    corrects those columns for listed codes; ``pattern_overrides`` holds (feed, text, values)
    entries that set ``values`` on the feed's readings whose label contains ``text``. ``names``
    lists (feed, nombrecorto, nombreestacion) and ``moves`` (feed, nombrecorto, region_code,
    region_name) to set for one feed's readings of a code, moves last. All act on the small
    label table before the facts are joined.
    """
    tagged = demand.tagged_readings(t.meter_readings)
    tagged = tagged.where(~F.col("feed").eqNullSafe(F.lit("mining")) | demand.is_mining_export())
    return (in_regions(tagged, region_labels(t, tagged, mapping, labels, **corrections), constants)
            .withColumn("demanda_stream", F.col("feed"))
            .select(*REGIONALISED_COLUMNS))


def fanout_report(t: Tables, mapping: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Per feed, the labels resolved to several codes and the codes mapped to several
    regions, with how many input readings each multiplies. ``labels`` may be a label table
    already resolved for the same readings."""
    tagged = demand.tagged_readings(t.meter_readings)
    resolved = (demand.resolve_labels(tagged, t.substations, t.tag_dictionary) if labels is None
                else labels.select("feed", "excel_sheet", "variables", "nombrecorto"))
    label_codes = (resolved.groupBy("feed", "variables")
                   .agg(F.count_distinct("nombrecorto").alias("matches")).where("matches > 1"))
    label_reads = (tagged.groupBy("feed", "variables").agg(F.count("*").alias("readings"))
                   .join(label_codes.select(F.col("feed").alias("_f"), F.col("variables").alias("_v"), "matches"),
                         F.col("feed").eqNullSafe(F.col("_f")) & F.col("variables").eqNullSafe(F.col("_v")))
                   .select("feed", F.lit("label").alias("stage"), F.col("variables").alias("key"),
                           "matches", "readings"))
    per_code = (grid.region_lookup(mapping).groupBy(F.col("target").alias("nombrecorto"))
                .agg(F.count("*").alias("matches")).where("matches > 1"))
    counts = tagged.groupBy(F.col("feed").alias("_f"), F.col("excel_sheet").alias("_s"),
                            F.col("variables").alias("_v")).agg(F.count("*").alias("n"))
    code_reads = (resolved.where(F.col("feed").isin(list(MAPPED_FEEDS)))
                  .select("feed", "excel_sheet", "variables", "nombrecorto")
                  .join(per_code, "nombrecorto")
                  .join(counts, F.col("feed").eqNullSafe(F.col("_f")) & F.col("excel_sheet").eqNullSafe(F.col("_s"))
                        & F.col("variables").eqNullSafe(F.col("_v")))
                  .groupBy("feed", "nombrecorto").agg(F.max("matches").alias("matches"),
                                                      F.sum("n").alias("readings"))
                  .select("feed", F.lit("region").alias("stage"), F.col("nombrecorto").alias("key"),
                          "matches", "readings"))
    return label_reads.unionByName(code_reads).select(
        "feed", "stage", "key", F.col("matches").cast("bigint"), F.col("readings").cast("bigint"))


def check_join_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Labels and codes whose lookup joins multiply readings, per feed."""
    t = Tables(spark, root)
    return fanout_report(t, cut_lineage(grid.capital_mapping(t)))


def regionalise_demand(spark: SparkSession, root: str, constants: dict[str, tuple[str, str]] = CONSTANT_REGIONS,
                       names: list[tuple[str, str, str]] | None = None,
                       moves: list[tuple[str, str, str, str]] | None = None) -> DataFrame:
    """Located readings with region code and name; writes the fan-out report and the
    regionalised table partitioned by feed.

    ``constants`` holds the region code and name of each feed that serves one fixed area;
    ``names`` and ``moves`` correct station names and regions by feed and code.
    """
    t = Tables(spark, root)
    mapping = cut_lineage(grid.capital_mapping(t))
    labels = resolved_labels(t)
    path = output_dir(spark, "regionalised")
    write_table(fanout_report(t, mapping, labels), path + "/fanout")
    return publish(regionalised_readings(t, mapping, constants, labels, names=names, moves=moves),
                   path + "/readings", ["feed"])


# ---------------------------------------------------------------- small mines

def site_locations(t: Tables, mapping: DataFrame) -> DataFrame:
    """Per distinct site name typed in the mine readings: every gazetteer hit with the site's
    coordinates, the nearest substation location(s) and their region(s). A dimension table."""
    needles = t.mine_readings.select("hacienda").where(F.col("hacienda").isNotNull()).distinct()
    hits = contains_join(needles, "hacienda", t.site_gazetteer, "site_id",
                         ["site_name", "district", "province", "notes"], ["x", "y"])
    points = hits.select("x", "y").where(F.col("x").isNotNull() & F.col("y").isNotNull()).distinct()
    near = nearest(points, ["x", "y"], "x", "y", substation_candidates(t.substations), "cx", "cy",
                   CANDIDATE_COLUMNS)
    located = hits.join(near, ["x", "y"], "left")
    lookup = grid.region_lookup(mapping).withColumnRenamed("target", "nombrecorto")
    return (located.join(lookup, "nombrecorto", "left")
            .select("hacienda", "x", "y", *CANDIDATE_COLUMNS, "region_code", "region_name"))


def regionalised_mines(t: Tables, mapping: DataFrame, one_place: bool = False) -> tuple[DataFrame, DataFrame]:
    """(mine readings as signed-MW demand rows with site, substation and region, quarantine).

    A site name that fits several sites or lies equally near to several substations gives a row
    for each; with ``one_place`` it takes the first of them by substation code, so that values
    can be summed.
    """
    good, bad = demand.split_mine_values(t.mine_readings.where(F.col("hacienda").isNotNull()))
    sites = site_locations(t, mapping)
    if one_place:
        places = F.struct(F.col("nombrecorto").isNull().alias("unknown"), "nombrecorto",
                          *[c for c in sites.columns if c not in ("hacienda", "nombrecorto")])
        sites = sites.groupBy("hacienda").agg(F.min(places).alias("p")).select(
            "hacienda", *[F.col(f"p.{c}").alias(c) for c in sites.columns if c != "hacienda"])
    sites = written(sites, "mine-sites")
    rows = good.join(sites, "hacienda", "left").select(
        F.col("datetime").alias("date_time"),
        F.concat(F.col("variable_symb"), F.lit(":"), F.col("hacienda")).alias("variables"),
        F.col("value").alias("nominal"), "excel_sheet", F.col("excel_filename").alias("excel_file"),
        "nombrecorto", "ubicacionid", "nombreestacion", "planningstatus", "region", "x", "y",
        "region_code", "region_name", F.lit(MINE_STREAM).alias("demanda_stream"))
    return rows.distinct(), bad


def regionalise_mine_sites(spark: SparkSession, root: str) -> DataFrame:
    """Small-mine readings located by site and nearest substation; writes the table and the
    quarantine of unparseable values."""
    t = Tables(spark, root)
    rows, bad = regionalised_mines(t, cut_lineage(grid.capital_mapping(t)))
    path = output_dir(spark, "regionalised-mines")
    write_table(bad, path + "/quarantine")
    return publish(rows.select(*MINE_COLUMNS), path + "/readings")


def mine_site_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Signed monthly consumption per small-mine label (symbol and site), substation and
    region: summed value (0 when none parses), readings and readings without a value. Each
    reading counts at one place only."""
    t = Tables(spark, root)
    rows, _ = regionalised_mines(t, cut_lineage(grid.capital_mapping(t)), one_place=True)
    return (rows.groupBy("variables", "nombrecorto", "region_code", "region_name",
                         month_start("date_time").alias("month"))
            .agg(F.coalesce(F.sum(without_nan("nominal")), F.lit(0.0)).alias("nominal"),
                 F.count("*").alias("readings"),
                 F.count(F.when(F.col("nominal").isNull(), 1)).alias("missing")))


# ---------------------------------------------------------------- compiled demand

def compiled_feed_readings(t: Tables) -> DataFrame:
    """Tagged meter readings of the feeds that enter the compiled table."""
    tagged = demand.tagged_readings(t.meter_readings)
    return tagged.where(~F.coalesce(F.col("feed").isin(list(UNCOMPILED_FEEDS)), F.lit(False))
                        & (~F.col("feed").eqNullSafe(F.lit("mining")) | demand.is_mining_export()))


def horizon(t: Tables) -> F.Column:
    """Newest reading time of the compiled meter feeds, as a scalar subquery.

    After merging, a reading's winning feed is the small mines only when no meter feed reports
    it, and the reading time is part of the merge key; so the newest time among rows won by a
    meter feed is the newest time among the meter feeds' own readings. That needs one
    column-pruned scan of the readings, not the merged table.
    """
    return compiled_feed_readings(t).select(F.max("date_time")).scalar()


def _until(rows: DataFrame, until: F.Column | None) -> DataFrame:
    return rows if until is None else rows.where(F.col("date_time").isNotNull() & (F.col("date_time") <= until))


def mine_demand(t: Tables, mapping: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What ``regionalised_mines`` returns, as readings and places of ``compiled_readings``."""
    good, _ = demand.split_mine_values(t.mine_readings.where(F.col("hacienda").isNotNull()))
    rows = good.select(F.col("datetime").alias("date_time"), F.concat(F.col("variable_symb"), F.lit(":"), F.col("hacienda")).alias("variables"),
                       F.col("value").alias("nominal"), "excel_sheet", F.col("excel_filename").alias("excel_file"),
                       F.lit(MINE_STREAM).alias("demanda_stream"), F.col("hacienda").alias("_part"))
    sites = written(site_locations(t, mapping).withColumnRenamed("hacienda", "_part"), "mine-sites")
    site = [c for c in sites.columns if c != "_part"]
    named = written(rows.where("variables is not null").distinct(), "mine-demand")
    places = named.select(*LABEL).distinct().join(sites, "_part", "left").select(*LABEL, *site).distinct()
    # Without its symbol a reading doesn't name its site: equal ones of several sites at one place count once.
    nameless = (rows.where("variables is null").join(sites, "_part", "left").drop("_part").distinct()
                .withColumn("_part", F.to_json(F.struct(*site))))
    return named.unionByName(nameless.select(*named.columns)), places.unionByName(nameless.select(*LABEL, *site).distinct())


def compiled_readings(t: Tables, until: F.Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(readings of the compiled feeds and the small mines, the places of each label), optionally only
    readings with a time at or before ``until``.

    A label that fits several stations or regions has a row for each in the second table, and its
    readings count at all of them. ``LABEL`` tells which rows belong together.
    """
    mapping = cut_lineage(grid.capital_mapping(t))
    tagged = compiled_feed_readings(t)
    names = tagged.select("feed", "excel_sheet", "variables").distinct()
    places = in_regions(names, region_labels(t, tagged, mapping)).withColumnsRenamed({"feed": "demanda_stream", "excel_sheet": "_part"})
    feeds = tagged.select("date_time", "variables", "nominal", "excel_sheet", "excel_file",
                          F.col("feed").alias("demanda_stream"), F.col("excel_sheet").alias("_part"))
    mines, sites = mine_demand(t, mapping)
    return _until(feeds.unionByName(mines), until), places.unionByName(sites)


def all_regionalised(t: Tables, until: F.Column | None = None) -> DataFrame:
    """Union by name of the compiled feeds and the small mines, with a row for each place of a reading,
    optionally only rows with a time at or before ``until``."""
    readings, places = compiled_readings(t, until)
    same = [readings[c].eqNullSafe(places[c]) for c in LABEL]
    own = [c for c in places.columns if c not in LABEL]
    return readings.join(places, same[0] & same[1] & same[2]).select(*[readings[c] for c in readings.columns], *own).select(*MINE_COLUMNS)


MEANS = ["nominal", "x", "y"]


def partial_merge(rows: DataFrame, priority_feed: str = PRIORITY_FEED) -> DataFrame:
    """Per reading key (null key values group together), what ``merge_partials`` can add up later:
    sums and counts of value and location, and the list of sources. A key's rows are the few
    feeds and files that report one reading."""
    source = F.struct((F.col("demanda_stream") != F.lit(priority_feed)).alias("p"), F.col("demanda_stream").alias("s"),
                      F.col("excel_file").alias("f"), F.col("excel_sheet").alias("e"))
    return rows.groupBy(*MERGE_KEY).agg(
        *[f(without_nan(c)).alias(f"{name}_{c}") for c in MEANS for name, f in (("sum", F.sum), ("n", F.count))],
        F.collect_list(source).alias("sources"))


def merge_partials(partials: DataFrame) -> DataFrame:
    """Partial merges of different rows as one, with a row for each reading key."""
    return partials.groupBy(*MERGE_KEY).agg(
        *[F.sum(f"{name}_{c}").alias(f"{name}_{c}") for c in MEANS for name in ("sum", "n")],
        F.flatten(F.collect_list("sources")).alias("sources"))


def merged_readings(partials: DataFrame) -> DataFrame:
    """One row per reading key: mean value and location, and the feeds, sheets and files joined with
    '|' in merge order (the priority feed, then feeds ascending, then file and sheet)."""
    ordered = partials.withColumn("_o", F.array_sort("sources"))
    return ordered.select(
        *MERGE_KEY, *[F.when(F.col(f"n_{c}") > 0, F.col(f"sum_{c}") / F.col(f"n_{c}")).alias(c) for c in MEANS],
        F.array_join(F.transform("_o", lambda o: o["s"]), "|").alias("demanda_stream"),
        F.array_join(F.transform("_o", lambda o: o["e"]), "|").alias("excel_sheet"),
        F.array_join(F.transform("_o", lambda o: o["f"]), "|").alias("excel_file"))


def number_of(keys: DataFrame) -> F.Column:
    """The expression that gives each of the distinct ``keys`` a number of its own: a hash of the
    columns. Should two keys share one, another seed is taken."""
    for seed in count():
        number = F.xxhash64(F.lit(seed), *keys.columns, *[F.isnull(c) for c in keys.columns])
        if keys.groupBy(number.alias("_n")).count().where("count > 1").isEmpty():
            return number


def small(df: DataFrame, rows: int = BROADCAST_PLACES) -> DataFrame:
    """``df``, to be sent to every executor if it has at most so many rows."""
    return F.broadcast(df) if df.count() <= rows else df


def merge_by_place(rows: DataFrame, priority_feed: str) -> DataFrame:
    """One row per time and ``_place``: mean value and location, and the feeds, sheets and files joined
    with '|' in merge order. Rows come out in ranges of time, each in the order of its months, so that
    a table partitioned by month is written without another shuffle."""
    short = (rows.select("date_time", "_place", *MEANS, *LINEAGE).repartitionByRange("date_time", "_place")
             .withColumn("month", month_start("date_time")))
    order = Window.partitionBy("month", "date_time", "_place").orderBy(
        F.col("demanda_stream") != F.lit(priority_feed), "demanda_stream", "excel_file", "excel_sheet")
    group = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    merged = short.select("month", "date_time", "_place", *[F.avg(without_nan(c)).over(group).alias(c) for c in MEANS],
                          *[F.collect_list(c).over(group).alias(c) for c in LINEAGE], F.row_number().over(order).alias("_r"))
    return merged.where("_r = 1").select("month", "date_time", "_place", *MEANS, *[F.array_join(c, "|").alias(c) for c in LINEAGE])


def merge_sources(rows: DataFrame, priority_feed: str = PRIORITY_FEED) -> DataFrame:
    """Readings that several feeds report, as one row per reading key (null key values group together)
    with its ``month``: mean value and location, and the feeds, sheets and files joined with '|' in
    merge order (the priority feed, then feeds ascending, then file and sheet).

    A key has eight texts that repeat at every reading time. They are kept aside, and only their
    number is shuffled and sorted with a reading.
    """
    places = written(rows.select(*PLACE_KEY).distinct(), "reading-places")
    number = number_of(places).alias("_place")
    merged = merge_by_place(rows.select("*", number), priority_feed)
    return merged.join(small(places.select(number, *PLACE_KEY)), "_place").select(*MERGE_KEY, *MEANS, *LINEAGE, "month")


def place_groups(places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``LABEL`` with the numbers ``_place`` of its groups of places, the places of each group).

    Places that take their readings from the same labels have the same merged readings, so these
    need to be merged only once for the group. A place's coordinates stand with it; only where its
    labels tell different ones do they go with the labels, to be averaged.
    """
    source = F.struct("demanda_stream", "_part", without_nan("x").alias("x"), without_nan("y").alias("y"))
    spots = F.array_distinct(F.transform("_from", lambda s: F.struct(s["x"], s["y"])))
    none = F.lit(None).cast("double")
    labels = F.transform("_from", lambda s: F.struct(s["demanda_stream"].alias("demanda_stream"), s["_part"].alias("_part"),
                                                     none.alias("x"), none.alias("y")))
    agreed = F.size(spots) == 1
    each = (places.groupBy(*PLACE_KEY).agg(F.array_sort(F.collect_list(source)).alias("_from"))
            .select(*PLACE_KEY, *[F.when(agreed, F.col("_from")[0][c]).alias(f"_{c}") for c in ("x", "y")],
                    F.when(agreed, labels).otherwise(F.col("_from")).alias("_from")))
    groups = written(each.groupBy("variables", "_from").agg(F.collect_list(F.struct(*PLACE_KEY[1:], "_x", "_y")).alias("_places"))
                     .withColumn("_place", F.monotonically_increasing_id()), "place-groups")
    return (groups.select("_place", "variables", F.inline("_from")), groups.select("_place", "variables", F.inline("_places")))


def merge_groups(readings: DataFrame, places: DataFrame, priority_feed: str = PRIORITY_FEED) -> tuple[DataFrame, DataFrame]:
    """(merged readings of each group of places, the places of each group), from the two tables of ``compiled_readings``.

    Names repeat, so the more stations there are, the more of them a label fits. Readings are merged
    before they are given their places: what is shuffled grows with the readings alone.
    """
    links, located = place_groups(places)
    number = number_of(links.select(*LABEL).distinct())
    links = links.select(number.alias("_label"), "_place", "x", "y")
    return merge_by_place(readings.withColumn("_label", number).join(small(links, BROADCAST_LABELS), "_label"), priority_feed), located


def at_places(merged: DataFrame, located: DataFrame) -> DataFrame:
    """The two tables of ``merge_groups`` as one row for each reading key, with its ``month``."""
    return merged.join(small(located), "_place").select(
        *MERGE_KEY, "nominal", *[F.coalesce(f"_{c}", c).alias(c) for c in ("x", "y")], *LINEAGE, "month")


def merge_readings(readings: DataFrame, places: DataFrame, priority_feed: str = PRIORITY_FEED) -> DataFrame:
    """``merge_sources`` for the two tables of ``compiled_readings``."""
    return at_places(*merge_groups(readings, places, priority_feed))


def first_source(merged: DataFrame) -> DataFrame:
    """Keep the first member of the joined feed list, the winner by merge order."""
    return merged.withColumn("demanda_stream", F.substring_index("demanda_stream", "|", 1))


def clip_horizon(rows: DataFrame, exclude: str = MINE_STREAM) -> DataFrame:
    """Drop rows without a time and rows after the newest time of the feeds other than
    ``exclude``. The horizon is a scalar subquery, evaluated once and inlined as a literal."""
    horizon = rows.where(~F.col("demanda_stream").eqNullSafe(F.lit(exclude))).select(
        F.max("date_time")).scalar()
    return rows.where(F.col("date_time").isNotNull() & (F.col("date_time") <= horizon))


class StoredGroups(Tables):
    """The input tables, with the folder ``path`` that keeps the demand compiled from them."""

    def __init__(self, spark: SparkSession, root: str, path: str):
        super().__init__(spark, root)
        self.path = path

    def groups(self) -> tuple[DataFrame, DataFrame]:
        """What ``compiled_groups`` returned when it was stored here."""
        return tuple(self.spark.read.schema(kinds).parquet(f"{self.path}/{name}")
                     for name, kinds in (("readings", GROUP_TYPES), ("places", PLACE_TYPES)))


def compiled_groups(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Merged, prioritised demand cut to the horizon, as (readings of each group of places, the places of each group).

    The cut is applied to the input rows before merging (the reading time is part of the merge key), so nothing
    past the horizon is shuffled; ``clip_horizon`` states the same rule on merged rows.
    """
    merged, located = merge_groups(*compiled_readings(t, horizon(t)))
    return first_source(merged), located


def compiled_demand(t: Tables) -> DataFrame:
    """``compiled_groups`` with a row for each place; ``StoredGroups`` are stored before they get their places."""
    groups = compiled_groups(t)
    if isinstance(t, StoredGroups):
        for rows, name in zip(groups, ("readings", "places"), strict=True):
            write_table(rows, f"{t.path}/{name}")
        groups = t.groups()
    return at_places(*groups).select(*COMPILED_COLUMNS)


def merge_overlapping_sources(spark: SparkSession, root: str) -> DataFrame:
    """Readings several feeds report, merged to one row per reading key."""
    return merge_readings(*compiled_readings(Tables(spark, root))).select(*COMPILED_COLUMNS)


def resolve_source_priority(spark: SparkSession, root: str) -> DataFrame:
    """Merged readings with the winning feed only."""
    return first_source(merge_readings(*compiled_readings(Tables(spark, root)))).select(*COMPILED_COLUMNS)


def clip_to_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Merged, prioritised readings cut to the common horizon."""
    return compiled_demand(Tables(spark, root))


def station_extract(compiled: DataFrame) -> DataFrame:
    key = ["date_time", "nombrecorto", "nombreestacion", "region", "region_code", "region_name",
           "demanda_stream"]
    present = F.lit(True)
    for k in key:
        present = present & F.col(k).isNotNull()
    return (compiled.where(present).groupBy(*key)
            .agg(F.coalesce(F.sum(without_nan("nominal")), F.lit(0.0)).alias("nominal")))


def time_matrix(compiled: DataFrame, column: str = "variables") -> DataFrame:
    """Time by ``column`` (label, or station code) matrix of summed demand.

    The column's values are a dimension far smaller than the facts (labels or stations), so
    their list is gathered once. Readings are dealt out by time while they are short: the wide
    rows, which are mostly empty, are made where their readings are and never shuffled.
    """
    present = compiled.where(F.col(column).isNotNull())
    values = [r[0] for r in present.select(column).distinct().orderBy(column).collect()]
    by_time = present.select("date_time", column, "nominal").repartition("date_time")
    return by_time.groupBy("date_time").pivot(column, values).agg(F.sum(without_nan("nominal")))


def storable_names(df: DataFrame) -> DataFrame:
    """Rename columns whose names collide ignoring case (Parquet readers fold case) by
    appending ' #2', ' #3', ... to the later ones, up to the first name that is free. The first
    spelling keeps its name, and so does a column that itself ends in such a number."""
    taken = {name.lower() for name in df.columns}
    seen: set[str] = set()
    names = []
    for name in df.columns:
        new, n = name, 1
        while new.lower() in (taken if n > 1 else seen):
            n += 1
            new = f"{name} #{n}"
        taken.add(new.lower())
        seen.add(new.lower())
        names.append(new)
    return df.toDF(*names)


def _compiled_place(root: str) -> str:
    return f"compiled-demand/{folder_key(root)}"


def _publish_compiled(spark: SparkSession, root: str, path: str) -> StoredGroups:
    """Compile the readings below ``root`` into ``path``. The manifest of their files, taken before,
    is published last, so that its presence marks a whole table."""
    inputs = written(input_files(spark, root, COMPILED_INPUTS), "compiled-inputs")
    stored = StoredGroups(spark, root, path)
    compiled_demand(stored)
    publish(inputs, path + "/made_from")
    return stored


def compile_demand(spark: SparkSession, root: str) -> DataFrame:
    """Compile every regionalised feed into one demand table partitioned by month, with the
    station extract, the ten-column extract and the time-by-station matrix derived from the
    written table."""
    path = output_dir(spark, _compiled_place(root))
    merged, located = _publish_compiled(spark, root, path).groups()
    # Sorted while they are few and short, rows need no sorting when each month is written to its folder.
    rows = at_places(merged.sortWithinPartitions("month"), located).select(*COMPILED_COLUMNS, "month")
    compiled = publish(rows, path + "/demand", ["month"], rebalance=False).select(*COMPILED_COLUMNS)
    write_table(station_extract(compiled), path + "/station_extract")
    write_table(compiled.select(*REDUCED_COLUMNS), path + "/reduced_extract", fmt="csv")
    write_table(storable_names(time_matrix(compiled, "nombrecorto")), path + "/station_matrix")
    return compiled


def published_groups(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The compiled demand of ``root`` as merged readings and their places, for reports.

    Reads what was published last, if it was made from the very files that lie there now, and
    otherwise compiles and publishes it first.
    """
    last = latest_output(spark, _compiled_place(root), "made_from")
    taken = read_manifest(spark, last) if last else None
    if taken is None or not same_files(taken, input_files(spark, root, COMPILED_INPUTS)):
        return _publish_compiled(spark, root, output_dir(spark, _compiled_place(root))).groups()
    return StoredGroups(spark, root, last.removesuffix("/made_from")).groups()


def published_demand(spark: SparkSession, root: str) -> DataFrame:
    """``published_groups`` with a row for each place, and its month."""
    return at_places(*published_groups(spark, root)).select(*COMPILED_COLUMNS, "month")


def in_each_region(merged: DataFrame, located: DataFrame) -> DataFrame:
    """The readings of ``merge_groups`` with their label, once for each region that they count in.

    ``places`` tells at how many places of the region a reading counts, and ``demand`` is its value at all of them.
    """
    regions = (located.where("region_code is not null").groupBy("_place", "variables", "region_code")
               .agg(F.count("*").alias("places")))
    return merged.join(small(regions), "_place").withColumn("demand", without_nan("nominal") * F.col("places"))


def total_demand(name: str = "demand") -> F.Column:
    """Sum of the rows of ``in_each_region``, 0 without any value."""
    return F.coalesce(F.sum("demand"), F.lit(0.0)).alias(name)


def demand_station_extract(spark: SparkSession, root: str) -> DataFrame:
    """Compiled demand summed per time, station, region and feed."""
    return station_extract(published_demand(spark, root))


def demand_time_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Compiled demand as a time by label matrix of sums, one column for each label.

    Labels that differ only in case get a number, so that the matrix can be stored.
    """
    return storable_names(time_matrix(published_demand(spark, root)))


def demand_reduced_extract(spark: SparkSession, root: str) -> DataFrame:
    """The compiled readings in ten columns, without coordinates, status and file lineage, also
    written as CSV with a header."""
    rows = written(published_demand(spark, root).select(*REDUCED_COLUMNS), "reduced-extract")
    write_table(rows, output_dir(spark, "reduced-extract-csv"), fmt="csv")
    return rows


# ---------------------------------------------------------------- reports on compiled demand

def hourly_demand(merged: DataFrame, located: DataFrame) -> DataFrame:
    """Demand, reading count and distinct labels per region and hour. Short readings are dealt out by hour
    before they get their regions, and then counted where they are."""
    parts = int(merged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    short = merged.select("_place", "nominal", trunc_hour("date_time").alias("hour")).repartition(parts, "hour")
    return in_each_region(short, located).groupBy("region_code", "hour").agg(
        total_demand(), F.sum("places").alias("readings"), F.count_distinct("variables").alias("labels"))


def regional_demand_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly demand, reading count and distinct labels per region."""
    return hourly_demand(*published_groups(spark, root))


def demand_percentiles_by_region(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of reading values per region and month.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about 1/accuracy), so
    a region holding a third of all readings costs no more memory than a small one.
    """
    c = (published_demand(spark, root)
         .where(F.col("region_code").isNotNull() & F.col("nominal").isNotNull() & ~F.isnan("nominal")))
    q = F.percentile_approx("nominal", [0.5, 0.95], accuracy)
    return (c.groupBy("region_code", month_start("date_time").alias("month"))
            .agg(F.count("*").alias("n"), q.alias("_q"))
            .select("region_code", "month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def region_peak_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per region and day, the hour with the highest summed demand (the earliest of tied
    hours), its demand and the day's total. Two grouped aggregations; no window. Short readings
    are dealt out by day before they get their regions, and then summed where they are."""
    merged, located = published_groups(spark, root)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    short = (merged.select("_place", "nominal", trunc_hour("date_time").alias("hour"), F.to_date("date_time").alias("day"))
             .repartition(parts, "day"))
    hourly = in_each_region(short, located).groupBy("region_code", "day", "hour").agg(total_demand())
    return (hourly.groupBy("region_code", "day")
            .agg(F.max_by("hour", F.struct("demand", (F.lit(0) - F.hour("hour")).alias("_h"))).alias("peak_hour"),
                 F.max("demand").alias("peak_demand"), F.sum("demand").alias("day_demand"),
                 F.count("*").alias("hours")))


def demand_weather_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily demand per region beside the daily mean temperature at the weather station
    nearest to the region's root substation."""
    t = Tables(spark, root)
    c = in_each_region(*published_groups(spark, root))
    daily = c.groupBy("region_code", F.to_date("date_time").alias("day")).agg(total_demand())
    # Regions come from the mapping, which is small; taking them from the facts would scan those twice.
    regions = (cut_lineage(grid.capital_mapping(t)).select(F.col("parent").alias("region_code"))
               .unionByName(spark.createDataFrame([(code,) for code, _ in CONSTANT_REGIONS.values()], "region_code string"))
               .distinct())
    located = (regions.join(t.substations.groupBy(F.col("nombrecorto").alias("region_code"))
                            .agg(F.avg("x").alias("x"), F.avg("y").alias("y")), "region_code")
               .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    near = nearest(located, ["region_code"], "x", "y",
                   t.weather_stations.select(F.col("id").alias("station"), "longitude", "latitude"),
                   "longitude", "latitude", ["station"])
    w = Window.partitionBy("region_code").orderBy(F.col("station").asc_nulls_last())
    station = (near.where(F.col("station").isNotNull())
               .withColumn("_r", F.row_number().over(w)).where("_r = 1").select("region_code", "station"))
    temps = weather.daily_summary(t.station_records).select("station", "day", "temp_mean")
    return (daily.join(station, "region_code")
            .join(temps, ["station", "day"], "left")
            .select("region_code", "day", "demand", "station", "temp_mean"))


def normalised_demand(daily: DataFrame) -> DataFrame:
    """(region_code, month, demand, normal_demand, per_degree) from daily demand beside its temperature.

    ``per_degree`` is how much a region's demand rises with one degree (least squares over all its
    measured days). A day's normal temperature is the region's mean for that calendar month over
    all years; what demand owes to the difference is taken off.
    """
    measured = F.when(~F.isnan("temp_mean"), F.col("temp_mean"))
    days = daily.select("region_code", "day", "demand", measured.alias("temp"), F.month("day").alias("_of_year"))
    known = days.where("temp is not null")
    slope = known.groupBy("region_code").agg(F.regr_slope("demand", "temp").alias("_slope"), F.min("temp").alias("_low"), F.max("temp").alias("_high"))
    slope = slope.select("region_code", F.when(F.col("_low") < F.col("_high"), F.col("_slope")).alias("_slope"))
    usual = known.groupBy("region_code", "_of_year").agg(F.avg("temp").alias("_usual"))
    whole = (days.join(slope, "region_code", "left").join(usual, ["region_code", "_of_year"], "left")
             .withColumn("per_degree", F.coalesce("_slope", F.lit(0.0))))
    excess = F.coalesce(F.col("per_degree") * (F.col("temp") - F.col("_usual")), F.lit(0.0))
    return (whole.groupBy("region_code", month_start("day").alias("month"))
            .agg(F.sum("demand").alias("demand"), F.sum(F.col("demand") - excess).alias("normal_demand"), F.first("per_degree").alias("per_degree")))


def weather_normal_demand(spark: SparkSession, root: str) -> DataFrame:
    """Each region's monthly demand as it was, and as it would have been at normal temperatures."""
    return normalised_demand(written(demand_weather_daily(spark, root), "daily-demand"))


class PreviousRun(Tables):
    """The input tables as the last run found them: with the assets and tags of that time."""

    def __getattr__(self, name: str) -> DataFrame:
        return super().__getattr__({"substations": "previous_substations", "tag_dictionary": "previous_tag_dictionary"}.get(name, name))


def revised_regional_demand(spark: SparkSession, root: str) -> DataFrame:
    """Each region's monthly demand by the assets and tags of the last run and by the present ones.

    A demand is null where that run has no row for the region and month.
    """
    def monthly(t: Tables, name: str) -> DataFrame:
        groups = compiled_groups(t) if isinstance(t, PreviousRun) else published_groups(spark, root)
        return in_each_region(*groups).groupBy("region_code", "month").agg(total_demand(name))

    return monthly(PreviousRun(spark, root), "old_demand").join(monthly(Tables(spark, root), "new_demand"), ["region_code", "month"], "full")


# ---------------------------------------------------------------- weekly refresh

def refresh_stale_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Feeds whose derived output is missing or not newer than their newest input file, by the log of file writes."""
    return outdated_feeds(Tables(spark, root).feed_files)


def outdated_feeds(feed_files: DataFrame) -> DataFrame:
    """(feed, newest_input, newest_output) of the feeds to derive again; writes without a time don't count."""
    newest = feed_files.groupBy("feed").agg(*[F.max(F.when(F.col("role") == role, F.col("modified_at"))).alias(f"newest_{role}")
                                              for role in ("input", "output")])
    return newest.where("newest_input is not null and (newest_output is null or newest_output <= newest_input)")


def weekly_demand_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The weekly chain: regionalise all feeds, compile them and publish every table, unless the
    last run over ``root`` has read exactly the files that lie there now. Returns one row (table,
    path, rows) for each current table, whether written now or before."""
    name = f"weekly-demand/{folder_key(root)}"
    now = written(input_files(spark, root, COMPILED_INPUTS), "weekly-inputs")
    last = latest_output(spark, name, "inputs")
    base = last.rsplit("/", 1)[0] if last else None
    taken = read_manifest(spark, f"{base}/inputs") if base else None
    if taken is None or not same_files(taken, now):
        base = _weekly_run(spark, root, output_dir(spark, name), now)
    out = None
    for name in ("capital_mapping", "label_fanout", "regionalised", "regionalised_mines", "mine_quarantine",
                 "station_extract", "station_matrix", "compiled"):
        path = f"{base}/{name}"
        stored = spark.read.format("parquet").schema("_any string").load(path)
        row = stored.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table"), F.lit(path).alias("path"), "rows")
        out = row if out is None else out.unionByName(row)
    return out


def _weekly_run(spark: SparkSession, root: str, base: str, inputs: DataFrame) -> str:
    """Write all weekly tables to ``base``, the manifest of the run's inputs last: its presence marks a whole run."""
    t = Tables(spark, root)
    mapping, labels = cut_lineage(grid.capital_mapping(t)), resolved_labels(t)
    publish(mapping, f"{base}/capital_mapping")
    publish(fanout_report(t, mapping, labels), f"{base}/label_fanout")
    feeds = publish(regionalised_readings(t, mapping, labels=labels), f"{base}/regionalised", ["feed"])
    mines, bad = regionalised_mines(t, mapping)
    mines = publish(mines.select(*MINE_COLUMNS), f"{base}/regionalised_mines")
    publish(bad, f"{base}/mine_quarantine")
    rows = feeds.where(~F.col("feed").isin(list(UNCOMPILED_FEEDS))).drop("feed").unionByName(mines)
    until = horizon(t)
    rows = rows.where(F.col("date_time").isNotNull() & (F.col("date_time") <= until))
    compiled = publish(first_source(merge_sources(rows)).select(*COMPILED_COLUMNS, "month"), f"{base}/compiled", ["month"], rebalance=False)
    publish(station_extract(compiled), f"{base}/station_extract")
    publish(storable_names(time_matrix(compiled, "nombrecorto")), f"{base}/station_matrix")
    publish(inputs, f"{base}/inputs")
    return base
