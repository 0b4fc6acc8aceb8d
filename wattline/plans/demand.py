"""Demand jobs: typed readings, label cleaning and matching, and located readings.

Meter readings arrive per feed as long rows extracted from spreadsheets. These jobs tag
each row with its feed, clean and match the free-text meter labels to substation codes, and
attach the consolidated substation attributes to every reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.measures import parse_number
from ..functions.text import (clean_label, dedupe_tokens, dedupe_words, drop_last_token,
                              feed_from_file, strip_parenthetical)
from ..functions.timeparts import month_start
from ..operators import assets
from ..operators.fuzzy import score_pairs, trigram_candidates
from ..operators.matching import fuzzy_alias_match, exact_match, resolve_labels
from ..operators.spatial import contains_join
from ..session import cut_lineage, output_dir, written
from ..sources.sinks import publish, write_table
from ..sources.store import PartStore
from ..sources.tables import Tables

READING_COLUMNS = ["date_time", "variables", "nominal", "excel_sheet", "excel_file", "source_file"]


def tagged_readings(readings: DataFrame) -> DataFrame:
    """Readings with their feed, derived from the file name."""
    return readings.withColumn("feed", feed_from_file("source_file"))


def _valid_value(c: str) -> F.Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


# ---------------------------------------------------------------- readings

def tag_feed_from_file(spark: SparkSession, root: str) -> DataFrame:
    """Each reading file with its feed name and row count."""
    readings = Tables(spark, root).meter_readings
    return (readings.groupBy("source_file").agg(F.count("*").alias("rows"))
            .select("source_file", feed_from_file("source_file").alias("feed"), "rows"))


def split_valid_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows with feed and month, rejected rows with the first failing reason)."""
    reason = (F.when(F.col("date_time").isNull(), F.lit("no_time"))
              .when(F.col("variables").isNull(), F.lit("no_label"))
              .when(~_valid_value("nominal"), F.lit("no_value")))
    tagged = tagged_readings(readings).withColumn("_reason", reason)
    good = (tagged.where(F.col("_reason").isNull())
            .select(*READING_COLUMNS, "feed", month_start("date_time").alias("month")))
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def validate_meter_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings tagged with feed and month, written partitioned by feed and month;
    rejected rows go to a quarantine table with their reason."""
    good, bad = split_valid_readings(Tables(spark, root).meter_readings)
    path = output_dir(spark, "readings")
    write_table(bad, path + "/quarantine")
    return publish(good, path + "/valid", ["feed", "month"])


def late_reading_report(spark: SparkSession, root: str) -> DataFrame:
    """Readings per feed by how many months after their own month their file was delivered."""
    r = Tables(spark, root).meter_readings
    pat = r"_(\d{4})_(\d{2})\.parquet$"
    ym = (F.regexp_extract("source_file", pat, 1).cast("int") * 12
          + F.regexp_extract("source_file", pat, 2).cast("int"))
    lag = ym - (F.year("date_time") * 12 + F.month("date_time"))
    return (r.where(F.col("date_time").isNotNull() & F.col("source_file").rlike(pat))
            .groupBy(feed_from_file("source_file").alias("feed"), lag.cast("int").alias("lag_months"))
            .agg(F.count("*").alias("rows")))


def overlap_reading_report(spark: SparkSession, root: str) -> DataFrame:
    """For each pair of feeds, how many reading keys both report and their mean value gap.

    Keys are reduced to one mean per (feed, time, label) first; the self-join then pairs feeds
    within a key, at most (feeds choose 2) rows per key.
    """
    r = tagged_readings(Tables(spark, root).meter_readings)
    keys = (r.where(F.col("date_time").isNotNull() & F.col("variables").isNotNull())
            .groupBy("feed", "date_time", "variables")
            .agg(F.avg(F.nanvl("nominal", F.lit(None).cast("double"))).alias("value")))
    a = keys.select(F.col("feed").alias("feed_a"), "date_time", "variables", F.col("value").alias("va"))
    b = keys.select(F.col("feed").alias("feed_b"), "date_time", "variables", F.col("value").alias("vb"))
    pairs = a.join(b, ["date_time", "variables"]).where(F.col("feed_a") < F.col("feed_b"))
    return pairs.groupBy("feed_a", "feed_b").agg(
        F.count("*").alias("shared"), F.avg(F.abs(F.col("va") - F.col("vb"))).alias("mean_abs_diff"))


def approx_distinct_labels_by_feed(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Per feed: exact row count and sketch estimates of distinct labels and reading times.

    HLL sketches (``lg_k`` 14: about 0.8% standard error) keep the aggregation state fixed per
    feed however many rows arrive; small cardinalities are held exactly in list mode.
    """
    r = tagged_readings(Tables(spark, root).meter_readings)

    def est(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(lg_k)))

    return r.groupBy("feed").agg(F.count("*").alias("rows"),
                                 est("variables").alias("labels"),
                                 est(F.col("date_time").cast("string")).alias("times"))


def feed_coverage_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and reading month: rows delivered, usable rows, rejected rows by reason,
    distinct labels and rows delivered in a later month's file.

    One grouped aggregation over the readings (the month of a row without time is null);
    the distinct-label count is planned by Spark as a two-level aggregation, so a feed
    holding a third of the rows still spreads over many tasks.
    """
    r = tagged_readings(Tables(spark, root).meter_readings)
    pat = r"_(\d{4})_(\d{2})\.parquet$"
    file_month = (F.regexp_extract("source_file", pat, 1).cast("int") * 12
                  + F.regexp_extract("source_file", pat, 2).cast("int"))
    own_month = F.year("date_time") * 12 + F.month("date_time")
    late = F.col("source_file").rlike(pat) & (file_month > own_month)
    no_time = F.col("date_time").isNull()
    no_label = ~no_time & F.col("variables").isNull()
    no_value = ~no_time & ~no_label & ~_valid_value("nominal")
    return r.groupBy("feed", month_start("date_time").alias("month")).agg(
        F.count("*").alias("readings"),
        F.count(F.when(~no_time & ~no_label & ~no_value, 1)).alias("usable"),
        F.count(F.when(no_time, 1)).alias("no_time"),
        F.count(F.when(no_label, 1)).alias("no_label"),
        F.count(F.when(no_value, 1)).alias("no_value"),
        F.count_distinct("variables").alias("labels"),
        F.count(F.when(late, 1)).alias("late"))


def feed_label_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and month, the labels reported that month but not in the feed's previous reported
    month ('new') and those reported then but not this month ('gone'), with the label's readings
    in the month where it was seen, so the tag dictionary can follow renamed meters.

    Works on distinct (feed, month, label) keys and the few months of each feed. A feed's first
    month has no changes; months without readings are skipped, not compared with.
    """
    r = tagged_readings(Tables(spark, root).meter_readings)
    keys = (r.where(F.col("date_time").isNotNull() & F.col("variables").isNotNull())
            .groupBy("feed", month_start("date_time").alias("month"), "variables")
            .agg(F.count("*").alias("readings")))
    steps = keys.select("feed", "month").distinct().withColumn(
        "previous", F.lag("month").over(Window.partitionBy("feed").orderBy("month"))).where("previous is not null")
    now = keys.join(steps, ["feed", "month"])
    before = keys.withColumnRenamed("month", "previous").join(steps, ["feed", "previous"])
    key = ["feed", "month", "variables"]
    new = now.join(before.select(*key), key, "left_anti").withColumn("change", F.lit("new"))
    gone = before.join(now.select(*key), key, "left_anti").withColumn("change", F.lit("gone"))
    columns = ["feed", "month", "change", "variables", "readings"]
    return new.select(*columns).unionByName(gone.select(*columns))


def filter_mining_rows(spark: SparkSession, root: str) -> DataFrame:
    """Export readings of the mining feed that are not billed through another party."""
    r = tagged_readings(Tables(spark, root).meter_readings)
    return mining_exports(r).select(*READING_COLUMNS)


def is_mining_export(feed: str = "mining") -> F.Column:
    """Export reading of the mining feed not billed through another party (case-sensitive)."""
    return ((F.col("feed") == feed) & F.col("variables").startswith("Export")
            & ~F.col("variables").contains("Billed by"))


def mining_exports(tagged: DataFrame, feed: str = "mining") -> DataFrame:
    return tagged.where(is_mining_export(feed))


# ---------------------------------------------------------------- label text

CLEANING_PARTS = {"canyon": 0, "plateau": 0, "ridge": 1}


def _distinct_labels(spark, root) -> DataFrame:
    return Tables(spark, root).meter_readings.select("variables").where(F.col("variables").isNotNull()).distinct()


def clean_meter_labels(spark: SparkSession, root: str, parts: dict[str, int] = CLEANING_PARTS) -> DataFrame:
    """Bare substation names of the prefixed feeds' distinct labels."""
    r = tagged_readings(Tables(spark, root).meter_readings)
    labels = (r.where(F.col("feed").isin(list(parts)) & F.col("variables").isNotNull())
              .select("feed", "variables").distinct())
    expr = None
    for feed, part in parts.items():
        branch = clean_label("variables", part)
        expr = F.when(F.col("feed") == feed, branch) if expr is None else expr.when(F.col("feed") == feed, branch)
    return labels.withColumn("clean_label", expr)


def dedupe_label_words(spark: SparkSession, root: str) -> DataFrame:
    """Distinct labels with repeated words removed (first spelling kept, case ignored)."""
    return _distinct_labels(spark, root).withColumn("deduped", dedupe_words("variables"))


def dedupe_label_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Distinct labels split into word tokens, repeated tokens removed."""
    return _distinct_labels(spark, root).withColumn("deduped", dedupe_tokens("variables"))


def strip_parentheticals(spark: SparkSession, root: str) -> DataFrame:
    """Distinct labels with innermost parenthesised groups removed in one pass."""
    return _distinct_labels(spark, root).withColumn("stripped", strip_parenthetical("variables"))


def drop_voltage_suffix(spark: SparkSession, root: str) -> DataFrame:
    """Distinct substation full names and their region names (voltage token removed)."""
    s = Tables(spark, root).substations
    return (s.select("fullname").where(F.col("fullname").isNotNull()).distinct()
            .withColumn("region_name", drop_last_token("fullname")))


# ---------------------------------------------------------------- mines

MINE_COLUMNS = ["datetime", "hacienda", "variable_symb", "nominal", "value", "excel_filename", "excel_sheet"]


def split_mine_values(mines: DataFrame, factor: float = -1000.0) -> tuple[DataFrame, DataFrame]:
    """(rows with parsed signed values, quarantined rows whose text is not a number)."""
    parsed = mines.withColumn("value", parse_number("nominal") * F.lit(factor))
    ok = F.col("nominal").isNull() | F.col("value").isNotNull()
    return parsed.where(ok).select(*MINE_COLUMNS), parsed.where(~ok).drop("value")


def parse_mine_values(spark: SparkSession, root: str) -> DataFrame:
    """Small-mine reading text as signed numbers (times -1000); unparseable rows quarantined."""
    good, bad = split_mine_values(Tables(spark, root).mine_readings)
    write_table(bad, output_dir(spark, "mine-value-quarantine"))
    return good


def contains_site_join(spark: SparkSession, root: str) -> DataFrame:
    """Gazetteer sites whose searchable text mentions each small-mine site name."""
    t = Tables(spark, root)
    needles = t.mine_readings.select("hacienda").where(F.col("hacienda").isNotNull()).distinct()
    return contains_join(needles, "hacienda", t.site_gazetteer, "site_id",
                         ["site_name", "district", "province", "notes"], ["x", "y"])


# ---------------------------------------------------------------- substations and aliases

def consolidate_substations(spark: SparkSession, root: str) -> DataFrame:
    """One consolidated asset record per substation code."""
    return assets.consolidate_substations(Tables(spark, root).substations)


def build_alias_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Every alias of a consolidated substation with its candidate rank."""
    return assets.alias_dictionary(assets.consolidate_substations(Tables(spark, root).substations))


# ---------------------------------------------------------------- matching

def exact_label_match(spark: SparkSession, root: str) -> DataFrame:
    """Labels of the dictionary feeds matched to codes by exact tag, unmatched kept."""
    t = Tables(spark, root)
    labels = (tagged_readings(t.meter_readings).where(F.col("feed").isin("harbor", "valley"))
              .select("feed", "excel_sheet", "variables").distinct())
    return exact_match(labels, t.tag_dictionary)


def fuzzy_label_match(spark: SparkSession, root: str) -> DataFrame:
    """Best-scoring substation alias of every distinct label, one row per code."""
    t = Tables(spark, root)
    labels = t.meter_readings.select("variables").distinct()
    return fuzzy_alias_match(labels, t.substations).drop("raw_score")


def fuzzy_match_blocked(spark: SparkSession, root: str) -> DataFrame:
    """Alias matching that scores only candidates sharing a character trigram with the label.

    Labels without such a candidate keep one row with null alias, code and score.
    """
    t = Tables(spark, root)
    aliases = assets.alias_candidates(assets.consolidate_substations(t.substations))
    order = assets.alias_order(aliases).withColumnRenamed("alias", "candidate")
    labels = t.meter_readings.select(F.col("variables").alias("label")).distinct()
    tie = ["first_kind", "first_code"]
    scored = score_pairs(trigram_candidates(labels, order, tie), tie)
    w = Window.partitionBy("label").orderBy(F.col("score").desc(), *[F.col(c) for c in tie])
    best = scored.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    codes = aliases.select(F.col("alias").alias("candidate"), "nombrecorto").distinct()
    matched = best.join(codes, "candidate").select(
        F.col("label").alias("variables"), F.col("candidate").alias("alias"), "nombrecorto",
        F.bround("score").cast("int").alias("score"))
    all_labels = labels.where(F.col("label").isNotNull()).select(F.col("label").alias("variables"))
    return all_labels.join(matched, "variables", "left")


def resolve_feed_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each feed's distinct labels resolved to codes by the feed's matching rule."""
    t = Tables(spark, root)
    return resolve_labels(tagged_readings(t.meter_readings), t.substations, t.tag_dictionary)


#: Codes that analysts have set, as (feed, piece of the label, code).
LABEL_CODES = [("delta", "TPP", "TRPP"), ("delta", "(aux)", "TRPP")]


def override_codes(resolved: DataFrame, overrides: list[tuple[str, str, str]]) -> DataFrame:
    """``resolved`` labels, where those of a feed that contain a piece of text get the code set for it.

    All matches of such a label give way to one row; of several overrides the last one holds.
    """
    code = F.lit(None).cast("string")
    for feed, piece, value in overrides:
        hit = (F.col("feed") == feed) & F.coalesce(F.col("variables").contains(F.lit(piece)), F.lit(False))
        code = F.when(hit, F.lit(value)).otherwise(code)
    marked = resolved.withColumn("_code", code)
    label = ["feed", "excel_sheet", "variables"]
    changed = marked.where("_code is not null").select(*label, F.col("_code").alias("nombrecorto"), F.lit("override").alias("method"),
                                                       F.lit(None).cast("int").alias("score")).distinct()
    return marked.where("_code is null").select(*changed.columns).unionByName(changed)


def override_label_codes(spark: SparkSession, root: str, overrides: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Each feed's labels with their codes, where the codes set by analysts go before those that were found."""
    return override_codes(written(resolve_feed_labels(spark, root), "resolved-labels"), LABEL_CODES if overrides is None else overrides)


def unmatched_label_report(spark: SparkSession, root: str, min_score: int = 60) -> DataFrame:
    """Labels whose best fuzzy alias scores below ``min_score``, with code and reading counts."""
    t = Tables(spark, root)
    readings = t.meter_readings
    matches = fuzzy_alias_match(readings.select("variables").distinct(), t.substations)
    weak = (matches.where(F.col("score") < min_score)
            .groupBy("variables").agg(F.first("alias").alias("alias"), F.first("score").alias("score"),
                                      F.count_distinct("nombrecorto").alias("codes")))
    counts = (readings.where(F.col("variables").isNotNull())
              .groupBy("variables").agg(F.count("*").alias("readings")))
    return weak.join(counts, "variables", "left").select(
        "variables", "alias", "score", "codes", F.coalesce("readings", F.lit(0)).alias("readings"))


# ---------------------------------------------------------------- located readings

LOCATED_COLUMNS = READING_COLUMNS + ["feed", "nombrecorto", "ubicacionid", "nombreestacion",
                                     "planningstatus", "region", "x", "y"]


def label_table(tagged: DataFrame, substations: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Resolved codes of every distinct (feed, excel_sheet, variables) with the code's
    consolidated attributes. Built on distinct labels and codes only, so it stays small."""
    resolved = resolve_labels(tagged, substations, dictionary)
    attrs = assets.consolidate_substations(substations).select(
        "nombrecorto", "ubicacionid", "nombreestacion", "planningstatus", "region", "x", "y")
    return resolved.join(attrs, "nombrecorto", "left")


def attach_labels(tagged: DataFrame, labels: DataFrame, carry: list[str]) -> DataFrame:
    """Join fact rows to a per-label table null-safely on (feed, excel_sheet, variables).

    Every fact row survives (left join) and a label with several rows duplicates its facts.
    The label side is a stored dimension whose size Spark knows: it is broadcast when small, so
    that the facts are not shuffled, and otherwise joined by shuffle, with adaptive execution
    splitting the partitions of hot labels.
    """
    lab = labels.select(F.col("feed").alias("_f"), F.col("excel_sheet").alias("_s"),
                        F.col("variables").alias("_v"), *carry)
    cond = ((tagged["feed"].eqNullSafe(lab["_f"])) & (tagged["excel_sheet"].eqNullSafe(lab["_s"]))
            & (tagged["variables"].eqNullSafe(lab["_v"])))
    return tagged.join(lab, cond, "left").drop("_f", "_s", "_v")


ATTRIBUTE_COLUMNS = ["nombrecorto", "ubicacionid", "nombreestacion", "planningstatus", "region", "x", "y"]


def located_readings(readings: DataFrame, substations: DataFrame, dictionary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(every reading with its matched code(s) and the code's attributes, the label table).

    Labels are resolved once on their distinct values and stored; the fact table then
    takes a single join to that small table.
    """
    tagged = tagged_readings(readings)
    labels = written(label_table(tagged, substations, dictionary), "label-codes")
    return attach_labels(tagged, labels, ATTRIBUTE_COLUMNS).select(*LOCATED_COLUMNS), labels


def locate_demand(spark: SparkSession, root: str) -> DataFrame:
    """Every meter reading with its substation code(s) and attributes, written by feed.

    Also writes the labels whose best fuzzy score is below 50 for review.
    """
    t = Tables(spark, root)
    located, resolved = located_readings(t.meter_readings, t.substations, t.tag_dictionary)
    path = output_dir(spark, "located")
    write_table(resolved.where(F.col("score") < 50).select("feed", "excel_sheet", "variables",
                                                          "nombrecorto", "score"),
                path + "/weak_labels")
    return publish(located, path + "/readings", ["feed"])


def located_store(spark: SparkSession, path: str) -> PartStore:
    """The store of located readings at ``path``, kept by feed."""
    kinds = ("date_time timestamp_ntz, variables string, nominal double, excel_sheet string, excel_file string, source_file string, "
             "feed string, nombrecorto string, ubicacionid string, nombreestacion string, planningstatus string, region string, "
             "x double, y double")
    return PartStore(spark, path, StructType.fromDDL(kinds), F.col("feed"))


def refresh_located(store: PartStore, t: Tables, outdated: DataFrame) -> DataFrame:
    """Locate the readings of the ``outdated`` feeds again and put them in the place of their stored rows.

    Labels of other feeds are not matched, and their stored rows are neither read nor written.
    An outdated feed without readings loses its stored rows. Returns the whole table.
    """
    outdated = cut_lineage(outdated.select("feed").distinct())
    readings = tagged_readings(t.meter_readings).join(F.broadcast(outdated), "feed", "left_semi").select(*READING_COLUMNS)
    located, _ = located_readings(readings, t.substations, t.tag_dictionary)
    store.replace(outdated, located, store.next_version())
    return store.rows()


def label_resolution_changes(spark: SparkSession, root: str) -> DataFrame:
    """Meter labels whose substation codes differ between the previous run of the label matching
    (``previous_substations`` and ``previous_tag_dictionary``) and the present one.

    One row per (feed, excel_sheet, variables), null being a value of its own, with each run's
    codes in ascending order joined by ' | ' (null for none) and the label's readings.
    """
    t = Tables(spark, root)
    tagged = tagged_readings(t.meter_readings)
    key = ["feed", "excel_sheet", "variables"]

    def codes(substations: DataFrame, dictionary: DataFrame, name: str) -> DataFrame:
        found = F.array_join(F.array_sort(F.collect_set("nombrecorto")), " | ")
        return (resolve_labels(tagged, substations, dictionary).groupBy(*key)
                .agg(F.when(F.count("nombrecorto") > 0, found).alias(name)))

    labels = tagged.groupBy(*key).agg(F.count("*").alias("readings"))
    for runs in (codes(t.previous_substations, t.previous_tag_dictionary, "old_codes"),
                 codes(t.substations, t.tag_dictionary, "new_codes")):
        other = runs.select(*[F.col(c).alias(f"_{c}") for c in key], runs.columns[-1])
        same = [labels[c].eqNullSafe(other[f"_{c}"]) for c in key]
        labels = labels.join(other, same, "left").drop(*[f"_{c}" for c in key])
    return (labels.where(~F.col("old_codes").eqNullSafe(F.col("new_codes")))
            .select(*key, "old_codes", "new_codes", "readings"))


def suspect_readings(readings: DataFrame, factor: float = 100.0) -> DataFrame:
    """Readings at least ``factor`` times as large as the median size of their (feed, variables).

    The median is exact: Spark's aggregate keeps each distinct size once with its count.
    """
    valued = tagged_readings(readings).where(_valid_value("nominal"))
    size = F.abs("nominal")
    typical = (valued.groupBy(F.col("feed").alias("_feed"), F.col("variables").alias("_label"))
               .agg(F.median(size).alias("typical")).where("typical > 0"))
    same = (F.col("feed") == F.col("_feed")) & F.col("variables").eqNullSafe(F.col("_label"))
    return (valued.join(typical, same).where(size >= factor * F.col("typical"))
            .select(*READING_COLUMNS, "feed", "typical"))


def suspect_meter_readings(spark: SparkSession, root: str, factor: float = 100.0) -> DataFrame:
    """Readings far larger than their label's usual size, written to a table for review."""
    return publish(suspect_readings(Tables(spark, root).meter_readings, factor), output_dir(spark, "suspect-readings"))
