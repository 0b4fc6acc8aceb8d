"""Label resolution: exact tag lookup, fuzzy alias match, and per-feed resolution rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .assets import alias_candidates, alias_order, consolidate_substations
from ..session import cut_lineage
from .fuzzy import best_matches

DICTIONARY_FEEDS = ("harbor", "valley")
ALIAS_FEEDS = ("ridge", "delta", "plateau", "canyon", "lakes")


def exact_match(labels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every label with each code whose tag equals it exactly (null-safe) within its feed;
    unmatched labels keep one row with a null code."""
    tags = dictionary.select("feed", F.col("outstation_tag").alias("_tag"),
                             F.col("ss_code").alias("nombrecorto")).distinct()
    cond = (labels["feed"] == tags["feed"]) & labels["variables"].eqNullSafe(tags["_tag"])
    return (labels.join(tags, cond, "left")
            .select(labels["feed"], "excel_sheet", "variables", "nombrecorto"))


def fuzzy_alias_match(labels: DataFrame, substations: DataFrame) -> DataFrame:
    """Best alias of each distinct label against the alias dictionary, one row per code.

    Ties go to the alias first seen in (kind, code) order. ``score`` is rounded half to even.
    """
    aliases = alias_candidates(consolidate_substations(substations))
    order = alias_order(aliases).withColumnRenamed("alias", "candidate")
    best = best_matches(labels.select(F.col("variables").alias("label")), order,
                        ["first_kind", "first_code"])
    codes = aliases.select("alias", "nombrecorto").distinct()
    return (best.join(codes, best["candidate"] == codes["alias"])
            .select(F.col("label").alias("variables"), "alias", "nombrecorto",
                    F.bround("score").cast("int").alias("score"), F.col("score").alias("raw_score")))


def fuzzy_tag_match(labels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Best tag of each (feed, label) among that feed's tags (ties to the smaller tag text),
    then every code of the tag."""
    tags = (dictionary.where(F.col("outstation_tag").isNotNull())
            .select("feed", F.col("outstation_tag").alias("candidate")).distinct()
            .withColumn("tie", F.col("candidate")))
    best = best_matches(labels.select("feed", F.col("variables").alias("label")), tags, ["tie"],
                        domain="feed")
    codes = dictionary.select("feed", F.col("outstation_tag").alias("candidate"),
                              F.col("ss_code").alias("nombrecorto")).distinct()
    return (best.join(codes, ["feed", "candidate"])
            .select("feed", F.col("label").alias("variables"), "nombrecorto",
                    F.bround("score").cast("int").alias("score")))


def _fuzzy_both(alias_labels: DataFrame, tag_labels: DataFrame, substations: DataFrame,
                dictionary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Alias matches of ``alias_labels`` and tag matches of ``tag_labels`` in one scoring pass.

    Candidates compete only within their domain: null for the alias dictionary, the feed for
    its tags. Tie keys share one shape: (kind, code) for aliases, (0, tag text) for tags.
    Returns (variables, alias, nombrecorto, score) and (feed, variables, nombrecorto, score).
    """
    aliases = alias_candidates(consolidate_substations(substations))
    alias_cands = alias_order(aliases).select(
        F.lit(None).cast("string").alias("_dom"), F.col("alias").alias("candidate"),
        F.col("first_kind").alias("_t1"), F.col("first_code").alias("_t2"))
    tag_cands = (dictionary.where(F.col("outstation_tag").isNotNull())
                 .select(F.col("feed").alias("_dom"), F.col("outstation_tag").alias("candidate"),
                         F.lit(0).alias("_t1"), F.col("outstation_tag").alias("_t2")).distinct())
    labels = (alias_labels.select(F.lit(None).cast("string").alias("_dom"), F.col("variables").alias("label"))
              .unionByName(tag_labels.select(F.col("feed").alias("_dom"), F.col("variables").alias("label"))))
    # Stored, as both results read it: otherwise every label is scored once for each.
    best = cut_lineage(best_matches(labels, alias_cands.unionByName(tag_cands), ["_t1", "_t2"], domain="_dom"))
    score = F.bround("score").cast("int").alias("score")
    codes = aliases.select("alias", "nombrecorto").distinct()
    alias_best = (best.where(F.col("_dom").isNull())
                  .join(codes, F.col("candidate") == codes["alias"])
                  .select(F.col("label").alias("variables"), "alias", "nombrecorto", score))
    tags = dictionary.select(F.col("feed").alias("_dom"), F.col("outstation_tag").alias("candidate"),
                             F.col("ss_code").alias("nombrecorto")).distinct()
    tag_best = (best.where(F.col("_dom").isNotNull()).join(tags, ["_dom", "candidate"])
                .select(F.col("_dom").alias("feed"), F.col("label").alias("variables"), "nombrecorto", score))
    return alias_best, tag_best


def resolve_labels(readings: DataFrame, substations: DataFrame, dictionary: DataFrame,
                   dictionary_feeds=DICTIONARY_FEEDS, alias_feeds=ALIAS_FEEDS) -> DataFrame:
    """Resolve each distinct (feed, excel_sheet, variables) to substation codes.

    Dictionary feeds try exact tags first and fuzzy tags for the rest; alias feeds use the
    fuzzy alias match. Returns (feed, excel_sheet, variables, nombrecorto, method, score).
    Only distinct labels are matched, never fact rows: the facts are scanned once for their
    distinct labels, which are materialised in the shared checkpoint folder, and both fuzzy
    matches are scored in one pass.
    """
    labels = cut_lineage(readings.select("feed", "excel_sheet", "variables").distinct())
    dict_labels = labels.where(F.col("feed").isin(list(dictionary_feeds)))
    exact = exact_match(dict_labels, dictionary)
    exact_hit = exact.where(F.col("nombrecorto").isNotNull()).select(
        "feed", "excel_sheet", "variables", "nombrecorto",
        F.lit("exact").alias("method"), F.lit(None).cast("int").alias("score"))
    missing = exact.where(F.col("nombrecorto").isNull()).select("feed", "excel_sheet", "variables")
    alias_labels = labels.where(F.col("feed").isin(list(alias_feeds)))
    alias_best, tag_fuzzy = _fuzzy_both(alias_labels.select("variables").distinct(),
                                        missing.select("feed", "variables").distinct(),
                                        substations, dictionary)
    dict_fuzzy = (missing.join(tag_fuzzy, ["feed", "variables"], "left")
                  .select("feed", "excel_sheet", "variables", "nombrecorto",
                          F.lit("fuzzy").alias("method"), "score"))
    alias_rows = (alias_labels.join(alias_best, "variables", "left")
                  .select("feed", "excel_sheet", "variables", "nombrecorto",
                          F.lit("fuzzy").alias("method"), "score"))
    return exact_hit.unionByName(dict_fuzzy).unionByName(alias_rows)
