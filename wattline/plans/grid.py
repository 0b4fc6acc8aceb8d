"""Grid jobs: edge list, region roots, neighbourhood scores, region mappings and islands.

The grid (substations, overhead lines and joints) is a dimension: thousands to a few million
rows however many readings arrive. Jobs here work on it with joins and aggregations only;
the scores are a sparse matrix product (see ``operators.graph``), never a path enumeration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import drop_last_token, trim_unicode
from ..operators import graph
from ..operators.assets import DEFAULT_PROVINCE_PREFIXES, select_region_roots as _roots
from ..session import cut_lineage, output_dir
from ..sources.sinks import publish
from ..sources.tables import Tables

MAPPING_COLUMNS = ["parent", "target", "region", "fullname"]


def grid_edges(t: Tables) -> DataFrame:
    """The trimmed edge list of lines and joints."""
    return graph.build_edges(t.grid_lines, t.grid_joints)


def build_grid_edges(spark: SparkSession, root: str) -> DataFrame:
    """Overhead lines plus parsed joints, exact repeats dropped, every column trimmed."""
    return grid_edges(Tables(spark, root))


def select_region_roots(spark: SparkSession, root: str, mode: str = "capital",
                        provinces=None) -> DataFrame:
    """Root substations defining supply regions, with their attribute rows."""
    return _roots(Tables(spark, root).substations, mode=mode, provinces=provinces).select(
        "nombrecorto", "region", "fullname", "estadoplanificacion", "estadomx",
        F.col("names").cast("bigint"), "attributed")


def scores_for(edges: DataFrame, roots: DataFrame, exclude_voltage: str | None = "400 kV",
               mode: str = "symmetric") -> DataFrame:
    """Neighbourhood scores of the roots' codes over the usable edges."""
    usable = graph.usable_edges(edges, exclude_voltage)
    return graph.neighbourhood_scores(usable, roots.select(F.col("nombrecorto").alias("root")), mode=mode)


def neighbourhood_scores(spark: SparkSession, root: str,
                         exclude_voltage: str | None = "400 kV") -> DataFrame:
    """Visit-count score of each node within three hops of each capital-mode root."""
    t = Tables(spark, root)
    return scores_for(grid_edges(t), _roots(t.substations, "capital"), exclude_voltage)


def neighbourhood_scores_ordered(spark: SparkSession, root: str,
                                 exclude_voltage: str | None = "400 kV") -> DataFrame:
    """Scores whose last hop follows only the last-appearing neighbour, in edge file order."""
    t = Tables(spark, root)
    edges = graph.build_edges(t.grid_lines, t.grid_joints, with_sequence=True)
    return scores_for(edges, _roots(t.substations, "capital"), exclude_voltage, mode="ordered")


def assignments(t: Tables, edges: DataFrame | None = None) -> DataFrame:
    """Capital-mode winners with their root attributes."""
    edges = grid_edges(t) if edges is None else edges
    roots = _roots(t.substations, "capital")
    return graph.assign_regions(scores_for(edges, roots), roots)


def assign_regions_by_score(spark: SparkSession, root: str) -> DataFrame:
    """Each node's top-scoring roots (ties kept) that have attributed rows."""
    return assignments(Tables(spark, root))


def capital_mapping(t: Tables) -> DataFrame:
    """Capital mapping (parent, target, region, fullname) after the manual patches.

    The edge list is materialised once in the shared checkpoint folder; scores, roots and
    patches all read that copy.
    """
    edges = cut_lineage(grid_edges(t))
    assigned = assignments(t, edges).select(*MAPPING_COLUMNS)
    return graph.patch_mapping(assigned, t.mapping_patches)


def map_regions_capital(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the capital region mapping."""
    return publish(capital_mapping(Tables(spark, root)).select(*MAPPING_COLUMNS), output_dir(spark, "capital-mapping"))


def region_lookup(mapping: DataFrame) -> DataFrame:
    """Mapping as (target, region_code, region_name): region_code is the parent and
    region_name its trimmed full name without the last space-separated token."""
    return mapping.select("target", F.col("parent").alias("region_code"),
                          drop_last_token(trim_unicode("fullname")).alias("region_name"))


def _sorted_joined(c: str) -> F.Column:
    return F.array_join(F.array_sort(F.collect_set(c)), " | ")


def province_mapping(t: Tables, provinces=None) -> DataFrame:
    """Every target reached from a province root, with the roots' regions and its own."""
    edges = grid_edges(t)
    roots = _roots(t.substations, "province", provinces)
    scores = scores_for(edges, roots, exclude_voltage=None)
    root_regions = roots.select(F.col("nombrecorto").alias("root"), F.col("region").alias("root_region"))
    reached = (scores.select("root", "target").distinct()
               .join(root_regions, "root", "left")
               .groupBy("target").agg(_sorted_joined("root").alias("parents"),
                                      _sorted_joined("root_region").alias("regions")))
    own = (t.substations.select(trim_unicode("nombrecorto").alias("target"),
                                trim_unicode("region").alias("r"))
           .where(F.col("target").isNotNull() & F.col("r").isNotNull())
           .groupBy("target").agg(_sorted_joined("r").alias("target_region")))
    return reached.join(own, "target", "left").select("target", "parents", "regions", "target_region")


def map_regions_province(spark: SparkSession, root: str, provinces=None) -> DataFrame:
    """Write and return the province reachability mapping."""
    return publish(province_mapping(Tables(spark, root), provinces), output_dir(spark, "province-mapping"))


def grid_connected_components(spark: SparkSession, root: str) -> DataFrame:
    """Each code occurring as an edge end with its island (smallest code) and island size."""
    edges = graph.usable_edges(grid_edges(Tables(spark, root)), exclude_voltage=None)
    return graph.connected_components(edges)


__all__ = ["build_grid_edges", "select_region_roots", "neighbourhood_scores",
           "neighbourhood_scores_ordered", "assign_regions_by_score", "map_regions_capital",
           "map_regions_province", "grid_connected_components", "capital_mapping",
           "region_lookup", "DEFAULT_PROVINCE_PREFIXES"]
