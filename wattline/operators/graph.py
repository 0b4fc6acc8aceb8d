"""Grid graph operators: edge list, neighbourhood scores, region assignment, components.

Neighbourhood scores are a sparse matrix product, not a traversal. Visiting node ``v`` adds
one to both ends of every edge touching ``v``; that contribution is the table
``ends(v, t)``. A root's visits within three hops are the table ``visits(r, v)``, so
``score(r, t) = first_hop(r, t) + sum_v visits(r, v) * ends(v, t)``: two equi-joins, each
followed by a ``groupBy().sum()`` that keeps the intermediate tables aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import trim_unicode
from ..session import cut_lineage

EDGE_COLUMNS = ["idubicacion", "ubicacionmx", "source", "destination", "voltage"]


def build_edges(lines: DataFrame, joints: DataFrame, with_sequence: bool = False) -> DataFrame:
    """Overhead lines plus joints as one edge list.

    A joint id ``JP-<voltage>-<source>-<destination>`` is split on ``-``: part 2 is the
    source, part 3 the destination and part 1 plus `` kV`` the voltage; missing parts are
    null. Exact repeats are dropped, then every column is trimmed. With ``with_sequence`` a
    ``seq`` column keeps each edge's first position (lines before joints, file order) as a
    comparable struct.
    """
    line_edges = lines.select("idubicacion", "ubicacionmx",
                              F.col("fuenteconeccion").alias("source"),
                              F.col("destinoconeccion").alias("destination"),
                              F.col("nominalvoltage").alias("voltage"))
    parts = F.split(F.col("idubicacion"), "-", -1)
    joint_edges = joints.select("idubicacion", "ubicacionmx", F.get(parts, 2).alias("source"),
                                F.get(parts, 3).alias("destination"),
                                F.concat(F.get(parts, 1), F.lit(" kV")).alias("voltage"))
    if with_sequence:
        # Position in file order: (lines before joints, monotonically increasing row id). Only
        # comparisons are needed, so no global numbering (and no single-partition window).
        line_edges = line_edges.withColumn("seq", F.struct(F.lit(0).alias("f"), F.monotonically_increasing_id().alias("i")))
        joint_edges = joint_edges.withColumn("seq", F.struct(F.lit(1).alias("f"), F.monotonically_increasing_id().alias("i")))
        edges = (line_edges.unionByName(joint_edges).groupBy(*EDGE_COLUMNS).agg(F.min("seq").alias("seq")))
        return edges.select(*[trim_unicode(c).alias(c) for c in EDGE_COLUMNS], "seq")
    edges = line_edges.unionByName(joint_edges).distinct()
    return edges.select(*[trim_unicode(c).alias(c) for c in EDGE_COLUMNS])


def usable_edges(edges: DataFrame, exclude_voltage: str | None = "400 kV") -> DataFrame:
    """Edges with both ends present, optionally without one voltage (null voltages stay)."""
    e = edges.where(F.col("source").isNotNull() & F.col("destination").isNotNull())
    if exclude_voltage is not None:
        e = e.where(~F.coalesce(F.col("voltage") == exclude_voltage, F.lit(False)))
    return e


def _ends(e: DataFrame) -> DataFrame:
    src, dst = F.col("source"), F.col("destination")
    loop = src == dst
    rows = e.select(F.inline(F.array(
        F.struct(src.alias("v"), src.alias("t")),
        F.struct(src.alias("v"), dst.alias("t")),
        F.when(~loop, F.struct(dst.alias("v"), src.alias("t"))),
        F.when(~loop, F.struct(dst.alias("v"), dst.alias("t"))))))
    return rows.where(F.col("v").isNotNull()).groupBy("v", "t").agg(F.count("*").alias("ends"))


def _neighbour_sets(e: DataFrame):
    """(sources of inc(a), destinations of inc(a)) as distinct (a, v) tables."""
    src, dst = F.col("source"), F.col("destination")
    nsrc = e.select(src.alias("a"), src.alias("v")).unionByName(e.select(dst.alias("a"), src.alias("v"))).distinct()
    ndst = e.select(src.alias("a"), dst.alias("v")).unionByName(e.select(dst.alias("a"), dst.alias("v"))).distinct()
    return nsrc, ndst


def _last_end(e: DataFrame, end: str) -> DataFrame:
    """Per node a, the ``end`` (source or destination) of inc(a) that appears last, by the
    position of its first appearance in edge order."""
    rows = (e.select(F.col("source").alias("a"), F.col(end).alias("b"), "seq")
            .unionByName(e.select(F.col("destination").alias("a"), F.col(end).alias("b"), "seq")))
    first = rows.groupBy("a", "b").agg(F.min("seq").alias("first"))
    return first.groupBy("a").agg(F.max_by("b", "first").alias("b"))


def neighbourhood_scores(edges: DataFrame, roots: DataFrame, mode: str = "symmetric") -> DataFrame:
    """Visit-count score of every node within three hops of every root, both directions.

    ``roots`` has a ``root`` column. ``mode="ordered"`` makes the last hop follow only the
    last-appearing neighbour of each first-hop node, which needs a ``seq`` column on edges.
    Returns (root, target, score) with score > 0.
    """
    e = edges.select("source", "destination", *(["seq"] if mode == "ordered" else []))
    r = roots.select("root").distinct()
    ends = _ends(e)
    nsrc, ndst = _neighbour_sets(e)
    nodes = e.select(F.col("source").alias("a")).unionByName(e.select(F.col("destination").alias("a"))).distinct()
    self_visit = nodes.select("a", F.col("a").alias("v"))

    out_first = e.join(r, e["source"] == r["root"]).select("root", F.col("destination").alias("t"))
    in_first = e.join(r, e["destination"] == r["root"]).select("root", F.col("source").alias("t"))
    first_hop = out_first.unionByName(in_first).groupBy("root", "t").agg(F.count("*").alias("score"))

    a_out = out_first.select("root", F.col("t").alias("a")).distinct()
    a_in = in_first.select("root", F.col("t").alias("a")).distinct()
    if mode == "symmetric":
        m = self_visit.unionByName(nsrc).unionByName(ndst).groupBy("a", "v").agg(F.count("*").alias("w"))
        hops = a_out.unionByName(a_in).groupBy("root", "a").agg(F.count("*").alias("c"))
        visits = (hops.join(m, "a").groupBy("root", "v")
                  .agg(F.sum(F.col("c") * F.col("w")).alias("visits")))
    elif mode == "ordered":
        last_src = _last_end(e, "source")
        last_dst = _last_end(e, "destination")
        ndst_of_last = last_src.join(ndst.withColumnRenamed("a", "b"), "b").select("a", "v")
        nsrc_of_last = last_dst.join(nsrc.withColumnRenamed("a", "b"), "b").select("a", "v")
        m_out = self_visit.unionByName(nsrc).unionByName(ndst_of_last)
        m_in = self_visit.unionByName(ndst).unionByName(nsrc_of_last)
        visits = (a_out.join(m_out, "a").unionByName(a_in.join(m_in, "a"))
                  .groupBy("root", "v").agg(F.count("*").alias("visits")))
    else:
        raise ValueError(f"unknown score mode: {mode}")
    spread = (visits.join(ends, "v").groupBy("root", "t")
              .agg(F.sum(F.col("visits") * F.col("ends")).alias("score")))
    total = first_hop.unionByName(spread).groupBy("root", "t").agg(F.sum("score").alias("score"))
    return total.where(F.col("score") > 0).select("root", F.col("t").alias("target"),
                                                   F.col("score").cast("bigint"))


def assign_regions(scores: DataFrame, root_attrs: DataFrame) -> DataFrame:
    """Each target goes to every root tied for its top score (``ties`` counts them); winners
    are joined to their attributed rows, so a winner without attributes is dropped."""
    w = Window.partitionBy("target")
    top = (scores.withColumn("_max", F.max("score").over(w)).where(F.col("score") == F.col("_max"))
           .withColumn("ties", F.count("*").over(w)).drop("_max"))
    attrs = root_attrs.where("attributed").select(F.col("nombrecorto").alias("root"), "region", "fullname")
    return (top.join(attrs, "root")
            .select(F.col("root").alias("parent"), "target", "score", F.col("ties").cast("bigint"),
                    "region", "fullname").distinct())


def patch_mapping(mapping: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply manual corrections: drop the 'remove' (parent, target) pairs, add the 'add' rows,
    trim all four columns and de-duplicate."""
    p = patches.select("action", trim_unicode("parent").alias("parent"), trim_unicode("target").alias("target"),
                       "region", "fullname")
    removes = p.where(F.col("action") == "remove").select("parent", "target").distinct()
    kept = mapping.join(removes, ["parent", "target"], "left_anti")
    adds = p.where(F.col("action") == "add").select("parent", "target", "region", "fullname")
    cols = ["parent", "target", "region", "fullname"]
    return (kept.select(*cols).unionByName(adds)
            .select(*[trim_unicode(c).alias(c) for c in cols]).distinct())


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node of an undirected graph, as (node, component).

    ``edges`` has the two node columns ``u`` and ``v``. Alternating large-star and small-star
    steps (Kiveris et al., 2014) rewire each node to the smallest node it can see until every
    component is a star; the loop ends only when a whole turn changes nothing. The number of
    turns grows with the logarithm of the component size, long lines included. Each step is
    aggregations and joins, so neither a component nor a hub is ever gathered in one task, and
    every turn's edges are checkpointed. Edges with a null end are ignored.
    """
    given = cut_lineage(edges.select("u", "v").where("u is not null and v is not null"))
    stars = given.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    seen = None
    while True:
        stars = cut_lineage(stars)
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        stars = (large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(low.select("u", F.col("m").alias("v"))).distinct())
    nodes = given.select(F.col("u").alias("node")).unionByName(given.select(F.col("v").alias("node"))).distinct()
    roots = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its island and the island's size."""
    labels = cut_lineage(component_roots(edges.select(F.col("source").alias("u"), F.col("destination").alias("v"))))
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select("node", "component", F.col("size").cast("bigint"))
