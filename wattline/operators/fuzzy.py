"""Fuzzy join of labels to candidate names by partial similarity.

Most labels contain a name, or are part of one. That is the highest score there is, and such pairs
are found by joining the pieces of the longer texts with the shorter texts.

For the other labels an exact answer needs every (label, candidate) pair, so the work is
tiled instead of cross-joined: distinct labels are hashed into label blocks, candidates into
candidate chunks, and each (block, chunk) tile is one ``cogroup`` task that scores its labels
against its candidates with the vectorised scorer and keeps only each label's best. The scorer
passes over candidates whose characters rule out the best score. Every tile also has the shortest
candidates, which labels most often contain, so that it knows a high score early. A final
per-label reduction picks the overall winner. Tile sizes are bounded, so no task ever holds
more than one block of labels and one chunk of candidates, whatever the table sizes.

Only distinct normalised labels are scored; fact rows are joined back afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_package
from .similarity import PartialScorer

LABELS_PER_TILE = 2048
CANDIDATES_PER_TILE = 30000
#: The shortest candidates, up to so many, are in every tile.
SHARED_CANDIDATES = 2000
#: Up to so many texts are sent to every executor, to be looked up there.
BROADCAST_TEXTS = 1_000_000


def normalise(c) -> F.Column:
    """Lower-case, turn every non-letter, non-digit into a space, trim."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(F.lower(col), r"[^\p{L}\p{N}]", " "))


def _label_blocks(lab: DataFrame, dom: list[str]) -> tuple[int, F.Column]:
    """The most blocks that a domain's labels take, and the expression for those of a row's domain."""
    par = lab.sparkSession.sparkContext.defaultParallelism
    return _parts_of_domain(lab, dom, 64, lambda n: max(math.ceil(n / LABELS_PER_TILE), min(8 * par, math.ceil(n / 64))))


def _chunk_counts(cand: DataFrame, dom: list[str]) -> tuple[int, F.Column]:
    """The most chunks that a domain's candidates take, and the expression for those of a row's domain.
    Labels of a small domain so meet all their candidates at once, however many other domains have."""
    return _parts_of_domain(cand, dom, CANDIDATES_PER_TILE, lambda n: math.ceil(n / CANDIDATES_PER_TILE))


def _parts_of_domain(rows: DataFrame, dom: list[str], whole: int, parts: Callable[[int], int]) -> tuple[int, F.Column]:
    """The most parts of a domain, and the expression for those of a row's domain. Up to ``whole`` rows stay together."""
    most, out = 1, F.lit(1)
    for row in rows.groupBy(*dom).agg(F.count("*").alias("n")).where(F.col("n") > whole).collect():
        n = parts(row["n"])
        own = F.lit(True)
        for d in dom:
            own = own & F.col(d).eqNullSafe(F.lit(row[d]))
        most, out = max(most, n), F.when(own, F.lit(n)).otherwise(out)
    return most, out


def _with_parts(longer: DataFrame, text: str, shorter: DataFrame, part: str, dom: list[str]) -> DataFrame:
    """Rows of ``longer`` with each row of ``shorter``, of the same domain, whose ``part`` stands in their ``text``."""
    lengths = [r[0] for r in shorter.where(F.length(part) > 0).select(F.length(part)).distinct().collect()]
    if not lengths:
        return longer.crossJoin(shorter.drop(*dom)).limit(0)
    if shorter.count() <= BROADCAST_TEXTS:
        shorter = F.broadcast(shorter)
    size = F.explode(F.filter(F.lit(lengths), lambda k: k <= F.length(text)))
    pieces = (longer.repartition(4 * longer.sparkSession.sparkContext.defaultParallelism).withColumn("_size", size)
              .withColumn("_piece", F.explode(F.transform(F.sequence(F.lit(1), F.length(text) - F.col("_size") + 1),
                                                          lambda i: F.substring(text, i, F.col("_size"))))))
    same = pieces["_piece"] == shorter[part]
    for d in dom:
        same = same & pieces[d].eqNullSafe(shorter[d])
    return pieces.join(shorter, same).drop(*[shorter[d] for d in dom]).drop("_size", "_piece")


def contained_matches(lab: DataFrame, cand: DataFrame, tie_cols: list[str], dom: list[str]) -> DataFrame:
    """(domain, label, candidate, ties, score) of each label that contains a candidate or is part of one:
    the one with the smallest tie key."""
    columns = [*dom, "label", *tie_cols, "candidate"]
    pairs = (_with_parts(lab, "norm", cand, "cnorm", dom).select(*columns)
             .unionByName(_with_parts(cand, "cnorm", lab, "norm", dom).select(*columns)))
    return (pairs.groupBy(*dom, "label").agg(F.min(F.struct(*tie_cols, "candidate")).alias("_b"))
            .select(*dom, "label", "_b.candidate", *[f"_b.{c}" for c in tie_cols], F.lit(100.0).alias("score")))


def _shared_length(cand: DataFrame) -> int:
    """The greatest length up to which there are at most ``SHARED_CANDIDATES`` candidates."""
    lengths = cand.groupBy(F.length("cnorm").alias("n")).agg(F.count("*").alias("rows")).orderBy("n").limit(SHARED_CANDIDATES + 1).collect()
    totals = accumulate(r["rows"] for r in lengths)
    return max((r["n"] for r, total in zip(lengths, totals) if total <= SHARED_CANDIDATES), default=-1)


def best_matches(labels: DataFrame, candidates: DataFrame, tie_cols: list[str],
                 domain: str | None = None) -> DataFrame:
    """Best candidate of every label by partial similarity, ties to the smallest tie key.

    ``labels`` has a ``label`` column (and ``domain`` if given); ``candidates`` has
    ``candidate``, the ``tie_cols`` and ``domain``. Candidates only compete within the label's
    domain. Returns ``(domain, label, candidate, *tie_cols, score)`` with the unrounded score;
    labels with no candidate in their domain are absent.

    Label and candidate rows of one tile are unioned and placed in one partition with an
    explicit partition count: the tiles are tiny in bytes but heavy in compute, and adaptive
    execution would otherwise coalesce them into a single task.
    """
    spark = labels.sparkSession
    ship_package(spark)
    dom = [domain] if domain else []
    lab = (labels.where(F.col("label").isNotNull()).select(*dom, "label").distinct()
           .withColumn("norm", normalise("label")))
    cand = (candidates.where(F.col("candidate").isNotNull())
            .select(*dom, "candidate", *tie_cols).distinct()
            .withColumn("cnorm", normalise("candidate")))
    lab, cand = cut_lineage(lab), cut_lineage(cand)
    found = cut_lineage(contained_matches(lab, cand, tie_cols, dom))
    known = found.select(*[F.col(c).alias(f"_{c}") for c in (*dom, "label")])
    same = F.col("label") == F.col("_label")
    for d in dom:
        same = same & F.col(d).eqNullSafe(F.col(f"_{d}"))
    lab = cut_lineage(lab.join(known, same, "left_anti"))
    most_blocks, blocks = _label_blocks(lab, dom)
    most, chunks = _chunk_counts(cand, dom)

    lab_t = (lab.withColumn("_lb", F.pmod(F.xxhash64("norm"), blocks))
             .withColumn("_cc", F.explode(F.sequence(F.lit(0), chunks - 1))))
    own = F.array(F.pmod(F.xxhash64("candidate", *tie_cols), chunks).cast("int"))
    if most > 1:
        own = F.when(F.length("cnorm") <= _shared_length(cand), F.sequence(F.lit(0), chunks - 1)).otherwise(own)
    cand_t = (cand.withColumn("_cc", F.explode(own))
              .withColumn("_lb", F.explode(F.sequence(F.lit(0), blocks - 1))))
    tile = F.col("_lb") * F.lit(most) + F.col("_cc")
    both = (lab_t.select(*dom, tile.alias("_tile"), F.lit(True).alias("_is_label"), "label", "norm")
            .unionByName(cand_t.select(*dom, tile.alias("_tile"), F.lit(False).alias("_is_label"),
                                       "candidate", "cnorm", *tie_cols), allowMissingColumns=True))

    tie_fields = [f for f in cand.schema.fields if f.name in tie_cols]
    dom_fields = [f for f in lab.schema.fields if f.name in dom]
    out_schema = ", ".join(
        [f"{f.name} {f.dataType.simpleString()}" for f in dom_fields]
        + ["label string", "candidate string"]
        + [f"{f.name} {f.dataType.simpleString()}" for f in tie_fields]
        + ["score double"])
    out_cols = dom + ["label", "candidate"] + tie_cols + ["score"]

    def score_tile(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        groups = pdf.groupby(dom, sort=False, dropna=False) if dom else [((), pdf)]
        for _, part in groups:
            left = part[part["_is_label"]]
            right = part[~part["_is_label"]]
            if left.empty or right.empty:
                continue
            right = right.sort_values(tie_cols, kind="stable").reset_index(drop=True)
            scorer = PartialScorer(right["cnorm"].tolist())
            doms = [left[d].tolist() for d in dom]
            names = right[["candidate", *tie_cols]].values.tolist()
            known = {norm: scorer.best(norm) for norm in left["norm"].unique()}
            for i, (label, norm) in enumerate(zip(left["label"].tolist(), left["norm"].tolist())):
                best, score = known[norm]
                rows.append([d[i] for d in doms] + [label, *names[best], score])
        return pd.DataFrame(rows, columns=out_cols)

    per_tile = (both.repartition(most_blocks * most, "_tile").groupBy("_tile")
                .applyInPandas(score_tile, out_schema))
    order = [F.col("score").desc()] + [F.col(c).asc() for c in tie_cols]
    w = Window.partitionBy(*dom, "label").orderBy(*order)
    # A shared candidate may win in several tiles: one of its equal rows is kept.
    return per_tile.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r").unionByName(found)


def trigram_candidates(labels: DataFrame, candidates: DataFrame, tie_cols: list[str]) -> DataFrame:
    """(label, candidate) pairs sharing at least one three-character substring after
    normalisation; an equi-join on exploded trigrams, so only blocked pairs are produced."""
    def grams(col):
        n = F.length(col)
        return F.array_distinct(F.transform(
            F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))), lambda i: F.substring(col, i, 3)))

    lab = (labels.where(F.col("label").isNotNull()).select("label").distinct()
           .withColumn("norm", normalise("label")))
    cand = (candidates.where(F.col("candidate").isNotNull()).select("candidate", *tie_cols).distinct()
            .withColumn("cnorm", normalise("candidate")))
    lg = (lab.where(F.length("norm") >= 3).select("label", "norm", F.explode(grams(F.col("norm"))).alias("g")))
    cg = (cand.where(F.length("cnorm") >= 3)
          .select("candidate", "cnorm", *tie_cols, F.explode(grams(F.col("cnorm"))).alias("g")))
    return lg.join(cg, "g").drop("g").distinct()


def score_pairs(pairs: DataFrame, tie_cols: list[str]) -> DataFrame:
    """Score (label, candidate) pairs, grouping each Arrow batch by label so every label is
    scored against its candidates in one vectorised call."""
    ship_package(pairs.sparkSession)
    fields = {f.name: f.dataType.simpleString() for f in pairs.schema.fields}
    schema = ", ".join(["label string", "candidate string"]
                       + [f"{c} {fields[c]}" for c in tie_cols] + ["score double"])
    cols = ["label", "candidate"] + tie_cols + ["score"]

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            parts = []
            for (lab, norm), grp in pdf.groupby(["label", "norm"], sort=False):
                scores = PartialScorer(grp["cnorm"].tolist()).scores(norm)
                g = grp[["label", "candidate"] + tie_cols].copy()
                g["score"] = scores
                parts.append(g)
            yield pd.concat(parts)[cols]

    parts = max(pairs.sparkSession.sparkContext.defaultParallelism * 2, 1)
    return pairs.repartition(parts, "label").mapInPandas(run, schema)
