"""Exact top-k inner-product search by two cover trees walked together.

The data is dealt into cells around sampled centres and each cell keeps a cover tree: nested
balls around some of the points, half as large from level to level. Queries are grouped into a tree
of their own. The inner product of any query in one ball with any point in another is at most

    <q, p> + |q| * r_p + |p| * r_q + r_p * r_q,

so a pair of balls is skipped as a whole when that stays below the worst k-th score that the
queries of the ball have so far. What isn't skipped is scored exactly in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_package

#: Cells at most, vectors searched in one task, and sampled vectors that give queries their first bar.
CELLS, BLOCK_ROWS, SAMPLE = 1_024, 1_000, 2_000
#: Queries searched in one task, about.
BLOCK_QUERIES = 4_000
#: A node of more vectors is divided, if its children hold at least so many on average.
_LEAF, _SAVES = 64, 8
_NONE = -(1 << 62)


def integer_vector(vector: Column, factor: int = 256) -> Column:
    """``floor(factor * x)`` of every component; null if the vector or a component is null or not finite."""
    fine = F.size(F.filter(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))) == 0
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long")))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows of ``a`` with all rows of ``b``."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2.0 ** 52:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


class CoverTree:
    """A cover tree over integer vectors. Node i covers ``order[start[i]:stop[i]]`` within ``radius[i]`` of the vector ``centre[i]``.

    The centres of a node's children are vectors that it covers, its own among them. They lie more
    than half the node's radius apart, and every vector is within that distance of its child's
    centre. Where that takes so many children that they save nothing, the node keeps its vectors.
    """

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.centre, self.radius, self.start, self.stop, self.children = [], [], [], [], []
        if len(points):
            self._grow(points.astype(np.float64), 0, len(points), points[0].astype(np.float64))

    def _grow(self, points: np.ndarray, start: int, stop: int, centre: np.ndarray) -> int:
        node = len(self.centre)
        held = points[self.order[start:stop]]
        away = np.sqrt(((held - centre) ** 2).sum(1))
        self.centre.append(centre)
        self.radius.append(float(away.max()) + 1e-6)
        self.start.append(start)
        self.stop.append(stop)
        self.children.append(())
        if stop - start > _LEAF and away.max() > 1e-6:
            centres, nearest, reach = [centre], np.zeros(len(held), np.int64), away.max() / 2
            while away.max() > reach and len(centres) <= len(held) // _SAVES:
                # The vector farthest from all centres is the next one.
                centres.append(held[away.argmax()])
                other = np.sqrt(((held - centres[-1]) ** 2).sum(1))
                nearest[other < away] = len(centres) - 1
                away = np.minimum(away, other)
            if away.max() <= reach:
                self.order[start:stop] = self.order[start:stop][np.argsort(nearest, kind="stable")]
                ends = start + np.concatenate([[0], np.cumsum(np.bincount(nearest, minlength=len(centres)))])
                self.children[node] = tuple(self._grow(points, int(a), int(b), c)
                                            for a, b, c in zip(ends, ends[1:], centres, strict=False) if b > a)
        return node


def search(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int,
           least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` of ``points`` for each query, as (query position, id, score); fewer where ``least`` rules them out.

    ``least`` is a score for each query that its k-th best is known to reach. A point with the
    query's own id takes no part. Ties go to the smaller id.
    """
    best = np.full((len(queries), k), _NONE)
    owner = np.full((len(queries), k), -_NONE)
    left, right = CoverTree(queries), CoverTree(points)
    worst = least.copy()
    lengths = [np.linalg.norm(t.centre, axis=1) if len(t.order) else np.zeros(0) for t in (left, right)]
    todo = [(0, 0)] if len(queries) and len(points) else []
    while todo:
        a, b = todo.pop()
        own = left.order[left.start[a]:left.stop[a]]
        bound = (left.centre[a] @ right.centre[b] + lengths[0][a] * right.radius[b]
                 + lengths[1][b] * left.radius[a] + left.radius[a] * right.radius[b])
        if bound + 1e-3 < worst[own].min():
            continue
        if left.children[a] and (not right.children[b] or left.radius[a] > right.radius[b]):
            todo.extend((child, b) for child in left.children[a])
        elif right.children[b]:
            # The ball that promises more is searched first and raises the bar for the other.
            todo.extend((a, child) for child in sorted(right.children[b], key=lambda c: left.centre[a] @ right.centre[c]))
        else:
            held = right.order[right.start[b]:right.stop[b]]
            scores = np.where(query_ids[own][:, None] == ids[held], _NONE, products(queries[own], points[held]))
            scores = np.concatenate([best[own], scores], axis=1)
            names = np.concatenate([owner[own], np.broadcast_to(ids[held], (len(own), len(held)))], axis=1)
            top = np.lexsort((names, -scores), axis=1)[:, :k]
            best[own], owner[own] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
            worst[own] = np.maximum(worst[own], best[own][:, -1])
    q, slot = np.nonzero(best > _NONE)
    return q, owner[q, slot], best[q, slot]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best rows for every row of ``vectors`` that ``is_query`` marks.

    ``vectors`` has ``vec_id`` and ``vector``, integers of one length. Scores are inner products,
    ranks start at 1, ties go to the smaller ``vec_id``, and a query never finds its own id.
    Fewer than ``k`` other rows are all returned. Rows whose id or vector is null take no part;
    repeated rows count once, and several vectors under one id share that id's ranks.

    Cells are split into blocks of about ``BLOCK_ROWS`` vectors by a hash of the id, so a vector
    that many rows share fills many blocks and not one large one. A query goes only to blocks
    whose ball may hold a score above its bar, the k-th best of a fixed sample.
    """
    ship_package(vectors.sparkSession)
    rows = cut_lineage(vectors.where("vec_id is not null and vector is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), "vector", is_query.alias("asks")).distinct())
    n = rows.count()
    order = [F.xxhash64("vec_id", "vector"), F.col("vec_id")]
    picked = rows.orderBy(*order).limit(SAMPLE).collect()
    width = len(picked[0]["vector"]) if picked else 1
    sample = np.array([r["vector"] for r in picked], np.int64).reshape(-1, width)
    sample_ids = np.array([r["vec_id"] for r in picked], np.int64)
    centres = np.unique(sample[:min(CELLS, 1 + n // BLOCK_ROWS)], axis=0).astype(np.float64)

    def celled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch["vector"]).astype(np.float64)
            away = np.maximum(0, (points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], batch["asks"], pa.array(away.argmin(1).astype(np.int32)),
                 pa.array(np.sqrt(away.min(1)))], ["vec_id", "vector", "asks", "cell", "away"])

    cells = cut_lineage(rows.mapInArrow(celled, "vec_id long, vector array<long>, asks boolean, cell int, away double"))
    sizes = cells.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("r")).collect()
    blocks = {r["cell"]: 1 + r["n"] // BLOCK_ROWS for r in sizes}
    held = np.array(sorted(blocks), np.int64)
    radius = np.array([r["r"] for r in sorted(sizes)])[:, None].reshape(-1) + 1e-3 if sizes else np.zeros(0)
    parts = F.from_json(F.lit("{" + ",".join(f'"{c}":{b}' for c, b in blocks.items()) + "}"), "map<string,int>")

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries, ids = _matrix(batch["vector"]), batch["vec_id"].to_numpy()
            scores = np.where(ids[:, None] == sample_ids, _NONE, products(queries, sample))
            bar = np.sort(scores, axis=1)[:, -k] if len(sample) >= k else np.full(len(ids), _NONE)
            long = np.linalg.norm(queries.astype(np.float64), axis=1)
            bound = queries.astype(np.float64) @ centres[held].T + long[:, None] * radius
            q, c = np.nonzero(bound + 1 >= bar[:, None])
            for cell in np.unique(c):
                to = pa.array(q[c == cell])
                for part in range(blocks[int(held[cell])]):
                    yield pa.RecordBatch.from_arrays(
                        [batch["vec_id"].take(to), batch["vector"].take(to), pa.array(bar).take(to),
                         pa.array(np.full(len(to), held[cell], np.int32)), pa.array(np.full(len(to), part, np.int32))],
                        ["query_id", "vector", "bar", "cell", "part"])

    def searched(points: pa.Table, queries: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if len(points) and len(queries):
            ids = queries["query_id"].to_numpy()
            q, vec, score = search(_matrix(queries["vector"]), ids, _matrix(points["vector"]),
                                   points["vec_id"].to_numpy(), k, queries["bar"].to_numpy())
            found = [ids[q], vec, score]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    # Queries are dealt to shares of bounded size as well, and every block of vectors meets each share in a task of its own.
    shares = 1 + cells.where("asks").count() // BLOCK_QUERIES
    points = cells.select("vec_id", "vector", "cell", F.pmod(F.xxhash64("vec_id"), F.element_at(parts, F.col("cell").cast("string")))
                          .cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
    queries = cells.where("asks").select("vec_id", "vector").mapInArrow(
        asked, "query_id long, vector array<long>, bar long, cell int, part int").withColumn(
        "share", F.pmod(F.xxhash64("query_id"), F.lit(shares)).cast("int"))
    key = ["cell", "part", "share"]
    found = points.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(
        searched, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
