"""The grid nearest-neighbour join equals a brute-force search, ties and odd points included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from wattline.operators.spatial import PER_CELL, contains_join, near_places, nearest, rarest_grams

from .conftest import normalised


def _brute(points, cands):
    out = []
    for pid, x, y in points:
        if x is None or y is None or not cands:
            out.append((pid, None, None))
            continue
        d = [((x - cx) ** 2 + (y - cy) ** 2, cid) for cid, cx, cy in cands]
        m = min(v for v, _ in d)
        out += [(pid, cid, m ** 0.5) for v, cid in d if v == m]
    return normalised(out)


def test_nearest_matches_brute_force(spark):
    rnd = random.Random(7)
    # Made-up points: a dense cluster, a sparse spread, exact grid ties, repeats and nulls.
    cands = [(i, rnd.gauss(0, 0.01), rnd.gauss(0, 0.01)) for i in range(150)]
    cands += [(1000 + i, rnd.uniform(-50, 50), rnd.uniform(-20, 20)) for i in range(60)]
    cands += [(2000 + i, float(i % 3), float(i // 3)) for i in range(9)]
    cands += [(3000, 1.0, 1.0)]
    points = [(i, rnd.uniform(-60, 60), rnd.uniform(-25, 25)) for i in range(120)]
    points += [(500, 0.5, 0.5), (501, 1.0, 1.0), (502, None, 3.0), (503, 0.0, 0.0), (504, 1e3, -1e3)]
    left = spark.createDataFrame(points, "pid long, x double, y double")
    right = spark.createDataFrame(cands, "cid long, cx double, cy double")
    got = nearest(left, ["pid"], "x", "y", right, "cx", "cy", ["cid"])
    assert normalised([tuple(r) for r in got.select("pid", "cid", "distance").collect()]) == _brute(points, cands)


def test_odd_coordinates_are_no_location(spark):
    nan, inf = float("nan"), float("inf")
    cands = [(1, 0.0, 0.0), (2, nan, 0.0), (3, 5.0, inf), (4, None, 1.0), (5, 0.0, 0.0)]
    points = [(1, 1.0, 0.0), (2, nan, 1.0), (3, 1.0, -inf), (4, 1.0, 0.0)]
    right = spark.createDataFrame(cands, "x long, cx double, cy double")
    got = nearest(spark.createDataFrame(points, "pid long, x double, y double"), ["pid"], "x", "y", right, "cx", "cy", ["x"])
    assert normalised(map(tuple, got.collect())) == normalised(
        [(1, 1, 1.0), (1, 5, 1.0), (2, None, None), (3, None, None), (4, 1, 1.0), (4, 5, 1.0)])


def test_a_stray_place_leaves_few_pairs(spark):
    # A dense cluster, and one place so far away that both would fit into one cell of a coarse grid.
    rnd = random.Random(8)
    counts = []
    for n in (1000, 4000):
        places = spark.createDataFrame([(rnd.gauss(0, 0.01), rnd.gauss(0, 0.01)) for _ in range(n)] + [(1e7, 1e7)], "_rx double, _ry double")
        points = spark.createDataFrame([(rnd.gauss(0, 0.01), rnd.gauss(0, 0.01)) for _ in range(n)], "_lx double, _ly double")
        counts.append(near_places(points, places).count())
    assert counts[0] < 25 * PER_CELL * 1000 and counts[1] < 6 * counts[0]


def test_contained_names_are_looked_up_by_their_rarest_part(spark):
    # Made-up sites that all begin alike.
    names = ["Mina Nueva Azul", "mina nueva rojo", "Mi", "a", "", "Mina Nueva Zzz", None, "MINA"]
    sites = [(i, f"Mina Nueva {word}", None if i % 3 else f"near {word}a") for i, word in enumerate(["azul", "Rojo", "verde", "ocre"] * 50)]
    table = spark.createDataFrame(sites, "site long, title string, notes string")
    needles = spark.createDataFrame([(n,) for n in names], "name string")
    got = contains_join(needles, "name", table, "site", ["title", "notes"], [])
    want = [(n, i) for n in names if n is not None for i, *texts in sites if any(n.lower() in (t or "").lower() for t in texts)]
    want += [(n, None) for n in names if n not in {w[0] for w in want}]
    assert normalised(map(tuple, got.collect())) == normalised(want)
    grams = table.select(F.explode(F.expr("transform(sequence(1, length(title) - 2), i -> substring(lower(title), i, 3))")).alias("_g"))
    keys = rarest_grams(spark.createDataFrame([("mina nueva azul",), ("mina nueva rojo",)], "_n string"), grams).collect()
    assert len({r["_g"] for r in keys}) == 2 and "min" not in {r["_g"] for r in keys}


def test_nearest_without_candidates(spark):
    left = spark.createDataFrame([(1, 0.0, 0.0)], "pid long, x double, y double")
    right = spark.createDataFrame([(1, None, None)], "cid long, cx double, cy double")
    got = [tuple(r) for r in nearest(left, ["pid"], "x", "y", right, "cx", "cy", ["cid"]).collect()]
    assert got == [(1, None, None)]
