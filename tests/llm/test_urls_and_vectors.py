"""URL rules and vector search against plain versions."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from wattline.llm.url_filters import judge_urls
from wattline.llm import vector_search
from wattline.llm.vector_search import integer_vector, top_k

#: Made-up addresses, well formed and not.
URLS = [None, "", "no scheme", "http://", "://net/es/", "http://NET/es/x", "http://a.b.net/es", "https://www.Example.com/en/1?q=/x#y",
        "http://m.www.example.com/en/", "http://example.com?x=/en/", "http://notexample.com/en/", "http://x.example.com/en/a/b#c",
        "http://example.com/deep/er/path.html", "ftp://com/", "http://a..com/" + "s/" * 500, "http://" + "l." * 300 + "com/x",
        "x://y://example.com/en/"]
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("example.com", "/deep/er/pa", "block"), ("net", "/es/", "block"), (None, "/", "block")]


def test_urls_take_the_longest_rule(spark):
    def plain(url):
        host = path = ""
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
            host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for h, p, v in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 2)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = judge_urls(pages, rules).collect()
    assert sorted((r.page_id, *tuple(r)[1:]) for r in rows) == [(i, *plain(u)) for i, u in enumerate(URLS * 2)]
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow' and rule is null").count() == len(URLS) * 2
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_search_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 30)
    draw = random.Random(1)
    rows = [(i, [draw.gauss(0, 0.3) for _ in range(8)]) for i in range(2500)]
    rows += [(i, [0.5] * 8) for i in range(2500, 4000)]
    rows += [(4000, None), (4050, [1.0] * 7 + [float("nan")]), (4100, [1.0] * 7 + [None]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = table.select("vec_id", integer_vector(F.col("embedding")).alias("vector"), F.lit(1).alias("score"))
    got = sorted(map(tuple, top_k(vectors, F.col("vec_id") % 50 == 0, k=5).collect()))
    whole = {i: [int(256 * x // 1) for x in v] for i, v in rows[:4000]}
    want = []
    for q in range(0, 4000, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert got == want
    few = vectors.where("vec_id < 3")
    assert top_k(few, F.col("vec_id") == 0, k=5).count() == 2
    assert top_k(few.limit(0), F.lit(True)).count() == 0


def test_cover_trees_nest_cover_and_separate():
    draw = np.random.default_rng(3)
    points = np.concatenate([draw.integers(-9, 9, (150, 3)) + centre for centre in draw.integers(-5000, 5000, (12, 3))] + [np.zeros((90, 3), np.int64)])
    tree = vector_search.CoverTree(points)
    inner = [node for node, children in enumerate(tree.children) if children]
    assert len(inner) > 2 and sorted(tree.order) == list(range(len(points)))
    for node in range(len(tree.centre)):
        held = points[tree.order[tree.start[node]:tree.stop[node]]]
        assert np.linalg.norm(held - tree.centre[node], axis=1).max() <= tree.radius[node]
    for node in inner:
        centres = np.array([tree.centre[child] for child in tree.children[node]])
        apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)[np.triu_indices(len(centres), 1)]
        assert apart.min() > (tree.radius[node] - 1e-5) / 2 and (centres == tree.centre[node]).all(1).any()
        assert max(tree.radius[child] for child in tree.children[node]) <= tree.radius[node] / 2 + 1e-5
