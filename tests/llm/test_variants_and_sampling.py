"""Spelling variants, importance resampling and MinHash groups, each against a plain version on small rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from wattline.llm import minhash_dedup, resampling, spelling

SCHEMA = "doc_id long, text string, n long, set string, word string"
ODD = [None, "", " \n", "a", "Σ ß É́  x", "word " * 3000, "x" * 5000, "ÀÉ÷ééé-abc", "\U0001F600 abcdefg"]


def documents(spark, texts, first=1):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, i, "kept", None) for i, t in enumerate(texts, first)], SCHEMA)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def grouped(words: dict[str, int], ratio: float = 5) -> dict[str, tuple]:
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    best = {w: min(xs, key=lambda x: (-words[x], x)) for w, xs in near.items() if xs}
    form = {w: x for w, x in best.items() if words[x] >= ratio * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def made_up_words(seed: int, count: int, letters: str = "abé\U0001F600") -> dict[str, int]:
    draw = random.Random(seed)
    return {"".join(draw.choice(letters) for _ in range(draw.randint(1, 9))): draw.choice([1, 2, 7, 40, 230]) for _ in range(count)}


def test_variants_match_a_search_over_all_pairs(spark, monkeypatch):
    words = {**made_up_words(1, 250), "b" * 700: 9, "b" * 699: 50}
    table = spark.createDataFrame([*words.items(), (None, 3)], "word string, n long")
    for block in (10_000, 30):  # one block, then many small ones
        monkeypatch.setattr(spelling, "BLOCK", block)
        rows = spelling.spelling_variants(table).collect()
        assert {r.word: tuple(r)[1:] for r in rows} == grouped(words) and len(rows) == len(words)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    texts = [*ODD, "Strasse STRASSE straßE ŁÓDŹ naïveté", "Strasse"]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    got = {r.word: r.n for r in spelling.word_counts(documents(spark, texts), 1).collect()}
    assert got == want
    assert spelling.corpus_variants(documents(spark, texts), 1, 3).where("n < 3").count() == 0


def resampled(texts: dict, target: list, percent: int, seed: int) -> dict:
    """Made anew from the definition: counts, gains, weights, noise and a plain sort."""
    def features(text):
        return [zlib.crc32(w.encode()) % 10_000 for w in re.findall("[0-9a-z\u0080-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]

    found = {i: features(t) for i, t in texts.items()}
    s, t = Counter(b for f in found.values() for b in f), Counter(b for x in target for b in features(x))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    out = {}
    for i, f in found.items():
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    able = sorted((i for i in out if i and out[i][0] >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(able[:percent * len(able) // 100], 1):
        out[i][3] = rank
    return {i: tuple(row) for i, row in out.items()}


def test_resampling_matches_a_plain_draw(spark):
    draw = random.Random(3)
    texts = [*ODD, *[" ".join(draw.choice(["Sun", "moon", "star7", "é", "x-y"]) for _ in range(draw.randint(10, 60))) for _ in range(90)]]
    target = ["sun sun star7", None, ""]
    docs = documents(spark, texts).unionByName(documents(spark, ["sun " * 30]).selectExpr("cast(null as long) doc_id", "text", "n", "set", "word"))
    got = resampling.resample(docs, documents(spark, target), percent=30, seed=5).collect()
    want = resampled({**dict(enumerate(texts, 1)), None: "sun " * 30}, target, 30, 5)
    want[None] = (*want[None][:2], None, None)
    assert {r.doc_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert resampling.resample(docs, docs.limit(0), percent=0).where("rank is not null").count() == 0


def test_radix_order_sorts_any_whole_numbers(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_BITS", 4)
    draw = random.Random(4)
    for numbers in ([-2 ** 63, 2 ** 63 - 1, 0, -1, 5], range(-300, 5000, 37), [7]):
        rows = [(draw.choice([*numbers]), draw.randint(-3, 3)) for _ in range(120)]
        got = resampling.radix_order(spark.createDataFrame(rows, "a long, b long"), "b", "a").collect()
        assert [(r.b, r.a) for r in sorted(got, key=lambda r: r._at)] == sorted((b, a) for a, b in rows)
        assert sorted(r._at for r in got) == list(range(120))
    assert resampling.radix_order(spark.createDataFrame([], "a long"), "a").count() == 0


def similar(texts: list, size: int, percent: int) -> list[tuple]:
    def shingles(text):
        words = (text or "").encode().lower().split()
        size_ = min(size, len(words))
        return {tuple(words[i:i + size_]) for i in range(len(words) - size_ + 1)} if words else set()

    sets = list(map(shingles, texts))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[j] for j, b in enumerate(sets) if a and 100 * len(a & b) >= percent * len(a | b)], default=i)
                 for i, a in enumerate(sets)]
    return [(i + 1, len(a), g + 1, i == g) for i, (a, g) in enumerate(zip(sets, group, strict=True))]


def family(draw: random.Random, edits: int, copies: int) -> list[str]:
    """A text and copies of it with some words changed each, so that not all copies are similar to each other."""
    words = [f"w{draw.randint(0, 999)}" for _ in range(200)]
    out = [" ".join(words)]
    for _ in range(copies):
        own = list(words)
        for at in draw.sample(range(200), edits):
            own[at] = f"x{draw.randint(0, 9999)}"
        out.append(" ".join(own))
    return out


def test_minhash_groups_match_all_pairs(spark, monkeypatch):
    draw = random.Random(5)
    texts = [*ODD, "A b", "a  B", "a b c", *family(draw, 3, 25), *family(draw, 5, 25), *family(draw, 12, 25)]
    draw.shuffle(texts)
    for block in (4000, 10):
        monkeypatch.setattr(minhash_dedup, "BLOCK", block)
        got = minhash_dedup.similar_documents(documents(spark, texts), 3, 85).collect()
        assert sorted(map(tuple, got)) == similar(texts, 3, 85)


def test_minhash_rows_without_an_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (None, "only here"), (9, "A b c d"), (None, None)],
                                 "doc_id long, text string")
    got = Counter(map(tuple, minhash_dedup.similar_documents(docs, 3, 85).collect()))
    assert got == Counter({(4, 2, 4, True): 2, (None, 2, 4, False): 1, (None, 1, None, True): 1, (9, 2, 4, False): 1, (None, 0, None, True): 1})
    assert minhash_dedup.similar_documents(docs.limit(0)).count() == 0


def test_bit_maps_never_differ_more_than_the_sets():
    draw, signatures = np.random.default_rng(6), minhash_dedup.Signatures()
    for size in (1, 40, 3000):
        a = np.unique(draw.integers(0, 2 ** 64, size, dtype=np.uint64))
        b = np.unique(np.concatenate([a[size // 5:], draw.integers(0, 2 ** 64, size // 4, dtype=np.uint64)]))
        differ = np.bitwise_count((signatures.bit_map(a) ^ signatures.bit_map(b)).view(np.uint64)).sum()
        assert differ <= len(np.setxor1d(a, b))
