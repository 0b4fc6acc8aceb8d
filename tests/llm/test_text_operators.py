"""Operators on texts, each against a plain version on small rows with odd cases among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
import struct
import zlib
from collections import Counter

import pytest
import xxhash
from tokenizers import Tokenizer

from wattline.llm import (bpe_codec, line_dedup, packing, private_data, quality_rules, sharding, simhash_dedup,
                          toxicity)
from wattline.llm.tokens import ByteEncoder, tokenizer_file

SCHEMA = "doc_id long, text string, line int, score string"

#: Invented prose, and texts that are empty, missing, repeated, long or made of odd characters.
PROSE = "the river carried small boats past the mill and the old bridge while children counted them aloud every morning"
ODD = [None, "", " ", "\n\n", "a", "Σ ß É\u0301 \u00a0x", "word " * 3000, "x" * 5000, "one two three\none two three\n"]


def documents(spark, texts, first=1):
    return spark.createDataFrame([(i, t, i, "kept") for i, t in enumerate(texts, first)], SCHEMA)


def varied(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    words = PROSE.split()
    return [" ".join(draw.choice(words) for _ in range(draw.randint(3, 90))) for _ in range(n)]


def test_text_measures_match_plain_counts(spark):
    texts = [*ODD, *varied(1, 30), "a b c a b c a", "| # x\nx\nx\n \n", (PROSE + "\n") * 4]

    def plain(text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {p for i, w in enumerate(windows) if often[w] > 1 for p in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(repeated))

    rows = quality_rules.text_measures(documents(spark, texts)).collect()
    assert [tuple(r[m] for m in quality_rules.MEASURES) for r in sorted(rows, key=lambda r: r.doc_id)] == list(map(plain, texts))


def test_quality_rules_reject_symbol_noise_and_keep_prose(spark):
    draw = random.Random(5)
    good = [" ".join(draw.sample(PROSE.split() * 5, 70)) for _ in range(60)]
    noise = [" ".join(w + draw.choice(["$$$", "###", "%%%"]) for w in text.split()) for text in good[:12]]
    docs = documents(spark, [*good, *noise, None])
    out = quality_rules.quality_rules(docs, docs.where("doc_id <= 40").select("doc_id"))
    kept = {r.doc_id for r in out.where("kept").collect()}
    assert kept == set(range(1, 61))
    none = quality_rules.quality_rules(docs, docs.limit(0).select("doc_id"))
    assert {r.doc_id for r in none.where("kept").collect()} == set(range(1, 73))
    assert quality_rules.quality_rules(docs.limit(0), docs.limit(0).select("doc_id")).count() == 0


def test_log_ratio_matches_plain_counts(spark):
    texts = [*ODD, *varied(21, 30)]

    def buckets(text):
        words = [w.encode() for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        ends = [xxhash.xxh64_intdigest(struct.pack("<i", 3), xxhash.xxh64_intdigest(w.decode()[-3:].encode(), 42)) for w in words]
        one = [xxhash.xxh64_intdigest(w, 42) for w in words]
        two = [xxhash.xxh64_intdigest(b, xxhash.xxh64_intdigest(a, 42)) for a, b in zip(words, words[1:], strict=False)]
        return [(h - (h >> 63 << 64)) % 500 for h in [*one, *ends, *two]]

    found = dict(enumerate(map(buckets, texts), 1))
    every, good = Counter(b for f in found.values() for b in f), Counter(b for i in range(10, 20) for b in found[i])

    def ratio(f):
        return sum(math.log((good[b] + 1) / (good.total() + 500)) - math.log((every[b] + 1) / (every.total() + 500)) for b in f) / max(1, len(f))

    docs = documents(spark, texts)
    rows = quality_rules.quality_rules(docs, docs.where("doc_id between 10 and 19").select("doc_id"), buckets=500).collect()
    assert {r.doc_id: round(r.log_ratio, 9) for r in rows} == {i: round(ratio(f), 9) for i, f in found.items()}


def test_repeated_lines_match_a_search_over_all_pairs(spark):
    base = PROSE.split()
    changed = [" ".join(base[:k] + ["other"] + base[k + 1:]) for k in (0, 7, 18)]
    shorter, longer = " ".join(base[1:]), " ".join([*base, "again"])
    two = " ".join(["x", *base[1:-1], "y"])
    texts = ["short line\n" + PROSE, *changed, "short line\nshort line", shorter + "\n" + longer, two, *ODD, PROSE, None]
    lines = [(i, n, x) for i, t in enumerate(texts, 1) for n, x in enumerate((t or "").split("\n"))
             if re.search(r"[^\x20\x09-\x0D]", x)]
    first = {}
    for i, n, x in lines:
        first.setdefault(x, (i, n))

    def close(a, b):
        a, b = a.split(" "), b.split(" ")
        if min(len(a), len(b)) < line_dedup.MIN_WORDS or abs(len(a) - len(b)) > 1:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted((a, b), key=len)
        return any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    want = set()
    for i, n, x in lines:
        near = [at for y, at in first.items() if at < first[x] and close(x, y)]
        if first[x] < (i, n):
            want.add((i, n, "copy", *first[x]))
        elif near:
            want.add((i, n, "near", *min(near)))
    docs = documents(spark, texts)
    got = line_dedup.repeated_lines(docs).drop("line_hash").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    left = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    gone = {(i, n) for i, n, *_ in want}
    for i, text in enumerate(texts, 1):
        assert left[i].text == (text and "\n".join(x for n, x in enumerate(text.split("\n")) if (i, n) not in gone))
        assert left[i].line == i and left[i].score == "kept"


def test_near_lines_are_found_whatever_the_order_of_rows(spark):
    near = PROSE.replace("mill", "barn")
    rows = [(9, PROSE), (5, near), (3, PROSE), (7, "x\n" + near), (7, near)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = line_dedup.repeated_lines(docs).drop("line_hash").collect()
    assert sorted(map(tuple, got)) == [(5, 0, "near", 3, 0), (7, 0, "copy", 5, 0), (7, 1, "copy", 5, 0), (9, 0, "copy", 3, 0)]


def test_short_lines_can_be_near_and_are_dropped_from_five_words_on(spark):
    texts = ["all rights reserved by us\nsee page two\nhome\n    pass", "all rights reserved by them\nsee page three\nabout\n    break"]
    docs = documents(spark, texts)
    got = line_dedup.repeated_lines(docs).drop("line_hash").collect()
    assert sorted(map(tuple, got)) == [(2, 0, "near", 1, 0), (2, 1, "near", 1, 1)]
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == {1: texts[0], 2: texts[1].split("\n", 1)[1]}


def test_lines_with_another_number_or_name_stay(spark):
    texts = ["unit price in 2019 was 5\nask Mary about the boiler room\nthe pump was checked this week",
             "unit price in 2020 was 5\nask Peter about the boiler room\nthe pump was tested this week"]
    left = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert left == {1: texts[0], 2: texts[1].rsplit("\n", 1)[0]}


def test_changed_words_are_those_of_one_edit():
    cases = [("a b c", "a x c", "b x"), ("a b c", "a c", "b"), ("a c", "a b c", "b"), ("a b", "b a", None), ("a", "a", None),
             ("a b c d", "a x y d", None), ("a a", "a a a", "a"), ("a b", "a b c d", None)]
    assert [line_dedup.changed_words(a, b) for a, b, _ in cases] == [want for *_, want in cases]


def test_a_repeated_document_row_does_not_repeat_its_own_lines(spark):
    docs = documents(spark, [PROSE, "other"]).unionByName(documents(spark, [PROSE]))
    assert line_dedup.repeated_lines(docs).count() == 0
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_simhash_groups_match_all_pairs(spark):
    texts = [*ODD, *varied(2, 40)]
    long = " ".join(varied(3, 12))
    texts += [long, long.upper(), long + " end", long.replace("mill", "mall", 1), "A b", "a  B"]

    def bits(text):
        words = [w for w in re.split(rb"[\x20\x09-\x0D]+", (text or "").encode().lower()) if w]
        shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = list(map(bits, texts))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in simhash_dedup.near_duplicates(docs).collect()}
    assert [got[i].fingerprint for i in range(1, len(texts) + 1)] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(1, len(texts) + 1)] == [g + 1 for g in group]
    kept = simhash_dedup.one_of_each(docs.unionByName(docs)).collect()
    assert sorted(r.doc_id for r in kept) == sorted({g + 1 for g in group})
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_an_id_with_several_texts_keeps_one_row_in_each_group(spark):
    a, b, c = varied(20, 3)
    rows = [(1, a), (1, b), (1, b), (2, a), (None, b), (None, c), (None, c), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash_dedup.one_of_each(docs).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(1, a), (1, b), (None, c), (3, None)], key=repr)


def test_shards_of_a_tree_hold_every_link():
    import numpy as np

    random_bits = np.random.default_rng(4)
    centres = random_bits.integers(0, 2 ** 63, 400, dtype=np.uint64)
    points = np.unique(np.concatenate([centres, *[centres ^ (np.uint64(1) << random_bits.integers(0, 63, 400, dtype=np.uint64))
                                                  for _ in range(4)]]))
    tree = simhash_dedup.vantage_tree(points[::5], 4)
    shards = {}
    for shard, part, home in simhash_dedup._dealt(points, tree, 3):
        shards.setdefault(shard, {})[home] = part
    above = {int(p): int(p) for p in points}

    def root(p):
        while above[p] != p:
            p = above[p]
        return p

    def join(pairs):
        for a, b in pairs:
            a, b = root(int(a)), root(int(b))
            above[max(a, b)] = min(a, b)

    for parts in shards.values():
        join(zip(*simhash_dedup.link_shard(parts[True], parts[False], 3), strict=True))
    got = {p: root(p) for p in above}
    above = {p: p for p in above}
    i, j = np.nonzero(np.bitwise_count(points[:, None] ^ points[None, :]) <= 3)
    join(zip(points[i], points[j], strict=True))
    assert got == {p: root(p) for p in above}


#: Made-up personal data: none of these addresses and numbers belongs to anybody.
PRIVATE = ["write to ann@mail.example.org or ANN@mail.example.org.", "@ a@b a@b.c..d x@y.z@q.r", "1.2.3.4.5 999.1.1.1 10.0.0.255",
           "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "call +1 (415) 555-0100 now, +12 34", "0" * 4000 + "." + "1" * 4000]


def test_private_values_match_the_plain_patterns(spark):
    def plain(text):
        text = text or ""
        found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]

        def luhn(digits):
            return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub("[^0-9]", "", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", m))
        found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in found)

    texts = [*PRIVATE, *ODD]
    draw = random.Random(8)
    texts += ["".join(draw.choice("a1. @+-()4") for _ in range(200)) for _ in range(40)]
    rows = sorted(private_data.span_report(documents(spark, texts)).collect())
    assert [r.spans for r in rows] == list(map(plain, texts))
    assert [r.base_sha256 for r in rows] == [hashlib.sha256(plain(t).encode()).hexdigest() for t in texts]


def test_words_that_give_a_value_away_are_generalised_with_it(spark):
    # Made up: one address that always stands beside the same rare name, in different surroundings.
    near = [f"{a} Wexford at quill@post.example.com {b}" for a, b in zip(varied(4, 6), varied(5, 6), strict=True)]
    docs = documents(spark, [*near, *[f"{text} at" for text in varied(6, 60)]])
    spans = {r.doc_id: r.spans for r in private_data.private_spans(docs).collect()}
    text = near[0]
    assert [text[s["start"]:s["end"]] for s in spans[1]] == ["quill@post.example.com", "Wexford"]
    assert all(not spans[i] for i in range(7, 67))
    clean = {r.doc_id: r.text for r in private_data.redact(docs).collect()}
    assert "<email>" in clean[1] and "<term>" in clean[1] and "Wexford" not in clean[1]
    assert clean[20] == docs.where("doc_id = 20").first().text


def test_disclosing_words_are_generalised_in_the_whole_document(spark):
    # Made up: a name in the first words of a text whose last words give the address.
    far = [f"Wexford {text} {PROSE} Wexford quill@post.example.com" for text in varied(14, 6)]
    clean = {r.doc_id: r.text for r in private_data.redact(documents(spark, [*far, *varied(15, 60)])).collect()}
    assert all(clean[i].startswith("<term> ") and clean[i].endswith(" <term> <email>") for i in range(1, 7))


def test_places_belong_to_a_text_and_short_names_count(spark):
    # Made up: two texts under one id, one of them with a short name beside its address; rows without an id as well.
    private = [f"Kim {text} kim.k@post.example.com" for text in varied(18, 6)]
    rows = [(1, private[0]), (1, PROSE), *[(i, t) for i, t in enumerate(private[1:-1], 2)], (None, private[-1]),
            *enumerate(varied(19, 60), 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = private_data.redact(docs).collect()
    assert len(clean) == len(rows) and {r.text for r in clean if r.doc_id == 1} == {PROSE, f"<term>{private[0][3:].rsplit(' ', 1)[0]} <email>"}
    assert [r.text[:7] for r in clean if r.doc_id is None] == ["<term> "]


def test_words_disclose_values_that_are_seen_once_or_twice(spark):
    # Made up: one name and address in two texts, another in one, and a name that stands without its address as well.
    rare = [f"Wexford {PROSE} quill@post.example.com", f"quill@post.example.com {PROSE} Wexford",
            f"Ormskirk {PROSE} +1 (415) 555-0100", f"Penrith {PROSE} reed@post.example.com", *["Penrith " + PROSE] * 9]
    clean = {r.doc_id: r.text for r in private_data.redact(documents(spark, [*rare, *varied(16, 2000)])).collect()}
    assert [clean[i] for i in range(1, 5)] == [f"<term> {PROSE} <email>", f"<email> {PROSE} <term>", f"<term> {PROSE} <phone>",
                                               f"Penrith {PROSE} <email>"]


def test_pieces_hold_the_ids_of_the_library_and_fill_sequences(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = [*ODD, *varied(7, 80), "a <|endoftext|> b", "two  blanks \n here", " ".join(varied(9, 90))]
    docs = documents(spark, texts)
    rows = packing.pack_pieces(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"))).collect()
    for i, text in enumerate(texts, 1):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        at = 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece):
            part = ids[at:at + r.length]
            assert (r.start, r.ids_crc32) == (at, zlib.crc32(struct.pack(f"<{len(part)}I", *part)))
            assert r.length == 1024 or r.piece == 0
            at += r.length
        assert at == len(ids)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1024
    assert len(filled) <= 1 + -(-sum(r.length for r in rows) // 1024)
    assert packing.pack_pieces(packing.token_pieces(docs.limit(0), tokenizer_file("byte_bpe_50k.tiktoken"))).count() == 0


def test_packing_plan_uses_every_piece_once():
    draw = random.Random(3)
    counts = Counter(draw.randint(1, 1024) for _ in range(5000))
    used = Counter()
    for held, times in packing.packing_plan(dict(counts)):
        assert sum(held) <= 1024
        for n in held:
            used[n] += times
    assert used == counts


def test_codec_agrees_with_the_library(spark):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    draw = random.Random(6)
    shared = " ".join(varied(10, 20))
    texts = [*ODD, shared, "Intro. " + shared, shared[7:] + " More, and MORE!", "x <|endoftext|>y"]
    texts += ["".join(draw.choice(" \n\tabK,.É\u0301'sD1<|>") for _ in range(300)) for _ in range(60)]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in bpe_codec.encode_documents(docs, path).collect()}
    prints = {r.doc_id: r for r in bpe_codec.encoding_digests(docs, path).collect()}
    for i, text in enumerate(texts, 1):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert (rows[i].ids, rows[i].decoded) == (ids, decoded)
        assert tuple(prints[i])[1:] == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                                        hashlib.sha256(decoded.encode()).hexdigest())


def test_byte_encoder_splits_only_where_the_library_does():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    encoder, draw = ByteEncoder(tokenizer_file("byte_bpe_50k.tiktoken")), random.Random(12)
    for _ in range(300):
        text = "".join(draw.choice("  \n\tab,.É'sD1") for _ in range(60))
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == struct.pack(f"<{len(ids)}I", *ids)


def test_toxicity_finds_held_out_insults(spark):
    # Made up for the test: plain sentences, a tenth of them with mild insults put in.
    draw, insults = random.Random(2), ["nitwit", "blockhead", "scoundrel", "buffoon"]
    texts, marks = [], []
    for text in varied(11, 900):
        words, toxic = text.split(), draw.random() < 0.2
        for _ in range(3 if toxic else 0):
            words.insert(draw.randrange(len(words)), draw.choice(insults))
        texts.append(" ".join(words))
        marks.append(int(toxic))
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(marks, 1) if i % 3], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    got = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    held = [i for i in range(1, len(texts) + 1) if i % 3 == 0]
    assert sum(got[i].predicted == marks[i - 1] for i in held) >= 0.98 * len(held)
    assert got[len(texts) + 1].score == got[len(texts) + 2].score < 0.5
    untaught = toxicity.score(docs, toxicity.train(docs, labels.limit(0)))
    assert untaught.where("score > 0 or predicted = 1").count() == 0


def test_shards_are_a_seeded_permutation_in_equal_parts(spark, tmp_path):
    docs = documents(spark, [*ODD, *varied(13, 200), *["same"] * 100])
    runs = []
    for run in ("a", "b"):
        cut = sharding.cut_shards(sharding.shuffle_records(docs, str(tmp_path / run), seed=3, bucket_bytes=6000), 7)
        runs.append(sorted((r.shard, r.slot, r.doc_id, r.text, r.score) for r in cut.collect()))
    assert runs[0] == runs[1]
    sizes = Counter(r[0] for r in runs[0])
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert [r[1] for r in runs[0]] == [slot for shard in range(7) for slot in range(sizes[shard])]
    assert sorted(r[2] for r in runs[0]) == list(range(1, docs.count() + 1)) != [r[2] for r in runs[0]]
    assert sharding.cut_shards(sharding.shuffle_records(docs.limit(0), str(tmp_path / "none"), seed=3), 7).count() == 0
