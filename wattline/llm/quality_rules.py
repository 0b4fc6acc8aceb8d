"""Document quality: plain text measures and a hashed n-gram likelihood ratio.

A document is rejected when it is too short, when most of its words stand in repeated phrases,
or when its text looks far less like a trusted sample than like the corpus as a whole. The last
test follows importance selection by hashed n-grams (Xie et al., 2023). The n-grams are all words,
all pairs of neighbouring words and the last three characters of every word, which tell prose from
tables, markup and noise even where the words are new. They are hashed into buckets; one
multinomial is counted over the trusted documents and one over the whole corpus, and a document
scores the mean log ratio of its buckets.

Everything is DataFrame expressions. The only rows that leave their task are bucket counts, at
most one for each bucket and task.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import BLANK, words_of

BUCKETS = 10_000
TRUSTED_MAX = 20_000
MIN_WORDS = 50
MIN_RATIO = -0.5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeat_words() -> Column:
    """Words that lie in a three-word window which the text holds at least twice.

    Windows are hashed and sorted with their positions, so that equal ones become neighbours:
    time grows as n log n in the length of the text, however often its phrases repeat.
    """
    hits = F.expr("""
        size(array_distinct(flatten(transform(
            filter(_sorted, (w, i) -> w.h = get(_sorted, i - 1).h or w.h = get(_sorted, i + 1).h),
            w -> array(w.p, w.p + 1, w.p + 2)))))""")
    return F.when(F.size("_sorted") == 0, F.lit(0)).otherwise(hits).cast("long")


def text_measures(docs: DataFrame, **more: Column) -> DataFrame:
    """``docs`` with the columns of ``MEASURES`` counted over each whole ``text`` (null: no words).

    ``more`` are further columns to add; they may use the array ``_words``.
    """
    text = F.coalesce("text", F.lit(""))
    worded = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANK}]"))
    windows = F.expr("""
        if(size(_words) < 3, array(),
           transform(sequence(0, size(_words) - 3), i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])))""")
    ordered = F.expr("""
        if(size(array_distinct(_windows)) = size(_windows), array(),
           sort_array(transform(_windows, (h, i) -> struct(h as h, i as p))))""")
    return (docs.withColumns({"_words": words_of(F.col("text")), "_lines": worded})
            .withColumn("_windows", windows)
            .withColumn("_sorted", ordered)
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": _repeat_words(), **more})
            .drop("_words", "_lines", "_windows", "_sorted"))


def _pairs(words: Column) -> Column:
    """Each of ``words`` with the one after it, as (a, b); ``b`` is null for the last."""
    return F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("b"))


def _buckets(a: Column, b: Column, buckets: int) -> list[Column]:
    """The buckets of the word ``a``, of its last characters and of the pair ``a``, ``b``; the last one is null without a pair."""
    hashes = F.xxhash64(a), F.xxhash64(F.right(a, F.lit(3)), F.lit(3)), F.when(b.isNotNull(), F.xxhash64(a, b))
    return [F.pmod(h, F.lit(buckets)).cast("int") for h in hashes]


def bucket_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row with ``ratios``: for each bucket, log of its share in trusted text over its share in all text.

    All documents are counted. ``trusted`` names the trusted ones by ``doc_id`` and must be small
    enough to broadcast. Counts start at one, so without trusted documents all ratios are equal
    to zero and the score separates nothing.
    """
    flags = trusted.select("doc_id").distinct().withColumn("_trusted", F.lit(1))
    counts = (docs.select("doc_id", "text").join(F.broadcast(flags), "doc_id", "left")
              .select("_trusted", words_of(F.col("text")).alias("words")).select("_trusted", F.inline(_pairs(F.col("words"))))
              .toDF("_trusted", "a", "b").select("_trusted", F.explode(F.array(*_buckets(F.col("a"), F.col("b"), buckets))).alias("bucket"))
              .where("bucket is not null").groupBy("bucket").agg(F.count("*").alias("n"), F.count("_trusted").alias("t")))
    spark = docs.sparkSession
    every = (spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
             .join(counts, "bucket", "left").fillna(0, ["n", "t"]))
    return (every.agg(F.array_sort(F.collect_list(F.struct("bucket", "n", "t"))).alias("b"),
                      F.sum("n").alias("all_n"), F.sum("t").alias("all_t"))
            .select(F.when(F.col("all_t") == 0, F.transform("b", lambda _: F.lit(0.0))).otherwise(F.transform(
                "b", lambda x: F.log((x.t + 1) / (F.col("all_t") + buckets))
                - F.log((x.n + 1) / (F.col("all_n") + buckets)))).alias("ratios")))


def quality_rules(docs: DataFrame, trusted: DataFrame, min_words: int = MIN_WORDS,
                  min_ratio: float = MIN_RATIO, buckets: int = BUCKETS) -> DataFrame:
    """``docs`` with ``MEASURES``, ``log_ratio``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than half of them in repeated
    phrases. ``kept``: passed that, and the mean log ratio of the document's n-grams is at least
    ``min_ratio``, meaning that it is not markedly unlike trusted text. A null or empty text has
    no words and fails; repeated rows are judged alike; other columns of ``docs`` stay.
    """
    # A fixed number of values, set into the plan as one constant.
    ratios = F.from_json(F.lit(json.dumps(bucket_ratios(docs, trusted, buckets).first()["ratios"])), "array<double>")
    def gain(total: Column, pair: Column) -> Column:
        word, ending, two = (F.get(ratios, bucket) for bucket in _buckets(pair["a"], pair["b"], buckets))
        return total + word + ending + F.coalesce(two, F.lit(0.0))

    score = F.aggregate(_pairs(F.col("_words")), F.lit(0.0), gain)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # Always true. Spark doesn't move a filter on ``kept`` below a column that depends on the row's
    # place; moved down, it would repeat the whole chain of measures for each mention of one.
    here = F.monotonically_increasing_id() >= 0
    return (text_measures(docs, log_ratio=score / F.greatest(3 * F.size("_words") - 1, F.lit(1)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_ratio) & here))


def trusted_sample(labels: DataFrame, most: int = TRUSTED_MAX) -> DataFrame:
    """The ``doc_id`` of up to ``most`` documents labelled as good, chosen by a hash of the id."""
    return (labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
