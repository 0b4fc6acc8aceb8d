"""The corpus operators applied to a folder of tables: ``documents``, ``labels``, ``pages``, ``embeddings``.

Each function takes a session and the folder, applies one operator to the whole of its table
with production settings and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import output_dir
from . import bpe_codec, packing, sharding, toxicity
from . import quality_rules as quality
from .line_dedup import repeated_lines as find_repeated_lines
from .minhash_dedup import similar_documents
from .private_data import span_report
from .resampling import resample
from .simhash_dedup import near_duplicates
from .tokens import tokenizer_file
from .url_filters import judge_urls
from .vector_search import integer_vector, top_k


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Input table ``name`` of the folder ``sf_dir``."""
    return spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text measures and the keep verdict of every document."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    trusted = quality.trusted_sample(table(spark, sf_dir, "labels"))
    return quality.quality_rules(docs, trusted).select(
        "doc_id", *quality.MEASURES, "base_failed", "kept", "log_ratio")


#: Hosts and path starts that the crawl keeps or leaves out.
URL_RULES = """
    SELECT * FROM VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
    AS rules(host, path, verdict)
"""


def url_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict of the crawl's allow and block rules on every page."""
    return judge_urls(table(spark, sf_dir, "pages"), spark.sql(URL_RULES))


def shard_documents(spark: SparkSession, sf_dir: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document after a global shuffle; row counts differ by one at most."""
    shuffled = sharding.shuffle_records(table(spark, sf_dir, "documents"), output_dir(spark, "shuffled"), seed=20)
    text = F.coalesce("text", F.lit(""))
    return sharding.cut_shards(shuffled, shards).select(
        "doc_id", (F.octet_length(text) + sharding.ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences of 1,024 tokens."""
    pieces = packing.token_pieces(table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return packing.pack_pieces(pieces)


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and fingerprints of every document's ids and of the text that they decode to."""
    return bpe_codec.encoding_digests(table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees the labels of a held-out third."""
    docs = table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(docs, table(spark, sf_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, sf_dir, "documents"), shingle=3, max_bits=3)


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line of ``documents`` that repeats an earlier one, exactly or but for one word."""
    return find_repeated_lines(table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best inner products for every fiftieth embedding, against all others."""
    vectors = table(spark, sf_dir, "embeddings").select("vec_id", integer_vector(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def private_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, with the words that give it away."""
    return span_report(table(spark, sf_dir, "documents"))


def draw_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tenth of ``documents`` drawn to resemble the texts of ``benchmark``, with every document's weight."""
    return resample(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), percent=10, seed=2024)


def minhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by the word shingles that two documents share."""
    return similar_documents(table(spark, sf_dir, "documents"), shingle=3, percent=85)
