"""From raw documents to training sequences, in five stages.

Poor documents go first, then lines that repeat earlier ones, then all but one of each group of
near-duplicates; personal data is generalised, and what is left is packed into sequences of
tokens. Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is written before the
next one reads it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import line_dedup, packing, private_data, quality_rules, simhash_dedup
from wattline.llm.queries import table
from wattline.llm.tokens import tokenizer_file
from wattline.session import output_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules; trusted text is what ``labels`` calls good."""
    trusted = quality_rules.trusted_sample(table(spark, sf_dir, "labels"))
    whole = docs.select("doc_id", "text", F.struct("*").alias("_whole"))
    return quality_rules.quality_rules(whole, trusted).where("kept").select("_whole.*")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that repeat an earlier one."""
    return line_dedup.drop_repeated_lines(docs)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash_dedup.one_of_each(docs, shingle=3, max_bits=3)


def remove_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data generalised."""
    return private_data.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all documents' tokens in training sequences."""
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_lines),
    ("SimHash near-dedup", drop_duplicates),
    ("personal data", remove_private_data),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in the folder ``sf_dir``; each result is kept as a table."""
    docs, base = table(spark, sf_dir, "documents"), output_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = os.path.join(base, f"{number}-{name.replace(' ', '-').lower()}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
