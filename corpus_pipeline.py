"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage is a function of (spark, docs, folder): it takes the documents that the
stage before left, may read other tables of the folder, and returns what it keeps.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import bpe, decontamination, parity_join, suffix_dedup, toxicity
from ledgerwatch.llm.queries import table
from ledgerwatch.sources.session import stored


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    return toxicity.without_toxic(docs, toxicity.trained_on(docs, table(spark, folder, "labels")))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return parity_join.one_of_each(docs)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the byte strings that occur elsewhere, and their new lengths."""
    left = suffix_dedup.repeats_removed(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_benchmark(docs, table(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = bpe.encoded(docs.select("doc_id", "text"), vocabulary)
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("near_copies", without_near_copies),
    ("repeated_strings", without_repeated_strings),
    ("benchmark", without_benchmark),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each result written before the next stage reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
