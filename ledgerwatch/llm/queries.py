"""Corpus jobs over a folder of tables: each reads its whole table and returns a digest of every row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm import (
    bpe,
    chat,
    clustering,
    decontamination,
    exact_dedup,
    html_text,
    lexical_search,
    parity_join,
    quality_rules,
    substring_dedup,
    suffix_dedup,
    toxicity,
    warc,
)
from ledgerwatch.sources.session import new_store_path, stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def substring_dedup_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 50-word passages that an earlier document holds."""
    kept = substring_dedup.without_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def suffix_dedup_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 200-byte strings that occur anywhere else."""
    kept = suffix_dedup.without_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("runs").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share of it they hold."""
    return decontamination.contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share 85 percent of their 4-word shingles, directly or through others."""
    return parity_join.linked(table(spark, folder, "documents"), 4, 85).drop("set_id")


def warc_digest(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC archives and read back: payload size and digest, and what revisits refer to."""
    path = new_store_path(spark, "archives")
    warc.write_pages(table(spark, folder, "pages"), path)
    page = lambda name: F.regexp_extract(name, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    told = F.substring_index("payload_digest", ":", -1)
    return warc.read(spark, path).select(
        page("record_id").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(warc.base32_sha1(F.col("payload")), told).alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scores = toxicity.scored(docs, toxicity.trained_on(docs, table(spark, folder, "labels")))
    return scores.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = html_text.extracted(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for every document."""
    return quality_rules.cleaned(table(spark, folder, "documents")).drop("clean_text")


def bpe_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded: number of tokens, digests of the ids and of the decoded text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    back = bpe.decoded(bpe.encoded(docs, vocabulary).drop("text"), vocabulary)
    return back.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def chat_digest(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for training and read back: digests of their turns and of the text under the loss mask."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chat.parsed(chat.formatted(conversations)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors in 16 clusters after three rounds, with the inertia of each cluster and of all."""
    found, centroids = clustering.clustered(table(spark, folder, "embeddings"))
    found = stored(found, "vector-clusters")
    told = spark.createDataFrame([(k, ",".join(map(str, c))) for k, c in enumerate(centroids.tolist())], "cluster int, centroid string")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).withColumn(
        "inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))  # one row for each cluster
    about = inertia.join(told, "cluster").withColumn("centroid_sha256", F.sha2(F.col("centroid").cast("binary"), 256)).drop("centroid")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that rank highest for the wording of each benchmark item."""
    return lexical_search.ranked(lexical_search.indexed(table(spark, folder, "documents")), table(spark, folder, "benchmark"))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of all documents with the same text stays."""
    return exact_dedup.copies(table(spark, folder, "documents"))
