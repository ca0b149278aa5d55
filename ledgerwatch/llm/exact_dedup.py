"""Documents with equal text, found by comparing lists of chunk identifiers.

A text without its white space is cut where its own content says so: a chunk ends at
the first sentence mark after LEAST characters.  Equal texts therefore have equal
chunks.  Every different chunk moves once, to make sure that no two of them share an
identifier; from then on a document is its recipe, the ordered list of its
identifiers, and only recipes are grouped and joined, however long the texts are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.text import SPACE
from ledgerwatch.sources.session import stored

#: Fewest and most characters of a chunk; only the last one of a text may be shorter.
LEAST, MOST = 1000, 4000
CHUNK = rf"(?s).{{{LEAST},{MOST - 1}}}?[.!?。！？]|.{{1,{MOST}}}"
#: Groups with more than this share of all rows, so fewer than its inverse, are sent to every task.
LARGE = 0.001


def identifier(chunk: Column, seed: int) -> Column:
    """128 bits that stand for a chunk, others for each seed."""
    return F.struct(F.xxhash64(F.lit(2 * seed), chunk).alias("a"), F.xxhash64(F.lit(2 * seed + 1), chunk).alias("b"))


def chunks(text: Column) -> Column:
    """The chunks of a text without white space, in order; none for an empty one."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def shared_identifier(texts: DataFrame, name: Callable[[Column], Column]) -> bool:
    """Whether two different chunks of all texts have one identifier."""
    different = texts.select(F.explode(chunks(F.col("plain"))).alias("chunk")).select(name(F.col("chunk")).alias("id"), "chunk").distinct()
    return not different.groupBy("id").count().where("count > 1").isEmpty()


def copies(docs: DataFrame, identify: Callable[[Column, int], Column] = identifier) -> DataFrame:
    """What becomes of every document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal if they differ in white space only; a missing text is an empty
    one, and all empty ones are equal.  Of a group, the row with the longest
    original text stays, then that with the smallest doc_id, a missing one last;
    of repeated rows exactly one stays.  keep_id is the doc_id of the row that
    stays, text_sha256 the digest of the text without white space.  Other columns of
    `docs` are ignored.  `identify` names a chunk; if two different chunks get one
    name, all are named anew with the next seed.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "plain", F.regexp_replace("text", f"[{SPACE}]+", ""))
    seed = 0
    while shared_identifier(texts, lambda chunk: identify(chunk, seed)):
        seed += 1
    rows = stored(texts.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.length("text").alias("n_chars"), F.sha2("plain", 256).alias("text_sha256"),
        F.transform(chunks(F.col("plain")), lambda chunk: identify(chunk, seed)).alias("recipe")), "recipes")
    best = F.min(F.struct((-F.col("n_chars")).alias("size"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("best")
    groups = stored(rows.groupBy("recipe").agg(F.count("*").alias("group_size"), best), "text-groups")
    # a group of a third of all rows is joined where its rows are; no other group is large for one task
    large = F.broadcast(groups.where(F.col("group_size") > LARGE * rows.count()))
    joined = rows.join(large, "recipe").unionByName(rows.join(large.select("recipe"), "recipe", "left_anti").join(groups, "recipe"))
    return joined.select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"),
                         "text_sha256")
