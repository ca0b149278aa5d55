"""Search for benchmark items inside training documents.

An item is short and a document long, so their Jaccard similarity says nothing;
what counts is containment, the share of the item's word shingles that the
document holds.  Items are partitioned by size, and each partition has its own
MinHash sketch: the smallest shingle hashes of the item, one more than an item of
that partition may miss.  A document that holds enough of an item therefore holds
at least one shingle of its sketch, so the search misses nothing.  Documents are
not sketched, since a short passage leaves no trace in the sketch of a long text;
their shingles probe the sketches as they are made, without a shuffle as long as
the sketches are small enough to broadcast.  Candidates are verified by their
exact shingles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.text import shingle_hashes, shingles, with_keys, words
from ledgerwatch.sources.session import stored

SHINGLE = 5
CONTAINMENT = 0.8
#: Words are runs of letters and digits, so that punctuation and layout don't hide a passage.
GAP = r"[^\p{L}\p{N}]+"


def sketches(items: DataFrame, containment: float) -> DataFrame:
    """Sketch rows (item, gram) from the items' `hashes`; partitions are powers of two."""
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes"))))
    missable = F.floor(largest * (1 - containment) + 1e-9).cast("int")
    return items.select("item", F.explode(F.slice(F.sort_array("hashes"), F.lit(1), missable + 1)).alias("gram"))


def contained_items(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns doc_id, item_id, item_shingles, found_shingles and containment, one
    row per pair; a document row without a doc_id counts like any other, repeated
    rows give one pair.  Missing texts and items under five words contain and
    match nothing.  Case is ignored.  Other columns of either table are ignored.
    """
    return keyed_items(docs, benchmark, containment).drop("doc", "mark").distinct()


def keyed_items(docs: DataFrame, benchmark: DataFrame, containment: float) -> DataFrame:
    """The pairs of `contained_items`, with the row keys doc and mark (see `with_keys`)."""
    keyed = with_keys(docs).withColumn("words", words(F.lower("text"), GAP))
    items = (benchmark.select("item_id", "text").distinct()
             .select(F.xxhash64("item_id", "text").alias("item"), "item_id", words(F.lower("text"), GAP).alias("words"))
             .select("item", "item_id", F.array_distinct(shingle_hashes(F.col("words"), SHINGLE)).alias("hashes"),
                     F.array_distinct(shingles(F.col("words"), SHINGLE, spelled)).alias("item_shingles"))
             .where(F.size("hashes") > 0))
    items = stored(items, "benchmark-items")
    sketch = stored(sketches(items, containment), "benchmark-sketches")
    grams = keyed.select("doc", "mark", F.explode(shingle_hashes(F.col("words"), SHINGLE)).alias("gram"))
    candidates = stored(grams.join(sketch, "gram").groupBy("doc", "mark").agg(F.collect_set("item").alias("items")),
                        "benchmark-candidates")
    checked = (keyed.join(candidates, ["doc", "mark"])
               .select("doc", "mark", "doc_id", "items", shingles(F.col("words"), SHINGLE, spelled).alias("doc_shingles"))
               .select("doc", "mark", "doc_id", "doc_shingles", F.explode("items").alias("item")).join(items, "item")
               .select("doc", "mark", "doc_id", "item_id", F.size("item_shingles").alias("item_shingles"),
                       F.size(F.array_intersect("item_shingles", "doc_shingles")).alias("found_shingles")))
    return checked.withColumn("containment", F.col("found_shingles") / F.col("item_shingles")).where(F.col("containment") >= containment)


def spelled(*parts):
    return F.concat_ws(" ", *parts)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The documents, with all their columns, that contain no benchmark item.

    Rows without a doc_id, and rows that share one, are judged each by its own text.
    """
    found = stored(keyed_items(docs, benchmark, containment).select("doc", "mark").distinct(), "contaminated")
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return with_keys(rows, "row").join(found, ["doc", "mark"], "left_anti").select("row.*")
