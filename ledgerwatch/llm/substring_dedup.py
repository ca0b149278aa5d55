"""Removal of passages that an earlier document already holds.

A relative Lempel-Ziv parse over the corpus: the reference blocks of all
documents are indexed with the smallest doc_id that holds each, and every
document is factored against that index.  Consecutive blocks known from earlier
documents join to one factor; where a factor begins or ends inside a block, the
windows of that block are looked up one by one, so factors end at the exact word.
A factor is at least `length` words long, and all of its words are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.text import with_keys
from ledgerwatch.llm.windows import block_rows, merged, spread_join, window_rows, word_values
from ledgerwatch.sources.session import stored

#: Words in a passage that counts as repeated, and in the gram that files it.
LENGTH = 50
GRAM = 20


def factors(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Parts of factors per document: doc, mark, start, stop (word positions; parts may overlap).

    Only a document with a smaller doc_id is a source; a missing doc_id counts as
    the largest.  Passages shorter than `length` words, and repeats inside one
    document alone, give no factor.
    """
    keyed = with_keys(docs)
    blocks = block_rows(keyed, word_values, length, gram)
    shared = blocks.groupBy("anchor").agg(F.count("*").alias("uses"), F.min("doc").alias("least"), F.max("doc").alias("most"))
    shared = shared.where("least < most").select("anchor", "uses")
    known = stored(spread_join(blocks, shared, ["anchor"], "uses"), "reference-blocks")
    index = known.groupBy("anchor", "block").agg(F.count("*").alias("same"), F.min("doc").alias("source")).where("same > 1")
    looked_up = stored(spread_join(known, index, ["anchor", "block"], "same", "left").select(
        "doc", "mark", "start", "count", "uses", F.coalesce("same", F.lit(1)).alias("same"),
        F.coalesce("source", "doc").alias("source")), "looked-up-blocks")
    whole = looked_up.where("doc > source").select(
        "doc", "mark", "start", (F.col("start") + F.col("count") + length - 1).alias("stop"))
    edges = (looked_up.where("doc = source and uses > same").groupBy("doc", "mark")
             .agg(F.collect_list(F.struct("start", "count")).alias("blocks")))
    windows = stored(window_rows(keyed.join(edges, ["doc", "mark"]), word_values, length), "edge-windows")
    sources = windows.groupBy("window").agg(
        F.count("*").alias("uses"), F.min("doc").alias("source"), F.max("doc").alias("last")).where("source < last")
    single = spread_join(windows, sources, ["window"], "uses").where("doc > source").select(
        "doc", "mark", "start", (F.col("start") + length).alias("stop"))
    return whole.unionByName(single)


def without_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Each document with its kept text and its factors.

    Returns doc_id, n_words, n_removed, kept_text (kept words joined by single
    spaces) and factors (maximal removed runs as start and stop word).  Words are
    runs of characters other than ASCII white space.  A missing text has no words;
    equal rows of one doc_id are documents of equal standing, so neither is a
    source for the other.  Other columns of `docs` are ignored.
    """
    found = factors(docs, length, gram).groupBy("doc", "mark").agg(
        F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, stops in zip(*batch.columns, strict=True):
                words = text.as_py().encode().split()
                runs = merged(np.asarray(starts.values), np.asarray(stops.values)) if starts.is_valid else []
                kept, at = [], 0
                for start, stop in runs:
                    kept += words[at:start]
                    at = stop
                kept += words[at:]
                rows.append((doc_id.as_py(), len(words), len(words) - len(kept), b" ".join(kept).decode(),
                             [{"start": s, "stop": e} for s, e in runs]))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)],
                                             names=names)

    names = ["doc_id", "n_words", "n_removed", "kept_text", "factors"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))]
    return (with_keys(docs).join(found, ["doc", "mark"], "left").select("doc_id", "text", "starts", "stops")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string, "
                             "factors array<struct<start: long, stop: long>>"))
