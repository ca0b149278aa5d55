"""Removal of every byte run that occurs more than once in the corpus.

A depth-limited radix sort of all suffixes, most significant digit first: only the
first `length` bytes of a suffix matter, and suffixes that are equal to that depth
are the repeated windows.  Suffixes travel in blocks that share their first digit.

1. The first digit of a suffix is the gram that files its window.  Buckets with
   one block are sorted out at once; most of the corpus ends here.
2. The second digit is the whole block.  Equal blocks are repeated from end to end.
3. What is left shares a gram but differs somewhere in the block: the edges of
   repeated passages.  Their suffixes are told apart one by one at full depth.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerwatch.llm.text import with_keys
from ledgerwatch.llm.windows import block_rows, byte_values, merged, spread_join, window_rows
from ledgerwatch.sources.session import stored

#: Bytes in a run that counts as repeated, and in the gram that files it.
LENGTH = 200
GRAM = 100


def repeated_runs(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Parts of repeated runs per document: doc, mark, start, stop (byte positions; parts may overlap)."""
    keyed = with_keys(docs)
    blocks = block_rows(keyed, byte_values, length, gram)
    buckets = blocks.groupBy("anchor").agg(F.count("*").alias("size")).where("size > 1")
    first = stored(spread_join(blocks, buckets, ["anchor"], "size"), "first-digit")
    equal = first.groupBy("anchor", "block").agg(F.count("*").alias("same"),
                                                 F.min(F.struct("doc", "mark", "start")).alias("one")).where("same > 1")
    told = F.col("one").isNull() | (F.col("one") == F.struct("doc", "mark", "start"))
    second = stored(spread_join(first, equal, ["anchor", "block"], "same", "left").select(
        "doc", "mark", "start", "count", "size", F.coalesce("same", F.lit(1)).alias("same"), told.alias("told")), "second-digit")
    whole = second.where("same > 1").select(
        "doc", "mark", "start", (F.col("start") + F.col("count") + length - 1).alias("stop"))
    edges = (second.where("told and size > same").groupBy("doc", "mark")
             .agg(F.collect_list(F.struct("start", "count")).alias("blocks")))
    suffixes = stored(window_rows(keyed.join(edges, ["doc", "mark"]), byte_values, length), "edge-suffixes")
    groups = suffixes.groupBy("window").agg(F.count("*").alias("size")).where("size > 1")
    single = spread_join(suffixes, groups, ["window"], "size").select("doc", "mark", "start", (F.col("start") + length).alias("stop"))
    return whole.unionByName(single)


def without_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Each document with the bytes that no `length`-byte string of another place covers.

    Returns doc_id, n_bytes, n_removed, kept (binary, the bytes left, joined) and
    runs (maximal removed runs as start and stop byte).  Every occurrence of a
    repeated string is removed, the first included.  A missing text is empty.
    Repeated rows repeat each other.  Other columns of `docs` are ignored.
    """
    found = repeated_runs(docs, length, gram).groupBy("doc", "mark").agg(
        F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, stops in zip(*batch.columns, strict=True):
                raw = text.as_py().encode()
                runs = merged(np.asarray(starts.values), np.asarray(stops.values)) if starts.is_valid else []
                edges = [0, *(x for run in runs for x in run), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((doc_id.as_py(), len(raw), len(raw) - len(kept), kept, [{"start": s, "stop": e} for s, e in runs]))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)],
                                             names=names)

    names = ["doc_id", "n_bytes", "n_removed", "kept", "runs"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))]
    return (with_keys(docs).join(found, ["doc", "mark"], "left").select("doc_id", "text", "starts", "stops")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, kept binary, "
                             "runs array<struct<start: long, stop: long>>"))


def repeats_removed(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """The documents with all their columns and the text that `without_repeats` leaves.

    Bytes of a character that a removed run cuts go with it.  Every row stays, also one left empty.
    """
    found = repeated_runs(docs, length, gram).groupBy("doc", "mark").agg(
        F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    keys = with_keys(docs.select("doc_id", "text", F.struct("*").alias("row")), "row")
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, starts, stops in zip(batch["text"], batch["starts"], batch["stops"], strict=True):
                if not starts.is_valid:
                    texts.append(text.as_py())
                    continue
                raw = text.as_py().encode()
                runs = merged(np.asarray(starts.values), np.asarray(stops.values))
                edges = [0, *(x for run in runs for x in run), len(raw)]
                texts.append("".join(raw[a:b].decode(errors="ignore") for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], names=["row", "left"])

    joined = keys.join(found, ["doc", "mark"], "left").select("row", "text", "starts", "stops")
    schema = StructType([joined.schema["row"], StructField("left", StringType())])
    return joined.mapInArrow(cut, schema).select(
        *(F.col("left").alias(n) if n == "text" else F.col("row")[n].alias(n) for n in names))
