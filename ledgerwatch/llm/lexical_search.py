"""The best documents for short texts, by an index with compressed, bounded lists.

Documents are indexed in shards.  A shard numbers its documents by length and keeps
one list of document numbers and counts for each term, compressed in blocks.  Of a
block, the last number and the largest count are readable without decompressing it;
with the length of the shortest document it can hold, they bound what the term adds to
a score there, whatever the statistics of the whole corpus turn out to be.

A search passes over the documents of a shard in strides.  The lists with the smallest
bounds, as long as these together stay below the worst of the best scores so far, are
not essential: a document on no other list cannot get in.  The other lists give the
candidates.  The block bounds of the lists left out reject most of them; only blocks
that hold a remaining candidate are decompressed.  The best of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.text import words
from ledgerwatch.sources.session import stored

#: ASCII characters that separate terms; all other characters but these belong to one.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes as a term has them: A-Z in lower case, separators as blanks.
FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
#: Most documents and bytes of text in a shard, and bytes of a text that are cut into terms at once.
SHARD_DOCS, SHARD_BYTES, PIECE = 16_384, 32_000_000, 1_000_000
#: Entries in a block, and documents in a stride.
BLOCK, STRIDE = 128, 2048
#: Items that are searched for together, most tasks of a search, and most rows of terms that are sent to every task.
ITEMS, TASKS, MOST_SENT = 500, 10_000, 100_000
INDEX = ("shard long, term string, df long, ends array<int>, starts array<int>, most array<int>, data binary, "
         "doc_ids array<long>, lengths array<int>")


class Numbers(dict):
    """Numbers terms in the order in which they are first asked for."""

    def __missing__(self, term: bytes) -> int:
        self[term] = number = len(self)
        return number


def pieces(text: bytes) -> Iterator[bytes]:
    """A folded text in parts that end between terms."""
    start = 0
    while start < len(text):
        stop = text.find(b" ", start + PIECE)
        stop = len(text) if stop < 0 else stop
        yield text[start:stop]
        start = stop


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers in 7 bits a byte, the last byte of each below 128; and where each begins, with the end."""
    size = 1 + sum((values >> (7 * k) > 0).astype(np.int64) for k in range(1, 5))
    at = np.concatenate([[0], np.cumsum(size)])
    data = np.empty(at[-1], dtype=np.uint8)
    for k in range(size.max(initial=0)):
        more = size > k
        data[at[:-1][more] + k] = (values[more] >> (7 * k)) & 127 | np.where(size[more] > k + 1, 128, 0)
    return data, at


def unpacked(data: np.ndarray) -> np.ndarray:
    """The numbers that `packed` wrote."""
    last = np.flatnonzero(data < 128)
    first = np.concatenate([[0], last[:-1] + 1])
    place = np.arange(len(data)) - np.repeat(first, last - first + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << (7 * place), first)


@dataclass
class Shard:
    """Documents with their terms, until there are enough for an index."""

    terms: Numbers = field(default_factory=Numbers)
    doc_ids: list[int | None] = field(default_factory=list)
    lengths: list[int] = field(default_factory=list)
    found: list[np.ndarray] = field(default_factory=list)
    counts: list[np.ndarray] = field(default_factory=list)
    size: int = 0

    def add(self, doc_id: int | None, text: bytes) -> None:
        told = [np.fromiter(map(self.terms.__getitem__, part.split()), dtype=np.int64) for part in pieces(text.translate(FOLDED))]
        told = np.concatenate(told) if told else np.zeros(0, dtype=np.int64)
        if len(told):
            terms, counts = np.unique(told, return_counts=True)
            self.doc_ids.append(doc_id)
            self.lengths.append(len(told))
            self.found.append(terms)
            self.counts.append(counts)
            self.size += len(text)

    def full(self) -> bool:
        return len(self.doc_ids) >= SHARD_DOCS or self.size >= SHARD_BYTES

    def rows(self, shard: int) -> Iterator[pa.RecordBatch]:
        """The index: a row for each term, and one with an empty term for the documents."""
        order = np.argsort(self.lengths, kind="stable")
        number = np.empty(len(order), dtype=np.int64)
        number[order] = np.arange(len(order))
        term, count = np.concatenate(self.found), np.concatenate(self.counts)
        doc = np.repeat(number, [len(t) for t in self.found])
        by_term = np.argsort(term * len(order) + doc)
        term, doc, count = term[by_term], doc[by_term], count[by_term]
        df = np.bincount(term)
        begin = np.concatenate([[0], np.cumsum(df)])
        gap = np.diff(doc, prepend=-1) - 1
        gap[begin[:-1]] = doc[begin[:-1]]
        data, at = packed(np.stack([gap, count - 1], axis=1).ravel())
        blocks = np.concatenate([[0], np.cumsum(-(-df // BLOCK))])
        list_of = np.repeat(np.arange(len(df)), np.diff(blocks))
        first = begin[list_of] + BLOCK * (np.arange(blocks[-1]) - blocks[list_of])
        last = np.minimum(first + BLOCK, begin[list_of + 1]) - 1
        n = len(df)
        lists = lambda values: pa.ListArray.from_arrays(pa.array(blocks, pa.int32()), pa.array(values.astype(np.int32)))
        offsets = at[2 * begin].astype(np.int32)
        none = lambda kind: pa.nulls(n, kind)
        columns = [pa.array(np.full(n, shard)), pa.array(list(self.terms), pa.binary()).cast(pa.string()), pa.array(df), lists(doc[last]),
                   lists(at[2 * first] - at[2 * begin[list_of]]), lists(np.maximum.reduceat(count, first)),
                   pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(data)]),
                   none(pa.list_(pa.int64())), none(pa.list_(pa.int32()))]
        names = [part.split()[0] for part in INDEX.split(", ")]
        table = pa.RecordBatch.from_arrays(columns, names=names)
        for start in range(0, n, 10_000):
            yield table.slice(start, 10_000)
        ids, lengths = [self.doc_ids[k] for k in order], [self.lengths[k] for k in order]
        yield pa.RecordBatch.from_pylist([{"shard": shard, "term": "", "df": len(order), "doc_ids": ids, "lengths": lengths}], table.schema)


def indexed(docs: DataFrame) -> DataFrame:
    """An index of all documents by doc_id and text, written to the shared folder.

    Texts that are missing or without a term are not in it.  Repeated rows are
    documents of their own.  Other columns are ignored.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = Shard(), TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                shard.add(doc_id, text.as_py() or b"")
                if shard.full():
                    yield from shard.rows(number)
                    shard, number = Shard(), number + 1
        if shard.doc_ids:
            yield from shard.rows(number)

    return stored(docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(index, INDEX), "lexical-index")


class Lists:
    """The lists of some terms in one shard, with their bounds."""

    def __init__(self, table: pa.Table, documents: int, total: int):
        rows = table.to_pylist()
        about = next(r for r in rows if not r["term"])
        self.rows = [r for r in rows if r["term"]]
        self.doc_ids = pa.array(about["doc_ids"], pa.int64())
        self.norm = 20 * (50 + 50 * np.array(about["lengths"], dtype=np.int64) * documents // total)
        self.data = [np.frombuffer(r["data"], dtype=np.uint8) for r in self.rows]
        self.ends = [np.array(r["ends"]) for r in self.rows]
        self.bounds = []
        for r, ends in zip(self.rows, self.ends, strict=True):
            shortest = self.norm[np.concatenate([[0], ends[:-1] + 1])]
            self.bounds.append(r["weight"] * self.part(np.array(r["most"], dtype=np.int64), shortest))
        self.bound = np.array([b.max() for b in self.bounds], dtype=np.int64)
        self.known: dict[tuple[int, int, int], tuple[np.ndarray, np.ndarray]] = {}

    @staticmethod
    def part(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * count // (1000 * count + norm)

    def blocks(self, k: int, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents in some neighbouring blocks of list k, and what the term adds to their scores."""
        if (k, start, stop) not in self.known:
            begin = self.rows[k]["starts"]
            values = unpacked(self.data[k][begin[start]:begin[stop] if stop < len(begin) else None]).reshape(-1, 2)
            docs = np.cumsum(values[:, 0] + 1) + (self.ends[k][start - 1] if start else -1)
            self.known[k, start, stop] = docs, self.rows[k]["weight"] * self.part(values[:, 1] + 1, self.norm[docs])
        return self.known[k, start, stop]

    def best(self, lists: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the best documents for the terms of some lists; all that tie with the last are among them."""
        lists = lists[np.argsort(self.bound[lists], kind="stable")]
        below = np.cumsum(self.bound[lists])
        docs, scores, least = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), 1
        for start in range(0, len(self.norm), STRIDE):
            stop = min(start + STRIDE, len(self.norm))
            spare = int(np.searchsorted(below, least))
            score = np.zeros(stop - start, dtype=np.int64)
            for k in lists[spare:]:
                first, last = np.searchsorted(self.ends[k], (start, stop - 1))
                if first < len(self.ends[k]):
                    there, added = self.blocks(k, int(first), min(int(last) + 1, len(self.ends[k])))
                    inside = slice(*np.searchsorted(there, (start, stop)))
                    score[there[inside] - start] += added[inside]
            at = np.flatnonzero(score)
            there, score = at + start, score[at]
            if spare and len(there):
                there, score = self.completed(lists[:spare], there, score, least)
            docs, scores = np.concatenate([docs, there]), np.concatenate([scores, score])
            if len(docs) > most:
                least = max(least, int(np.partition(scores, -most)[-most]))
                docs, scores = docs[scores >= least], scores[scores >= least]
        return docs, scores

    def completed(self, lists: np.ndarray, docs: np.ndarray, score: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The candidates that may reach the score `least`, with what the lists that are not essential add."""
        block = np.stack([np.searchsorted(self.ends[k], docs) for k in lists])
        bound = np.stack([np.append(self.bounds[k], 0)[b] for k, b in zip(lists, block, strict=True)])
        rest = bound.sum(axis=0)
        for i in range(len(lists) - 1, -1, -1):
            open_ = score + rest >= least
            docs, score, rest, block, bound = docs[open_], score[open_], rest[open_], block[:, open_], bound[:, open_]
            rest = rest - bound[i]
            for b in np.unique(block[i][bound[i] > 0]):
                there, added = self.blocks(lists[i], int(b), int(b) + 1)
                mine = np.flatnonzero(block[i] == b)
                place = np.minimum(np.searchsorted(there, docs[mine]), len(there) - 1)
                score[mine] += np.where(there[place] == docs[mine], added[place], 0)
        reached = score >= least
        return docs[reached], score[reached]


def ranked(index: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The `most` best documents of the index for each item (item_id, text): item_id, rank, doc_id and score.

    Only documents with a score above 0 count; equal scores rank by doc_id, a missing
    one last.  All texts of one item_id, also a missing one, are one item; each term
    counts once.  An item without a term finds nothing.
    """
    documents, total, shards = index.where("term = ''").select(
        F.sum("df"), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda x, y: x + y)), F.count("*")).first()
    told = items.select("item_id", F.explode(words(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), GAP))
                        .alias("term")).distinct()
    blocks = -(-items.select("item_id").distinct().count() // ITEMS)
    if not shards or not blocks:
        return told.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                           F.lit(0).cast("long").alias("score")).limit(0)
    wanted = stored(told.groupBy("term", F.pmod(F.xxhash64("item_id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("item_id")).alias("items")), "query-terms")
    few = wanted.count() <= MOST_SENT
    sent = lambda rows: F.broadcast(rows) if few else rows
    df = index.select("term", "df").join(sent(wanted.select("term").distinct()), "term").groupBy("term").agg(F.sum("df").alias("all"))
    weight = F.floor(1000 * F.log((2 * documents + 2) / (2 * F.col("all") + 1))).alias("weight")
    # the empty term brings the documents of a shard to every block of items
    wanted = stored(wanted.join(df, "term").select("term", "block", "items", weight), "weighted-terms").unionByName(
        wanted.sparkSession.range(blocks).select(F.lit("").alias("term"), F.col("id").alias("block")), allowMissingColumns=True)

    def search(table: pa.Table) -> pa.Table:
        lists = Lists(table, documents, total)
        asked: dict[int | None, list[int]] = {}
        for k, row in enumerate(lists.rows):
            for item in row["items"]:
                asked.setdefault(item["item_id"], []).append(k)
        found = []
        for item, terms in asked.items():
            docs, scores = lists.best(np.array(terms), most)
            ids = lists.doc_ids.take(pa.array(docs)).to_pylist()
            best = sorted(zip(scores.tolist(), ids, strict=True), key=lambda x: (-x[0], x[1] is None, x[1]))[:most]
            found += [{"item_id": item, "doc_id": i, "score": s} for s, i in best]
        return pa.Table.from_pylist(found, pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())]))

    heaps = (index.join(sent(wanted), "term").repartition(min(shards * blocks, TASKS), "shard", "block")
             .groupBy("shard", "block").applyInArrow(search, "item_id long, doc_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return heaps.withColumn("rank", rank).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
