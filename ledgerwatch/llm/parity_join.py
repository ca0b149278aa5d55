"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A set of shingles is folded into a parity sketch: every shingle hash is XORed into
one of k segments.  Two sets that differ in one shingle differ in one segment at
most, so the Hamming distance of their sketches, counted in segments, is a lower
bound of their symmetric difference.  Sets of similar size that are similar enough
differ in at most d shingles; with more than d segments, some segment must be equal.
Joining on segments therefore finds every similar pair, and the sets themselves
confirm it.  There are some more segments than that, so similar sets share several; each
set can then do without the segments that most other sets have too, which are those of
passages that many texts quote.

Equal sets are one set from the start.  Sets that share a segment are first compared
with the smallest and the largest of them, which joins large groups of near copies
without making their pairs.  Only sets that are still apart are then compared with
each other.  A second sketch of single bits, as wide as the set is large, drops the
pairs that only have a passage in common before any shingles are sent to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.batches import by_text
from ledgerwatch.llm.components import components
from ledgerwatch.llm.windows import RangeHash, mix, word_values
from ledgerwatch.sources.session import stored

#: Words in a shingle and similarity in percent from which documents are linked.
SHINGLE = 5
PERCENT = 80
#: Ratio of the largest to the smallest set in a size band.
BAND = 1.5
#: More bands than there are; a power of two.
BANDS = np.uint64(64)
#: Most document ids that are sent to every task to pick texts; beyond, texts are shuffled to them.
MOST_SENT = 1_000_000
#: Fewest words of 64 bits in the sketch of single bits; its first fold has just as many.
BIT_WORDS = 8


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, one without words none."""
    words = word_values(text.lower())
    if len(words) == 0:
        return words
    size = min(size, len(words))
    return np.unique(mix(RangeHash(words).every(size) + np.uint64(size)))


def segments(band: int, percent: int) -> tuple[int, int, int]:
    """Number of segments of a size band, how many of them may be empty, and how many more a set may drop, without losing a pair."""
    largest = floor(BAND ** (band + 1))
    differing = floor(2 * largest * (100 - percent) / (100 + percent))
    spare = 0 if differing == 0 else 1 + differing // 24
    dropped = differing // 5
    return differing + 1 + spare + dropped, spare, dropped


def band_of(n: int) -> int:
    band = max(0, floor(log(n) / log(BAND)))
    return band + 1 if floor(BAND ** (band + 1)) < n else band


def segment_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Join keys of a set: its segments in its own size band and in those of larger sets it may be similar to.

    Empty segments are equal in many sets.  They are left out as long as there are
    no more than the spare ones: any similar set then still shares filled segments.
    The last bits of a key are the band.
    """
    if len(shingles) == 0:
        return shingles
    own, top = band_of(len(shingles)), band_of(len(shingles) * 100 // percent)
    keys = []
    for band in range(own, top + 1):
        k, spare, _ = segments(band, percent)
        at = (shingles % np.uint64(k)).astype(np.int64)
        order = np.argsort(at, kind="stable")
        first = np.flatnonzero(np.diff(at[order], prepend=-1))
        sketch = np.zeros(k, dtype=np.uint64)
        sketch[at[order][first]] = np.bitwise_xor.reduceat(mix(shingles[order]), first)
        filled = sketch != 0
        kept = np.flatnonzero(filled) if k - filled.sum() <= spare else np.arange(k)
        keys.append(mix(sketch[kept] + mix(kept.astype(np.uint64) + np.uint64(band << 32))) // BANDS * BANDS + np.uint64(band))
    return np.concatenate(keys)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Sketch in which each shingle flips one bit; its Hamming distance bounds the symmetric difference too.

    It has at least one bit per shingle, and a power of two of them: the XOR of its
    halves is the sketch of half the width.
    """
    width = 64 * BIT_WORDS
    while width < len(shingles):
        width *= 2
    bits = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % width, minlength=width) % 2
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def folded(sketch: np.ndarray) -> np.ndarray:
    """The sketch at its smallest width."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, BIT_WORDS), axis=0)


def set_id(shingles: np.ndarray) -> int:
    """One 64-bit hash of a whole set."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(shingles ^ np.uint64(len(shingles))).sum()], dtype=np.uint64)).view(np.int64)[0])


def sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, mark (hash of the text), n (shingles), set_id (null for an empty set), sketch and bits (its smallest fold)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text(batches):
            found = [shingle_set((t or "").encode(), size) for t in batch["text"].to_pylist()]
            sketches = [parity_bits(s) for s in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["mark"], pa.array([len(s) for s in found], pa.int64()),
                 pa.array([set_id(s) if len(s) else None for s in found], pa.int64()),
                 pa.array(sketches, pa.list_(pa.int64())), pa.array([folded(s) for s in sketches], pa.list_(pa.int64()))],
                names=["doc_id", "mark", "n", "set_id", "sketch", "bits"])

    return docs.select("doc_id", F.xxhash64("text").alias("mark"), "text").mapInArrow(
        measure, "doc_id long, mark long, n long, set_id long, sketch array<long>, bits array<long>")


def keyed_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """key and set_id, one row per segment key (see `segment_keys`) of each set; a task leaves out most copies."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in by_text(batches):
            found = {set_id(s): s for t in batch["text"].to_pylist() if len(s := shingle_set((t or "").encode(), size))}
            keys = {i: segment_keys(s, percent).view(np.int64) for i, s in found.items() if i not in seen}
            if len(seen) > MOST_SENT:
                seen.clear()
            seen.update(keys)
            if keys:
                ids = np.repeat(np.fromiter(keys, dtype=np.int64), [len(k) for k in keys.values()])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(list(keys.values()))), pa.array(ids)], names=["key", "set_id"])

    return docs.select("text").mapInArrow(sketch, "key long, set_id long")


def rarest(held: DataFrame, percent: int) -> DataFrame:
    """The segments (key, set_id, holders) of each set without those that most sets hold, as many as it may drop.

    All sets drop by the same order of keys, so the first key that two similar sets
    share stays in both: they share more keys than either drops.
    """
    band = F.pmod("key", F.lit(int(BANDS)))
    dropped = F.get(F.array(*(F.lit(segments(b, percent)[2]) for b in range(int(BANDS)))), band.cast("int"))
    place = F.dense_rank().over(Window.partitionBy("set_id", band).orderBy(F.desc("holders"), "key"))
    return held.withColumn("place", place).where(F.col("place") > dropped).select("key", "set_id")


def spelled_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """set_id and shingles of the sets in `wanted` (set_id, doc_id), from the texts of those documents."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text(batches):
            found = [shingle_set((t or "").encode(), size) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([set_id(s) for s in found], pa.int64()),
                                              pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))],
                                             names=["set_id", "shingles"])

    ids = wanted.select("doc_id").distinct()
    texts = docs.join(F.broadcast(ids) if wanted.count() <= MOST_SENT else ids, "doc_id", "left_semi")
    found = texts.select("text").mapInArrow(spell, "set_id long, shingles array<long>")
    return found.groupBy("set_id").agg(F.any_value("shingles").alias("shingles"))


def near_enough(apart: Column, percent: int) -> Column:
    """Whether sets of a_n and b_n shingles that differ in `apart` of them at least may be similar enough."""
    return (100 + percent) * apart <= (100 - percent) * (F.col("a_n") + F.col("b_n"))


def may_link(percent: int) -> Column:
    """Whether sizes and folded sketches of two sets (a_n, a_bits, b_n, b_bits) allow them to be similar enough."""
    apart = sum(F.bit_count(F.col("a_bits")[k].bitwiseXOR(F.col("b_bits")[k])) for k in range(BIT_WORDS))
    return (100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")) & near_enough(apart, percent)


def sketches_allow(percent: int) -> Column:
    """The same by whole sketches (a_n, a_sketch, b_n, b_sketch); one of double width is folded once."""
    width = F.least(F.size("a_sketch"), F.size("b_sketch"))
    fold = lambda s: F.when(F.size(s) == width, F.col(s)).otherwise(
        F.zip_with(F.slice(s, 1, width), F.slice(s, width + 1, width), lambda x, y: x.bitwiseXOR(y)))
    flipped = F.zip_with(fold("a_sketch"), fold("b_sketch"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return ((F.greatest(F.size("a_sketch"), F.size("b_sketch")) > 2 * width)
            | near_enough(F.aggregate(flipped, F.lit(0), lambda total, x: total + x), percent))


def side(distinct: DataFrame, name: str, sketch: str = "bits") -> DataFrame:
    """Columns set_id, n and a sketch under the name of one side of a pair."""
    return distinct.select(F.col("set_id").alias(name), F.col("n").alias(f"{name}_n"), F.col(sketch).alias(f"{name}_{sketch}"))


def confirmed(pairs: DataFrame, distinct: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set_ids whose sets are similar enough, by their shingles."""
    pairs = stored(pairs.join(side(distinct, "a", "sketch"), "a").join(side(distinct, "b", "sketch"), "b")
                   .where(sketches_allow(percent)).select("a", "b"), "candidate-pairs")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(distinct, "set_id")
                    .select("set_id", "doc_id"), "candidate-sets")
    spelled = stored(spelled_sets(docs, wanted, size), "candidate-shingles")
    one = lambda name: spelled.select(F.col("set_id").alias(name), F.col("shingles").alias(f"{name}_shingles"))
    both = F.size(F.array_intersect("a_shingles", "b_shingles"))
    return stored(pairs.join(one("a"), "a").join(one("b"), "b")
                  .where(100 * both >= percent * (F.size("a_shingles") + F.size("b_shingles") - both)).select("a", "b"), "links")


def linked(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Class of every document: doc_id, n_shingles, set_id and component_id.

    Documents link when their sets of `size`-word shingles have a Jaccard similarity
    of `percent` or more; component_id is the smallest doc_id that links reach.
    ASCII letters count without case.  A text with fewer words is one shingle; one
    without words has no set_id, links with nothing and is its own class.  A missing
    doc_id counts as the largest.  Repeated rows are one set.  Shingles and sets go
    by 64-bit hashes.  Other columns of `docs` are ignored.
    """
    return row_classes(docs, size, percent).select("doc_id", "n_shingles", "set_id", "component_id")


def row_classes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The columns of `linked`, with doc and mark, which tell rows apart, and the least of these in the class as `first`."""
    largest = F.lit(2**63 - 1)
    keyed = docs.select(F.coalesce("doc_id", largest).alias("doc_id"), "text")
    measured = stored(sets(docs, size), "document-sets")
    distinct = stored(measured.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.coalesce("doc_id", largest)).alias("doc_id"), *(F.any_value(c).alias(c) for c in ("n", "sketch", "bits"))),
        "distinct-sets")
    key = Window.partitionBy("key")
    held = stored(keyed_sets(keyed, size, percent)
                  .select("key", "set_id", F.count("*").over(key).alias("holders"), (F.min("set_id").over(key) < F.max("set_id").over(key))
                          .alias("shared")).where("shared").drop("shared"), "held-segments")
    shared = stored(rarest(held, percent)
                    .select("key", "set_id", F.min("set_id").over(key).alias("low"), F.max("set_id").over(key).alias("high"))
                    .where("low < high"), "shared-segments")
    ends = (shared.select("set_id", F.explode(F.array("low", "high")).alias("end")).where("set_id <> end")
            .select(F.least("set_id", "end").alias("a"), F.greatest("set_id", "end").alias("b")).distinct())
    near = ends.join(side(distinct, "a"), "a").join(side(distinct, "b"), "b").where(may_link(percent)).select("a", "b")
    links = confirmed(near, distinct, keyed, size, percent)
    found = stored(components(links), "components")

    group = F.coalesce("component", "set_id")
    apart = (shared.select("key", "set_id").distinct().join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
             .select("key", "set_id", group.alias("component"))
             .select("*", (F.min("component").over(key) < F.max("component").over(key)).alias("open")).where("open")
             .join(distinct.select("set_id", "n", "bits"), "set_id"))
    one = lambda name: apart.select("key", *(F.col(c).alias(f"{name}_{c}") for c in ("component", "n", "bits")), F.col("set_id").alias(name))
    rest = (one("a").join(one("b"), "key").where("a < b and a_component <> b_component").where(may_link(percent))
            .select("a", "b").distinct())
    more = confirmed(rest, distinct, keyed, size, percent)
    if not more.isEmpty():
        found = stored(components(links.unionByName(more)), "components")

    classes = measured.join(found.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc_id", F.coalesce("doc_id", largest).alias("doc"), "mark", F.col("n").alias("n_shingles"), "set_id", group.alias("component"))
    least = classes.where("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("least"), F.min(F.struct("doc", "mark")).alias("first"))
    return classes.join(least, "component", "left").select(
        "doc_id", "doc", "mark", "n_shingles", "set_id", F.coalesce("least", "doc_id").alias("component_id"), "first")


def one_of_each(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row of each class (see `linked`), with all its columns: the one with the smallest doc_id.

    A missing doc_id counts as the largest.  Hashes of the text, then of the whole
    row, decide between rows of one doc_id.  Rows without words all stay.
    """
    rows = row_classes(docs, size, percent).where("set_id is not null")
    copies = stored(rows.groupBy("doc", "mark").agg(
        F.any_value(F.col("first") == F.struct("doc", "mark")).alias("stays"), F.count("*").alias("same"))
        .where("same > 1 or not stays").select("doc", "mark", "stays"), "near-copies")
    keyed = docs.select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"), F.xxhash64("text").alias("mark"), F.struct("*").alias("row"))
    left = keyed.join(copies, ["doc", "mark"], "left_anti").select("row")
    repeated = copies.where("stays")
    if not repeated.isEmpty():
        left = left.unionByName(keyed.join(repeated, ["doc", "mark"], "left_semi").groupBy("doc", "mark").agg(
            F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")).select("row"))
    return left.select("row.*")
