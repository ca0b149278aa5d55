"""Fingerprints of every fixed-length window of a token sequence.

A sequence of n tokens has about n windows, far too many rows to shuffle.  Each
window is therefore filed under its *anchor*: the gram inside it whose hash is
smallest (the leftmost on ties).  Equal windows have equal anchors at equal
offsets, and neighbouring windows mostly share one anchor, so a run of windows
travels as one row, its *block*: the tokens from the first window's start to the
last window's end.  Two equal blocks settle all their windows at once; only
blocks that share an anchor but differ need a comparison window by window.

Hashes are polynomial modulo 2**64 over mixed token values.  Blocks are compared
together with their anchors, which makes 128 bits.  Windows are compared by 64
bits: among n compared windows, one is taken for equal by mistake with a chance
of n / 2**64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.sources.session import stored

#: Multiplier of the polynomial hash; odd, so that it has an inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Window starts handled at once; longer sequences go through in pieces.
PIECE = 1 << 17
#: A key with more than one in HOT of all rows is split over PARTS tasks; there are fewer than HOT such keys.
HOT, PARTS = 1000, 64
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept, and grown when needed."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 2 * PIECE), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have


class RangeHash:
    """Hash of any range of one value sequence in constant time."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * powers(BASE, n)[:n], out=self.sums[1:])
        self.back = powers(INVERSE, n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]

    def every(self, length: int) -> np.ndarray:
        """Hashes of all ranges of one length, by start."""
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * self.back[:n]


def word_values(text: bytes) -> np.ndarray:
    """One value per word, words being runs of bytes that are not ASCII white space."""
    raw = np.frombuffer(text, dtype=np.uint8)
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~SPACES[raw]
    step = np.diff(inside)
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    if len(start) == 0:
        return np.empty(0, dtype=np.uint64)
    out = []
    for at in range(0, len(start), PIECE):
        s, e = start[at : at + PIECE], end[at : at + PIECE]
        hashes = RangeHash(BYTE_VALUES[raw[s[0] : e[-1]]])
        out.append(mix(hashes.of(s - s[0], e - s[0]) + (e - s).astype(np.uint64)))
    return np.concatenate(out)


def byte_values(text: bytes) -> np.ndarray:
    return BYTE_VALUES[np.frombuffer(text, dtype=np.uint8)]


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each `width` neighbours."""
    have = 1
    while 2 * have <= width:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    return np.minimum(x[: len(x) - (width - have)], x[width - have :]) if width > have else x


class Blocks(NamedTuple):
    """Blocks of one sequence: anchor and block hash, first window, number of windows."""

    anchor: np.ndarray
    block: np.ndarray
    start: np.ndarray
    count: np.ndarray


def blocks_of(values: np.ndarray, length: int, gram: int) -> Blocks:
    """The blocks that together hold every window of `length` tokens."""
    parts = []
    for at in range(0, len(values) - length + 1, PIECE):
        piece = values[at : at + PIECE + length - 1]
        hashes = RangeHash(piece)
        grams = mix(hashes.every(gram))
        order = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        chosen = (sliding_min(order, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        start = np.flatnonzero(np.diff(chosen, prepend=-1))
        end = np.append(start[1:], len(chosen))
        parts.append((grams[chosen[start]], mix(hashes.of(start, end + length - 1) + (end - start).astype(np.uint64)),
                      start + at, end - start))
    if not parts:
        none = np.empty(0, dtype=np.int64)
        return Blocks(none.astype(np.uint64), none.astype(np.uint64), none, none)
    return Blocks(*(np.concatenate(x) for x in zip(*parts, strict=True)))


def window_hashes(values: np.ndarray, start: int, count: int, length: int) -> np.ndarray:
    """Hashes of the `count` windows from `start` on."""
    return mix(RangeHash(values[start : start + count + length - 1]).every(length))


def merged(start: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """Union of ranges as maximal runs in order; ranges that touch become one."""
    if len(start) == 0:
        return []
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    first = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
    last = np.append(first[1:] - 1, len(start) - 1)
    return list(zip(start[first].tolist(), reach[last].tolist(), strict=True))


BLOCK_SCHEMA = "anchor long, block long, doc long, mark long, start int, count int"


def block_rows(keyed: DataFrame, values: Callable[[bytes], np.ndarray], length: int, gram: int) -> DataFrame:
    """One row per block of every document (see `blocks_of`)."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = [], []
            for text in batch["text"]:
                found.append(blocks_of(values(text.as_py().encode()), length, gram))
                sizes.append(len(found[-1].start))
            if not sum(sizes):
                continue
            anchor, block, start, count = (np.concatenate(x) for x in zip(*found, strict=True))
            row = np.repeat(np.arange(len(sizes)), sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(block.view(np.int64)), batch["doc"].take(pa.array(row)),
                 batch["mark"].take(pa.array(row)), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
                names=["anchor", "block", "doc", "mark", "start", "count"])

    return keyed.select("doc", "mark", "text").mapInArrow(blocks, BLOCK_SCHEMA)


def spread_join(rows: DataFrame, counted: DataFrame, keys: list[str], uses: str, how: str = "inner") -> DataFrame:
    """Join rows (with doc and start) to a table that has one row per key and, in column `uses`, how many rows hold it.

    A passage that very many documents share would put all its rows into one task.
    Rows of such keys are dealt over PARTS tasks, and the table's row is sent to each.
    """
    counted = stored(counted, "counted-keys")
    total = counted.agg(F.sum(uses)).first()[0] or 0
    hot = F.col(uses) * HOT > total
    split = counted.where(hot).select(*keys, F.lit(PARTS).alias("parts"))
    every = F.when(hot, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    dealt = rows.join(F.broadcast(split), keys, "left").withColumn(
        "part", F.coalesce(F.pmod(F.hash("doc", "start"), "parts"), F.lit(0)))
    return dealt.join(counted.withColumn("part", F.explode(every)), [*keys, "part"], how).drop("part", "parts")


def window_rows(with_blocks: DataFrame, values: Callable[[bytes], np.ndarray], length: int) -> DataFrame:
    """One row per window of the blocks listed in column `blocks` (start, count) beside each text."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, mark, text, blocks in zip(*(batch[c] for c in ("doc", "mark", "text", "blocks")), strict=True):
                if not blocks.is_valid:
                    continue
                tokens = values(text.as_py().encode())
                start = np.asarray(blocks.values.field("start"))
                count = np.asarray(blocks.values.field("count"))
                hashes = np.concatenate([window_hashes(tokens, s, n, length)
                                         for s, n in zip(start.tolist(), count.tolist(), strict=True)])
                at = np.concatenate([np.arange(s, s + n, dtype=np.int32)
                                     for s, n in zip(start.tolist(), count.tolist(), strict=True)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.repeat(doc, len(at)), pa.repeat(mark, len(at)), pa.array(at)],
                    names=["window", "doc", "mark", "start"])

    return with_blocks.select("doc", "mark", "text", "blocks").mapInArrow(
        windows, "window long, doc long, mark long, start int")
