"""Byte-pair encoding of whole texts, and decoding, with a public vocabulary file.

The words of many texts are encoded together: their symbols lie in one flat array,
and each round looks up all neighbouring pairs by binary search over the sorted
pair keys and merges the pair of lowest rank in every word.  Words that have no
pair left drop out.  A worker keeps what it has encoded, up to a bound.

The vocabulary must be a `tokenizers` file with NFC, lower case, word ends (`</w>`)
and bytes as base symbols.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from ledgerwatch.llm.batches import by_text

#: Chunks that a worker remembers.
MOST_CHUNKS = 200_000
NONE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Vocabulary:
    """The arrays that encoding and decoding need; small enough to travel with each task."""

    def __init__(self, definition: str):
        told = json.loads(definition)
        model, split = told["model"], told["pre_tokenizer"]["pretokenizers"][0]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.pattern = split["pattern"]["Regex"]
        self.added = {x["content"]: x["id"] for x in told["added_tokens"]}
        self.first = np.array([ids[c] for c in byte_letters()], dtype=np.int64)
        self.last = np.array([ids[c + end] for c in byte_letters()], dtype=np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right = (np.array([ids[m[k]] for m in merges], dtype=np.int64) for k in (0, 1))
        self.merged = np.array([ids[a + b] for a, b in merges], dtype=np.int64)
        keys = left << 32 | right
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]
        # a merge is lone if its result can take part in a merge of lower rank, which then comes first
        uses = np.full(max(ids.values()) + 1, NONE)
        for part in (left, right):
            np.minimum.at(uses, part, np.arange(len(merges)))
        self.lone = uses[self.merged] < np.arange(len(merges))
        names = {i: t for t, i in (ids | self.added).items()}
        self.tokens = [names.get(i, "").encode() for i in range(max(names) + 1)]


class Encoder:
    """Encodes texts by their chunks, the strings between spaces, of which each is encoded once."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.words = regex.compile(vocabulary.pattern)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, vocabulary.added)) + ")")
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.flat = np.empty(0, dtype=np.uint32)
        self.ends = np.zeros(1, dtype=np.int64)

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks not met before and keep their ids."""
        raw, owner, added = [], [], {}
        for k, chunk in enumerate(chunks):
            for odd, part in enumerate(self.marks.split(chunk) if self.v.added else [chunk]):
                if odd % 2:
                    added[len(raw)] = self.v.added[part]
                    found = [" "]
                else:  # lower case letter by letter: the end of a word doesn't change a sigma
                    found = self.words.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
                raw += [w.encode() for w in found]
                owner += [k] * len(found)
        sizes = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        symbols, ends = self.v.first[data], np.cumsum(sizes) - 1
        symbols[ends] = self.v.last[data[ends]]
        symbols[ends[list(added)]] = list(added.values())
        found, sizes = self.merge(symbols, np.repeat(np.arange(len(raw)), sizes), len(raw))
        sizes = np.bincount(np.array(owner, dtype=np.int64), weights=sizes, minlength=len(chunks)).astype(np.int64)
        self.index |= zip(chunks, range(len(self.index), len(self.index) + len(chunks)), strict=True)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.flat = np.concatenate([self.flat, found.astype(np.uint32)])

    def merge(self, symbols: np.ndarray, word: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """All merge rounds; returns the ids in word order and their number per word."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            key = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.v.keys, key), len(self.v.keys) - 1)
            rank = np.full(len(symbols), NONE)
            known = (self.v.keys[at] == key) & (word[:-1] == word[1:])
            rank[:-1][known] = self.v.rank[at[known]]
            start = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.minimum.reduceat(rank, start)
            size = np.diff(np.append(start, len(symbols)))
            best = np.repeat(least, size)
            over = best == NONE
            if over.any():
                done.append((symbols[over], word[over]))
                symbols, word, rank, best = (x[~over] for x in (symbols, word, rank, best))
            hit = np.flatnonzero((rank == best) & (best != NONE))
            if not len(hit):
                continue
            # equal letters in a row overlap: take every other pair; of a lone merge only the first in its word
            run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            offset = np.arange(len(hit)) - np.repeat(run, np.diff(np.append(run, len(hit))))
            leading = np.diff(word[hit], prepend=-1) != 0
            hit = hit[(offset % 2 == 0) & (leading | ~self.v.lone[best[hit]])]
            symbols[hit] = self.v.merged[best[hit]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[hit + 1] = False
            symbols, word = symbols[keep], word[keep]
        if not done:
            return np.empty(0, dtype=np.int64), np.zeros(n, dtype=np.int64)
        symbols, word = (np.concatenate(x) for x in zip(*done, strict=True))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=n)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.index) > MOST_CHUNKS:
            self.forget()
        new = set().union(*split).difference(self.index)
        if new:
            self.learn(sorted(new))
        for chunks in split:
            at = np.fromiter(map(self.index.__getitem__, chunks), dtype=np.int64, count=len(chunks))
            size = self.ends[at + 1] - self.ends[at]
            shift = self.ends[at] - (np.cumsum(size) - size)
            yield self.flat[np.repeat(shift, size) + np.arange(size.sum())]


def encoded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The documents with column `ids`: the token ids of `text`, as little-endian unsigned 32-bit integers.

    `vocabulary` is the path of the vocabulary file on the machine that plans the
    job.  A missing text has no ids.  Strings of special tokens in a text become
    those tokens.  All other columns, and repeated rows, stay; a column named `ids` is replaced.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(file.read()))
    docs = docs.drop("ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in by_text(batches):
            found = [ids.astype("<u4").tobytes() for ids in encoder.encode([t or "" for t in batch["text"].to_pylist()])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())],
                                             names=[*batch.schema.names, "ids"])

    return docs.mapInArrow(encode, StructType([*docs.schema, StructField("ids", BinaryType())]))


def decoded(encoded_docs: DataFrame, vocabulary: str) -> DataFrame:
    """The rows with column `decoded`: the tokens of `ids`, joined by spaces; no ids give an empty text."""
    with open(vocabulary, encoding="utf-8") as file:
        shared = encoded_docs.sparkSession.sparkContext.broadcast(Vocabulary(file.read()).tokens)
    rows = encoded_docs.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = shared.value.__getitem__
        for batch in by_text(batches, "ids"):
            texts = [b" ".join(map(name, np.frombuffer(x or b"", dtype="<u4").tolist())).decode() for x in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, "decoded"])

    return rows.mapInArrow(decode, StructType([*rows.schema, StructField("decoded", StringType())]))
