"""Toxicity of texts by compression distance.

Two zstandard dictionaries are trained on labelled texts: one on ordinary text, one
on toxic text from which the wording that ordinary text has as well is removed.  A text is read in
windows of some words.  Each window is compressed with the ordinary dictionary, and
again with the toxic one placed before it; the bytes that the second saves tell
how much of the window is toxic wording.  A logistic curve over the mean and the
largest saving, fitted on labelled texts that trained no dictionary, gives the score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerwatch.llm.batches import by_text
from ledgerwatch.sources.session import stored

#: Most labelled texts of each class that training reads, and the longest of them in characters.
MOST_ROWS = 2000
LONGEST_SAMPLE = 20_000
WINDOW = 30
ORDINARY_BYTES, TOXIC_BYTES = 8192, 4096
#: Runs of these numbers of characters are toxic wording if a share COMMON of toxic texts has them, and LIFT times that of ordinary ones.
GRAMS, COMMON, LIFT = (5, 7, 9), 0.02, 12
LEVEL = zstandard.ZstdCompressionParameters.from_level(
    19, min_match=5, write_content_size=False, write_dict_id=False)


@dataclass(frozen=True)
class Model:
    """Contents of both dictionaries, and the weights of 1, mean saving, largest saving."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)


class Distance:
    """Savings of texts under a model's dictionaries."""

    def __init__(self, model: Model):
        self.plain, self.both = (
            zstandard.ZstdCompressor(compression_params=LEVEL, dict_data=zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if content else None)
            for content in (model.ordinary, model.toxic + model.ordinary))

    def features(self, text: str) -> tuple[float, float, float]:
        words = text.lower().encode().split()
        windows = [b" ".join(words[k:k + WINDOW]) for k in range(0, len(words), WINDOW)]
        if not windows:
            return 1.0, 0.0, 0.0
        saved = [len(self.plain.compress(w)) - len(self.both.compress(w)) for w in windows]
        return 1.0, sum(saved) / len(saved), float(max(saved))


def dictionary(samples: list[bytes], size: int) -> bytes:
    """Content of a dictionary trained on the samples; too few of them are its content themselves."""
    try:
        return zstandard.train_dictionary(size, samples, k=16, d=6).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[-size:]


def toxic_wording(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """The toxic texts without the character runs that ordinary texts have nearly as often."""
    grams = lambda t, size: {t[k:k + size] for k in range(len(t) - size + 1)}
    rate = len(toxic) / max(len(ordinary), 1)
    least = max(3, len(toxic) * COMMON)
    telling = set()
    for size in GRAMS:  # one size after the other, to hold few runs at once
        there, elsewhere = Counter(), Counter()
        for text in toxic:
            there.update(grams(text, size))
        there = {g: n for g, n in there.items() if n >= least}
        for text in ordinary:
            elsewhere.update(grams(text, size) & there.keys())
        telling |= {g for g, n in there.items() if n >= LIFT * rate * (elsewhere[g] + 1)}
    found = []
    for text in toxic:
        keep = np.zeros(len(text), dtype=bool)
        for size in GRAMS:
            for k in range(len(text) - size + 1):
                if text[k:k + size] in telling:
                    keep[k:k + size] = True
        runs = "".join(c if k else "\0" for c, k in zip(text, keep, strict=True)).split("\0")
        found.append(" ".join(r for r in runs if r).encode())
    return [x for x in found if x]


def fitted(x: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton's method, with a slight pull to zero."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - 0.01 * w
        w += np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + 0.01 * np.eye(len(w)), slope)
    return w


def train(toxic: list[str], ordinary: list[str], share: dict[int, int]) -> Model:
    """A model from toxic and ordinary texts; `share` counts all rows labelled 1 and 0.

    Every second text trains a dictionary, the others the curve.  If a class is
    missing, every score is the share of toxic rows.
    """
    if not toxic or not ordinary:
        odds = (share.get(1, 0) + 0.5) / (share.get(0, 0) + 0.5)
        return Model(b"", b"", (float(np.log(odds)), 0.0, 0.0))
    toxic, ordinary = ([t.lower() for t in texts] for texts in (toxic, ordinary))
    model = Model(dictionary([t.encode() for t in ordinary[::2]], ORDINARY_BYTES),
                  dictionary(toxic_wording(toxic[::2], ordinary[::2]), TOXIC_BYTES))
    distance = Distance(model)
    rest = [(distance.features(t), kind, share[kind] / len(texts)) for kind, texts in ((0, ordinary), (1, toxic)) for t in texts[1::2]]
    if not rest:
        return model
    x, y, weight = (np.array(c, dtype=float) for c in zip(*rest, strict=True))
    return Model(model.ordinary, model.toxic, tuple(fitted(x, y, weight / weight.mean()).tolist()))


def rated(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with the score of each text."""
    distance, weights = Distance(model), np.array(model.weights)
    for batch in by_text(batches):
        x = np.array([distance.features(t or "") for t in batch["text"].to_pylist()]).reshape(-1, 3)
        yield batch, 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """The documents with column `score`, from 0 to 1; every window of every text counts.

    A missing or empty text gets the score of one without toxic wording.  All other
    columns, and repeated rows, stay; a column named `score` is replaced.
    """
    docs = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in rated(batches, model):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(score, StructType([*docs.schema, StructField("score", DoubleType())]))


def without_toxic(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose score is below `least`."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in rated(batches, model):
            yield batch.filter(pa.array(found < least))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of the doc_id; their labels never train."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def trained_on(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from the labels of documents that are not held out.

    Reads at most MOST_ROWS texts of each class, of up to LONGEST_SAMPLE characters,
    chosen by a hash of the doc_id.  The choice goes by ids and labels alone; only the
    chosen texts move.  Documents without text, doc_id or label are ignored.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    fits = F.length("text") <= LONGEST_SAMPLE
    rows = stored(docs.where("text is not null").select("doc_id", fits.alias("fits")).join(known, "doc_id").distinct(), "labelled-ids")
    share = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    chosen = [(r.doc_id, kind) for kind in (0, 1) for r in rows.where(F.col("fits") & (F.col("toxic") == kind))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_ROWS).collect()]
    sample = F.broadcast(docs.sparkSession.createDataFrame(chosen, "doc_id long, toxic int"))
    texts = (docs.where(fits).select("doc_id", "text").join(sample, "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
             .orderBy(F.xxhash64("doc_id", "toxic")).collect())
    toxic, ordinary = ([r.text for r in texts if r.toxic == kind] for kind in (1, 0))
    return train(toxic, ordinary, share)
