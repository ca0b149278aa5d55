"""Exact centroid clustering that scans only the vectors whose cluster is in doubt.

Every vector keeps an upper bound of the distance to its own centroid and a lower
bound of the distance to all others.  When centroids move, the lower bounds must be
loosened.  The full drift of the fastest centroid would always do, but all vectors of
a cluster lie in a sphere around its centroid.  In the plane through the centre of the
sphere and the path of another centroid, that path is seen from the sphere under some
angle at least, and no vector can come closer by more than the drift times the cosine
of this angle.  A vector whose bounds still do not meet stays; the others are compared
with all centroids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.sources.session import stored

#: Scaled components beyond this have no exact squared distance in 64 bits.
LARGEST = 2**22
STATE = "vec_id long, point array<int>, cluster int, upper double, lower double"


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A column of lists of `size` numbers as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def points(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """Vectors of `size` finite components as whole numbers: floor(scale * x)."""

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch["embedding"]
            fits = np.equal(given.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False), size)
            batch = batch.filter(pa.array(fits))
            x = np.floor(scale * matrix(batch["embedding"], size))  # a missing component is NaN here
            kept = (np.abs(x) <= LARGEST).all(axis=1)
            flat = pa.array(x[kept].astype(np.int32).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].filter(pa.array(kept)), pa.ListArray.from_arrays(np.arange(kept.sum() + 1, dtype=np.int32) * size, flat)],
                names=["vec_id", "point"])

    return vectors.select("vec_id", "embedding").mapInArrow(scaled, "vec_id long, point array<int>")


def squared(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centroids; exact, since all terms are whole numbers below 2^53."""
    return (x * x).sum(axis=1)[:, None] - 2 * (x @ centroids.T) + (centroids * centroids).sum(axis=1)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, the most that any other centroid can have come closer to a vector of its sphere."""
    drift = np.linalg.norm(new - old, axis=1)
    found = np.zeros(len(old))
    for j in np.flatnonzero(drift):
        away = old - (old[j] + new[j]) / 2  # from the middle of the path to the centres of the spheres
        far = np.linalg.norm(away, axis=1)
        outside = far > radius
        with np.errstate(divide="ignore", invalid="ignore"):
            angle = np.arccos(np.clip(away @ (new[j] - old[j]) / (far * drift[j]), -1, 1)) - np.arcsin(np.clip(radius / far, 0, 1))
        closer = np.where(outside, drift[j] * np.cos(np.clip(angle, 0, np.pi / 2)), drift[j])
        closer[j] = 0
        found = np.maximum(found, closer)
    return found


def assigned(state: DataFrame, centroids: np.ndarray, drift: np.ndarray, loose: np.ndarray) -> DataFrame:
    """The state after all vectors joined the nearest centroid, the smaller number of equally near ones."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["point"], centroids.shape[1])
            cluster, upper, lower = (batch[c].to_numpy(zero_copy_only=False).copy() for c in ("cluster", "upper", "lower"))
            upper, lower = upper + drift[cluster], lower - loose[cluster]
            doubt = np.flatnonzero(~(upper * (1 + 1e-9) + 1e-6 < lower))
            if len(doubt):
                far = squared(x[doubt], centroids)
                cluster[doubt] = far.argmin(axis=1)
                near = np.partition(far, 1, axis=1) if far.shape[1] > 1 else np.pad(far, ((0, 0), (0, 1)), constant_values=np.inf)
                upper[doubt], lower[doubt] = np.sqrt(near[:, 0]), np.sqrt(near[:, 1])
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["point"], pa.array(cluster), pa.array(upper), pa.array(lower)],
                                             names=["vec_id", "point", "cluster", "upper", "lower"])

    return state.mapInArrow(assign, STATE)


def sums(state: DataFrame, clusters: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of vectors, radius of the sphere and componentwise sum of every cluster; each task sums its own vectors first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((clusters, size), dtype=np.int64)
        for batch in batches:
            cluster = batch["cluster"].to_numpy()
            member = (cluster == np.arange(clusters)[:, None]).astype(float)
            total += (member @ matrix(batch["point"], size)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(clusters * size)), pa.array(total.ravel())], names=["place", "total"])

    n, radius = np.zeros(clusters, dtype=np.int64), np.zeros(clusters)
    for row in state.groupBy("cluster").agg(F.count("*").alias("n"), F.max("upper").alias("radius")).collect():
        n[row.cluster], radius[row.cluster] = row.n, row.radius
    total = np.zeros(clusters * size, dtype=np.int64)
    for row in state.select("cluster", "point").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        total[row[0]] = row[1]
    return n, radius, total.reshape(clusters, size)


def clustered(vectors: DataFrame, size: int = 64, scale: int = 64, clusters: int = 16, rounds: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Cluster of every vector after some rounds, and the centroids.

    Takes vec_id and embedding; returns rows of vec_id, cluster and distance
    (squared, in whole numbers of 1/scale) and a matrix of whole numbers.  Vectors of
    another size, or with a component that is missing, not finite or beyond
    2^22 / scale, are left out.  The first centroids are the vectors with the
    smallest SHA-256 digests of `1:<vec_id>`, repeated rows included; a row without
    vec_id starts none.  With fewer vectors there are fewer clusters, and none at all
    give an empty result.  Every round writes its state, so a lost executor costs a
    part of one round.
    """
    found = stored(points(vectors, size, scale), "points")
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = found.where("vec_id is not null").orderBy(order, "point").limit(clusters).collect()
    if not first:
        return found.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), np.zeros((0, size))
    centroids = np.array([row.point for row in first], dtype=float)
    drift = loose = np.zeros(len(centroids))
    # nothing is known of the first distances, so all are in doubt
    state = found.select("*", F.lit(0).alias("cluster"), F.lit(0.0).alias("upper"), F.lit(0.0).alias("lower"))
    for left in range(rounds, -1, -1):
        state = stored(assigned(state, centroids, drift, loose), "clusters")
        if left:
            n, radius, total = sums(state, len(centroids), size)
            moved = np.where(n[:, None] > 0, total // np.maximum(n, 1)[:, None], centroids.astype(np.int64)).astype(float)
            drift, loose = np.linalg.norm(moved - centroids, axis=1), loosening(centroids, moved, radius)
            centroids = moved

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = matrix(batch["point"], size) - centroids[batch["cluster"].to_numpy()]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["cluster"], pa.array((apart * apart).sum(axis=1).astype(np.int64))],
                                             names=["vec_id", "cluster", "distance"])

    return state.select("vec_id", "point", "cluster").mapInArrow(measure, "vec_id long, cluster int, distance long"), centroids.astype(np.int64)
