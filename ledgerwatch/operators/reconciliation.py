"""Compare a loaded history with its source without joining what agrees.

Both sides are cut into ranges by a hash of the key, and each range is summed up in a
digest.  Only ranges whose digests differ are compared row by row, so a warehouse that
has drifted little costs one aggregation per side and a small join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import open_end
from .history import HistorySpec


def reconciled(hist: DataFrame, source: DataFrame, spec: HistorySpec, ranges: int = 65_536) -> DataFrame:
    """Keys on which the current versions and the latest pull disagree (table_name, key_value, problem).

    'missing': in the pull without a current version; 'extra': a current version, but
    not in the pull; 'stale': in both, but no row of the pull has the version's values
    (null equals null).  `source` holds the rows of all pulls.  Rows without a key are
    left out, repeated rows count once.
    """
    last = source.agg(F.max("pulled_at").alias("pulled_at"))
    pulled = _in_ranges(source.join(F.broadcast(last), "pulled_at"), spec, ranges)
    current = _in_ranges(hist.where((F.col("effective_to") == open_end()) & (F.col("deleted_flg") == "N")), spec, ranges)
    sides = _digests(pulled).unionByName(_digests(current))
    # one row per range at most, whatever the size of the tables
    differing = F.broadcast(
        sides.groupBy("part", "digest").agg(F.count("part").alias("n")).where("n < 2").select("part").distinct())
    theirs = pulled.join(differing, "part", "left_semi").select("key", F.col("v").alias("theirs")).distinct()
    ours = current.join(differing, "part", "left_semi").select("key", F.col("v").alias("ours"))
    agree = F.col("ours").isNotNull() & F.col("ours").eqNullSafe(F.col("theirs"))
    found = ours.join(theirs, "key", "full_outer").groupBy("key").agg(
        F.bool_or(agree).alias("agrees"),
        F.bool_or(F.col("ours").isNotNull()).alias("loaded"),
        F.bool_or(F.col("theirs").isNotNull()).alias("in_source"),
    )
    problem = F.when(~F.col("loaded"), "missing").when(~F.col("in_source"), "extra").otherwise("stale")
    return found.where(~F.col("agrees")).select(
        F.lit(spec.name).alias("table_name"), F.col("key").alias("key_value"), problem.alias("problem"))


def _in_ranges(rows: DataFrame, spec: HistorySpec, ranges: int) -> DataFrame:
    """Key, tracked values and key range of every row that has a key."""
    return rows.where(F.col(spec.key).isNotNull()).select(
        F.col(spec.key).alias("key"), F.struct(*spec.tracked).alias("v"),
        F.pmod(F.xxhash64(spec.key), F.lit(ranges)).alias("part"))


def _digests(rows: DataFrame) -> DataFrame:
    """Count and two combined 64-bit hashes of the rows of each range, in any order."""
    one, two = F.xxhash64("key", "v"), F.xxhash64(F.lit(1), "v", "key")
    return rows.groupBy("part").agg(
        F.struct(F.count("key").alias("n"), F.bit_xor(one).alias("one"), F.bit_xor(two).alias("two")).alias("digest"))
