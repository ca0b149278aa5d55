"""Change-capture watermarks and the incremental extract of the source pulls.

A pull is staged from the rows whose `coalesce(update_dt, create_dt)` is at or
after the current watermark; the watermark then moves to the greatest
`coalesce(update_dt, create_dt + 1 second)` of the staged rows.

The chain over many pulls needs only two maxima per pull: the latest
`update_dt` and the latest `create_dt` of rows without `update_dt`.  A row
with an update stamp is staged iff that stamp >= W and then offers it; a row
without one is staged iff create_dt >= W and offers create_dt + 1 s.  So the
next watermark is `greatest(W, U if U >= W, N + 1 s if N >= W)`.  Those
maxima come from one aggregation by `pulled_at`; the fold over the (few, one
per pull) summaries runs inside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import WATERMARK_SEED, moment, plus_seconds


def stamp(update_first: bool = True) -> Column:
    """The extract's change stamp: update first (default) or creation first."""
    if update_first:
        return F.coalesce(F.col("update_dt"), F.col("create_dt"))
    return F.coalesce(F.col("create_dt"), F.col("update_dt"))


def offered_watermark() -> Column:
    return F.coalesce(F.col("update_dt"), plus_seconds(F.col("create_dt")))


def pull_order(rows: DataFrame) -> DataFrame:
    """Distinct pulls with their ordinal (1 = earliest): one row per pull."""
    pulls = rows.select("pulled_at").distinct()
    return pulls.withColumn("ord", F.row_number().over(Window.orderBy("pulled_at")))


def watermark_chain(rows: DataFrame, seed: Column | None = None) -> DataFrame:
    """Watermark before and after each pull: (pulled_at, wm_before, wm_after)."""
    seed = seed if seed is not None else moment(WATERMARK_SEED)
    per_pull = rows.groupBy("pulled_at").agg(
        F.max("update_dt").alias("u"),
        F.max(F.when(F.col("update_dt").isNull(), F.col("create_dt"))).alias("n"),
    )
    folded = per_pull.agg(F.array_sort(F.collect_list(F.struct("pulled_at", "u", "n"))).alias("pulls")).select(
        F.aggregate(
            "pulls",
            F.struct(
                seed.alias("w"),
                F.array().cast(
                    "array<struct<pulled_at:timestamp_ntz,wm_before:timestamp_ntz,wm_after:timestamp_ntz>>"
                ).alias("out"),
            ),
            lambda acc, x: _advance(acc, x),
            lambda acc: acc["out"],
        ).alias("out")
    )
    return folded.select(F.inline("out"))


def _advance(acc: Column, x: Column) -> Column:
    w = acc["w"]
    new_w = F.greatest(
        w,
        F.when(x["u"] >= w, x["u"]),
        F.when(x["n"] >= w, plus_seconds(x["n"])),
    )
    return F.struct(
        new_w.alias("w"),
        F.concat(
            acc["out"],
            F.array(F.struct(x["pulled_at"].alias("pulled_at"), w.alias("wm_before"), new_w.alias("wm_after"))),
        ).alias("out"),
    )


def staged_rows(rows: DataFrame, update_first: bool = True, chain: DataFrame | None = None) -> DataFrame:
    """Rows each pull stages under the watermark left by the pulls before it.

    The chain has one row per pull (bounded by the number of pulls), so it is
    broadcast to the row scan.
    """
    chain = chain if chain is not None else watermark_chain(rows)
    return (
        rows.join(F.broadcast(chain.select("pulled_at", "wm_before")), "pulled_at")
        .filter(stamp(update_first) >= F.col("wm_before"))
        .drop("wm_before")
    )


def watermark_history(rows: DataFrame, source: str) -> DataFrame:
    """Seed row (pulled_at null) plus the watermark after each pull, for one source."""
    chain = watermark_chain(rows)
    seed = rows.sparkSession.createDataFrame(
        [(source, None, WATERMARK_SEED)], "source string, pulled_at timestamp_ntz, max_update_dt timestamp_ntz"
    )
    return seed.unionByName(
        chain.select(F.lit(source).alias("source"), "pulled_at", F.col("wm_after").alias("max_update_dt"))
    )
