"""Take over a history with overlapping versions and continue it under the usual rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import WATERMARK_SEED, minus_seconds, moment, open_end, plus_seconds
from ..sources.session import stored
from .history import HistorySpec, empty_history, merge_step, stage_cdc
from .watermark import offered_watermark, stamp, staged_rows


def observed_history(source: DataFrame, spec: HistorySpec, update_first: bool = True) -> DataFrame:
    """The history that the original job built from the pulls of `source`, one after the other.

    With `update_first` false it staged rows by their creation stamp and so missed
    updates of old rows, which the watermark must then not take in either.
    """
    spark, wm = source.sparkSession, WATERMARK_SEED
    hist = empty_history(spark, spec, source)
    for (pulled_at,) in source.select("pulled_at").distinct().orderBy("pulled_at").collect():
        pull = source.where(F.col("pulled_at") == moment(pulled_at))
        mark = spark.range(1).select(moment(pulled_at).alias("pulled_at"), moment(wm).alias("wm_before"))
        staged = stage_cdc(pull, spec, update_first, mark)
        hist = stored(merge_step(hist, staged, pull, moment(pulled_at), spec, observed=True), f"{spec.name}-observed")
        offered = staged_rows(pull, update_first, mark).agg(F.max(offered_watermark())).first()[0]
        wm = max(wm, offered or wm)
    return hist


def gapless(hist: DataFrame, spec: HistorySpec) -> DataFrame:
    """Versions of each key one after the other, ordered by their ends.

    A null end is open.  Versions that end before they start are dropped; of several
    with one end the one that started last stays.  The first keeps its start, every
    other starts one second after the end before it.
    """
    by_end = Window.partitionBy(spec.key).orderBy("effective_to")
    same_end = Window.partitionBy(spec.key, "effective_to").orderBy(F.desc("effective_from"), *spec.tracked, "deleted_flg")
    ended = hist.withColumn("effective_to", F.coalesce("effective_to", open_end()))
    return (
        ended.where(F.col("effective_from") <= F.col("effective_to"))
        .withColumn("_nth", F.row_number().over(same_end)).where("_nth = 1").drop("_nth")
        .withColumn("effective_from", F.coalesce(plus_seconds(F.lag("effective_to").over(by_end)), "effective_from"))
    )


def _latest(source: DataFrame, spec: HistorySpec) -> tuple[DataFrame, DataFrame]:
    """The time of the last pull (one row), and the values (`now`) of each key in it."""
    last_pull = source.agg(F.max("pulled_at").alias("pulled_at"))
    now = source.join(F.broadcast(last_pull), "pulled_at").groupBy(spec.key).agg(
        F.max(F.struct(stamp().alias("stamp"), F.struct(*spec.tracked).alias("v")))["v"].alias("now"))
    return last_pull, now


def completed(hist: DataFrame, source: DataFrame, spec: HistorySpec) -> DataFrame:
    """The history with a live version, from the last pull on, for each of its keys that has none."""
    last_pull, now = _latest(source, spec)
    new = now.join(hist, spec.key, "left_anti").crossJoin(F.broadcast(last_pull))  # one row
    return hist.unionByName(new.select(
        spec.key, "now.*", F.col("pulled_at").alias("effective_from"), open_end().alias("effective_to"),
        F.lit("N").alias("deleted_flg")))


def taken_over(hist: DataFrame, source: DataFrame, spec: HistorySpec) -> DataFrame:
    """A gapless history whose last versions agree with the latest pull (at P) of `source`.

    A key of the pull whose last version is deleted or has other values gets a live
    version from P on; a live key that the pull lacks gets a deleted one.  The version
    before ends one second earlier.
    """
    key, values = spec.key, F.struct(*spec.tracked)
    last_pull, now = _latest(source, spec)
    newest = Window.partitionBy(key).orderBy(F.desc("effective_to"))
    last = F.col("_nth") == 1
    live = F.col("deleted_flg") == "N"
    moved = F.col("now").isNotNull() & (~live | ~values.eqNullSafe(F.col("now")))
    gone = F.col("now").isNull() & live
    at = F.col("pulled_at")
    version = lambda start, end, flag, v: F.struct(
        start.alias("effective_from"), end.alias("effective_to"), flag.alias("deleted_flg"), v.alias("v"))
    as_is = version(F.col("effective_from"), F.col("effective_to"), F.col("deleted_flg"), values)
    closed = version(F.col("effective_from"), minus_seconds(at), F.col("deleted_flg"), values)
    opened = version(at, open_end(), F.when(moved, "N").otherwise("Y"), F.coalesce("now", values))
    versions = F.when(last & (moved | gone), F.array(closed, opened)).otherwise(F.array(as_is))
    return (
        gapless(hist, spec).withColumn("_nth", F.row_number().over(newest))
        .join(now, key, "left").crossJoin(F.broadcast(last_pull))  # one row
        .select(key, F.inline(versions))
        .where(F.col("effective_from") <= F.col("effective_to"))
        .select(key, *(F.col("v")[c].alias(c) for c in spec.tracked), "effective_from", "effective_to", "deleted_flg")
    )
