"""Per-key ordered neighbours without one task per key.

A card may carry a large share of all operations, so windows partitioned by
the card alone would put that card in one task.  Both helpers split a key's
rows by time and still give exact answers:

* `recent_predecessors` – when only predecessors within a horizon matter
  (one hour, twenty minutes), rows are cut into buckets a few horizons wide,
  and those within the horizon of the next bucket are copied into it as
  context.  A window per (key, bucket) then sees every predecessor that lies
  within the horizon, so the lags are exact there and may be null beyond it.
* `previous_row` – the true previous row at any distance: lag inside
  (key, day), and the first row of each day takes the last row of the key's
  latest earlier day.

The values of earlier rows are looked up column by column: a struct of them would
be built before the shuffle and travel with the columns it repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import epoch_seconds

# Width of a time bucket in horizons: one row in so many is copied as context.
HORIZONS = 6


def in_buckets(df: DataFrame, ts: str, horizon_s: int) -> DataFrame:
    """Each row in its own time bucket `_b` (`_own`) and, as context, in the next one if that starts within the horizon.

    One pass over the input; `_sec` is the time in seconds.
    """
    width = HORIZONS * horizon_s
    near_end = F.col("_sec") - F.col("_b0") * width >= width - horizon_s
    return (
        df.withColumn("_sec", epoch_seconds(F.col(ts))).withColumn("_b0", F.floor(F.col("_sec") / width))
        .withColumn("_b", F.explode(F.when(near_end, F.array(F.col("_b0"), F.col("_b0") + 1)).otherwise(F.array("_b0"))))
        .withColumn("_own", F.col("_b") == F.col("_b0"))
        .drop("_b0")
    )


def in_own_bucket(ts: str, horizon_s: int) -> Column:
    """The mark `_own`, told from the time again, so that it needn't travel with the rows."""
    return F.floor(epoch_seconds(F.col(ts)) / (HORIZONS * horizon_s)) == F.col("_b")


def recent_predecessors(df: DataFrame, keys: Sequence[str], ts: str, tie: str, horizon_s: int,
                        n: int, cols: Sequence[str], count_within: str | None = None) -> DataFrame:
    """Adds `_p1`..`_pn` (structs of `cols` of the 1st..nth predecessor).

    Exact for predecessors no more than `horizon_s` seconds before the row;
    a predecessor further back may come out as null.  With `count_within`
    (a boolean column), `_cnt` counts the rows in [ts - horizon, ts] for which
    it is true, ties at ts included.
    """
    out = in_buckets(df, ts, horizon_s)
    part = [*keys, "_b"]
    w = Window.partitionBy(*part).orderBy(ts, tie)
    for i in range(1, n + 1):
        out = out.withColumns({f"_p{i}_{c}": F.lag(c, i).over(w) for c in cols})
    if count_within is not None:
        wr = Window.partitionBy(*part).orderBy("_sec").rangeBetween(-horizon_s, 0)
        out = out.withColumn("_cnt", F.sum(F.when(F.col(count_within), 1).otherwise(0)).over(wr))
    own = out.filter(in_own_bucket(ts, horizon_s))
    for i in range(1, n + 1):
        own = own.withColumn(f"_p{i}", F.struct(*(F.col(f"_p{i}_{c}").alias(c) for c in cols)))
    return own.drop("_own", "_b", "_sec", *(f"_p{i}_{c}" for i in range(1, n + 1) for c in cols))


def previous_row(df: DataFrame, key: str, ts: str, tie: str, cols: Sequence[str]) -> DataFrame:
    """Adds `_prev` (struct of `cols`) of the previous row of the same key, at any distance.

    The rows are shuffled once.  After that only the last row of each day goes on, to the
    first row of the key's next day.
    """
    w_day = Window.partitionBy(key, "_day").orderBy(ts, tie)
    days = df.withColumn("_day", F.to_date(ts))
    last = days.withColumn("_last", F.lead(F.lit(True)).over(w_day).isNull()).where("_last")
    w_key = Window.partitionBy(key).orderBy("_day")
    carried = last.select(key, F.lead("_day").over(w_key).alias("_day"), *(F.col(c).alias(f"_carried_{c}") for c in cols))
    # exploded from an array of one, so that the join's test for null keys doesn't reach the shuffle, which both sides share
    carried = carried.select(F.explode(F.array(F.struct("*"))).alias("_c")).select("_c.*")
    inner = days.withColumns({f"_lag_{c}": F.lag(c).over(w_day) for c in cols} | {
        "_first": F.lag(F.lit(True)).over(w_day).isNull()})
    both = inner.join(carried, [key, "_day"], "left")
    prev = F.struct(*(F.when(F.col("_first"), F.col(f"_carried_{c}")).otherwise(F.col(f"_lag_{c}")).alias(c) for c in cols))
    return both.select(*df.columns, prev.alias("_prev"))
