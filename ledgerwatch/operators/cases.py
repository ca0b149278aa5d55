"""Case files: the operations that prove an event of the two sequence rules.

A card's operations are cut into time buckets as wide as the rule looks back, each with
the bucket before it as context, so that a busy card is many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..plans.warehouse import Warehouse
from .rules import HOUR, PROBE_TYPES, PROBE_WINDOW, card_owner, in_report_days, tx_at_terminals, with_terminal
from .sequence import in_buckets, recent_predecessors

OPERATION = ("trans_id", "trans_date", "oper_type", "amt", "oper_result")
CASE_COLUMNS = ("event_id", "event_type", "step", *OPERATION[:3], "amt", "oper_result", "terminal_city")


def two_cities_cases(wh: Warehouse) -> DataFrame:
    """Each different-city operation and the card's operation before it."""
    ops = tx_at_terminals(wh).select("card_num", *OPERATION, "terminal_city")
    pairs = recent_predecessors(ops, ["card_num"], "trans_date", "trans_id", HOUR, 1, [*OPERATION, "terminal_city"])
    before = F.col("_p1")
    hits = pairs.where(
        (F.col("terminal_city") != before["terminal_city"])
        & (before["trans_date"] >= F.col("trans_date") - F.expr("INTERVAL 1 HOUR")))
    steps = F.posexplode(F.array(before, F.struct(*OPERATION, "terminal_city"))).alias("place", "op")
    proofs = hits.select("card_num", F.col("trans_id").alias("event_id"), F.col("trans_date").alias("event_dt"), steps)
    return proofs.select("card_num", "event_id", "event_dt", (F.col("place") + 1).alias("step"), "op.*")


def probe_cases(wh: Warehouse) -> DataFrame:
    """Each successful probe and the whole run of falling, rejected attempts before it.

    An operation continues the run of the one before if that was rejected and had a
    higher amount.  A success therefore ends its run, and a run has one event at most.
    """
    ops = wh.fact.where(F.col("oper_type").isin(*PROBE_TYPES)).select("card_num", "terminal", *OPERATION)
    order = Window.partitionBy("card_num", "_b").orderBy("trans_date", "trans_id")
    goes_on = (F.lag("oper_result").over(order) == "REJECT") & (F.lag("amt").over(order) > F.col("amt"))
    runs = in_buckets(ops, "trans_date", PROBE_WINDOW).withColumn(
        "_starts", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_starts").over(order))
    run = Window.partitionBy("card_num", "_b", "_run")
    whole = run.orderBy("trans_date", "trans_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last = F.last(F.struct("trans_id", "trans_date", "oper_result", "_own")).over(whole)
    near = runs.withColumn("_last", last).where(
        F.col("_last")["_own"] & (F.col("_last")["oper_result"] == "SUCCESS")
        & (F.col("trans_date") >= F.col("_last")["trans_date"] - F.expr("INTERVAL 20 MINUTES")))
    return near.withColumns({
        "step": F.row_number().over(run.orderBy("trans_date", "trans_id")), "_n": F.count("trans_id").over(run),
    }).where("_n > 3").select(
        "card_num", F.col("_last")["trans_id"].alias("event_id"), F.col("_last")["trans_date"].alias("event_dt"),
        "step", "terminal", *OPERATION)


def case_operations(wh: Warehouse) -> DataFrame:
    """Proving operations of all reported events of both rules, numbered from 1, the event last.

    Events are reported when their time lies in a report day and the card has an owner
    then.  `terminal_city` is null where no version of the terminal was valid.
    """
    reported = lambda rows, kind: card_owner(in_report_days(rows, wh, "event_dt"), wh, "event_dt").withColumn(
        "event_type", F.lit(kind))
    cities = reported(two_cities_cases(wh), "3").select(*CASE_COLUMNS)
    probes = with_terminal(reported(probe_cases(wh), "4"), wh, "left").select(*CASE_COLUMNS)
    return cities.unionByName(probes)
