"""Why issued reports no longer match the final data: the part of the warehouse behind each change.

For each day and part, the day's report is judged again on the warehouse of that day with
this one part in its final state.  All these warehouses lie side by side in one, their keys
marked with the day and part, so that the rules run once.  Only operations near the
restated alerts, on the cards of the clients they name, are taken up, with the versions
that they can reach.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import epoch_seconds, full_name
from ..operators.analytics import set_difference
from ..operators.rules import HOUR, REPORT_COLUMNS, fraud_events, fraud_report
from ..sources.session import stored
from .daily import DailyJob
from .warehouse import Warehouse

#: The parts of a warehouse by the names that auditors read.
PARTS = {"operations": "fact", "blacklist": "blacklist", "terminals": "terminals",
         "cards": "cards", "accounts": "accounts", "clients": "clients"}
#: The columns that join the tables, which carry the mark.
KEYS = {"fact": ("card_num", "terminal"), "blacklist": ("passport_num",), "terminals": ("terminal_id",),
        "cards": ("card_num", "account_num"), "accounts": ("account_num", "client"),
        "clients": ("client_id", "passport_num")}
MARK = 4  # characters


def restated_by(job: DailyJob) -> DataFrame:
    """Restated report rows, each with the parts (`cause`) that change it on their own.

    The job must have run all days.  `side` tells whether the final data adds the row or
    drops it; a row that no single part changes has the cause 'several'.
    """
    store = job.store
    last = store.manifest()
    days = [dt.date.fromisoformat(d) for d in last.days]
    final = job.warehouse(last)
    restated = stored(set_difference(fraud_report(final), store.report(), "added", "dropped"), "restated")
    states = {d: (job.warehouse(store.manifest(last.day_states[d.isoformat()]), d), job.warehouse(last, d)) for d in days}
    again = _judged_again(states, cards_near(restated, final)).withColumn("side", F.lit(None).cast("string"))
    wanted = restated.select(*REPORT_COLUMNS, F.explode(F.array(*map(F.lit, PARTS))).alias("part"), "side")
    told = wanted.unionByName(again).groupBy(*REPORT_COLUMNS, "part").agg(
        F.max("side").alias("side"), F.bool_or(F.col("side").isNull()).alias("reported")).where("side is not null")
    causes = F.collect_list(F.when(F.col("reported") == (F.col("side") == "added"), F.col("part")))  # one per part at most
    return told.groupBy(*REPORT_COLUMNS, "side").agg(causes.alias("causes")).select(
        *REPORT_COLUMNS, "side",
        F.explode(F.when(F.size("causes") > 0, F.col("causes")).otherwise(F.array(F.lit("several")))).alias("cause"))


def cards_near(restated: DataFrame, final: Warehouse) -> DataFrame:
    """Cards that restated rows can come from, with the hour (`_hour`) of the row and the one before.

    Histories keep every version, so the final ones tell each owner that a card had in an earlier state.
    """
    told = restated.select("event_dt", F.col("passport").alias("_p"), F.col("fio").alias("_f"), F.col("phone").alias("_t")).distinct()
    clients = final.clients.select("client_id", "passport_num", "phone", full_name(
        F.col("last_name"), F.col("first_name"), F.col("patronymic")).alias("fio")).distinct()
    named = clients.join(told, F.col("passport_num").eqNullSafe(F.col("_p")) & F.col("fio").eqNullSafe(F.col("_f"))
                         & F.col("phone").eqNullSafe(F.col("_t"))).select(F.col("client_id").alias("client"), "event_dt").distinct()
    accounts = final.accounts.select("account_num", "client").distinct().join(named, "client").select("account_num", "event_dt").distinct()
    cards = final.cards.select("card_num", "account_num").distinct().join(accounts, "account_num")
    hour = _hour("event_dt")
    return stored(cards.select("card_num", F.explode(F.array(hour, hour - 1)).alias("_hour")).distinct(), "near")


def _hour(column: str) -> Column:
    return F.floor(epoch_seconds(F.col(column)) / HOUR)


def _judged_again(states: dict[dt.date, tuple[Warehouse, Warehouse]], near: DataFrame) -> DataFrame:
    """Report rows of the given cards and hours, for each day with each part of its warehouse in the final state."""
    marks = {(day, part): f"{n:0{MARK}}" for n, (day, part) in enumerate((d, p) for d in states for p in PARTS)}

    def side_by_side(table: str, only: Callable[[DataFrame], DataFrame]) -> DataFrame:
        pieces = []
        for day, (then, final) in states.items():
            own = [F.lit(marks[day, p]) for p, t in PARTS.items() if t != table]
            changed = [F.lit(marks[day, p]) for p, t in PARTS.items() if t == table]
            pieces += [getattr(then, table).withColumn("_marks", F.array(*own)),
                       getattr(final, table).withColumn("_marks", F.array(*changed))]
        rows = only(reduce(DataFrame.unionByName, pieces)).withColumn("_mark", F.explode("_marks"))
        return stored(rows.withColumns({k: F.concat("_mark", k) for k in KEYS[table]}).drop("_mark", "_marks"), table)

    fact = side_by_side("fact", lambda ops: ops.withColumn("_hour", _hour("trans_date")).join(near, ["card_num", "_hour"], "left_semi").drop("_hour"))

    def reached(rows: DataFrame, column: str, key: str) -> Callable[[DataFrame], DataFrame]:
        keys = stored(rows.select(unmarked(column).alias(key)).distinct(), "keys")
        return lambda table: table.join(keys, key, "left_semi")

    cards = side_by_side("cards", reached(fact, "card_num", "card_num"))
    accounts = side_by_side("accounts", reached(cards, "account_num", "account_num"))
    clients = side_by_side("clients", reached(accounts, "client", "client_id"))
    together = Warehouse(
        fact=fact, cards=cards, accounts=accounts, clients=clients,
        terminals=side_by_side("terminals", reached(fact, "terminal", "terminal_id")),
        blacklist=side_by_side("blacklist", reached(clients, "passport_num", "passport_num")),
        days=fact.sparkSession.createDataFrame([(d,) for d in states], "report_dt date"))
    names = fact.sparkSession.createDataFrame([(m, d, p) for (d, p), m in marks.items()], "_mark string, report_dt date, part string")
    found = fraud_events(together, keep=("card_num",)).withColumn("_mark", F.substring("card_num", 1, MARK))
    return found.join(F.broadcast(names), ["_mark", "report_dt"]).withColumn(  # a row per day and part
        "passport", unmarked("passport")).select(*REPORT_COLUMNS, "part").distinct()


def unmarked(column: str) -> Column:
    return F.substr(column, F.lit(MARK + 1))
