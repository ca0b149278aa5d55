"""Alerts kept in line with everything that has arrived: raised, and withdrawn when no longer true.

Operations, terminal files, blacklists and source pulls land in a folder each.  What
arrived for one day is merged together and then judged.  Only what it can change is
judged again: for each card, the events from the first new operation, changed terminal,
or changed owner on.  So a day's work follows the size of the day, not of the history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history as H
from ..operators.rules import REPORT_COLUMNS, fraud_events
from ..plans.warehouse import Warehouse
from ..sources.session import stored
from . import intake

ALERT_SCHEMA = (
    "card_num string, event_dt timestamp_ntz, passport string, fio string, phone string, event_type string, report_dt date"
)
ALERT_COLUMNS = ("card_num", *REPORT_COLUMNS)
SOURCES = {"cards": intake.CardHistoryStream, "accounts": intake.AccountHistoryStream, "clients": intake.ClientHistoryStream}
FILES = {"transactions": intake.TransactionIntake, "terminals": intake.TerminalHistoryStream, "blacklist": intake.BlacklistIntake}


def feeds(kinds: Sequence[str]) -> list[str]:
    """The folders that the chosen rules read."""
    optional = {"terminals": "3", "blacklist": "1"}  # and the rule that reads them
    return [*(name for name in FILES if name not in optional or optional[name] in kinds), *SOURCES]


class AlertStream:
    """Alerts of the chosen rules over the landing folders `source/<feed>`.

    `alerts` is a log: `change` is 1 where an alert is raised and -1 where it is
    withdrawn.  A step counts once `judged` names it, and a stopped one is done again,
    so a restart neither loses nor repeats a change.  Report days are the dates for
    which every kind of file that the rules read has arrived.
    """

    def __init__(self, spark: SparkSession, source: str, root: str, kinds: Sequence[str] = ("1", "2", "3", "4")):
        self.spark, self.kinds = spark, tuple(kinds)
        start = lambda name: (FILES | SOURCES)[name](spark, f"{source.rstrip('/')}/{name}", f"{root.rstrip('/')}/{name}")
        names = feeds(self.kinds)
        self.feeds: dict[str, intake._Intake] = dict(zip(names, self._together(start, names), strict=True))
        self.alerts = intake.BatchSink(spark, f"{root.rstrip('/')}/alerts", f"{ALERT_SCHEMA}, change int")
        self._last: tuple[dict[str, int], Warehouse] | None = None
        self.judged = intake.BatchSink(spark, f"{root.rstrip('/')}/judged", "feed string, steps int")

    @staticmethod
    def _together(job, items) -> list:
        with ThreadPoolExecutor(max_workers=len(FILES | SOURCES)) as pool:
            return list(pool.map(job, items))

    def run(self) -> DataFrame:
        """Take in what has arrived, day by day; returns the standing alerts."""
        waiting = {name: feed.steps() for name, feed in self.feeds.items()}
        times = dict(zip(waiting, self._together(lambda steps: next(steps, None), waiting.values()), strict=True))
        self.judge()  # an earlier run may have stopped before it judged what it had merged
        while due := [at.date() for at in times.values() if at]:
            merge = partial(_merge_day, day=min(due))
            times = dict(zip(times, self._together(lambda name: merge(waiting[name], times[name]), list(times)), strict=True))
            self.judge()
        return self.standing().select(*REPORT_COLUMNS).distinct()

    def standing(self, before: int | None = None) -> DataFrame:
        """Alerts raised and not withdrawn by the judged steps."""
        if before is None:
            before = self._judged_before()[0]
        changes = self.alerts.read(before=before).groupBy(*ALERT_COLUMNS).agg(F.sum("change").alias("n"))
        return changes.where("n > 0").drop("n")

    def _judged_before(self) -> tuple[int, dict[str, int]]:
        """The next step, and the merge steps of each feed that the last one took in."""
        rows = self.judged.read().collect()  # a row per feed and day
        last = max((r["batch"] for r in rows), default=-1)
        return last + 1, {name: 0 for name in self.feeds} | {r["feed"]: r["steps"] for r in rows if r["batch"] == last}

    def judge(self) -> None:
        """Log how the alerts change by what was merged since the last step."""
        step, seen = self._judged_before()
        now = dict(zip(self.feeds, self._together(lambda feed: feed.merged_steps(), self.feeds.values()), strict=True))
        if now == seen:
            return
        before = self._last if self._last and self._last[0] == seen else (seen, self._warehouse(seen))
        self._last = now, self._warehouse(now)
        wh = self._last[1]
        new = {f: self.feeds[f].fact.read(before=now[f]).where(F.col("batch") >= seen[f])
               for f in ("transactions", "blacklist") if f in self.feeds}
        touched = stored(self._touched(before[1], wh, **new), "touched")
        recent = wh.fact.join(touched, "card_num").where(
            F.col("trans_date") >= F.col("since") - F.expr("INTERVAL 1 HOUR")).drop("since")  # no rule looks back further
        found = fraud_events(replace(wh, fact=recent), self.kinds, ("card_num",)).distinct()
        both = found.withColumn("change", F.lit(1)).unionByName(self.standing(step).withColumn("change", F.lit(-1)))
        changes = both.join(touched, "card_num").where("event_dt >= since").groupBy(*ALERT_COLUMNS).agg(
            F.sum("change").cast("int").alias("change")).where("change <> 0")
        self.alerts.write(changes, step)
        self.judged.write(self.spark.createDataFrame(list(now.items()), "feed string, steps int"), step)

    def _warehouse(self, steps: dict[str, int]) -> Warehouse:
        """The tables after the given merge steps; those that the rules don't read are empty."""
        def table(name: str) -> DataFrame:
            feed = self.feeds.get(name)
            if isinstance(feed, intake._HistoryStream):
                return feed.history(steps[name])
            if feed is not None:
                return feed.fact.read(before=steps[name]).drop("batch")
            return self.spark.createDataFrame([], EMPTY[name])

        names = ("transactions", "blacklist", "terminals", *SOURCES)
        fact, *others = self._together(table, names)
        days = [self.feeds[f].merged.read(before=steps[f]).select(self.feeds[f].day().alias("report_dt"))
                for f in FILES if f in self.feeds]
        return Warehouse(fact, *others, days=reduce(DataFrame.intersect, days))

    def _touched(self, before: Warehouse, after: Warehouse, transactions: DataFrame, blacklist: DataFrame | None = None,
                 ) -> DataFrame:
        """Cards whose events may differ between two states, and the first time at which they may (`since`).

        `transactions` and `blacklist` are the rows that were added.
        """
        pairs = lambda rows, since="since": rows.select("card_num", F.col(since).alias("since"))
        ops = after.fact
        new_days = after.days.subtract(before.days)
        parts = [
            pairs(transactions, "trans_date"),
            pairs(ops.join(F.broadcast(new_days), F.to_date("trans_date") == F.col("report_dt")), "trans_date"),
            pairs(H.changed_since(before.cards, after.cards, H.CARDS)),
        ]
        if "terminals" in self.feeds:
            moved = H.changed_since(before.terminals, after.terminals, H.TERMINALS)
            parts.append(pairs(ops.join(moved, (F.col("terminal") == F.col("terminal_id")) & (F.col("trans_date") >= F.col("since"))
                                        ).drop("since"), "trans_date"))
        clients = H.changed_since(before.clients, after.clients, H.CLIENTS)
        if blacklist is not None:
            clients = clients.unionByName(after.clients.join(blacklist, "passport_num", "left_semi").select(
                "client_id", F.col("effective_from").alias("since")))
        held = after.accounts.select("account_num", F.col("client").alias("client_id")).distinct()
        accounts = H.changed_since(before.accounts, after.accounts, H.ACCOUNTS).unionByName(
            held.join(clients, "client_id").select("account_num", "since"))
        parts.append(pairs(after.cards.select("card_num", "account_num").distinct().join(accounts, "account_num")))
        return reduce(DataFrame.unionByName, parts).groupBy("card_num").agg(F.min("since").alias("since"))


EMPTY = {
    "blacklist": "passport_num string, entry_dt date, load_date date",
    "terminals": "terminal_id string, terminal_type string, terminal_city string, terminal_address string, "
                 "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string",
}


def _merge_day(steps: Iterator[dt.datetime], at: dt.datetime | None, day: dt.date) -> dt.datetime | None:
    """Merge the deliveries of a feed up to a day; returns the time of the next one."""
    while at and at.date() <= day:
        at = next(steps, None)
    return at
