"""The warehouse as a set of DataFrames, built from the raw inputs in one pass.

`build_warehouse(inputs, as_of)` gives the state the daily job reaches after
the deliveries and pulls up to `as_of` (all of them when None): the two facts
and the four type-2 histories, each rebuilt from all runs at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import delivery_date, delivery_kind, moment
from ..operators import facts
from ..operators import history as H
from ..sources.session import new_store_path
from ..sources.tables import Inputs

KINDS = ("transactions", "terminals", "passport_blacklist")
TABLE_NAMES = ("fact", "blacklist", "terminals", "cards", "accounts", "clients", "days")


@dataclass(frozen=True)
class Warehouse:
    fact: DataFrame
    blacklist: DataFrame
    terminals: DataFrame
    cards: DataFrame
    accounts: DataFrame
    clients: DataFrame
    days: DataFrame  # report_dt: the delivery dates reports are made for

    def with_days(self, days: DataFrame) -> "Warehouse":
        return replace(self, days=days)

    def for_day(self, day: dt.date) -> "Warehouse":
        """What the report of one day reads: no rule looks back further than an hour."""
        since, until = moment(dt.datetime.combine(day, dt.time())), moment(dt.datetime.combine(day, dt.time.max))
        since = since - F.expr("INTERVAL 1 HOUR")

        def valid(hist: DataFrame) -> DataFrame:
            return hist.where((F.col("effective_from") <= until) & (F.col("effective_to") >= since))

        return replace(
            self,
            fact=self.fact.where(F.col("trans_date").between(since, until)),
            terminals=valid(self.terminals), cards=valid(self.cards),
            accounts=valid(self.accounts), clients=valid(self.clients),
            days=self.fact.sparkSession.createDataFrame([(day,)], "report_dt date"),
        )

    def materialized(self, *names: str) -> "Warehouse":
        """The same warehouse with every table, or those named, computed once and written
        as Parquet under the shared checkpoint folder, so that jobs reading a table several
        times (the four rules share the histories) do not derive it again.  The size of a
        written table is known, so a small one is sent to the operations, not they to it."""
        names = names or TABLE_NAMES
        spark = self.fact.sparkSession
        root = new_store_path(spark, "warehouse")

        def write(name: str) -> None:
            getattr(self, name).write.parquet(f"{root}/{name}")

        # the tables are independent: submit their jobs together
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            list(pool.map(write, names))
        return replace(self, **{name: spark.read.parquet(f"{root}/{name}") for name in names})


def delivered_files(inputs: Inputs) -> DataFrame:
    """Distinct delivered file names with their kind and delivery date."""
    names = inputs.files or (
        inputs.tx.select("file_name")
        .unionByName(inputs.terminals.select("file_name"))
        .unionByName(inputs.blacklist.select("file_name"))
    )
    # Tied to the count, filters on kind and date read each name once, not once per delivered row.
    once = lambda value: F.when(F.col("_rows") > 0, value)
    return names.groupBy("file_name").agg(F.count("*").alias("_rows")).select(
        "file_name",
        once(delivery_kind(F.col("file_name"))).alias("kind"),
        once(delivery_date(F.col("file_name"))).alias("delivery_date"),
    )


def complete_days(inputs: Inputs) -> DataFrame:
    """Delivery dates for which all three kinds of file exist (report_dt)."""
    files = delivered_files(inputs).filter(F.col("kind").isin(*KINDS))
    return (
        files.groupBy("delivery_date")
        .agg(F.countDistinct("kind").alias("n"))
        .filter(F.col("n") == len(KINDS))
        .select(F.col("delivery_date").alias("report_dt"))
    )


def _only(inputs: Inputs, wanted: Callable[[Column], Column]) -> Inputs:
    """Inputs restricted to the deliveries and pulls of the wanted dates."""

    def by_file(df: DataFrame) -> DataFrame:
        return df.filter(wanted(delivery_date(F.col("file_name"))))

    def by_pull(df: DataFrame) -> DataFrame:
        return df.filter(wanted(F.to_date("pulled_at")))

    return replace(
        inputs,
        tx=by_file(inputs.tx),
        terminals=by_file(inputs.terminals),
        blacklist=by_file(inputs.blacklist),
        cards=by_pull(inputs.cards),
        accounts=by_pull(inputs.accounts),
        clients=by_pull(inputs.clients),
        files=inputs.files and by_file(inputs.files),
    )


def inputs_as_of(inputs: Inputs, as_of: dt.date) -> Inputs:
    """Inputs restricted to deliveries dated and pulls taken on or before `as_of`."""
    return _only(inputs, lambda day: day <= F.lit(as_of))


def inputs_of_days(inputs: Inputs, days: list[dt.date]) -> Inputs:
    """Inputs restricted to the deliveries and pulls of some days."""
    return _only(inputs, lambda day: day.isin(*days))


def build_warehouse(inputs: Inputs, as_of: dt.date | None = None) -> Warehouse:
    src = inputs if as_of is None else inputs_as_of(inputs, as_of)
    return Warehouse(
        fact=facts.load_transactions(src.tx),
        blacklist=facts.load_blacklist(src.blacklist),
        terminals=H.rebuild_terminals(src.terminals),
        cards=H.rebuild_cdc(src.cards, H.CARDS),
        accounts=H.rebuild_cdc(src.accounts, H.ACCOUNTS),
        clients=H.rebuild_cdc(src.clients, H.CLIENTS),
        days=complete_days(src),
    )
