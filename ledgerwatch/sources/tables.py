"""Readers of the raw inputs when they are kept as Parquet tables.

`tx_delivery`, `terminal_delivery` and `blacklist_delivery` hold the rows of the
delivered files (with the delivering `file_name`); `card_pulls`,
`account_pulls` and `client_pulls` hold full reads of the source tables stamped
with `pulled_at`.  Reading goes through `spark.read.parquet`, so filters on
`file_name` / `pulled_at` and column selections reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "tx_delivery",
    "terminal_delivery",
    "blacklist_delivery",
    "card_pulls",
    "account_pulls",
    "client_pulls",
    "fraud_types",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The raw inputs of the warehouse, one DataFrame each."""

    tx: DataFrame
    terminals: DataFrame
    blacklist: DataFrame
    cards: DataFrame
    accounts: DataFrame
    clients: DataFrame
    fraud_types: DataFrame
    #: Names of all delivered files (file_name), where some of them may hold no rows.
    files: DataFrame | None = None

    @staticmethod
    def read(spark: SparkSession, folder: str) -> "Inputs":
        t = {n: read_table(spark, folder, n) for n in TABLES}
        return Inputs(
            tx=t["tx_delivery"],
            terminals=t["terminal_delivery"],
            blacklist=t["blacklist_delivery"],
            cards=t["card_pulls"],
            accounts=t["account_pulls"],
            clients=t["client_pulls"],
            fraud_types=t["fraud_types"],
        )
