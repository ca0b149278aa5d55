"""Work that grows with the delivered rows is done once for each row, or once for each file."""

from __future__ import annotations

import datetime as dt
from threading import Barrier

from pyspark.sql import functions as F

from ledgerwatch.operators import facts
from ledgerwatch.operators.rules import REPORT_COLUMNS
from ledgerwatch.plans import catalog
from ledgerwatch.plans.daily import REPORT_SCHEMA
from ledgerwatch.plans.warehouse import complete_days
from ledgerwatch.sources.tables import Inputs

TX = ", ".join(f"{c} string" for c in facts.DELIVERED_COLUMNS)


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def _operation(number: int, time: str = "2026-03-01 10:00:00", file_name: str = "transactions_01032026.txt"):
    return (str(number), time, "10,5", "card", "PAYMENT", "SUCCESS", "A1", file_name)


def test_texts_of_an_operation_are_parsed_once(spark, tmp_path, capsys):
    spark.createDataFrame([_operation(1), _operation(2, "yesterday")], TX).write.parquet(str(tmp_path / "tx"))
    good = facts.good_rows(spark.read.parquet(str(tmp_path / "tx")))
    plan = _plan(good, capsys)
    assert plan.count("RLIKE(trim(transaction_date") == 1 and plan.count("RLIKE(amount") == 1
    assert [(r["trans_id"], r["trans_date"], r["delivery_date"]) for r in good.collect()] == [
        ("1", dt.datetime(2026, 3, 1, 10), dt.date(2026, 3, 1))]


def test_file_names_are_taken_apart_once_per_file(spark, tmp_path, capsys):
    def named(kind: str):
        path = str(tmp_path / kind)
        spark.createDataFrame([(f"{kind}_01032026.txt",)] * 3, "file_name string").write.parquet(path)
        return spark.read.parquet(path)

    none = spark.createDataFrame([], "file_name string")
    days = complete_days(Inputs(named("transactions"), named("terminals"), named("passport_blacklist"), *[none] * 4))
    plan = _plan(days, capsys)
    assert "regexp_extract" in plan and "regexp_extract" not in plan[plan.index("Union"):]
    assert [r[0] for r in days.collect()] == [dt.date(2026, 3, 1)]


def test_outcomes_of_a_file_are_counted_by_id(spark):
    name = "transactions_01032026.txt"
    tx = spark.createDataFrame([_operation(1), _operation(1), _operation(1, "soon"), _operation(2), _operation(3, "soon")], TX)
    inserted = spark.createDataFrame([("1",)], "trans_id string")
    got = facts.rows_by_outcome(tx, facts.refused(tx), inserted).select("file_name", "good", "rejected", "already_loaded")
    assert [tuple(r) for r in got.collect()] == [(name, 3, 2, 1)]


def test_restatement_runs_both_reports_at_the_same_time(spark, monkeypatch):
    both = Barrier(2, timeout=60)

    def report(phone: str):
        def run(spark, folder):
            both.wait()
            return spark.createDataFrame([], REPORT_SCHEMA).unionByName(
                spark.range(1).select(*(F.lit(phone if c == "phone" else None).alias(c) for c in REPORT_COLUMNS)))
        return run

    monkeypatch.setattr(catalog, "daily_run", report("1"))
    monkeypatch.setattr(catalog, "report_backfill", report("2"))
    assert {(r["phone"], r["side"]) for r in catalog.report_restatement(spark, "").collect()} == {("1", "dropped"), ("2", "added")}
