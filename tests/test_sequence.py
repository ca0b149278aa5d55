"""Neighbours of operations across time buckets, and what a day's report reads."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerwatch.operators.analytics import band_join
from ledgerwatch.operators.sequence import in_buckets, previous_row, recent_predecessors
from ledgerwatch.plans.daily import FACT_SCHEMA, DailyJob, WarehouseStore
from ledgerwatch.sources.tables import Inputs

HOUR = 3600
START = dt.datetime(1969, 12, 31)  # also times before 1970


def test_few_rows_are_copied_as_context(spark):
    rows = spark.createDataFrame([(START + dt.timedelta(minutes=10 * i),) for i in range(6 * 48)], "at timestamp_ntz")
    copies = in_buckets(rows, "at", HOUR).where("not _own").count()
    assert 0 < copies <= rows.count() / 4


def test_predecessors_within_the_horizon_are_exact(spark):
    rng = random.Random(5)
    times = sorted(rng.sample(range(0, 3 * 86400, 60), 400)) + [3 * 86400 + 6 * HOUR - HOUR, 3 * 86400 + 6 * HOUR]
    rows = [("c", START + dt.timedelta(seconds=s), f"{i:04d}") for i, s in enumerate(times)]
    df = spark.createDataFrame(rows, "card string, at timestamp_ntz, id string")
    got = {r["id"]: (r["_p1"], r["_p2"]) for r in recent_predecessors(df, ["card"], "at", "id", HOUR, 2, ["id", "at"]).collect()}
    assert len(got) == len(rows)
    for i, (_, at, name) in enumerate(rows):
        for n in (1, 2):
            if i >= n and at - rows[i - n][1] <= dt.timedelta(hours=1):
                assert got[name][n - 1]["id"] == rows[i - n][2]


def test_a_days_report_reads_one_hour_of_the_day_before(spark, small, tmp_path):
    job = DailyJob(spark, Inputs.read(spark, small), WarehouseStore(spark, str(tmp_path / "store")), ("transactions",))
    day = job.days()[1]
    job.run(job.days()[:2])
    m = job.store.manifest()
    since = dt.datetime.combine(day, dt.time()) - dt.timedelta(hours=1)
    read = job.warehouse(m, day).fact
    assert read.agg(F.min("trans_date")).first()[0] >= since
    loaded = job.store.fact(m, FACT_SCHEMA).where(F.to_date("trans_date") <= day)
    assert read.count() == loaded.where(F.col("trans_date") >= F.lit(str(since)).cast("timestamp_ntz")).count()


def test_pairs_are_compared_without_interval_arithmetic(spark, capsys):
    fact = spark.createDataFrame([
        ("1", START, "c", "PAYMENT", None, "REJECT", "t", None),
        ("2", START + dt.timedelta(minutes=20), "c", "PAYMENT", None, "SUCCESS", "t", None),
        ("3", START + dt.timedelta(minutes=20, seconds=1), "c", "PAYMENT", None, "SUCCESS", "t", None)], FACT_SCHEMA)
    pairs = band_join(fact)
    assert {(r["anchor_id"], r["trans_id"]) for r in pairs.collect()} == {("2", "1"), ("2", "2"), ("3", "2"), ("3", "3")}
    pairs.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert joins and not any("INTERVAL" in line for line in joins)


def test_values_of_earlier_rows_are_not_shuffled_twice(spark, capsys):
    rows = spark.range(3).select(F.lit("c").alias("card"), F.lit(START).cast("timestamp_ntz").alias("at"), F.col("id").alias("amt"))
    recent_predecessors(rows, ["card"], "at", "amt", HOUR, 1, ["amt", "at"]).explain()
    plan = capsys.readouterr().out
    assert "struct(" not in plan[plan.index("Exchange"):]


def test_previous_row_at_any_distance_shuffles_the_rows_once(spark, capsys):
    rng = random.Random(7)
    times = {card: sorted(rng.sample(range(0, 9 * 86400, 600), 12)) for card in ("a", "b")}  # some days hold no row
    rows = [(card, START + dt.timedelta(seconds=s), f"{i:02}") for card, found in times.items() for i, s in enumerate(found)]
    got = previous_row(spark.createDataFrame(rows, "card string, at timestamp_ntz, id string"), "card", "at", "id", ["id", "at"])
    before = {(r["card"], r["id"]): (r["_prev"]["id"], r["_prev"]["at"]) for r in got.collect()}
    assert before == {(card, name): rows[n - 1][:0:-1] if name != "00" else (None, None) for n, (card, _, name) in enumerate(rows)}
    got.explain()
    assert "ReusedExchange" in capsys.readouterr().out
