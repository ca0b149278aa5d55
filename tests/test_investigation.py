"""Case files, source reconciliation and the takeover of an old history."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import history as H
from ledgerwatch.operators.cases import case_operations, probe_cases, two_cities_cases
from ledgerwatch.operators.reconciliation import reconciled
from ledgerwatch.operators.rules import rule3_two_cities, rule4_amount_probe
from ledgerwatch.operators.takeover import taken_over
from ledgerwatch.plans.catalog import _observed_cards
from ledgerwatch.plans.warehouse import build_warehouse
from ledgerwatch.sources.tables import Inputs

T = dt.datetime


@pytest.fixture(scope="module")
def wh(spark, small):
    return build_warehouse(Inputs.read(spark, small)).materialized()


def _probes(ops):
    """Runs before each success, one operation after the other."""
    found = []
    for i, e in enumerate(ops):
        if e["oper_result"] != "SUCCESS":
            continue
        run = [e]
        for o in reversed(ops[:i]):
            if (o["oper_result"] != "REJECT" or not o["amt"] > run[0]["amt"]
                    or e["trans_date"] - o["trans_date"] > dt.timedelta(minutes=20)):
                break
            run.insert(0, o)
        if len(run) > 3:
            found += [(e["trans_id"], n, o["trans_id"]) for n, o in enumerate(run, 1)]
    return found


def test_probe_runs_equal_a_step_by_step_search(wh):
    cards = defaultdict(list)
    for r in wh.fact.where(F.col("oper_type").isin("PAYMENT", "WITHDRAW")).orderBy("trans_date", "trans_id").collect():
        cards[r["card_num"]].append(r)
    want = sorted(p for ops in cards.values() for p in _probes(ops))
    got = sorted((r["event_id"], r["step"], r["trans_id"]) for r in probe_cases(wh).collect())
    assert got == want and max(n for _, n, _ in want) >= 4


def test_long_runs_are_cut_by_time_only(spark, wh):
    # made-up operations: ten falling rejections a minute apart over a bucket's edge, then a success
    start = T(2026, 3, 1, 9, 55)
    rows = [(f"{i:02}", "c", "P1", start + dt.timedelta(minutes=i * 2.5), "PAYMENT", 100 - i, "REJECT") for i in range(10)]
    rows.append(("10", "c", "P1", start + dt.timedelta(minutes=25), "PAYMENT", 5, "SUCCESS"))
    ops = spark.createDataFrame(
        rows, "trans_id string, card_num string, terminal string, trans_date timestamp_ntz, oper_type string, amt int, oper_result string")
    got = sorted((r["step"], r["trans_id"]) for r in probe_cases(replace(wh, fact=ops)).collect())
    assert got == [(n, f"{n + 1:02}") for n in range(1, 10)]  # 20 minutes back, the limit included


def test_cases_belong_to_the_reported_events(wh):
    cases = case_operations(wh).collect()
    events = defaultdict(list)
    for r in cases:
        events[r["event_type"], r["event_id"]].append(r)
    for (_, event_id), steps in events.items():
        steps.sort(key=lambda r: r["step"])
        assert [r["step"] for r in steps] == list(range(1, len(steps) + 1)) and steps[-1]["trans_id"] == event_id
    for kind, rule in (("3", rule3_two_cities), ("4", rule4_amount_probe)):
        told = {r["event_dt"] for r in rule(wh).collect()}
        assert told == {steps[-1]["trans_date"] for (k, _), steps in events.items() if k == kind} and told
    assert two_cities_cases(wh).where("step = 1 and terminal_city is null").count() == 0


def test_reconciliation_names_every_difference(spark):
    # made-up accounts: agreeing, stale, missing, extra, deleted but back, repeated with one right row
    last, before = T(2026, 3, 3, 20, 5), T(2026, 3, 2, 20, 5)
    pulls = [("same", None, "c1", last), ("stale", dt.date(2027, 1, 1), "c1", last), ("missing", None, "c1", last),
             ("back", None, "c1", last), ("twice", None, "c1", last), ("twice", None, "c2", last),
             ("same", None, "c1", last), ("extra", None, "c1", before), (None, None, "c1", last)]
    source = spark.createDataFrame(pulls, "account_num string, valid_to date, client string, pulled_at timestamp_ntz")
    end = T(9999, 12, 31)
    hist = [("same", None, "c1", end, "N"), ("stale", None, "c1", end, "N"), ("extra", None, "c1", end, "N"),
            ("back", None, "c1", end, "Y"), ("twice", None, "c2", end, "N"), ("missing", None, "c1", last, "N")]
    stored = spark.createDataFrame(hist, "account_num string, valid_to date, client string, effective_to timestamp_ntz, deleted_flg string")
    want = {("accounts", "stale", "stale"), ("accounts", "missing", "missing"), ("accounts", "extra", "extra"),
            ("accounts", "back", "missing")}
    for ranges in (1, 65_536):
        assert {tuple(r) for r in reconciled(stored, source, H.ACCOUNTS, ranges).collect()} == want
    assert reconciled(stored.limit(0), source.limit(0), H.ACCOUNTS).count() == 0


def test_takeover_cases(spark):
    # made-up old versions: overlapping, inverted, without an end, deleted but back at the source
    p = T(2026, 3, 3, 20, 5)
    old = [("a", "1", T(2026, 1, 1), T(2026, 2, 1), "N"), ("a", "2", T(2026, 1, 1), None, "N"),
           ("a", "9", T(2026, 3, 1), T(2026, 2, 1), "N"),
           ("b", "1", T(2026, 1, 1), T(2026, 2, 1), "N"), ("b", "1", T(2026, 2, 2), T(9999, 12, 31), "Y"),
           ("c", "1", T(2026, 1, 1), T(9999, 12, 31), "N")]
    hist = spark.createDataFrame(
        old, "card_num string, account_num string, effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string")
    source = spark.createDataFrame(
        [("a", "2", T(2026, 1, 1), None, p), ("b", "3", T(2026, 1, 1), None, p), ("b", "4", T(2026, 1, 2), None, p)],
        "card_num string, account_num string, create_dt timestamp_ntz, update_dt timestamp_ntz, pulled_at timestamp_ntz")
    got = sorted(tuple(r) for r in H.as_text(taken_over(hist, source, H.CARDS), H.CARDS).collect())
    end = "9999-12-31 00:00:00"
    assert got == [
        ("a", "1", "2026-01-01 00:00:00", "2026-02-01 00:00:00", "N"), ("a", "2", "2026-02-01 00:00:01", end, "N"),
        ("b", "1", "2026-01-01 00:00:00", "2026-02-01 00:00:00", "N"),
        ("b", "1", "2026-02-01 00:00:01", "2026-03-03 20:04:59", "Y"), ("b", "4", "2026-03-03 20:05:00", end, "N"),
        ("c", "1", "2026-01-01 00:00:00", "2026-03-03 20:04:59", "N"), ("c", "1", "2026-03-03 20:05:00", end, "Y"),
    ]


def test_taken_over_history_is_sound_and_agrees_with_the_source(spark, odd):
    pulls = Inputs.read(spark, odd).cards
    hist = taken_over(_observed_cards(spark, pulls), H.card_rows(pulls), H.CARDS).cache()
    assert hist.count() > 0 and H.integrity_problems(hist, H.CARDS).count() == 0
    assert reconciled(hist, H.card_rows(pulls), H.CARDS).where("problem != 'missing'").count() == 0
