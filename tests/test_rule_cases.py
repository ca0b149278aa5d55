"""Rule edge cases on a hand-made warehouse: one client, one account, two cards."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import analytics as A
from ledgerwatch.operators import rules as R
from ledgerwatch.plans.daily import REPORT_SCHEMA
from ledgerwatch.plans.restatement import cards_near
from ledgerwatch.plans.warehouse import Warehouse

T = dt.datetime
OPEN = T(9999, 12, 31)
D = dt.date(2026, 3, 1)
FACT = ("trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, amt decimal(18,2), "
        "oper_result string, terminal string, load_date date")


def _wh(spark, ops, valid_to=dt.date(2030, 1, 1), passport_to=dt.date(2030, 1, 1), listed=()):
    # made-up owner: client k1 with account acc1 and cards c1, c2; terminals in two towns
    fact = spark.createDataFrame(
        [(f"{i:04d}", t, card, typ, Decimal(amt), res, term, D) for i, (t, card, typ, amt, res, term) in enumerate(ops)],
        FACT)
    hist = "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"
    return Warehouse(
        fact=fact,
        blacklist=spark.createDataFrame([(p, D, D) for p in listed], "passport_num string, entry_dt date, load_date date"),
        terminals=spark.createDataFrame(
            [("A1", "ATM", "North", "x", T(2026, 1, 1), OPEN, "N"), ("A2", "ATM", "South", "y", T(2026, 1, 1), OPEN, "N")],
            f"terminal_id string, terminal_type string, terminal_city string, terminal_address string, {hist}"),
        cards=spark.createDataFrame([("c1", "acc1", T(2026, 1, 1), OPEN, "N"), ("c2", "acc1", T(2026, 1, 1), OPEN, "N")],
                                    f"card_num string, account_num string, {hist}"),
        accounts=spark.createDataFrame([("acc1", valid_to, "k1", T(2026, 1, 1), OPEN, "N")],
                                       f"account_num string, valid_to date, client string, {hist}"),
        clients=spark.createDataFrame(
            [("k1", "Last", "First", None, dt.date(1990, 1, 1), "1111 222222", passport_to, "+70000000000",
              T(2026, 1, 1), OPEN, "N")],
            "client_id string, last_name string, first_name string, patronymic string, date_of_birth date, "
            f"passport_num string, passport_valid_to date, phone string, {hist}"),
        days=spark.createDataFrame([(D,), (dt.date(2026, 3, 2),)], "report_dt date"),
    )


def _events(df):
    return sorted((r["event_dt"], r["event_type"], r["report_dt"]) for r in df.collect())


def test_rule3_exactly_one_hour_counts_and_more_does_not(spark):
    ops = [
        (T(2026, 3, 1, 10, 0), "c1", "PAYMENT", "10", "SUCCESS", "A1"),
        (T(2026, 3, 1, 11, 0), "c1", "PAYMENT", "10", "SUCCESS", "A2"),      # 1 h later, other town
        (T(2026, 3, 1, 12, 0, 1), "c1", "PAYMENT", "10", "SUCCESS", "A1"),   # 1 h 1 s later
        (T(2026, 3, 1, 23, 30), "c2", "PAYMENT", "10", "REJECT", "A1"),
        (T(2026, 3, 2, 0, 10), "c2", "PAYMENT", "10", "SUCCESS", "A2"),      # previous one lies the day before
    ]
    got = _events(R.rule3_two_cities(_wh(spark, ops)))
    assert got == [(T(2026, 3, 1, 11, 0), "3", D), (T(2026, 3, 2, 0, 10), "3", dt.date(2026, 3, 2))]


@pytest.mark.parametrize(
    "amounts,results,gap_min,hit",
    [
        (["40", "30", "20", "10"], ["REJECT", "REJECT", "REJECT", "SUCCESS"], 5, True),
        (["40", "30", "30", "10"], ["REJECT", "REJECT", "REJECT", "SUCCESS"], 5, False),    # equal amounts
        (["40", "30", "20", "10"], ["REJECT", "REJECT", "REJECT", "SUCCESS"], 7, False),    # 21 minutes
        (["40", "30", "20", "10"], ["REJECT", "SUCCESS", "REJECT", "SUCCESS"], 5, False),   # success inside
        (["30", "20", "10"], ["REJECT", "REJECT", "SUCCESS"], 5, False),                    # only two rejects
    ],
)
def test_rule4_runs(spark, amounts, results, gap_min, hit):
    start = T(2026, 3, 1, 9, 0)
    ops = [(start + dt.timedelta(minutes=gap_min * i), "c1", "PAYMENT", a, r, "A1")
           for i, (a, r) in enumerate(zip(amounts, results))]
    ops.append((start + dt.timedelta(minutes=1), "c1", "DEPOSIT", "999", "REJECT", "A1"))  # other types break nothing
    got = _events(R.rule4_amount_probe(_wh(spark, ops)))
    assert (len(got) == 1) is hit
    if hit:
        assert got[0][0] == ops[len(amounts) - 1][0]


def test_rules_1_and_2_and_name_without_patronymic(spark):
    ops = [(T(2026, 3, 1, 0, 0), "c1", "PAYMENT", "10", "SUCCESS", "A1")]
    wh = _wh(spark, ops, valid_to=dt.date(2026, 2, 1), passport_to=dt.date(2026, 2, 28))
    rows = R.rule1_passport(wh).unionByName(R.rule2_contract(wh)).collect()
    assert sorted(r["event_type"] for r in rows) == ["1", "2"]
    assert {r["fio"] for r in rows} == {"Last First"}
    # the observed form keeps a null name when a part is null; the midnight row also belongs to
    # the day before, which is no report day here
    obs = R.rule2_contract_observed(wh).collect()
    assert sorted(r["report_dt"] for r in obs) == [D]
    assert {r["fio"] for r in obs} == {None}


@pytest.mark.parametrize(
    "valid_to,passport_to,listed",
    [
        (dt.date(2026, 2, 1), dt.date(2026, 2, 28), ()),          # both rules
        (dt.date(2026, 2, 1), dt.date(2030, 1, 1), ()),           # contract only
        (dt.date(2030, 1, 1), dt.date(2030, 1, 1), ("1111 222222",)),  # blacklist only
        (dt.date(2030, 1, 1), None, ()),                          # unknown passport end: neither
    ],
)
def test_one_owner_join_equals_rules_1_and_2(spark, valid_to, passport_to, listed):
    ops = [(T(2026, 3, 1, 0, 0), "c1", "PAYMENT", "10", "SUCCESS", "A1"),
           (T(2026, 3, 2, 8, 0), "c2", "WITHDRAW", "20", "REJECT", "A2")]
    wh = _wh(spark, ops, valid_to=valid_to, passport_to=passport_to, listed=listed)
    want = sorted(map(tuple, R.rule1_passport(wh).unionByName(R.rule2_contract(wh)).collect()))
    assert sorted(map(tuple, R.owner_rules(wh).collect())) == want


def test_blacklisted_passport(spark):
    ops = [(T(2026, 3, 1, 10, 0), "c1", "PAYMENT", "10", "SUCCESS", "A1")]
    assert len(R.rule1_passport(_wh(spark, ops, listed=["1111 222222"])).collect()) == 1
    assert len(R.rule1_passport(_wh(spark, ops, listed=["9999 000000"])).collect()) == 0


def test_band_join_and_candidates_include_ties(spark):
    base = T(2026, 3, 1, 9, 0)
    ops = [(base, "c1", "PAYMENT", "40", "REJECT", "A1"),
           (base + dt.timedelta(minutes=19, seconds=59), "c1", "PAYMENT", "30", "REJECT", "A1"),
           (base + dt.timedelta(minutes=20), "c1", "WITHDRAW", "20", "REJECT", "A1"),
           (base + dt.timedelta(minutes=20), "c1", "PAYMENT", "10", "SUCCESS", "A1")]
    wh = _wh(spark, ops)
    pairs = A.band_join(wh.fact).collect()
    assert len(pairs) == 4
    cands = A.probe_candidates(wh.fact).collect()
    assert [(r["anchor_id"], r["rejects"]) for r in cands] == [("0003", 3)]


def test_observed_owner_versions_that_say_the_same_count_once(spark):
    wh = _wh(spark, [(T(2026, 3, 1, 10, 0), "c1", "PAYMENT", "10", "SUCCESS", "A1")], valid_to=dt.date(2026, 1, 31), listed=["1111 222222"])
    wh = replace(wh, accounts=wh.accounts.union(wh.accounts), clients=wh.clients.union(wh.clients))
    assert R.card_owner_any_version(wh.fact, wh).count() == 1
    assert _events(R.owner_rules_observed(wh)) == [(T(2026, 3, 1, 10, 0), kind, D) for kind in "12"]


def test_report_rows_are_made_distinct_once(spark, capsys):
    wh = _wh(spark, [(T(2026, 3, 1, 10, 0), "c1", "PAYMENT", "10", "SUCCESS", "A1")] * 2, listed=["1111 222222"])
    report = R.fraud_report(wh)
    report.explain()
    assert capsys.readouterr().out.count("HashAggregate(") == 2  # before the shuffle and after it
    assert _events(report) == [(T(2026, 3, 1, 10, 0), "1", D)]


def test_all_rules_share_one_sorted_run_of_operations(spark, capsys):
    at = lambda minute: T(2026, 3, 1, 10, minute)
    ops = [
        (at(0), "c1", "PAYMENT", "40", "REJECT", "A1"),
        (at(1), "c1", "DEPOSIT", "99", "SUCCESS", "A1"),   # not a probe: passed over
        (at(2), "c1", "PAYMENT", "30", "REJECT", "X9"),    # unknown terminal: passed over by the other rule
        (at(3), "c1", "WITHDRAW", "20", "REJECT", "A3"),   # a terminal without a city
        (at(4), "c1", "PAYMENT", "10", "SUCCESS", "A2"),   # ends the probe; the place before is unknown
        (at(5), "c1", "PAYMENT", "50", "REJECT", "X9"),
        (at(6), "c1", "PAYMENT", "5", "SUCCESS", "A1"),    # other town than A2
        (at(0), "c2", "PAYMENT", "40", "REJECT", "A1"),
        (at(1), "c2", "PAYMENT", "30", "REJECT", "A1"),
        (at(2), "c2", "PAYMENT", "20", "SUCCESS", "A1"),   # breaks the series
        (at(3), "c2", "PAYMENT", "10", "SUCCESS", "A1"),
    ]
    wh = _wh(spark, ops)
    nowhere = wh.terminals.where("terminal_id = 'A1'").withColumns({"terminal_id": F.lit("A3"), "terminal_city": F.lit(None).cast("string")})
    wh = replace(wh, terminals=wh.terminals.union(nowhere))
    report = R.fraud_report(wh)
    assert _events(report) == [(at(4), "4", D), (at(6), "3", D)]
    assert _events(report) == _events(R.rule3_two_cities(wh).union(R.rule4_amount_probe(wh)))
    capsys.readouterr()
    R.fraud_report(wh).explain()
    assert capsys.readouterr().out.count("Window ") == 1


def test_only_cards_of_the_clients_in_restated_rows_are_judged_again(spark):
    wh = _wh(spark, [])
    # made-up second client, whose card may be used at the same time
    other = {"client_id": F.lit("k2"), "passport_num": F.lit(None).cast("string")}
    wh = replace(
        wh, clients=wh.clients.union(wh.clients.withColumns(other)),
        accounts=wh.accounts.union(wh.accounts.withColumns({"account_num": F.lit("acc2"), "client": F.lit("k2")})),
        cards=wh.cards.union(wh.cards.where("card_num = 'c1'").withColumns({"card_num": F.lit("c3"), "account_num": F.lit("acc2")})))

    def near(passport):
        row = (T(1970, 1, 1, 5, 30), passport, "Last First", "+70000000000", "1", D, "added")
        restated = spark.createDataFrame([row], f"{REPORT_SCHEMA}, side string")
        return sorted(map(tuple, cards_near(restated, wh).collect()))

    assert near("1111 222222") == [("c1", 4), ("c1", 5), ("c2", 4), ("c2", 5)]
    assert near(None) == [("c3", 4), ("c3", 5)]
