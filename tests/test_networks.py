"""Compromised terminals and groups of linked clients, against step-by-step versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from ledgerwatch.operators.components import components
from ledgerwatch.operators.networks import client_links, compromised_terminals, linked_client_groups
from ledgerwatch.operators.rules import fraud_events
from ledgerwatch.plans.warehouse import build_warehouse
from ledgerwatch.sources.tables import Inputs


@pytest.fixture(scope="module")
def wh(spark, small):
    return build_warehouse(Inputs.read(spark, small)).materialized()


@pytest.fixture(scope="module")
def events(wh):
    return fraud_events(wh).collect()


def test_compromised_terminals_equal_a_plain_search(wh, events):
    probed: dict = {}
    for e in events:
        if e["event_type"] == "4":
            probed[e["card_num"]] = min(e["event_dt"], probed.get(e["card_num"], e["event_dt"]))
    users, hit = defaultdict(set), defaultdict(set)
    for o in wh.fact.collect():
        users[o["terminal"]].add(o["card_num"])
        if o["card_num"] in probed and o["trans_date"] < probed[o["card_num"]] - dt.timedelta(minutes=20):
            hit[o["terminal"]].add(o["card_num"])
    want = {(t, len(c), len(users[t]), len(c) / len(users[t])) for t, c in hit.items()}
    assert {tuple(r) for r in compromised_terminals(wh).collect()} == want and want


def _groups(cards, accounts):
    """Clients by group, merging sets until none overlap."""
    sets = [{("c", c), ("a", a)} for c, a in cards] + [{("a", a), ("k", k)} for a, k in accounts]
    merged: list[set] = []
    for s in sets:
        touching = [m for m in merged if m & s]
        merged = [m for m in merged if not m & s] + [s.union(*touching)]
    return [sorted(k for kind, k in m if kind == "k") for m in merged]


def test_linked_groups_equal_merged_sets(wh, events):
    groups = _groups({(r["card_num"], r["account_num"]) for r in wh.cards.collect()},
                     {(r["account_num"], r["client"]) for r in wh.accounts.collect()})
    told = defaultdict(set)
    for e in events:
        told[e["client_id"]].add(e["trans_id"])
    want = set()
    for g in groups:
        total = sum(len(told[k]) for k in g)
        if len(g) > 1 and total:
            want |= {(k, g[0], len(g), len(told[k]), total) for k in g}
    assert {tuple(r) for r in linked_client_groups(wh).collect()} == want and want


def test_long_chains_and_unknown_accounts_link_clients(spark):
    # made-up holdings: a chain of 20 clients; two further clients tied only by an account that no client is known for
    accounts = [(f"a{i}", f"k{j:02}") for i in range(19) for j in (i, i + 1)] + [("x", "y1"), ("z", "y2")]
    cards = [("c1", "x"), ("c1", "lost"), ("c2", "lost"), ("c2", "z"), ("c3", "a1"), ("c3", "a1")]
    found = components(client_links(spark.createDataFrame(cards, "card_num string, account_num string"),
                                    spark.createDataFrame(accounts, "account_num string, client string"))).collect()
    got = {r["node"][1:]: r["component"][1:] for r in found if r["node"][0] == "0"}
    assert got == {f"k{j:02}": "k00" for j in range(20)} | {"y1": "y1", "y2": "y1"}


def test_events_of_a_busy_card_are_not_gathered_in_one_task(wh, capsys):
    fraud_events(wh, keep=("trans_id", "card_num", "client_id")).explain()
    assert "Aggregate" not in capsys.readouterr().out  # it would keep the rows of a card together, as the join left them
