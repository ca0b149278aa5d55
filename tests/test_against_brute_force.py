"""The Spark jobs against step-by-step single-machine versions (brute.py)."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from ledgerwatch.operators import facts
from ledgerwatch.operators import history as H
from ledgerwatch.operators.rules import fraud_report
from ledgerwatch.plans.warehouse import build_warehouse
from ledgerwatch.sources.tables import Inputs

from . import brute


def _pd(df):
    return df.toPandas()


def _hist_rows(df, spec):
    out = set()
    for r in df.collect():
        out.add((r[spec.key], *[r[c] for c in spec.tracked], r["effective_from"], r["effective_to"], r["deleted_flg"]))
    return out


@pytest.fixture(scope="module", params=["small", "odd"])
def inputs(request, spark):
    folder = request.getfixturevalue(request.param)
    return Inputs.read(spark, folder)


def test_transaction_fact(inputs):
    got = {r["trans_id"]: r.asDict() for r in facts.load_transactions(inputs.tx).collect()}
    want = brute.fact(_pd(inputs.tx))
    assert got == want


def test_blacklist_fact(inputs):
    got = {r["passport_num"]: r.asDict() for r in facts.load_blacklist(inputs.blacklist).collect()}
    assert got == brute.blacklist(_pd(inputs.blacklist))


@pytest.mark.parametrize(
    "spec,key,tracked,table",
    [
        (H.CARDS, lambda r: r["card_num"].rstrip(" "), ["account"], "cards"),
        (H.ACCOUNTS, lambda r: r["account"], ["valid_to", "client"], "accounts"),
        (H.CLIENTS, lambda r: r["client_id"],
         ["last_name", "first_name", "patronymic", "date_of_birth", "passport_num", "passport_valid_to", "phone"],
         "clients"),
    ],
)
def test_cdc_history_rebuild(inputs, spec, key, tracked, table):
    pulls = getattr(inputs, table)
    want, _ = brute.cdc_history(_pd(pulls), key, tracked)
    got = _hist_rows(H.rebuild_cdc(pulls, spec), spec)
    assert got == set(want)


def test_terminal_history_rebuild(inputs):
    want = brute.terminal_history(_pd(inputs.terminals))
    assert _hist_rows(H.rebuild_terminals(inputs.terminals), H.TERMINALS) == set(want)


def test_fraud_report_backfill(inputs):
    days = {file_date for file_date in {brute.file_date(f) for f in _pd(inputs.tx)["file_name"].unique()}}
    want = brute.report(
        _pd(inputs.tx), _pd(inputs.terminals), _pd(inputs.blacklist),
        _pd(inputs.cards), _pd(inputs.accounts), _pd(inputs.clients), days,
    )
    got = {tuple(r) for r in fraud_report(build_warehouse(inputs)).collect()}
    assert got == want
    assert len(want) > 0
