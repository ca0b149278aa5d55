"""Jobs against their plain SQL statements, run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal

import duckdb
import pytest

from ledgerwatch.plans import catalog, reference_sql

TABLES = ("tx_delivery", "terminal_delivery", "blacklist_delivery", "card_pulls", "account_pulls", "client_pulls")


def _canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return str(v).lower()
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d") if v.time() == dt.time() and v.year != 9999 else v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (int, float, Decimal)):
        return f"{float(v):.4f}"
    s = str(v)
    if s.endswith(" 00:00:00") and not s.startswith("9999"):
        return s[:10]
    if re.fullmatch(r"-?\d+\.\d+", s):
        return f"{float(s):.4f}"
    return s


def _rows(rows):
    return sorted((tuple(_canon(v) for v in r) for r in rows), key=lambda r: tuple("" if v is None else v for v in r))


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from '{os.path.join(small, t)}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
def test_job_equals_sql(spark, small, duck, name):
    df = getattr(catalog, name)(spark, small)
    got = _rows(tuple(r) for r in df.collect())
    want = _rows(duck.execute(reference_sql.ALL[name]).fetchall())
    assert got == want
