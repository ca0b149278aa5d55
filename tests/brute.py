"""Straightforward single-machine versions of the jobs, for checking the Spark ones.

They follow the job definitions step by step on pandas frames: pulls and
files are processed one at a time in order, exactly as a daily run would.
Only for small inputs.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pandas as pd

OPEN = dt.datetime(9999, 12, 31)
SEED = dt.datetime(1900, 1, 1)
SEC = dt.timedelta(seconds=1)


def _none(x):
    if x is None:
        return None
    try:
        if pd.isna(x):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(x, pd.Timestamp):
        return x.to_pydatetime()
    return x


def file_date(name: str) -> dt.date:
    m = re.search(r"_(\d{8})\.[^._]*$", name)
    return dt.datetime.strptime(m.group(1), "%d%m%Y").date()


# ----------------------------------------------------------------- facts

def parse_ts(s):
    s = _none(s)
    if s is None:
        return None
    s = s.strip()
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def parse_amt(s):
    s = _none(s)
    if s is None or not re.fullmatch(r"[0-9]+(,[0-9]{1,2})?", s):
        return None
    return Decimal(s.replace(",", ".")).quantize(Decimal("0.01"))


def fact(tx: pd.DataFrame) -> dict:
    """trans_id -> row dict, files in delivery-date order, smallest amount in a file."""
    out: dict = {}
    rows = [r._asdict() for r in tx.itertuples(index=False)]
    for f in sorted({r["file_name"] for r in rows}, key=file_date):
        batch: dict = {}
        for r in rows:
            if r["file_name"] != f:
                continue
            ts, amt, card, term = parse_ts(r["transaction_date"]), parse_amt(r["amount"]), _none(r["card_num"]), _none(r["terminal"])
            if ts is None or amt is None or card is None or term is None:
                continue
            row = dict(trans_id=r["transaction_id"], trans_date=ts, card_num=card.rstrip(" "),
                       oper_type=r["oper_type"], amt=amt, oper_result=r["oper_result"], terminal=term,
                       load_date=file_date(f))
            k = r["transaction_id"]
            cur = batch.get(k)
            if cur is None or (amt, ts, row["card_num"], row["oper_type"], row["oper_result"], term) < (
                cur["amt"], cur["trans_date"], cur["card_num"], cur["oper_type"], cur["oper_result"], cur["terminal"]
            ):
                batch[k] = row
        for k, row in batch.items():
            out.setdefault(k, row)
    return out


def blacklist(bl: pd.DataFrame) -> dict:
    out: dict = {}
    rows = [r._asdict() for r in bl.itertuples(index=False)]
    for f in sorted({r["file_name"] for r in rows}, key=file_date):
        seen: dict = {}
        for r in rows:
            if r["file_name"] != f:
                continue
            p, e = r["passport_num"], _none(r["entry_dt"])
            if p not in seen:
                seen[p] = e
            elif e is not None and (seen[p] is None or e < seen[p]):
                seen[p] = e
        for p, e in seen.items():
            if p not in out:
                out[p] = dict(passport_num=p, entry_dt=e, load_date=file_date(f))
    return out


# ----------------------------------------------------------------- histories

def _run_history(runs):
    """runs: ordered list of (run_at, staged {key: (vals, first_from, stamp)}, live set).

    Returns {key: [ [from, to, flag, vals], ... ]} following the merge rules.
    """
    hist: dict = {}
    for run_at, staged, live in runs:
        for k, (vals, first_from, stamp) in staged.items():
            versions = hist.get(k)
            if not versions:
                hist[k] = [[first_from, OPEN, "N", vals]]
                continue
            cur = versions[-1]
            c = stamp if stamp > cur[0] else run_at
            if cur[2] == "N" and cur[3] == vals:
                continue
            cur[1] = c - SEC
            versions.append([c, OPEN, "N", vals])
        for k, versions in hist.items():
            cur = versions[-1]
            if cur[2] == "N" and k not in live:
                cur[1] = run_at - SEC
                versions.append([run_at, OPEN, "Y", cur[3]])
    return hist


def cdc_history(pulls: pd.DataFrame, key, tracked: list[str]) -> tuple[list[tuple], dict]:
    """History after every pull (rows: key, *tracked, from, to, flag) and watermark per pull."""
    rows = [r._asdict() for r in pulls.itertuples(index=False)]
    wm = SEED
    runs, marks = [], {}
    for p in sorted({r["pulled_at"] for r in rows}):
        pr = [r for r in rows if r["pulled_at"] == p]
        staged: dict = {}
        offered = []
        for r in pr:
            upd, cre = _none(r["update_dt"]), _none(r["create_dt"])
            s = upd if upd is not None else cre
            if s is None or s < wm:
                continue
            offered.append(upd if upd is not None else cre + SEC)
            k = key(r)
            vals = tuple(_none(r[c]) for c in tracked)
            cand = (s, vals, cre)
            cur = staged.get(k)
            if cur is None or _order(cand) > _order(cur):
                staged[k] = cand
        runs.append((p.to_pydatetime() if isinstance(p, pd.Timestamp) else p,
                     {k: (v[1], v[2], v[0]) for k, v in staged.items()},
                     {key(r) for r in pr}))
        if offered:
            wm = max(wm, max(offered))
        marks[p] = wm
    hist = _run_history(runs)
    out = [(k, *v[3], v[0], v[1], v[2]) for k, vs in hist.items() for v in vs]
    return out, marks


def _order(c):
    s, vals, cre = c
    return (s, tuple((x is not None, x) for x in vals), cre)


def terminal_history(td: pd.DataFrame) -> list[tuple]:
    rows = [r._asdict() for r in td.itertuples(index=False)]
    runs = []
    for f in sorted({r["file_name"] for r in rows}, key=file_date):
        t = dt.datetime.combine(file_date(f), dt.time())
        per: dict = {}
        for r in rows:
            if r["file_name"] != f:
                continue
            k = r["terminal_id"].strip()
            vals = tuple(None if _none(r[c]) is None else r[c].strip()
                         for c in ("terminal_type", "terminal_city", "terminal_address"))
            rank = (vals[2] is not None, vals[2] or "", vals[0] or "", vals[1] or "")
            if k not in per or rank > per[k][0]:
                per[k] = (rank, vals)
        runs.append((t, {k: (v[1], t, t) for k, v in per.items()}, set(per)))
    hist = _run_history(runs)
    return [(k, *v[3], v[0], v[1], v[2]) for k, vs in hist.items() for v in vs]


# ----------------------------------------------------------------- rules

def _valid(versions, ts):
    for v in versions:
        if v["flag"] == "N" and v["from"] <= ts <= v["to"]:
            return v
    return None


def _index(hist_rows, ncols):
    idx: dict = {}
    for r in hist_rows:
        idx.setdefault(r[0], []).append({"vals": r[1:1 + ncols], "from": r[-3], "to": r[-2], "flag": r[-1]})
    return idx


def fio(last, first, patr):
    parts = [p for p in (last, first, patr) if p is not None]
    return " ".join(parts) if parts else None


def report(tx, terminals, bl, cards, accounts, clients, days: set) -> set:
    """Spec report over all days on the final state: set of row tuples."""
    f = fact(tx)
    blk = set(blacklist(bl))
    card_h = _index(cdc_history(cards, lambda r: r["card_num"].rstrip(" "), ["account"])[0], 1)
    acc_h = _index(cdc_history(accounts, lambda r: r["account"], ["valid_to", "client"])[0], 2)
    cli_cols = ["last_name", "first_name", "patronymic", "date_of_birth", "passport_num", "passport_valid_to", "phone"]
    cli_h = _index(cdc_history(clients, lambda r: r["client_id"], cli_cols)[0], 7)
    term_h = _index(terminal_history(terminals), 3)

    def owner(card, ts):
        c = _valid(card_h.get(card, []), ts)
        if c is None:
            return None
        a = _valid(acc_h.get(c["vals"][0], []), ts)
        if a is None:
            return None
        k = _valid(cli_h.get(a["vals"][1], []), ts)
        if k is None:
            return None
        return a["vals"], k["vals"]

    out = set()

    def emit(ts, cl, et):
        d = ts.date()
        if d in days:
            out.add((ts, cl[4], fio(cl[0], cl[1], cl[2]), cl[6], et, d))

    ops = sorted(f.values(), key=lambda r: (r["card_num"], r["trans_date"], r["trans_id"]))
    for r in ops:
        o = owner(r["card_num"], r["trans_date"])
        if o is None:
            continue
        acc, cl = o
        d = r["trans_date"].date()
        if (cl[5] is not None and cl[5] < d) or cl[4] in blk:
            emit(r["trans_date"], cl, "1")
        if acc[0] is not None and acc[0] < d:
            emit(r["trans_date"], cl, "2")
    by_card: dict = {}
    for r in ops:
        t = _valid(term_h.get(r["terminal"], []), r["trans_date"])
        if t is not None:
            by_card.setdefault(r["card_num"], []).append((r, t["vals"][1]))
    for card, seq in by_card.items():
        for (p, pc), (r, c) in zip(seq, seq[1:]):
            if c != pc and r["trans_date"] - p["trans_date"] <= dt.timedelta(hours=1):
                o = owner(card, r["trans_date"])
                if o is not None:
                    emit(r["trans_date"], o[1], "3")
    probe: dict = {}
    for r in ops:
        if r["oper_type"] in ("PAYMENT", "WITHDRAW"):
            probe.setdefault(r["card_num"], []).append(r)
    for card, seq in probe.items():
        for i in range(3, len(seq)):
            e, p1, p2, p3 = seq[i], seq[i - 1], seq[i - 2], seq[i - 3]
            if (e["oper_result"] == "SUCCESS" and all(p["oper_result"] == "REJECT" for p in (p1, p2, p3))
                    and p3["amt"] > p2["amt"] > p1["amt"] > e["amt"]
                    and e["trans_date"] - p3["trans_date"] <= dt.timedelta(minutes=20)):
                o = owner(card, e["trans_date"])
                if o is not None:
                    emit(e["trans_date"], o[1], "4")
    return out
