"""Type-2 merge cases on hand-made pulls: the one-pass rebuild and the one-run
merge must agree with each other and with the expected versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerwatch.operators import history as H
from ledgerwatch.operators.watermark import watermark_chain

T = dt.datetime
P1, P2, P3, P4 = T(2026, 3, 1, 20, 5), T(2026, 3, 2, 20, 5), T(2026, 3, 3, 20, 5), T(2026, 3, 4, 20, 5)
SCHEMA = "card_num string, account string, create_dt timestamp_ntz, update_dt timestamp_ntz, pulled_at timestamp_ntz"


def _pulls(spark):
    # made-up card pulls covering every case of the merge
    rows = [
        # c1: unchanged in every pull
        ("c1", "a1", T(2026, 1, 1), None, P1), ("c1", "a1", T(2026, 1, 1), None, P2),
        ("c1", "a1", T(2026, 1, 1), None, P3), ("c1", "a1", T(2026, 1, 1), None, P4),
        # c2: moves to a2b with a stamp, padded with blanks in one pull
        ("c2", "a2", T(2026, 1, 2), None, P1), ("c2    ", "a2b", T(2026, 1, 2), T(2026, 3, 2, 9), P2),
        ("c2", "a2b", T(2026, 1, 2), T(2026, 3, 2, 9), P3), ("c2", "a2b", T(2026, 1, 2), T(2026, 3, 2, 9), P4),
        # c3: deleted in P2, back with a new stamp in P4
        ("c3", "a3", T(2026, 1, 3), None, P1), ("c3", "a3", T(2026, 1, 3), T(2026, 3, 4, 8), P4),
        # c4: new in P3
        ("c4", "a4", T(2026, 3, 3, 10), None, P3), ("c4", "a4", T(2026, 3, 3, 10), None, P4),
        # c5: changes with an update stamp earlier than its version start -> change at the pull time
        ("c5", "a5", T(2026, 3, 1, 12), None, P1), ("c5", "a5x", T(2026, 3, 1, 12), T(2026, 3, 2, 19), P2),
        ("c5", "a5y", T(2026, 3, 1, 12), T(2026, 3, 3, 19, 30), P3),
        ("c5", "a5y", T(2026, 3, 1, 12), T(2026, 3, 3, 19, 30), P4),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _versions(df):
    return sorted((r["card_num"], r["account_num"], r["effective_from"], r["effective_to"], r["deleted_flg"])
                  for r in df.collect())


def _sequential(spark, pulls):
    rows = H.card_rows(pulls)
    staged = H.stage_cdc(rows, H.CARDS, True, watermark_chain(rows))
    hist = H.empty_history(spark, H.CARDS, rows)
    for p in (P1, P2, P3, P4):
        at = F.lit(p).cast("timestamp_ntz")
        hist = H.merge_step(hist, staged.filter(F.col("run_at") == at), rows.filter(F.col("pulled_at") == at), at,
                            H.CARDS)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    return hist


def test_rebuild_cases(spark):
    got = _versions(H.as_text(H.rebuild_cdc(_pulls(spark), H.CARDS), H.CARDS))

    def f(t):
        return t.strftime("%Y-%m-%d %H:%M:%S")

    want = sorted([
        ("c1", "a1", f(T(2026, 1, 1)), "9999-12-31 00:00:00", "N"),
        ("c2", "a2", f(T(2026, 1, 2)), "2026-03-02 08:59:59", "N"),
        ("c2", "a2b", "2026-03-02 09:00:00", "9999-12-31 00:00:00", "N"),
        ("c3", "a3", f(T(2026, 1, 3)), "2026-03-02 20:04:59", "N"),
        ("c3", "a3", f(P2), "2026-03-04 07:59:59", "Y"),
        ("c3", "a3", "2026-03-04 08:00:00", "9999-12-31 00:00:00", "N"),
        ("c4", "a4", "2026-03-03 10:00:00", "9999-12-31 00:00:00", "N"),
        ("c5", "a5", "2026-03-01 12:00:00", "2026-03-02 18:59:59", "N"),
        ("c5", "a5x", "2026-03-02 19:00:00", "2026-03-03 19:29:59", "N"),
        ("c5", "a5y", "2026-03-03 19:30:00", "9999-12-31 00:00:00", "N"),
    ])
    assert got == want


def test_rebuild_equals_run_by_run(spark):
    pulls = _pulls(spark)
    assert _versions(H.rebuild_cdc(pulls, H.CARDS)) == _versions(_sequential(spark, pulls))


def test_rerun_of_last_pull_changes_nothing(spark):
    pulls = _pulls(spark)
    rows = H.card_rows(pulls)
    hist = H.rebuild_cdc(pulls, H.CARDS)
    wm = watermark_chain(rows).agg(F.max("wm_after")).first()[0]
    last = rows.filter(F.col("pulled_at") == F.lit(P4))
    staged_rows = last.filter(F.coalesce("update_dt", "create_dt") >= F.lit(wm))
    staged = H.stage_cdc(staged_rows, H.CARDS, True,
                         spark.createDataFrame([(P4, wm, wm)], "pulled_at timestamp_ntz, wm_before timestamp_ntz, "
                                               "wm_after timestamp_ntz")).drop("run_at")
    again = H.merge_step(hist, staged, last, F.lit(P4).cast("timestamp_ntz"), H.CARDS)
    assert _versions(again) == _versions(hist)


def test_integrity_flags_broken_histories(spark):
    bad = spark.createDataFrame(
        [("k", "x", T(2026, 1, 1), T(2026, 1, 5), "N"), ("k", "y", T(2026, 1, 5), dt.datetime(9999, 12, 31), "N"),
         ("g", "x", T(2026, 1, 1), T(2026, 1, 1), "N"), ("g", "y", T(2026, 1, 3), dt.datetime(9999, 12, 31), "N"),
         ("i", "x", T(2026, 1, 2), T(2026, 1, 1), "N")],
        "card_num string, account_num string, effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string",
    )
    got = {(r["key_value"], r["problem"]) for r in H.integrity_problems(bad, H.CARDS).collect()}
    assert got == {("k", "overlap"), ("g", "gap"), ("i", "inverted")}
