"""The daily job: commits per day, reruns, restarts, and agreement with backfills."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import facts
from ledgerwatch.operators import history as H
from ledgerwatch.operators.reconciliation import reconciled
from ledgerwatch.operators.rules import REPORT_COLUMNS, fraud_report
from ledgerwatch.plans.daily import FACT_SCHEMA, DailyJob, StopRequested, WarehouseStore, report_days
from ledgerwatch.plans.restatement import PARTS, restated_by
from ledgerwatch.plans.warehouse import build_warehouse, inputs_of_days
from ledgerwatch.sources.session import new_store_path
from ledgerwatch.sources.tables import Inputs


def _rows(df):
    return sorted(tuple(r) for r in df.select(*REPORT_COLUMNS).collect())


@pytest.fixture(scope="module")
def run(spark, small):
    inputs = Inputs.read(spark, small)
    store = WarehouseStore(spark, new_store_path(spark, "test-daily"))
    job = DailyJob(spark, inputs, store)
    days = report_days(inputs)
    job.run(days)
    return inputs, store, job, days


def test_daily_reports_equal_reports_on_rebuilt_state(spark, run):
    inputs, store, _, days = run
    want = []
    for d in days:
        wh = build_warehouse(inputs, as_of=d).with_days(spark.createDataFrame([(d,)], "report_dt date"))
        want += _rows(fraud_report(wh.materialized()))
    assert _rows(store.report()) == sorted(want)


def test_histories_equal_rebuild(spark, run):
    inputs, store, job, _ = run
    m = store.manifest()
    for spec in (H.CARDS, H.ACCOUNTS, H.CLIENTS):
        stored = store.history(m, spec, job._rows[spec.name])
        rebuilt = H.rebuild_cdc(getattr(inputs, spec.name), spec)
        assert stored.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(stored).count() == 0


def test_rerun_of_a_day_changes_nothing(spark, run):
    _, store, job, days = run
    before_report = _rows(store.report())
    m = store.manifest()
    job.run_day(days[3])
    after = store.manifest()
    assert after.seq == m.seq and after.fact_runs == m.fact_runs and after.hist == m.hist
    assert _rows(store.report()) == before_report


def test_restart_after_stop_equals_uninterrupted_run(spark, small, run):
    inputs, store, _, days = run
    other = WarehouseStore(spark, new_store_path(spark, "test-restart"))
    job = DailyJob(spark, inputs, other)
    job.run(days[:3])
    with pytest.raises(StopRequested):
        job.run_day(days[3], stop_after="histories")
    assert other.manifest().days == [d.isoformat() for d in days[:3]]
    job.run(days[3:])
    assert _rows(other.report()) == _rows(store.report())
    assert other.manifest().watermarks == store.manifest().watermarks


def test_a_late_file_is_loaded_in_its_place(spark, run):
    """The state after a recovery equals the one of a run on time."""
    inputs, store, job, days = run
    late = days[2].strftime("%d%m%Y")
    other = WarehouseStore(spark, new_store_path(spark, "test-late"))
    cut = replace(inputs, tx=inputs.tx.where(~F.col("file_name").contains(late)))
    DailyJob(spark, cut, other).run(days)
    before = other.manifest()
    assert before.days == [d.isoformat() for d in days if d != days[2]]
    assert other.deliveries(before).where(F.col("file_name").contains(late)).count() == 0

    again = DailyJob(spark, inputs, other)
    again.run(days)
    after, want = other.manifest(), store.manifest()
    assert _rows(other.report()) == _rows(store.report())
    assert after.days == want.days and after.watermarks == want.watermarks
    for spec in (H.CARDS, H.ACCOUNTS, H.CLIENTS, H.TERMINALS):
        one, two = (spark.read.parquet(m.hist[spec.name]) for m in (after, want))
        assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0
    one, two = other.fact(after, FACT_SCHEMA), store.fact(want, FACT_SCHEMA)
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0
    assert other.deliveries(after).count() == 3 * len(days) and again.late_days(after) == []


def test_files_are_noted_with_their_row_counts(run):
    inputs, store, _, _ = run
    want = {r["file_name"]: (r["good"], r["rejected"], r["known"]) for r in facts.delivery_quality_counts(inputs.tx).collect()}
    noted = store.deliveries(store.manifest()).where("kind = 'transactions'").collect()
    assert {r["file_name"]: (r["good"], r["rejected"], r["already_loaded"]) for r in noted} == want


def test_backfilled_store_equals_the_daily_one_and_takes_mended_rows(spark, run):
    inputs, store, _, days = run
    other = WarehouseStore(spark, new_store_path(spark, "test-backfill"))
    job = DailyJob(spark, inputs, other)
    job.backfill()
    m, want = other.manifest(), store.manifest()
    assert m.days == want.days and m.watermarks == want.watermarks
    assert sorted(m.processed_pulls) == sorted(want.processed_pulls) and job.late_days(m) == []
    one, two = other.fact(m, FACT_SCHEMA), store.fact(want, FACT_SCHEMA)
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0
    refused, known = other.quarantine(m), {r[0] for r in one.select("trans_id").collect()}
    # of the amounts on these tables, only words, signs and double commas stay unreadable
    readable = lambda amount: amount and amount[0].isdigit() and amount.count(",") < 2
    mendable = {r["transaction_id"] for r in refused.collect()
                if r["card_num"] and r["terminal"] and r["transaction_date"] and readable(r["amount"])}
    inserted = {r["trans_id"] for r in job.replay_quarantine().collect()}
    after = other.manifest()
    assert inserted and inserted == mendable - known
    assert {r["transaction_id"] for r in other.quarantine(after).collect()}.isdisjoint(inserted)
    assert other.fact(after, FACT_SCHEMA).count() == one.count() + len(inserted)
    assert set(after.reports) <= {d.isoformat() for d in days} and after.reports
    assert job.replay_quarantine().count() == 0


def test_missing_file_skips_the_day(spark, small):
    inputs = Inputs.read(spark, small)
    days = report_days(inputs)
    cut = Inputs(
        tx=inputs.tx, blacklist=inputs.blacklist, cards=inputs.cards, accounts=inputs.accounts,
        clients=inputs.clients, fraud_types=inputs.fraud_types,
        terminals=inputs.terminals.filter(~F.col("file_name").contains(days[0].strftime("%d%m%Y"))),
    )
    job = DailyJob(spark, cut, WarehouseStore(spark, new_store_path(spark, "test-skip")))
    assert job.run_day(days[0]) is False


def test_stop_after_the_report_leaves_no_report(spark, small, run):
    inputs, store, _, days = run
    other = WarehouseStore(spark, new_store_path(spark, "test-report-stop"))
    job = DailyJob(spark, inputs, other)
    with pytest.raises(StopRequested):
        job.run_day(days[0], stop_after="report")
    assert other.report().count() == 0
    job.run_day(days[0])
    assert _rows(other.report()) == _rows(store.report().where(F.col("report_dt") == days[0]))
    # an empty report replaces the rows of its day
    state = other.manifest()
    other.write_report(state, other.report().limit(0), days[0])
    state.revision += 1
    other.commit(state)
    assert other.report().count() == 0 and other.manifest().seq == 1


def test_each_load_needs_its_own_deliveries_only(spark, small):
    inputs = Inputs.read(spark, small)
    gone = replace(inputs, terminals=inputs.terminals.limit(0), blacklist=inputs.blacklist.limit(0))
    job = DailyJob(spark, gone, WarehouseStore(spark, new_store_path(spark, "test-own-files")), ("transactions",))
    assert job.days() == report_days(inputs)
    job.run(job.days()[:2])
    assert len(job.store.manifest().days) == 2
    pulls = replace(gone, tx=inputs.tx.limit(0))
    job = DailyJob(spark, pulls, WarehouseStore(spark, new_store_path(spark, "test-pulls")), ("cards",))
    assert len(job.days()) == inputs.cards.select(F.to_date("pulled_at")).distinct().count()


def test_causes_equal_reports_with_one_part_exchanged(run):
    _, store, job, days = run
    told, last, day = restated_by(job).collect(), store.manifest(), days[1]
    then, final = job.warehouse(store.manifest(last.day_states[day.isoformat()]), day), job.warehouse(last, day)
    rows = {(tuple(r)[:6], r["side"]) for r in told if r["report_dt"] == day}
    explained = set()
    for part in ("operations", "blacklist"):
        table = PARTS[part]
        report = set(_rows(fraud_report(replace(then, **{table: getattr(final, table)}))))
        want = {(r, side) for r, side in rows if (r in report) == (side == "added")}
        assert want == {(tuple(r)[:6], r["side"]) for r in told if r["report_dt"] == day and r["cause"] == part}
        explained |= want
    assert explained
    assert {tuple(r)[:6] for r in told} == set(_rows(fraud_report(job.warehouse(last)))) ^ set(_rows(store.report()))


def test_taken_over_warehouse_agrees_with_the_source_and_goes_on(spark, run):
    inputs, _, _, days = run
    other = WarehouseStore(spark, new_store_path(spark, "test-takeover"))
    job = DailyJob(spark, inputs, other)
    job.take_over(days[:3])
    m, past = other.manifest(), inputs_of_days(inputs, days[:3])
    assert m.days == [d.isoformat() for d in days[:3]] and not m.reports
    for spec in (H.CARDS, H.ACCOUNTS, H.CLIENTS):
        source = H.SOURCE_ROWS[spec.name](getattr(past, spec.name))
        assert reconciled(other.history(m, spec, source), source, spec).count() == 0
    job.run(days[3:4])
    assert {r["report_dt"] for r in other.report().collect()} == {days[3]}
