"""Named jobs over a folder of input tables, each `(spark, folder) -> DataFrame`.

Every job reads the raw inputs of `folder` (see `sources.tables`) and builds
its result with the operators of this package.  Jobs that maintain state
(the daily job and the loads) write under a fresh folder below the session's
`spark.checkpoint.dir` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import delivery_date, moment, open_end
from ..operators import analytics as A
from ..operators import facts
from ..operators import history as H
from ..operators import networks
from ..operators import rules as R
from ..operators.cases import case_operations
from ..operators.reconciliation import reconciled
from ..operators.takeover import observed_history, taken_over
from ..operators.watermark import stamp, watermark_chain, watermark_history
from ..sources.session import new_store_path, stored
from ..sources.tables import Inputs, read_table
from .daily import (
    BLACKLIST_SCHEMA,
    FACT_SCHEMA,
    DailyJob,
    Manifest,
    StopRequested,
    WarehouseStore,
    job_over_files,
    report_days,
)
from .restatement import restated_by
from .warehouse import build_warehouse, complete_days, delivered_files

# The single-day jobs report this delivery day, and the point-in-time view is
# taken at its noon.
EXAMPLE_DAY = dt.date(2026, 3, 1)
EXAMPLE_INSTANT = dt.datetime(2026, 3, 1, 12, 0, 0)
# The delivery that comes late in `missing_file_recovery`.
LATE_FILE = "transactions_28022026.txt"
# Days treated as already processed by `pending_deliveries`.
PROCESSED_DAYS = 3
# Days that the original job ran before `legacy_warehouse_cutover`.
TAKEN_OVER_DAYS = 3


def _inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs.read(spark, folder)


def _first_runs(rows: DataFrame, run_col: str, n: int) -> DataFrame:
    """Rows of the `n` earliest runs (pulls or files)."""
    runs = rows.select(run_col).distinct().withColumn("_ord", F.row_number().over(Window.orderBy(run_col)))
    return rows.join(F.broadcast(runs.filter(F.col("_ord") <= n).drop("_ord")), run_col)


def _first_files(delivery: DataFrame, n: int) -> DataFrame:
    d = delivery.withColumn("_d", delivery_date(F.col("file_name")))
    return _first_runs(d, "_d", n).drop("_d")


def _first_pulls(pulls: DataFrame, n: int) -> DataFrame:
    return _first_runs(pulls, "pulled_at", n)


# ------------------------------------------------------------------ parsing
def parse_dates(spark, folder):
    return facts.parse_dates(_inputs(spark, folder).tx)


def parse_decimal_comma(spark, folder):
    return facts.parse_amounts(_inputs(spark, folder).tx)


def delivery_quarantine(spark, folder):
    return facts.quarantine(_inputs(spark, folder).tx)


def delivery_quality_counts(spark, folder):
    return facts.delivery_quality_counts(_inputs(spark, folder).tx)


def pending_deliveries(spark, folder):
    files = delivered_files(_inputs(spark, folder))
    dates = files.select("delivery_date").distinct().withColumn(
        "_ord", F.row_number().over(Window.orderBy("delivery_date")))
    processed = files.join(F.broadcast(dates.filter(F.col("_ord") <= PROCESSED_DAYS)), "delivery_date")
    return A.pending_deliveries(files, processed)


# ------------------------------------------------------------------ facts
def _fact(spark, folder):
    return facts.load_transactions(_inputs(spark, folder).tx)


def fact_insert_new_observed(spark, folder):
    return facts.load_transactions_observed(_inputs(spark, folder).tx)


def blacklist_insert_new_observed(spark, folder):
    return facts.load_blacklist_observed(_inputs(spark, folder).blacklist)


def filter_success(spark, folder):
    return A.filter_success(_fact(spark, folder))


def day_window(spark, folder):
    inp = _inputs(spark, folder)
    return A.day_window(facts.load_transactions(inp.tx), complete_days(inp))


def late_arrivals(spark, folder):
    return facts.late_arrivals(_fact(spark, folder))


def redelivered_conflicts(spark, folder):
    inp = _inputs(spark, folder)
    return facts.redelivered_conflicts(inp.tx, facts.load_transactions(inp.tx))


def lag_amount(spark, folder):
    return A.lag_amount(_fact(spark, folder))


def band_join_20m(spark, folder):
    return A.band_join(_fact(spark, folder), 20)


def probe_candidates(spark, folder):
    return A.probe_candidates(_fact(spark, folder))


# ------------------------------------------------------------------ change capture
def extract_incremental(spark, folder):
    """Client rows of the second pull staged under the watermark left by the first."""
    rows = _first_pulls(_inputs(spark, folder).clients, 2)
    chain = watermark_chain(rows).withColumn("_ord", F.row_number().over(Window.orderBy("pulled_at")))
    second = F.broadcast(chain.filter(F.col("_ord") == 2).select("pulled_at", "wm_before"))
    return rows.join(second, "pulled_at").filter(stamp(True) >= F.col("wm_before")).drop("pulled_at", "wm_before")


def extract_incremental_create_first(spark, folder):
    """Account rows of the second pull staged the creation-first way."""
    rows = _first_pulls(_inputs(spark, folder).accounts, 2)
    chain = watermark_chain(rows).withColumn("_ord", F.row_number().over(Window.orderBy("pulled_at")))
    second = F.broadcast(chain.filter(F.col("_ord") == 2).select("pulled_at", "wm_before"))
    return rows.join(second, "pulled_at").filter(stamp(False) >= F.col("wm_before")).drop("pulled_at", "wm_before")


def live_keys(spark, folder):
    inp = _inputs(spark, folder)
    parts = [
        H.card_rows(inp.cards).select(F.lit("cards").alias("source"), "pulled_at", F.col("card_num").alias("key_value")),
        inp.accounts.select(F.lit("accounts").alias("source"), "pulled_at", F.col("account").alias("key_value")),
        inp.clients.select(F.lit("clients").alias("source"), "pulled_at", F.col("client_id").alias("key_value")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


def watermark_advance(spark, folder):
    inp = _inputs(spark, folder)
    return (
        watermark_history(H.card_rows(inp.cards), "cards")
        .unionByName(watermark_history(H.account_rows(inp.accounts), "accounts"))
        .unionByName(watermark_history(H.client_rows(inp.clients), "clients"))
    )


def deleted_keys(spark, folder):
    return A.deleted_keys(_inputs(spark, folder).clients, "client_id")


def returned_keys(spark, folder):
    return A.returned_keys(H.card_rows(_inputs(spark, folder).cards), "card_num")


def changed_rows(spark, folder):
    return A.changed_rows(_inputs(spark, folder).terminals)


# ------------------------------------------------------------------ histories
def scd2_initial(spark, folder):
    return H.as_text(H.rebuild_terminals(_first_files(_inputs(spark, folder).terminals, 1)), H.TERMINALS)


def scd2_merge_snapshot(spark, folder):
    return H.as_text(H.rebuild_terminals(_first_files(_inputs(spark, folder).terminals, 2)), H.TERMINALS)


def scd2_change(spark, folder):
    """Closed and opened versions of terminals changed by the second file."""
    two = _first_files(_inputs(spark, folder).terminals, 2)
    changed = A.changed_rows(two).select("terminal_id", "delivery_date")
    hist = H.rebuild_terminals(two)
    t = F.col("delivery_date").cast("timestamp_ntz")
    rows = hist.join(changed, "terminal_id").filter(
        (F.col("effective_to") == t - F.expr("INTERVAL 1 SECOND")) | (F.col("effective_from") == t))
    return H.as_text(rows, H.TERMINALS)


def scd2_delete(spark, folder):
    """Versions closed, and delete markers opened, for clients missing from the second pull."""
    two = _first_pulls(_inputs(spark, folder).clients, 2)
    rows = H.client_rows(two)
    pulls = [r["pulled_at"] for r in rows.select("pulled_at").distinct().orderBy("pulled_at").collect()]
    if len(pulls) < 2:
        return H.as_text(H.empty_history(spark, H.CLIENTS, rows), H.CLIENTS)
    run_at = moment(pulls[1])
    hist1 = H.rebuild_cdc(_first_pulls(_inputs(spark, folder).clients, 1), H.CLIENTS)
    live2 = rows.filter(F.col("pulled_at") == run_at).select("client_id").distinct()
    gone = hist1.filter((F.col("deleted_flg") == "N") & (F.col("effective_to") == open_end())).join(
        live2, "client_id", "left_anti")
    closed = gone.withColumn("effective_to", run_at - F.expr("INTERVAL 1 SECOND"))
    marker = gone.withColumn("effective_from", run_at).withColumn("deleted_flg", F.lit("Y"))
    return H.as_text(closed.unionByName(marker), H.CLIENTS)


def scd2_merge_timestamped(spark, folder):
    return H.as_text(H.rebuild_cdc(_first_pulls(_inputs(spark, folder).accounts, 2), H.ACCOUNTS), H.ACCOUNTS)


def scd2_merge_timestamped_observed(spark, folder):
    """Card history built pull by pull with the original job's merge rules."""
    return H.as_text(_observed_cards(spark, _inputs(spark, folder).cards), H.CARDS)


def _observed_cards(spark, pulls):
    return observed_history(H.card_rows(pulls), H.CARDS)


def history_rebuild_cards(spark, folder):
    """Card history from all pulls in one job, written as one snapshot with its watermark."""
    rows = H.card_rows(_inputs(spark, folder).cards)
    hist = H.rebuild_cdc(_inputs(spark, folder).cards, H.CARDS)
    root = new_store_path(spark, "cards-rebuild")
    hist.write.parquet(f"{root}/hist")
    watermark_chain(rows).agg(F.max("wm_after").alias("max_update_dt")).select(
        F.lit("cards").alias("source"), "max_update_dt").write.parquet(f"{root}/watermark")
    return H.as_text(spark.read.parquet(f"{root}/hist"), H.CARDS)


def history_rebuild_terminals(spark, folder):
    return H.as_text(H.rebuild_terminals(_inputs(spark, folder).terminals), H.TERMINALS)


def _final(spark, folder):
    return build_warehouse(_inputs(spark, folder))


def _with_terminals(spark, folder):
    """The final warehouse with its terminals written, for jobs that look up the place of every operation."""
    return _final(spark, folder).materialized("terminals")


def _stored(spark, folder):
    """The final warehouse, computed once (for jobs that read its tables several times)."""
    return build_warehouse(_inputs(spark, folder)).materialized()


def history_as_of(spark, folder):
    return A.history_as_of(_final(spark, folder).clients, H.CLIENTS, EXAMPLE_INSTANT)


def history_integrity(spark, folder):
    """Broken versions of the four histories; any one fails the run."""
    wh = _final(spark, folder)
    problems = stored(
        H.integrity_problems(wh.terminals, H.TERMINALS)
        .unionByName(H.integrity_problems(wh.cards, H.CARDS))
        .unionByName(H.integrity_problems(wh.accounts, H.ACCOUNTS))
        .unionByName(H.integrity_problems(wh.clients, H.CLIENTS)), "integrity")
    H.fail_on_problems(problems)
    return problems


def scd1_merge(spark, folder):
    rows = H.client_rows(_inputs(spark, folder).clients)
    return A.scd1_current(H.stage_cdc(rows, H.CLIENTS), H.CLIENTS)


def terminal_moves(spark, folder):
    return A.terminal_moves(_final(spark, folder).terminals)


def ownership_changes(spark, folder):
    wh = _final(spark, folder)
    return A.ownership_changes(wh.cards, wh.accounts)


def fio_concat(spark, folder):
    return A.fio_versions(_final(spark, folder).clients)


def dim_chain(spark, folder):
    return A.dim_chain(_final(spark, folder))


def expired_documents(spark, folder):
    inp = _inputs(spark, folder)
    return A.expired_documents(inp.accounts, inp.clients)


def blocked_or_expired(spark, folder):
    inp = _inputs(spark, folder)
    return A.blocked_or_expired(inp.clients, facts.load_blacklist(inp.blacklist), complete_days(inp))


# ------------------------------------------------------------------ as-of joins
def asof_tx_card(spark, folder):
    return A.asof_tx_card(_final(spark, folder))


def asof_tx_terminal(spark, folder):
    return A.asof_tx_terminal(_with_terminals(spark, folder))


def card_owner_asof(spark, folder):
    wh = _final(spark, folder)
    return R.card_owner(wh.fact, wh).select(
        "trans_id", "trans_date", "card_num", "account_num", "valid_to", "client_id", "passport_num",
        "passport_valid_to", "fio", "phone",
    )


def lag_city(spark, folder):
    return A.lag_city(_with_terminals(spark, folder))


def unknown_references(spark, folder):
    return A.unknown_references(_with_terminals(spark, folder))


# ------------------------------------------------------------------ rules and reports
def rule1_passport(spark, folder):
    return R.rule1_passport(_final(spark, folder))


def rule1_passport_blacklist_asof(spark, folder):
    return R.rule1_passport(_final(spark, folder), blacklist_as_of=True)


def rule2_contract(spark, folder):
    return R.rule2_contract(_final(spark, folder))


def rule3_two_cities(spark, folder):
    return R.rule3_two_cities(_with_terminals(spark, folder))


def rule4_amount_probe(spark, folder):
    return R.rule4_amount_probe(_final(spark, folder))


def rule1_passport_observed(spark, folder):
    return R.rule1_passport_observed(_final(spark, folder))


def rule2_contract_observed(spark, folder):
    return R.rule2_contract_observed(_final(spark, folder))


def rule3_two_cities_observed(spark, folder):
    return R.rule3_two_cities_observed(_with_terminals(spark, folder))


def rule4_amount_probe_observed(spark, folder):
    return R.rule4_amount_probe_observed(_final(spark, folder))


def fraud_report_observed(spark, folder):
    return R.fraud_report_observed(_stored(spark, folder))


def report_backfill(spark, folder):
    return R.fraud_report(_stored(spark, folder))


def _stored_backfill(spark, folder):
    return stored(report_backfill(spark, folder), "backfill")


def fraud_report(spark, folder):
    """Report of one day on the warehouse as loaded up to that day."""
    wh = build_warehouse(_inputs(spark, folder), as_of=EXAMPLE_DAY)
    return R.fraud_report(wh.for_day(EXAMPLE_DAY).materialized())


def fraud_report_described(spark, folder):
    inp = _inputs(spark, folder)
    return A.describe_events(R.fraud_report(build_warehouse(inp).materialized()), inp.fraud_types)


def report_day_counts(spark, folder):
    return A.report_day_counts(report_backfill(spark, folder))


def fraud_events_per_client(spark, folder):
    return A.fraud_events_per_client(report_backfill(spark, folder))


def report_spec_observed_diff(spark, folder):
    wh = _stored(spark, folder)
    diff = A.set_difference(R.fraud_report(wh), R.fraud_report_observed(wh), "spec_only", "observed_only")
    return diff.select("side", *R.REPORT_COLUMNS)


# ------------------------------------------------------------------ daily job
def _job(spark, folder, steps=None, name="daily"):
    inp = _inputs(spark, folder)
    store = WarehouseStore(spark, new_store_path(spark, name))
    job = DailyJob(spark, inp, store) if steps is None else DailyJob(spark, inp, store, steps)
    return job, store, job.days()


def daily_run(spark, folder):
    job, store, days = _job(spark, folder)
    job.run(days)
    return store.report().select(*R.REPORT_COLUMNS)


def report_rerun_day(spark, folder):
    job, store, days = _job(spark, folder)
    job.run(days)
    job.run_day(EXAMPLE_DAY)
    return store.report().select(*R.REPORT_COLUMNS)


def restart_after_stop(spark, folder):
    """Days 1-3, day 4 stopped after its histories, then a restart that runs days 4-6."""
    job, store, days = _job(spark, folder)
    job.run(days[:3])
    if len(days) > 3:
        try:
            job.run_day(days[3], stop_after="histories")
        except StopRequested:
            pass
    job.run(days[3:])
    return store.report().select(*R.REPORT_COLUMNS)


def daily_run_from_files(spark, folder):
    """The daily job over the delivered text files and workbooks themselves."""
    store = WarehouseStore(spark, new_store_path(spark, "daily-files"))
    job = job_over_files(spark, read_table(spark, folder, "delivered_files"), _inputs(spark, folder), store)
    job.run(job.days())
    return store.report().select(*R.REPORT_COLUMNS)


def missing_file_recovery(spark, folder):
    """How the reports change when a day's transaction file turns up after all other days have run."""
    inp = _inputs(spark, folder)
    store = WarehouseStore(spark, new_store_path(spark, "late-file"))
    job = DailyJob(spark, replace(inp, tx=inp.tx.where(~F.col("file_name").endswith(LATE_FILE))), store)
    job.run(job.days())
    before = store.report()
    job = DailyJob(spark, inp, store)
    job.run(job.days())
    return A.set_difference(store.report(), before, "added", "dropped").withColumnRenamed("side", "change")


def quarantine_replay(spark, folder):
    """Operations loaded from the quarantine once two further spellings are accepted."""
    job = DailyJob(spark, _inputs(spark, folder), WarehouseStore(spark, new_store_path(spark, "replay")))
    job.backfill()
    return job.replay_quarantine()


def source_reconciliation(spark, folder):
    """Keys on which the loaded histories and the latest source pulls disagree."""
    wh, inp = _final(spark, folder), _inputs(spark, folder)
    return (
        reconciled(wh.cards, H.card_rows(inp.cards), H.CARDS)
        .unionByName(reconciled(wh.accounts, H.account_rows(inp.accounts), H.ACCOUNTS))
        .unionByName(reconciled(wh.clients, H.client_rows(inp.clients), H.CLIENTS))
    )


def fraud_case_operations(spark, folder):
    """The operations that prove each different-city and amount-probing event."""
    return case_operations(_stored(spark, folder))


def compromised_terminals(spark, folder):
    """Terminals where card data may have been stolen: probed cards had been used there before."""
    return networks.compromised_terminals(_stored(spark, folder))


def linked_client_groups(spark, folder):
    """Clients tied together by cards and accounts that passed between them, with their fraud events."""
    return networks.linked_client_groups(_stored(spark, folder))


def legacy_card_history_takeover(spark, folder):
    """The card history that the original job left behind, made gapless and brought in line with the source."""
    pulls = _inputs(spark, folder).cards
    return H.as_text(taken_over(_observed_cards(spark, pulls), H.card_rows(pulls), H.CARDS), H.CARDS)


def legacy_warehouse_cutover(spark, folder):
    """Reports of the days that this job runs after taking over the warehouse of the original one."""
    job, store, days = _job(spark, folder, name="cutover")
    job.take_over(days[:TAKEN_OVER_DAYS])
    job.run(days[TAKEN_OVER_DAYS:])
    return store.report().select(*R.REPORT_COLUMNS).distinct()


def restatement_causes(spark, folder):
    """The part of the warehouse that changed each restated alert."""
    job, _, days = _job(spark, folder, name="causes")
    job.run(days)
    return restated_by(job)


def report_restatement(spark, folder):
    # the daily job is many small steps: the backfill fills the cores that they leave idle
    with ThreadPoolExecutor(max_workers=2) as pool:
        daily, backfill = pool.map(lambda report: report(spark, folder), (daily_run, _stored_backfill))
    diff = A.set_difference(backfill, daily, "added", "dropped")
    return diff.select(*R.REPORT_COLUMNS, "side")


def report_append(spark, folder):
    """Reports of two days written to one store, the first day written twice."""
    inp = _inputs(spark, folder)
    store, state = WarehouseStore(spark, new_store_path(spark, "report-append")), Manifest(seq=1)
    days = report_days(inp)
    later = days[days.index(EXAMPLE_DAY) + 1] if EXAMPLE_DAY in days and days[-1] != EXAMPLE_DAY else EXAMPLE_DAY
    for d in (EXAMPLE_DAY, later, EXAMPLE_DAY):
        store.write_report(state, R.fraud_report(build_warehouse(inp, as_of=d).for_day(d).materialized()), d)
    store.commit(state)
    return store.report().select(*R.REPORT_COLUMNS)


def _load(spark, folder, step):
    job, store, days = _job(spark, folder, steps=(step,), name=f"load-{step}")
    job.run(days)
    return store, store.manifest(), job


def transactions_file_load(spark, folder):
    store, m, _ = _load(spark, folder, "transactions")
    return store.fact(m, FACT_SCHEMA)


def blacklist_file_load(spark, folder):
    store, m, _ = _load(spark, folder, "blacklist")
    return store.blacklist(m, BLACKLIST_SCHEMA)


def terminals_snapshot_load(spark, folder):
    store, m, job = _load(spark, folder, "terminals")
    return H.as_text(store.history(m, H.TERMINALS, job._term_like), H.TERMINALS)


def _cdc_load(spark, folder, spec):
    store, m, job = _load(spark, folder, spec.name)
    return H.as_text(store.history(m, spec, job._rows[spec.name]), spec)


def cards_cdc_load(spark, folder):
    return _cdc_load(spark, folder, H.CARDS)


def accounts_cdc_load(spark, folder):
    return _cdc_load(spark, folder, H.ACCOUNTS)


def clients_cdc_load(spark, folder):
    return _cdc_load(spark, folder, H.CLIENTS)
