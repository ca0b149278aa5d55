"""The daily job: load one delivery day into the warehouse store, then report it.

Store layout under one root folder (any Hadoop-compatible path):

    facts/transactions/run=<id>/trans_day=<date>/   appended per run
    facts/blacklist/run=<id>/
    quarantine/run=<id>/                             refused delivery rows, as delivered
    deliveries/run=<id>/                             the files a run took, with their row counts
    hist/<name>/run=<id>/                            full history snapshot per run
    report/report_dt=<date>/run=<id>/                the report of one day
    manifests/seq=<n>/                               committed states, one per day

Nothing is read except through the latest manifest: facts are filtered to the
runs it lists, histories come from the snapshot paths it names, watermarks
from its values, and each day's report from the folder it names.  A run writes
everything under its own run id and commits by writing the next manifest last; a
run stopped before that leaves files no manifest names, so they are ignored and
the day is simply run again.  Rerunning a committed day inserts nothing: it
computes that day's report on the state that day committed and names the new
report, also an empty one, in a further revision of the latest manifest.

A file counts as processed once a committed day names it.  When one turns up for
a day that later days have already passed, `run` goes back to the state before
that day, replays it and the later days, and commits all of them at once.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import WATERMARK_SEED, delivery_date, moment
from ..operators import facts
from ..operators import history as H
from ..operators.rules import fraud_report
from ..operators.takeover import completed, observed_history, taken_over
from ..operators.watermark import offered_watermark, stamp, watermark_chain
from ..sources.deliveries import decoded
from ..sources.session import stored
from ..sources.tables import Inputs
from .warehouse import KINDS, Warehouse, build_warehouse, delivered_files, inputs_of_days

log = logging.getLogger(__name__)

CDC = (H.CARDS, H.ACCOUNTS, H.CLIENTS)
STEPS = ("cards", "accounts", "clients", "transactions", "blacklist", "terminals", "report")


class StopRequested(RuntimeError):
    """Raised to simulate a job stopped in the middle of a day."""


@dataclass
class Manifest:
    seq: int = 0
    revision: int = 0
    days: list[str] = field(default_factory=list)
    watermarks: dict[str, str] = field(default_factory=dict)
    hist: dict[str, str] = field(default_factory=dict)
    fact_runs: list[str] = field(default_factory=list)
    blacklist_runs: list[str] = field(default_factory=list)
    #: Per day, the table of the files that its load took, with their row counts.
    deliveries: dict[str, str] = field(default_factory=dict)
    #: Tables of refused delivery rows.
    quarantine: list[str] = field(default_factory=list)
    processed_pulls: list[str] = field(default_factory=list)
    reports: dict[str, str] = field(default_factory=dict)
    #: The manifest that committed each day.
    day_states: dict[str, int] = field(default_factory=dict)

    def changed(self, *changes: dict) -> "Manifest":
        """A copy with further entries in its lists and maps."""
        new = Manifest.from_json(self.to_json())
        for change in changes:
            for name, more in change.items():
                old = getattr(new, name)
                setattr(new, name, {**old, **more} if isinstance(old, dict) else [*old, *more])
        return new

    def to_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "Manifest":
        return Manifest(**json.loads(text))


class WarehouseStore:
    """Committed state of the warehouse in one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # ------------------------------------------------------------ manifests
    def manifest(self, seq: int | None = None) -> Manifest:
        """The latest manifest, or the latest revision of number `seq`; an empty one if none was committed."""
        number = lambda name: F.get_json_object("value", f"$.{name}").cast("int")
        try:
            told = self.spark.read.text(self.path("manifests", "*")).select("value")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return Manifest()
        rows = told.where(F.lit(True) if seq is None else number("seq") == seq)
        last = rows.orderBy(number("seq").desc(), number("revision").desc()).first()
        return Manifest.from_json(last["value"]) if last else Manifest()

    def commit(self, *states: Manifest) -> None:
        """Publish one or more states, in order, with a single file."""
        (
            self.spark.createDataFrame([(m.to_json(),) for m in states], "value string")
            .coalesce(1)
            .write.mode("append")  # an earlier commit may have stopped before it published its file
            .text(self.path("manifests", f"seq={states[-1].seq}"))
        )

    # ------------------------------------------------------------ readers
    def fact(self, m: Manifest, schema: str, since: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
        """Committed operations, of the days from `since` to `until` if given; other days are not read."""
        return self._runs(self.path("facts", "transactions"), m.fact_runs, schema, ", trans_day date",
                          *(F.col("trans_day") >= d for d in [since] if d), *(F.col("trans_day") <= d for d in [until] if d))

    def blacklist(self, m: Manifest, schema: str) -> DataFrame:
        return self._runs(self.path("facts", "blacklist"), m.blacklist_runs, schema, "")

    def _runs(self, base: str, runs: list[str], schema: str, partitions: str, *tests: Column) -> DataFrame:
        """Rows of the committed runs only (a run may have written no rows)."""
        columns = self.spark.createDataFrame([], schema).columns
        if not runs:
            return self.spark.createDataFrame([], schema)
        df = (
            self.spark.read.schema(f"{schema}, run string{partitions}")
            .option("basePath", base)
            .parquet(*[f"{base}/run={r}" for r in runs])
        )
        for test in tests:
            df = df.where(test)
        return df.select(*columns)

    def history(self, m: Manifest, spec: H.HistorySpec, like: DataFrame) -> DataFrame:
        p = m.hist.get(spec.name)
        if p is None:
            return H.empty_history(self.spark, spec, like)
        return self.spark.read.parquet(p)

    def deliveries(self, m: Manifest) -> DataFrame:
        """The processed files, with the good, rejected and already loaded rows of the transaction files."""
        return self._tables(m.deliveries.values(), DELIVERIES_SCHEMA)

    def quarantine(self, m: Manifest) -> DataFrame:
        """Refused transaction rows as delivered, each with its first failed test."""
        return self._tables(m.quarantine, QUARANTINE_SCHEMA)

    def _tables(self, paths: Iterable[str], schema: str) -> DataFrame:
        paths = sorted(set(paths))
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def report(self, m: Manifest | None = None) -> DataFrame:
        """The committed reports of all days."""
        paths = sorted((m or self.manifest()).reports.values())
        if not paths:
            return self.spark.createDataFrame([], REPORT_SCHEMA)
        rows = self.spark.read.schema(f"{REPORT_SCHEMA}, run string").option("basePath", self.path("report")).parquet(*paths)
        return rows.drop("run")

    def write_report(self, m: Manifest, report: DataFrame, day: dt.date) -> None:
        """Write the report of a day into its partition and name it in the manifest, in place of an earlier one."""
        path = self.path("report", f"report_dt={day.isoformat()}", f"run={uuid.uuid4().hex[:8]}")
        report.drop("report_dt").write.mode("errorifexists").parquet(path)
        m.reports = {**m.reports, day.isoformat(): path}


FACT_SCHEMA = (
    "trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, "
    "amt decimal(18,2), oper_result string, terminal string, load_date date"
)
BLACKLIST_SCHEMA = "passport_num string, entry_dt date, load_date date"
QUARANTINE_SCHEMA = (
    "transaction_id string, transaction_date string, amount string, card_num string, oper_type string, "
    "oper_result string, terminal string, file_name string, reason string"
)
DELIVERIES_SCHEMA = "file_name string, kind string, delivery_date date, good long, rejected long, already_loaded long"
REPORT_SCHEMA = "event_dt timestamp_ntz, passport string, fio string, phone string, event_type string, report_dt date"


class DailyJob:
    """Runs delivery days against a `WarehouseStore`, one commit per day."""

    def __init__(self, spark: SparkSession, inputs: Inputs, store: WarehouseStore,
                 steps: Iterable[str] = STEPS):
        self.spark = spark
        self.inputs = inputs
        self.store = store
        self.steps = tuple(steps)
        self._rows = {s.name: H.SOURCE_ROWS[s.name](getattr(inputs, s.name)) for s in CDC}
        self._term_like = H.terminal_rows(inputs.terminals)
        self._listing: DataFrame | None = None
        self._kinds_by_day: dict[dt.date, set[str]] = {}
        self._pulls: dict[str, dict[dt.date, list[dt.datetime]]] = {}

    # ------------------------------------------------------------------ state
    def warehouse(self, m: Manifest, day: dt.date | None = None) -> Warehouse:
        """The committed tables, for the report of one day or of all."""
        days = self.spark.createDataFrame(
            [(d,) for d in ([day] if day else map(dt.date.fromisoformat, m.days))], "report_dt date")
        fact = self.store.fact(m, FACT_SCHEMA, day and day - dt.timedelta(days=1), day)
        if day:  # no rule looks back further than an hour
            fact = fact.where(F.col("trans_date") >= moment(dt.datetime.combine(day, dt.time()) - dt.timedelta(hours=1)))
        return Warehouse(
            fact=fact,
            blacklist=self.store.blacklist(m, BLACKLIST_SCHEMA),
            terminals=self.store.history(m, H.TERMINALS, self._term_like),
            cards=self.store.history(m, H.CARDS, self._rows["cards"]),
            accounts=self.store.history(m, H.ACCOUNTS, self._rows["accounts"]),
            clients=self.store.history(m, H.CLIENTS, self._rows["clients"]),
            days=days,
        )

    def listing(self) -> DataFrame:
        """Delivered files with their kind and delivery date, listed once per job (one row per file)."""
        if self._listing is None:
            files = delivered_files(self.inputs).where(F.col("kind").isin(*KINDS) & F.col("delivery_date").isNotNull())
            self._listing = stored(files, "files")
            for r in self._listing.select("delivery_date", "kind").distinct().collect():
                self._kinds_by_day.setdefault(r["delivery_date"], set()).add(r["kind"])
        return self._listing

    def missing(self, day: dt.date) -> list[str]:
        """The kinds of file that the steps of this job need and that the day lacks."""
        self.listing()
        return [k for k in self.kinds() if k not in self._kinds_by_day.get(day, ())]

    def late_days(self, m: Manifest) -> list[dt.date]:
        """Complete days with an unprocessed file though they, or later days, are committed."""
        if not m.days or not self.kinds():
            return []
        new = self.listing().where(F.col("kind").isin(*self.kinds())).join(
            self.store.deliveries(m).select("file_name"), "file_name", "left_anti")
        passed = new.where(F.col("delivery_date") <= dt.date.fromisoformat(m.days[-1]))
        days = [r[0] for r in passed.select("delivery_date").distinct().collect()]
        return sorted(d for d in days if not self.missing(d))

    def pulls_of(self, name: str, day: dt.date) -> list[dt.datetime]:
        """Pull times of one source on one day (its distinct pull times, listed once per job)."""
        if name not in self._pulls:
            by_day: dict[dt.date, list[dt.datetime]] = {}
            for r in self._rows[name].select("pulled_at").distinct().collect():
                by_day.setdefault(r["pulled_at"].date(), []).append(r["pulled_at"])
            self._pulls[name] = by_day
        return sorted(self._pulls[name].get(day, []))

    def kinds(self) -> list[str]:
        """The kinds of file that the steps of this job need; a report needs all."""
        return [k for k, step in zip(KINDS, ("transactions", "terminals", "blacklist"), strict=True)
                if step in self.steps or "report" in self.steps]

    def days(self) -> list[dt.date]:
        """Days on which a file or pull that the steps take was delivered; those lacking one are skipped when run."""
        self.listing()
        found = {d for d, kinds in self._kinds_by_day.items() if kinds & set(self.kinds())}
        if not self.kinds():
            for spec in CDC:
                if spec.name in self.steps:
                    self.pulls_of(spec.name, dt.date.min)
                    found |= set(self._pulls[spec.name])
        return sorted(found)

    # ------------------------------------------------------------------ a day
    def run_day(self, day: dt.date, stop_after: str | None = None) -> bool:
        """Load and report one delivery day; returns False when the day is skipped."""
        m = self.store.manifest()
        key = day.isoformat()
        if key in m.days:
            log.info("day %s already committed; rewriting its report only", key)
            if "report" in self.steps:
                self._report(self.store.manifest(m.day_states[key]), day, m)
                m.revision += 1
                self.store.commit(m)
            return True
        if missing := self.missing(day):
            log.warning("day %s skipped: no %s file", key, ", ".join(missing))
            return False
        self.store.commit(self._loaded(m, day, m.seq + 1, stop_after))
        return True

    def run(self, days: Iterable[dt.date]) -> None:
        """Load the given days that are not committed yet, in order.

        A file delivered for a day that is already behind the committed ones is
        noticed: its day and all later ones are replayed first (see `recover`).
        """
        days = sorted(days)
        late = [d for d in self.late_days(self.store.manifest()) if d in days]
        if late:
            self.recover(late)
        done = self.store.manifest().days
        for d in days:
            if d.isoformat() not in done:
                self.run_day(d)

    def recover(self, late: list[dt.date]) -> None:
        """Load late days in their place: facts, histories and reports as if all had come on time.

        The state before the first late day is taken up again, that day and every
        committed later one are loaded onto it, and all new states are committed
        with one file, which also replaces the reports of those days.  A stop before
        that changes nothing.  Rows mended in the quarantine since then are refused
        again; `replay_quarantine` takes them back.
        """
        m, first = self.store.manifest(), min(late).isoformat()
        log.warning("late deliveries for %s; replaying from %s", ", ".join(map(str, late)), first)
        kept = [d for d in m.days if d < first]
        state = self.store.manifest(m.day_states[kept[-1]]) if kept else Manifest()
        state = replace(state, days=kept, reports={d: p for d, p in m.reports.items() if d < first},
                        day_states={d: n for d, n in m.day_states.items() if d < first})
        replayed = []
        for day in sorted({*late, *(dt.date.fromisoformat(d) for d in m.days if d >= first)}):
            state = self._loaded(state, day, m.seq + len(replayed) + 1)
            replayed.append(state)
        self.store.commit(*replayed)

    def backfill(self) -> None:
        """Load all complete days at once into an empty store: its state after the last one, without reports.

        Each history is rebuilt from all pulls in one job, so the cost does not grow
        with the number of days.  Earlier states aren't kept: a late file replays all days.
        """
        self._load_at_once([d for d in self.days() if not self.missing(d)])

    def take_over(self, days: list[dt.date]) -> None:
        """Start an empty store from the warehouse that the original job left after the given days.

        Operations, passports and terminals are loaded anew from the files.  The card,
        account and client histories are those of the original job, made gapless and
        brought in line with the last pull, which the next pull then continues.  All is
        one commit, made only if the histories are sound.
        """
        inputs, histories = inputs_of_days(self.inputs, days), {}
        for spec in CDC:
            source = H.SOURCE_ROWS[spec.name](getattr(inputs, spec.name))
            old = observed_history(source, spec, update_first=spec == H.CARDS)
            histories[spec.name] = completed(taken_over(old, source, spec), source, spec)
        self._load_at_once(days, histories)

    def _load_at_once(self, days: list[dt.date], histories: dict[str, DataFrame] | None = None) -> None:
        """Commit some days as one state; given histories stand in for rebuilt ones."""
        if self.store.manifest().days:
            raise ValueError("the store already holds committed days")
        inputs, run_id = inputs_of_days(self.inputs, days), f"backfill-{uuid.uuid4().hex[:8]}"
        wh, keys = replace(build_warehouse(inputs), **(histories or {})), [d.isoformat() for d in days]
        hist = {s.name: self.store.path("hist", s.name, f"run={run_id}") for s in (*CDC, H.TERMINALS)}
        refused, taken = self.store.path("quarantine", f"run={run_id}"), self.store.path("deliveries", f"run={run_id}")
        files = self.listing().where(F.col("delivery_date").isin(*days))
        counts = facts.delivery_quality_counts(inputs.tx).select(
            "file_name", "good", "rejected", F.col("known").alias("already_loaded"))

        def watermark(spec: H.HistorySpec) -> dict:
            rows = H.SOURCE_ROWS[spec.name](getattr(inputs, spec.name))
            chain = watermark_chain(rows).select("pulled_at", "wm_after").collect()  # one row per pull
            if histories and chain:  # the last pull counts as staged whole
                last = max(r["pulled_at"] for r in chain)
                mark = rows.where(F.col("pulled_at") == moment(last)).agg(F.max(offered_watermark()).alias("wm_after")).first()
                return {"processed_pulls": [f"{spec.name}@{r['pulled_at'].isoformat()}" for r in chain],
                        "watermarks": {spec.name: mark["wm_after"].isoformat()}}
            return {"processed_pulls": [f"{spec.name}@{r['pulled_at'].isoformat()}" for r in chain],
                    "watermarks": {spec.name: max(r["wm_after"] for r in chain).isoformat()} if chain else {}}

        jobs: list[Callable[[], dict | None]] = [
            *(partial(getattr(wh, name).write.parquet, path) for name, path in hist.items()),
            *(partial(watermark, spec) for spec in CDC),
            partial(self._write_fact, wh.fact, run_id),
            partial(wh.blacklist.write.parquet, self.store.path("facts", "blacklist", f"run={run_id}")),
            partial(facts.refused(inputs.tx).write.parquet, refused),
            partial(files.join(counts, "file_name", "left").write.parquet, taken),
        ]
        new = Manifest(seq=1).changed(*_together(jobs), {
            "days": keys, "hist": hist, "fact_runs": [run_id], "blacklist_runs": [run_id], "quarantine": [refused],
            "deliveries": {k: taken for k in keys}, "day_states": {k: 1 for k in keys}})
        self._check_histories(new)
        self.store.commit(new)

    def replay_quarantine(self) -> DataFrame:
        """Load refused rows whose time or amount is only written differently; returns the inserted ones.

        Mended rows leave the quarantine, also those whose id the fact already holds.
        The reports of the inserted operations' days are made anew on the new state.
        Everything is one commit, so a second replay inserts nothing.
        """
        m, run_id = self.store.manifest(), f"replay-{uuid.uuid4().hex[:8]}"
        refused = facts.respelled(self.store.quarantine(m))
        checked = facts.validated(refused)
        self._write_fact(facts.insert_new_transactions(
            checked.where(F.col("reason").isNull()).drop("reason"), self.store.fact(m, FACT_SCHEMA)), run_id)
        left = self.store.path("quarantine", f"run={run_id}")
        facts.still_refused(refused).write.parquet(left)
        new = m.changed({"fact_runs": [run_id]})
        new.seq, new.revision, new.quarantine = m.seq + 1, 0, [left]
        inserted = self.store.fact(replace(new, fact_runs=[run_id]), FACT_SCHEMA)
        touched = {r[0].isoformat() for r in inserted.select(F.to_date("trans_date")).distinct().collect()}
        touched &= set(m.days)
        new.day_states |= {d: new.seq for d in touched}
        _together([partial(self._report, new, dt.date.fromisoformat(d), new) for d in sorted(touched)])
        self.store.commit(new)
        return inserted

    # ------------------------------------------------------------------ steps
    def _loaded(self, m: Manifest, day: dt.date, seq: int, stop_after: str | None = None) -> Manifest:
        """The state after one more day, written but not committed."""
        key, run_id = day.isoformat(), f"{day:%Y%m%d}-{uuid.uuid4().hex[:8]}"
        jobs = [partial(self._load_cdc, m, spec, day, run_id) for spec in CDC if spec.name in self.steps]
        if stop_after == "histories":
            _together(jobs)
            raise StopRequested(f"stopped after the histories of {key}")
        names: dict[str, list[str]] = {}
        for r in self.listing().where(F.col("delivery_date") == day).collect():  # the files of one day
            names.setdefault(r["kind"], []).append(r["file_name"])
        if "transactions" in self.steps:
            jobs.append(partial(self._load_transactions, m, names["transactions"], run_id))
        if "blacklist" in self.steps:
            jobs.append(partial(self._load_blacklist, m, names["passport_blacklist"], run_id))
        if "terminals" in self.steps:
            jobs.append(partial(self._load_terminals, m, names["terminals"], day, run_id))
        # the loads are independent of each other: submit their jobs together
        new = m.changed(*_together(jobs), {"day_states": {key: seq}})
        new.seq, new.revision, new.days = seq, 0, sorted([*m.days, key])
        # so are the list of files, the check and the report of what was loaded
        jobs = []
        if self.kinds():
            jobs.append(partial(self._note_files, day, [n for of_kind in names.values() for n in of_kind], run_id))
        if stop_after != "loads":
            jobs.append(partial(self._check_histories, new))
            if "report" in self.steps:
                jobs.append(partial(self._report, new, day, new))
        noted = _together(jobs)
        if stop_after == "loads":
            raise StopRequested(f"stopped after the loads of {key}")
        new = new.changed(*noted)
        if stop_after == "report":
            raise StopRequested(f"stopped after the report of {key}")
        return new

    def _load_cdc(self, m: Manifest, spec: H.HistorySpec, day: dt.date, run_id: str) -> dict:
        rows = self._rows[spec.name]
        hist, path, done = self.store.history(m, spec, rows), None, []
        wm = dt.datetime.fromisoformat(m.watermarks.get(spec.name, WATERMARK_SEED.isoformat()))
        for pulled_at in self.pulls_of(spec.name, day):
            name = f"{spec.name}@{pulled_at.isoformat()}"
            if name in m.processed_pulls:
                continue
            pull = rows.filter(F.col("pulled_at") == moment(pulled_at))
            staged_rows = pull.filter(stamp() >= moment(wm))
            staged = staged_rows.groupBy(spec.key).agg(
                F.max(F.struct(stamp().alias("stamp"), F.struct(*spec.tracked).alias("v"),
                               F.col("create_dt").alias("first_from"), "update_dt")).alias("r")
            ).select(spec.key, "r.v", "r.first_from", "r.stamp", "r.update_dt")
            new_wm = staged_rows.agg(F.max(offered_watermark())).first()[0]
            merged = H.merge_step(hist, staged, pull.select(spec.key), moment(pulled_at), spec)
            path = self.store.path("hist", spec.name, f"run={run_id}-{pulled_at:%H%M%S}")
            merged.write.mode("errorifexists").parquet(path)
            hist, wm = self.spark.read.parquet(path), max(wm, new_wm or wm)
            done.append(name)
        if path is None:
            return {}
        return {"hist": {spec.name: path}, "watermarks": {spec.name: wm.isoformat()}, "processed_pulls": done}

    def _load_transactions(self, m: Manifest, names: list[str], run_id: str) -> dict:
        rows = self.inputs.tx.filter(F.col("file_name").isin(*names))
        refused = self.store.path("quarantine", f"run={run_id}")
        new = facts.insert_new_transactions(facts.good_rows(rows), self.store.fact(m, FACT_SCHEMA))
        _together([partial(facts.refused(rows).write.mode("errorifexists").parquet, refused), partial(self._write_fact, new, run_id)])
        return {"fact_runs": [run_id], "quarantine": [refused]}

    def _write_fact(self, new: DataFrame, run_id: str) -> None:
        """Append operations to the fact by day.

        They are written as the anti-join leaves them: spread by operation id over the
        shuffle partitions, so a day holding most of the batch is not one task.
        """
        (
            new.withColumn("trans_day", F.to_date("trans_date"))
            .write.mode("errorifexists")
            .partitionBy("trans_day")
            .parquet(self.store.path("facts", "transactions", f"run={run_id}"))
        )

    def _note_files(self, day: dt.date, names: list[str], run_id: str) -> dict:
        """Write down the files of a day (`names`) and what became of the rows of its transaction files."""
        files = self.listing().where((F.col("delivery_date") == day) & F.col("kind").isin(*self.kinds()))
        if "transactions" in self.steps:
            loaded = Manifest(fact_runs=[run_id], quarantine=[self.store.path("quarantine", f"run={run_id}")])
            counts = facts.rows_by_outcome(self.inputs.tx.where(F.col("file_name").isin(*names)),
                                           self.store.quarantine(loaded), self.store.fact(loaded, FACT_SCHEMA))
            files = files.join(counts, "file_name", "left")
        path = self.store.path("deliveries", f"run={run_id}")
        files.write.mode("errorifexists").parquet(path)
        return {"deliveries": {day.isoformat(): path}}

    def _load_blacklist(self, m: Manifest, names: list[str], run_id: str) -> dict:
        rows = self.inputs.blacklist.filter(F.col("file_name").isin(*names))
        new = facts.insert_new_passports(rows, self.store.blacklist(m, BLACKLIST_SCHEMA))
        new.write.mode("errorifexists").parquet(self.store.path("facts", "blacklist", f"run={run_id}"))
        return {"blacklist_runs": [run_id]}

    def _load_terminals(self, m: Manifest, names: list[str], day: dt.date, run_id: str) -> dict:
        rows = H.terminal_rows(self.inputs.terminals.filter(F.col("file_name").isin(*names)))
        hist = self.store.history(m, H.TERMINALS, self._term_like)
        at = moment(dt.datetime.combine(day, dt.time()))
        staged = H.stage_snapshot(rows, H.TERMINALS).drop("run_at")
        merged = H.merge_step(hist, staged, rows.select(H.TERMINALS.key), at, H.TERMINALS)
        path = self.store.path("hist", H.TERMINALS.name, f"run={run_id}")
        merged.write.mode("errorifexists").parquet(path)
        return {"hist": {H.TERMINALS.name: path}}

    def _check_histories(self, m: Manifest) -> None:
        """Stop the run before it commits if a history has overlapping, gapped or inverted versions."""
        found = [H.integrity_problems(self.spark.read.parquet(m.hist[spec.name]), spec)
                 for spec in (*CDC, H.TERMINALS) if spec.name in self.steps and spec.name in m.hist]
        if found:
            H.fail_on_problems(reduce(DataFrame.unionByName, found))

    def _report(self, state: Manifest, day: dt.date, into: Manifest) -> None:
        """Report a day on a state and name the result in the manifest `into`."""
        self.store.write_report(into, fraud_report(self.warehouse(state, day)), day)


def _together(jobs: list[Callable[[], dict | None]]) -> list[dict]:
    """Run independent jobs at the same time; what they add to the manifest, in their order."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        return [r for r in pool.map(lambda job: job(), jobs) if r]


def job_over_files(spark: SparkSession, files: DataFrame, pulls: Inputs, store: WarehouseStore) -> DailyJob:
    """A daily job over delivered files kept as bytes (path, content), in place of the row tables of `pulls`.

    Only days from the first one with an unprocessed file on are decoded, each file once.
    """
    day = delivery_date(F.col("path"))
    new = files.select(F.col("path").alias("file_name")).join(
        store.deliveries(store.manifest()).select("file_name"), "file_name", "left_anti")
    first = new.agg(F.min(delivery_date(F.col("file_name")))).first()[0]
    return DailyJob(spark, decoded(files.where(day >= first) if first else files.limit(0), pulls), store)


def report_days(inputs: Inputs) -> list[dt.date]:
    """Delivery dates of the transaction files (a handful of values)."""
    rows = inputs.tx.select(delivery_date(F.col("file_name")).alias("d")).distinct().collect()
    return sorted(r["d"] for r in rows if r["d"] is not None)
