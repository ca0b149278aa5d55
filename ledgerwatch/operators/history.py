"""Type-2 histories: change capture and full-snapshot merges, rebuilt or stepped.

A history row is one version of a key: the tracked values, `effective_from`,
`effective_to` (TIMESTAMP_NTZ, closed at both ends, one-second steps, open end
9999-12-31 00:00:00) and `deleted_flg` ('N' live, 'Y' deleted at the source).

Two ways to build the same history:

* `merge_step` – one run (one pull or one snapshot file) merged into the
  previous history: a full outer join of the open versions with the staged
  rows and the live keys, one action per key.  The daily job uses it.
* `rebuild` – all runs at once.  Per key only two kinds of event matter: a
  staged row (`S`) and the first run of a gap in which the key is absent
  (`A`).  They are found with one window over the per-run key list; the
  events of a key (at most two per run) are then folded in order with a
  built-in higher-order `aggregate`, which yields the versions.  One shuffle
  on the key, no per-run loop, independent of how runs are split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import bound_text, delivery_date, minus_seconds, open_end
from .watermark import pull_order, stamp, staged_rows, watermark_chain


@dataclass(frozen=True)
class HistorySpec:
    """Key and tracked columns of one history (names as stored)."""

    name: str
    key: str
    tracked: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.tracked]


CARDS = HistorySpec("cards", "card_num", ("account_num",))
ACCOUNTS = HistorySpec("accounts", "account_num", ("valid_to", "client"))
CLIENTS = HistorySpec(
    "clients",
    "client_id",
    ("last_name", "first_name", "patronymic", "date_of_birth", "passport_num", "passport_valid_to", "phone"),
)
TERMINALS = HistorySpec("terminals", "terminal_id", ("terminal_type", "terminal_city", "terminal_address"))



# ---------------------------------------------------------------- source rows

def card_rows(pulls: DataFrame) -> DataFrame:
    """Card pulls in history names: card_num without trailing blanks, account -> account_num."""
    return pulls.select(
        F.rtrim("card_num").alias("card_num"), F.col("account").alias("account_num"),
        "create_dt", "update_dt", "pulled_at",
    )


def account_rows(pulls: DataFrame) -> DataFrame:
    return pulls.select(
        F.col("account").alias("account_num"), "valid_to", "client", "create_dt", "update_dt", "pulled_at",
    )


def client_rows(pulls: DataFrame) -> DataFrame:
    return pulls.select(*CLIENTS.columns, "create_dt", "update_dt", "pulled_at")


def terminal_rows(delivery: DataFrame) -> DataFrame:
    """Terminal snapshot rows, blanks around cells removed, one per (file, id).

    Repeated rows count once; differing rows of one id keep the greatest
    address (null lowest).  The run time is the delivery date at 00:00:00.
    """
    t = delivery.select(
        F.trim("terminal_id").alias("terminal_id"),
        F.trim("terminal_type").alias("terminal_type"),
        F.trim("terminal_city").alias("terminal_city"),
        F.trim("terminal_address").alias("terminal_address"),
        delivery_date(F.col("file_name")).cast("timestamp_ntz").alias("run_at"),
    )
    best = F.max(
        F.struct(
            F.col("terminal_address").isNotNull().alias("has_addr"),
            "terminal_address", "terminal_type", "terminal_city",
        )
    ).alias("r")
    return t.groupBy("run_at", "terminal_id").agg(best).select(
        "run_at", "terminal_id", "r.terminal_type", "r.terminal_city", "r.terminal_address",
    )


SOURCE_ROWS = {"cards": card_rows, "accounts": account_rows, "clients": client_rows}


# ---------------------------------------------------------------- staging

def stage_cdc(rows: DataFrame, spec: HistorySpec, update_first: bool = True, chain: DataFrame | None = None) -> DataFrame:
    """Staged rows of every pull, one per (pull, key): the latest stamp wins.

    Output: run_at (= pulled_at), key, v (struct of tracked values),
    first_from (create_dt of the chosen row), stamp.
    """
    staged = staged_rows(rows, update_first, chain)
    pick = F.max(
        F.struct(
            stamp(update_first).alias("stamp"),
            F.struct(*spec.tracked).alias("v"),
            F.col("create_dt").alias("first_from"),
            "update_dt",
        )
    ).alias("r")
    return staged.groupBy(F.col("pulled_at").alias("run_at"), spec.key).agg(pick).select(
        "run_at", spec.key, "r.v", "r.first_from", "r.stamp", "r.update_dt",
    )


def stage_snapshot(rows: DataFrame, spec: HistorySpec) -> DataFrame:
    """Every row of a full snapshot is staged; its change time is the run time."""
    return rows.select(
        "run_at", spec.key, F.struct(*spec.tracked).alias("v"),
        F.col("run_at").alias("first_from"), F.col("run_at").alias("stamp"),
    )


def live_keys(rows: DataFrame, key: str, run_col: str) -> DataFrame:
    """Distinct (run_at, key) present in each run."""
    return rows.select(F.col(run_col).alias("run_at"), key).distinct()


# ---------------------------------------------------------------- rebuild

def _version_type(spec: HistorySpec, v_type: str) -> str:
    return f"array<struct<frm:timestamp_ntz,flag:string,v:{v_type}>>"


def rebuild(staged: DataFrame, live: DataFrame, runs: DataFrame, spec: HistorySpec) -> DataFrame:
    """History after all runs, from the staged rows and live keys of every run.

    `runs` lists every run (run_at) once, so that absences are seen even in a
    run where a key is missing.
    """
    # one row per run (bounded by the number of runs), broadcast to the key scans
    order = (
        runs.select("run_at").distinct()
        .withColumn("ord", F.row_number().over(Window.orderBy("run_at")))
        .withColumn("last_ord", F.max("ord").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    )
    order_b = F.broadcast(order)

    # first run of every gap of a key that was present before
    present = live.join(order_b, "run_at").select(spec.key, "ord", "last_ord")
    nxt = F.lead("ord").over(Window.partitionBy(spec.key).orderBy("ord"))
    gaps = (
        present.withColumn("next_ord", nxt)
        .filter(
            (F.col("ord") < F.col("last_ord"))
            & (F.col("next_ord").isNull() | (F.col("next_ord") > F.col("ord") + 1))
        )
        .select(spec.key, (F.col("ord") + 1).alias("ord"))
        .join(order_b.select("ord", "run_at"), "ord")
    )
    v_type = staged.schema["v"].dataType.simpleString()
    ev_s = staged.join(order_b.select("run_at", "ord"), "run_at").select(
        spec.key, "ord", F.lit("S").alias("kind"), "run_at", "v", "first_from", "stamp",
    )
    ev_a = gaps.select(
        spec.key, "ord", F.lit("A").alias("kind"), "run_at",
        F.lit(None).cast(v_type).alias("v"),
        F.lit(None).cast("timestamp_ntz").alias("first_from"),
        F.lit(None).cast("timestamp_ntz").alias("stamp"),
    )
    events = ev_s.unionByName(ev_a)
    per_key = events.groupBy(spec.key).agg(
        F.array_sort(F.collect_list(F.struct("ord", "kind", "run_at", "v", "first_from", "stamp"))).alias("ev")
    )
    init = F.struct(
        F.lit(0).alias("st"),
        F.lit(None).cast(v_type).alias("v"),
        F.lit(None).cast("timestamp_ntz").alias("frm"),
        F.array().cast(_version_type(spec, v_type)).alias("out"),
    )
    versions = per_key.select(spec.key, F.aggregate("ev", init, _fold_step, lambda a: a["out"]).alias("out"))
    return _close_versions(versions, spec)


def _fold_step(acc: Column, x: Column) -> Column:
    """One event applied to the state of a key (0 none, 1 open N, 2 open Y)."""
    st, v, frm = acc["st"], acc["v"], acc["frm"]
    change_at = F.when(x["stamp"] > frm, x["stamp"]).otherwise(x["run_at"])

    def emit(new_st, new_v, new_frm, flag):
        return F.struct(
            F.lit(new_st).alias("st"),
            new_v.alias("v"),
            new_frm.alias("frm"),
            F.concat(acc["out"], F.array(F.struct(new_frm.alias("frm"), F.lit(flag).alias("flag"), new_v.alias("v")))).alias("out"),
        )

    is_s = x["kind"] == "S"
    return (
        F.when(is_s & (st == 0), emit(1, x["v"], x["first_from"], "N"))
        .when(is_s & (st == 1) & ~v.eqNullSafe(x["v"]), emit(1, x["v"], change_at, "N"))
        .when(is_s & (st == 2), emit(1, x["v"], change_at, "N"))
        .when(~is_s & (st == 1), emit(2, v, x["run_at"], "Y"))
        .otherwise(acc)
    )


def _close_versions(versions: DataFrame, spec: HistorySpec) -> DataFrame:
    """Each version ends one second before the next one starts; the last is open."""
    closed = F.transform(
        "out",
        lambda e, i: F.struct(
            e["frm"].alias("effective_from"),
            F.coalesce(minus_seconds(F.get(F.col("out"), i + 1)["frm"]), open_end()).alias("effective_to"),
            e["flag"].alias("deleted_flg"),
            e["v"].alias("v"),
        ),
    )
    return (
        versions.select(spec.key, F.inline(closed))
        .select(spec.key, *[F.col("v")[c].alias(c) for c in spec.tracked], "effective_from", "effective_to", "deleted_flg")
    )


def rebuild_cdc(pulls: DataFrame, spec: HistorySpec, update_first: bool = True) -> DataFrame:
    """History of a change-captured source after every pull in `pulls`."""
    rows = SOURCE_ROWS[spec.name](pulls)
    chain = watermark_chain(rows)
    return rebuild(
        stage_cdc(rows, spec, update_first, chain),
        live_keys(rows, spec.key, "pulled_at"),
        rows.select(F.col("pulled_at").alias("run_at")),
        spec,
    )


def rebuild_terminals(delivery: DataFrame) -> DataFrame:
    """Terminal history after every snapshot file in `delivery`."""
    rows = terminal_rows(delivery)
    return rebuild(
        stage_snapshot(rows, TERMINALS),
        live_keys(rows, TERMINALS.key, "run_at"),
        rows.select("run_at"),
        TERMINALS,
    )


# ---------------------------------------------------------------- one run

def merge_step(hist: DataFrame, staged: DataFrame, live: DataFrame, run_at: Column, spec: HistorySpec,
               observed: bool = False) -> DataFrame:
    """History after one more run.

    `staged`: key, v, first_from, stamp (one row per key); `live`: the run's keys.
    Spec rules: a new key opens at first_from; a changed open N version ends at
    c - 1 s and the new one opens at c = stamp (or the run time when the stamp
    is not after the open start); an open N key absent from the run ends at
    run - 1 s and a Y version opens; a Y key staged again reopens as N.

    `observed=True` follows the original job: every opened version starts at the
    staged row's create_dt, a changed version ends at update_dt - 1 s (null and
    no new version when there is none), Y keys are never reopened, and only a
    key with no version at all is new.
    """
    k = spec.key
    v_cols = F.struct(*spec.tracked)
    is_open = F.col("effective_to") == open_end()
    if observed:
        is_open = is_open & (F.col("deleted_flg") == "N")
    open_v = hist.filter(is_open).select(
        k, v_cols.alias("o_v"), F.col("effective_from").alias("o_from"), F.col("deleted_flg").alias("o_flag"),
    )
    rest = hist.filter(~is_open | F.col("effective_to").isNull())
    s = staged.select(k, F.col("v").alias("s_v"), "first_from", "stamp", *(["update_dt"] if observed else []))
    lv = live.select(k).distinct().withColumn("live", F.lit(True))
    if observed:
        known = hist.select(k).distinct().withColumn("known", F.lit(True))
        s = s.join(known, k, "left")
    j = open_v.join(s, k, "full_outer").join(lv, k, "left")

    v_type = hist.select(v_cols.alias("v")).schema["v"].dataType.simpleString()
    row_t = f"struct<effective_from:timestamp_ntz,effective_to:timestamp_ntz,deleted_flg:string,v:{v_type}>"

    def ver(frm, to, flag, v):
        flag = flag if isinstance(flag, Column) else F.lit(flag)
        return F.struct(frm.alias("effective_from"), to.alias("effective_to"), flag.alias("deleted_flg"), v.alias("v"))

    o_from, o_v, o_flag, s_v = F.col("o_from"), F.col("o_v"), F.col("o_flag"), F.col("s_v")
    has_o, has_s = o_from.isNotNull(), F.col("first_from").isNotNull()
    changed = has_o & has_s & ~o_v.eqNullSafe(s_v)
    keep = F.array(ver(o_from, open_end(), o_flag, o_v))
    gone = has_o & (o_flag == "N") & ~has_s & F.col("live").isNull()
    if not observed:
        c = F.when(F.col("stamp") > o_from, F.col("stamp")).otherwise(run_at)
        out = (
            F.when(~has_o & has_s, F.array(ver(F.col("first_from"), open_end(), "N", s_v)))
            .when((o_flag == "N") & changed, F.array(ver(o_from, minus_seconds(c), "N", o_v), ver(c, open_end(), "N", s_v)))
            .when((o_flag == "Y") & has_s, F.array(ver(o_from, minus_seconds(c), "Y", o_v), ver(c, open_end(), "N", s_v)))
            .when(gone, F.array(ver(o_from, minus_seconds(run_at), "N", o_v), ver(run_at, open_end(), "Y", o_v)))
            .when(has_o, keep)
        )
    else:
        upd = F.col("update_dt")
        out = (
            F.when(~has_o & has_s & F.col("known").isNull(), F.array(ver(F.col("first_from"), open_end(), "N", s_v)))
            .when(changed & upd.isNotNull(),
                  F.array(ver(o_from, minus_seconds(upd), "N", o_v), ver(F.col("first_from"), open_end(), "N", s_v)))
            .when(changed, F.array(ver(o_from, F.lit(None).cast("timestamp_ntz"), "N", o_v)))
            .when(gone, F.array(ver(o_from, minus_seconds(run_at), "N", o_v), ver(run_at, open_end(), "Y", o_v)))
            .when(has_o, keep)
        )
    new_rows = j.select(k, F.inline(F.coalesce(out.cast(f"array<{row_t}>"), F.array().cast(f"array<{row_t}>"))))
    new_rows = new_rows.select(k, *[F.col("v")[c].alias(c) for c in spec.tracked], "effective_from", "effective_to", "deleted_flg")
    return rest.select(*new_rows.columns).unionByName(new_rows)


def empty_history(spark, spec: HistorySpec, like: DataFrame) -> DataFrame:
    """A history with no versions, typed like the tracked columns of `like`."""
    fields = ", ".join(f"`{c}` {like.schema[c].dataType.simpleString()}" for c in spec.columns)
    return spark.createDataFrame(
        [], f"{fields}, effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"
    )


def changed_since(before: DataFrame, after: DataFrame, spec: HistorySpec) -> DataFrame:
    """Keys that two states of a history show differently, and the first instant at which they do (`since`).

    The versions of a key follow one another without gaps, so their starts tell all.
    """
    version = [*spec.columns, "effective_from", "deleted_flg"]
    both = before.select(*version, F.lit(-1).alias("_n")).unionByName(after.select(*version, F.lit(1).alias("_n")))
    differ = both.groupBy(*version).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return differ.groupBy(spec.key).agg(F.min("effective_from").alias("since"))


# ---------------------------------------------------------------- views

def as_text(hist: DataFrame, spec: HistorySpec) -> DataFrame:
    """History with its bounds as text yyyy-MM-dd HH:mm:ss."""
    return hist.select(
        *spec.columns,
        bound_text(F.col("effective_from")).alias("effective_from"),
        bound_text(F.col("effective_to")).alias("effective_to"),
        "deleted_flg",
    )


def valid_at(hist: DataFrame, ts: Column, alive_only: bool = True) -> DataFrame:
    """Versions valid at one instant (closed bounds), live ones only by default."""
    cond = (F.col("effective_from") <= ts) & (ts <= F.col("effective_to"))
    if alive_only:
        cond = cond & (F.col("deleted_flg") == "N")
    return hist.filter(cond)


def integrity_problems(hist: DataFrame, spec: HistorySpec) -> DataFrame:
    """Inverted, overlapping, gapped or doubly open versions of one history."""
    k = spec.key
    w = Window.partitionBy(k).orderBy("effective_from", "effective_to")
    prev_to = F.lag("effective_to").over(w)
    per_row = hist.select(
        k, "effective_from", "effective_to",
        (F.col("effective_from") > F.col("effective_to")).alias("inverted"),
        (F.col("effective_from") <= prev_to).alias("overlap"),
        (F.col("effective_from") > prev_to + F.expr("INTERVAL 1 SECOND")).alias("gap"),
    )
    flags = per_row.groupBy(k).agg(
        F.max(F.coalesce("inverted", F.lit(False))).alias("inverted"),
        F.max(F.coalesce("overlap", F.lit(False))).alias("overlap"),
        F.max(F.coalesce("gap", F.lit(False))).alias("gap"),
        (F.sum(F.when(F.col("effective_to") == open_end(), 1).otherwise(0)) > 1).alias("open_twice"),
    )
    problems = F.filter(
        F.array(*[F.when(F.col(p), F.lit(p)) for p in ("inverted", "overlap", "gap", "open_twice")]),
        lambda p: p.isNotNull(),
    )
    return flags.select(
        F.lit(spec.name).alias("table_name"), F.col(k).alias("key_value"), F.explode(problems).alias("problem"),
    )


def fail_on_problems(problems: DataFrame) -> None:
    """Stop the run if any version is broken."""
    if problem := problems.first():
        raise ValueError(f"history {problem['table_name']} is broken: {problem}")
