"""Reports and checks over the loaded warehouse: lineage, quality, history views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import bound_text, open_end, epoch_seconds, full_name, full_name_strict, moment
from . import history as H
from .rules import PROBE_TYPES, PROBE_WINDOW, REPORT_COLUMNS, tx_at_terminals
from .sequence import previous_row, recent_predecessors
from ..plans.warehouse import Warehouse



def filter_success(fact: DataFrame) -> DataFrame:
    """Successful payments and withdrawals (exact text), the anchors of amount probing."""
    return fact.filter((F.col("oper_result") == "SUCCESS") & F.col("oper_type").isin(*PROBE_TYPES))


def day_window(fact: DataFrame, days: DataFrame) -> DataFrame:
    """Operations in each closed report day [D, D+1 day]; half_open marks [D, D+1 day)."""
    t = F.col("trans_date")
    d = F.to_date(t)
    cands = F.filter(F.array(d, F.when(t == d.cast("timestamp_ntz"), F.date_sub(d, 1))), lambda x: x.isNotNull())
    return (
        fact.select("trans_id", "trans_date", F.explode(cands).alias("report_dt"))
        .join(F.broadcast(days), "report_dt")
        .select("report_dt", "trans_id", "trans_date",
                (t < F.date_add(F.col("report_dt"), 1).cast("timestamp_ntz")).alias("half_open"))
    )


def band_join(fact: DataFrame, minutes: int = 20) -> DataFrame:
    """Each success anchor paired with the same card's payments and withdrawals of
    the preceding `minutes` (both ends inclusive, the anchor included).

    Equi-join on (card, time bucket) with partners copied into the next bucket,
    so a busy card is spread over many tasks; every pair is found exactly once.
    The start of each anchor's window is worked out once per anchor, as a busy
    card has thousands of candidates for each.
    """
    width = minutes * 60
    anchors = filter_success(fact).select(
        F.col("card_num").alias("a_card"), F.col("trans_id").alias("anchor_id"), F.col("trans_date").alias("min0"),
        F.floor(epoch_seconds(F.col("trans_date")) / width).alias("a_b"),
        (F.col("trans_date") - F.expr(f"INTERVAL {minutes} MINUTES")).alias("since"),
    )
    partners = fact.filter(F.col("oper_type").isin(*PROBE_TYPES)).select(
        "card_num", "trans_id", "trans_date", "oper_result",
        F.floor(epoch_seconds(F.col("trans_date")) / width).alias("b"),
    )
    partners = partners.withColumn("b", F.explode(F.array(F.col("b"), F.col("b") + 1)))
    cond = (
        (F.col("a_card") == F.col("card_num")) & (F.col("a_b") == F.col("b"))
        & (F.col("trans_date") >= F.col("since")) & (F.col("trans_date") <= F.col("min0"))
    )
    return anchors.join(partners, cond).select("card_num", "anchor_id", "min0", "trans_id", "trans_date", "oper_result")


def probe_candidates(fact: DataFrame) -> DataFrame:
    """Success anchors with more than two rejected partners in the preceding 20 minutes."""
    ops = fact.filter(F.col("oper_type").isin(*PROBE_TYPES)).withColumn("_rej", F.col("oper_result") == "REJECT")
    p = recent_predecessors(ops, ["card_num"], "trans_date", "trans_id", PROBE_WINDOW, 0, [], count_within="_rej")
    return p.filter((F.col("oper_result") == "SUCCESS") & (F.col("_cnt") > 2)).select(
        F.col("trans_id").alias("anchor_id"), "card_num", F.col("trans_date").alias("min0"),
        F.col("_cnt").cast("bigint").alias("rejects"),
    )


def lag_city(wh: Warehouse) -> DataFrame:
    ops = tx_at_terminals(wh).select("trans_id", "card_num", "trans_date", "terminal_city")
    p = previous_row(ops, "card_num", "trans_date", "trans_id", ["terminal_city", "trans_date"])
    return p.select("trans_id", "card_num", "trans_date", "terminal_city",
                    F.col("_prev")["terminal_city"].alias("last_city"),
                    F.col("_prev")["trans_date"].alias("last_date"))


def lag_amount(fact: DataFrame) -> DataFrame:
    ops = fact.filter(F.col("oper_type").isin(*PROBE_TYPES)).select("trans_id", "card_num", "trans_date", "amt")
    p = previous_row(ops, "card_num", "trans_date", "trans_id", ["amt"])
    return p.select("trans_id", "card_num", "trans_date", "amt", F.col("_prev")["amt"].alias("last_amt"))


def asof_tx_card(wh: Warehouse) -> DataFrame:
    cards = wh.cards.filter(F.col("deleted_flg") == "N").select(
        F.col("card_num").alias("_c"), "account_num", "effective_from", "effective_to")
    t = F.col("trans_date")
    return wh.fact.join(
        cards, (F.col("card_num") == F.col("_c")) & (F.col("effective_from") <= t) & (t <= F.col("effective_to"))
    ).select("trans_id", "card_num", "account_num")


def asof_tx_terminal(wh: Warehouse) -> DataFrame:
    return tx_at_terminals(wh).select("trans_id", "terminal", "terminal_type", "terminal_city")


def unknown_references(wh: Warehouse) -> DataFrame:
    """Operations whose card, account, client or terminal cannot be resolved at their time."""
    t = F.col("trans_date")

    def alive(h: DataFrame, key: str, *cols: str) -> DataFrame:
        return h.filter(F.col("deleted_flg") == "N").select(
            F.col(key).alias(f"_{key}"), *cols,
            F.col("effective_from").alias(f"_{key}_f"), F.col("effective_to").alias(f"_{key}_t"))

    def within(key: str) -> Column:
        return (F.col(f"_{key}_f") <= t) & (t <= F.col(f"_{key}_t"))

    base = wh.fact.select("trans_id", "trans_date", "card_num", "terminal")
    j = base.join(alive(wh.cards, "card_num", "account_num"),
                  (F.col("card_num") == F.col("_card_num")) & within("card_num"), "left")
    j = j.join(alive(wh.accounts, "account_num", "client"),
               (F.col("account_num") == F.col("_account_num")) & within("account_num"), "left")
    j = j.join(alive(wh.clients, "client_id"), (F.col("client") == F.col("_client_id")) & within("client_id"), "left")
    j = j.join(alive(wh.terminals, "terminal_id"),
               (F.col("terminal") == F.col("_terminal_id")) & within("terminal_id"), "left")
    missing = F.array(
        F.when(F.col("_card_num").isNull(), F.lit("card")),
        F.when(F.col("_card_num").isNotNull() & F.col("_account_num").isNull(), F.lit("account")),
        F.when(F.col("_account_num").isNotNull() & F.col("_client_id").isNull(), F.lit("client")),
        F.when(F.col("_terminal_id").isNull(), F.lit("terminal")),
    )
    return j.select("trans_id", "trans_date", F.explode(F.filter(missing, lambda m: m.isNotNull())).alias("missing"))


def terminal_moves(terminals: DataFrame) -> DataFrame:
    w = Window.partitionBy("terminal_id").orderBy("effective_from")
    v = terminals.filter(F.col("deleted_flg") == "N").withColumn("old_city", F.lag("terminal_city").over(w))
    return v.filter(F.col("old_city") != F.col("terminal_city")).select(
        "terminal_id", bound_text(F.col("effective_from")).alias("moved_at"), "old_city",
        F.col("terminal_city").alias("new_city"),
    )


def ownership_changes(cards: DataFrame, accounts: DataFrame) -> DataFrame:
    def changes(h: DataFrame, kind: str, key: str, owner: str) -> DataFrame:
        w = Window.partitionBy(key).orderBy("effective_from")
        v = h.filter(F.col("deleted_flg") == "N").withColumn("old_owner", F.lag(owner).over(w))
        return v.filter(F.col("old_owner") != F.col(owner)).select(
            F.lit(kind).alias("kind"), F.col(key).alias("key_value"),
            bound_text(F.col("effective_from")).alias("changed_at"), "old_owner", F.col(owner).alias("new_owner"),
        )

    return changes(cards, "card", "card_num", "account_num").unionByName(
        changes(accounts, "account", "account_num", "client"))


def dim_chain(wh: Warehouse) -> DataFrame:
    """Current owner of every live card, from the open 'N' versions."""
    def current(h: DataFrame) -> DataFrame:
        return h.filter((F.col("effective_to") == open_end()) & (F.col("deleted_flg") == "N"))

    c = current(wh.cards).select("card_num", "account_num")
    a = current(wh.accounts).select(F.col("account_num").alias("_a"), "client")
    k = current(wh.clients).select("client_id", "passport_num")
    return (
        c.join(a, F.col("account_num") == F.col("_a"))
        .join(k, F.col("client") == F.col("client_id"))
        .select("card_num", "account_num", "client_id", "passport_num")
    )


def fio_versions(clients: DataFrame) -> DataFrame:
    parts = (F.col("last_name"), F.col("first_name"), F.col("patronymic"))
    return clients.select(
        "client_id", bound_text(F.col("effective_from")).alias("effective_from"),
        full_name(*parts).alias("fio"), full_name_strict(*parts).alias("fio_strict"),
    )


def history_as_of(hist: DataFrame, spec: H.HistorySpec, instant: dt.datetime) -> DataFrame:
    return H.valid_at(hist, moment(instant)).select(*spec.columns)


def expired_documents(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Per pull day D: clients with a passport ended before D, accounts with a contract ended before D."""
    p = clients.filter(F.col("passport_valid_to") < F.to_date("pulled_at")).select(
        F.to_date("pulled_at").alias("report_dt"), F.lit("passport").alias("kind"), F.col("client_id").alias("id"))
    c = accounts.filter(F.col("valid_to") < F.to_date("pulled_at")).select(
        F.to_date("pulled_at").alias("report_dt"), F.lit("contract").alias("kind"), F.col("account").alias("id"))
    return p.unionByName(c).distinct()


def blocked_or_expired(clients: DataFrame, blacklist_fact: DataFrame, days: DataFrame) -> DataFrame:
    """Per delivery day D: (client, passport) pairs of D's pull that are expired or listed by D."""
    pairs = (
        clients.withColumn("report_dt", F.to_date("pulled_at"))
        .join(F.broadcast(days), "report_dt")
        .groupBy("report_dt", "client_id", "passport_num")
        .agg(F.max(F.coalesce(F.col("passport_valid_to") < F.col("report_dt"), F.lit(False))).alias("expired"))
    )
    bl = blacklist_fact.select(F.col("passport_num").alias("_p"), F.col("load_date").alias("_ld"))
    j = pairs.join(bl, (F.col("passport_num") == F.col("_p")) & (F.col("_ld") <= F.col("report_dt")), "left")
    return (
        j.select("report_dt", "client_id", "passport_num", "expired", F.col("_p").isNotNull().alias("listed"))
        .filter(F.col("expired") | F.col("listed"))
    )


def pending_deliveries(files: DataFrame, processed: DataFrame) -> DataFrame:
    """Delivered files not yet processed, with their date and whether the day's set is complete."""
    per_day = files.groupBy("delivery_date").agg(F.countDistinct("kind").alias("_kinds"))
    return (
        files.join(processed.select("file_name"), "file_name", "left_anti")
        .join(per_day, "delivery_date")
        .select("file_name", "kind", "delivery_date", (F.col("_kinds") == 3).alias("complete"))
        .orderBy("delivery_date", "kind")
    )


def changed_rows(delivery: DataFrame) -> DataFrame:
    """Terminals whose tracked values differ between consecutive snapshot files."""
    rows = H.terminal_rows(delivery)
    order = rows.select("run_at").distinct().withColumn("ord", F.row_number().over(Window.orderBy("run_at")))
    r = rows.join(F.broadcast(order), "run_at")
    a = r.select(*[F.col(c).alias(f"a_{c}") for c in ("terminal_id", "ord", *H.TERMINALS.tracked)])
    b = r.select("terminal_id", "ord", "run_at", *H.TERMINALS.tracked)
    j = a.join(b, (F.col("a_terminal_id") == F.col("terminal_id")) & (F.col("ord") == F.col("a_ord") + 1))
    flags = {c: ~F.col(f"a_{c}").eqNullSafe(F.col(c)) for c in H.TERMINALS.tracked}
    return j.filter(flags["terminal_type"] | flags["terminal_city"] | flags["terminal_address"]).select(
        F.to_date("run_at").alias("delivery_date"), "terminal_id",
        flags["terminal_type"].alias("type_changed"), flags["terminal_city"].alias("city_changed"),
        flags["terminal_address"].alias("address_changed"),
    )


def _ordered_keys(rows: DataFrame, key: str) -> DataFrame:
    order = rows.select("pulled_at").distinct().withColumn("ord", F.row_number().over(Window.orderBy("pulled_at")))
    return rows.select("pulled_at", key).distinct().join(F.broadcast(order), "pulled_at"), order


def deleted_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keys present in a pull and absent from the next one (pulled_at = the pull missing it)."""
    present, order = _ordered_keys(rows, key)
    nxt = present.select(key, (F.col("ord") - 1).alias("ord"))
    gone = present.select(key, "ord").join(nxt, [key, "ord"], "left_anti").select(key, (F.col("ord") + 1).alias("ord"))
    return gone.join(F.broadcast(order), "ord").select("pulled_at", key)


def returned_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keys back in a pull after an absence; absent_since = first pull of the gap."""
    present, order = _ordered_keys(rows, key)
    w = Window.partitionBy(key).orderBy("ord")
    back = present.withColumn("_prev", F.lag("ord").over(w)).filter(F.col("_prev") < F.col("ord") - 1)
    since = order.select((F.col("ord") - 1).alias("_prev"), F.col("pulled_at").alias("absent_since"))
    return back.join(F.broadcast(since), "_prev").select("pulled_at", key, "absent_since")


def scd1_current(staged: DataFrame, spec: H.HistorySpec) -> DataFrame:
    """Type-1 table after every pull: last staged values, first stored and last changed pull.

    `staged`: run_at, key, v (one row per key and pull).  A key's first staged
    pull inserts it (create_dt); a later staged row that differs from the one
    before it updates it (update_dt).
    """
    w = Window.partitionBy(spec.key).orderBy("run_at")
    s = staged.withColumn("_pv", F.lag("v").over(w)).withColumn("_n", F.row_number().over(w))
    changed = F.when((F.col("_n") > 1) & ~F.col("v").eqNullSafe(F.col("_pv")), F.col("run_at"))
    agg = s.groupBy(spec.key).agg(
        F.max(F.struct("run_at", "v")).alias("_last"),
        F.min("run_at").alias("create_dt"),
        F.max(changed).alias("update_dt"),
    )
    return agg.select(spec.key, *[F.col("_last.v")[c].alias(c) for c in spec.tracked], "create_dt", "update_dt")


def report_day_counts(report: DataFrame) -> DataFrame:
    return report.groupBy("report_dt", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("passport").alias("passports"))


def fraud_events_per_client(report: DataFrame) -> DataFrame:
    return report.filter(F.col("passport").isNotNull()).groupBy("passport").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("report_dt").alias("days"),
        F.min("event_dt").alias("first_event"),
        F.max("event_dt").alias("last_event"),
        F.array_sort(F.collect_set("event_type")).alias("event_types"),
    )


def set_difference(a: DataFrame, b: DataFrame, a_only: str, b_only: str) -> DataFrame:
    """Rows in exactly one of two row sets (nulls equal), tagged with `side`."""
    cols = list(REPORT_COLUMNS)
    a, b = a.select(*cols), b.select(*cols)
    return a.subtract(b).withColumn("side", F.lit(a_only)).unionByName(
        b.subtract(a).withColumn("side", F.lit(b_only)))


def describe_events(report: DataFrame, fraud_types: DataFrame) -> DataFrame:
    """Report rows with the text of their event type (the lookup has one row per code)."""
    return report.join(F.broadcast(fraud_types.select("event_type", "description")), "event_type").select(
        "event_dt", "passport", "fio", "phone", "event_type", "description", "report_dt")
