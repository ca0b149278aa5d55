"""The four fraud rules and their enrichment, as the spec defines them and as
the original job computed them ("observed").

Report row: event_dt, passport, fio, phone, event_type ('1'..'4'), report_dt.
Spec rules use half-open report days [D, D+1 day) and the card, account and
client versions valid (and not deleted) at the operation time.  Observed
rules use closed days [D, D+1 day], match accounts and clients on any version
and build fio null when any part is null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import day_start, full_name, full_name_strict
from ..plans.warehouse import Warehouse
from .sequence import in_buckets, in_own_bucket, recent_predecessors

REPORT_COLUMNS = ("event_dt", "passport", "fio", "phone", "event_type", "report_dt")
PROBE_TYPES = ("PAYMENT", "WITHDRAW")
HOUR = 3600
PROBE_WINDOW = 20 * 60


def _between(ts: Column, lo: str, hi: str) -> Column:
    return (F.col(lo) <= ts) & (ts <= F.col(hi))


def _cards(wh: Warehouse) -> DataFrame:
    return wh.cards.filter(F.col("deleted_flg") == "N").select(
        F.col("card_num").alias("_c_card"), "account_num",
        F.col("effective_from").alias("_c_from"), F.col("effective_to").alias("_c_to"),
    )


def _accounts(wh: Warehouse, alive_only: bool = True) -> DataFrame:
    a = wh.accounts.filter(F.col("deleted_flg") == "N") if alive_only else wh.accounts
    return a.select(
        F.col("account_num").alias("_a_acc"), "valid_to", "client",
        F.col("effective_from").alias("_a_from"), F.col("effective_to").alias("_a_to"),
    )


def _clients(wh: Warehouse, alive_only: bool = True) -> DataFrame:
    c = wh.clients.filter(F.col("deleted_flg") == "N") if alive_only else wh.clients
    return c.select(
        "client_id", "last_name", "first_name", "patronymic", "passport_num", "passport_valid_to", "phone",
        F.col("effective_from").alias("_l_from"), F.col("effective_to").alias("_l_to"),
    )


def owner_timeline(wh: Warehouse) -> DataFrame:
    """Per card, the periods during which one (card, account, client) version triple is valid.

    Card, account and client versions (deleted_flg 'N') are joined on their keys
    where their validity periods overlap; each result row holds the
    intersection [own_from, own_to].  Versions of one key never overlap, so an
    instant falls in at most one period of a card.  Built from the dimensions
    alone, so the operations need a single join (on card_num) to find their owner.
    """
    c = _cards(wh)
    a = _accounts(wh)
    k = _clients(wh)
    ca = c.join(a, (F.col("account_num") == F.col("_a_acc"))
                & (F.col("_c_from") <= F.col("_a_to")) & (F.col("_a_from") <= F.col("_c_to")))
    lo = F.greatest("_c_from", "_a_from")
    hi = F.least("_c_to", "_a_to")
    cak = ca.join(k, (F.col("client") == F.col("client_id")) & (lo <= F.col("_l_to")) & (F.col("_l_from") <= hi))
    return cak.select(
        F.col("_c_card").alias("_o_card"), "account_num", "valid_to", "client", "client_id", "last_name",
        "first_name", "patronymic", "passport_num", "passport_valid_to", "phone",
        F.greatest("_c_from", "_a_from", "_l_from").alias("_o_from"),
        F.least("_c_to", "_a_to", "_l_to").alias("_o_to"),
    )


def card_owner(ops: DataFrame, wh: Warehouse, ts: str = "trans_date") -> DataFrame:
    """Card, account and client versions valid at `ts` with deleted_flg 'N'.

    One equi-join on card_num with the validity range as a residual condition
    against the owner timeline; a hot card's rows are split by AQE's skew-join
    handling, and a small timeline is broadcast by AQE at run time.  Adds
    account_num, valid_to, client_id, passport_num, passport_valid_to, fio,
    phone, and the name parts.
    """
    t = F.col(ts)
    j = ops.join(owner_timeline(wh),
                 (F.col("card_num") == F.col("_o_card")) & (F.col("_o_from") <= t) & (t <= F.col("_o_to")))
    return j.drop("_o_card", "_o_from", "_o_to").withColumn(
        "fio", full_name(F.col("last_name"), F.col("first_name"), F.col("patronymic"))
    )


def card_owner_any_version(ops: DataFrame, wh: Warehouse, ts: str = "trans_date") -> DataFrame:
    """Card version valid at `ts` ('N'); accounts and clients on every version of the key.

    The histories are joined with each other first, so the operations are shuffled once.
    Versions that say the same of a card's owner count once.
    """
    owners = (
        _cards(wh)
        .join(_accounts(wh, alive_only=False).drop("_a_from", "_a_to").distinct(), F.col("account_num") == F.col("_a_acc"))
        .join(_clients(wh, alive_only=False).drop("_l_from", "_l_to").distinct(), F.col("client") == F.col("client_id"))
        .withColumn("fio", full_name_strict(F.col("last_name"), F.col("first_name"), F.col("patronymic")))
    )
    j = ops.join(owners, (F.col("card_num") == F.col("_c_card")) & _between(F.col(ts), "_c_from", "_c_to"))
    return j.drop("_c_card", "_c_from", "_c_to", "_a_acc")


def report_rows(df: DataFrame, event_type: str | Column, ts: str = "trans_date") -> DataFrame:
    """Report rows of events with their owner, without repeats."""
    return told_events(df, event_type, ts).distinct()


def told_events(df: DataFrame, event_type: str | Column, ts: str = "trans_date", keep: Sequence[str] = ()) -> DataFrame:
    """Each event with its owner in the columns of the report; `keep` names further columns."""
    kind = F.lit(event_type) if isinstance(event_type, str) else event_type
    return df.select(
        *keep,
        F.col(ts).alias("event_dt"),
        F.col("passport_num").alias("passport"),
        "fio",
        "phone",
        kind.alias("event_type"),
        "report_dt",
    )


def in_report_days(ops: DataFrame, wh: Warehouse, ts: str = "trans_date") -> DataFrame:
    """Rows whose `ts` lies in [D, D+1 day) of a report day D (report_dt = D).

    The list of report days is one row per delivery date, so it is broadcast.
    """
    return ops.withColumn("report_dt", F.to_date(ts)).join(F.broadcast(wh.days), "report_dt")


def in_closed_days(ops: DataFrame, wh: Warehouse, ts: str = "trans_date", before_s: int = 0,
                   ) -> DataFrame:
    """Rows copied to every report day D with D - before_s <= ts <= D + 1 day.

    A midnight row belongs to two days; with a lookback it also belongs to the
    next day when it lies in that day's lookback slice.
    """
    t = F.col(ts)
    d = F.to_date(t)
    cands = [d, F.when(t == day_start(d), F.date_sub(d, 1))]
    if before_s:
        nxt = F.date_add(d, 1)
        cands.append(F.when(t >= day_start(nxt) - F.expr(f"INTERVAL {before_s} SECONDS"), nxt))
    days = F.filter(F.array_distinct(F.array(*cands)), lambda x: x.isNotNull())
    return ops.withColumn("report_dt", F.explode(days)).join(F.broadcast(wh.days), "report_dt")


def _listed(wh: Warehouse) -> DataFrame:
    return wh.blacklist.select(F.col("passport_num").alias("_bl_pass"), F.col("entry_dt").alias("_bl_dt"))


# ------------------------------------------------------------------ spec rules

def _owned_ops(wh: Warehouse) -> DataFrame:
    """Operations of the report days with their owner and the owner's blacklist entry.

    The blacklist holds one row per passport, so the left join adds no rows.
    """
    ops = card_owner(in_report_days(wh.fact, wh), wh)
    return ops.join(_listed(wh), F.col("passport_num") == F.col("_bl_pass"), "left")


def _passport_hit(blacklist_as_of: bool = False) -> Column:
    listed = F.col("_bl_pass").isNotNull()
    if blacklist_as_of:
        listed = listed & (F.col("_bl_dt") <= F.to_date("trans_date"))
    return F.coalesce((F.col("passport_valid_to") < F.col("report_dt")) | listed, F.lit(False))


def _contract_hit() -> Column:
    return F.coalesce(F.col("valid_to") < F.col("report_dt"), F.lit(False))


def rule1_passport(wh: Warehouse, blacklist_as_of: bool = False) -> DataFrame:
    """Operations under an expired passport or one on the blacklist ('1')."""
    return report_rows(_owned_ops(wh).filter(_passport_hit(blacklist_as_of)), "1")


def rule2_contract(wh: Warehouse) -> DataFrame:
    """Operations under an account whose contract has ended ('2')."""
    ops = card_owner(in_report_days(wh.fact, wh), wh)
    return report_rows(ops.filter(_contract_hit()), "2")


def owner_rules(wh: Warehouse) -> DataFrame:
    """Rules 1 and 2 judged on one join of the operations to their owners.

    Both rules look at the same enriched operations, so the report shuffles the
    fact to the owner timeline once and emits a row per rule that holds.
    """
    return report_rows(_owner_events(wh), F.col("_kind"))


def _owner_events(wh: Warehouse) -> DataFrame:
    return _with_kinds(_owned_ops(wh))


def _with_kinds(owned_ops: DataFrame, more: Mapping[str, Column] = MappingProxyType({})) -> DataFrame:
    """A row for each of the rules 1 and 2, and of those in `more`, that holds."""
    hits = {"1": _passport_hit(), "2": _contract_hit(), **more}
    kinds = F.filter(F.array(*(F.when(hit, F.lit(kind)) for kind, hit in hits.items())), lambda k: k.isNotNull())
    return owned_ops.withColumn("_kind", F.explode(kinds))


def with_terminal(ops: DataFrame, wh: Warehouse, how: str = "inner") -> DataFrame:
    """Operations with type and city of the terminal version valid at their time ('N')."""
    term = wh.terminals.filter(F.col("deleted_flg") == "N").select(
        F.col("terminal_id").alias("_t_id"), "terminal_type", "terminal_city",
        F.col("effective_from").alias("_t_from"), F.col("effective_to").alias("_t_to"),
    )
    valid = (F.col("terminal") == F.col("_t_id")) & _between(F.col("trans_date"), "_t_from", "_t_to")
    return ops.join(term, valid, how).drop("_t_id", "_t_from", "_t_to")


def tx_at_terminals(wh: Warehouse) -> DataFrame:
    """Each operation with the terminal version valid at its time ('N')."""
    return with_terminal(wh.fact, wh)


def _two_cities(ops: DataFrame, keys: list[str]) -> DataFrame:
    p = recent_predecessors(ops, keys, "trans_date", "trans_id", HOUR, 1, ["terminal_city", "trans_date"])
    prev = F.col("_p1")
    return p.filter(
        (F.col("terminal_city") != prev["terminal_city"])
        & (prev["trans_date"] >= F.col("trans_date") - F.expr("INTERVAL 1 HOUR"))
    ).drop("_p1")


def rule3_two_cities(wh: Warehouse) -> DataFrame:
    """Consecutive operations of a card in different cities within an hour ('3')."""
    return report_rows(_two_cities_events(wh), "3")


def _two_cities_events(wh: Warehouse) -> DataFrame:
    ops = tx_at_terminals(wh).select("trans_id", "trans_date", "card_num", "terminal_city")
    return card_owner(in_report_days(_two_cities(ops, ["card_num"]), wh), wh)


def _probe_ops(wh: Warehouse) -> DataFrame:
    return wh.fact.filter(F.col("oper_type").isin(*PROBE_TYPES)).select(
        "trans_id", "trans_date", "card_num", "amt", "oper_result",
    )


def rule4_amount_probe(wh: Warehouse) -> DataFrame:
    """Three falling rejected attempts then a lower success within 20 minutes ('4')."""
    return report_rows(_probe_events(wh), "4")


def _probe_events(wh: Warehouse) -> DataFrame:
    p = recent_predecessors(_probe_ops(wh), ["card_num"], "trans_date", "trans_id", PROBE_WINDOW, 3,
                            ["oper_result", "amt", "trans_date"])
    p1, p2, p3 = F.col("_p1"), F.col("_p2"), F.col("_p3")
    hit = (
        (F.col("oper_result") == "SUCCESS")
        & (p1["oper_result"] == "REJECT") & (p2["oper_result"] == "REJECT") & (p3["oper_result"] == "REJECT")
        & (p3["amt"] > p2["amt"]) & (p2["amt"] > p1["amt"]) & (p1["amt"] > F.col("amt"))
        & (p3["trans_date"] >= F.col("trans_date") - F.expr("INTERVAL 20 MINUTES"))
    )
    return card_owner(in_report_days(p.filter(F.coalesce(hit, F.lit(False))).drop("_p1", "_p2", "_p3"), wh), wh)


def _with_sequence_hits(wh: Warehouse) -> DataFrame:
    """Every operation, told whether it lies in another city (`_moved`) or ends a probe (`_probed`).

    Both rules look back over one sorted run of the card's operations, each past those that
    are not its own: at unknown terminals, or of other types.
    """
    # marked, so that a known terminal without a city is not passed over
    city = F.coalesce(F.concat(F.lit("="), "terminal_city"), F.lit(""))
    # an attempt that was not rejected, or has no amount, breaks every falling series
    lowest = F.lit("-9999999999999999.99").cast("decimal(18,2)")
    tried = F.when(F.col("oper_result") == "REJECT", F.coalesce("amt", lowest)).otherwise(lowest)
    probe = F.col("oper_type").isin(*PROBE_TYPES)
    ops = with_terminal(wh.fact, replace(wh, terminals=wh.terminals.withColumn("terminal_city", city)), "left").select(
        "trans_id", "trans_date", "card_num", F.col("terminal_city").alias("_city"), F.when(probe, tried).alias("_tried"),
        F.when(probe & (F.col("oper_result") == "SUCCESS"), F.col("amt")).alias("_paid"))
    order = Window.partitionBy("card_num", "_b").orderBy("trans_date", "trans_id")

    def back(value: str, n: int) -> Column:
        return F.expr(f"lag({value}, {n}) IGNORE NULLS").over(order)

    seen = in_buckets(ops, "trans_date", HOUR).withColumns({
        "_city1": back("_city", 1), "_city1_at": back("if(_city is null, null, trans_date)", 1),
        "_tried1": back("_tried", 1), "_tried2": back("_tried", 2), "_tried3": back("_tried", 3),
        "_tried3_at": back("if(_tried is null, null, trans_date)", 3)})
    moved = ((F.col("_city") != F.col("_city1")) & (F.col("_city") != "") & (F.col("_city1") != "")
             & (F.col("_city1_at") >= F.col("trans_date") - F.expr("INTERVAL 1 HOUR")))
    probed = ((F.col("_tried3") > F.col("_tried2")) & (F.col("_tried2") > F.col("_tried1")) & (F.col("_tried1") > F.col("_paid"))
              & (F.col("_tried3_at") >= F.col("trans_date") - F.expr("INTERVAL 20 MINUTES")))
    return seen.where(in_own_bucket("trans_date", HOUR)).select(
        "trans_id", "trans_date", "card_num", moved.alias("_moved"), probed.alias("_probed"))


def fraud_report(wh: Warehouse) -> DataFrame:
    """Union of the four rules for the warehouse's report days, repeated rows removed (once, at the end)."""
    return fraud_events(wh, keep=()).distinct()


def fraud_events(wh: Warehouse, kinds: Sequence[str] = ("1", "2", "3", "4"),
                 keep: Sequence[str] = ("trans_id", "card_num", "client_id")) -> DataFrame:
    """What the chosen rules report, with the operation, card and client behind each report row.

    Rows may repeat if `keep` doesn't tell them apart.  They aren't made distinct here, as
    that would be done card by card, with all events of a busy card in one task.
    """
    if {"3", "4"} <= set(kinds):  # then all rules are judged on one join of the operations to their owners
        found = _with_kinds(_owned_ops(replace(wh, fact=_with_sequence_hits(wh))), {"3": F.col("_moved"), "4": F.col("_probed")})
        return told_events(found.where(F.col("_kind").isin(*kinds)), F.col("_kind"), keep=keep)
    parts = []
    if {"1", "2"} & set(kinds):
        parts.append(told_events(_owner_events(wh).where(F.col("_kind").isin(*kinds)), F.col("_kind"), keep=keep))
    if "3" in kinds:
        parts.append(told_events(_two_cities_events(wh), "3", keep=keep))
    if "4" in kinds:
        parts.append(told_events(_probe_events(wh), "4", keep=keep))
    return reduce(DataFrame.unionByName, parts)


# -------------------------------------------------------------- observed rules

def _owned_ops_observed(wh: Warehouse) -> DataFrame:
    ops = card_owner_any_version(in_closed_days(wh.fact, wh), wh)
    return ops.join(_listed(wh).select("_bl_pass").distinct(), F.col("passport_num") == F.col("_bl_pass"), "left")


def rule1_passport_observed(wh: Warehouse) -> DataFrame:
    return report_rows(_owned_ops_observed(wh).filter(_passport_hit()), "1")


def rule2_contract_observed(wh: Warehouse) -> DataFrame:
    ops = card_owner_any_version(in_closed_days(wh.fact, wh), wh)
    return report_rows(ops.filter(_contract_hit()), "2")


def owner_rules_observed(wh: Warehouse) -> DataFrame:
    """Rules 1 and 2 judged on one join of the operations to their owners."""
    return report_rows(_owner_events_observed(wh), F.col("_kind"))


def _owner_events_observed(wh: Warehouse) -> DataFrame:
    return _with_kinds(_owned_ops_observed(wh))


def rule3_two_cities_observed(wh: Warehouse) -> DataFrame:
    """Previous operation sought only inside the slice [D - 1 h, D + 1 day] of each day."""
    return report_rows(_two_cities_events_observed(wh), "3")


def _two_cities_events_observed(wh: Warehouse) -> DataFrame:
    ops = tx_at_terminals(wh).select("trans_id", "trans_date", "card_num", "terminal_city")
    sliced = in_closed_days(ops, wh, before_s=HOUR)
    ev = _two_cities(sliced, ["card_num", "report_dt"])
    return card_owner_any_version(ev, wh)


def rule4_amount_probe_observed(wh: Warehouse) -> DataFrame:
    """A success preceded by > 2 rejects in 20 min and a lower amount than the row before."""
    return report_rows(_probe_events_observed(wh), "4")


def _probe_events_observed(wh: Warehouse) -> DataFrame:
    fact = wh.fact
    anchors = (
        in_closed_days(fact.filter(F.col("oper_result") == "SUCCESS"), wh, before_s=PROBE_WINDOW)
        .select("card_num", "report_dt", F.col("trans_date").alias("_a"))
        .distinct()
    )
    ops = in_closed_days(_probe_ops(wh), wh, before_s=PROBE_WINDOW).withColumn(
        "_rej", F.col("oper_result") == "REJECT"
    )
    p = recent_predecessors(ops, ["card_num", "report_dt"], "trans_date", "trans_id", PROBE_WINDOW, 1,
                            ["amt", "trans_date"], count_within="_rej")
    prev = F.col("_p1")
    cand = p.filter(
        (prev["trans_date"] >= F.col("trans_date") - F.expr("INTERVAL 20 MINUTES"))
        & (F.col("amt") < prev["amt"])
        & (F.col("_cnt") > 2)
    ).select("card_num", "report_dt", "trans_date")
    ev = cand.join(anchors, (cand["card_num"] == anchors["card_num"]) & (cand["report_dt"] == anchors["report_dt"])
                   & (cand["trans_date"] == anchors["_a"]), "left_semi").distinct()
    return card_owner_any_version(ev, wh)


def fraud_report_observed(wh: Warehouse) -> DataFrame:
    """Union of the four rules as the original job computed them, repeated rows removed (once, at the end)."""
    return (
        told_events(_owner_events_observed(wh), F.col("_kind"))
        .unionByName(told_events(_two_cities_events_observed(wh), "3"))
        .unionByName(told_events(_probe_events_observed(wh), "4"))
        .distinct()
    )
