"""What ties cards, terminals and clients together, for investigators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.warehouse import Warehouse
from .components import components
from .rules import fraud_events

# Marks in front of the ids keep clients and accounts apart; a client is always the smaller one.
CLIENT, ACCOUNT = "0", "1"


def compromised_terminals(wh: Warehouse) -> DataFrame:
    """Terminals that cards had used before they were hit by amount probing.

    A card counts as probed from its first reported probe on, and for the terminals it
    had used more than 20 minutes before that.  Visits are first cut to one row per
    terminal and card, so a busy card or terminal weighs no more than its partners.
    """
    probed = fraud_events(wh, ("4",), ("card_num",)).groupBy("card_num").agg(F.min("event_dt").alias("probed_at"))
    visits = wh.fact.groupBy("terminal", "card_num").agg(F.min("trans_date").alias("first_visit"))
    before = F.col("first_visit") < F.col("probed_at") - F.expr("INTERVAL 20 MINUTES")
    return (
        visits.join(probed, "card_num", "left").groupBy("terminal")
        .agg(F.count_if(before).alias("probed_cards"), F.count("*").alias("cards"))
        .where("probed_cards > 0")
        .withColumn("share", F.col("probed_cards") / F.col("cards"))
    )


def client_links(cards: DataFrame, accounts: DataFrame) -> DataFrame:
    """Links (a, b) between clients that shared an account or whose accounts shared a card.

    All versions count.  Each account is stood for by its smallest client, or by itself
    if no client is known, and each holder is linked with the smallest one only.  So
    just cards and accounts that passed on leave links, one for each further holder.
    """
    held = accounts.select("account_num", F.concat(F.lit(CLIENT), "client").alias("a")).where("a is not null").distinct()
    first = held.groupBy("account_num").agg(F.min("a").alias("b"))
    shared = held.join(first, "account_num").where("a <> b").select("a", "b")
    used = cards.select("card_num", "account_num").where("account_num is not null").distinct().join(
        first, "account_num", "left").select("card_num", F.coalesce("b", F.concat(F.lit(ACCOUNT), "account_num")).alias("a"))
    passed_on = used.join(used.groupBy("card_num").agg(F.min("a").alias("b")), "card_num").where("a <> b")
    return shared.unionByName(passed_on.select("a", "b")).distinct()


def linked_client_groups(wh: Warehouse) -> DataFrame:
    """Clients tied by cards and accounts that passed between them, in groups with fraud events.

    An operation counts once however many rules report it, for its client at the time.
    """
    member = components(client_links(wh.cards, wh.accounts)).where(F.col("node").startswith(CLIENT)).select(
        F.substr("node", F.lit(2)).alias("client_id"), F.substr("component", F.lit(2)).alias("group_id"))
    events = fraud_events(wh).select("trans_id", "client_id").distinct().groupBy("client_id").agg(
        F.count("*").alias("client_events"))
    members = member.join(events, "client_id", "left").withColumn("client_events", F.coalesce("client_events", F.lit(0)))
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("clients"), F.sum("client_events").alias("group_events"))
    return members.join(groups.where("clients > 1 and group_events > 0"), "group_id").select(
        "client_id", "group_id", "clients", "client_events", "group_events")
