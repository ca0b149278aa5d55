"""Delivered transaction and blacklist rows: parse, validate, load into the facts.

The facts are insert-only: an operation id (or a passport) is stored by the
first delivery that brings it, and later copies change nothing.  Over a set of
deliveries that rule is one aggregation on the key (the earliest delivery wins),
so a backfill of any number of files is one shuffle on the key; a daily run is
an anti-join of the day's batch against the stored keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import (
    amount_ok,
    bound_text,
    delivery_date,
    parse_amount,
    parse_dotted_ts,
    parse_strict_ts,
)

FACT_COLUMNS = (
    "trans_id", "trans_date", "card_num", "oper_type", "amt", "oper_result", "terminal", "load_date",
)
DELIVERED_COLUMNS = (
    "transaction_id", "transaction_date", "amount", "card_num", "oper_type", "oper_result", "terminal", "file_name",
)
# 1234.5, 12 345,67: a dot for the comma, single blanks between groups of three digits.
MARKED_AMOUNT = r"\A([0-9]+|[0-9]{1,3}( [0-9]{3})+)([,.][0-9]{1,2})?\z"
_VALUES = ("trans_date", "card_num", "oper_type", "oper_result", "terminal")


def parse_dates(tx: DataFrame) -> DataFrame:
    """Operation time (strict form, else the dotted form) and delivery date of each row."""
    strict = parse_strict_ts(F.col("transaction_date"))
    return tx.select(
        "transaction_id",
        "file_name",
        "transaction_date",
        F.coalesce(strict, parse_dotted_ts(F.col("transaction_date"))).alias("trans_ts"),
        F.coalesce(strict.isNotNull(), F.lit(False)).alias("strict_ok"),
        delivery_date(F.col("file_name")).alias("delivery_date"),
    )


def parse_amounts(tx: DataFrame) -> DataFrame:
    """Decimal-comma amount of each row, with a flag for text that does not parse."""
    amt = parse_amount(F.col("amount"))
    return tx.select(
        "transaction_id", "file_name", "amount", amt.alias("amt"),
        (amount_ok(F.col("amount")) & amt.isNotNull()).alias("ok"),
    )


def first_failed(time: Column | None = None, amount: Column | None = None) -> Column:
    """The first test that a delivered row fails, null for a good one.

    `time` and `amount` are the parsed values, if the caller has them already.

    In order: 'date' (not yyyy-MM-dd HH:mm:ss), 'amount' (not a
    decimal-comma number), 'card' (null card), 'terminal' (null terminal).
    """
    return (
        F.when((parse_strict_ts(F.col("transaction_date")) if time is None else time).isNull(), F.lit("date"))
        .when((parse_amount(F.col("amount")) if amount is None else amount).isNull(), F.lit("amount"))
        .when(F.col("card_num").isNull(), F.lit("card"))
        .when(F.col("terminal").isNull(), F.lit("terminal"))
    )


def validated(tx: DataFrame) -> DataFrame:
    """Every delivered row with its parsed values and the first failed test (or null).

    The parsed values are exploded from an array of one, so that a later filter on them
    is not turned into a second parse of the same text.
    """
    parsed = F.struct(
        parse_strict_ts(F.col("transaction_date")).alias("trans_date"),
        parse_amount(F.col("amount")).alias("amt"),
        delivery_date(F.col("file_name")).alias("delivery_date"),
    )
    return tx.select("*", F.explode(F.array(parsed)).alias("_parsed")).select(
        F.col("transaction_id").alias("trans_id"),
        "_parsed.trans_date",
        F.rtrim(F.col("card_num")).alias("card_num"),
        "oper_type",
        "_parsed.amt",
        "oper_result",
        "terminal",
        "file_name",
        "_parsed.delivery_date",
        first_failed(F.col("_parsed.trans_date"), F.col("_parsed.amt")).alias("reason"),
    )


def quarantine(tx: DataFrame) -> DataFrame:
    """Rows refused by validation, each with its first failed test."""
    return (
        validated(tx)
        .filter(F.col("reason").isNotNull())
        .select(F.col("trans_id").alias("transaction_id"), "file_name", "reason")
    )


def refused(tx: DataFrame) -> DataFrame:
    """Rows refused by validation as they were delivered, each with its first failed test."""
    return tx.select(*DELIVERED_COLUMNS, first_failed().alias("reason")).where(F.col("reason").isNotNull())


def respelled(refused_rows: DataFrame) -> DataFrame:
    """Refused rows with times and amounts of two further spellings written the usual way.

    Times as dd.MM.yyyy HH:mm; amounts with single blanks as thousands marks, a dot
    for the comma, or both.  Other text stays, so the usual tests still decide.
    The delivered text is kept in `as_delivered`.
    """
    date, amount = F.col("transaction_date"), F.col("amount")
    usual = F.translate(amount, ". ", ",")
    return refused_rows.select(
        "*", F.struct("transaction_date", "amount").alias("as_delivered")
    ).withColumns({
        "transaction_date": F.coalesce(bound_text(parse_dotted_ts(date)), date),
        "amount": F.when(amount.rlike(MARKED_AMOUNT), usual).otherwise(amount),
    })


def still_refused(respelled_rows: DataFrame) -> DataFrame:
    """Rows that fail a test in either spelling, as delivered, with that test."""
    left = respelled_rows.withColumn("reason", first_failed()).where(F.col("reason").isNotNull())
    return left.withColumns({c: F.col("as_delivered")[c] for c in ("transaction_date", "amount")}).drop("as_delivered")


def rows_by_outcome(tx: DataFrame, refused_rows: DataFrame, inserted: DataFrame) -> DataFrame:
    """Per file of one load: good rows, rejected rows, and good rows whose id was loaded before.

    `refused_rows` are the rows that this load refused, `inserted` the ids that it brought
    in.  Rows are only counted here, not validated again.
    """
    rows = lambda df, is_refused: df.select("file_name", F.col("transaction_id").alias("trans_id"), F.lit(is_refused).alias("_refused"))
    ids = rows(tx, 0).unionByName(rows(refused_rows, 1)).groupBy("file_name", "trans_id").agg(
        F.sum("_refused").alias("rejected"), (F.count("*") - 2 * F.sum("_refused")).alias("good"))
    known = ids.join(inserted.select("trans_id", F.lit(True).alias("is_new")), "trans_id", "left")
    return known.groupBy("file_name").agg(
        F.sum("good").alias("good"),
        F.sum("rejected").alias("rejected"),
        F.sum(F.when(F.col("is_new").isNull(), F.col("good")).otherwise(0)).alias("already_loaded"),
    )


def good_rows(tx: DataFrame) -> DataFrame:
    return validated(tx).filter(F.col("reason").isNull()).drop("reason")


def load_transactions(tx: DataFrame) -> DataFrame:
    """Transaction fact over any set of delivered files, in delivery-date order.

    An id is inserted by the earliest file whose good rows hold it; copies in
    that file count once, keeping the smallest amount; later files change
    nothing.  One aggregation on trans_id (partial aggregation map-side).
    """
    return _first_per_id(good_rows(tx))


def _first_per_id(good: DataFrame) -> DataFrame:
    """One row per trans_id: earliest delivery, then smallest amount.

    `row_number() == 1` lets Spark cut each group to its first row before the
    shuffle (a per-partition group limit), so repeated ids cost no more than
    one row each on the wire.
    """
    w = Window.partitionBy("trans_id").orderBy("delivery_date", "amt", *_VALUES)
    return (
        good.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select(*FACT_COLUMNS[:-1], F.col("delivery_date").alias("load_date"))
    )


def insert_new_transactions(batch_good: DataFrame, fact_ids: DataFrame) -> DataFrame:
    """Rows of one delivery to append: ids unseen in the fact, one per id (smallest amount)."""
    return _first_per_id(batch_good).join(fact_ids.select("trans_id"), "trans_id", "left_anti")


def load_transactions_observed(tx: DataFrame) -> DataFrame:
    """Fact as the original job loads it: every good row of an id's first file is inserted."""
    good = good_rows(tx)
    return (
        good.join(_first_delivery(good, "trans_id"), "trans_id")
        .filter(F.col("delivery_date") == F.col("_first"))
        .select(*FACT_COLUMNS[:-1], F.col("delivery_date").alias("load_date"))
    )


def _first_delivery(rows: DataFrame, key: str) -> DataFrame:
    """Earliest delivery date per key, aggregated map-side before the shuffle.

    Joined back to the rows instead of a window on the key, so that a key
    delivered very many times is split by adaptive skew-join handling rather
    than sorted in one task.
    """
    return rows.groupBy(key).agg(F.min("delivery_date").alias("_first"))


def blacklist_rows(blacklist: DataFrame) -> DataFrame:
    return blacklist.select(
        "passport_num", "entry_dt", delivery_date(F.col("file_name")).alias("delivery_date"), "file_name",
    )


def load_blacklist(blacklist: DataFrame) -> DataFrame:
    """Blacklist fact: a passport is stored by the first file listing it.

    Its entry_dt is the earliest non-null entry_dt of that file (null if all are
    null); later listings change nothing.
    """
    first = F.min(
        F.struct("delivery_date", F.col("entry_dt").isNull().alias("no_dt"), "entry_dt")
    ).alias("r")
    return (
        blacklist_rows(blacklist)
        .groupBy("passport_num")
        .agg(first)
        .select("passport_num", "r.entry_dt", F.col("r.delivery_date").alias("load_date"))
    )


def insert_new_passports(batch: DataFrame, fact: DataFrame) -> DataFrame:
    """Passports of one blacklist file that the fact does not hold yet."""
    return load_blacklist(batch).join(fact.select("passport_num"), "passport_num", "left_anti")


def load_blacklist_observed(blacklist: DataFrame) -> DataFrame:
    """Blacklist as the original job loads it: every row of the inserting file is kept."""
    rows = blacklist_rows(blacklist)
    return (
        rows.join(_first_delivery(rows, "passport_num"), "passport_num")
        .filter(F.col("delivery_date") == F.col("_first"))
        .select("passport_num", "entry_dt", F.col("delivery_date").alias("load_date"))
    )


def delivery_quality_counts(tx: DataFrame) -> DataFrame:
    """Per transaction file: rows, rejected, good, inserted, repeated, known."""
    v = validated(tx)
    # copies of an id within one file collapse to one counted row map-side, so
    # an id delivered very many times costs one row per file after the shuffle
    copies = (
        v.filter(F.col("reason").isNull())
        .groupBy("trans_id", "file_name", "delivery_date")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    marked = copies.withColumn("_first", F.min("delivery_date").over(Window.partitionBy("trans_id")))
    first_file = F.col("delivery_date") == F.col("_first")
    per_good = marked.groupBy("file_name").agg(
        F.sum(F.when(first_file, 1).otherwise(0)).alias("inserted"),
        F.sum(F.when(first_file, F.col("_n") - 1).otherwise(0)).alias("repeated"),
        F.sum(F.when(F.col("delivery_date") > F.col("_first"), F.col("_n")).otherwise(0)).alias("known"),
    )
    per_file = v.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("reason").alias("rejected"),
    )
    return (
        per_file.join(per_good, "file_name", "left")
        .select(
            "file_name",
            delivery_date(F.col("file_name")).alias("delivery_date"),
            "rows",
            "rejected",
            (F.col("rows") - F.col("rejected")).alias("good"),
            F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
            F.coalesce("repeated", F.lit(0)).cast("bigint").alias("repeated"),
            F.coalesce("known", F.lit(0)).cast("bigint").alias("known"),
        )
    )


def redelivered_conflicts(tx: DataFrame, fact: DataFrame) -> DataFrame:
    """Ids delivered again by a later file with another amount than the loaded one."""
    later = good_rows(tx).select("trans_id", "file_name", "delivery_date", F.col("amt").alias("later_amt"))
    loaded = fact.select("trans_id", F.col("amt").alias("loaded_amt"), "load_date")
    return (
        later.join(loaded, "trans_id")
        .filter((F.col("delivery_date") > F.col("load_date")) & (F.col("later_amt") != F.col("loaded_amt")))
        .groupBy("trans_id", "loaded_amt", "load_date", F.col("file_name").alias("later_file"))
        .agg(F.min("later_amt").alias("later_amt"))
    )


def late_arrivals(fact: DataFrame) -> DataFrame:
    """Operations loaded by a file dated after their own day."""
    return fact.filter(F.col("trans_date") < F.col("load_date").cast("timestamp_ntz")).select(
        "trans_id", "card_num", "trans_date", "load_date",
        F.datediff(F.col("load_date"), F.to_date("trans_date")).alias("days_late"),
    )
