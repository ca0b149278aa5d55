"""Column helpers: text parsing, one-second validity bounds, full names.

Everything here returns a `Column` built from built-in Spark functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open end of a type-2 version and its text form.
OPEN_END = dt.datetime(9999, 12, 31, 0, 0, 0)
OPEN_END_TEXT = "9999-12-31 00:00:00"
# Watermark seed of change capture.
WATERMARK_SEED = dt.datetime(1900, 1, 1, 0, 0, 0)
# Text form of every validity bound.
BOUND_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Operation time as delivered: 2026-02-27 12:39:10.
_STRICT_TS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
# Older delivery form: 26.02.2026 07:12 (seconds are 0).
_DOTTED_TS = r"^(\d{2})\.(\d{2})\.(\d{4}) (\d{2}):(\d{2})$"
# Amount with a decimal comma: digits, then optionally a comma and 1-2 digits.
_AMOUNT = r"\A[0-9]+(,[0-9]{1,2})?\z"
# Delivery date in a file name: transactions_26022026.txt.
_FILE_DATE = r"_(\d{8})\.[^._]*$"
_FILE_KIND = r"^(?:.*/)?([^/]+)_\d{8}\.[^._]*$"


def _grp(c: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(c, pattern, i).cast("int")


def parse_strict_ts(text: Column) -> Column:
    """`yyyy-MM-dd HH:mm:ss` (blanks around ignored) to TIMESTAMP_NTZ, else null."""
    t = F.trim(text)
    # the pattern fixes the layout; the cast (no time zone) rejects impossible dates
    return F.when(t.rlike(_STRICT_TS), t.try_cast("timestamp_ntz"))


def parse_dotted_ts(text: Column) -> Column:
    """`dd.MM.yyyy HH:mm` (seconds 0) to TIMESTAMP_NTZ, else null."""
    t = F.trim(text)
    return F.when(
        t.rlike(_DOTTED_TS),
        F.try_make_timestamp_ntz(
            _grp(t, _DOTTED_TS, 3), _grp(t, _DOTTED_TS, 2), _grp(t, _DOTTED_TS, 1),
            _grp(t, _DOTTED_TS, 4), _grp(t, _DOTTED_TS, 5), F.lit(0),
        ),
    )


def amount_ok(text: Column) -> Column:
    """True when the text is a decimal-comma amount exactly as given."""
    return F.coalesce(text.rlike(_AMOUNT), F.lit(False))


def parse_amount(text: Column) -> Column:
    """Decimal-comma text to decimal(18,2) without rounding; null if malformed."""
    return F.when(
        amount_ok(text),
        F.translate(text, ",", ".").try_cast("decimal(18,2)"),
    )


def delivery_date(file_name: Column) -> Column:
    """Delivery date from the DDMMYYYY part of a delivered file name."""
    digits = F.regexp_extract(file_name, _FILE_DATE, 1)
    part = lambda start, length: F.substring(digits, start, length)
    return F.concat_ws("-", part(5, 4), part(3, 2), part(1, 2)).try_cast("date")


def delivery_kind(file_name: Column) -> Column:
    """File kind: the part of the name before the date (transactions, terminals, ...)."""
    return F.regexp_extract(file_name, _FILE_KIND, 1)


def moment(at: dt.datetime) -> Column:
    """A time without zone as a literal, the same in every session time zone."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def day_start(d: Column) -> Column:
    """Midnight of a date as TIMESTAMP_NTZ."""
    return d.cast("timestamp_ntz")


def minus_seconds(ts: Column, n: int = 1) -> Column:
    return ts - F.expr(f"INTERVAL {int(n)} SECONDS")


def plus_seconds(ts: Column, n: int = 1) -> Column:
    return ts + F.expr(f"INTERVAL {int(n)} SECONDS")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ, no time zone."""
    return F.timestamp_diff("SECOND", moment(dt.datetime(1970, 1, 1)), ts)


def bound_text(ts: Column) -> Column:
    """Validity bound as text `yyyy-MM-dd HH:mm:ss`."""
    return F.date_format(ts, BOUND_FORMAT)


def full_name(last: Column, first: Column, patronymic: Column) -> Column:
    """Parts joined by single blanks, null parts skipped; null when all are null."""
    joined = F.concat_ws(" ", last, first, patronymic)
    return F.when(last.isNotNull() | first.isNotNull() | patronymic.isNotNull(), joined)


def full_name_strict(last: Column, first: Column, patronymic: Column) -> Column:
    """Parts joined by single blanks; null as soon as any part is null."""
    return F.concat(last, F.lit(" "), first, F.lit(" "), patronymic)


def open_end() -> Column:
    """The open end of a version as a TIMESTAMP_NTZ literal."""
    return moment(OPEN_END)
