"""Delivered files kept as bytes, one row each (path, content), decoded into delivery rows.

All files of one kind and date are one delivery, in whatever folders they lie.
Decoded rows carry the whole path as `file_name`, so that counts and errors name the
file itself.  Files are dealt over the tasks by path before they are decoded; text
files stay in Spark expressions, workbooks are read in Arrow batches.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import delivery_kind
from .files import TX_COLUMNS, serial_to_date, sheet_rows
from .session import stored
from .tables import Inputs

TERMINAL_COLUMNS = ("terminal_id", "terminal_type", "terminal_city", "terminal_address")


def transaction_rows(files: DataFrame) -> DataFrame:
    """Rows of `;`-separated UTF-8 text files with a header line, all as text.

    The header says where each column is; a file without one of them stops the read
    with an error that names it.  Lines end in LF or CRLF, blank lines are no rows, and
    an empty or absent cell is null.
    """
    text = F.regexp_replace(F.col("content").cast("string"), "^﻿", "")
    lines = files.select("path", F.split(text, "\r?\n").alias("lines"))
    header = F.split(F.col("lines")[0], ";")

    def place(column: str):
        told = F.concat("path", F.lit(f": no column {column}"))
        at = F.array_position(header, column).cast("int")
        return F.when(at > 0, at - 1).otherwise(F.raise_error(told).cast("int")).alias(column)

    placed = lines.select("path", F.struct(*map(place, TX_COLUMNS)).alias("at"), "lines")
    rows = placed.select("path", "at", F.posexplode("lines").alias("line_no", "line"))
    cells = rows.where((F.col("line_no") > 0) & (F.col("line") != "")).select("path", "at", F.split("line", ";").alias("cells"))
    return cells.select(
        *(F.nullif(F.get("cells", F.col("at")[c]), F.lit("")).alias(c) for c in TX_COLUMNS), F.col("path").alias("file_name"))


def terminal_rows(files: DataFrame) -> DataFrame:
    """Rows of the sheet `terminals` of every workbook."""
    return sheet_rows(files, "terminals", TERMINAL_COLUMNS)


def blacklist_rows(files: DataFrame) -> DataFrame:
    """Rows of the sheet `blacklist` of every workbook; day numbers become dates."""
    rows = sheet_rows(files, "blacklist", ("entry_dt", "passport_num"))
    return rows.withColumn("entry_dt", serial_to_date(F.col("entry_dt")))


def decoded(files: DataFrame, pulls: Inputs) -> Inputs:
    """The inputs of the warehouse from delivered files and the source pulls.

    Every file is decoded once, and the rows are written to the shared folder.
    """
    readers = {"transactions": transaction_rows, "terminals": terminal_rows, "passport_blacklist": blacklist_rows}

    def rows(kind: str) -> DataFrame:
        of_kind = files.where(delivery_kind(F.col("path")) == kind).select("path", "content")
        return stored(readers[kind](of_kind.repartition("path")), kind)

    return replace(
        pulls, tx=rows("transactions"), terminals=rows("terminals"), blacklist=rows("passport_blacklist"),
        files=files.select(F.col("path").alias("file_name")),
    )
