"""Delivered files as DataFrames: transaction CSVs, XLSX sheets, discovery.

* Transaction files are `;`-separated text with a header and a decimal comma.
  They are read with a fixed all-text schema (nothing inferred) so that the
  validation of `operators.facts` sees exactly what was delivered.
* Spark has no XLSX source.  A workbook is a zip of XML parts; `sheet_rows`
  decodes one sheet per workbook inside `mapInPandas`, so workbooks are parsed in parallel on the
  executors and only rows come back.  Cells are returned as text (dates as
  ISO text); typing is done with Spark expressions afterwards.
* `discover` lists delivered files (only their paths are read) with their
  kind and delivery date.
"""

from __future__ import annotations

import datetime as dt
import io
import itertools
import posixpath
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import delivery_date, delivery_kind

TX_COLUMNS = ("transaction_id", "transaction_date", "amount", "card_num", "oper_type", "oper_result", "terminal")

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
ROWS_PER_BATCH = 20_000
# Day 0 of spreadsheet date serials (1900 system, leap-year quirk included).
_SERIAL_EPOCH = dt.date(1899, 12, 30)


def _basename(path_col):
    return F.regexp_extract(path_col, r"([^/]+)$", 1)


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Transaction files (`;`, header, decimal comma) as text rows with `file_name`."""
    schema = ", ".join(f"{c} string" for c in TX_COLUMNS)
    df = (
        spark.read.schema(schema)
        .option("sep", ";")
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return df.select(*TX_COLUMNS, _basename(F.col("_metadata.file_path")).alias("file_name"))


def _col_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _sheet(content: bytes, sheet: str) -> Iterator[list[str | None]]:
    """Rows of one named sheet of a workbook, every cell as text (or None), read one at a time."""
    main = f"{{{_NS['m']}}}"

    def texts(node: ET.Element) -> str:
        return "".join(t.text or "" for t in node.iter(f"{main}t"))

    with zipfile.ZipFile(io.BytesIO(content)) as z:
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
        sheets = {s.get("name"): s.get(f"{{{_NS['r']}}}id")
                  for s in ET.fromstring(z.read("xl/workbook.xml")).findall("m:sheets/m:sheet", _NS)}
        if sheet not in sheets:
            raise ValueError(f"no sheet '{sheet}'")
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as part:
                for _, node in ET.iterparse(part):
                    if node.tag == f"{main}si":
                        shared.append(texts(node))
                        node.clear()
        target = targets[sheets[sheet]].lstrip("/")
        with z.open(target if target.startswith("xl/") else posixpath.join("xl", target)) as part:
            for _, row in ET.iterparse(part):
                if row.tag != f"{main}row":
                    continue
                cells: dict[int, str | None] = {}
                for c in row.findall("m:c", _NS):
                    kind, ref, v = c.get("t"), c.get("r", ""), c.find("m:v", _NS)
                    if kind == "s" and v is not None:
                        val = shared[int(v.text)]
                    elif kind == "inlineStr":
                        val = texts(c)
                    else:
                        val = v.text if v is not None else None
                    cells[_col_index(ref) if ref else len(cells)] = val or None
                row.clear()
                if cells:
                    yield [cells.get(i) for i in range(max(cells) + 1)]


def _sheet_table(path: str, content: bytes, sheet: str, columns: Sequence[str]) -> Iterator[list[str | None]]:
    """The named columns of a sheet, found by its first row, and the path of the workbook."""
    try:
        rows = _sheet(content, sheet)
        header = [h and h.strip() for h in next(rows, [])]
        if missing := [c for c in columns if c not in header]:
            raise ValueError(f"sheet '{sheet}' has no column {', '.join(missing)}")
        places = [header.index(c) for c in columns]
        for row in rows:
            yield [row[i] if i < len(row) else None for i in places] + [path]
    except (ValueError, KeyError, zipfile.BadZipFile, ET.ParseError) as e:
        raise ValueError(f"{path}: {e}") from e


def sheet_rows(files: DataFrame, sheet: str, columns: Sequence[str]) -> DataFrame:
    """One sheet of every workbook in `files` (path, content), as text rows with `file_name` (the path).

    The header row names the columns.  A workbook without the sheet or without one of
    the columns stops the read with an error that names the file; one that holds only
    the header has no rows.  Empty cells are null."""
    names = [*columns, "file_name"]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for path, content in zip(b["path"], b["content"]):
                rows = _sheet_table(path, bytes(content), sheet, columns)
                while some := list(itertools.islice(rows, ROWS_PER_BATCH)):
                    yield pd.DataFrame(some, columns=names, dtype=object)

    return files.select("path", "content").mapInPandas(decode, ", ".join(f"`{c}` string" for c in names))


def read_xlsx(spark: SparkSession, path: str, sheet: str, columns: Sequence[str], other_kinds: Sequence[str] = ()) -> DataFrame:
    """One sheet of every workbook under `path` (see `sheet_rows`), with the bare file names.

    Workbooks whose names give one of `other_kinds` are other deliveries and are not read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    rows = sheet_rows(files.where(~delivery_kind(F.col("path")).isin(*other_kinds)), sheet, columns)
    return rows.withColumn("file_name", _basename(F.col("file_name")))


def serial_to_date(text_col) -> "F.Column":
    """Spreadsheet date serial (text) to DATE; ISO text is accepted as well."""
    as_num = text_col.try_cast("double")
    return F.when(as_num.isNotNull(), F.date_add(F.lit(_SERIAL_EPOCH), F.floor(as_num).cast("int"))).otherwise(
        F.try_to_date(text_col))


def read_blacklist_xlsx(spark: SparkSession, path: str) -> DataFrame:
    raw = read_xlsx(spark, path, "blacklist", ["date", "passport"], ["terminals"])
    return raw.select(serial_to_date(F.col("date")).alias("entry_dt"), F.col("passport").alias("passport_num"),
                      "file_name")


def read_terminals_xlsx(spark: SparkSession, path: str) -> DataFrame:
    cols = ["terminal_id", "terminal_type", "terminal_city", "terminal_address"]
    return read_xlsx(spark, path, "terminals", cols, ["passport_blacklist"])


def discover(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files in a folder: name, kind and delivery date (content is not read)."""
    listing = spark.read.format("binaryFile").load(folder).select("path")
    name = _basename(F.col("path"))
    return listing.select(
        name.alias("file_name"), delivery_kind(name).alias("kind"), delivery_date(name).alias("delivery_date"),
    )
