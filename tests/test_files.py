"""Reading delivered files: CSV with decimal comma, XLSX sheets, discovery."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zipfile

import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql import functions as F

from ledgerwatch.operators import facts
from ledgerwatch.plans.warehouse import complete_days
from ledgerwatch.sources import deliveries, files
from ledgerwatch.sources.tables import Inputs


def _xlsx(path: str, sheet: str, rows: list[list[str]]) -> None:
    """A minimal workbook with one sheet; strings are shared, numbers inline."""
    strings: list[str] = []
    body = []
    for i, row in enumerate(rows, start=1):
        cells = []
        for j, v in enumerate(row):
            ref = f"{chr(65 + j)}{i}"
            if isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif v is not None:
                strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
        body.append(f'<row r="{i}">{"".join(cells)}</row>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   f'<sheet name="{sheet}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst xmlns="{main}">' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(body)}</sheetData></worksheet>')


def test_transaction_csv_and_validation(spark):
    folder = tempfile.mkdtemp(prefix="deliveries-")
    # made-up delivery rows, including malformed amounts and a dotted date
    lines = [
        "transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal",
        "00000000001;2026-03-01 10:00:00;2834,08;4999010000000001    ;PAYMENT;SUCCESS;P0000001",
        "00000000002;01.03.2026 10:05;1260;4999010000000001;PAYMENT;REJECT;P0000001",
        "00000000003;2026-03-01 10:07:00;1 234,50;4999010000000001;PAYMENT;REJECT;P0000001",
        "00000000004;2026-03-01 10:08:00;12.5;;PAYMENT;REJECT;",
    ]
    with open(os.path.join(folder, "transactions_01032026.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    tx = files.read_transactions_csv(spark, folder)
    got = {r["transaction_id"]: r["reason"] for r in facts.quarantine(tx).collect()}
    assert got == {"00000000002": "date", "00000000003": "amount", "00000000004": "amount"}
    fact = facts.load_transactions(tx).collect()
    assert len(fact) == 1
    assert fact[0]["card_num"] == "4999010000000001"
    assert str(fact[0]["amt"]) == "2834.08"
    assert fact[0]["load_date"] == dt.date(2026, 3, 1)


def test_xlsx_sheets_and_discovery(spark):
    folder = tempfile.mkdtemp(prefix="deliveries-")
    # made-up blacklist and terminal workbooks; 46082 is the serial of 2026-03-01
    _xlsx(os.path.join(folder, "passport_blacklist_01032026.xlsx"), "blacklist",
          [["date", "passport"], [46082, "1234 567890"], [None, "2345 678901"]])
    _xlsx(os.path.join(folder, "terminals_01032026.xlsx"), "terminals",
          [["terminal_id", "terminal_type", "terminal_city", "terminal_address"],
           ["A0000001", "ATM", "Town", "Main street 1"]])
    bl = {r["passport_num"]: r["entry_dt"] for r in files.read_blacklist_xlsx(spark, folder).collect()}
    assert bl == {"1234 567890": dt.date(2026, 3, 1), "2345 678901": None}
    term = files.read_terminals_xlsx(spark, folder).collect()
    assert [(r["terminal_id"], r["terminal_city"], r["file_name"]) for r in term] == [
        ("A0000001", "Town", "terminals_01032026.xlsx")]
    found = {r["kind"]: r["delivery_date"] for r in files.discover(spark, folder).collect()}
    assert found == {"passport_blacklist": dt.date(2026, 3, 1), "terminals": dt.date(2026, 3, 1)}
    assert files.discover(spark, folder).filter(F.col("delivery_date").isNull()).count() == 0


@pytest.mark.parametrize("sheet, header, told", [
    ("Sheet1", ["date", "passport"], "no sheet 'blacklist'"),
    ("blacklist", ["date", "number"], "no column passport"),
])
def test_workbook_without_its_sheet_or_header_is_an_error(spark, sheet, header, told):
    folder = tempfile.mkdtemp(prefix="deliveries-")
    # made-up passport number
    _xlsx(os.path.join(folder, "passport_blacklist_02032026.xlsx"), sheet, [header, [46083, "1234 567890"]])
    with pytest.raises(PythonException, match=f"passport_blacklist_02032026.xlsx: .*{told}"):
        files.read_blacklist_xlsx(spark, folder).collect()


HEADER = "transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal"


def test_rows_do_not_depend_on_how_a_delivery_is_split(spark):
    # made-up rows: blanks kept, empty cells null, columns in another order, CRLF, no last line end
    one = f"{HEADER}\r\n1;2026-03-01 10:00:00;1,5;49  ;PAYMENT;SUCCESS;P1\r\n2;x;;;pay;REJECT;\r\n"
    swapped = "terminal;transaction_id;transaction_date;amount;card_num;oper_type;oper_result\nP1;3;d;7;48;DEPOSIT;SUCCESS"
    rows = [("in/a/transactions_01032026.txt", one), ("in/b/transactions_01032026.txt", swapped),
            ("in/c/transactions_01032026.txt", HEADER)]
    table = spark.createDataFrame([(p, bytearray(t, "utf-8")) for p, t in rows], "path string, content binary")
    got = sorted(tuple(r) for r in deliveries.transaction_rows(table).collect())
    assert got == [
        ("1", "2026-03-01 10:00:00", "1,5", "49  ", "PAYMENT", "SUCCESS", "P1", rows[0][0]),
        ("2", "x", None, None, "pay", "REJECT", None, rows[0][0]),
        ("3", "d", "7", "48", "DEPOSIT", "SUCCESS", "P1", rows[1][0]),
    ]


@pytest.mark.parametrize("text", ["", HEADER.replace("amount", "sum"), HEADER.replace("amount", "sum") + "\n1;2;3;4;5;6;7"])
def test_text_file_without_a_header_column_is_an_error(spark, text):
    table = spark.createDataFrame([("in/transactions_01032026.txt", bytearray(text, "utf-8"))], "path string, content binary")
    with pytest.raises(SparkRuntimeException, match="in/transactions_01032026.txt: no column"):
        deliveries.transaction_rows(table).collect()


def test_all_files_of_a_drop_become_inputs(spark):
    folder = tempfile.mkdtemp(prefix="deliveries-")
    made = {"a/passport_blacklist_01032026.xlsx": ("blacklist", [["entry_dt", "passport_num"]]),
            "b/passport_blacklist_01032026.xlsx": ("blacklist", [["passport_num", "entry_dt"], ["1234 567890", 46082]]),
            "a/terminals_01032026.xlsx": ("terminals", [list(deliveries.TERMINAL_COLUMNS), [" A1", "ATM", "Town", None]])}
    rows = [("a/transactions_01032026.txt", bytearray(HEADER, "utf-8"))]
    for i, (path, (sheet, cells)) in enumerate(made.items()):
        _xlsx(os.path.join(folder, f"{i}.xlsx"), sheet, cells)
        with open(os.path.join(folder, f"{i}.xlsx"), "rb") as f:
            rows.append((path, bytearray(f.read())))
    none = spark.createDataFrame([], "pulled_at timestamp_ntz")
    got = deliveries.decoded(spark.createDataFrame(rows, "path string, content binary"), Inputs(*[none] * 7))
    assert [tuple(r) for r in got.blacklist.collect()] == [
        (dt.date(2026, 3, 1), "1234 567890", "b/passport_blacklist_01032026.xlsx")]
    assert [tuple(r) for r in got.terminals.collect()] == [(" A1", "ATM", "Town", None, "a/terminals_01032026.xlsx")]
    # files with nothing but a header count as delivered
    assert got.tx.count() == 0 and [r[0] for r in complete_days(got).collect()] == [dt.date(2026, 3, 1)]
