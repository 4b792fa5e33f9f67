"""Decoding of workbook features the folder scan relies on: the active
sheet, shared and inline strings, cached formula values, dates stored as
serial numbers with a date style, typed blanks and gaps between rows."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from tillroll.sources.workbooks import decode_workbooks, workbook_headers, workbook_rows

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"
WS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"


def _book() -> bytes:
    """A made-up two-sheet workbook for the test; the second sheet is active."""
    decoy = f'<worksheet {NS}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>notes</t></is></c></row></sheetData></worksheet>'
    header = "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(12))
    data = (
        '<row r="2">'
        '<c r="A2" s="1"><v>45352</v></c>'                              # serial date, date style
        '<c r="B2" t="d"><v>2024-03-01T10:15:30.5</v></c>'
        '<c r="C2"><f>10</f><v>10</v></c>'                              # formula, cached value
        '<c r="D2" t="inlineStr"><is><r><t>ca</t></r><r><t>rd</t></r></is></c>'
        '<c r="E2" t="s"/>'                                             # typed blank
        '<c r="F2"><v>38.7</v></c>'
        '<c r="G2" t="s"><v>12</v></c>'
        '</row>'
        '<row r="4"><c r="A4" t="str"><v>late</v></c></row>'           # row 3 missing
    )
    active = f'<worksheet {NS}><sheetData><row r="1">{header}</row>{data}</sheetData></worksheet>'
    names = ["date", "datetime", "hour_of_day", "cash_type", "card", "money", "coffee_name",
             "Time_of_Day", "Weekday", "Month_name", "Weekdaysort", "Monthsort", "Кофе – тёмный"]
    sst = "".join(f"<si><t>{n}</t></si>" for n in names)
    book = (f'<workbook {NS} {RNS}><bookViews><workbookView activeTab="1"/></bookViews><sheets>'
            '<sheet name="Notes" sheetId="1" r:id="rId1"/><sheet name="Лист1" sheetId="2" r:id="rId2"/>'
            '</sheets></workbook>')
    rels = (f'<Relationships xmlns="{PKG}"><Relationship Id="rId1" Type="{WS}" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId2" Type="{WS}" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
    styles = f'<styleSheet {NS}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", decoy)
        z.writestr("xl/worksheets/sheet2.xml", active)
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        z.writestr("xl/styles.xml", styles)
    return buf.getvalue()


def test_decode_active_sheet(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    with open(os.path.join(folder, "42_shop one.xlsx"), "wb") as fh:
        fh.write(_book())
    decoded = decode_workbooks(spark, folder)
    rows = {r["sheet_row"]: r for r in workbook_rows(decoded).collect()}
    assert sorted(rows) == [2, 3, 4]
    r2 = rows[2]
    assert r2["src_name"] == "shop one.xlsx"
    assert r2["date"] == "2024-03-01 00:00:00"
    assert r2["datetime"] == "2024-03-01 10:15:30.5"
    assert r2["hour_of_day"] == "10"
    assert r2["cash_type"] == "card"
    assert r2["card"] is None
    assert r2["money"] == "38.7"
    assert r2["coffee_name"] == "Кофе – тёмный"
    assert r2["cell_kinds"] == "ddnssns-----"
    assert rows[3]["cell_kinds"] == "-" * 12
    assert rows[4]["date"] == "late"
    header = workbook_headers(decoded).first()
    assert header["sheet_title"] == "Лист1"
    assert header["header"][:2] == ["date", "datetime"]


def test_small_workbooks_are_decoded_in_several_tasks(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    for i in range(40):
        with open(os.path.join(folder, f"{i}_shop.xlsx"), "wb") as fh:
            fh.write(_book())
    rows = workbook_rows(decode_workbooks(spark, folder)).withColumn("task", F.spark_partition_id())
    # Each core has four partitions to draw from; hashing leaves some of them empty.
    assert rows.select("task").distinct().count() > 2 * spark.sparkContext.defaultParallelism
    assert rows.count() == 120
