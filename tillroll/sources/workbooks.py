"""Parallel scan of a landing folder of ``.xlsx`` workbooks.

Spark lists the folder and hands each workbook's bytes to a task
(``binaryFile`` source); ``mapInPandas`` decodes the active sheet there, so
decoding runs on the executors, one task per file, and the driver sees only
the file listing.  Each output row is one sheet row with the text of its
first twelve cells' cached values (formulas are not evaluated) and a kind
letter per cell: ``s`` text, ``n`` number, ``d`` date, ``-`` empty.

Decoding reads the workbook parts with the standard library only: the
workbook part for the active sheet, its relationships for the sheet's
part, the shared strings, and the styles to tell dates stored as serial
numbers from plain numbers.  Sheet XML is parsed incrementally and rows are
emitted in batches, so a large workbook never sits in memory as a table.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from functools import cache
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import EXPECTED_HEADER

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

N_CELLS = len(EXPECTED_HEADER)
BATCH_ROWS = 10_000

# Built-in number formats that display dates or times (ECMA-376 part 1, 18.8.30).
DATE_FORMAT_IDS = set(range(14, 23)) | set(range(27, 37)) | set(range(45, 48)) | set(range(50, 59))

DECODED_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("sheet_title", T.StringType()),
    T.StructField("sheet_row", T.IntegerType()),
    *[T.StructField(name, T.StringType()) for name in EXPECTED_HEADER],
    T.StructField("cell_kinds", T.StringType()),
    T.StructField("header_cells", T.ArrayType(T.StringType())),
])

# Kind letter of a cell's declared type.
_KIND_OF_TYPE = {"s": "s", "str": "s", "inlineStr": "s", "e": "s", "n": "n", "b": "n", "d": "d"}

_ROW, _CELL, _VALUE = f"{MAIN}row", f"{MAIN}c", f"{MAIN}v"
_DATE_TOKENS = re.compile(r"[dmyhs]", re.IGNORECASE)
_QUOTED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')


@cache
def _column_number(letters: str) -> int:
    """0-based number of a column named like ``AB``."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _column_index(ref: str | None, fallback: int) -> int:
    """0-based column of a cell reference like ``AB12``."""
    letters = ref.rstrip("0123456789") if ref else ""
    return _column_number(letters) if letters.isascii() and letters.isalpha() and letters.isupper() else fallback


def _text_of(node: ET.Element) -> str:
    """Text of a shared or inline string, rich-text runs joined, phonetic
    runs left out."""
    parts = []
    for child in node:
        if child.tag == f"{MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{MAIN}r":
            t = child.find(f"{MAIN}t")
            if t is not None:
                parts.append(t.text or "")
    return "".join(parts)


class _Workbook:
    """The parts of one workbook needed to read its active sheet."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        names = set(self.zip.namelist())
        book = ET.fromstring(self.zip.read("xl/workbook.xml"))
        view = book.find(f"{MAIN}bookViews/{MAIN}workbookView")
        active = int(view.get("activeTab", "0")) if view is not None else 0
        sheets = book.findall(f"{MAIN}sheets/{MAIN}sheet")
        sheet = sheets[min(active, len(sheets) - 1)]
        self.title = sheet.get("name")
        pr = book.find(f"{MAIN}workbookPr")
        self.epoch = (
            dt.datetime(1904, 1, 1)
            if pr is not None and pr.get("date1904") in ("1", "true")
            else dt.datetime(1899, 12, 30)
        )
        rels = ET.fromstring(self.zip.read("xl/_rels/workbook.xml.rels"))
        target = {r.get("Id"): r.get("Target") for r in rels.findall(f"{PKG_REL}Relationship")}[sheet.get(f"{REL}id")]
        self.sheet_part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        self.strings = []
        if "xl/sharedStrings.xml" in names:
            for si in ET.fromstring(self.zip.read("xl/sharedStrings.xml")).findall(f"{MAIN}si"):
                self.strings.append(_text_of(si))
        self.date_styles = set()
        if "xl/styles.xml" in names:
            styles = ET.fromstring(self.zip.read("xl/styles.xml"))
            custom = {
                int(f.get("numFmtId")): f.get("formatCode", "")
                for f in styles.findall(f"{MAIN}numFmts/{MAIN}numFmt")
            }
            xfs = styles.findall(f"{MAIN}cellXfs/{MAIN}xf")
            for i, xf in enumerate(xfs):
                fid = int(xf.get("numFmtId", "0"))
                code = _QUOTED.sub("", custom.get(fid, ""))
                if fid in DATE_FORMAT_IDS or (fid in custom and _DATE_TOKENS.search(code)):
                    self.date_styles.add(i)

    def _serial_text(self, value: str) -> str:
        """A date stored as a serial day number, as Python prints the datetime."""
        return str(self.epoch + dt.timedelta(days=float(value)))

    def _cell(self, c: ET.Element) -> tuple[str | None, str]:
        """(text, kind) of one cell's cached value."""
        kind = c.get("t", "n")
        v = c.find(_VALUE)
        if kind == "inlineStr":
            node = c.find(f"{MAIN}is")
            return (_text_of(node) if node is not None else None), "s"
        if v is None or v.text is None:
            # A typed cell without a value keeps its declared kind; a cell
            # with no type is a formatted blank.
            return None, _KIND_OF_TYPE.get(c.get("t"), "-")
        if kind == "s":
            return self.strings[int(v.text)], "s"
        if kind in ("str", "e"):
            return v.text, "s"
        if kind == "b":
            return ("True" if v.text.strip() in ("1", "true") else "False"), "n"
        if kind == "d":
            return v.text.replace("T", " ").rstrip("Z"), "d"
        if int(c.get("s", "0")) in self.date_styles:
            return self._serial_text(v.text), "d"
        return v.text, "n"

    def rows(self) -> Iterator[tuple[int, list, str, list]]:
        """(row number, twelve cell texts, kind letters, all cell texts) per
        sheet row, gaps between stored rows filled with empty rows."""
        expected = 1
        with self.zip.open(self.sheet_part) as part:
            for _, elem in ET.iterparse(part, events=("end",)):
                if elem.tag != _ROW:
                    continue
                number = int(elem.get("r", expected))
                while expected < number:
                    yield expected, [None] * N_CELLS, "-" * N_CELLS, []
                    expected += 1
                texts, kinds, width = [None] * N_CELLS, ["-"] * N_CELLS, 0
                for pos, c in enumerate(elem.findall(_CELL)):
                    i = _column_index(c.get("r"), pos)
                    if i >= len(texts):
                        more = i + 1 - len(texts)
                        texts += [None] * more
                        kinds += ["-"] * more
                    texts[i], kinds[i] = self._cell(c)
                    width = max(width, i + 1)
                yield number, texts[:N_CELLS], "".join(kinds[:N_CELLS]), texts[:width]
                expected = number + 1
                elem.clear()


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [f.name for f in DECODED_SCHEMA.fields]
    for files in batches:
        for path, content in zip(files["path"], files["content"]):
            book = _Workbook(bytes(content))
            out = []
            for number, texts, kinds, all_texts in book.rows():
                header = all_texts if number == 1 else None
                out.append([path, book.title, number, *texts, kinds, header])
                if len(out) >= BATCH_ROWS:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
            if out:
                yield pd.DataFrame(out, columns=columns)


def decode_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Every sheet row (header row 1 included) of every workbook below
    ``folder``, decoded on the executors.

    Spark packs small files into few scan partitions, but decoding costs far
    more than reading, so the workbooks are dealt over all cores first.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
        .repartition(4 * spark.sparkContext.defaultParallelism, "path")
    )
    return files.mapInPandas(_decode, DECODED_SCHEMA)


def source_name(path) -> F.Column:
    """The source a landed file belongs to: its base name without the
    ``<file id>_`` prefix the landing zone puts in front of it."""
    return F.regexp_replace(F.regexp_extract(path, r"([^/]+)$", 1), r"^[0-9]+_", "")


def workbook_rows(decoded: DataFrame) -> DataFrame:
    """Data rows (sheet row 2 on) with the source name taken from the file."""
    return decoded.where(F.col("sheet_row") >= 2).select(
        "file_path", "sheet_row", source_name(F.col("file_path")).alias("src_name"),
        *EXPECTED_HEADER, "cell_kinds",
    )


def workbook_headers(decoded: DataFrame) -> DataFrame:
    """Each workbook's active sheet title and header row as found."""
    return decoded.where(F.col("sheet_row") == 1).select(
        "file_path", source_name(F.col("file_path")).alias("src_name"), "sheet_title",
        F.col("header_cells").alias("header"),
    )
