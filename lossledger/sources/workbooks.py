"""Spreadsheet (.xlsx) workbooks read on the executors.

Each workbook is read by one task, row by row as its sheet is unpacked, so memory grows with
its distinct texts but not with its rows.  A file that cannot be read is reported and leaves the others alone.
"""

from __future__ import annotations

import datetime as dt
import decimal
import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lossledger.functions.text import is_blank
from lossledger.session import stored

# Sheet holding the consolidated loss reports, and its header row.
LOSS_SHEET_NAME = "Consolidated 2010 - Present"

# How the headings of loss workbooks start, and the raw-sheet column each one fills.
LOSS_HEADER_COLUMNS = {
    "YEAR": "year_original",
    "ACTUAL DATE": "date_range_str",
    "PROVINCE": "province",
    "MUNICIPALITY": "municipality",
    "COMMODITY": "commodity",
    "DISASTER TYPE": "disaster_type_raw",
    "HYDROMETEOROLOGICAL": "disaster_category",
    "NAME OF DISASTER": "disaster_name",
    "Totally": "area_totally_damaged_ha",
    "Partially": "area_partially_damaged_ha",
    "TOTAL (": "area_total_affected_ha",
    "NUMBER OF FARMERS": "farmers_affected",
    "GRAND TOTAL": "losses_php_grand_total",
    "Total Value (": "losses_php_production_cost",
    "Total Value -": "losses_php_farm_gate",
    "Volume": "volume_loss_mt",
}

# Headings of registry workbooks.
REGISTRY_HEADER_COLUMNS = {
    "Municipality/Brgy": "municipality_brgy",
    "Count of Rice Farmers": "rice_farmer_count",
    "Total Declared Rice Area": "declared_rice_area",
}


@dataclass(frozen=True)
class SheetLayout:
    """The sheet to read (by default the first), the row with its headings and the columns they name."""

    columns: dict[str, str]
    heading_row: int = 1
    sheet: str | None = None
    #: Headings only start with the given texts.
    starts: bool = False
    #: The column in which date cells are told apart from typed dates.
    date_column: str | None = None


LOSS_LAYOUT = SheetLayout(LOSS_HEADER_COLUMNS, 2, LOSS_SHEET_NAME, starts=True, date_column="date_range_str")
REGISTRY_LAYOUT = SheetLayout(REGISTRY_HEADER_COLUMNS)

#: Rows handed on at a time.
BATCH_ROWS = 5_000

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = {*range(14, 23), 45, 46, 47}
# What a file that is no workbook, or a damaged one, can raise while it is read.
_FAULTS = (zipfile.BadZipFile, zlib.error, ET.ParseError, ArithmeticError, EOFError, LookupError, NotImplementedError, RuntimeError, ValueError)


class SheetRead(NamedTuple):
    """What came of reading workbooks.

    `rows` holds `row_number`, the layout's columns as text and `native_date` for every row
    with a filled cell under a heading; `files` holds `problem` (null if the file was read),
    `missing` (headings not found) and `row_count` for every file.  Both have the columns that came with
    the files.
    """

    rows: DataFrame
    files: DataFrame


def read_sheets(files: DataFrame, layout: SheetLayout, key: str, content: str = "content") -> SheetRead:
    """Reads one sheet of each workbook in the column `content`; `key` tells files apart.

    Workbooks are read once and the result is stored.  A file that turns out to be damaged
    half-way gives no rows at all.
    """
    kept = [c for c in files.columns if c != content]
    fields = [files.schema[c] for c in kept] + [T.StructField("row_number", T.LongType()), T.StructField("native_date", T.DateType())]
    fields += [T.StructField(c, T.StringType()) for c in layout.columns.values()]
    fields += [T.StructField("problem", T.StringType()), T.StructField("missing", T.ArrayType(T.StringType())), T.StructField("row_count", T.LongType())]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([batch.schema.field(c) for c in kept] + [
                ("row_number", pa.int64()), ("native_date", pa.date32()), *[(c, pa.string()) for c in layout.columns.values()],
                ("problem", pa.string()), ("missing", pa.list_(pa.string())), ("row_count", pa.int64())])
            for at in range(len(batch)):
                file = batch.slice(at, 1).to_pylist()[0]
                data, held = file.pop(content), []
                for row in _read_file(data, layout):
                    held.append(file | row)
                    if len(held) == BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
                yield pa.RecordBatch.from_pylist(held, schema)

    found = stored(files.select(*kept, content).mapInArrow(read, T.StructType(fields)), "sheets")
    report = found.where("row_number is null").select(*kept, "problem", "missing", "row_count")
    rows = found.where("row_number is not null").join(report.where("problem is not null").select(key), key, "left_anti")
    return SheetRead(rows.select(*kept, "row_number", "native_date", *layout.columns.values()), report)


def _read_file(content: bytes | None, layout: SheetLayout) -> Iterator[dict]:
    """The sheet's rows, then one row about the file."""
    count, missing = 0, None
    try:
        places = {}
        for number, cells in _sheet_rows(zipfile.ZipFile(io.BytesIO(content or b"")), layout.sheet):
            if number == layout.heading_row:
                headings = {at: str(text).strip() for at, (text, _) in cells.items()}
                headings = {at: text for at, text in headings.items() if text}
                for start, name in layout.columns.items():
                    places[name] = next((at for at, text in headings.items() if text == start or layout.starts and text.startswith(start)), None)
                missing = [start for start, name in layout.columns.items() if places[name] is None]
            elif number > layout.heading_row and places and headings.keys() & cells.keys():
                row = {name: cells[at][0] for name, at in places.items() if at in cells}
                if (date := cells.get(places.get(layout.date_column), (None, None))[1]) is not None:
                    row |= {"native_date": date, layout.date_column: None}
                yield row | {"row_number": number}
                count += 1
        if missing is None:
            missing = list(layout.columns)
        yield {"missing": missing, "row_count": count}
    except _FAULTS as fault:
        yield {"problem": str(fault).strip("'\"") or type(fault).__name__, "missing": missing}


def _sheet_rows(book: zipfile.ZipFile, sheet: str | None) -> Iterator[tuple[int, dict[int, tuple[str, dt.date | None]]]]:
    """Number and filled cells (text, and the date of a date cell) of each row, by column."""
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    targets = {r.get("Id"): r.get("Target") for r in ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
    sheets = {s.get("name"): targets[s.get(_REL_ID)] for s in workbook.iter(f"{_MAIN}sheet")}
    if not sheets or sheet is not None and sheet not in sheets:
        raise ValueError(f"no sheet {sheet or ''}".strip())
    target = (next(iter(sheets.values())) if sheet is None else sheets[sheet]).lstrip("/")
    from_1904 = any(p.get("date1904") in ("1", "true") for p in workbook.iter(f"{_MAIN}workbookPr"))
    shared, date_styles = _shared_texts(book), _date_styles(book)
    with book.open(target if target.startswith("xl/") else f"xl/{target}") as stream:
        number = 0
        for row in _elements(stream, f"{_MAIN}row", f"{_MAIN}sheetData"):
            number, at, cells = int(row.get("r") or number + 1), -1, {}
            for cell in row.iter(f"{_MAIN}c"):
                at = _column(cell.get("r")) if cell.get("r") else at + 1
                text, date = _value(cell, shared, date_styles, from_1904)
                if text:
                    cells[at] = text, date
            yield number, cells


def _elements(stream: BinaryIO, tag: str, parent_tag: str) -> Iterator[ET.Element]:
    """The elements of one kind in a document, each forgotten before the next is read."""
    parent = None
    for event, element in ET.iterparse(stream, ("start", "end")):
        if event == "start" and element.tag == parent_tag:
            parent = element
        elif event == "end" and element.tag == tag:
            yield element
            parent.clear()


def _value(cell: ET.Element, shared: list[str], date_styles: set[int], from_1904: bool) -> tuple[str | None, dt.date | None]:
    kind, value = cell.get("t", "n"), cell.findtext(f"{_MAIN}v")
    if kind == "inlineStr":
        return _text(cell.find(f"{_MAIN}is")), None
    if value is None:
        return None, None
    if kind == "s":
        return shared[int(value)], None
    if kind == "d":
        date = dt.date.fromisoformat(value[:10])
        return f"{date} 00:00:00", date
    if kind != "n":
        return value, None
    if int(cell.get("s", "0")) in date_styles and (date := _serial_date(float(value), from_1904)):
        return f"{date} 00:00:00", date
    return _plain_number(value), None


def _text(node: ET.Element | None) -> str:
    """A cell's text, plain or in formatted pieces, without reading aids."""
    if node is None:
        return ""
    return "".join(t.text or "" for t in (*node.findall(f"{_MAIN}t"), *node.findall(f"{_MAIN}r/{_MAIN}t")))


def _shared_texts(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    with book.open("xl/sharedStrings.xml") as stream:
        return [_text(item) for item in _elements(stream, f"{_MAIN}si", f"{_MAIN}sst")]


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    """Numbers of the cell styles that show a number as a date."""
    if "xl/styles.xml" not in book.namelist():
        return set()
    styles = ET.fromstring(book.read("xl/styles.xml"))
    formats = set(_DATE_FORMAT_IDS)
    for own in styles.iter(f"{_MAIN}numFmt"):
        # Quoted, bracketed and escaped parts of a format are literal text.
        if re.search(r"[ymdh]", re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", own.get("formatCode", "")).lower()):
            formats.add(int(own.get("numFmtId")))
    return {i for i, style in enumerate(styles.iterfind(f"{_MAIN}cellXfs/{_MAIN}xf")) if int(style.get("numFmtId", "0")) in formats}


def _serial_date(serial: float, from_1904: bool) -> dt.date | None:
    """The day a number stands for; numbers before 1900-03-01 count a leap day that never was."""
    first = dt.date(1904, 1, 1) if from_1904 else dt.date(1899, 12, 30) if serial >= 61 else dt.date(1899, 12, 31)
    try:
        return first + dt.timedelta(days=int(serial))
    except OverflowError:
        return None


def _column(reference: str) -> int:
    """0 for a cell in column A, 26 for one in AA."""
    at = 0
    for letter in reference.rstrip("0123456789"):
        at = at * 26 + ord(letter) - 64
    return at - 1


def _plain_number(text: str) -> str:
    """A stored number without exponent: workbooks may hold 0.005 as '5E-3'."""
    return format(decimal.Decimal(text), "f") if "e" in text.lower() else text


def workbook_files(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """`path`, `file_name` and `content` of every workbook below a folder."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(path)
    return files.select("path", F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")


def loss_sheet_rows(spark: SparkSession, path: str, glob: str = "*.xlsx", sheet: str = LOSS_SHEET_NAME) -> DataFrame:
    """Rows of the loss workbooks below `path` in the `loss_sheet_rows` layout.

    Header on row 2, data from row 3; all-blank rows are dropped and every
    row keeps its real sheet row number, however many blank rows preceded it.
    A date cell of the date column is returned as ``native_date``.
    """
    layout = SheetLayout(LOSS_HEADER_COLUMNS, 2, sheet, starts=True, date_column="date_range_str")
    rows = read_sheets(workbook_files(spark, path, glob), layout, "path").rows
    cells = list(LOSS_HEADER_COLUMNS.values())
    blank = F.col("native_date").isNull()
    for c in cells:
        blank &= is_blank(c)
    return rows.where(~blank).select(
        F.xxhash64("path", "row_number").alias("sheet_row_id"), F.col("file_name").alias("source_file"),
        F.col("row_number").alias("source_row_number"), "year_original", "date_range_str", "native_date", *cells[2:])


def registry_sheet_rows(spark: SparkSession, path: str, glob: str = "RSBSA * Rice Farmers*.xlsx") -> DataFrame:
    """Rows of the registry workbooks below `path` (first sheet, header on row 1) in the raw layout."""
    rows = read_sheets(workbook_files(spark, path, glob), REGISTRY_LAYOUT, "path").rows
    return rows.select(F.xxhash64("path", "row_number").alias("sheet_row_id"), "file_name", F.col("row_number").alias("sheet_row"),
                       *REGISTRY_HEADER_COLUMNS.values())
