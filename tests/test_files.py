"""Jobs from delivered files to tables, on made-up workbooks and CSV texts."""

import csv
import datetime as dt
import glob
import io
import json
import os
import zipfile

import pytest

from lossledger import schemas as S
from lossledger.plans import loads
from lossledger.sources import  workbooks
from tests.conftest import tables_dir
from tests.test_workbooks import make_xlsx

LOSS_HEADINGS = ["YEAR (DATE)", " ACTUAL DATE OF OCCURENCE", "PROVINCE AFFECTED", "MUNICIPALITY AFFECTED", "COMMODITY", "DISASTER TYPE",
                 "HYDROMETEOROLOGICAL EVENTS", "NAME OF DISASTER", "Totally Damaged", "Partially Damaged", "TOTAL (AREA)", "NUMBER OF FARMERS AFFECTED",
                 "GRAND TOTAL", "Total Value (Cost)", "Total Value - Farm Gate", "Volume (MT) "]
REPORT = [2021, "March 3-5, 2021", " Capiz ", "Sapian", "01 - Rice", "Typhoon", "Cyclone", "Odette", 1, 2, 3, "1,204", "1,250.50", 2, "-", "n/a"]


def xlsx(tmp, rows, sheet=workbooks.LOSS_SHEET_NAME):
    path = os.path.join(tmp, "made.xlsx")
    make_xlsx(path, sheet, rows)
    with open(path, "rb") as file:
        return file.read()


def write_files(spark, folder, table, key, rows, kind="binary"):
    spark.createDataFrame(rows, f"{key} long, file_name string, content {kind}").repartition(2).write.parquet(f"{folder}/{table}.parquet")
    return folder


def without_tail(book):
    """The workbook with its sheet cut off in the middle of a row."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(book)) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            data = old.read(name)
            new.writestr(name, data[: data.rindex(b"<row") + 8] if "sheet1" in name else data)
    return out.getvalue()


def test_cells_and_dates_as_other_programs_write_them(spark, scratch_dir):
    """Rows and cells without references, formatted pieces of text, typed dates and dates counted from 1904."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    book = io.BytesIO()
    inline = lambda text: f'<c t="inlineStr"><is>{text}</is></c>'
    with zipfile.ZipFile(io.BytesIO(xlsx(scratch_dir, {1: ["x"]}, "S"))) as old, zipfile.ZipFile(book, "w") as new:
        for name in old.namelist():
            data = old.read(name)
            if name == "xl/workbook.xml":
                data = data.replace(b"<sheets>", b'<workbookPr date1904="1"/><sheets>')
            if "sheet1" in name:
                data = (f'<worksheet {main}><sheetData><row>{inline("<t>Name</t>")}{inline("<t>Day</t>")}</row><row>'
                        f'{inline("<r><t>A</t></r><r><t>B</t></r><rPh><t>x</t></rPh>")}<c s="1"><v>1.5</v></c></row>'
                        f'<row r="7"><c r="B7" t="d"><v>2020-02-03T00:00:00</v></c></row><row><c><v>5E-3</v></c></row></sheetData></worksheet>').encode()
            new.writestr(name, data)
    table = spark.createDataFrame([(1, book.getvalue())], "n long, content binary")
    layout = workbooks.SheetLayout({"Name": "name", "Day": "day"}, date_column="day")
    rows = workbooks.read_sheets(table, layout, "n").rows.orderBy("row_number").collect()
    assert [tuple(r)[1:] for r in rows] == [(2, dt.date(1904, 1, 2), "AB", None), (7, dt.date(2020, 2, 3), None, None), (8, None, "0.005", None)]


CSV_FILES = [
    (1, "a.csv", "﻿year,event_date_start,event_date_end,province,municipality,losses_php_grand_total,sanitation_remarks\r\n\r\n"
     "2021,2021-12-16,2021-12-17, capiz ,Sapi-an,12.5,\"two\r\nlines, \"\"quoted\"\"\"\r\n2021,TBA,,,x,n/a,\r\n"),
    (2, "b.CSV", "event_date_end,note,event_date_start,Year,psgc_code\n2020-01-02,n,2020-01-01,1999,0123\n2020-01-02\n"),
    (3, "c.csv", "year,event_date_start\n2020,2020-01-01\n"), (4, "d.csv.part", "event_date_start,event_date_end\n,\n"),
    (5, "e.csv", ""), (6, "f.csv", "event_date_start,event_date_end\n"), (7, "g.csv", None)]
