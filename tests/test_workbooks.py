"""Workbook decoding on made-up minimal .xlsx files."""

import datetime as dt
import os
import zipfile

from lossledger.operators import registry as reg
from lossledger.operators import sanitize
from lossledger.sources import workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _cell(ref, value, strings):
    if value is None:
        return ""
    if isinstance(value, dt.date):
        serial = (value - dt.date(1899, 12, 30)).days
        return f'<c r="{ref}" s="1"><v>{serial}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    strings.append(value)
    return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'


def make_xlsx(path, sheet_name, rows):
    """Write a minimal workbook; ``rows`` maps sheet row number -> list of values."""
    strings = []
    body = []
    for number, values in sorted(rows.items()):
        cells = "".join(_cell(f"{chr(65 + i)}{number}", v, strings) for i, v in enumerate(values))
        body.append(f'<row r="{number}">{cells}</row>')
    sheet = f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>'
    sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   f'<sheet name="{sheet_name}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" '
                   'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"/>'
                   '</Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs count="2">'
                   '<xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')


def test_loss_workbook_rows_keep_real_row_numbers(spark, scratch_dir):
    headers = list(workbooks.LOSS_HEADER_COLUMNS)
    # Made-up reports: a blank row 4 must not shift the row number of row 5.
    rows = {
        1: ["Consolidated report"],
        2: [h + (" " if h.startswith("Volume") else "") for h in headers],
        3: [2021, "December 16-17, 2021", " Capiz ", "Sapian", "01 - Rice", "Typhoon",
            "Tropical Cyclone", "Odette", 10.5, "-", 10.5, "1,204", "1,250,000.50", "250,000",
            "1,000,000.50", 52.6],
        5: [2020, dt.date(2020, 3, 5), "Aklan", "Altavas", "Corn", None, None, None,
            1, 2, 3, 4, 5, 6, 7, None],
    }
    make_xlsx(os.path.join(scratch_dir, "losses.xlsx"), workbooks.LOSS_SHEET_NAME, rows)
    df = workbooks.loss_sheet_rows(spark, scratch_dir)
    got = {r["source_row_number"]: r for r in df.collect()}
    assert sorted(got) == [3, 5]
    assert got[3]["date_range_str"] == "December 16-17, 2021" and got[3]["native_date"] is None
    assert got[3]["volume_loss_mt"] == "52.6"
    assert got[5]["native_date"] == dt.date(2020, 3, 5) and got[5]["date_range_str"] is None
    clean = sanitize.prepare_rows(df, None).collect()
    by_row = {r["source_row_number"]: r for r in clean}
    assert by_row[3]["municipality"] == "SAPI-AN" and by_row[3]["commodity"] == "RICE"
    assert by_row[3]["_num"]["losses_php_grand_total"] == 1250000.5
    assert by_row[5]["event_date_start"] == dt.date(2020, 3, 5)


def test_registry_workbooks(spark, scratch_dir):
    rows = {1: ["Municipality/Brgy", "Count of Rice Farmers", "Total Declared Rice Area"],
            2: ["ALTAVAS", 120, 95.5], 3: ["Poblacion", 40, 30], 4: ["ANINI-Y", "1,200", 80],
            5: ["BANGA", None, 10], 6: ["GRAND TOTAL", 1430, 275.5]}
    make_xlsx(os.path.join(scratch_dir, "RSBSA Aklan Rice Farmers 2023.xlsx"), "Sheet1", rows)
    raw = workbooks.registry_sheet_rows(spark, scratch_dir)
    assert raw.count() == 5
    kept = {r["municipality"]: r for r in reg.registry_rows(raw).collect()}
    assert set(kept) == {"ALTAVAS", "ANINI-Y", "GRAND TOTAL"}
    assert kept["ANINI-Y"]["registered_rice_farmers"] == 0
    assert kept["ALTAVAS"]["province"] == "AKLAN"
