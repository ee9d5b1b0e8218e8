"""Literal cases of the cleaning and validation rules (rows made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lossledger import schemas as S
from lossledger.functions.codes import norm_code
from lossledger.functions.numbers import messy_number
from lossledger.functions.text import norm_municipality, norm_text_cell, strip_commodity_code
from lossledger.operators import sanitize

COLS = [f.name for f in S.LOSS_SHEET_ROWS.fields]


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("text,value", [
    ("1,234.50", 1234.5), ("-", 0.0), ("n/a", 0.0), (None, 0.0), ("-5", -5.0), ("  12 ", 12.0),
    ("nan", 0.0), ("inf", 0.0), ("1,250,000.50", 1250000.5), ("", 0.0), ("1d", 0.0)])
def test_messy_numbers(spark, text, value):
    assert _one(spark, messy_number, text) == value


@pytest.mark.parametrize("text,value", [
    ("01 - Rice", "RICE"), ("Banana", "BANANA"), ("nan", None), ("  ", None), ("02-Corn ", "CORN"),
    ("High Value Crops", "HIGH VALUE CROPS")])
def test_commodity_labels(spark, text, value):
    assert _one(spark, strip_commodity_code, text) == value


@pytest.mark.parametrize("text,value", [
    (" Sapian ", "SAPI-AN"), ("duenas", "DUEÑAS"), ("Cadiz", "CITY OF CADIZ"),
    ("Don Salvador Benedicto", "SALVADOR BENEDICTO"), (" Banga\t", "BANGA"), ("NaN", None),
    ("Nanga", "NANGA")])
def test_municipality_normalisation(spark, text, value):
    assert _one(spark, norm_municipality, text) == value


@pytest.mark.parametrize("text,value", [
    (" 600401000.0 ", "600401000"), ("nan", None), ("", None), (None, None), ("060401000", "060401000")])
def test_codes(spark, text, value):
    assert _one(spark, norm_code, text) == value


def test_text_cells_keep_banana(spark):
    assert _one(spark, norm_text_cell, " banana ") == "BANANA"


def _row(**cells):
    base = {c: None for c in COLS}
    base.update(sheet_row_id=1, source_file="made-up.xlsx", source_row_number=3,
                year_original="2021", date_range_str="March 3, 2021", province="Capiz",
                municipality="Sapian", losses_php_grand_total="100")
    base.update(cells)
    return tuple(base[c] for c in COLS)


ROWS = {
    # area consistency: (partial, totally, total)
    "area_ok": _row(area_partially_damaged_ha="1", area_totally_damaged_ha="2", area_total_affected_ha="3"),
    "area_only_total": _row(area_partially_damaged_ha="0", area_totally_damaged_ha="0",
                            area_total_affected_ha="5"),
    "area_no_total": _row(area_partially_damaged_ha="1", area_totally_damaged_ha="2",
                          area_total_affected_ha="0"),
    "area_bad": _row(area_partially_damaged_ha="1", area_totally_damaged_ha="2",
                     area_total_affected_ha="4"),
    "no_province": _row(province="  "),
    "many": _row(year_original="n/a", date_range_str="Nov 8, 2013", municipality="Nowhere",
                 losses_php_grand_total="-"),
    "reversed": _row(date_range_str="December-January 2021"),
    "guard": _row(date_range_str="November 8, 2013", year_original="2016"),
    "zero_a": _row(losses_php_grand_total="0", source_row_number=11),
    "zero_b": _row(losses_php_grand_total="", source_row_number=13),
}


@pytest.fixture(scope="module")
def validated(spark):
    rows = [tuple([i] + list(r[1:])) for i, r in enumerate(ROWS.values())]
    df = spark.createDataFrame(rows, S.LOSS_SHEET_ROWS)
    lk = spark.createDataFrame([("CAPIZ", "SAPI-AN", "061915000")],
                               "province string, municipality string, psgc_code string")
    out = sanitize.validate_rows(df, lk).persist()
    by_id = {r["sheet_row_id"]: r for r in out.collect()}
    names = list(ROWS)
    yield out, {names[i]: row for i, row in by_id.items()}
    out.unpersist()


def test_area_consistency(validated):
    _, rows = validated
    assert [rows[k]["reasons"] for k in ("area_ok", "area_only_total", "area_no_total")] == [[], [], []]
    assert rows["area_bad"]["reasons"] == [
        "Area inconsistency: Partial(1.0) + Totally(2.0) != Total(4.0)."]


def test_missing_province_gives_one_reason(validated):
    assert validated[1]["no_province"]["reasons"] == ["Missing essential field (province)."]


def test_reason_order_and_messages(validated):
    assert validated[1]["many"]["reasons"] == [
        "Original Year column is not a valid number: 'n/a'",
        "Unparseable date: 'Nov 8, 2013'",
        "Missing or zero Grand Total for PHP loss.",
        "PSGC code not found for province/municipality: 'CAPIZ' / 'NOWHERE'.",
    ]


def test_reversed_range_and_guard_remark(validated):
    rows = validated[1]
    assert rows["reversed"]["reasons"] == [
        "Date range invalid: Start date (2021-12-01) is after end date (2021-01-31)."]
    assert rows["guard"]["reasons"] == [
        "Unparseable date: 'November 8, 2013' (Year in date string (2013) differs "
        "significantly from Year column (2016).)"]


def test_clean_and_error_split_keeps_every_row(validated):
    out, rows = validated
    clean, errors = sanitize.clean_output(out), sanitize.error_output(out)
    assert clean.count() + errors.count() == len(ROWS)
    assert {11, 13} <= {r["source_row_number"] for r in errors.collect()}
    c = clean.where(F.col("municipality") == "SAPI-AN").first()
    assert c["year"] == 2021 and c["event_date_start"] == dt.date(2021, 3, 3)
