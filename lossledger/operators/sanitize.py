"""Cleaning of raw loss workbook rows into clean rows and quarantined rows.

The pipeline is one lazy plan: normalise names and labels, attach codes
from the (small, broadcast-size) lookup, parse numbers and date ranges,
collect the ordered validation reasons into an array, then split.  Row
provenance (source file and sheet row number) travels as columns, so error
rows keep the right row number however many blank rows were dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger import schemas as S
from lossledger.functions.dates import with_event_dates
from lossledger.functions.numbers import messy_number, number_text, parse_number_text, plain_decimal, whole_number
from lossledger.functions.text import norm_municipality, norm_text_cell, strip_commodity_code
from lossledger.operators.lookup import attach_place_codes

NUMERIC_CELLS = ["area_totally_damaged_ha", "area_partially_damaged_ha", "area_total_affected_ha",
                 "farmers_affected", "losses_php_grand_total", "losses_php_production_cost",
                 "losses_php_farm_gate", "volume_loss_mt"]
TEXT_CELLS = ["disaster_type_raw", "disaster_category", "disaster_name"]
ERROR_COLUMNS = S.DISASTER_COLUMNS + ["source_row_number", "error_reason"]


def normalize_place_names(rows: DataFrame, aliases: dict | None = None) -> DataFrame:
    """Province and municipality trimmed, upper-cased, blank/'NAN' as NULL, aliases applied."""
    return rows.withColumns({"province": norm_text_cell("province"),
                             "municipality": norm_municipality("municipality", aliases)})


def clean_numeric_cells(rows: DataFrame) -> DataFrame:
    """The eight hand-typed numeric cells parsed to doubles (junk as 0)."""
    return rows.select("sheet_row_id", *[messy_number(c).alias(c) for c in NUMERIC_CELLS])


def python_float_text(c: Column) -> Column:
    """Render a double the way Python's repr does (1e7 as '10000000.0', not '1.0E7')."""
    plain = F.regexp_replace(F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"),
                                              "0+$", ""), r"\.$", ".0")
    big_or_tiny = (F.abs(c) >= 1e7) | ((F.abs(c) < 1e-3) & (c != 0))
    return F.when(big_or_tiny & (F.abs(c) < 1e16), plain).otherwise(c.cast("string"))


def prepare_rows(rows: DataFrame, lookup: DataFrame | None,
                 aliases: dict | None = None) -> DataFrame:
    """Raw sheet rows -> typed, normalised rows with parsed dates and codes."""
    typed = normalize_place_names(rows, aliases).withColumns({
        "commodity": strip_commodity_code("commodity"),
        **{c: norm_text_cell(c) for c in TEXT_CELLS},
        "_year_number": plain_decimal("year_original").try_cast("int"),
        "_numtxt": F.struct(*[number_text(c).alias(c) for c in NUMERIC_CELLS]),
    })
    typed = typed.withColumn("_num", F.struct(
        *[parse_number_text(F.col("_numtxt")[c]).alias(c) for c in NUMERIC_CELLS])).drop("_numtxt")
    dated = with_event_dates(typed, "date_range_str", "native_date", "_year_number")
    coded = attach_place_codes(dated, lookup)
    return coded.withColumn("year", F.year("event_date_start"))


def _num(c: str) -> Column:
    """A parsed numeric cell (the cells are parsed together into one struct)."""
    return F.col("_num")[c]


def _raw_text(c: Column) -> Column:
    return F.coalesce(c, F.lit("nan"))


def validation_reasons(lookup_present: bool = True, area_tolerance: float = 0.01) -> Column:
    """Ordered reasons a prepared row is rejected (empty array when clean)."""
    p, m = F.col("province"), F.col("municipality")
    start, end = F.col("event_date_start"), F.col("event_date_end")
    remark = F.coalesce(F.col("sanitation_remarks"), F.lit(""))
    raw_date = F.coalesce(F.col("date_range_str"),
                          F.concat(F.date_format("native_date", "yyyy-MM-dd"), F.lit(" 00:00:00")),
                          F.lit("nan"))
    date_msg = F.concat(F.lit("Unparseable date: '"), raw_date, F.lit("'"),
                        F.when(remark.rlike("Invalid|Ambiguous|differs significantly"),
                               F.concat(F.lit(" ("), remark, F.lit(")"))).otherwise(F.lit("")))
    part, tot = _num("area_partially_damaged_ha"), _num("area_totally_damaged_ha")
    total = _num("area_total_affected_ha")
    area_bad = ((part > 0) | (tot > 0)) & (total > 0) & ~(F.abs(part + tot - total) < area_tolerance)
    reasons = [
        F.when(p.isNull(), F.lit("Missing essential field (province).")),
        F.when(m.isNull(), F.lit("Missing essential field (municipality).")),
        F.when(F.col("_year_number").isNull(),
               F.concat(F.lit("Original Year column is not a valid number: '"),
                        _raw_text(F.col("year_original")), F.lit("'"))),
        F.when(start.isNull(), date_msg),
        F.when(_num("losses_php_grand_total") == 0, F.lit("Missing or zero Grand Total for PHP loss.")),
    ]
    if lookup_present:
        reasons.append(F.when(F.col("psgc_code").isNull() & p.isNotNull() & m.isNotNull(),
                              F.concat(F.lit("PSGC code not found for province/municipality: '"), p,
                                       F.lit("' / '"), m, F.lit("'."))))
    reasons += [
        F.when(start > end, F.concat(F.lit("Date range invalid: Start date ("), start.cast("string"),
                                     F.lit(") is after end date ("), end.cast("string"), F.lit(")."))),
        F.when(area_bad, F.concat(F.lit("Area inconsistency: Partial("), python_float_text(part),
                                  F.lit(") + Totally("), python_float_text(tot), F.lit(") != Total("),
                                  python_float_text(total), F.lit(")."))),
    ]
    return F.array_compact(F.array(*reasons))


def validate_rows(rows: DataFrame, lookup: DataFrame | None, aliases: dict | None = None) -> DataFrame:
    """Prepared rows with ``reasons`` (array) and ``error_reason`` ('; '-joined)."""
    return check_rows(prepare_rows(rows, lookup, aliases), lookup is not None)


def check_rows(prepared: DataFrame, lookup_present: bool = True) -> DataFrame:
    """Adds ``reasons`` and ``error_reason`` to prepared rows."""
    return prepared.withColumn("reasons", validation_reasons(lookup_present)).withColumn(
        "error_reason", F.array_join("reasons", "; "))


def workbook_rows(rows: DataFrame) -> DataFrame:
    """Sheet rows read from workbooks, with whole years and measures as numbers.

    Measures that are no number are 0; a year that is not whole is NULL.
    """
    return rows.select("workbook_no", F.col("row_number").alias("source_row_number"), "native_date",
                       whole_number("year_original").try_cast("int").alias("year_original"),
                       "date_range_str", "province", "municipality", "commodity", *TEXT_CELLS,
                       *[messy_number(c).alias(c) for c in NUMERIC_CELLS])


def clean_output(validated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean rows in the disasters table layout, after the columns in ``keep``."""
    numbers = {c: _num(c) for c in NUMERIC_CELLS}
    numbers["farmers_affected"] = _num("farmers_affected").try_cast("long")
    out = validated.where(F.size("reasons") == 0).withColumns(numbers)
    return out.select(*keep, *[F.col(f.name).cast(f.dataType) for f in S.DISASTERS.fields])


def error_output(validated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rejected rows: ``keep``, the disasters columns, the sheet row number and the reasons."""
    numbers = {c: _num(c) for c in NUMERIC_CELLS}
    numbers["farmers_affected"] = _num("farmers_affected").try_cast("long")
    out = validated.where(F.size("reasons") > 0).withColumns(numbers)
    return out.select(*keep, *[F.col(f.name).cast(f.dataType) for f in S.DISASTERS.fields],
                      "source_row_number", "error_reason")


def year_span_summary(clean: DataFrame) -> DataFrame:
    """Clean rows starting and ending in the same year, and those spanning years."""
    s, e = F.col("event_date_start"), F.col("event_date_end")
    both = s.isNotNull() & e.isNotNull()
    return clean.agg(F.count_if(both & (F.year(s) == F.year(e))).alias("same_year_rows"),
                     F.count_if(both & (F.year(s) < F.year(e))).alias("cross_year_rows"))
