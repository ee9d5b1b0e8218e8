"""Jobs: cleaning raw loss workbook rows.

The sub-steps are exposed as their own jobs (name normalisation, code
attachment, commodity and number cleaning, date parsing, validation) and
``run_sanitize`` writes the clean and error CSV files of a whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.functions.text import MUNICIPALITY_ALIASES, apply_aliases, norm_name, strip_commodity_code
from lossledger.operators import lookup as lk
from lossledger.operators import sanitize as ops
from lossledger.plans.quality import LOOKUP_PAIRS_SQL
from lossledger.plans.sqltext import nn, strip, up
from lossledger.session import spread_for_cpu
from lossledger.sources import sinks, tables


def _alias_sql(x: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in MUNICIPALITY_ALIASES.items())
    return f"CASE {x} {whens} ELSE {x} END"


def _text_cell_sql(x: str) -> str:
    return f"CASE WHEN {up(x)} IN ('', 'NAN') THEN NULL ELSE {up(x)} END"


def normalize_place_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw province and municipality names normalised, with the fixed aliases."""
    rows = ops.normalize_place_names(tables.loss_sheet_rows(spark, tables_dir))
    return rows.select("sheet_row_id", "province", "municipality")


NORMALIZE_PLACE_NAMES_SQL = f"""
SELECT sheet_row_id, {_text_cell_sql('province')} AS province,
       {_alias_sql(_text_cell_sql('municipality'))} AS municipality
FROM loss_sheet_rows
"""


def attach_place_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw loss row with the lookup code of its normalised place."""
    rows = tables.loss_sheet_rows(spark, tables_dir).select(
        "sheet_row_id", norm_name("province").alias("province"),
        apply_aliases(norm_name("municipality")).alias("municipality"))
    lookup = lk.lookup_pairs(tables.place_codes(spark, tables_dir))
    return lk.attach_place_codes(rows, lookup).select("sheet_row_id", "province", "municipality",
                                                      "psgc_code")


ATTACH_PLACE_CODES_SQL = f"""
WITH k AS ({LOOKUP_PAIRS_SQL}),
r AS (SELECT sheet_row_id, {nn('province')} AS province,
             {_alias_sql(nn('municipality'))} AS municipality FROM loss_sheet_rows)
SELECT r.sheet_row_id, r.province, r.municipality, k.psgc_code
FROM r LEFT JOIN k ON k.province = r.province AND k.municipality = r.municipality
"""


def strip_commodity_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw commodity labels upper-cased, trimmed and without a leading code."""
    rows = tables.loss_sheet_rows(spark, tables_dir)
    return rows.select("sheet_row_id", strip_commodity_code("commodity").alias("commodity"))


_COMMODITY = strip(f"regexp_replace({up('commodity')}, '^[0-9]+\\s*-\\s*', '')")
STRIP_COMMODITY_CODES_SQL = f"""
SELECT sheet_row_id, CASE WHEN {_COMMODITY} IN ('', 'NAN') THEN NULL ELSE {_COMMODITY} END AS commodity
FROM loss_sheet_rows
"""


def clean_numeric_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric cells of raw loss rows parsed into numbers."""
    return ops.clean_numeric_cells(tables.loss_sheet_rows(spark, tables_dir))


def _num_sql(c: str) -> str:
    v = strip(f"replace({c}, ',', '')")
    v = f"(CASE WHEN {v} = '-' THEN '0' ELSE {v} END)"
    return (f"COALESCE(CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            f"THEN TRY_CAST({v} AS DOUBLE) END, 0.0)")


CLEAN_NUMERIC_CELLS_SQL = ("SELECT sheet_row_id, "
                           + ", ".join(f"{_num_sql(c)} AS {c}" for c in ops.NUMERIC_CELLS)
                           + " FROM loss_sheet_rows")


def parse_event_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start date, end date, remark and derived year for every raw loss row."""
    rows = spread_for_cpu(tables.loss_sheet_rows(spark, tables_dir))
    prepared = ops.prepare_rows(rows, None)
    return prepared.select("sheet_row_id", "date_range_str", "native_date", "year_original",
                           "event_date_start", "event_date_end", "sanitation_remarks", "year")


def validate_loss_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered validation reasons per raw loss row and whether the row is clean."""
    rows = spread_for_cpu(tables.loss_sheet_rows(spark, tables_dir))
    lookup = lk.lookup_pairs(tables.place_codes(spark, tables_dir))
    validated = ops.validate_rows(rows, lookup)
    return validated.select("sheet_row_id", "source_file", "source_row_number", "reasons",
                            "error_reason", (F.size("reasons") == 0).alias("is_clean"))


def sanitize_loss_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and error rows of a cleaning run, told apart by ``status``."""
    rows = spread_for_cpu(tables.loss_sheet_rows(spark, tables_dir))
    lookup = lk.lookup_pairs(tables.place_codes(spark, tables_dir))
    validated = ops.validate_rows(rows, lookup)
    numbers = {c: F.col("_num")[c] for c in ops.NUMERIC_CELLS}
    numbers["farmers_affected"] = F.col("_num")["farmers_affected"].try_cast("long")
    out = validated.withColumns(numbers)
    return out.select(
        "source_file", "source_row_number",
        F.when(F.size("reasons") == 0, "clean").otherwise("error").alias("status"),
        *[F.col(c) for c in ops.S.DISASTER_COLUMNS], "error_reason")


def sanitize_error_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that a cleaning run rejects, as they stand in its error file."""
    rows = spread_for_cpu(tables.loss_sheet_rows(spark, tables_dir))
    return ops.error_output(ops.validate_rows(rows, lk.lookup_pairs(tables.place_codes(spark, tables_dir))))


def run_sanitize(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Write clean and error rows as CSV folders (header always written).

    The validated rows are persisted once so the two outputs and the counts
    share one evaluation of the parse.
    """
    rows = spread_for_cpu(tables.loss_sheet_rows(spark, tables_dir))
    lookup = lk.lookup_pairs(tables.place_codes(spark, tables_dir))
    validated = ops.validate_rows(rows, lookup).persist()
    try:
        clean, errors = ops.clean_output(validated), ops.error_output(validated)
        sinks.write_csv(clean, f"{out_dir.rstrip('/')}/clean")
        sinks.write_csv(errors, f"{out_dir.rstrip('/')}/errors")
        counts = validated.agg(F.count(F.lit(1)).alias("loaded"),
                               F.count_if(F.size("reasons") == 0).alias("clean"),
                               F.count_if(F.size("reasons") > 0).alias("errors")).first().asDict()
        counts.update(ops.year_span_summary(clean).first().asDict())
        return counts
    finally:
        validated.unpersist()


def sanitize_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of a cleaning run as (metric, value) rows.

    Loaded, clean and erroneous rows, clean rows within one year and spanning
    years, lookup lines and the duplicate lookup lines removed.
    """
    rows = spread_for_cpu(tables.loss_sheet_rows(spark, tables_dir))
    codes = tables.place_codes(spark, tables_dir)
    lookup = lk.lookup_pairs(codes)
    validated = ops.validate_rows(rows, lookup)
    s, e = F.col("event_date_start"), F.col("event_date_end")
    clean = F.size("reasons") == 0
    run = validated.agg(
        F.count(F.lit(1)).alias("loaded_rows"), F.count_if(clean).alias("clean_rows"),
        F.count_if(~clean).alias("error_rows"),
        F.count_if(clean & (F.year(s) == F.year(e))).alias("clean_same_year_rows"),
        F.count_if(clean & (F.year(s) < F.year(e))).alias("clean_cross_year_rows"))
    lk_counts = codes.agg(F.count(F.lit(1)).alias("lookup_lines"),
                          F.count_distinct(norm_name("province_name"), norm_name("municipality_name"))
                          .alias("_pairs"))
    lk_counts = lk_counts.select("lookup_lines",
                                 (F.col("lookup_lines") - F.col("_pairs")).alias("lookup_duplicates_removed"))

    def melt(df):
        return df.unpivot([], df.columns, "metric", "value")

    return melt(run).unionByName(melt(lk_counts))
