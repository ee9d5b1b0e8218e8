"""Jobs: the quarantine table of rejected report rows and its reason summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossledger import schemas as S
from lossledger.operators import quarantine as ops
from lossledger.plans.sqltext import strip
from lossledger.sources import tables


def load_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows coerced to the quarantine table's types and defaults."""
    return ops.quarantine_rows(tables.rejected_rows(spark, tables_dir))


def _sql_plain(c: str) -> str:
    v = strip(c)
    return (f"CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            f"THEN TRY_CAST({v} AS DOUBLE) END")


def _sql_whole(c: str) -> str:
    v = strip(c)
    return (f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+(\\.0*)?') "
            f"THEN TRY_CAST(regexp_replace({v}, '\\.0*$', '') AS BIGINT) END")


def _sql_date(c: str) -> str:
    v = strip(c)
    return (f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(try_strptime({v}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({v}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN TRY_CAST(try_strptime({v}, '%m/%d/%Y') AS DATE) END")


def _sql_text(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {strip(c)} = '' THEN 'Unknown' ELSE {c} END"


_Q = {
    "year": f"CAST({_sql_whole('year')} AS INTEGER)",
    "event_date_start": _sql_date("event_date_start"),
    "event_date_end": _sql_date("event_date_end"),
    "farmers_affected": f"CAST(trunc(COALESCE({_sql_plain('farmers_affected')}, 0.0)) AS BIGINT)",
    "source_row_number": _sql_whole("source_row_number"),
}
for _c in ops.MEASURES:
    _Q[_c] = f"COALESCE({_sql_plain(_c)}, 0.0)"
for _c in ops.TEXT_COLUMNS:
    _Q[_c] = _sql_text(_c)

LOAD_QUARANTINE_SQL = ("SELECT " + ", ".join(f"{_Q[f.name]} AS {f.name}" for f in S.QUARANTINE.fields)
                       + " FROM rejected_rows")


def quarantine_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows counted by whole joined error-reason text."""
    return ops.error_summary(tables.rejected_rows(spark, tables_dir))


QUARANTINE_ERROR_SUMMARY_SQL = f"""
SELECT {_sql_text('error_reason')} AS error_reason, count(*) AS count FROM rejected_rows
GROUP BY 1 ORDER BY count DESC, error_reason ASC
"""


def run_quarantine_load(spark: SparkSession, tables_dir: str, table_path: str) -> DataFrame:
    """Replace the quarantine table with this batch and return the reason summary."""
    rows = load_quarantine(spark, tables_dir)
    ops.write_quarantine(rows, table_path)
    summary = ops.error_summary(spark.read.parquet(table_path))
    return summary


def quarantine_field_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank and unparseable cells per column of the error files."""
    return ops.field_defects(tables.rejected_rows(spark, tables_dir))


_DEFECT_COLS = ["province", "municipality", "commodity", "disaster_category", "disaster_name",
                "error_reason", "year", "event_date_start", "event_date_end", "farmers_affected",
                *ops.MEASURES]
_DEFECT_CHECK = {"year": _sql_whole("year"), "event_date_start": _sql_date("event_date_start"),
                 "event_date_end": _sql_date("event_date_end"),
                 "farmers_affected": _sql_plain("farmers_affected"),
                 **{c: _sql_plain(c) for c in ops.MEASURES}}
QUARANTINE_FIELD_DEFECTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL OR {strip(c)} = '') AS blank_cells, "
    + (f"count(*) FILTER (WHERE NOT ({c} IS NULL OR {strip(c)} = '') AND ({_DEFECT_CHECK[c]}) IS NULL)"
       if c in _DEFECT_CHECK else "CAST(0 AS BIGINT)")
    + " AS unparseable_cells FROM rejected_rows"
    for c in _DEFECT_COLS)
