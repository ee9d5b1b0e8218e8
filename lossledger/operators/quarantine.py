"""Quarantine of rejected report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger import schemas as S
from lossledger.functions.numbers import plain_decimal, whole_number
from lossledger.functions.text import strip_ws

TEXT_COLUMNS = ["province", "municipality", "commodity", "disaster_category", "disaster_name",
                "error_reason", "disaster_type_raw", "sanitation_remarks"]
MEASURES = ["area_partially_damaged_ha", "area_totally_damaged_ha", "area_total_affected_ha",
            "losses_php_production_cost", "losses_php_farm_gate", "losses_php_grand_total"]


def lenient_date(c):
    """'yyyy-MM-dd' or 'MM/dd/yyyy' text as a date; anything else NULL."""
    v = strip_ws(c)
    return (F.when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(v, "yyyy-MM-dd"))
            .when(v.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(v, "MM/dd/yyyy")))


def quarantine_rows(rejected: DataFrame) -> DataFrame:
    """Coerce rejected rows (all text) to the quarantine table's types and defaults.

    Numbers too large for their column count as unreadable: the year becomes NULL, farmers 0.
    """
    cols = set(rejected.columns)

    def src(c):
        return F.col(c) if c in cols else F.lit(None).cast("string")

    exprs = {
        "year": whole_number(src("year")).try_cast("int"),
        "event_date_start": lenient_date(src("event_date_start")),
        "event_date_end": lenient_date(src("event_date_end")),
        "farmers_affected": F.coalesce(plain_decimal(src("farmers_affected")).try_cast("long"), F.lit(0)),
        "source_row_number": whole_number(src("source_row_number")),
    }
    for c in MEASURES:
        exprs[c] = F.coalesce(plain_decimal(src(c)), F.lit(0.0))
    for c in TEXT_COLUMNS:
        v = src(c)
        exprs[c] = F.when(v.isNull() | (strip_ws(v) == ""), F.lit("Unknown")).otherwise(v)
    return rejected.select([exprs[f.name].cast(f.dataType).alias(f.name) for f in S.QUARANTINE.fields])


def quarantine_errors(errors: DataFrame) -> DataFrame:
    """Rows that a cleaning run rejects, with the quarantine table's columns and defaults."""
    defaults = {**{c: F.lit("Unknown") for c in TEXT_COLUMNS}, **{c: F.lit(0.0) for c in MEASURES}, "farmers_affected": F.lit(0)}
    return errors.select([F.coalesce(F.col(f.name), defaults.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
                          for f in S.QUARANTINE.fields])


def error_summary(rows: DataFrame) -> DataFrame:
    """Row counts per whole error-reason text, most frequent first."""
    reason = F.when(F.col("error_reason").isNull() | (strip_ws("error_reason") == ""),
                    F.lit("Unknown")).otherwise(F.col("error_reason"))
    return (rows.groupBy(reason.alias("error_reason")).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("error_reason").asc()))


def write_quarantine(rows: DataFrame, table_path: str) -> None:
    """Replace the quarantine table, data and schema, with this batch's rows."""
    rows.write.mode("overwrite").option("overwriteSchema", True).parquet(table_path)


def field_defects(rejected: DataFrame) -> DataFrame:
    """Per column of the error files: blank cells and cells that do not coerce.

    Tells a data team which source columns cause rejections: one row per
    column with the number of blank cells and of non-blank cells that the
    quarantine coercion turns into NULL or 0 (unparseable dates, years,
    numbers).
    """
    checks = {
        "year": whole_number(F.col("year")).isNull(),
        "event_date_start": lenient_date(F.col("event_date_start")).isNull(),
        "event_date_end": lenient_date(F.col("event_date_end")).isNull(),
        "farmers_affected": plain_decimal(F.col("farmers_affected")).isNull(),
        **{c: plain_decimal(F.col(c)).isNull() for c in MEASURES},
    }
    cols = ["province", "municipality", "commodity", "disaster_category", "disaster_name",
            "error_reason"] + list(checks)
    aggs = []
    for c in cols:
        blank = F.col(c).isNull() | (strip_ws(c) == "")
        bad = (~blank & checks[c]) if c in checks else F.lit(False)
        aggs += [F.count_if(blank).alias(f"{c}__blank"), F.count_if(bad).alias(f"{c}__bad")]
    wide = rejected.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__blank`, `{c}__bad`" for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, blank_cells, unparseable_cells)")
