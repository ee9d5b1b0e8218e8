"""Data-quality checks over the stored loss and registry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger import schemas as S
from lossledger.functions.measures import exact_sum
from lossledger.functions.text import norm_name
from lossledger.session import stored


def area_consistency_check(events: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Rows whose partial + totally damaged areas miss the total by ``tolerance`` or more."""
    p = F.coalesce("area_partially_damaged_ha", F.lit(0.0))
    t = F.coalesce("area_totally_damaged_ha", F.lit(0.0))
    x = F.coalesce("area_total_affected_ha", F.lit(0.0))
    fails = ((p > 0) | (t > 0)) & (x > 0) & (F.abs(p + t - x) >= tolerance)
    return events.where(fails).select(
        "report_id", "loaded_at", "area_partially_damaged_ha", "area_totally_damaged_ha",
        "area_total_affected_ha", (p + t - x).alias("difference"))


def date_quality_report(events: DataFrame) -> DataFrame:
    """Per source file: missing, reversed and year-mismatched event dates."""
    s, e = F.col("event_date_start"), F.col("event_date_end")
    return events.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(s.isNull()).alias("missing_start"),
        F.count_if(e.isNull()).alias("missing_end"),
        F.count_if(s.isNotNull() & e.isNotNull() & (s > e)).alias("reversed"),
        F.count_if(F.col("year").isNotNull() & s.isNotNull() & (F.col("year") != F.year(s)))
        .alias("year_mismatch"),
        F.count_if(F.col("year").isNull()).alias("year_missing"),
    )


def event_year_span_counts(events: DataFrame) -> DataFrame:
    """Rows starting and ending in the same year, spanning years, or lacking a date."""
    s, e = F.col("event_date_start"), F.col("event_date_end")
    both = s.isNotNull() & e.isNotNull()
    return events.agg(
        F.count_if(both & (F.year(s) == F.year(e))).alias("same_year"),
        F.count_if(both & (F.year(s) != F.year(e))).alias("cross_year"),
        F.count_if(~both).alias("missing_dates"),
    )


def duplicate_report_rows(events: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (NULLs equal), stored at least twice.

    Equal rows share their report and load, so only rows whose report occurs
    again in the same load are compared in all columns.
    """
    cols = S.LOSS_EVENT_COLUMNS
    again = stored(events.groupBy("report_id", "loaded_at").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                   .select(F.col("report_id").alias("_id"), F.col("loaded_at").alias("_at")), "repeated-reports")
    likely = events.join(again, F.col("report_id").eqNullSafe(F.col("_id")) & F.col("loaded_at").eqNullSafe(F.col("_at")), "left_semi")
    return (
        likely.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("report_id", "loaded_at", "copies")
    )


def replayed_files(events: DataFrame) -> DataFrame:
    """Inbox files loaded more than once, with their first and extra rows."""
    loads = events.groupBy("source_file", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    per_file = loads.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by("n", "loaded_at").alias("first_load_rows"),
        F.sum("n").alias("_all"),
    )
    return per_file.where(F.col("loads") > 1).select(
        "source_file", "loads", "first_loaded_at", "last_loaded_at", "first_load_rows",
        (F.col("_all") - F.col("first_load_rows")).alias("extra_rows"))


def registry_coverage_gaps(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Normalised loss places with no row in the rice registry."""
    places = events.select(norm_name("province").alias("province"),
                           norm_name("municipality").alias("municipality"),
                           "farmers_affected", "losses_php_grand_total").where(
        F.col("province").isNotNull() & F.col("municipality").isNotNull())
    agg = places.groupBy("province", "municipality").agg(
        F.count(F.lit(1)).alias("reports"), F.sum("farmers_affected").alias("farmers_affected"),
        exact_sum("losses_php_grand_total").alias("total_loss"))
    reg = registry.select(norm_name("province").alias("province"),
                          norm_name("municipality").alias("municipality")).distinct()
    return agg.join(reg, ["province", "municipality"], "left_anti")


def sheet_duplicate_reports(sheet_rows: DataFrame) -> DataFrame:
    """Reports typed more than once in the same workbook (all cells equal)."""
    return (
        sheet_rows.groupBy("source_file", *S.SHEET_CELL_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"),
             F.min("source_row_number").alias("first_row"),
             F.array_sort(F.collect_list("source_row_number")).alias("rows"))
        .where(F.col("copies") >= 2)
        .select("source_file", "first_row", "copies", "rows")
    )
