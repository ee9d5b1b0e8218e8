"""Rice-farmer registry summaries and the joins that attach them to losses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossledger.functions.measures import MEASURE_DECIMAL, exact_sum, sum_measure_decimal
from lossledger.functions.numbers import plain_decimal
from lossledger.functions.text import WHITESPACE_CLASS, is_blank, strip_ws
from lossledger.session import stored


def municipality_summary(registry: DataFrame, farmers_type: str = "int") -> DataFrame:
    """Registered farmers and declared area per upper-cased (province, municipality).

    Grouping on the upper-cased names (the same key the loss rows join on)
    keeps mixed-case registry spellings from duplicating loss rows.  NULL
    counts and areas count as 0.
    """
    return (
        registry.groupBy(F.upper("province").alias("_pk"), F.upper("municipality").alias("_mk"))
        .agg(F.coalesce(F.sum("registered_rice_farmers"), F.lit(0)).cast(farmers_type)
             .alias("registered_rice_farmers"),
             F.coalesce(sum_measure_decimal("total_declared_rice_area_ha"),
                        F.lit(0).cast(MEASURE_DECIMAL)).cast("double")
             .alias("total_declared_rice_area_ha"))
    )


def province_summary(registry: DataFrame) -> DataFrame:
    """Registered farmers and rice area per province exactly as stored."""
    return registry.groupBy("province").agg(
        F.sum("registered_rice_farmers").alias("total_registered_farmers"),
        exact_sum("total_declared_rice_area_ha").alias("total_rice_area"),
    )


def attach_registry(events: DataFrame, registry: DataFrame | None,
                    farmers_type: str = "int", store: bool = False) -> DataFrame:
    """Left-join each loss row to its municipality's registry summary.

    The summary holds one row per municipality, so it stays small whatever the
    number of loss rows.  With ``store`` it is written first: its size is then
    known when the join is planned, and below the broadcast threshold no loss
    row is shuffled.  A few rows need no such step.  Without a registry the two
    columns are typed NULLs.
    """
    if registry is None:
        return events.select(
            "*",
            F.lit(None).cast(farmers_type).alias("registered_rice_farmers"),
            F.lit(None).cast("double").alias("total_declared_rice_area_ha"),
        )
    summary = municipality_summary(registry, farmers_type)
    if store:
        summary = stored(summary, "registry-summary")
    keyed = events.withColumns({"_pk": F.upper("province"), "_mk": F.upper("municipality")})
    return keyed.join(summary, ["_pk", "_mk"], "left").drop("_pk", "_mk")


def farmer_share(farmers: str = "farmers_affected",
                 registered: str = "registered_rice_farmers", otherwise=None):
    """ROUND(affected / registered * 100, 2) when registered > 0."""
    pct = F.round(F.col(farmers) / F.col(registered) * 100, 2)
    out = F.when(F.col(registered) > 0, pct)
    return out if otherwise is None else out.otherwise(F.lit(otherwise))


# --- Registry workbook loading -------------------------------------------------


# Province named in a registry file name: "RSBSA <Province> Rice Farmers ...".
FILE_PROVINCE_PATTERN = r"(?i)RSBSA (.*?) Rice Farmers"
# A municipality subtotal row: upper-case letters, white space and hyphens.
MUNICIPALITY_ROW_PATTERN = rf"^(?:[A-Z-]|{WHITESPACE_CLASS})+$"
WHOLE_COUNT = r"^[+-]?[0-9]+$"


def percent_decode(c):
    """Percent-decode a file name; '+' stays '+' (it is not a space in paths)."""
    return F.coalesce(F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B"))), c)


def file_province(file_name):
    """Upper-cased, stripped province from a registry file name, NULL when absent."""
    decoded = percent_decode(file_name)
    found = decoded.rlike(FILE_PROVINCE_PATTERN)
    return F.when(found, F.upper(strip_ws(F.regexp_extract(decoded, FILE_PROVINCE_PATTERN, 1))))


def registry_file_provinces(sheet_rows: DataFrame) -> DataFrame:
    """Province named by each registry file, whether it is accepted, and its rows."""
    return (
        sheet_rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
        .select("file_name", file_province(F.col("file_name")).alias("province"), "rows")
        .select("file_name", "province", F.col("province").isNotNull().alias("accepted"), "rows")
    )


def _row_reason(pattern: str = MUNICIPALITY_ROW_PATTERN):
    name = strip_ws("municipality_brgy")
    blank = is_blank("municipality_brgy") | is_blank("rice_farmer_count") | is_blank("declared_rice_area")
    not_mun = ~(name.rlike(pattern) & name.rlike("[A-Z]"))
    return (F.when(file_province(F.col("file_name")).isNull(), "file_name")
            .when(blank, "blank_cell")
            .when(not_mun, "not_municipality"))


def registry_dropped_rows(sheet_rows: DataFrame, pattern: str = MUNICIPALITY_ROW_PATTERN) -> DataFrame:
    """Registry sheet rows the load leaves out, with the first reason that applies.

    A row that could be loaded is 'superseded' if its province has a later workbook.
    """
    rows = sheet_rows.select("sheet_row_id", "file_name", _row_reason(pattern).alias("reason"),
                             file_province(F.col("file_name")).alias("province"))
    last_file = rows.where("province is not null").groupBy("province").agg(F.max("file_name").alias("last"))
    later = F.when(F.col("file_name") != F.col("last"), "superseded")
    return (rows.join(last_file, "province", "left")
            .select("sheet_row_id", "file_name", F.coalesce("reason", later).alias("reason")).where("reason is not null"))


def registry_superseded_rows(sheet_rows: DataFrame, pattern: str = MUNICIPALITY_ROW_PATTERN) -> DataFrame:
    """Loadable rows of workbooks that a later workbook of the same province replaces.

    A row counts as replaced even if the later workbook does not name its municipality.
    """
    rows = sheet_rows.withColumn("province", file_province(F.col("file_name")))
    last_file = rows.where("province is not null").groupBy("province").agg(F.max("file_name").alias("replaced_by"))
    return (rows.where(_row_reason(pattern).isNull()).join(last_file, "province")
            .where("file_name != replaced_by")
            .select("sheet_row_id", "file_name", "province", strip_ws("municipality_brgy").alias("municipality"), "replaced_by"))


def registry_rows(sheet_rows: DataFrame, pattern: str = MUNICIPALITY_ROW_PATTERN) -> DataFrame:
    """Registry rows to store: municipality subtotal rows of each province's last file.

    The municipality pattern is a parameter: the default keeps the subtotal
    rows (and the GRAND TOTAL row) of a mixed municipality/village sheet.
    """
    rows = sheet_rows.withColumn("province", file_province(F.col("file_name"))) \
        .where(F.col("province").isNotNull())
    last_file = rows.groupBy("province").agg(F.max("file_name").alias("file_name"))
    kept = rows.join(last_file, ["province", "file_name"], "left_semi") \
        .where(_row_reason(pattern).isNull())
    return kept.select("province", *_registry_figures())


def _registry_figures() -> list[Column]:
    """Municipality, farmers and area of a registry row; a number that is none counts as 0."""
    count = strip_ws("rice_farmer_count")
    return [
        strip_ws("municipality_brgy").alias("municipality"),
        F.coalesce(F.when(count.rlike(WHOLE_COUNT), count.try_cast("long")), F.lit(0).cast("long"))
        .alias("registered_rice_farmers"),
        F.coalesce(plain_decimal("declared_rice_area"), F.lit(0.0)).alias("total_declared_rice_area_ha"),
    ]


def registry_workbook_changes(sheet_rows: DataFrame, pattern: str = MUNICIPALITY_ROW_PATTERN) -> DataFrame:
    """What the newest workbook of each province changes against the one before it.

    Workbooks are ordered by file name.  Each municipality in either of the two has one row,
    with the sums of its rows there: 'added', 'removed', 'changed' or 'same'.  Provinces with a
    single workbook have nothing to compare.
    """
    rows = sheet_rows.withColumn("province", file_province(F.col("file_name"))).where("province is not null")
    newest = Window.partitionBy("province").orderBy(F.desc("file_name"))
    files = (rows.select("province", "file_name").distinct().withColumn("age", F.row_number().over(newest)).where("age <= 2")
             .groupBy("province").agg(F.max("file_name").alias("new"), F.min("file_name").alias("old")).where("new != old"))
    figures = rows.where(_row_reason(pattern).isNull()).select("province", "file_name", *_registry_figures()).join(files, "province")
    sums = []
    for side in ("old", "new"):
        here = F.col("file_name") == F.col(side)
        sums += [F.sum(F.when(here, F.col("registered_rice_farmers"))).alias(f"{side}_farmers"),
                 sum_measure_decimal(F.when(here, F.col("total_declared_rice_area_ha"))).alias(f"{side}_area_ha")]
    both = figures.where("file_name in (old, new)").groupBy("province", "municipality").agg(*sums)
    same = (F.col("old_farmers") == F.col("new_farmers")) & (F.abs(F.col("old_area_ha") - F.col("new_area_ha")) < 0.005)
    change = (F.when(F.col("old_farmers").isNull(), "added").when(F.col("new_farmers").isNull(), "removed")
              .when(same, "same").otherwise("changed"))
    return both.select("province", "municipality", change.alias("change"), "old_farmers", "new_farmers",
                       F.col("old_area_ha").cast("double").alias("old_area_ha"), F.col("new_area_ha").cast("double").alias("new_area_ha"))


def judge_workbooks(rows: DataFrame, files: DataFrame, pattern: str = MUNICIPALITY_ROW_PATTERN) -> tuple[DataFrame, DataFrame]:
    """Which registry workbooks count, and the registry rows of those that do.

    The first result adds ``province`` and ``status`` to every file: 'failed' (no workbook, a
    heading missing or no province in its name), 'empty' (no municipality row), 'superseded' or
    'loaded'.  Only the last good workbook of a province is loaded, so a defective one never
    replaces it.
    """
    name = strip_ws("municipality_brgy")
    blank = is_blank("municipality_brgy") | is_blank("rice_farmer_count") | is_blank("declared_rice_area")
    found = rows.where(~blank & name.rlike(pattern) & name.rlike("[A-Z]"))
    counts = found.groupBy("workbook_no").agg(F.count(F.lit(1)).alias("municipality_rows"))
    province = F.upper(strip_ws(F.regexp_extract("file_name", FILE_PROVINCE_PATTERN, 1)))
    files = files.join(counts, "workbook_no", "left").withColumn(
        "province", F.when(F.col("file_name").rlike(FILE_PROVINCE_PATTERN), province))
    failed = F.col("problem").isNotNull() | (F.size("missing") > 0) | F.col("province").isNull()
    good = ~failed & (F.col("municipality_rows") > 0)
    last = files.where(good).groupBy("province").agg(F.max(F.struct("file_name", "workbook_no"))["workbook_no"].alias("_last"))
    files = files.join(last, "province", "left").select(
        "workbook_no", "file_name", "province",
        F.when(failed, "failed").when(~good | F.col("municipality_rows").isNull(), "empty")
        .when(F.col("workbook_no") == F.col("_last"), "loaded").otherwise("superseded").alias("status"), "problem", "missing")
    loaded = files.where("status = 'loaded'").select("workbook_no", "province")
    return files, found.join(loaded, "workbook_no").select(
        "workbook_no", "province", name.alias("municipality"),
        F.coalesce(plain_decimal("rice_farmer_count").try_cast("long"), F.lit(0)).alias("registered_rice_farmers"),
        F.coalesce(plain_decimal("declared_rice_area"), F.lit(0.0)).alias("total_declared_rice_area_ha"))


def write_registry(rows: DataFrame, table_path: str) -> None:
    """Store the registry partitioned by province, replacing only the provinces present.

    Dynamic partition overwrite leaves every other province untouched, so a
    load of one province's workbook never drops the rest of the registry.
    """
    (rows.repartition("province").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("province").parquet(table_path))
