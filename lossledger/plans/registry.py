"""Jobs: rice-farmer registry totals and the registry workbook load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.functions.text import WHITESPACE_CLASS
from lossledger.operators import registry as ops
from lossledger.plans.sqltext import strip, xsum
from lossledger.sources import tables


def registry_municipality_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered farmers and rice area per upper-cased municipality."""
    s = ops.municipality_summary(tables.rice_registry(spark, tables_dir), "int")
    return s.select(F.col("_pk").alias("province"), F.col("_mk").alias("municipality"),
                    "registered_rice_farmers", "total_declared_rice_area_ha")


REGISTRY_MUNICIPALITY_TOTALS_SQL = """
SELECT upper(province) AS province, upper(municipality) AS municipality,
       CAST(COALESCE(sum(registered_rice_farmers), 0) AS INTEGER) AS registered_rice_farmers,
       CAST(COALESCE(SUM(CAST(total_declared_rice_area_ha AS DECIMAL(38,8))), 0) AS DOUBLE)
         AS total_declared_rice_area_ha
FROM rice_registry GROUP BY 1, 2
"""


def registry_province_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered farmers and rice area per province as stored."""
    return ops.province_summary(tables.rice_registry(spark, tables_dir))


REGISTRY_PROVINCE_TOTALS_SQL = f"""
SELECT province, CAST(sum(registered_rice_farmers) AS BIGINT) AS total_registered_farmers,
       {xsum('total_declared_rice_area_ha')} AS total_rice_area
FROM rice_registry GROUP BY province
"""

_DECODED = "coalesce(try(url_decode(replace(file_name, '+', '%2B'))), file_name)"
_PROVINCE = (f"CASE WHEN regexp_matches({_DECODED}, '(?i)RSBSA (.*?) Rice Farmers') THEN "
             f"upper({strip(f'regexp_extract({_DECODED}, ' + chr(39) + '(?i)RSBSA (.*?) Rice Farmers' + chr(39) + ', 1)')}) END")


def registry_file_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province named by each registry workbook file name, or rejection."""
    return ops.registry_file_provinces(tables.registry_sheet_rows(spark, tables_dir))


REGISTRY_FILE_PROVINCES_SQL = f"""
SELECT file_name, {_PROVINCE} AS province, {_PROVINCE} IS NOT NULL AS accepted, count(*) AS rows
FROM registry_sheet_rows GROUP BY file_name
"""

_BLANK = "({c} IS NULL OR " + strip("{c}") + " = '')"
_NAME = strip("municipality_brgy")
_REASON = f"""CASE WHEN {_PROVINCE} IS NULL THEN 'file_name'
  WHEN {_BLANK.replace('{c}', 'municipality_brgy')} OR {_BLANK.replace('{c}', 'rice_farmer_count')}
       OR {_BLANK.replace('{c}', 'declared_rice_area')} THEN 'blank_cell'
  WHEN NOT (regexp_full_match({_NAME}, '(?:[A-Z-]|{WHITESPACE_CLASS})+')
            AND regexp_matches({_NAME}, '[A-Z]')) THEN 'not_municipality' END"""


def registry_dropped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry workbook rows the load leaves out, with the reason."""
    return ops.registry_dropped_rows(tables.registry_sheet_rows(spark, tables_dir))


REGISTRY_DROPPED_ROWS_SQL = f"""
WITH r AS (SELECT sheet_row_id, file_name, {_PROVINCE} AS province, {_REASON} AS reason FROM registry_sheet_rows)
SELECT sheet_row_id, file_name, coalesce(reason, 'superseded') AS reason FROM r
WHERE reason IS NOT NULL OR EXISTS (SELECT 1 FROM r later WHERE later.province = r.province AND later.file_name > r.file_name)
"""


def registry_superseded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows left out because their province has a later workbook."""
    return ops.registry_superseded_rows(tables.registry_sheet_rows(spark, tables_dir))


REGISTRY_SUPERSEDED_ROWS_SQL = f"""
WITH r AS (SELECT *, {_PROVINCE} AS province, {_REASON} AS reason FROM registry_sheet_rows),
last AS (SELECT province, max(file_name) AS replaced_by FROM r WHERE province IS NOT NULL GROUP BY province)
SELECT sheet_row_id, file_name, province, {_NAME} AS municipality, replaced_by
FROM r JOIN last USING (province) WHERE reason IS NULL AND file_name <> replaced_by
"""


def load_farmer_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows the workbook load stores (subtotal rows of each province's last file)."""
    return ops.registry_rows(tables.registry_sheet_rows(spark, tables_dir))


LOAD_FARMER_REGISTRY_SQL = f"""
WITH r AS (SELECT *, {_PROVINCE} AS province, {_REASON} AS reason FROM registry_sheet_rows),
last AS (SELECT province, max(file_name) AS file_name FROM r WHERE province IS NOT NULL
         GROUP BY province)
SELECT r.province, {_NAME} AS municipality,
       COALESCE(CASE WHEN regexp_full_match({strip('rice_farmer_count')}, '[+-]?[0-9]+')
                     THEN TRY_CAST({strip('rice_farmer_count')} AS BIGINT) END, 0)
         AS registered_rice_farmers,
       COALESCE(CASE WHEN regexp_full_match({strip('declared_rice_area')},
                                            '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
                     THEN TRY_CAST({strip('declared_rice_area')} AS DOUBLE) END, 0.0)
         AS total_declared_rice_area_ha
FROM r JOIN last ON r.province = last.province AND r.file_name = last.file_name
WHERE r.reason IS NULL
"""


def registry_workbook_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per municipality, what a province's newest registry workbook changes against the one before."""
    return ops.registry_workbook_changes(tables.registry_sheet_rows(spark, tables_dir))


_COUNT, _AREA = strip("rice_farmer_count"), strip("declared_rice_area")
REGISTRY_WORKBOOK_CHANGES_SQL = f"""
WITH r AS (SELECT *, {_PROVINCE} AS province, {_REASON} AS reason FROM registry_sheet_rows),
f AS (SELECT province, file_name, row_number() OVER (PARTITION BY province ORDER BY file_name DESC) AS age,
             count(*) OVER (PARTITION BY province) AS files
      FROM (SELECT DISTINCT province, file_name FROM r WHERE province IS NOT NULL)),
k AS (SELECT r.province, {_NAME} AS municipality, age,
             COALESCE(CASE WHEN regexp_full_match({_COUNT}, '[+-]?[0-9]+') THEN TRY_CAST({_COUNT} AS BIGINT) END, 0) AS farmers,
             CAST(COALESCE(CASE WHEN regexp_full_match({_AREA}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
                                THEN TRY_CAST({_AREA} AS DOUBLE) END, 0) AS DECIMAL(38,8)) AS area
      FROM r JOIN f ON r.province = f.province AND r.file_name = f.file_name
      WHERE reason IS NULL AND age <= 2 AND files >= 2),
m AS (SELECT province, municipality, sum(farmers) FILTER (age = 2) AS fo, sum(farmers) FILTER (age = 1) AS fn,
             sum(area) FILTER (age = 2) AS ao, sum(area) FILTER (age = 1) AS an FROM k GROUP BY 1, 2)
SELECT province, municipality,
       CASE WHEN fo IS NULL THEN 'added' WHEN fn IS NULL THEN 'removed'
            WHEN fo = fn AND abs(ao - an) < 0.005 THEN 'same' ELSE 'changed' END AS change,
       CAST(fo AS BIGINT) AS old_farmers, CAST(fn AS BIGINT) AS new_farmers,
       CAST(ao AS DOUBLE) AS old_area_ha, CAST(an AS DOUBLE) AS new_area_ha
FROM m
"""


def run_registry_load(spark: SparkSession, tables_dir: str, table_path: str) -> dict:
    """Load the registry workbooks' rows into the province-partitioned registry.

    Only provinces present in this batch are replaced.  Returns the counts of
    files processed and failed (no province in the file name).
    """
    sheet_rows = tables.registry_sheet_rows(spark, tables_dir)
    ops.write_registry(ops.registry_rows(sheet_rows), table_path)
    files = ops.registry_file_provinces(sheet_rows).agg(
        F.count_if("accepted").alias("processed"), F.count_if(~F.col("accepted")).alias("failed")
    ).first()
    return {"files_processed": files["processed"], "files_failed": files["failed"]}
