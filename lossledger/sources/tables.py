"""Readers for the stored tables of a tables folder.

Every table is one dataset below ``tables_dir`` named ``<table>.<fmt>``
(Parquet by default).  Readers select the declared columns only, so the scan
prunes everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger import schemas as S


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(table_path(tables_dir, name, fmt))


def _typed(df: DataFrame, schema) -> DataFrame:
    cols = set(df.columns)
    return df.select([
        (F.col(f.name) if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def loss_events(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Loss rows as loaded from the inbox (fact table with load provenance)."""
    return _typed(read_table(spark, tables_dir, "loss_events", fmt), S.LOSS_EVENTS)


def loss_sheet_rows(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Raw cells of the consolidated loss workbooks."""
    return _typed(read_table(spark, tables_dir, "loss_sheet_rows", fmt), S.LOSS_SHEET_ROWS)


def rejected_rows(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Error rows written by the cleaning step (all text)."""
    return _typed(read_table(spark, tables_dir, "rejected_rows", fmt), S.REJECTED_ROWS)


def registry_sheet_rows(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Raw rows of rice-farmer registry workbooks."""
    return _typed(read_table(spark, tables_dir, "registry_sheet_rows", fmt), S.REGISTRY_SHEET_ROWS)


def rice_registry(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """The stored rice-farmer registry."""
    return _typed(read_table(spark, tables_dir, "rice_registry", fmt), S.REGISTRY)


def place_codes(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Municipality code lookup with its file line numbers."""
    return _typed(read_table(spark, tables_dir, "place_codes", fmt), S.PLACE_CODES)


def boundary_features(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Municipal boundary features (properties struct and GeoJSON geometry text)."""
    return read_table(spark, tables_dir, "boundary_features", fmt).select(
        "feature_no", "properties", "geometry")


def loss_workbook_files(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Loss workbooks as delivered, one row with the file's bytes each."""
    return read_table(spark, tables_dir, "loss_workbook_files", fmt).select("workbook_no", "file_name", "content")


def registry_workbook_files(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Registry workbooks as delivered, one row with the file's bytes each."""
    return read_table(spark, tables_dir, "registry_workbook_files", fmt).select("workbook_no", "file_name", "content")


def inbox_csv_files(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """CSV loss files waiting for import, one row with the file's text each."""
    return read_table(spark, tables_dir, "inbox_csv_files", fmt).select("file_no", "file_name", "content")
