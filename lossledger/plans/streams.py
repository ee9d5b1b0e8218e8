"""Jobs: the streaming and import jobs run over a tables folder.

The stored ``loss_events`` and ``rejected_rows`` tables are read as inboxes
(their files are the inbox), each job runs to completion with an
available-now trigger into a fresh folder below ``spark.checkpoint.dir``,
and the result is returned as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossledger.plans.sqltext import code, nn, up, utc_date, xsum
from lossledger.session import scratch_path
from lossledger.streaming import jobs



def _inbox(spark: SparkSession, tables_dir: str, table: str) -> tuple[str, str | None]:
    """Folder and file pattern of a stored table, which is one file or a folder of files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{table}.parquet")
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    return (path.toString(), None) if status.isDirectory() else (tables_dir, path.getName())


_CONTENT_SQL = """
  SELECT * FROM loss_events e
  WHERE loaded_at = (SELECT min(loaded_at) FROM loss_events f WHERE f.source_file = e.source_file)
"""


def stream_province_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report counts and loss totals per province over the loss inbox stream."""
    folder, glob = _inbox(spark, tables_dir, "loss_events")
    out = jobs.province_totals_job(spark, folder, scratch_path(spark, "province-totals"), glob=glob)
    return jobs.province_totals_result(spark, out)


STREAM_PROVINCE_TOTALS_SQL = f"""
WITH c AS ({_CONTENT_SQL})
SELECT {up('province')} AS province, count(*) AS reports,
       {xsum('losses_php_grand_total')} AS total_loss, max(loaded_at) AS last_loaded_at
FROM c GROUP BY 1
"""


def stream_weekly_event_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly event losses with a 30-day event-time watermark over the inbox."""
    folder, glob = _inbox(spark, tables_dir, "loss_events")
    out = jobs.weekly_event_losses_job(spark, folder, scratch_path(spark, "weekly-losses"), glob=glob)
    return jobs.weekly_event_losses_result(spark, out)


STREAM_WEEKLY_EVENT_LOSSES_SQL = f"""
WITH c AS (SELECT * FROM ({_CONTENT_SQL}) WHERE event_date_start IS NOT NULL),
l AS (SELECT loaded_at, max(event_date_start) AS m FROM c GROUP BY loaded_at),
w AS (SELECT loaded_at, max(m) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING
                                      AND 1 PRECEDING) AS mark FROM l),
r AS (SELECT c.*, COALESCE(c.event_date_start < w.mark - INTERVAL 30 DAY, false) AS late
      FROM c JOIN w USING (loaded_at))
SELECT CAST(date_trunc('week', event_date_start) AS DATE) AS week_start,
       count(*) FILTER (WHERE NOT late) AS reports,
       CAST(COALESCE(SUM(CAST(losses_php_grand_total AS DECIMAL(38,8))) FILTER (WHERE NOT late), 0)
            AS DOUBLE) AS total_loss,
       count(*) FILTER (WHERE late) AS late_reports
FROM r GROUP BY 1
"""


def stream_dedup_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report_id once, at its first arrival in the loss stream."""
    folder, glob = _inbox(spark, tables_dir, "loss_events")
    out = jobs.dedup_reports_job(spark, folder, scratch_path(spark, "dedup-reports"), glob=glob)
    return jobs.dedup_reports_result(spark, out)


STREAM_DEDUP_REPORTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY loaded_at) AS rn FROM loss_events)
WHERE rn = 1
"""


def stream_file_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per inbox file: first load, number of loads, rows and late rows."""
    folder, glob = _inbox(spark, tables_dir, "loss_events")
    out = jobs.file_load_audit_job(spark, folder, scratch_path(spark, "file-audit"), glob=glob)
    return jobs.file_load_audit_result(spark, out)


STREAM_FILE_LOAD_AUDIT_SQL = f"""
WITH l AS (
  SELECT source_file, loaded_at, count(*) AS rows,
         count(*) FILTER (WHERE event_date_end IS NOT NULL
                          AND {utc_date('loaded_at')} - event_date_end > 365) AS late_rows
  FROM loss_events GROUP BY 1, 2)
SELECT source_file, min(loaded_at) AS first_loaded_at, count(*) AS loads,
       arg_min(rows, loaded_at) AS rows, arg_min(late_rows, loaded_at) AS late_rows
FROM l GROUP BY source_file
"""


def stream_quarantine_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of single rejection reasons over the error-file stream."""
    folder, glob = _inbox(spark, tables_dir, "rejected_rows")
    out = jobs.quarantine_reasons_job(spark, folder, scratch_path(spark, "quarantine-reasons"), glob=glob)
    return jobs.quarantine_reasons_result(spark, out)


STREAM_QUARANTINE_REASONS_SQL = """
WITH r AS (
  SELECT error_file, unnest(list_distinct(list_filter(
           list_transform(string_split(error_reason, '; '),
                          lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')),
           lambda x: x <> ''))) AS reason
  FROM rejected_rows)
SELECT reason, count(*) AS rows, count(DISTINCT error_file) AS files FROM r GROUP BY reason
"""


def import_loss_files_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The disasters table after a strict, exactly-once import of the inbox."""
    folder, glob = _inbox(spark, tables_dir, "loss_events")
    out = jobs.import_job(spark, folder, scratch_path(spark, "import-strict"), "strict", glob=glob)
    return jobs.import_result(spark, out)


_IMPORT_COLS = ["year", "event_date_start", "event_date_end", "province", "municipality",
                "psgc_code", "commodity", "disaster_type_raw", "disaster_category", "disaster_name",
                "area_partially_damaged_ha", "area_totally_damaged_ha", "area_total_affected_ha",
                "farmers_affected", "volume_loss_mt", "losses_php_production_cost",
                "losses_php_farm_gate", "losses_php_grand_total", "sanitation_remarks"]
_STRICT = {"province": nn("province"), "municipality": nn("municipality"),
           "psgc_code": code("psgc_code")}
IMPORT_LOSS_FILES_STRICT_SQL = (
    "SELECT " + ", ".join(f"{_STRICT.get(c, c)} AS {c}" for c in _IMPORT_COLS)
    + f" FROM ({_CONTENT_SQL})")


def import_loss_files_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The disasters table after the legacy lenient import of the inbox."""
    folder, glob = _inbox(spark, tables_dir, "loss_events")
    out = jobs.import_job(spark, folder, scratch_path(spark, "import-lenient"), "lenient", glob=glob)
    return jobs.import_result(spark, out)


_LENIENT = {"province": f"COALESCE({nn('province')}, 'UNKNOWN')",
            "municipality": f"COALESCE({nn('municipality')}, 'UNKNOWN')",
            "psgc_code": code("psgc_code"),
            **{c: f"COALESCE({c}, 'Unknown')" for c in
               ["commodity", "disaster_category", "disaster_name", "disaster_type_raw",
                "sanitation_remarks"]},
            **{c: f"COALESCE({c}, 0.0)" for c in
               ["area_partially_damaged_ha", "area_totally_damaged_ha", "area_total_affected_ha",
                "losses_php_production_cost", "losses_php_farm_gate", "losses_php_grand_total"]}}
IMPORT_LOSS_FILES_LENIENT_SQL = (
    "SELECT " + ", ".join(f"{_LENIENT.get(c, c)} AS {c}" for c in _IMPORT_COLS)
    + f" FROM ({_CONTENT_SQL})")
