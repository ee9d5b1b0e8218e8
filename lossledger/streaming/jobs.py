"""Structured Streaming jobs over the loss inbox and the error-file inbox.

Every job's result is independent of where micro-batch boundaries fall:
anything defined per load (a file delivered at one ``loaded_at``) is
computed per load inside the batch, and facts from earlier batches come
from small state tables keyed by batch id (see ``runner``).  Files are
expected to arrive in ``loaded_at`` order, as an inbox receives them.

Each ``*_job`` processes what is in the inbox now and returns the path of
its result state; the matching ``*_result`` reads the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lossledger import schemas as S
from lossledger.functions.measures import MEASURE_DECIMAL, sum_measure_decimal
from lossledger.functions.text import strip_ws, upper_strip
from lossledger.functions.times import utc_date
from lossledger.operators.imports import lenient_import_rows, strict_import_rows
from lossledger.streaming.runner import inbox_stream, read_all, read_before, run_available, write_batch

LEDGER = T.StructType([T.StructField("source_file", T.StringType()),
                       T.StructField("first_loaded_at", T.TimestampType())])


def content_rows(batch: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of each file's earliest load.

    Returns (content rows, new ledger rows).  A load may reach the stream in
    several batches: its later parts are content too, as they carry the
    ``loaded_at`` that the ledger has for the file.  A delivery with another
    ``loaded_at`` is a replay and adds nothing.
    """
    files = batch.groupBy("source_file").agg(F.min("loaded_at").alias("_in_batch"))
    known = files.join(ledger, "source_file", "left").select(
        "source_file", F.coalesce("first_loaded_at", "_in_batch").alias("loaded_at"),
        F.col("first_loaded_at").isNull().alias("_new"))
    content = batch.join(known.drop("_new"), ["source_file", "loaded_at"], "left_semi")
    return content, known.where("_new").select("source_file", F.col("loaded_at").alias("first_loaded_at"))


def _loss_stream(spark, source_dir, glob, max_files):
    return inbox_stream(spark, source_dir, S.LOSS_EVENTS, "parquet", glob, max_files)


# --- province totals ------------------------------------------------------------

PROVINCE_DELTA = T.StructType([
    T.StructField("province", T.StringType()), T.StructField("reports", T.LongType()),
    T.StructField("total_loss", T.DecimalType(38, 8)),
    T.StructField("last_loaded_at", T.TimestampType())])


def province_totals_job(spark: SparkSession, source_dir: str, out_dir: str,
                        glob: str | None = None, max_files: int | None = None) -> str:
    """Report counts and loss totals per province, maintained batch by batch."""
    ledger_path, delta_path = f"{out_dir}/ledger", f"{out_dir}/province_deltas"

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        content, firsts = content_rows(batch, read_before(spark, ledger_path, batch_id, LEDGER))
        delta = content.groupBy(upper_strip("province").alias("province")).agg(
            F.count(F.lit(1)).alias("reports"),
            sum_measure_decimal("losses_php_grand_total").alias("total_loss"),
            F.max("loaded_at").alias("last_loaded_at"))
        write_batch(delta, delta_path, batch_id)
        write_batch(firsts, ledger_path, batch_id)

    run_available(_loss_stream(spark, source_dir, glob, max_files), f"{out_dir}/checkpoint", batch_fn)
    return out_dir


def province_totals_result(spark: SparkSession, out_dir: str) -> DataFrame:
    deltas = read_all(spark, f"{out_dir}/province_deltas", PROVINCE_DELTA)
    return deltas.groupBy("province").agg(
        F.sum("reports").cast("bigint").alias("reports"),
        F.sum("total_loss").cast("double").alias("total_loss"),
        F.max("last_loaded_at").alias("last_loaded_at"))


# --- weekly losses with an event-time watermark ------------------------------------

WEEK_DELTA = T.StructType([
    T.StructField("week_start", T.DateType()), T.StructField("reports", T.LongType()),
    T.StructField("total_loss", T.DecimalType(38, 8)), T.StructField("late_reports", T.LongType())])
LOAD_MAX = T.StructType([T.StructField("loaded_at", T.TimestampType()),
                         T.StructField("max_start", T.DateType())])


def week_start(c) -> F.Column:
    """The Monday on or before a date."""
    return F.date_sub(c, ((F.dayofweek(c) + 5) % 7).cast("int"))


def _latest_before(loads: DataFrame, earlier: DataFrame) -> DataFrame:
    """Per load, the largest event start among all loads with a smaller ``loaded_at``.

    Loads are first reduced to one maximum per day, so only days are put in
    one order; within a day the loads are ordered by themselves.
    """
    day = utc_date("loaded_at").alias("_day")
    steps = loads.select("loaded_at", "max_start", day, F.lit(True).alias("_own")).union(
        earlier.select("loaded_at", "max_start", day, F.lit(False)))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = steps.groupBy("_day").agg(F.max("max_start").alias("_top")).select(
        "_day", F.max("_top").over(before).alias("_days_before"))
    within = Window.partitionBy("_day").orderBy(F.unix_micros("loaded_at")).rangeBetween(Window.unboundedPreceding, -1)
    return steps.withColumn("_before", F.max("max_start").over(within)).where("_own").join(days, "_day").select(
        "loaded_at", F.greatest("_before", "_days_before").alias("_mark"))


def weekly_event_losses_job(spark: SparkSession, source_dir: str, out_dir: str,
                            delay_days: int = 30, glob: str | None = None,
                            max_files: int | None = None) -> str:
    """Weekly losses by event start, counting reports behind the watermark as late.

    Each load (one ``loaded_at``) is one step of event time: a row is late
    when its start is more than ``delay_days`` before the largest start seen
    in earlier loads.  Late rows are counted per week, never silently lost.
    """
    ledger_path, delta_path = f"{out_dir}/ledger", f"{out_dir}/week_deltas"
    marks_path = f"{out_dir}/watermarks"

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        content, firsts = content_rows(batch, read_before(spark, ledger_path, batch_id, LEDGER))
        dated = content.where(F.col("event_date_start").isNotNull())
        loads = dated.groupBy("loaded_at").agg(F.max("event_date_start").alias("max_start"))
        # Earlier parts of a load are no earlier load, so states are compared by loaded_at.
        earlier = read_before(spark, marks_path, batch_id, LOAD_MAX)
        marks = _latest_before(loads, earlier)
        rows = dated.join(marks.select("loaded_at", "_mark"), "loaded_at").withColumn(
            "_late", F.coalesce(F.col("event_date_start") < F.date_sub("_mark", delay_days), F.lit(False)))
        delta = rows.groupBy(week_start(F.col("event_date_start")).alias("week_start")).agg(
            F.count_if(~F.col("_late")).alias("reports"),
            F.coalesce(F.sum(F.when(~F.col("_late"), F.col("losses_php_grand_total").try_cast(MEASURE_DECIMAL))),
                       F.lit(0).cast(MEASURE_DECIMAL)).alias("total_loss"),
            F.count_if("_late").alias("late_reports"))
        write_batch(delta, delta_path, batch_id)
        write_batch(loads, marks_path, batch_id)
        write_batch(firsts, ledger_path, batch_id)

    run_available(_loss_stream(spark, source_dir, glob, max_files), f"{out_dir}/checkpoint", batch_fn)
    return out_dir


def weekly_event_losses_result(spark: SparkSession, out_dir: str) -> DataFrame:
    deltas = read_all(spark, f"{out_dir}/week_deltas", WEEK_DELTA)
    return deltas.groupBy("week_start").agg(
        F.sum("reports").cast("bigint").alias("reports"),
        F.sum("total_loss").cast("double").alias("total_loss"),
        F.sum("late_reports").cast("bigint").alias("late_reports"))


# --- first arrival of each report ---------------------------------------------------


def dedup_reports_job(spark: SparkSession, source_dir: str, out_dir: str,
                      glob: str | None = None, max_files: int | None = None) -> str:
    """Append each report_id once, at its first arrival (smallest loaded_at).

    The seen reports live in Spark's keyed state store (a streaming
    aggregation per report_id in update mode keeping the earliest row), so a
    batch looks up only its own keys instead of scanning every id seen so
    far.  Each emitted key carries the batch timestamps of its first and
    latest sighting; it is new exactly when the two are equal, and only those
    rows are appended (keyed by batch id, so a retried batch replaces its
    own output).  Use the RocksDB state store provider for large id sets.
    """
    out_path = f"{out_dir}/reports"
    cols = [c for c in S.LOSS_EVENT_COLUMNS if c != "report_id"]
    stream = _loss_stream(spark, source_dir, glob, max_files).withColumn(
        "_seen", F.current_timestamp())
    firsts = stream.groupBy("report_id").agg(
        F.min_by(F.struct(*cols), F.col("loaded_at")).alias("_r"),
        F.min("_seen").alias("_first_seen"), F.max("_seen").alias("_last_seen"))

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_first_seen") == F.col("_last_seen"))
        write_batch(new.select("report_id", "_r.*").select(S.LOSS_EVENT_COLUMNS), out_path, batch_id)

    query = (firsts.writeStream.outputMode("update").foreachBatch(batch_fn)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return out_dir


def dedup_reports_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_all(spark, f"{out_dir}/reports", S.LOSS_EVENTS)


# --- per-file load audit -------------------------------------------------------------

LOAD_AUDIT = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("loaded_at", T.TimestampType()),
    T.StructField("rows", T.LongType()), T.StructField("late_rows", T.LongType())])


def file_load_audit_job(spark: SparkSession, source_dir: str, out_dir: str, late_days: int = 365,
                        glob: str | None = None, max_files: int | None = None) -> str:
    """One audit entry per file load: rows and rows reported long after the event."""
    loads_path = f"{out_dir}/loads"

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        late = F.col("event_date_end").isNotNull() & (
            F.datediff(utc_date("loaded_at"), F.col("event_date_end")) > late_days)
        loads = batch.groupBy("source_file", "loaded_at").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"))
        write_batch(loads, loads_path, batch_id)

    run_available(_loss_stream(spark, source_dir, glob, max_files), f"{out_dir}/checkpoint", batch_fn)
    return out_dir


def file_load_audit_result(spark: SparkSession, out_dir: str) -> DataFrame:
    loads = read_all(spark, f"{out_dir}/loads", LOAD_AUDIT).groupBy("source_file", "loaded_at").agg(
        F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"))
    return loads.groupBy("source_file").agg(
        F.min("loaded_at").alias("first_loaded_at"), F.count(F.lit(1)).alias("loads"),
        F.min_by("rows", "loaded_at").cast("bigint").alias("rows"),
        F.min_by("late_rows", "loaded_at").cast("bigint").alias("late_rows"))


# --- rejection reasons over error files -----------------------------------------------

REASON_DELTA = T.StructType([T.StructField("reason", T.StringType()),
                             T.StructField("error_file", T.StringType()),
                             T.StructField("rows", T.LongType())])


def single_reasons(error_reason) -> F.Column:
    """The distinct single reasons of a '; '-joined reason text, stripped, non-empty."""
    parts = F.transform(F.split(error_reason, "; "), lambda p: strip_ws(p))
    return F.array_distinct(F.filter(parts, lambda p: p != ""))


def quarantine_reasons_job(spark: SparkSession, source_dir: str, out_dir: str,
                           glob: str | None = None, max_files: int | None = None) -> str:
    """Running counts of single rejection reasons over arriving error files.

    The stream's checkpoint reads each stored file once, so an error file that
    is split over several stored files is counted whole.
    """
    delta_path = f"{out_dir}/reason_deltas"
    stream = inbox_stream(spark, source_dir, S.REJECTED_ROWS, "parquet", glob, max_files)

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        delta = (batch.select("error_file", F.explode(single_reasons(F.col("error_reason"))).alias("reason"))
                 .groupBy("reason", "error_file").agg(F.count(F.lit(1)).alias("rows")))
        write_batch(delta, delta_path, batch_id)

    run_available(stream, f"{out_dir}/checkpoint", batch_fn)
    return out_dir


def quarantine_reasons_result(spark: SparkSession, out_dir: str) -> DataFrame:
    deltas = read_all(spark, f"{out_dir}/reason_deltas", REASON_DELTA)
    return deltas.groupBy("reason").agg(F.sum("rows").cast("bigint").alias("rows"),
                                        F.countDistinct("error_file").alias("files"))


# --- inbox import into the disasters table ---------------------------------------------


def import_job(spark: SparkSession, source_dir: str, out_dir: str, mode: str = "strict",
               glob: str | None = None, max_files: int | None = None) -> str:
    """Load inbox loss rows into the disasters table, each file exactly once.

    ``mode='strict'`` normalises names and codes only; ``'lenient'`` also
    fills defaults for missing text and measures.  Files already in the
    ledger are replays and add nothing.
    """
    ledger_path, table_path = f"{out_dir}/ledger", f"{out_dir}/disasters"
    normalise = strict_import_rows if mode == "strict" else lenient_import_rows
    if mode not in ("strict", "lenient"):
        raise ValueError(f"mode must be 'strict' or 'lenient', got {mode!r}")

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        content, firsts = content_rows(batch, read_before(spark, ledger_path, batch_id, LEDGER))
        write_batch(normalise(content), table_path, batch_id, by=["year"])
        write_batch(firsts, ledger_path, batch_id)

    run_available(_loss_stream(spark, source_dir, glob, max_files), f"{out_dir}/checkpoint", batch_fn)
    return out_dir


def import_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_all(spark, f"{out_dir}/disasters", S.DISASTERS)


def import_counts(spark: SparkSession, out_dir: str) -> dict:
    """Files loaded so far and rows in the disasters table."""
    files = read_all(spark, f"{out_dir}/ledger", LEDGER).count()
    return {"files_loaded": files, "rows": import_result(spark, out_dir).count()}
