"""Jobs: loading inbox files (CSV loss files, error files, boundary GeoJSON).

These are the file-based loaders: each file is gated on its own header,
accepted files are read by their own column order, and every load is
keyed so a rerun after a failure replaces its own output instead of adding
to it.  Files are never moved or deleted; a ledger of loaded files decides
what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lossledger import schemas as S
from lossledger.operators import lookup as lk
from lossledger.operators import quarantine as q
from lossledger.operators.imports import lenient_import_rows, strict_import_rows, typed_loss_cells
from lossledger.sources import geojson, inbox, sinks
from lossledger.streaming.runner import read_all, write_batch

FILE_LEDGER = T.StructType([T.StructField("source_path", T.StringType())])


def import_loss_csv_files(spark: SparkSession, inbox_dir: str, out_dir: str,
                          mode: str = "strict", glob: str = "*.csv",
                          write_mode: str = "append", schema_policy: str = "required") -> dict:
    """Load new inbox CSV files into the disasters table, each file exactly once.

    ``strict`` requires year, event_date_start, province, municipality and
    losses_php_grand_total in a file's header and normalises names and codes
    only; ``lenient`` requires the two date columns and fills defaults.
    Files lacking required columns are reported and left in the inbox.
    ``write_mode='overwrite'`` replaces the whole table with this batch once,
    after every file was validated (never file by file).

    ``schema_policy`` decides what a file's columns must be: ``required``
    (the required columns are present), ``exact`` (exactly the table's
    columns; any other file is skipped, as a strict append does) or ``merge``
    (extra columns are kept and the table's schema grows; rows loaded before
    read those columns as NULL, see ``disasters_table(merge=True)``).
    """
    if mode not in ("strict", "lenient"):
        raise ValueError(f"mode must be 'strict' or 'lenient', got {mode!r}")
    required = S.STRICT_REQUIRED if mode == "strict" else S.LENIENT_REQUIRED
    ledger_path, table_path = f"{out_dir}/ledger", f"{out_dir}/disasters"
    ledger_schema = T.StructType(FILE_LEDGER.fields + [T.StructField("batch_id", T.LongType())])
    try:
        ledger = spark.read.schema(ledger_schema).parquet(ledger_path)
        done = {r["source_path"] for r in ledger.select("source_path").collect()}
        last = ledger.agg(F.max("batch_id")).first()[0]
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        done, last = set(), None
    headers = {p: h for p, h in inbox.file_headers(spark, inbox_dir, glob).items() if p not in done}
    if schema_policy not in ("required", "exact", "merge"):
        raise ValueError(f"unknown schema_policy {schema_policy!r}")
    accepted, rejected = inbox.gate_files(headers, required)
    if schema_policy == "exact":
        for path in [p for p, names in accepted.items() if set(names) != set(S.DISASTER_COLUMNS)]:
            names = accepted.pop(path)
            rejected[path] = sorted(set(S.DISASTER_COLUMNS) ^ set(names))
    extras = []
    if schema_policy == "merge":
        extras = sorted({n for names in accepted.values() for n in names
                         if n and n not in S.DISASTER_COLUMNS})
    if accepted:
        batch_id = 0 if last is None else int(last) + 1
        cells = inbox.read_csv_files(spark, accepted, S.DISASTER_COLUMNS + extras)
        normalise = strict_import_rows if mode == "strict" else lenient_import_rows
        rows = normalise(typed_loss_cells(cells), extras)
        if write_mode == "overwrite":
            salt = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(8))
            (rows.withColumn("batch_id", F.lit(batch_id)).repartition("year", salt)
             .write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy("batch_id", "year").parquet(table_path))
        else:
            write_batch(rows, table_path, batch_id, by=["year"])
        write_batch(spark.createDataFrame([(p,) for p in sorted(accepted)], FILE_LEDGER),
                    ledger_path, batch_id)
    return {"files_loaded": len(accepted), "files_failed": len(rejected),
            "failed": {p: m for p, m in sorted(rejected.items())}}


def disasters_table(spark: SparkSession, out_dir: str, merge: bool = False) -> DataFrame:
    """The disasters table written by ``import_loss_csv_files``.

    With ``merge`` the schemas of all loads are merged, so columns added by
    later loads appear (NULL for rows loaded before them).
    """
    if not merge:
        return read_all(spark, f"{out_dir}/disasters", S.DISASTERS)
    df = spark.read.option("mergeSchema", True).parquet(f"{out_dir}/disasters")
    extra = [c for c in df.columns if c not in S.DISASTER_COLUMNS and c != "batch_id"]
    return df.select(*S.DISASTER_COLUMNS, *extra)


def load_error_files(spark: SparkSession, inbox_dir: str, table_path: str,
                     glob: str = "*.csv") -> tuple[DataFrame, dict]:
    """Replace the quarantine table with the rows of this batch of error files.

    Files lacking any of the 17 essential columns are skipped; an empty batch
    still replaces the table, so no stale rows survive.  Returns the
    error-reason frequency summary and the file counts.
    """
    headers = inbox.file_headers(spark, inbox_dir, glob)
    accepted, rejected = inbox.gate_files(headers, S.QUARANTINE_REQUIRED)
    cols = S.DISASTER_COLUMNS + ["source_row_number", "error_reason"]
    cells = inbox.read_csv_files(spark, accepted, cols)
    q.write_quarantine(q.quarantine_rows(cells), table_path)
    summary = q.error_summary(spark.read.parquet(table_path))
    return summary, {"files_loaded": len(accepted), "files_failed": len(rejected)}


def boundary_lookup_from_geojson(spark: SparkSession, geojson_path: str, out_dir: str,
                                 province_prop: str = geojson.PROVINCE_PROPERTY,
                                 municipality_prop: str = geojson.MUNICIPALITY_PROPERTY,
                                 code_prop: str = geojson.CODE_PROPERTY) -> dict:
    """Build the code lookup CSV from a boundary GeoJSON file and report counts."""
    features = geojson.read_boundary_features(spark, geojson_path, province_prop,
                                              municipality_prop, code_prop)
    lookup = lk.build_place_lookup(features)
    sinks.write_csv(lookup.coalesce(1), out_dir)
    rows = spark.read.option("header", True).csv(out_dir).count()
    return {"features": features.count(), "rows": rows,
            "duplicates_removed": features.count() - rows}


def read_registry_table(spark: SparkSession, table_path: str,
                        provinces: list[str] | None = None,
                        exclude: list[str] | None = None) -> DataFrame:
    """The province-partitioned registry; province filters prune partitions."""
    df = spark.read.parquet(table_path)
    if provinces:
        df = df.where(F.col("province").isin(provinces))
    if exclude:
        df = df.where(~F.col("province").isin(exclude))
    return df.select("province", "municipality", "registered_rice_farmers",
                     "total_declared_rice_area_ha")


def relayout_loss_events(spark: SparkSession, tables_dir: str, out_tables_dir: str) -> str:
    """Rewrite the loss table partitioned by year and clustered by place.

    Rows are rebalanced by year, so that a year gets as many files as its size
    asks for, and sorted by province and municipality inside each file: year
    filters prune whole folders and place filters skip row groups by their
    min/max statistics.  Years that no longer occur disappear.  Every job reads the result unchanged
    (``out_tables_dir/loss_events.parquet``); nothing else is copied.
    """
    from lossledger.sources import tables
    events = tables.loss_events(spark, tables_dir)
    target = f"{out_tables_dir.rstrip('/')}/loss_events.parquet"
    (events.hint("rebalance", "year")
     .sortWithinPartitions("year", "province", "municipality", "event_date_start")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year").parquet(target))
    return target
