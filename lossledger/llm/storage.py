"""Intermediate tables of one operator run, written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossledger.session import scratch_path


#: Rows that Python workers are sent at a time, unless the session names another number than Spark's own.
BATCH_ROWS, SPARKS_BATCH_ROWS = "1000", "10000"

#: Spark's setting for removing a query's shuffle files when the query ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A new folder below ``spark.checkpoint.dir`` for the tables of one run.

    A table kept here is computed once, has no lineage and survives the loss of any
    executor.  Shuffle files that it took are removed as soon as it is written, as nothing reads
    them again.  ``drop`` removes tables that this workspace wrote and that no result reads.

    Documents are long, and a batch of them is held several times on its way to a Python worker
    and back, so the session's batches are made smaller.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self.written = spark, scratch_path(spark, name), {}
        if spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == SPARKS_BATCH_ROWS:
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)

    def keep(self, table: DataFrame, name: str) -> DataFrame:
        path = self.written[name] = f"{self.root}/{name}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP, None)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            table.write.parquet(path)
        finally:
            self.spark.conf.unset(SHUFFLE_CLEANUP) if before is None else self.spark.conf.set(SHUFFLE_CLEANUP, before)
        return self.spark.read.schema(table.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.written.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
