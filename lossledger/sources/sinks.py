"""Writers for exported results: CSV, JSON records and GeoJSON collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def _single_part_to_file(spark: SparkSession, folder: str, target: str, suffix: str) -> str:
    """Move the one part file Spark wrote into ``folder`` to the file ``target``."""
    fs, hfolder = _fs_and_path(spark, folder)
    parts = [s.getPath() for s in fs.listStatus(hfolder) if s.getPath().getName().startswith("part-")
             and s.getPath().getName().endswith(suffix)]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    _, htarget = _fs_and_path(spark, target)
    # Copying replaces the file of an earlier export on every file system; renaming does not.
    copied = spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(
        fs, parts[0], fs, htarget, True, True, spark.sparkContext._jsc.hadoopConfiguration())
    if not copied:
        raise RuntimeError(f"could not move {parts[0]} to {target}")
    return target


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV part files with a header, ISO dates and empty cells for NULL."""
    (df.write.mode(mode).option("header", True).option("dateFormat", "yyyy-MM-dd")
     .option("escape", '"')  # a quote is doubled, as spreadsheets and the inbox reader expect
     .option("nullValue", "").option("emptyValue", "").csv(path))


def write_json_records(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON lines, one record per row, NULL fields written as null."""
    df.write.mode(mode).option("ignoreNullFields", False).option("dateFormat", "yyyy-MM-dd").json(path)


def write_feature_collection(spark: SparkSession, features: DataFrame, folder: str,
                             file_name: str = "features.geojson",
                             feature_col: str = "feature", order: tuple[str, ...] = ()) -> str:
    """Write one GeoJSON FeatureCollection file holding every feature text.

    Features are sorted by the columns in ``order`` (NULLs last), then by their text.

    The collection is assembled from three line kinds (header, features,
    footer) in a single ordered task.  This is meant for boundary-sized
    results (one feature per municipality); an empty input still yields an
    empty collection.  Returns the path of the written file.
    """
    numbered = features.select(
        F.row_number().over(Window.orderBy(*[F.asc_nulls_last(c) for c in order], feature_col)).alias("_i"),
        feature_col)
    body = numbered.select(F.lit(1).alias("_s"), "_i",
                           F.when(F.col("_i") == 1, F.col(feature_col))
                           .otherwise(F.concat(F.lit(","), F.col(feature_col))).alias("value"))
    edges = spark.createDataFrame(
        [(0, 0, '{"type":"FeatureCollection","features":['), (2, 0, "]}")],
        "_s int, _i int, value string")
    lines = edges.unionByName(body).coalesce(1).sortWithinPartitions("_s", "_i").select("value")
    parts = f"{folder.rstrip('/')}/_parts"
    lines.write.mode("overwrite").text(parts)
    return _single_part_to_file(spark, parts, f"{folder.rstrip('/')}/{file_name}", ".txt")
