"""CSV inbox reading with a per-file header gate.

Each CSV file is read by its own header: files are grouped by header and each
group is read with a schema in that header's column order, then selected by
name and unioned.  Reading all files with one positional schema would
silently misalign files whose columns come in a different order.

Headers are taken from the first line of every file in one distributed text
scan (only the first split of each file is needed); the per-file header
list is the only thing collected to the driver.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_headers(spark: SparkSession, inbox: str, glob: str = "*.csv") -> dict[str, list[str]]:
    """Header names of every file in ``inbox`` matching ``glob``, by file path."""
    lines = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", True)
             .text(inbox)
             .select(F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_block_start").alias("block"), "value")
             .where(F.col("block") == 0)
             .withColumn("_i", F.monotonically_increasing_id()))
    firsts = lines.groupBy("path").agg(F.min_by("value", "_i").alias("header")).collect()
    out = {}
    for row in firsts:
        text = (row["header"] or "").lstrip("﻿")
        names = next(csv.reader(io.StringIO(text)), [])
        out[row["path"]] = [n.strip() for n in names]
    return out


def gate_files(headers: dict[str, list[str]], required: list[str]) -> tuple[dict, dict]:
    """Split files into accepted (all required columns) and rejected (missing list)."""
    accepted, rejected = {}, {}
    for path, names in headers.items():
        missing = [c for c in required if c not in names]
        (rejected if missing else accepted)[path] = missing if missing else names
    return accepted, rejected


def read_csv_files(spark: SparkSession, files: dict[str, list[str]],
                   columns: list[str]) -> DataFrame:
    """Read accepted files as text cells by their own headers into ``columns``.

    Columns a file lacks are NULL; ``source_path`` records the file.
    """
    by_header: dict[tuple, list[str]] = {}
    for path, names in files.items():
        by_header.setdefault(tuple(names), []).append(path)
    empty = spark.createDataFrame([], T.StructType(
        [T.StructField(c, T.StringType()) for c in columns + ["source_path"]]))
    out = empty
    for names, paths in by_header.items():
        schema = T.StructType([T.StructField(n if n else f"_blank{i}", T.StringType())
                               for i, n in enumerate(names)])
        df = (spark.read.schema(schema).option("header", True).option("multiLine", True)
              .option("escape", '"').option("encoding", "UTF-8").csv(paths))
        present = set(schema.fieldNames())
        out = out.unionByName(df.select(
            *[(F.col(f"`{c}`") if c in present else F.lit(None).cast("string")).alias(c)
              for c in columns],
            F.col("_metadata.file_path").alias("source_path")))
    return out
