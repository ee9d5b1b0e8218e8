"""Gapless numbering of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task orders at a time, about.
CHUNK_ROWS = 50_000


def number_rows(rows: DataFrame, group: list[str], order: str, name: str, total: int) -> DataFrame:
    """Adds `name`: 0, 1, ... within each group, by the hash `order` (a long that spreads evenly).

    Groups are cut into ranges of the hash, so a group that holds most rows is ordered by
    many tasks.  Each range starts where the counts of the earlier ranges end.  `total` is
    the number of rows; equal hashes are told apart arbitrarily.
    """
    bits = max(1, (total // CHUNK_ROWS).bit_length())
    rows = rows.withColumn("_range", F.shiftright(order, 64 - bits))
    counts = rows.groupBy(*group, "_range").agg(F.count("*").alias("_held"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*[F.col(c).alias(f"_{c}") for c in group], F.col("_range").alias("_of"),
                           F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_start"))
    same = F.col("_range") == F.col("_of")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    within = F.row_number().over(Window.partitionBy(*group, "_range").orderBy(order)) - 1
    return rows.withColumn("_within", within).join(starts, same).withColumn(name, F.col("_start") + F.col("_within")).drop(
        "_range", "_within", "_start", "_of", *[f"_{c}" for c in group])
