"""Loss totals for every choice of the dashboard's filters, and the lookup of one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.functions.measures import sum_measure_decimal
from lossledger.functions.text import blank_to_null
from lossledger.operators.filters import LossFilter
from lossledger.session import stored

FILTERS = ["province", "disaster_category", "commodity", "quarter", "year"]
MEASURES = ["losses_php_grand_total", "losses_php_production_cost", "losses_php_farm_gate",
            "area_partially_damaged_ha", "area_totally_damaged_ha", "area_total_affected_ha", "farmers_affected"]
TOTALS = ("filters string, province string, disaster_category string, commodity string, quarter int, year int, "
          "reports long, municipalities long, " + ", ".join(f"{c} {'long' if c == 'farmers_affected' else 'double'}" for c in MEASURES))
#: Value of ``filters`` for the totals of all rows.
NO_FILTER = "none"


def filter_totals(events: DataFrame) -> DataFrame:
    """One row per set of used filters and their values, with the totals of the loss rows that meet them.

    ``filters`` names the filters in use; the columns of the others are NULL.  Text is compared
    in upper case.  A missing value, or a year that no request may ask for, meets no filter, but
    its rows count wherever that filter is unused.

    Loss rows are summed per place and combination of values first.  What is then repeated for
    each set of filters grows with the number of combinations, not with the number of reports.
    """
    combined = stored(events.groupBy(
        F.upper("province").alias("place"), F.upper("municipality").alias("municipality"),
        blank_to_null(F.upper("disaster_category")).alias("disaster_category"),
        blank_to_null(F.upper("commodity")).alias("commodity"),
        F.quarter("event_date_start").alias("quarter"),
        F.when(F.col("year").between(1900, 2100), F.col("year")).alias("year"),
    ).agg(F.count(F.lit(1)).alias("reports"),
          *[(F.sum(c) if c == "farmers_affected" else sum_measure_decimal(c)).alias(c) for c in MEASURES]), "dashboard")
    totals = combined.withColumn("province", blank_to_null("place")).cube(*FILTERS).agg(
        F.array_compact(F.array(*[F.when(F.grouping(c) == 0, F.lit(c)) for c in FILTERS])).alias("used"),
        F.sum("reports").alias("reports"), F.count_distinct("place", "municipality").alias("municipalities"),
        *[F.sum(c).cast("bigint" if c == "farmers_affected" else "double").alias(c) for c in MEASURES])
    for c in FILTERS:
        totals = totals.where(F.col(c).isNotNull() | ~F.array_contains("used", F.lit(c)))
    names = F.when(F.size("used") == 0, NO_FILTER).otherwise(F.array_join("used", ","))
    return totals.select(names.alias("filters"), *FILTERS, "reports", "municipalities", *MEASURES)


def write_totals(totals: DataFrame, path: str) -> DataFrame:
    """Stores the totals with a folder per set of filters, each sorted by province."""
    (totals.repartition("filters", "province").sortWithinPartitions("filters", *FILTERS)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("filters").parquet(path))
    return read_totals(totals.sparkSession, path)


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOTALS).parquet(path)


def totals_for(totals: DataFrame, **values) -> DataFrame:
    """The stored totals of one request, such as ``province="Capiz", year=2021``: one row, or none if no report meets it.

    Only the folder of the filters in use is read.  Empty values leave a filter unused.
    """
    if unknown := values.keys() - set(FILTERS):
        raise ValueError(f"no totals are kept by {', '.join(sorted(unknown))}")
    used = {c: values[c] for c in FILTERS if values.get(c) not in (None, "")}
    LossFilter(**used)  # refuses quarters and years that no report can have
    row = totals.where(F.col("filters") == (",".join(used) or NO_FILTER))
    for column, value in used.items():
        row = row.where(F.col(column) == (int(value) if column in ("quarter", "year") else F.upper(F.lit(value))))
    return row.drop("filters")
