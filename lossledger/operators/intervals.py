"""Interval work on event date ranges: merged spans and day-by-day coverage.

Both operators first collapse loss rows to distinct (place, start, end)
intervals with their row counts and loss sums.  A municipality that holds a
large share of all reports therefore costs no more than its number of
distinct intervals, which the calendar bounds, before any window or
explode runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossledger.functions.measures import MEASURE_DECIMAL, sum_measure_decimal
from lossledger.functions.text import norm_name, upper_strip
from lossledger.session import stored


def _intervals(events: DataFrame, need_municipality: bool) -> DataFrame:
    rows = events.select(upper_strip("province").alias("province"),
                         upper_strip("municipality").alias("municipality"),
                         F.col("event_date_start").alias("s"), F.col("event_date_end").alias("e"),
                         "losses_php_grand_total")
    keep = (F.col("province").isNotNull() & F.col("s").isNotNull() & F.col("e").isNotNull()
            & (F.col("s") <= F.col("e")))
    if need_municipality:
        keep = keep & F.col("municipality").isNotNull()
    return rows.where(keep).groupBy("province", "municipality", "s", "e").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(sum_measure_decimal("losses_php_grand_total"),
                   F.lit(0).cast(MEASURE_DECIMAL)).alias("loss"))


def merged_event_intervals(events: DataFrame) -> DataFrame:
    """Maximal spans per municipality of overlapping or touching event intervals.

    Gaps and islands: ordered by start, an interval opens a new span when it
    starts more than one day after every earlier interval has ended.
    """
    return _merged(_intervals(events, need_municipality=True))


def _merged(iv: DataFrame) -> DataFrame:
    w = Window.partitionBy("province", "municipality").orderBy("s", "e")
    reach = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = iv.withColumn("_new", F.when(reach.isNull() | (F.col("s") > F.date_add(reach, 1)), 1)
                            .otherwise(0))
    spans = flagged.withColumn("_span", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return spans.groupBy("province", "municipality", "_span").agg(
        F.min("s").alias("span_start"), F.max("e").alias("span_end"),
        F.sum("n").alias("reports"), F.sum("loss").cast("double").alias("total_loss"),
    ).drop("_span")


def daily_active_reports(events: DataFrame) -> DataFrame:
    """For each province and day, the reports (and municipalities) covering that day.

    An interval counts from its start and no longer after its end, so running
    sums over the days on which something changes give all counts.  Only the
    result itself has a row for each day.  Municipalities count by their merged
    spans, in which overlapping reports are one.
    """
    iv = _intervals(events, need_municipality=False)
    spans = _merged(iv.where(F.col("municipality").isNotNull())).select(
        "province", F.lit(0).alias("n"), F.lit(1).alias("places"), F.col("span_start").alias("s"), F.col("span_end").alias("e"))
    both = iv.select("province", "n", F.lit(0).alias("places"), "s", "e").union(spans)
    changes = both.select("province", F.explode(F.array(
        F.struct(F.col("s").alias("day"), F.col("n").alias("n"), F.col("places").alias("places")),
        F.struct(F.date_add("e", 1).alias("day"), (-F.col("n")).alias("n"), (-F.col("places")).alias("places")))).alias("c"))
    changes = changes.groupBy("province", "c.day").agg(F.sum("c.n").alias("n"), F.sum("c.places").alias("places"))
    by_day = Window.partitionBy("province").orderBy("day")
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = changes.select("province", "day", F.date_sub(F.lead("day").over(by_day), 1).alias("last"),
                            F.sum("n").over(upto).alias("active"), F.sum("places").over(upto).alias("active_municipalities"))
    return levels.where("active > 0").select(
        "province", F.explode(F.sequence("day", "last")).alias("day"), "active", "active_municipalities")


def suggested_disaster_names(events: DataFrame) -> DataFrame:
    """For each report without a disaster name, the name that most reports around it carry.

    Those are named reports of the same province and category whose event shares a day with
    its own; of equally frequent names the first counts.  A report without any has no
    suggestion and counts of 0.

    Reports are grouped by interval first.  An event shares a day with another if it covers
    the other's first day or starts on a later one, so both meet by equal days, and each
    supporter exactly once.
    """
    rows = events.select("report_id", "loaded_at", norm_name("province").alias("province"), norm_name("disaster_category").alias("category"),
                         norm_name("disaster_name").alias("name"), F.col("event_date_start").alias("s"), F.col("event_date_end").alias("e"))
    groups = stored(rows.where("province is not null and category is not null and s <= e")
                    .groupBy("province", "category", "s", "e", "name").agg(F.count(F.lit(1)).alias("n")), "event-intervals")
    days = groups.select("*", F.explode(F.sequence("s", "e")).alias("day"))
    named = days.where("name is not null")
    supporters = named.withColumn("opening", F.lit(True)).union(named.where("day = s").withColumn("opening", F.lit(False)))
    supporters = supporters.groupBy("province", "category", "day", "opening", "name").agg(F.sum("n").alias("n"))
    asked = days.where("name is null").select("province", "category", "s", "e", "day", (F.col("day") == F.col("s")).alias("opening"))
    per_name = (asked.join(supporters, ["province", "category", "day", "opening"])
                .groupBy("province", "category", "s", "e", "name").agg(F.sum("n").alias("n")))
    best = stored(per_name.groupBy("province", "category", "s", "e").agg(
        F.min(F.struct((-F.col("n")).alias("rank"), "name")).alias("best"), F.count(F.lit(1)).alias("candidates")), "name-suggestions")
    return rows.where("name is null").join(best, ["province", "category", "s", "e"], "left").select(
        "report_id", "loaded_at", F.col("best.name").alias("suggested_name"),
        F.coalesce(-F.col("best.rank"), F.lit(0)).alias("supporting_reports"), F.coalesce("candidates", F.lit(0)).alias("candidates"))
