"""Time and place rollups of loss rows.

All functions take the loss rows (the ``loss_events`` layout) and return an
aggregate.  Place and storm names are compared after stripping and
upper-casing, measures are summed exactly (see ``functions.measures``), and
every window runs over already-aggregated rows, so no window partition grows
with the number of reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossledger.functions.measures import MEASURE_DECIMAL, exact_sum, sum_measure_decimal
from lossledger.functions.text import norm_name, upper_strip
from lossledger.functions.times import utc_date

LOSS = "losses_php_grand_total"


def _dec_to_double(c):
    return c.cast("double")


def monthly_province_losses(events: DataFrame) -> DataFrame:
    """Loss total, reports and distinct municipalities per province and start month."""
    return (
        events.where(F.col("event_date_start").isNotNull())
        .select(upper_strip("province").alias("province"),
                F.trunc("event_date_start", "month").alias("month"),
                upper_strip("municipality").alias("municipality"), LOSS)
        .groupBy("province", "month")
        .agg(exact_sum(LOSS).alias("total_loss"),
             F.count(F.lit(1)).alias("reports"),
             F.countDistinct("municipality").alias("municipalities"))
    )


def yearly_commodity_losses(events: DataFrame) -> DataFrame:
    """Loss, area and farmer totals per start year and commodity (as stored)."""
    return (
        events.where(F.col("event_date_start").isNotNull())
        .groupBy(F.year("event_date_start").alias("year"), "commodity")
        .agg(exact_sum(LOSS).alias("total_loss"),
             exact_sum("area_total_affected_ha").alias("total_area"),
             F.sum("farmers_affected").alias("farmers"),
             F.count(F.lit(1)).alias("reports"))
    )


def quarterly_category_losses(events: DataFrame) -> DataFrame:
    """Quarterly loss per disaster category and its share of the quarter."""
    per_cat = (
        events.where(F.col("event_date_start").isNotNull())
        .groupBy(F.year("event_date_start").alias("year"),
                 F.quarter("event_date_start").alias("quarter"), "disaster_category")
        .agg(F.coalesce(sum_measure_decimal(LOSS), F.lit(0).cast(MEASURE_DECIMAL)).alias("_loss"),
             F.count(F.lit(1)).alias("reports"))
    )
    quarter_total = F.sum("_loss").over(Window.partitionBy("year", "quarter"))
    return per_cat.select(
        "year", "quarter", "disaster_category",
        _dec_to_double(F.col("_loss")).alias("total_loss"), "reports",
        F.when(quarter_total != 0,
               _dec_to_double(F.col("_loss")) / _dec_to_double(quarter_total)).alias("share"),
    )


def disaster_footprint(events: DataFrame) -> DataFrame:
    """Places hit, reports, losses and date span of each named disaster."""
    rows = events.select(
        norm_name("disaster_name").alias("disaster_name"),
        upper_strip("province").alias("p"), upper_strip("municipality").alias("m"),
        LOSS, "event_date_start", "event_date_end",
    ).where(F.col("disaster_name").isNotNull())
    return rows.groupBy("disaster_name").agg(
        F.count(F.lit(1)).alias("reports"),
        F.countDistinct("p", "m").alias("municipalities"),
        F.countDistinct("p").alias("provinces"),
        exact_sum(LOSS).alias("total_loss"),
        F.min("event_date_start").alias("first_start"),
        F.max("event_date_end").alias("last_end"),
    )


def place_totals(events: DataFrame) -> DataFrame:
    """Exact loss total per normalised (province, municipality), both non-null."""
    return (
        events.select(upper_strip("province").alias("province"),
                      upper_strip("municipality").alias("municipality"), LOSS)
        .where(F.col("province").isNotNull() & F.col("municipality").isNotNull())
        .groupBy("province", "municipality")
        .agg(sum_measure_decimal(LOSS).alias("_loss"))
    )


def top_municipalities_per_province(events: DataFrame, top: int = 5) -> DataFrame:
    """Municipalities ranked by total loss within each province (ties share a rank)."""
    totals = place_totals(events).where(F.col("_loss").isNotNull())
    rank = F.rank().over(Window.partitionBy("province").orderBy(F.col("_loss").desc()))
    return (
        totals.withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .select("province", "municipality", _dec_to_double(F.col("_loss")).alias("total_loss"),
                F.col("rank").cast("int").alias("rank"))
    )


def municipality_share_of_province(events: DataFrame) -> DataFrame:
    """Each municipality's share of its province's total loss."""
    totals = place_totals(events).select(
        "province", "municipality",
        F.coalesce("_loss", F.lit(0).cast(MEASURE_DECIMAL)).alias("_loss"))
    province_total = F.sum("_loss").over(Window.partitionBy("province"))
    return totals.select(
        "province", "municipality", _dec_to_double(F.col("_loss")).alias("total_loss"),
        F.when(province_total != 0,
               _dec_to_double(F.col("_loss")) / _dec_to_double(province_total)).alias("share"),
    )


def running_province_losses(events: DataFrame) -> DataFrame:
    """Daily loss per province by start date, with the running total to date."""
    daily = (
        events.select(upper_strip("province").alias("province"),
                      F.col("event_date_start").alias("day"), LOSS)
        .where(F.col("province").isNotNull() & F.col("day").isNotNull())
        .groupBy("province", "day")
        .agg(F.coalesce(sum_measure_decimal(LOSS), F.lit(0).cast(MEASURE_DECIMAL)).alias("_loss"))
    )
    to_date = (Window.partitionBy("province").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(
        "province", "day", _dec_to_double(F.col("_loss")).alias("daily_loss"),
        _dec_to_double(F.sum("_loss").over(to_date)).alias("cumulative_loss"),
    )


def year_over_year_province_change(events: DataFrame) -> DataFrame:
    """Yearly loss per province and its change against the previous calendar year."""
    yearly = (
        events.select(upper_strip("province").alias("province"),
                      F.year("event_date_start").alias("year"), LOSS)
        .where(F.col("province").isNotNull() & F.col("year").isNotNull())
        .groupBy("province", "year")
        .agg(F.coalesce(sum_measure_decimal(LOSS), F.lit(0).cast(MEASURE_DECIMAL))
             .cast("double").alias("total_loss"))
    )
    w = Window.partitionBy("province").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("total_loss").over(w))
    out = yearly.withColumn("prev_loss", prev)
    return out.withColumn(
        "change_pct",
        F.when(F.col("prev_loss") != 0,
               (F.col("total_loss") - F.col("prev_loss")) / F.col("prev_loss") * 100),
    )


def recurring_hit_municipalities(events: DataFrame, min_years: int = 5) -> DataFrame:
    """Municipalities struck in at least ``min_years`` different calendar years."""
    return (
        events.select(upper_strip("province").alias("province"),
                      upper_strip("municipality").alias("municipality"),
                      F.year("event_date_start").alias("y"))
        .where(F.col("province").isNotNull() & F.col("municipality").isNotNull()
               & F.col("y").isNotNull())
        .groupBy("province", "municipality")
        .agg(F.countDistinct("y").alias("years_hit"), F.min("y").alias("first_year"),
             F.max("y").alias("last_year"), F.count(F.lit(1)).alias("reports"))
        .where(F.col("years_hit") >= min_years)
    )


def storm_province_losses(events: DataFrame) -> DataFrame:
    """Loss of each named disaster per province and the province's share of it."""
    per = (
        events.select(upper_strip("disaster_name").alias("disaster_name"),
                      upper_strip("province").alias("province"), LOSS)
        .where(F.col("disaster_name").isNotNull() & F.col("province").isNotNull())
        .groupBy("disaster_name", "province")
        .agg(F.coalesce(sum_measure_decimal(LOSS), F.lit(0).cast(MEASURE_DECIMAL)).alias("_loss"),
             F.count(F.lit(1)).alias("reports"))
    )
    storm_total = F.sum("_loss").over(Window.partitionBy("disaster_name"))
    return per.select(
        "disaster_name", "province", _dec_to_double(F.col("_loss")).alias("total_loss"), "reports",
        F.when(storm_total != 0,
               _dec_to_double(F.col("_loss")) / _dec_to_double(storm_total)).alias("share"),
    )


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per report_id: the row of its earliest load.

    Rows equal in (report_id, loaded_at) are copies, so the earliest row is
    well defined and its columns can be picked one by one.  A grouped
    ``min_by`` shuffles on report_id (a near-unique key) with map-side partial
    aggregation; on dates and numbers it is a hash aggregation without sorting.
    """
    return events.groupBy("report_id").agg(
        *[F.min_by(c, "loaded_at").alias(c) for c in events.columns if c != "report_id"])


def reporting_delay_by_storm(events: DataFrame, late_days: int = 365) -> DataFrame:
    """Days from each storm's event end to the first load of its reports."""
    firsts = first_arrivals(
        events.select("report_id", "loaded_at", "disaster_name", "event_date_end"))
    delays = (
        firsts.select(F.nullif(upper_strip("disaster_name"), F.lit("")).alias("disaster_name"),
                      F.datediff(utc_date("loaded_at"), F.col("event_date_end")).alias("delay"))
        .where(F.col("disaster_name").isNotNull() & F.col("delay").isNotNull())
    )
    # Exact lower median from a histogram of whole-day delays: bounded by the
    # number of distinct delays per storm, never by the number of reports.
    hist = delays.groupBy("disaster_name", "delay").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("disaster_name")
    cum = F.sum("n").over(w.orderBy("delay").rowsBetween(Window.unboundedPreceding, 0))
    ranked = hist.select("disaster_name", "delay", "n", cum.alias("cum"),
                         F.sum("n").over(w).alias("total"))
    return ranked.groupBy("disaster_name").agg(
        F.sum("n").alias("reports"),
        F.min("delay").cast("int").alias("min_delay"),
        F.min(F.when(F.col("cum") * 2 >= F.col("total"), F.col("delay"))).cast("int")
        .alias("median_delay"),
        F.max("delay").cast("int").alias("max_delay"),
        F.sum(F.when(F.col("delay") > late_days, F.col("n")).otherwise(0)).alias("late_reports"),
    )


def late_report_share_by_year(events: DataFrame, late_days: int = 365) -> DataFrame:
    """Share of reports first loaded more than ``late_days`` after the event ended."""
    firsts = first_arrivals(events.select("report_id", "loaded_at", "event_date_end"))
    rows = firsts.where(F.col("event_date_end").isNotNull()).select(
        F.year("event_date_end").alias("year"),
        (F.datediff(utc_date("loaded_at"), F.col("event_date_end")) > late_days).alias("late"))
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("late")).alias("late_reports"),
    ).withColumn("late_share", F.col("late_reports") / F.col("reports"))


def loss_per_hectare_by_commodity(events: DataFrame) -> DataFrame:
    """Loss per damaged hectare for each commodity and start year."""
    rows = events.where(
        F.col("event_date_start").isNotNull() & F.col("commodity").isNotNull()
        & F.col(LOSS).isNotNull() & (F.col("area_total_affected_ha") > 0))
    return (
        rows.groupBy("commodity", F.year("event_date_start").alias("year"))
        .agg(exact_sum(LOSS).alias("total_loss"),
             exact_sum("area_total_affected_ha").alias("total_area"),
             F.count(F.lit(1)).alias("reports"))
        .withColumn("loss_per_ha", F.col("total_loss") / F.col("total_area"))
        .select("commodity", "year", "total_loss", "total_area", "loss_per_ha", "reports")
    )


def damage_severity_by_commodity(events: DataFrame) -> DataFrame:
    """Share of damaged area that was totally (not partially) damaged, per commodity and year.

    Areas are summed exactly; rows with no damaged area do not count.  A
    high share marks crops that tend to be lost outright rather than hurt.
    """
    p, t = F.col("area_partially_damaged_ha"), F.col("area_totally_damaged_ha")
    rows = events.where(F.col("event_date_start").isNotNull() & F.col("commodity").isNotNull()
                        & ((F.coalesce(p, F.lit(0.0)) > 0) | (F.coalesce(t, F.lit(0.0)) > 0)))
    agg = rows.groupBy("commodity", F.year("event_date_start").alias("year")).agg(
        exact_sum("area_totally_damaged_ha").alias("totally_damaged_ha"),
        exact_sum("area_partially_damaged_ha").alias("partially_damaged_ha"),
        F.count(F.lit(1)).alias("reports"))
    tot = F.coalesce(F.col("totally_damaged_ha"), F.lit(0.0))
    part = F.coalesce(F.col("partially_damaged_ha"), F.lit(0.0))
    return agg.withColumn("totally_damaged_share",
                          F.when(tot + part > 0, tot / (tot + part)))


def monthly_loss_seasonality(events: DataFrame) -> DataFrame:
    """Typical loss per calendar month for each province, across all years.

    For each province and month of the year: the years with any loss in that
    month, the total and the average loss per such year, and the month's
    share of the province's total loss.
    """
    rows = events.select(upper_strip("province").alias("province"),
                         F.month("event_date_start").alias("month"),
                         F.year("event_date_start").alias("y"), LOSS).where(
        F.col("province").isNotNull() & F.col("month").isNotNull())
    per = rows.groupBy("province", "month").agg(
        F.countDistinct("y").alias("years"),
        F.coalesce(sum_measure_decimal(LOSS), F.lit(0).cast(MEASURE_DECIMAL)).alias("_loss"))
    province_total = F.sum("_loss").over(Window.partitionBy("province"))
    return per.select(
        "province", F.col("month").cast("int").alias("month"), "years",
        _dec_to_double(F.col("_loss")).alias("total_loss"),
        (_dec_to_double(F.col("_loss")) / F.col("years")).alias("avg_loss_per_year"),
        F.when(province_total != 0,
               _dec_to_double(F.col("_loss")) / _dec_to_double(province_total)).alias("share"))
