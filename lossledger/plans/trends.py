"""Jobs: time and place rollups of the loss fact table.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; the
``*_SQL`` constant beside it states the same result in SQL over the stored
tables and is used by the test suite as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossledger.operators import trends as ops
from lossledger.plans.sqltext import dsum0, nn, up, utc_date, xsum, xsum0
from lossledger.sources import tables


def monthly_province_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly loss totals per province by event start month."""
    return ops.monthly_province_losses(tables.loss_events(spark, tables_dir))


MONTHLY_PROVINCE_LOSSES_SQL = f"""
SELECT {up('province')} AS province, CAST(date_trunc('month', event_date_start) AS DATE) AS month,
       {xsum('losses_php_grand_total')} AS total_loss, count(*) AS reports,
       count(DISTINCT {up('municipality')}) AS municipalities
FROM loss_events WHERE event_date_start IS NOT NULL
GROUP BY 1, 2
"""


def yearly_commodity_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly loss, area and farmer totals per commodity."""
    return ops.yearly_commodity_losses(tables.loss_events(spark, tables_dir))


YEARLY_COMMODITY_LOSSES_SQL = f"""
SELECT CAST(year(event_date_start) AS INTEGER) AS year, commodity,
       {xsum('losses_php_grand_total')} AS total_loss,
       {xsum('area_total_affected_ha')} AS total_area,
       CAST(sum(farmers_affected) AS BIGINT) AS farmers, count(*) AS reports
FROM loss_events WHERE event_date_start IS NOT NULL
GROUP BY 1, 2
"""


def quarterly_category_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly losses per disaster category with the category's share."""
    return ops.quarterly_category_losses(tables.loss_events(spark, tables_dir))


QUARTERLY_CATEGORY_LOSSES_SQL = f"""
WITH g AS (
  SELECT CAST(year(event_date_start) AS INTEGER) AS year,
         CAST(quarter(event_date_start) AS INTEGER) AS quarter, disaster_category,
         {dsum0('losses_php_grand_total')} AS l, count(*) AS reports
  FROM loss_events WHERE event_date_start IS NOT NULL GROUP BY 1, 2, 3)
SELECT year, quarter, disaster_category, CAST(l AS DOUBLE) AS total_loss, reports,
       CASE WHEN sum(l) OVER (PARTITION BY year, quarter) <> 0
            THEN CAST(l AS DOUBLE) / CAST(sum(l) OVER (PARTITION BY year, quarter) AS DOUBLE) END
       AS share
FROM g
"""


def disaster_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places hit, reports, losses and date span of each named disaster."""
    return ops.disaster_footprint(tables.loss_events(spark, tables_dir))


DISASTER_FOOTPRINT_SQL = f"""
WITH r AS (
  SELECT {nn('disaster_name')} AS disaster_name, {up('province')} AS p,
         {up('municipality')} AS m, losses_php_grand_total, event_date_start, event_date_end
  FROM loss_events)
SELECT disaster_name, count(*) AS reports,
       count(DISTINCT CASE WHEN p IS NOT NULL AND m IS NOT NULL THEN (p, m) END) AS municipalities,
       count(DISTINCT p) AS provinces, {xsum('losses_php_grand_total')} AS total_loss,
       min(event_date_start) AS first_start, max(event_date_end) AS last_end
FROM r WHERE disaster_name IS NOT NULL GROUP BY disaster_name
"""


def top_municipalities_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five municipalities with the largest losses in each province."""
    return ops.top_municipalities_per_province(tables.loss_events(spark, tables_dir))


TOP_MUNICIPALITIES_PER_PROVINCE_SQL = f"""
WITH t AS (
  SELECT {up('province')} AS province, {up('municipality')} AS municipality,
         SUM(CAST(losses_php_grand_total AS DECIMAL(38,8))) AS l
  FROM loss_events WHERE province IS NOT NULL AND municipality IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY province ORDER BY l DESC) AS INTEGER) AS rank
      FROM t WHERE l IS NOT NULL)
SELECT province, municipality, CAST(l AS DOUBLE) AS total_loss, rank FROM r WHERE rank <= 5
"""


def municipality_share_of_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each municipality's share of its province's total losses."""
    return ops.municipality_share_of_province(tables.loss_events(spark, tables_dir))


MUNICIPALITY_SHARE_OF_PROVINCE_SQL = f"""
WITH t AS (
  SELECT {up('province')} AS province, {up('municipality')} AS municipality,
         {dsum0('losses_php_grand_total')} AS l
  FROM loss_events WHERE province IS NOT NULL AND municipality IS NOT NULL GROUP BY 1, 2)
SELECT province, municipality, CAST(l AS DOUBLE) AS total_loss,
       CASE WHEN sum(l) OVER (PARTITION BY province) <> 0
            THEN CAST(l AS DOUBLE) / CAST(sum(l) OVER (PARTITION BY province) AS DOUBLE) END AS share
FROM t
"""


def running_province_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily losses per province with the running total to date."""
    return ops.running_province_losses(tables.loss_events(spark, tables_dir))


RUNNING_PROVINCE_LOSSES_SQL = f"""
WITH d AS (
  SELECT {up('province')} AS province, event_date_start AS day,
         {dsum0('losses_php_grand_total')} AS l
  FROM loss_events WHERE province IS NOT NULL AND event_date_start IS NOT NULL GROUP BY 1, 2)
SELECT province, day, CAST(l AS DOUBLE) AS daily_loss,
       CAST(sum(l) OVER (PARTITION BY province ORDER BY day
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
       AS cumulative_loss
FROM d
"""


def year_over_year_province_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly loss per province and its change against the previous year."""
    return ops.year_over_year_province_change(tables.loss_events(spark, tables_dir))


YEAR_OVER_YEAR_PROVINCE_CHANGE_SQL = f"""
WITH y AS (
  SELECT {up('province')} AS province, CAST(year(event_date_start) AS INTEGER) AS year,
         {xsum0('losses_php_grand_total')} AS total_loss
  FROM loss_events WHERE province IS NOT NULL AND event_date_start IS NOT NULL GROUP BY 1, 2)
SELECT a.province, a.year, a.total_loss, b.total_loss AS prev_loss,
       CASE WHEN b.total_loss <> 0 THEN (a.total_loss - b.total_loss) / b.total_loss * 100 END
       AS change_pct
FROM y a LEFT JOIN y b ON a.province = b.province AND b.year = a.year - 1
"""


def recurring_hit_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipalities struck in at least five different calendar years."""
    return ops.recurring_hit_municipalities(tables.loss_events(spark, tables_dir))


RECURRING_HIT_MUNICIPALITIES_SQL = f"""
SELECT {up('province')} AS province, {up('municipality')} AS municipality,
       count(DISTINCT year(event_date_start)) AS years_hit,
       CAST(min(year(event_date_start)) AS INTEGER) AS first_year,
       CAST(max(year(event_date_start)) AS INTEGER) AS last_year, count(*) AS reports
FROM loss_events
WHERE province IS NOT NULL AND municipality IS NOT NULL AND event_date_start IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT year(event_date_start)) >= 5
"""


def storm_province_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Losses of each named disaster split by province, with shares."""
    return ops.storm_province_losses(tables.loss_events(spark, tables_dir))


STORM_PROVINCE_LOSSES_SQL = f"""
WITH t AS (
  SELECT {up('disaster_name')} AS disaster_name, {up('province')} AS province,
         {dsum0('losses_php_grand_total')} AS l, count(*) AS reports
  FROM loss_events WHERE disaster_name IS NOT NULL AND province IS NOT NULL GROUP BY 1, 2)
SELECT disaster_name, province, CAST(l AS DOUBLE) AS total_loss, reports,
       CASE WHEN sum(l) OVER (PARTITION BY disaster_name) <> 0
            THEN CAST(l AS DOUBLE) / CAST(sum(l) OVER (PARTITION BY disaster_name) AS DOUBLE) END
       AS share
FROM t
"""

_FIRST_ARRIVALS_SQL = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY loaded_at) AS rn
    FROM loss_events) WHERE rn = 1
"""


def reporting_delay_by_storm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after each named disaster its reports were first loaded."""
    return ops.reporting_delay_by_storm(tables.loss_events(spark, tables_dir))


REPORTING_DELAY_BY_STORM_SQL = f"""
WITH f AS ({_FIRST_ARRIVALS_SQL}),
d AS (
  SELECT {nn('disaster_name')} AS disaster_name,
         CAST({utc_date('loaded_at')} - event_date_end AS INTEGER) AS delay
  FROM f WHERE event_date_end IS NOT NULL)
SELECT disaster_name, count(*) AS reports, min(delay) AS min_delay,
       CAST(quantile_disc(delay, 0.5) AS INTEGER) AS median_delay, max(delay) AS max_delay,
       count(*) FILTER (WHERE delay > 365) AS late_reports
FROM d WHERE disaster_name IS NOT NULL GROUP BY disaster_name
"""


def late_report_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of reports loaded more than a year after the event ended."""
    return ops.late_report_share_by_year(tables.loss_events(spark, tables_dir))


LATE_REPORT_SHARE_BY_YEAR_SQL = f"""
WITH f AS ({_FIRST_ARRIVALS_SQL})
SELECT CAST(year(event_date_end) AS INTEGER) AS year, count(*) AS reports,
       count(*) FILTER (WHERE {utc_date('loaded_at')} - event_date_end > 365) AS late_reports,
       (count(*) FILTER (WHERE {utc_date('loaded_at')} - event_date_end > 365)) / count(*)
       AS late_share
FROM f WHERE event_date_end IS NOT NULL GROUP BY 1
"""


def loss_per_hectare_by_commodity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss per damaged hectare for each commodity and year."""
    return ops.loss_per_hectare_by_commodity(tables.loss_events(spark, tables_dir))


LOSS_PER_HECTARE_BY_COMMODITY_SQL = f"""
SELECT commodity, CAST(year(event_date_start) AS INTEGER) AS year,
       {xsum('losses_php_grand_total')} AS total_loss,
       {xsum('area_total_affected_ha')} AS total_area,
       {xsum('losses_php_grand_total')} / {xsum('area_total_affected_ha')} AS loss_per_ha,
       count(*) AS reports
FROM loss_events
WHERE event_date_start IS NOT NULL AND commodity IS NOT NULL
  AND losses_php_grand_total IS NOT NULL AND area_total_affected_ha > 0
GROUP BY 1, 2
"""


def damage_severity_by_commodity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totally vs partially damaged area per commodity and year."""
    return ops.damage_severity_by_commodity(tables.loss_events(spark, tables_dir))


DAMAGE_SEVERITY_BY_COMMODITY_SQL = f"""
WITH a AS (
  SELECT commodity, CAST(year(event_date_start) AS INTEGER) AS year,
         {xsum('area_totally_damaged_ha')} AS totally_damaged_ha,
         {xsum('area_partially_damaged_ha')} AS partially_damaged_ha, count(*) AS reports
  FROM loss_events
  WHERE event_date_start IS NOT NULL AND commodity IS NOT NULL
    AND (COALESCE(area_partially_damaged_ha, 0) > 0 OR COALESCE(area_totally_damaged_ha, 0) > 0)
  GROUP BY 1, 2)
SELECT *, CASE WHEN COALESCE(totally_damaged_ha, 0) + COALESCE(partially_damaged_ha, 0) > 0
               THEN COALESCE(totally_damaged_ha, 0)
                    / (COALESCE(totally_damaged_ha, 0) + COALESCE(partially_damaged_ha, 0)) END
       AS totally_damaged_share
FROM a
"""


def monthly_loss_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical loss per calendar month for each province."""
    return ops.monthly_loss_seasonality(tables.loss_events(spark, tables_dir))


MONTHLY_LOSS_SEASONALITY_SQL = f"""
WITH p AS (
  SELECT {up('province')} AS province, CAST(month(event_date_start) AS INTEGER) AS month,
         count(DISTINCT year(event_date_start)) AS years, {dsum0('losses_php_grand_total')} AS l
  FROM loss_events WHERE province IS NOT NULL AND event_date_start IS NOT NULL GROUP BY 1, 2)
SELECT province, month, years, CAST(l AS DOUBLE) AS total_loss,
       CAST(l AS DOUBLE) / years AS avg_loss_per_year,
       CASE WHEN sum(l) OVER (PARTITION BY province) <> 0
            THEN CAST(l AS DOUBLE) / CAST(sum(l) OVER (PARTITION BY province) AS DOUBLE) END AS share
FROM p
"""
