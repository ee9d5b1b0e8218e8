"""Jobs: filtered loss rows, top losses and registry shares.

Parameters of the parameterised jobs are keyword arguments with the
defaults the query endpoints use (no filter, default limits).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossledger.functions.text import WHITESPACE_CLASS as WS
from lossledger.operators import events as ops
from lossledger.operators.filters import LossFilter
from lossledger.plans.sqltext import LOSS_EVENT_COLUMNS_SQL as COLS
from lossledger.plans.sqltext import xsum
from lossledger.sources import tables

# Registry summary per upper-cased municipality (NULL counts and areas as 0).
_REGISTRY_SUMMARY_SQL = """
  SELECT upper(province) AS pk, upper(municipality) AS mk,
         CAST(COALESCE(sum(registered_rice_farmers), 0) AS {ftype}) AS registered_rice_farmers,
         CAST(COALESCE(SUM(CAST(total_declared_rice_area_ha AS DECIMAL(38,8))), 0) AS DOUBLE)
           AS total_declared_rice_area_ha
  FROM rice_registry GROUP BY 1, 2
"""
_ALL_COLS = [c.strip() for c in COLS.split(",")]


def filter_loss_events(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Loss rows passing the validated endpoint filter (no filter by default)."""
    return LossFilter(**params).apply(tables.loss_events(spark, tables_dir))


FILTER_LOSS_EVENTS_SQL = f"SELECT {COLS} FROM loss_events"


def events_overlapping_window(spark: SparkSession, tables_dir: str,
                              start_date: str | None = None,
                              end_date: str | None = None) -> DataFrame:
    """Loss rows whose event interval overlaps the window; an absent end leaves it open."""
    flt = LossFilter(start_date=start_date, end_date=end_date, date_mode="overlap")
    return flt.apply(tables.loss_events(spark, tables_dir))


EVENTS_OVERLAPPING_WINDOW_SQL = f"SELECT {COLS} FROM loss_events"


def events_starting_in_window(spark: SparkSession, tables_dir: str,
                              start_date: str | None = None,
                              end_date: str | None = None) -> DataFrame:
    """Legacy date filter: the event start lies in the window; an absent end leaves it open."""
    flt = LossFilter(start_date=start_date, end_date=end_date, date_mode="start")
    return flt.apply(tables.loss_events(spark, tables_dir))


EVENTS_STARTING_IN_WINDOW_SQL = f"SELECT {COLS} FROM loss_events"


def _registry_or_none(spark: SparkSession, tables_dir: str):
    try:
        return tables.rice_registry(spark, tables_dir)
    except Exception as exc:  # a deployment may have no registry loaded yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def event_farmer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loss row with registered farmers and the percentage affected."""
    return ops.event_farmer_share(tables.loss_events(spark, tables_dir),
                                  _registry_or_none(spark, tables_dir))


EVENT_FARMER_SHARE_SQL = f"""
WITH s AS ({_REGISTRY_SUMMARY_SQL.format(ftype='INTEGER')})
SELECT {', '.join('e.' + c for c in _ALL_COLS)}, s.registered_rice_farmers,
       s.total_declared_rice_area_ha,
       CASE WHEN s.registered_rice_farmers > 0
            THEN round(e.farmers_affected / s.registered_rice_farmers * 100, 2) END
       AS percentage_farmers_affected
FROM loss_events e LEFT JOIN s ON upper(e.province) = s.pk AND upper(e.municipality) = s.mk
"""


def event_details(spark: SparkSession, tables_dir: str, limit: int | None = None,
                  **params) -> DataFrame:
    """Latest filtered loss rows with registry figures (default limit 10,000)."""
    return ops.event_details(tables.loss_events(spark, tables_dir),
                             _registry_or_none(spark, tables_dir), LossFilter(**params), limit)


_EVENT_OUT_COLS = _ALL_COLS + ["registered_rice_farmers", "total_declared_rice_area_ha",
                               "percentage_farmers_affected"]
EVENT_DETAILS_SQL = f"""
SELECT * FROM ({EVENT_FARMER_SHARE_SQL})
ORDER BY event_date_start DESC NULLS LAST, province ASC NULLS LAST, municipality ASC NULLS LAST,
  {', '.join(c + ' ASC NULLS LAST' for c in _EVENT_OUT_COLS
             if c not in ('event_date_start', 'province', 'municipality'))}
LIMIT 10000
"""


def top_loss_events(spark: SparkSession, tables_dir: str, limit: int | None = None,
                    **params) -> DataFrame:
    """Legacy top-k loss rows by grand total (default 100) with zero fills."""
    flt = LossFilter(date_mode="start", year_mode="start", **params)
    return ops.top_loss_events(tables.loss_events(spark, tables_dir),
                               _registry_or_none(spark, tables_dir), flt, limit)


_ZERO_FILLED = {"area_partially_damaged_ha", "area_totally_damaged_ha", "area_total_affected_ha",
                "volume_loss_mt", "losses_php_production_cost", "losses_php_farm_gate",
                "losses_php_grand_total", "total_declared_rice_area_ha", "farmers_affected",
                "registered_rice_farmers"}
TOP_LOSS_EVENTS_SQL = f"""
WITH s AS ({_REGISTRY_SUMMARY_SQL.format(ftype='BIGINT')}),
j AS (
  SELECT {', '.join('e.' + c for c in _ALL_COLS)}, s.registered_rice_farmers,
         s.total_declared_rice_area_ha,
         CASE WHEN s.registered_rice_farmers > 0
              THEN round(e.farmers_affected / s.registered_rice_farmers * 100, 2) ELSE 0.0 END
         AS percentage_farmers_affected
  FROM loss_events e LEFT JOIN s ON upper(e.province) = s.pk AND upper(e.municipality) = s.mk),
t AS (
  SELECT * FROM j
  ORDER BY losses_php_grand_total DESC NULLS LAST,
    {', '.join(c + ' ASC NULLS LAST' for c in _EVENT_OUT_COLS if c != 'losses_php_grand_total')}
  LIMIT 100)
SELECT {', '.join(('COALESCE(' + c + ', 0) AS ' + c) if c in _ZERO_FILLED else c
                  for c in _EVENT_OUT_COLS)}
FROM t
"""


def province_category_impact(spark: SparkSession, tables_dir: str, limit: int = 1000) -> DataFrame:
    """Per province and category: losses, farmers, events and registry share."""
    return ops.province_category_impact(tables.loss_events(spark, tables_dir),
                                        _registry_or_none(spark, tables_dir), limit)


PROVINCE_CATEGORY_IMPACT_SQL = f"""
WITH a AS (
  SELECT province, disaster_category, {xsum('losses_php_grand_total')} AS total_losses_php,
         CAST(sum(farmers_affected) AS BIGINT) AS total_farmers_affected,
         count(*) AS number_of_events
  FROM loss_events GROUP BY province, disaster_category),
r AS (
  SELECT province, CAST(sum(registered_rice_farmers) AS BIGINT) AS total_registered_farmers,
         {xsum('total_declared_rice_area_ha')} AS total_rice_area
  FROM rice_registry GROUP BY province)
SELECT a.province, a.disaster_category,
       COALESCE(a.total_losses_php, 0.0) AS total_losses_php,
       COALESCE(a.total_farmers_affected, 0) AS total_farmers_affected,
       COALESCE(r.total_registered_farmers, 0) AS total_registered_farmers,
       COALESCE(CAST(a.total_farmers_affected AS DOUBLE)
                / NULLIF(r.total_registered_farmers, 0) * 100, 0.0) AS pct_farmers_affected,
       a.number_of_events, COALESCE(r.total_rice_area, 0.0) AS total_rice_area
FROM a LEFT JOIN r ON a.province = r.province
ORDER BY total_losses_php DESC, a.province ASC NULLS LAST, a.disaster_category ASC NULLS LAST
LIMIT 1000
"""


def export_province_category_impact(spark: SparkSession, tables_dir: str, out_dir: str) -> int:
    """Write the province/category impact rows as JSON records; returns the row count."""
    from lossledger.sources.sinks import write_json_records
    rows = province_category_impact(spark, tables_dir)
    write_json_records(rows.coalesce(1), out_dir)
    return spark.read.json(out_dir).count()


def municipality_loss_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven sums and the commodities affected for every municipality."""
    return ops.municipality_loss_totals(tables.loss_events(spark, tables_dir))


MUNICIPALITY_LOSS_TOTALS_SQL = f"""
SELECT upper(province) AS province, upper(municipality) AS municipality,
       {xsum('losses_php_grand_total')} AS losses_php_grand_total,
       CAST(sum(farmers_affected) AS BIGINT) AS farmers_affected,
       {xsum('area_partially_damaged_ha')} AS area_partially_damaged_ha,
       {xsum('area_totally_damaged_ha')} AS area_totally_damaged_ha,
       {xsum('area_total_affected_ha')} AS area_total_affected_ha,
       {xsum('losses_php_production_cost')} AS losses_php_production_cost,
       {xsum('losses_php_farm_gate')} AS losses_php_farm_gate,
       list(DISTINCT commodity ORDER BY commodity ASC NULLS LAST) AS commodities_affected
FROM loss_events GROUP BY 1, 2
"""


def farmers_exceeding_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss rows reporting more affected farmers than are registered."""
    return ops.farmers_exceeding_registry(tables.loss_events(spark, tables_dir),
                                          tables.rice_registry(spark, tables_dir))


FARMERS_EXCEEDING_REGISTRY_SQL = f"""
WITH s AS ({_REGISTRY_SUMMARY_SQL.format(ftype='BIGINT')})
SELECT e.report_id, e.loaded_at, e.province, e.municipality, e.farmers_affected,
       s.registered_rice_farmers AS registered,
       e.farmers_affected / s.registered_rice_farmers AS ratio
FROM loss_events e JOIN s ON upper(e.province) = s.pk AND upper(e.municipality) = s.mk
WHERE s.registered_rice_farmers > 0 AND e.farmers_affected > s.registered_rice_farmers
"""


def json_safe_event_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss rows as client-safe JSON records keyed by report_id."""
    return ops.json_safe_records(tables.loss_events(spark, tables_dir))


def storm_farmer_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Affected farmers of each named disaster against the registry of the places hit."""
    return ops.storm_farmer_impact(tables.loss_events(spark, tables_dir),
                                   tables.rice_registry(spark, tables_dir))


STORM_FARMER_IMPACT_SQL = f"""
WITH r AS (
  SELECT nullif(upper(regexp_replace(disaster_name, '^{WS}+|{WS}+$', '', 'g')), '') AS disaster_name,
         upper(province) AS pk, upper(municipality) AS mk, farmers_affected
  FROM loss_events),
s AS ({_REGISTRY_SUMMARY_SQL.format(ftype='BIGINT')}),
a AS (SELECT disaster_name, count(*) AS reports, CAST(sum(farmers_affected) AS BIGINT) AS farmers_affected
      FROM r WHERE disaster_name IS NOT NULL GROUP BY 1),
p AS (SELECT DISTINCT disaster_name, pk, mk FROM r WHERE disaster_name IS NOT NULL),
g AS (SELECT p.disaster_name, count(*) AS places_hit,
             count(s.registered_rice_farmers) AS places_in_registry,
             CAST(sum(s.registered_rice_farmers) AS BIGINT) AS registered_farmers
      FROM p LEFT JOIN s ON p.pk = s.pk AND p.mk = s.mk GROUP BY 1)
SELECT a.disaster_name, a.reports, g.places_hit, g.places_in_registry, a.farmers_affected,
       g.registered_farmers,
       CASE WHEN g.registered_farmers > 0
            THEN round(a.farmers_affected / g.registered_farmers * 100, 2) END AS pct_registered_affected
FROM a JOIN g USING (disaster_name)
"""
