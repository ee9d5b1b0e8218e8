"""Jobs: totals computed ahead for the dashboard's filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossledger.operators import dashboard as ops
from lossledger.plans.sqltext import xsum
from lossledger.session import scratch_path
from lossledger.sources import tables


def dashboard_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Totals for every choice of province, category, commodity, quarter and year.

    They are written to ``out_dir`` (by default a new folder below ``spark.checkpoint.dir``),
    from which ``dashboard_request`` answers without reading loss rows.
    """
    totals = ops.filter_totals(tables.loss_events(spark, tables_dir))
    return ops.write_totals(totals, out_dir or scratch_path(spark, "dashboard-totals")).drop("filters")


def dashboard_request(spark: SparkSession, totals_dir: str, **filters) -> DataFrame:
    """The totals that ``dashboard_totals`` stored for the given filter values."""
    return ops.totals_for(ops.read_totals(spark, totals_dir), **filters)


_SUMS = ", ".join(f"{xsum(c)} AS {c}" for c in ops.MEASURES if c != "farmers_affected")
_MET = " AND ".join(f"(grouping({c}) = 1 OR {c} IS NOT NULL)" for c in ops.FILTERS)
DASHBOARD_TOTALS_SQL = f"""
WITH r AS (SELECT nullif(upper(e.province), '') AS province, nullif(upper(e.disaster_category), '') AS disaster_category,
                  nullif(upper(e.commodity), '') AS commodity, CAST(quarter(event_date_start) AS INTEGER) AS quarter,
                  CASE WHEN e.year BETWEEN 1900 AND 2100 THEN e.year END AS year,
                  upper(e.province) || chr(10) || upper(municipality) AS place, {', '.join(ops.MEASURES)}
           FROM loss_events e)
SELECT province, disaster_category, commodity, quarter, year, count(*) AS reports, count(DISTINCT place) AS municipalities,
       {_SUMS}, CAST(sum(farmers_affected) AS BIGINT) AS farmers_affected
FROM r GROUP BY CUBE (province, disaster_category, commodity, quarter, year) HAVING {_MET}
"""
