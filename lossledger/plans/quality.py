"""Jobs: data-quality checks and place-code reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossledger.functions.codes import norm_code
from lossledger.operators import lookup as lk
from lossledger.operators import quality as ops
from lossledger.operators.intervals import suggested_disaster_names
from lossledger.plans.sqltext import LOSS_EVENT_COLUMNS_SQL, code, nn, strip, xsum
from lossledger.sources import tables

# Lookup pairs: names stripped, upper-cased, blank as NULL; first line wins.
_LOOKUP_SQL = f"""
  SELECT province, municipality, arg_min(psgc_code, line_no) AS psgc_code FROM (
    SELECT {nn('province_name')} AS province, {nn('municipality_name')} AS municipality,
           {{code}} AS psgc_code, line_no FROM place_codes) GROUP BY 1, 2
"""
LOOKUP_PAIRS_SQL = _LOOKUP_SQL.replace("{code}", strip("psgc_code"))
LOOKUP_PAIRS_CODE_SQL = _LOOKUP_SQL.replace("{code}", code("psgc_code"))


def area_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss rows whose damaged areas do not add up to the total affected area."""
    return ops.area_consistency_check(tables.loss_events(spark, tables_dir))


AREA_CONSISTENCY_CHECK_SQL = """
WITH a AS (SELECT *, COALESCE(area_partially_damaged_ha, 0) AS p,
                  COALESCE(area_totally_damaged_ha, 0) AS t,
                  COALESCE(area_total_affected_ha, 0) AS x FROM loss_events)
SELECT report_id, loaded_at, area_partially_damaged_ha, area_totally_damaged_ha,
       area_total_affected_ha, p + t - x AS difference
FROM a WHERE (p > 0 OR t > 0) AND x > 0 AND abs(p + t - x) >= 0.01
"""


def date_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date defects per source file."""
    return ops.date_quality_report(tables.loss_events(spark, tables_dir))


DATE_QUALITY_REPORT_SQL = """
SELECT source_file, count(*) AS rows,
  count(*) FILTER (WHERE event_date_start IS NULL) AS missing_start,
  count(*) FILTER (WHERE event_date_end IS NULL) AS missing_end,
  count(*) FILTER (WHERE event_date_start > event_date_end) AS reversed,
  count(*) FILTER (WHERE year <> year(event_date_start)) AS year_mismatch,
  count(*) FILTER (WHERE year IS NULL) AS year_missing
FROM loss_events GROUP BY source_file
"""


def event_year_span_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows within one calendar year, spanning years, or missing a date."""
    return ops.event_year_span_counts(tables.loss_events(spark, tables_dir))


EVENT_YEAR_SPAN_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE year(event_date_start) = year(event_date_end)) AS same_year,
       count(*) FILTER (WHERE year(event_date_start) <> year(event_date_end)) AS cross_year,
       count(*) FILTER (WHERE event_date_start IS NULL OR event_date_end IS NULL) AS missing_dates
FROM loss_events
"""


def duplicate_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss rows stored more than once with every column equal."""
    return ops.duplicate_report_rows(tables.loss_events(spark, tables_dir))


DUPLICATE_REPORT_ROWS_SQL = f"""
SELECT report_id, loaded_at, count(*) AS copies FROM loss_events
GROUP BY {LOSS_EVENT_COLUMNS_SQL} HAVING count(*) >= 2
"""


def replayed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbox files that were loaded more than once."""
    return ops.replayed_files(tables.loss_events(spark, tables_dir))


REPLAYED_FILES_SQL = """
WITH l AS (SELECT source_file, loaded_at, count(*) AS n FROM loss_events GROUP BY 1, 2)
SELECT source_file, count(*) AS loads, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at, arg_min(n, loaded_at) AS first_load_rows,
       CAST(sum(n) - arg_min(n, loaded_at) AS BIGINT) AS extra_rows
FROM l GROUP BY source_file HAVING count(*) > 1
"""


def registry_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipalities with loss reports but no rice registry rows."""
    return ops.registry_coverage_gaps(tables.loss_events(spark, tables_dir),
                                      tables.rice_registry(spark, tables_dir))


REGISTRY_COVERAGE_GAPS_SQL = f"""
WITH e AS (
  SELECT {nn('province')} AS province, {nn('municipality')} AS municipality, count(*) AS reports,
         CAST(sum(farmers_affected) AS BIGINT) AS farmers_affected,
         {xsum('losses_php_grand_total')} AS total_loss
  FROM loss_events GROUP BY 1, 2),
r AS (SELECT DISTINCT {nn('province')} AS province, {nn('municipality')} AS municipality
      FROM rice_registry)
SELECT e.* FROM e
WHERE e.province IS NOT NULL AND e.municipality IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.province = e.province AND r.municipality = e.municipality)
"""


def unmatched_loss_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places named in loss rows that the code lookup does not know."""
    return lk.unmatched_places(tables.loss_events(spark, tables_dir),
                               lk.lookup_pairs(tables.place_codes(spark, tables_dir)))


UNMATCHED_LOSS_PLACES_SQL = f"""
WITH e AS (
  SELECT {nn('province')} AS province, {nn('municipality')} AS municipality, count(*) AS reports,
         {xsum('losses_php_grand_total')} AS total_loss
  FROM loss_events GROUP BY 1, 2),
k AS ({LOOKUP_PAIRS_SQL})
SELECT e.* FROM e
WHERE e.province IS NOT NULL AND e.municipality IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM k WHERE k.province = e.province AND k.municipality = e.municipality)
"""


def repair_place_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing or malformed codes from the lookup; stored codes are kept."""
    lookup = lk.lookup_pairs(tables.place_codes(spark, tables_dir), code=norm_code)
    return lk.repair_place_codes(tables.loss_events(spark, tables_dir), lookup)


REPAIR_PLACE_CODES_SQL = f"""
WITH k AS ({LOOKUP_PAIRS_CODE_SQL}),
e AS (SELECT report_id, loaded_at, {code('psgc_code')} AS stored, {nn('province')} AS p,
             {nn('municipality')} AS m FROM loss_events)
SELECT e.report_id, e.loaded_at, COALESCE(e.stored, k.psgc_code) AS psgc_code,
       CASE WHEN e.stored IS NOT NULL THEN 'stored' WHEN k.psgc_code IS NOT NULL THEN 'lookup'
            ELSE 'none' END AS code_source
FROM e LEFT JOIN k ON k.province = e.p AND k.municipality = e.m
"""


def cross_province_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality names used in more than one province."""
    return lk.cross_province_name_collisions(lk.lookup_pairs(tables.place_codes(spark, tables_dir)))


CROSS_PROVINCE_NAME_COLLISIONS_SQL = f"""
WITH k AS ({LOOKUP_PAIRS_SQL})
SELECT municipality, count(DISTINCT province) AS provinces,
       list(DISTINCT province ORDER BY province) AS province_list
FROM k WHERE province IS NOT NULL AND municipality IS NOT NULL
GROUP BY municipality HAVING count(DISTINCT province) >= 2
"""


def lookup_boundary_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disagreements between the code lookup and the boundary features."""
    return lk.lookup_boundary_conflicts(tables.place_codes(spark, tables_dir),
                                        tables.boundary_features(spark, tables_dir))


LOOKUP_BOUNDARY_CONFLICTS_SQL = f"""
WITH k AS (SELECT * FROM ({LOOKUP_PAIRS_CODE_SQL})
           WHERE province IS NOT NULL AND municipality IS NOT NULL),
b AS (
  SELECT province, municipality, arg_min(c, feature_no) AS psgc_code FROM (
    SELECT {nn('properties.adm2_en')} AS province, {nn('properties.adm3_en')} AS municipality,
           {code('properties.adm3_psgc')} AS c, feature_no FROM boundary_features)
  WHERE province IS NOT NULL AND municipality IS NOT NULL GROUP BY 1, 2),
j AS (
  SELECT COALESCE(k.province, b.province) AS province,
         COALESCE(k.municipality, b.municipality) AS municipality,
         CASE WHEN k.province IS NULL THEN 'missing_in_lookup'
              WHEN b.province IS NULL THEN 'missing_in_boundaries'
              WHEN k.psgc_code IS NULL OR b.psgc_code IS NULL OR k.psgc_code <> b.psgc_code
              THEN 'code_differs' END AS status,
         k.psgc_code AS lookup_code, b.psgc_code AS boundary_code
  FROM k FULL OUTER JOIN b ON k.province = b.province AND k.municipality = b.municipality)
SELECT * FROM j WHERE status IS NOT NULL
"""


def fuzzy_place_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest lookup municipality by edit distance for unknown raw place names."""
    return lk.fuzzy_place_match(tables.loss_sheet_rows(spark, tables_dir),
                                lk.lookup_pairs(tables.place_codes(spark, tables_dir)))


# DuckDB's levenshtein counts bytes where the job counts code points, so this
# statement agrees with the job for names without multi-byte characters.
FUZZY_PLACE_MATCH_SQL = f"""
WITH k AS (SELECT * FROM ({LOOKUP_PAIRS_SQL}) WHERE municipality IS NOT NULL),
u AS (
  SELECT DISTINCT {nn('province')} AS province, {nn('municipality')} AS municipality
  FROM loss_sheet_rows),
x AS (
  SELECT u.* FROM u WHERE u.province IS NOT NULL AND u.municipality IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM k WHERE k.province = u.province
                    AND k.municipality = u.municipality)),
c AS (
  SELECT x.province, x.municipality, k.municipality AS cand, k.psgc_code,
         levenshtein(x.municipality, k.municipality) AS d
  FROM x JOIN k ON k.province = x.province),
best AS (
  SELECT province, municipality, arg_min(cand, (d, cand)) AS suggestion,
         arg_min(psgc_code, (d, cand)) AS psgc_code, CAST(min(d) AS INTEGER) AS distance
  FROM c WHERE d <= 2 GROUP BY 1, 2)
SELECT x.province, x.municipality, best.suggestion, best.psgc_code, best.distance
FROM x LEFT JOIN best USING (province, municipality)
"""


def place_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw spellings behind each normalised place name."""
    return lk.place_name_variants(tables.loss_sheet_rows(spark, tables_dir))


PLACE_NAME_VARIANTS_SQL = f"""
SELECT {nn('province')} AS province, {nn('municipality')} AS municipality, count(*) AS rows,
       list(DISTINCT municipality ORDER BY municipality) AS variants
FROM loss_sheet_rows
WHERE {nn('province')} IS NOT NULL AND {nn('municipality')} IS NOT NULL
GROUP BY 1, 2
"""


def sheet_duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports typed more than once in the same loss workbook."""
    return ops.sheet_duplicate_reports(tables.loss_sheet_rows(spark, tables_dir))


_CELLS = ("year_original, date_range_str, native_date, province, municipality, commodity, "
          "disaster_type_raw, disaster_category, disaster_name, area_totally_damaged_ha, "
          "area_partially_damaged_ha, area_total_affected_ha, farmers_affected, "
          "losses_php_grand_total, losses_php_production_cost, losses_php_farm_gate, volume_loss_mt")
SHEET_DUPLICATE_REPORTS_SQL = f"""
SELECT source_file, min(source_row_number) AS first_row, count(*) AS copies,
       list(source_row_number ORDER BY source_row_number) AS rows
FROM loss_sheet_rows GROUP BY source_file, {_CELLS} HAVING count(*) >= 2
"""


def suggest_disaster_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The named disaster that each loss report without a name most likely belongs to."""
    return suggested_disaster_names(tables.loss_events(spark, tables_dir))


SUGGEST_DISASTER_NAMES_SQL = f"""
WITH r AS (SELECT report_id, loaded_at, {nn('province')} AS p, {nn('disaster_category')} AS c, {nn('disaster_name')} AS name,
                  event_date_start AS s, event_date_end AS e FROM loss_events),
i AS (SELECT p, c, name, s, e, count(*) AS n FROM r WHERE s <= e GROUP BY ALL),
m AS (SELECT u.p, u.c, u.s, u.e, v.name, sum(v.n) AS n
      FROM i u JOIN i v ON u.p = v.p AND u.c = v.c AND u.s <= v.e AND v.s <= u.e
      WHERE u.name IS NULL AND v.name IS NOT NULL GROUP BY ALL),
b AS (SELECT *, row_number() OVER w AS place, count(*) OVER (PARTITION BY p, c, s, e) AS candidates
      FROM m WINDOW w AS (PARTITION BY p, c, s, e ORDER BY n DESC, name))
SELECT report_id, loaded_at, b.name AS suggested_name, CAST(coalesce(b.n, 0) AS BIGINT) AS supporting_reports,
       coalesce(candidates, 0) AS candidates
FROM r LEFT JOIN b ON r.p = b.p AND r.c = b.c AND r.s = b.s AND r.e = b.e AND place = 1
WHERE r.name IS NULL
"""
