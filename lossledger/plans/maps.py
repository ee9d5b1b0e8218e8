"""Jobs: boundary rollups, the GeoJSON base map and the map summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.operators import lookup as lk
from lossledger.operators import maps as ops
from lossledger.operators.filters import LossFilter
from lossledger.plans.sqltext import code, strip, xsum
from lossledger.session import scratch_path
from lossledger.sources import sinks, tables

_BOUNDARIES_SQL = """
  SELECT DISTINCT properties.adm3_en AS municipality_name, properties.adm2_en AS province_name,
         properties.adm3_psgc AS psgc_code, geometry AS geometry_geojson FROM boundary_features
"""


def boundary_loss_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total loss and incident count per boundary, joined on municipality codes."""
    return ops.boundary_loss_rollup(tables.loss_events(spark, tables_dir),
                                    tables.boundary_features(spark, tables_dir), "code")


BOUNDARY_LOSS_ROLLUP_SQL = f"""
WITH b AS ({_BOUNDARIES_SQL}),
f AS (SELECT {code('psgc_code')} AS k, SUM(CAST(losses_php_grand_total AS DECIMAL(38,8))) AS l,
             count(*) AS n FROM loss_events GROUP BY 1)
SELECT b.municipality_name, b.province_name, b.psgc_code, CAST(f.l AS DOUBLE) AS total_loss_php,
       f.n AS incident_count, b.geometry_geojson
FROM b JOIN f ON {code('b.psgc_code')} = f.k
ORDER BY province_name, municipality_name
"""


def boundary_loss_rollup_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The boundary rollup joined on upper-cased province and municipality names."""
    return ops.boundary_loss_rollup(tables.loss_events(spark, tables_dir),
                                    tables.boundary_features(spark, tables_dir), "name")


BOUNDARY_LOSS_ROLLUP_BY_NAME_SQL = f"""
WITH b AS ({_BOUNDARIES_SQL}),
f AS (SELECT upper(province) AS p, upper(municipality) AS m,
             SUM(CAST(losses_php_grand_total AS DECIMAL(38,8))) AS l, count(*) AS n
      FROM loss_events GROUP BY 1, 2)
SELECT b.municipality_name, b.province_name, b.psgc_code, CAST(f.l AS DOUBLE) AS total_loss_php,
       f.n AS incident_count, b.geometry_geojson
FROM b JOIN f ON upper(b.province_name) = f.p AND upper(b.municipality_name) = f.m
ORDER BY province_name, municipality_name
"""


def boundary_map_geojson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GeoJSON Feature texts of the code-joined rollup (unusable geometry skipped)."""
    return ops.geojson_features(ops.boundary_loss_rollup(
        tables.loss_events(spark, tables_dir), tables.boundary_features(spark, tables_dir), "code",
        ordered=False))


def export_boundary_map(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Export the base map: a FeatureCollection file plus the rollup as a table.

    The stored rollup is what ``map_summary_by_place`` uses as its base map.
    """
    rollup = boundary_loss_rollup(spark, tables_dir)
    base_path = f"{out_dir.rstrip('/')}/base_map"
    rollup.write.mode("overwrite").parquet(base_path)
    base = spark.read.parquet(base_path)
    geojson = sinks.write_feature_collection(spark, ops.geojson_features(base), out_dir,
                                             "municipal_losses.geojson")
    return {"base_map": base_path, "geojson": geojson}


def export_boundary_map_file(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the boundary loss map as one GeoJSON file; return its text and number of features.

    The file replaces that of an earlier export to ``out_dir``; without one it goes to a new
    folder below the checkpoint folder.
    """
    path = sinks.write_feature_collection(
        spark, boundary_map_geojson(spark, tables_dir), out_dir or scratch_path(spark, "boundary-map"),
        "municipal_losses.geojson", order=("province_name", "municipality_name"))
    return spark.read.text(path, wholetext=True).select(
        F.col("value").alias("content"),
        F.json_array_length(F.get_json_object("value", "$.features")).cast("long").alias("feature_count"))


def map_summary_by_place(spark: SparkSession, tables_dir: str, base_map: str | None = None,
                         **params) -> DataFrame:
    """Filtered loss totals and commodity lists merged onto the base map.

    ``base_map`` is the stored rollup written by ``export_boundary_map``; it
    is computed from the tables when not given.
    """
    if base_map and base_map.endswith((".geojson", ".json")):
        base = read_base_map_geojson(spark, base_map)
    elif base_map:
        base = spark.read.parquet(base_map)
    else:
        base = ops.boundary_loss_rollup(tables.loss_events(spark, tables_dir),
                                        tables.boundary_features(spark, tables_dir), "code",
                                        ordered=False)
    return ops.map_summary(base, tables.loss_events(spark, tables_dir), LossFilter(**params))


MAP_SUMMARY_BY_PLACE_SQL = f"""
WITH base AS ({BOUNDARY_LOSS_ROLLUP_SQL.replace('ORDER BY province_name, municipality_name', '')}),
g AS (
  SELECT upper(province) AS pk, upper(municipality) AS mk,
         {xsum('losses_php_grand_total')} AS losses_php_grand_total,
         CAST(sum(farmers_affected) AS BIGINT) AS farmers_affected,
         {xsum('area_partially_damaged_ha')} AS area_partially_damaged_ha,
         {xsum('area_totally_damaged_ha')} AS area_totally_damaged_ha,
         {xsum('area_total_affected_ha')} AS area_total_affected_ha,
         {xsum('losses_php_production_cost')} AS losses_php_production_cost,
         {xsum('losses_php_farm_gate')} AS losses_php_farm_gate,
         list(DISTINCT commodity ORDER BY commodity ASC NULLS LAST) AS commodities_affected,
         true AS hit
  FROM loss_events GROUP BY 1, 2)
SELECT base.*,
  CASE WHEN hit THEN g.losses_php_grand_total ELSE 0.0 END AS losses_php_grand_total,
  CASE WHEN hit THEN g.farmers_affected ELSE 0 END AS farmers_affected,
  CASE WHEN hit THEN g.area_partially_damaged_ha ELSE 0.0 END AS area_partially_damaged_ha,
  CASE WHEN hit THEN g.area_totally_damaged_ha ELSE 0.0 END AS area_totally_damaged_ha,
  CASE WHEN hit THEN g.area_total_affected_ha ELSE 0.0 END AS area_total_affected_ha,
  CASE WHEN hit THEN g.losses_php_production_cost ELSE 0.0 END AS losses_php_production_cost,
  CASE WHEN hit THEN g.losses_php_farm_gate ELSE 0.0 END AS losses_php_farm_gate,
  CASE WHEN hit THEN g.commodities_affected ELSE CAST([] AS VARCHAR[]) END AS commodities_affected
FROM base LEFT JOIN g ON upper(base.province_name) = g.pk AND upper(base.municipality_name) = g.mk
"""


def boundaries_without_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundary features whose code no loss row carries."""
    return ops.boundaries_without_incidents(tables.boundary_features(spark, tables_dir),
                                            tables.loss_events(spark, tables_dir))


BOUNDARIES_WITHOUT_INCIDENTS_SQL = f"""
SELECT feature_no, properties.adm2_en AS province_name, properties.adm3_en AS municipality_name,
       properties.adm3_psgc AS psgc_code
FROM boundary_features b
WHERE {code('properties.adm3_psgc')} IS NULL
   OR {code('properties.adm3_psgc')} NOT IN (
        SELECT {code('psgc_code')} FROM loss_events WHERE {code('psgc_code')} IS NOT NULL)
"""


def build_place_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province-and-municipality to code lookup from boundary features."""
    features = tables.boundary_features(spark, tables_dir)
    props = {f.name for f in features.schema["properties"].dataType.fields}
    missing = {"adm2_en", "adm3_en", "adm3_psgc"} - props
    if missing:
        raise ValueError(f"boundary features lack properties: {sorted(missing)}")
    return lk.build_place_lookup(features)


BUILD_PLACE_LOOKUP_SQL = f"""
SELECT province_name, municipality_name, arg_min(psgc_code, feature_no) AS psgc_code
FROM (SELECT upper({strip('properties.adm2_en')}) AS province_name,
             upper({strip('properties.adm3_en')}) AS municipality_name,
             {strip('properties.adm3_psgc')} AS psgc_code, feature_no FROM boundary_features)
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""


def export_place_lookup(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Write the lookup as a UTF-8 CSV with header and report the counts."""
    features = tables.boundary_features(spark, tables_dir)
    lookup = build_place_lookup(spark, tables_dir)
    sinks.write_csv(lookup.coalesce(1), out_dir)
    written = spark.read.option("header", True).csv(out_dir).count()
    total = features.count()
    return {"rows": written, "duplicates_removed": total - written}


def read_base_map_geojson(spark: SparkSession, path: str) -> DataFrame:
    """An exported boundary map (FeatureCollection) as base-map rows."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("geometry", T.StringType()),
        T.StructField("properties", T.StructType([
            T.StructField("municipality_name", T.StringType()),
            T.StructField("province_name", T.StringType()),
            T.StructField("psgc_code", T.StringType()),
            T.StructField("total_loss_php", T.DoubleType()),
            T.StructField("incident_count", T.LongType())]))])))])
    doc = spark.read.schema(schema).option("multiLine", True).json(path)
    f = doc.select(F.explode("features").alias("f"))
    return f.select("f.properties.municipality_name", "f.properties.province_name",
                    "f.properties.psgc_code", "f.properties.total_loss_php",
                    "f.properties.incident_count", F.col("f.geometry").alias("geometry_geojson"))
