"""Boundary rollups, the GeoJSON base map and the filtered map summary.

Geometry is carried as GeoJSON text and never computed on.  Loss rows are
aggregated to one row per join key *before* they meet the boundaries, so
polygons (a few kB each) are joined once per boundary instead of being
shuffled once per loss row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.functions.codes import norm_code
from lossledger.functions.measures import sum_measure_decimal
from lossledger.operators.events import SEVEN_MEASURES, municipality_loss_totals
from lossledger.operators.filters import LossFilter

ROLLUP_COLUMNS = ["municipality_name", "province_name", "psgc_code", "total_loss_php",
                  "incident_count", "geometry_geojson"]


def boundaries(features: DataFrame) -> DataFrame:
    """Distinct boundaries (names, code, geometry as stored); exact duplicates merge."""
    return features.select(
        F.col("properties.adm3_en").alias("municipality_name"),
        F.col("properties.adm2_en").alias("province_name"),
        F.col("properties.adm3_psgc").alias("psgc_code"),
        F.col("geometry").alias("geometry_geojson"),
    ).distinct()


def boundary_loss_rollup(events: DataFrame, features: DataFrame, join_on: str = "code",
                         ordered: bool = True) -> DataFrame:
    """Total loss and incident count per boundary with at least one matched loss row.

    ``join_on='code'`` matches normalised municipality codes; ``'name'``
    matches upper-cased (untrimmed) province and municipality names.  The
    choice is made per call, never per row.  ``ordered=False`` skips the
    final sort by names when the rollup only feeds another job.
    """
    b = boundaries(features)
    if join_on == "code":
        facts = events.select(norm_code("psgc_code").alias("_k1"), F.lit(1).alias("_k2"),
                              "losses_php_grand_total").where(F.col("_k1").isNotNull())
        keyed = b.withColumns({"_k1": norm_code("psgc_code"), "_k2": F.lit(1)})
    elif join_on == "name":
        facts = events.select(F.upper("province").alias("_k1"), F.upper("municipality").alias("_k2"),
                              "losses_php_grand_total")
        keyed = b.withColumns({"_k1": F.upper("province_name"), "_k2": F.upper("municipality_name")})
    else:
        raise ValueError(f"join_on must be 'code' or 'name', got {join_on!r}")
    per_key = facts.groupBy("_k1", "_k2").agg(
        sum_measure_decimal("losses_php_grand_total").alias("_loss"),
        F.count(F.lit(1)).alias("incident_count"))
    joined = keyed.join(per_key, ["_k1", "_k2"], "inner")
    rollup = joined.select("municipality_name", "province_name", "psgc_code",
                           F.col("_loss").cast("double").alias("total_loss_php"), "incident_count",
                           "geometry_geojson")
    if not ordered:
        return rollup
    return rollup.orderBy(F.col("province_name").asc_nulls_last(),
                          F.col("municipality_name").asc_nulls_last())


def geojson_features(rollup: DataFrame) -> DataFrame:
    """One GeoJSON Feature text per rollup row with a geometry that parses as JSON.

    The geometry text is validated with ``try_parse_json`` and then embedded
    as is; properties are serialised by ``to_json`` keeping NULLs (never NaN).
    """
    props = F.to_json(F.struct(
        "municipality_name", "province_name", "psgc_code",
        F.when(~F.isnan("total_loss_php"), F.col("total_loss_php")).alias("total_loss_php"),
        "incident_count"), {"ignoreNullFields": "false"})
    usable = rollup.where(F.col("geometry_geojson").isNotNull()
                          & F.try_parse_json("geometry_geojson").isNotNull())
    feature = F.concat(F.lit('{"type":"Feature","geometry":'), F.col("geometry_geojson"),
                       F.lit(',"properties":'), props, F.lit("}"))
    return usable.select("municipality_name", "province_name", "psgc_code", feature.alias("feature"))


def map_summary(base_map: DataFrame, events: DataFrame, flt: LossFilter | None = None) -> DataFrame:
    """Filtered loss totals and commodity lists merged onto the base map.

    Base rows without matching losses get zeros and an empty list; a matched
    group whose sum is NULL keeps the NULL.  ``total_loss_php`` and
    ``incident_count`` are the unfiltered base-map figures.
    """
    flt = flt or LossFilter()
    base = base_map
    if flt.province:
        base = base.where(F.upper("province_name") == F.upper(F.lit(flt.province)))
    if flt.municipality:
        base = base.where(F.upper("municipality_name") == F.upper(F.lit(flt.municipality)))
    facts = flt.apply(events)
    grouped = municipality_loss_totals(facts, "_pk", "_mk").withColumn("_hit", F.lit(True))
    keyed = base.withColumns({"_pk": F.upper("province_name"), "_mk": F.upper("municipality_name")})
    joined = keyed.join(grouped, ["_pk", "_mk"], "left")
    hit = F.col("_hit").isNotNull()
    filled = {c: F.when(hit, F.col(c)).otherwise(F.lit(0).cast("bigint" if c == "farmers_affected"
                                                              else "double"))
              for c in SEVEN_MEASURES}
    filled["commodities_affected"] = F.when(hit, F.col("commodities_affected")).otherwise(
        F.array().cast("array<string>"))
    return joined.withColumns(filled).select(*ROLLUP_COLUMNS, *SEVEN_MEASURES, "commodities_affected")


def boundaries_without_incidents(features: DataFrame, events: DataFrame) -> DataFrame:
    """Boundary features whose normalised code no loss row carries."""
    codes = events.select(norm_code("psgc_code").alias("_c")).where(F.col("_c").isNotNull()).distinct()
    f = features.select("feature_no", F.col("properties.adm2_en").alias("province_name"),
                        F.col("properties.adm3_en").alias("municipality_name"),
                        F.col("properties.adm3_psgc").alias("psgc_code"),
                        norm_code("properties.adm3_psgc").alias("_c"))
    return f.join(codes, "_c", "left_anti").drop("_c")
