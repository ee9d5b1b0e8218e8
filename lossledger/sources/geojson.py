"""GeoJSON boundary files as boundary-feature DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Property names of the boundary files: province, municipality and code.
PROVINCE_PROPERTY = "adm2_en"
MUNICIPALITY_PROPERTY = "adm3_en"
CODE_PROPERTY = "adm3_psgc"

_COLLECTION = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("geometry", T.StringType()),
        T.StructField("geom", T.StringType()),
    ]))),
])


def read_boundary_features(spark: SparkSession, path: str,
                           province_prop: str = PROVINCE_PROPERTY,
                           municipality_prop: str = MUNICIPALITY_PROPERTY,
                           code_prop: str = CODE_PROPERTY) -> DataFrame:
    """Features of FeatureCollection files with their position, names, code and geometry.

    The geometry is kept as its GeoJSON text (declared as a string, the JSON
    reader keeps the object's raw text); a ``geom`` member is accepted where
    ``geometry`` is absent.  Raises if a configured property appears in no
    feature.
    """
    doc = spark.read.schema(_COLLECTION).option("multiLine", True).json(path)
    feats = doc.select(F.posexplode("features").alias("_pos", "f")).select(
        (F.col("_pos") + 1).cast("long").alias("feature_no"),
        F.struct(F.col("f.properties")[province_prop].alias("adm2_en"),
                 F.col("f.properties")[municipality_prop].alias("adm3_en"),
                 F.col("f.properties")[code_prop].alias("adm3_psgc")).alias("properties"),
        F.coalesce("f.geometry", "f.geom").alias("geometry"),
        F.col("f.properties").alias("_props"))
    keys = feats.select(F.explode(F.map_keys("_props")).alias("k")).distinct()
    found = {r["k"] for r in keys.where(F.col("k").isin(
        province_prop, municipality_prop, code_prop)).collect()}
    missing = {province_prop, municipality_prop, code_prop} - found
    if missing:
        raise ValueError(f"features lack properties: {sorted(missing)}")
    return feats.drop("_props")
