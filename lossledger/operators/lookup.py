"""Place-code lookup: building it, attaching it and checking it.

The lookup maps a normalised (province, municipality) pair to its
municipality code.  Both names are always part of the key because
municipality names repeat across provinces.  When a pair occurs twice the
first line (lowest line number or feature number) wins; ``min_by`` picks it
in a grouped aggregate, which is deterministic where ``dropDuplicates`` is
not.  The lookup has one row per municipality, so it is small and joins are
broadcast by the planner from its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.functions.codes import norm_code
from lossledger.functions.text import apply_aliases, norm_name, strip_ws, upper_strip


def lookup_pairs(place_codes: DataFrame, code=None) -> DataFrame:
    """(province, municipality, psgc_code) from the code file, first line winning.

    Names are stripped and upper-cased with blanks as NULL; ``code`` chooses
    the code cleaning (default: stripped only).
    """
    code_expr = strip_ws("psgc_code") if code is None else code(F.col("psgc_code"))
    rows = place_codes.select(
        norm_name("province_name").alias("province"),
        norm_name("municipality_name").alias("municipality"),
        code_expr.alias("psgc_code"), "line_no")
    return rows.groupBy("province", "municipality").agg(
        F.min_by("psgc_code", "line_no").alias("psgc_code"))


def boundary_pairs(features: DataFrame) -> DataFrame:
    """(province, municipality, psgc_code) from boundary features, first feature winning."""
    rows = features.select(
        norm_name("properties.adm2_en").alias("province"),
        norm_name("properties.adm3_en").alias("municipality"),
        norm_code("properties.adm3_psgc").alias("psgc_code"), "feature_no")
    return rows.groupBy("province", "municipality").agg(
        F.min_by("psgc_code", "feature_no").alias("psgc_code"))


def build_place_lookup(features: DataFrame) -> DataFrame:
    """The code lookup built from boundary features, ordered by names (NULLs last)."""
    rows = features.select(
        upper_strip("properties.adm2_en").alias("province_name"),
        upper_strip("properties.adm3_en").alias("municipality_name"),
        strip_ws("properties.adm3_psgc").alias("psgc_code"), "feature_no")
    firsts = rows.groupBy("province_name", "municipality_name").agg(
        F.min_by("psgc_code", "feature_no").alias("psgc_code"))
    return firsts.orderBy(F.col("province_name").asc_nulls_last(),
                          F.col("municipality_name").asc_nulls_last())


def attach_place_codes(rows: DataFrame, lookup: DataFrame | None,
                       province: str = "province", municipality: str = "municipality") -> DataFrame:
    """Left-join the lookup code on both normalised names; NULL when absent."""
    if lookup is None:
        return rows.withColumn("psgc_code", F.lit(None).cast("string"))
    lk = lookup.select(F.col("province").alias("_lp"), F.col("municipality").alias("_lm"),
                       F.col("psgc_code"))
    cond = (F.col(province) == F.col("_lp")) & (F.col(municipality) == F.col("_lm"))
    return rows.join(lk, cond, "left").drop("_lp", "_lm")


def normalised_places(rows: DataFrame, aliases: dict | None = None) -> DataFrame:
    """Province and municipality stripped, upper-cased, blank as NULL, aliases applied."""
    return rows.withColumns({
        "province": norm_name("province"),
        "municipality": apply_aliases(norm_name("municipality"), aliases),
    })


def repair_place_codes(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Keep a usable stored code; fill missing or malformed ones from the lookup."""
    keyed = events.select("report_id", "loaded_at", norm_code("psgc_code").alias("_stored"),
                          norm_name("province").alias("province"),
                          norm_name("municipality").alias("municipality"))
    joined = attach_place_codes(keyed, lookup)
    return joined.select(
        "report_id", "loaded_at",
        F.coalesce("_stored", "psgc_code").alias("psgc_code"),
        F.when(F.col("_stored").isNotNull(), "stored")
        .when(F.col("psgc_code").isNotNull(), "lookup").otherwise("none").alias("code_source"))


def unmatched_places(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Normalised loss places the lookup does not know, with reports and loss."""
    from lossledger.functions.measures import exact_sum
    places = events.select(norm_name("province").alias("province"),
                           norm_name("municipality").alias("municipality"),
                           "losses_php_grand_total").where(
        F.col("province").isNotNull() & F.col("municipality").isNotNull())
    agg = places.groupBy("province", "municipality").agg(
        F.count(F.lit(1)).alias("reports"), exact_sum("losses_php_grand_total").alias("total_loss"))
    return agg.join(lookup.select("province", "municipality"),
                    ["province", "municipality"], "left_anti")


def cross_province_name_collisions(lookup: DataFrame) -> DataFrame:
    """Municipality names found in lookup pairs of two or more provinces."""
    pairs = lookup.where(F.col("province").isNotNull() & F.col("municipality").isNotNull())
    return (
        pairs.groupBy("municipality")
        .agg(F.countDistinct("province").alias("provinces"),
             F.array_sort(F.collect_set("province")).alias("province_list"))
        .where(F.col("provinces") >= 2)
    )


def lookup_boundary_conflicts(place_codes: DataFrame, features: DataFrame) -> DataFrame:
    """Pairs missing from the lookup or the boundaries, or with different codes."""
    lk = lookup_pairs(place_codes, code=norm_code).where(
        F.col("province").isNotNull() & F.col("municipality").isNotNull()
    ).select("province", "municipality", F.col("psgc_code").alias("lookup_code"),
             F.lit(True).alias("_in_lookup"))
    bd = boundary_pairs(features).where(
        F.col("province").isNotNull() & F.col("municipality").isNotNull()
    ).select("province", "municipality", F.col("psgc_code").alias("boundary_code"),
             F.lit(True).alias("_in_boundaries"))
    both = lk.join(bd, ["province", "municipality"], "full_outer")
    status = (F.when(F.col("_in_lookup").isNull(), "missing_in_lookup")
              .when(F.col("_in_boundaries").isNull(), "missing_in_boundaries")
              .when(~F.col("lookup_code").eqNullSafe(F.col("boundary_code"))
                    | F.col("lookup_code").isNull(), "code_differs"))
    return both.select("province", "municipality", status.alias("status"),
                       "lookup_code", "boundary_code").where(F.col("status").isNotNull())


def fuzzy_place_match(sheet_rows: DataFrame, lookup: DataFrame, max_distance: int = 2) -> DataFrame:
    """Nearest lookup municipality (edit distance <= ``max_distance``) for unknown places.

    Candidates are the lookup municipalities of the same province: an
    equi-join on province, bounded by the size of one province's lookup, never
    a cross join.  ``levenshtein`` with a threshold stops early on far names.
    """
    places = sheet_rows.select(norm_name("province").alias("province"),
                               norm_name("municipality").alias("municipality")).where(
        F.col("province").isNotNull() & F.col("municipality").isNotNull()).distinct()
    lk = lookup.where(F.col("municipality").isNotNull())
    unknown = places.join(lk.select("province", "municipality"),
                          ["province", "municipality"], "left_anti")
    cand = lk.select("province", F.col("municipality").alias("_cand"), F.col("psgc_code").alias("_code"))
    dist = F.levenshtein(F.col("municipality"), F.col("_cand"), max_distance)
    scored = (unknown.join(cand, "province", "left")
              .withColumn("_d", F.when(F.col("_cand").isNotNull(), dist))
              .withColumn("_d", F.when(F.col("_d") >= 0, F.col("_d"))))
    best = scored.groupBy("province", "municipality").agg(
        F.min(F.when(F.col("_d").isNotNull(),
                     F.struct(F.col("_d"), F.col("_cand"), F.col("_code")))).alias("_b"))
    return best.select("province", "municipality", F.col("_b._cand").alias("suggestion"),
                       F.col("_b._code").alias("psgc_code"),
                       F.col("_b._d").cast("int").alias("distance"))


def place_name_variants(sheet_rows: DataFrame) -> DataFrame:
    """Raw municipality spellings behind each normalised place, for alias upkeep."""
    rows = sheet_rows.select(norm_name("province").alias("province"),
                             norm_name("municipality").alias("municipality"),
                             F.col("municipality").alias("_raw")).where(
        F.col("province").isNotNull() & F.col("municipality").isNotNull())
    return rows.groupBy("province", "municipality").agg(
        F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set("_raw")).alias("variants"))

