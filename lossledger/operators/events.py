"""Event-level queries: filtered loss rows with registry figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger import schemas as S
from lossledger.functions.measures import exact_sum, sum_measure_decimal
from lossledger.operators.filters import LossFilter, check_limit
from lossledger.operators.registry import (attach_registry, farmer_share, municipality_summary,
                                           province_summary)
from lossledger.session import stored

REGISTRY_COLUMNS = ["registered_rice_farmers", "total_declared_rice_area_ha",
                    "percentage_farmers_affected"]
SEVEN_MEASURES = [
    "losses_php_grand_total", "farmers_affected", "area_partially_damaged_ha",
    "area_totally_damaged_ha", "area_total_affected_ha", "losses_php_production_cost",
    "losses_php_farm_gate",
]


def event_farmer_share(events: DataFrame, registry: DataFrame | None) -> DataFrame:
    """Every loss row with registered farmers and the share of them affected."""
    joined = attach_registry(events.select(S.LOSS_EVENT_COLUMNS), registry, "int", store=True)
    return joined.withColumn("percentage_farmers_affected", farmer_share())


def event_details(events: DataFrame, registry: DataFrame | None,
                  flt: LossFilter | None = None, limit: int | None = None) -> DataFrame:
    """Latest filtered loss rows with registry figures (newest start first)."""
    limit = check_limit(limit, 10_000, 50_000)
    flt = flt or LossFilter()
    rows = flt.apply(events.select(S.LOSS_EVENT_COLUMNS))
    order = [F.col("event_date_start").desc_nulls_last(), F.col("province").asc_nulls_last(),
             F.col("municipality").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in rows.columns
              if c not in ("event_date_start", "province", "municipality")]
    # Registry figures depend on the place alone, so they cannot change which rows come first.
    top = rows.orderBy(*order).limit(limit)
    return attach_registry(top, registry, "int").withColumn(
        "percentage_farmers_affected", farmer_share()).orderBy(*order)


def top_loss_events(events: DataFrame, registry: DataFrame | None,
                    flt: LossFilter | None = None, limit: int | None = None) -> DataFrame:
    """Legacy top-k loss rows by grand total with zero-filled numbers."""
    limit = check_limit(limit, 100, 5_000)
    flt = flt or LossFilter(date_mode="start", year_mode="start")
    rows = flt.apply(events.select(S.LOSS_EVENT_COLUMNS))
    order = [F.col("losses_php_grand_total").desc_nulls_last(),
             *[F.col(c).asc_nulls_last() for c in rows.columns if c != "losses_php_grand_total"]]
    top = attach_registry(rows.orderBy(*order).limit(limit), registry, "bigint").withColumn(
        "percentage_farmers_affected", farmer_share(otherwise=0.0)).orderBy(*order)
    zero_fill = ["area_partially_damaged_ha", "area_totally_damaged_ha", "area_total_affected_ha",
                 "volume_loss_mt", "losses_php_production_cost", "losses_php_farm_gate",
                 "losses_php_grand_total", "total_declared_rice_area_ha"]
    return top.withColumns(
        {**{c: F.coalesce(F.col(c), F.lit(0.0)) for c in zero_fill},
         "farmers_affected": F.coalesce("farmers_affected", F.lit(0).cast("bigint")),
         "registered_rice_farmers": F.coalesce("registered_rice_farmers",
                                               F.lit(0).cast("bigint"))})


def province_category_totals(events: DataFrame, registry: DataFrame | None) -> DataFrame:
    """Losses, farmers and events of every province and category with registry share."""
    agg = events.groupBy("province", "disaster_category").agg(
        exact_sum("losses_php_grand_total").alias("total_losses_php"),
        F.sum("farmers_affected").alias("total_farmers_affected"),
        F.count(F.lit(1)).alias("number_of_events"),
    )
    if registry is None:
        joined = agg.select("*", F.lit(None).cast("bigint").alias("total_registered_farmers"),
                            F.lit(None).cast("double").alias("total_rice_area"))
    else:
        joined = agg.join(province_summary(registry), "province", "left")
    return joined.select(
        "province", "disaster_category",
        F.coalesce("total_losses_php", F.lit(0.0)).alias("total_losses_php"),
        F.coalesce("total_farmers_affected", F.lit(0).cast("bigint")).alias("total_farmers_affected"),
        F.coalesce("total_registered_farmers", F.lit(0).cast("bigint"))
        .alias("total_registered_farmers"),
        F.coalesce(F.try_divide(F.col("total_farmers_affected").cast("double"),
                                F.nullif(F.col("total_registered_farmers"), F.lit(0))) * 100,
                   F.lit(0.0)).alias("pct_farmers_affected"),
        F.coalesce("number_of_events", F.lit(0).cast("bigint")).alias("number_of_events"),
        F.coalesce("total_rice_area", F.lit(0.0)).alias("total_rice_area"),
    )


def province_category_impact(events: DataFrame, registry: DataFrame | None,
                             limit: int = 1000) -> DataFrame:
    """The provinces and categories with the largest losses."""
    out = province_category_totals(events, registry)
    return out.orderBy(F.col("total_losses_php").desc(), F.col("province").asc_nulls_last(),
                       F.col("disaster_category").asc_nulls_last()).limit(limit)


def municipality_loss_totals(events: DataFrame, province: str = "province",
                             municipality: str = "municipality") -> DataFrame:
    """Seven measure sums and sorted distinct commodities per municipality.

    Grouping is on upper-cased names without trimming; ``province`` and
    ``municipality`` name the result's place columns.  Rows are summed per
    place and commodity first, so that lists are only collected from one row
    per commodity.  The list keeps a NULL commodity (sorted last), as a field
    of a struct, which ``collect_list`` would drop by itself.
    """
    places = F.upper("province").alias(province), F.upper("municipality").alias(municipality)
    per_commodity = events.groupBy(*places, "commodity").agg(*[
        (F.sum(c) if c == "farmers_affected" else sum_measure_decimal(c)).alias(c) for c in SEVEN_MEASURES])
    sums = [F.sum(c).cast("bigint" if c == "farmers_affected" else "double").alias(c) for c in SEVEN_MEASURES]
    commodities = F.array_sort(F.transform(F.collect_list(F.struct("commodity")),
                                           lambda s: s["commodity"]))
    return per_commodity.groupBy(province, municipality).agg(*sums, commodities.alias("commodities_affected"))


def farmers_exceeding_registry(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Loss rows reporting more affected farmers than the municipality registered."""
    summary = stored(municipality_summary(registry, "bigint").select(
        "_pk", "_mk", F.col("registered_rice_farmers").alias("registered")), "registry-summary")
    keyed = events.select("report_id", "loaded_at", "province", "municipality", "farmers_affected",
                          F.upper("province").alias("_pk"), F.upper("municipality").alias("_mk"))
    return (
        keyed.join(summary, ["_pk", "_mk"], "inner")
        .where((F.col("registered") > 0) & (F.col("farmers_affected") > F.col("registered")))
        .select("report_id", "loaded_at", "province", "municipality", "farmers_affected",
                "registered", (F.col("farmers_affected") / F.col("registered")).alias("ratio"))
    )


def json_safe_records(events: DataFrame, key: str = "report_id") -> DataFrame:
    """Each row as a client-safe JSON object text.

    Dates become ISO 'yyyy-MM-dd' strings, timestamps ISO-8601 in UTC, and
    NULL, NaN or infinite doubles become JSON null (``to_json`` alone would
    write "NaN").  Serialisation is a JVM expression, no Python per row.
    """
    fields = []
    for f in events.schema.fields:
        c = F.col(f.name)
        t = f.dataType.typeName()
        if t == "double" or t == "float":
            c = F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)
        elif t == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        elif t == "timestamp":
            c = F.date_format(F.to_utc_timestamp(c, F.current_timezone()),
                              "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        fields.append(c.alias(f.name))
    record = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return events.select(F.col(key), record.alias("record"))


def storm_farmer_impact(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Per named disaster: affected farmers against the registry of the places it hit.

    Registered farmers are summed once per distinct hit municipality (on the
    upper-cased names the registry join uses), so a storm reported many times
    in one place does not multiply that place's registry.
    """
    from lossledger.functions.text import upper_strip

    rows = events.select(F.nullif(upper_strip("disaster_name"), F.lit("")).alias("disaster_name"),
                         F.upper("province").alias("_pk"), F.upper("municipality").alias("_mk"),
                         "farmers_affected").where(F.col("disaster_name").isNotNull())
    per_storm = rows.groupBy("disaster_name").agg(
        F.count(F.lit(1)).alias("reports"), F.sum("farmers_affected").alias("farmers_affected"))
    places = rows.select("disaster_name", "_pk", "_mk").distinct()
    summary = municipality_summary(registry, "bigint")
    reg = places.join(summary, ["_pk", "_mk"], "left").groupBy("disaster_name").agg(
        F.count(F.lit(1)).alias("places_hit"),
        F.count("registered_rice_farmers").alias("places_in_registry"),
        F.sum("registered_rice_farmers").alias("registered_farmers"))
    out = per_storm.join(reg, "disaster_name")
    return out.select(
        "disaster_name", "reports", "places_hit", "places_in_registry", "farmers_affected",
        "registered_farmers",
        F.when(F.col("registered_farmers") > 0,
               F.round(F.col("farmers_affected") / F.col("registered_farmers") * 100, 2))
        .alias("pct_registered_affected"))
