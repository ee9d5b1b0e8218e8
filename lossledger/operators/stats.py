"""Statistics over loss rows: sketches, exact robust scores, fits and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossledger.functions.measures import sum_measure_decimal
from lossledger.functions.text import upper_strip
from lossledger.session import stored

LOSS = "losses_php_grand_total"


def approx_distinct_storms(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct named disasters per province.

    The sketch is mergeable across tasks, so its memory is fixed per province
    whatever the number of reports; at ``rsd`` 1% a 5% error is five
    standard deviations, and small counts come from linear counting, which is
    exact unless two names share a register.
    """
    rows = events.select(upper_strip("province").alias("province"),
                         upper_strip("disaster_name").alias("name")).where(
        F.col("province").isNotNull())
    return rows.groupBy("province").agg(
        F.approx_count_distinct("name", rsd).cast("bigint").alias("storms"))


def approx_loss_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of grand total loss per commodity.

    ``percentile_approx`` keeps a bounded quantile summary per group; every
    answer is a value of the group with rank error at most n / accuracy.
    """
    rows = events.where(F.col("commodity").isNotNull() & F.col(LOSS).isNotNull())
    q = F.percentile_approx(LOSS, [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("commodity").agg(F.count(F.lit(1)).alias("reports"), q.alias("_q")).select(
        "commodity", "reports", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def top_reported_places(events: DataFrame, top: int = 20) -> DataFrame:
    """The most frequently reported (province, municipality) pairs with their counts.

    Counts per place are an aggregate bounded by the number of places, so
    they are computed exactly (partial aggregation per task, one shuffle)
    and the top ``top`` are taken with a deterministic tie-break.
    """
    rows = events.select(upper_strip("province").alias("province"),
                         upper_strip("municipality").alias("municipality")).where(
        F.col("province").isNotNull() & F.col("municipality").isNotNull())
    counts = rows.groupBy("province", "municipality").agg(F.count(F.lit(1)).alias("reports"))
    return counts.orderBy(F.col("reports").desc(), "province", "municipality").limit(top)


def median_of_counts(counts: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``key``, from rows that say how often (``n``) a value occurs.

    Values are first counted in steps of half a percent, whose number is
    bounded whatever the data.  The running count over the steps tells which
    one holds the middle; only the values of that step are ordered.  An even
    count averages the two middle values.  Result: key, median.
    """
    v = F.col(value)
    step = F.signum(v) * F.rint(F.log1p(F.abs(v)) * 200)
    counts = counts.select(key, v.alias("_v"), "n", step.alias("_step"))
    group = Window.partitionBy(key)
    steps = counts.groupBy(key, "_step").agg(F.sum("n").alias("_held")).select(
        key, "_step", F.sum("_held").over(group).alias("_all"),
        (F.sum("_held").over(group.orderBy("_step")) - F.col("_held")).alias("_before"), "_held")
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = steps.where((F.col("_before") < high) & (F.col("_before") + F.col("_held") >= low))
    within = Window.partitionBy(key, "_step").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.join(middle, [key, "_step"]).withColumn("_upto", F.col("_before") + F.sum("n").over(within))
    return ranked.where((F.col("_upto") - F.col("n") < high) & (F.col("_upto") >= low)).groupBy(key).agg(
        (F.min("_v") + (F.max("_v") - F.min("_v")) * 0.5).alias("median"))


def loss_anomaly_scores(events: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Rows whose loss is far from their commodity's median by robust z-score.

    score = (x - median) / (1.4826 * MAD); commodities with MAD 0 are skipped.
    Loss rows are read twice: to count their values, from which both medians
    come, and to score them.
    """
    rows = events.where(F.col("commodity").isNotNull() & F.col(LOSS).isNotNull()).select(
        "report_id", "loaded_at", "commodity", LOSS)
    counts = stored(rows.groupBy("commodity", LOSS).agg(F.count(F.lit(1)).alias("n")), "loss-counts")
    medians = stored(median_of_counts(counts, "commodity", LOSS), "loss-medians")
    off = counts.join(medians, "commodity").select("commodity", "n", F.abs(F.col(LOSS) - F.col("median")).alias("off"))
    spread = median_of_counts(off, "commodity", "off").withColumnRenamed("median", "mad")
    centre = stored(medians.join(spread, "commodity").where("mad != 0"), "loss-spreads")
    scored = rows.join(centre, "commodity").withColumn(
        "score", (F.col(LOSS) - F.col("median")) / (F.lit(1.4826) * F.col("mad")))
    return scored.where(F.abs("score") > threshold).select(
        "report_id", "loaded_at", "commodity", LOSS, "score")


def loss_area_regression(events: DataFrame) -> DataFrame:
    """Least-squares line loss = intercept + slope * area per commodity.

    The regression aggregates are algebraic (sums and co-moments), so they
    combine across tasks with constant memory per commodity.
    """
    y, x = F.col(LOSS), F.col("area_total_affected_ha")
    rows = events.where(F.col("commodity").isNotNull() & x.isNotNull() & y.isNotNull())
    fit = rows.groupBy("commodity").agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"), F.regr_r2(y, x).alias("r2"),
        F.var_pop(x).alias("_vx"))
    return fit.where((F.col("n") >= 2) & (F.col("_vx") > 0)).select(
        "commodity", "n", "slope", "intercept", "r2")


def province_loss_forecast(events: DataFrame, min_years: int = 3) -> DataFrame:
    """Next year's loss per province from a linear trend of past yearly totals.

    Yearly totals are exact sums per (province, year); the trend is fitted
    with the regression aggregates over those few rows per province.  The
    forecast is floored at 0; provinces with fewer than ``min_years`` years
    of history get the mean of their years instead of a trend.
    """
    yearly = (events.select(upper_strip("province").alias("province"),
                            F.year("event_date_start").alias("year"), LOSS)
              .where(F.col("province").isNotNull() & F.col("year").isNotNull())
              .groupBy("province", "year")
              .agg(F.coalesce(sum_measure_decimal(LOSS), F.lit(0)).cast("double").alias("total")))
    fit = yearly.groupBy("province").agg(
        F.count(F.lit(1)).alias("years_used"), F.max("year").alias("last_year"),
        F.regr_slope("total", "year").alias("slope"),
        F.regr_intercept("total", "year").alias("intercept"),
        F.avg("total").alias("mean_loss"),
        F.max_by("total", "year").alias("last_year_loss"))
    nxt = F.col("last_year") + 1
    trend = F.col("intercept") + F.col("slope") * nxt
    use_trend = (F.col("years_used") >= min_years) & F.col("slope").isNotNull()
    return fit.select(
        "province", "years_used", "last_year", "last_year_loss",
        nxt.cast("int").alias("forecast_year"),
        F.greatest(F.lit(0.0), F.when(use_trend, trend).otherwise(F.col("mean_loss")))
        .alias("forecast_loss"),
        F.when(use_trend, "linear_trend").otherwise("mean").alias("method"),
        "slope", "intercept")


def audit_sample(events: DataFrame, per_province: int = 25, seed: int = 7,
                 oversample: float = 4.0) -> DataFrame:
    """A reproducible stratified random sample of loss rows per province.

    Each row gets a uniform number from a hash of its identity and the seed
    (stable across retries and partitioning).  A province of n rows keeps
    rows under a threshold of ``oversample * k / n`` first, so only about 4k
    candidates per province reach the ranking window, however large the
    province; the k smallest of those form the sample.  ``sample_weight`` is
    the number of rows each sampled row stands for.
    """
    prov = upper_strip("province")
    u = (F.xxhash64("report_id", "loaded_at", "source_file", F.lit(seed)).bitwiseAND(
        F.lit((1 << 53) - 1)) / float(1 << 53))
    rows = events.withColumns({"_prov": prov, "_u": u})
    # Stored, the sizes have a measured size: they are broadcast and no loss row is shuffled for them.
    sizes = stored(rows.groupBy("_prov").agg(F.count(F.lit(1)).alias("_n")), "province-sizes")
    cand = rows.join(sizes, "_prov").where(
        F.col("_u") < F.least(F.lit(1.0), F.lit(oversample * per_province) / F.col("_n")))
    ranked = cand.withColumn("sample_rank", F.row_number().over(
        Window.partitionBy("_prov").orderBy("_u", "report_id", "loaded_at")))
    picked = ranked.where(F.col("sample_rank") <= per_province)
    taken = F.count(F.lit(1)).over(Window.partitionBy("_prov"))
    return picked.select(
        F.col("_prov").alias("province"), "sample_rank", "report_id", "loaded_at", "source_file",
        "municipality", "event_date_start", "disaster_name", "commodity", LOSS,
        (F.col("_n") / taken).alias("sample_weight"))
