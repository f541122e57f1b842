"""Detect anomalous store-days, classify their causes and measure their impact on the results.

Each day is compared with its store's baseline, supplemented by regional statistics when the store
has little history. Windows are partitioned by store over distinct dates, so partition size is
bounded by the length of the calendar.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import rules
from tillhouse.functions.dates import in_calendar
from tillhouse.functions.retail import average_check
from tillhouse.operators.gathering import repartition_by_group
from tillhouse.operators.keys import deduplicate_strict
from tillhouse.operators.moments import mean_interval, pool_summaries, summarize
from tillhouse.sources.inputs import RAW_STORE_DAYS, ChainTables, read_initial_load
from tillhouse.warehouse.facts import to_fact_rows
from tillhouse.warehouse.star import Source, Star, open_star

# Causes that do not reflect real sales activity. Models should exclude only days with these causes.
DATA_QUALITY_CAUSES = ("returns", "test_transactions", "entry_error")

# A day's average check or traffic is anomalous if its log is more than this many robust standard
# deviations from the store median. The standard deviation is floored at one percent.
_DEVIATION_THRESHOLD = 5.0
_MIN_DEVIATION = 0.01
# Prior weight of the regional standard deviation, in days. It dominates for short store histories.
_REGION_DAYS = 15
# An average check below this fraction of the regional median indicates test transactions.
_TEST_CHECK_THRESHOLD = 0.03
# Maximum plausible ratios to the store median for average check and for traffic.
_IMPOSSIBLE_CHECK, _IMPOSSIBLE_TRAFFIC = 3.0, 50.0
# A level shift in average check is persistent if this many of the 14 surrounding days share it.
_PERSISTENCE_DAYS = 4


def anomalous_day_causes(spark: SparkSession, source: str) -> DataFrame:
    """List anomalous store-days and likely causes, separating data quality issues from real changes.

    Reads raw sales, because cleaning drops the days on which returns exceed sales.
    See :func:`detect_anomalous_days` for the causes.
    """
    raw = read_initial_load(spark, source)
    return detect_anomalous_days(Star.from_raw(raw), get_distinct_store_days(raw))


def get_distinct_store_days(raw: ChainTables) -> DataFrame:
    """Return deduplicated, non-null raw store-days in the calendar range, keeping negative values.

    The result is partitioned by store, so per-store baselines and windows need no further shuffle.
    """
    valid_days = (
        repartition_by_group(raw.store_days, ["store_id"])
        .dropna()
        .filter(in_calendar("sale_date"))
    )
    return to_fact_rows(deduplicate_strict(valid_days, RAW_STORE_DAYS.key))


def detect_anomalous_days(star: Star, store_days: DataFrame) -> DataFrame:
    """Detect anomalies in deduplicated store-days for the stores in ``star`` and assign a ``cause``.

    A real change either moves traffic while the average check stays normal, or shifts the average
    check for a sustained period. A data quality issue briefly decouples revenue from transactions:

    - ``test_transactions``: any number of transactions for negligible amounts.
    - ``returns``: a negative measure, or an average check below the store's normal range.
    - ``entry_error``: revenue without transactions, an implausibly high average check or
      transaction count, or a spike in transactions without matching revenue.

    ``distorted`` is true for these causes. The real changes are ``closed``, ``traffic_surge``,
    ``traffic_slump``, ``large_purchases`` and ``check_shift``, a level shift shared by neighbouring
    days. ``check_ratio`` and ``traffic_ratio`` are relative to the store's median trading day.
    """
    ratios = {
        "check_ratio": F.expr("aov / exp(usual_check)"),
        "traffic_ratio": F.expr("transactions / exp(usual_traffic)"),
    }
    # Widen the threshold on low-traffic days, as a mean of fewer transactions has higher variance.
    low_traffic_factor = "sqrt(greatest(exp(usual_traffic - ln_traffic), 1))"
    anomaly_flags = {
        "odd_check": F.expr(
            f"abs(ln_check - usual_check) > check_reach * {low_traffic_factor}"
        ),
        "odd_traffic": F.expr("abs(ln_traffic - usual_traffic) > traffic_reach"),
    }
    similar_day_count = "size(filter(nearby, day -> abs(day - ln_check) < abs(ln_check - usual_check) / 2))"
    cause_sql = f"""CASE
        WHEN revenue < 0 OR transactions < 0 THEN 'returns'
        WHEN transactions = 0 THEN IF(revenue = 0, 'closed', 'entry_error')
        WHEN revenue = 0 THEN IF(traffic_ratio > 0.1, 'returns', 'test_transactions')
        WHEN traffic_ratio > {_IMPOSSIBLE_TRAFFIC} THEN 'entry_error'
        WHEN token THEN 'test_transactions'
        WHEN odd_check AND {similar_day_count} >= {_PERSISTENCE_DAYS} THEN 'check_shift'
        WHEN odd_check AND check_ratio > {_IMPOSSIBLE_CHECK} THEN 'entry_error'
        WHEN odd_check AND check_ratio > 1 THEN 'large_purchases'
        WHEN odd_traffic AND traffic_ratio > 1 THEN
            IF(odd_check AND check_ratio < 1 / sqrt(traffic_ratio), 'entry_error', 'traffic_surge')
        WHEN odd_check THEN 'returns'
        WHEN odd_traffic THEN 'traffic_slump' END AS cause"""
    return (
        _with_store_baselines(_with_regional_baselines(star, store_days))
        .withColumns(ratios | anomaly_flags)
        .selectExpr(
            "store_id",
            "date_id",
            "region",
            "revenue",
            "transactions",
            *ratios,
            cause_sql,
        )
        .filter("cause IS NOT NULL")
        .withColumn("distorted", F.col("cause").isin(*DATA_QUALITY_CAUSES))
    )


def aov_ci_without_outliers(
    spark: SparkSession, source: Source, ranges: float = 1.5
) -> DataFrame:
    """Return regional mean AOV with and without outliers, and a confidence interval for the latter.

    An outlier lies more than ``ranges`` interquartile ranges outside its own store's quartiles.
    """
    star = open_star(spark, source)
    quartiles = F.percentile("aov", [0.25, 0.75]).over(Window.partitionBy("store_id"))
    iqr_margin = f"{ranges}D * (q[1] - q[0])"
    inlier_aov = (
        f"IF(aov BETWEEN q[0] - {iqr_margin} AND q[1] + {iqr_margin}, aov, NULL)"
    )
    store_stats = (
        star.window()
        .filter("transactions > 0")
        .withColumn("q", quartiles)
        .withColumn("kept", F.expr(inlier_aov))
        .groupBy("store_id")
        .agg(summarize("aov").alias("every"), summarize("kept").alias("inliers"))
    )
    by_region = star.with_store(store_stats).groupBy("region")
    ci_columns = mean_interval("inliers", rules.Z_95)
    return (
        by_region.agg(
            pool_summaries("every").alias("every"),
            pool_summaries("inliers").alias("inliers"),
        )
        .withColumns(ci_columns)
        .selectExpr(
            "region",
            "every.n - inliers.n AS outliers",
            "inliers.n AS kept",
            "every.mean AS avg_check_all",
            "inliers.mean AS avg_check",
            "ci_lower",
            "ci_upper",
        )
    )


def _with_regional_baselines(star: Star, store_days: DataFrame) -> DataFrame:
    """Add the region, its median per-store deviations and the test transaction flag ``token``."""
    days = store_days.select("store_id", "date_id", "revenue", "transactions")
    days = days.withColumn("aov", average_check("revenue", "transactions"))
    quartiles = [0.25, 0.5, 0.75]
    store_stats = (
        days.filter("revenue > 0 AND transactions > 0")
        .groupBy("store_id")
        .agg(
            F.percentile(F.ln("aov"), quartiles).alias("check"),
            F.percentile(F.ln("transactions"), quartiles).alias("traffic"),
            F.count("*").alias("days"),
        )
    )

    def weighted_median(expr: str, alias: str) -> Column:
        # Round to limit the distinct values that percentile buffers, regardless of region size.
        return F.expr(f"percentile(round({expr}, 3), 0.5, days) AS {alias}")

    # The interquartile range of a normal distribution is 1.349 standard deviations.
    region_stats = (
        star.with_store(store_stats)
        .groupBy("region")
        .agg(
            weighted_median("check[1]", "region_check"),
            weighted_median("(check[2] - check[0]) / 1.349", "region_check_deviation"),
            weighted_median(
                "(traffic[2] - traffic[0]) / 1.349", "region_traffic_deviation"
            ),
        )
    )
    region_stats = star.regions.select("region").join(region_stats, "region", "left")
    baselines = star.join_by_region(
        star.stores.select("store_id", "region"), region_stats
    )
    is_test_day = F.expr(f"aov < {_TEST_CHECK_THRESHOLD} * exp(region_check)")
    return days.join(baselines, "store_id").withColumn("token", is_test_day)


def _with_store_baselines(days: DataFrame) -> DataFrame:
    """Add each store's median log check and traffic, anomaly thresholds and neighbouring log checks.

    Days flagged as test transactions are excluded so that they cannot skew their own baseline.
    """
    window = Window.partitionBy("store_id").orderBy("date_id")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_trading_day = F.expr("revenue > 0 AND transactions > 0 AND NOT token")
    log_columns, medians, thresholds = {}, {}, {}
    for name, measure in (("check", "aov"), ("traffic", "transactions")):
        value = F.col(f"ln_{name}")
        log_columns[f"ln_{name}"] = F.when(is_trading_day, F.ln(measure))
        medians[f"usual_{name}"] = F.percentile(value, 0.5).over(full_window)
        # The median absolute deviation of a normal distribution is 0.6745 standard deviations.
        store_std = (
            F.percentile(F.abs(value - F.col(f"usual_{name}")), 0.5).over(full_window)
            / 0.6745
        )
        day_count = F.count(value).over(full_window)
        weighted_sum = day_count * store_std + _REGION_DAYS * F.col(
            f"region_{name}_deviation"
        )
        pooled_std = F.greatest(
            weighted_sum / (day_count + _REGION_DAYS), F.lit(_MIN_DEVIATION)
        )
        thresholds[f"{name}_reach"] = _DEVIATION_THRESHOLD * pooled_std
    nearby_checks = F.array(
        *(F.lead("ln_check", offset).over(window) for offset in range(-7, 8) if offset)
    )
    return (
        days.withColumns(log_columns)
        .withColumns(medians | {"nearby": nearby_checks})
        .withColumns(thresholds)
    )
