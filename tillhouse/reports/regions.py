"""Reports that compare regions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.functions.dates import previous_month_value
from tillhouse.functions.retail import average_check, revenue_effects
from tillhouse.operators.ordering import top_and_bottom_k, with_rank
from tillhouse.warehouse.marts import aov_intervals, region_months, region_totals
from tillhouse.warehouse.star import Source, Star, open_star, sum_columns

_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# A quantile's rank error is at most the region's row count divided by this value.
_QUANTILE_ACCURACY = 2000
# HyperLogLog sketches with 2**14 buckets estimate a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14
# Exactly 52 weeks, so year-over-year comparisons use the same weekday.
_TRADING_YEAR_DAYS = 364


def kpi_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return chain-wide revenue and transactions for the reporting window, with its date range."""
    star = open_star(spark, source)
    return star.store_summary.agg(
        F.lit(star.anchor).cast("date").alias("anchor_date"),
        F.lit(star.anchor and star.window_start).cast("date").alias("window_start"),
        F.sum("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
        *sum_columns("total_transactions"),
    )


def aov_top_bottom_regions(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the top and bottom ``k`` regions by average order value, with confidence intervals."""
    intervals = aov_intervals(open_star(spark, source).store_summary)
    region_aov = intervals.select("region", "avg_check", "ci_lower", "ci_upper")
    return top_and_bottom_k(region_aov, "avg_check", "region", k)


def traffic_versus_check(star: Star) -> DataFrame:
    """Return traffic, average check and share of chain revenue for each region with transactions."""
    regions = materialize(region_totals(star))
    chain_revenue = regions.agg(F.sum("total_revenue").cast("double")).scalar()
    return regions.filter("total_transactions > 0").select(
        "region",
        "total_transactions",
        "avg_check",
        F.col("total_revenue").cast("decimal(22,2)"),
        F.try_divide("total_revenue", chain_revenue).alias("revenue_share"),
        F.lit(star.anchor).cast("date").alias("anchor_date"),
    )


def region_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compare regions on reporting window totals normalised by population, income and store-days."""
    star = open_star(spark, source)
    totals = star.store_summary.groupBy("region").agg(
        F.count("*").alias("stores"),
        *sum_columns("store_days", "total_revenue", "total_transactions"),
    )
    totals = totals.withColumn(
        "avg_check", average_check("total_revenue", "total_transactions")
    )
    scorecard = star.with_region(totals).selectExpr(
        "region",
        "region_group",
        "stores",
        "CAST(total_revenue AS decimal(22,2))",
        "double(total_revenue) / store_days AS revenue_per_day",
        # Whole cents are exact as doubles, so equal per-capita amounts get the same rank.
        "double(total_revenue * 100) / (population * 100D) AS revenue_per_capita",
        "total_transactions / population AS transactions_per_capita",
        "try_divide(avg_check, avg_income) AS check_to_income",
    )
    rankings = {
        "revenue_rank": "total_revenue",
        "per_capita_rank": "revenue_per_capita",
    }
    for rank_col, measure in rankings.items():
        scorecard = with_rank(scorecard, [F.desc(measure)], rank_col)
    return scorecard.withColumns(
        {rank_col: F.col(rank_col).cast("int") for rank_col in rankings}
    )


def region_month_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose regional month-over-month revenue change into traffic and average check effects."""
    months = region_months(open_star(spark, source).store_months())
    months = months.withColumn(
        "avg_check", average_check("total_revenue", "total_transactions")
    )
    lag_columns = {
        "last_revenue": previous_month_value("total_revenue", ["region"]),
        "last_transactions": previous_month_value("total_transactions", ["region"]),
        "last_check": previous_month_value("avg_check", ["region"]),
    }
    effects = revenue_effects(
        "total_transactions", "avg_check", "last_transactions", "last_check"
    )
    revenue_change = (
        "CAST(total_revenue - last_revenue AS decimal(18,2)) AS revenue_change"
    )
    return (
        months.withColumns(lag_columns)
        .filter("last_revenue IS NOT NULL")
        .withColumns(effects)
        .selectExpr("region", "sales_month", revenue_change, *effects)
    )


def like_for_like_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return each region's total and like-for-like year-over-year growth for the reporting window.

    Store openings and closures affect total growth. Like-for-like growth includes only days on
    which a store had revenue in both years, isolating the performance of existing stores.
    """
    star = open_star(spark, source)
    year_offset = timedelta(_TRADING_YEAR_DAYS)
    start = star.window_start
    prior_end = start + timedelta(star.window_days) - year_offset
    in_current_period = (
        f"date_id >= DATE '{start}' AND sales_month >= DATE '{start.replace(day=1)}'"
    )
    in_prior_period = (
        f"date_id <= DATE '{prior_end}' AND sales_month <= DATE '{prior_end}'"
    )
    # Read both periods in one scan, shifting prior-year dates to align with the current period.
    stack_sql = f"""stack(2, {in_current_period}, date_id, revenue, NULL,
        {in_prior_period}, date_id + {_TRADING_YEAR_DAYS}, NULL, revenue)
        AS (counts, day, revenue, earlier)"""
    comparable_filter = "FILTER (WHERE revenue > 0 AND earlier > 0)"
    store_totals = (
        star.days(since=start - year_offset)
        .filter(f"({in_current_period}) OR ({in_prior_period})")
        .selectExpr("store_id", stack_sql)
        .filter("counts")
        .groupBy("store_id", "day")
        .agg(*sum_columns("revenue", "earlier"))
        .groupBy("store_id")
        .agg(
            *sum_columns("revenue", "earlier"),
            F.expr(f"sum(revenue) {comparable_filter} AS like_revenue"),
            F.expr(f"sum(earlier) {comparable_filter} AS like_earlier"),
        )
    )
    return (
        star.with_store(store_totals)
        .groupBy("region")
        .agg(
            *sum_columns("revenue", "earlier", "like_revenue", "like_earlier"),
            F.count("like_revenue").alias("comparable_stores"),
        )
        .selectExpr(
            "region",
            "CAST(zeroifnull(revenue) AS decimal(22,2)) AS total_revenue",
            "CAST(zeroifnull(earlier) AS decimal(22,2)) AS revenue_year_before",
            "try_divide(double(zeroifnull(revenue)), earlier) - 1 AS total_growth",
            "comparable_stores",
            "double(like_revenue) / like_earlier - 1 AS like_for_like_growth",
        )
    )


def approx_active_stores(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each region's active store count by month, quarter and year, with about 1% error.

    Distinct counts are not additive, but HyperLogLog sketches are mergeable, so monthly sketches
    are rolled up to quarters and years.
    """
    monthly_sketches = (
        open_star(spark, source)
        .store_months()
        .groupBy("region", "sales_month")
        .agg(
            *sum_columns("store_days"),
            F.hll_sketch_agg("store_id", _SKETCH_BITS).alias("stores"),
        )
    )
    periods = [
        F.date_format("sales_month", fmt) for fmt in ("yyyy-MM", "yyyy-'Q'Q", "yyyy")
    ]
    return (
        monthly_sketches.withColumn("period", F.explode(F.array(*periods)))
        .groupBy("region", "period")
        .agg(
            *sum_columns("store_days"),
            F.hll_sketch_estimate(F.hll_union_agg("stores")).alias("active_stores"),
        )
    )


def approx_aov_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return approximate percentiles of daily AOV by region, to show the distribution's tails."""
    star = open_star(spark, source)
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    quantile_arrays = (
        star.with_store(star.window().filter("transactions > 0"))
        .groupBy("region")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("aov", probabilities, _QUANTILE_ACCURACY).alias("aov"),
            F.lit(list(_PERCENTILES)).alias("pct"),
        )
    )
    quantiles = quantile_arrays.select(
        "region", "n", F.inline(F.arrays_zip("pct", "aov"))
    )
    return quantiles.select("region", "pct", "n", "aov")
