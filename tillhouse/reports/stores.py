"""Reports that compare each store with its region.

A region may have a large share of all stores, so its metrics are aggregated and joined back. A
window partitioned by region would put all of those stores into one skewed task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import rules
from tillhouse.execution import materialize
from tillhouse.functions.dates import month_number
from tillhouse.functions.retail import average_check, revenue_effects
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.moments import summarize
from tillhouse.operators.ordering import top_k_per_group
from tillhouse.warehouse.marts import aov_intervals
from tillhouse.warehouse.star import Source, Star, open_star


def stores_below_ci(spark: SparkSession, source: Source) -> DataFrame:
    """Find stores whose average order value (AOV) is below their region's confidence interval.

    ``share_below`` is the fraction of the store's non-null daily AOVs below the lower bound.
    """
    star = open_star(spark, source)
    # Collecting each store's values, one per day of the window, avoids a second fact table scan.
    measures = (
        F.count("*").alias("store_days"),
        summarize("aov").alias("aov"),
        F.collect_list("aov").alias("daily"),
    )
    stores = star.with_store(star.window().groupBy("store_id").agg(*measures))
    stores = materialize(stores.drop("city", "opening_date"))
    return (
        star.join_by_region(stores, aov_intervals(stores).select("region", "ci_lower"))
        .filter("aov.mean < ci_lower")
        .selectExpr(
            "store_id",
            "region",
            "aov.mean AS store_aov",
            "ci_lower",
            "aov.n AS days",
            "size(filter(daily, value -> value < ci_lower)) / aov.n AS share_below",
        )
    )


def persistent_underperformers(
    spark: SparkSession, source: Source, months: int = 3
) -> DataFrame:
    """Find stores below their region's monthly AOV interval for at least ``months`` months in a row.

    Each row has the store's total number of low months and its longest streak (the latest on ties).
    """
    star = open_star(spark, source)
    keys = ["region", "sales_month"]
    store_months = materialize(
        star.store_months().select("store_id", *keys, "store_days", "aov")
    )
    bounds = aov_intervals(store_months, by=keys).select(*keys, "ci_lower")
    max_lookup_rows = star.region_count * rules.CALENDAR_MONTHS
    joined = lookup_join(
        store_months, bounds, keys, "store_id", lookup_rows=max_lookup_rows
    )
    # Gaps and islands: month number minus row number is constant across consecutive low months.
    row_number = F.row_number().over(
        Window.partitionBy("store_id").orderBy("sales_month")
    )
    return (
        joined.filter("aov.mean < ci_lower")
        .withColumn("run", month_number("sales_month") - row_number)
        .groupBy("store_id", "region", "run")
        .agg(
            F.expr("int(count(*)) AS run_months"),
            F.expr("min(sales_month) AS run_start"),
        )
        .groupBy("store_id", "region")
        .agg(
            F.expr("int(sum(run_months)) AS low_months"),
            F.expr("max(struct(run_months, run_start)) AS longest"),
        )
        .select("store_id", "region", "low_months", "longest.*")
        .filter(F.col("run_months") >= months)
    )


def store_gap_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each store's daily revenue gap to its region into traffic and check effects."""
    metrics = {
        "traffic": F.expr("total_transactions / store_days"),
        "avg_check": average_check("total_revenue", "total_transactions"),
        "region_traffic": F.expr("region_transactions / region_days"),
        "region_check": average_check("region_revenue", "region_transactions"),
    }
    effects = revenue_effects("traffic", "avg_check", "region_traffic", "region_check")
    diff = F.expr("abs(traffic_effect) - abs(check_effect)")
    epsilon = F.expr("1e-13 * traffic * avg_check")
    main_cause = (
        F.when(diff > epsilon, "traffic")
        .when(diff < -epsilon, "check")
        .otherwise("none")
    )
    return (
        stores_with_region_totals(open_star(spark, source))
        .filter("total_transactions > 0")
        .withColumns(metrics)
        .withColumns(effects)
        .select("store_id", "region", "traffic", "avg_check", *effects)
        .withColumns(
            {"gap": F.expr("traffic_effect + check_effect"), "main_cause": main_cause}
        )
    )


def store_drag_on_region(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Find the ``k`` stores per region whose exclusion would most raise its mean daily revenue."""
    # The shortfall uses exact arithmetic, so rounding errors cannot affect the filter.
    shortfall = F.expr("region_revenue * store_days - total_revenue * region_days")
    below_mean = (
        stores_with_region_totals(open_star(spark, source))
        .withColumns(
            {"shortfall": shortfall, "other_days": F.expr("region_days - store_days")}
        )
        .filter("shortfall > 0")
        .withColumn(
            "drag", F.expr("double(shortfall * 100) / other_days / region_days / 100")
        )
    )
    return top_k_per_group(
        below_mean, ["region"], [F.desc("drag"), "store_id"], k
    ).selectExpr(
        "region",
        "place",
        "store_id",
        "double(total_revenue) / store_days AS store_mean",
        "double(region_revenue) / region_days AS region_mean",
        "double(region_revenue - total_revenue) / other_days AS mean_without",
        "drag",
    )


def stores_with_region_totals(star: Star) -> DataFrame:
    """Return each store's totals for the analysis window, joined with its region's totals."""
    total_cols = ("store_days", "total_revenue", "total_transactions")
    stores = materialize(star.store_summary.select("store_id", "region", *total_cols))
    regions = stores.groupBy("region").agg(
        F.expr("sum(store_days) AS region_days"),
        F.expr("sum(total_revenue) AS region_revenue"),
        F.expr("sum(total_transactions) AS region_transactions"),
    )
    return star.join_by_region(stores, regions)
