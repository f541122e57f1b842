"""Store cohort reports for the trailing year. Cohorts are defined by opening month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.functions.dates import previous_month_value, month_number
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.quantiles import exact_median
from tillhouse.warehouse.marts import cohort_revenue, cohort_store_months
from tillhouse.warehouse.star import Source, mean_daily_revenue, open_star, sum_columns

# Three income groups, two region sizes, and store ages of 0 to 12 months.
_PEER_GROUPS = 3 * 2 * 13


def cohort_curves(
    spark: SparkSession, source: Source, opening_year: int = 2024
) -> DataFrame:
    """Return mean daily revenue by income group and month for the cohorts of ``opening_year``.

    Means are taken over fact rows, so larger regions carry more weight.
    """
    star = open_star(spark, source)
    star = star.of_stores(star.stores.filter(F.year("opening_date") == opening_year))
    return (
        star.with_region(cohort_store_months(star))
        .groupBy("region_group", "cohort_month", "sales_month")
        .agg(mean_daily_revenue().alias("avg_revenue"), *sum_columns("store_days"))
    )


def cohort_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return month-over-month growth in mean daily revenue for each regional cohort.

    Growth is null if the previous calendar month has no fact rows.
    """
    cohorts = cohort_revenue(open_star(spark, source)).filter(
        "cohort_month IS NOT NULL"
    )
    previous_revenue = previous_month_value("avg_revenue", ["region", "cohort_month"])
    return cohorts.withColumn("previous_avg_revenue", previous_revenue).withColumn(
        "growth", F.try_divide("avg_revenue", "previous_avg_revenue") - 1
    )


def cohort_ramp(
    spark: SparkSession, source: Source, threshold: int = 4000
) -> DataFrame:
    """Count the months until each new regional cohort's mean daily revenue reaches ``threshold``.

    Only stores opened in the trailing year are included. ``reached_month`` and
    ``months_to_threshold`` are null if the threshold is never reached.
    """
    star = open_star(spark, source).of_new_stores()
    cohort_keys = ["region", "cohort_month"]
    columns = ["store_id", "sales_month", "store_days", "total_revenue"]
    store_months = materialize(cohort_store_months(star).select(*cohort_keys, *columns))
    cohort_sizes = store_months.groupBy(*cohort_keys).agg(
        F.count_distinct("store_id").alias("stores")
    )
    first_reached = (
        store_months.filter("sales_month >= cohort_month")
        .groupBy(*cohort_keys, "sales_month")
        .agg(*sum_columns("total_revenue", "store_days"))
        .filter(F.col("total_revenue") >= F.col("store_days") * threshold)
        .groupBy(*cohort_keys)
        .agg(F.min("sales_month").alias("reached_month"))
    )
    ramp_months = month_number("reached_month") - month_number("cohort_month")
    return star.with_region(
        cohort_sizes.join(first_reached, cohort_keys, "left")
    ).select(
        *cohort_keys,
        "region_group",
        "stores",
        "reached_month",
        ramp_months.alias("months_to_threshold")
    )


def new_store_benchmarks(spark: SparkSession, source: Source) -> DataFrame:
    """Benchmark each new store against other new stores in similar regions, by age in months.

    Regions are similar if they are in the same income group and on the same side of the median
    population. Subtracting each store's totals from its peer group's totals avoids a self-join.
    """
    star = open_star(spark, source).of_new_stores()
    peer_keys = ["region_group", "large_region", "age_months"]
    is_large_region = F.col("population") > F.lit(
        exact_median(star.regions, "population")
    )
    age_months = month_number("date_id") - month_number("opening_date")
    store_months = (
        star.with_store(star.days(since=star.year_start))
        .filter("date_id >= opening_date")
        .groupBy("store_id", "region", age_months.alias("age_months"))
        .agg(F.expr("sum(revenue) AS revenue"), F.expr("count(*) AS days"))
    )
    store_months = star.with_region(store_months).withColumn(
        "large_region", is_large_region
    )
    store_months = materialize(
        store_months.select("store_id", *peer_keys, "revenue", "days")
    )
    peer_totals = store_months.groupBy(*peer_keys).agg(
        F.expr("sum(revenue) AS peer_revenue"), F.expr("sum(days) AS peer_days")
    )
    return (
        lookup_join(
            store_months, peer_totals, peer_keys, "store_id", lookup_rows=_PEER_GROUPS
        )
        .selectExpr(
            "store_id",
            "age_months",
            "region_group",
            "large_region",
            "double(revenue) / days AS avg_revenue",
            "try_divide(double(peer_revenue - revenue), peer_days - days) AS benchmark",
        )
        .withColumn("ratio", F.try_divide("avg_revenue", "benchmark"))
    )
