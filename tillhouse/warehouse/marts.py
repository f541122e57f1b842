"""Data marts and the denormalized export for reporting tools.

``avg_check`` has two meanings. In the confidence interval mart it is the mean of daily average
order values (AOV), so every store-day has equal weight. In the revenue decomposition it is total
revenue divided by total transactions.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import rules
from tillhouse.execution import run_concurrently, materialize
from tillhouse.functions.dates import calendar_parts
from tillhouse.functions.retail import average_check
from tillhouse.operators.moments import mean_interval, pool_summaries
from tillhouse.operators.ordering import with_row_number
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.warehouse import freshness, tables
from tillhouse.warehouse.star import (
    Source,
    Star,
    mean_daily_revenue,
    open_star,
    sum_columns,
)


def region_months(store_months: DataFrame) -> DataFrame:
    """Roll up store-months by region. Each row is one store, so the count needs no ``DISTINCT``."""
    totals = store_months.groupBy("region", "sales_month").agg(
        *sum_columns("total_revenue", "total_transactions"),
        F.count("*").alias("stores_count")
    )
    return totals.withColumns(
        {"year": F.year("sales_month"), "month": F.month("sales_month")}
    )


def aov_intervals(
    store_summaries: DataFrame,
    by: Sequence[str] = ("region",),
    count_idle_days: bool = True,
) -> DataFrame:
    """Pool store summaries into ``store_days``, ``avg_check`` and its 95% confidence interval.

    The chain defines the standard error over all store-days, including idle days, which have no
    transactions and therefore no AOV. Excluding them widens the interval.
    """
    pooled = store_summaries.groupBy(*by).agg(
        *sum_columns("store_days"), pool_summaries("aov").alias("aov")
    )
    interval = mean_interval(
        "aov", rules.Z_95, "store_days" if count_idle_days else None
    )
    return pooled.withColumns({"avg_check": F.col("aov.mean"), **interval}).drop("aov")


def ranked_aov_intervals(star: Star, count_idle_days: bool = True) -> DataFrame:
    """Return the regional confidence intervals, with ``sort_pos`` by descending AOV."""
    # Materialize first: a mean recomputed after an executor loss may differ in its last bit,
    # which could change its rank.
    intervals = materialize(
        aov_intervals(star.store_summary, count_idle_days=count_idle_days)
    )
    return with_row_number(
        intervals, [F.desc_nulls_first("avg_check"), "region"], "sort_pos"
    )


def cohort_store_months(star: Star) -> DataFrame:
    """Return the trailing year's store-months, with the opening month as ``cohort_month``."""
    return star.last_year_months.withColumn(
        "cohort_month", F.trunc("opening_date", "month")
    )


def cohort_revenue(star: Star) -> DataFrame:
    """Compute the trailing year's mean daily revenue per region, cohort and sales month."""
    cohorts = cohort_store_months(star).groupBy("region", "cohort_month", "sales_month")
    return cohorts.agg(mean_daily_revenue().alias("avg_revenue"))


def ranked_cohort_revenue(star: Star) -> DataFrame:
    """Return cohort revenue with the income group, and ``sort_pos`` by region, cohort and month."""
    order_by = ["region", F.asc_nulls_last("cohort_month"), "sales_month"]
    return with_row_number(star.with_region(cohort_revenue(star)), order_by, "sort_pos")


def region_totals(star: Star) -> DataFrame:
    """Compute each region's revenue, transactions and ``avg_check`` over the analysis window."""
    measures = ("total_revenue", "total_transactions")
    totals = star.store_summary.groupBy("region").agg(*sum_columns(*measures))
    return totals.withColumn("avg_check", average_check(*measures))


def _denormalize_facts(star: Star) -> DataFrame:
    return star.with_region(star.with_store(star.store_days)).withColumns(
        calendar_parts("date_id")
    )


_BUILDERS: dict[Table, Callable[..., DataFrame]] = {
    tables.MART_REGION_MONTH: lambda star: region_months(star.month_totals),
    tables.MART_AOV_CI: ranked_aov_intervals,
    tables.MART_COHORT_REVENUE: ranked_cohort_revenue,
    tables.MART_REVENUE_DECOMPOSITION: lambda star: star.with_region(
        region_totals(star)
    ),
    tables.LIVE_AOV_CI: lambda star: aov_intervals(star.store_summary),
    tables.LIVE_STORE_WINDOWS: lambda star: star.store_summary,
    tables.STAR_EXPORT: _denormalize_facts,
}
STANDARD_MARTS = (
    tables.MART_REGION_MONTH,
    tables.MART_AOV_CI,
    tables.MART_COHORT_REVENUE,
    tables.MART_REVENUE_DECOMPOSITION,
)
# Loads do not refresh the export, which is as large as the fact table; reading a stale one warns.
ALL_MARTS = (*STANDARD_MARTS, tables.LIVE_AOV_CI, tables.LIVE_STORE_WINDOWS)
_MONTHLY_MARTS = {tables.MART_REGION_MONTH, tables.MART_COHORT_REVENUE}


def refresh_marts(
    warehouse: Warehouse, marts: Sequence[Table] = STANDARD_MARTS
) -> list[Table]:
    """Refresh stale marts from the fact and dimension tables, and return those refreshed.

    The region-month mart is refreshed incrementally: it keeps its rows for unchanged months
    without rereading their facts.
    """
    stale_marts = [mart for mart in marts if not freshness.is_current(warehouse, mart)]
    if not stale_marts:
        return []
    star = Star.from_warehouse(warehouse)
    unchanged_months = freshness.get_current_months(warehouse, tables.MART_REGION_MONTH)
    monthly_marts = _MONTHLY_MARTS.intersection(stale_marts)
    window_marts = set(stale_marts) - _MONTHLY_MARTS

    def refresh_mart(mart: Table) -> None:
        df = _BUILDERS[mart](star, **warehouse.notes_on(mart).get("options", {}))
        if mart is tables.MART_REGION_MONTH:
            existing_df = warehouse.read(mart, may_be_stale=True)
            unchanged_df = existing_df.filter(
                F.expr("make_date(year, month, 1)").isin(unchanged_months)
            )
            df = unchanged_df.union(
                mart.conform(df.filter(~F.col("sales_month").isin(unchanged_months)))
            )
        warehouse.replace(mart, df)
        freshness.mark_current(warehouse, mart)

    def refresh_group(
        group: set[Table], materialize_shared_input: Callable[[], None]
    ) -> None:
        if len(group) > 1:
            materialize_shared_input()
        run_concurrently(
            warehouse.spark, *(partial(refresh_mart, mart) for mart in group)
        )

    run_concurrently(
        warehouse.spark,
        partial(
            refresh_group,
            monthly_marts,
            partial(star.keep_store_months, unchanged_months),
        ),
        partial(refresh_group, window_marts, star.keep_store_summary),
    )
    return stale_marts


def mart_region_month(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store revenue, transactions and active stores per region and month, over all history."""
    return _publish_mart(tables.MART_REGION_MONTH, spark, source, target)


def mart_aov_ci(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    count_idle_days: bool = True,
) -> DataFrame:
    """Publish each region's mean AOV over the analysis window, with its 95% confidence interval.

    Stored tables are unordered, so ``sort_pos`` ranks the regions by descending AOV, nulls first.
    If ``count_idle_days`` is false, the standard error uses only days with transactions. The
    setting is saved and reused by later refreshes of the mart.
    """
    return _publish_mart(
        tables.MART_AOV_CI, spark, source, target, count_idle_days=count_idle_days
    )


def mart_cohort_revenue(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the trailing year's mean daily revenue per region, opening month and sales month.

    Stores of all ages are included; those without an opening date form a separate cohort.
    """
    return _publish_mart(tables.MART_COHORT_REVENUE, spark, source, target)


def mart_revenue_decomposition(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish each region's revenue in the analysis window as transactions times average check."""
    return _publish_mart(tables.MART_REVENUE_DECOMPOSITION, spark, source, target)


def star_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish all facts with store, region and calendar attributes, for tools that cannot join.

    Calendar attributes are derived from the date, which avoids a join to the date dimension.
    """
    return _publish_mart(tables.STAR_EXPORT, spark, source, target)


def _publish_mart(
    mart: Table,
    spark: SparkSession,
    source: Source,
    target: str | None,
    **options: bool
) -> DataFrame:
    warehouse = Warehouse(spark, target)
    warehouse.drop(mart)
    warehouse.replace(mart, _BUILDERS[mart](open_star(spark, source), **options))
    warehouse.notes_on(mart)["options"] = options
    if isinstance(source, str) and source.rstrip("/") == warehouse.folder.path:
        freshness.mark_current(warehouse, mart)
    warehouse.publish()
    return warehouse.read(mart)
