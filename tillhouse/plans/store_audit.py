"""Run all store-level diagnostics on a stored warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import rules
from tillhouse.operators.ordering import with_row_number
from tillhouse.reports import stores
from tillhouse.sources.warehouse import Warehouse
from tillhouse.warehouse.star import Star, open_stored_star

_ANALYSES = (
    stores.stores_below_ci,
    stores.persistent_underperformers,
    stores.store_gap_attribution,
    stores.store_drag_on_region,
)
_AUDIT_LIST = "store_audit_list"


def store_audit_run(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the four store diagnostics, publish their results and return a prioritised audit list.

    The list contains stores below their region's confidence interval, limited to high-income
    regions to rule out income as the cause. ``priority`` ranks them by ``shortfall``: their revenue
    gap over the reporting window relative to the regional daily mean. All five tables are replaced
    atomically at ``target``.
    """
    star = open_stored_star(spark, source)
    star.keep_store_summary()
    results = Warehouse(spark, target)
    results.replace_results(
        "audit",
        {analysis.__name__: partial(analysis, spark, star) for analysis in _ANALYSES},
    )
    results.replace_results("audit", {_AUDIT_LIST: partial(_audit_list, results, star)})
    results.publish()
    return results.read(_AUDIT_LIST)


def _audit_list(results: Warehouse, star: Star) -> DataFrame:
    # Use whole cents to keep the numerator exact, so stores with equal shortfalls tie.
    numerator_sql = (
        "double((region_revenue * store_days - total_revenue * region_days) * 100)"
    )
    shortfalls = stores.stores_with_region_totals(star).selectExpr(
        "store_id", f"{numerator_sql} / region_days / 100 AS shortfall"
    )
    streaks = results.read("persistent_underperformers").select(
        "store_id", "run_months"
    )
    effects = results.read("store_gap_attribution").select(
        "store_id", "traffic_effect", "check_effect"
    )
    audit_candidates = (
        star.with_region(results.read("stores_below_ci"))
        .filter(F.col("avg_income") >= rules.RICH_INCOME)
        .select("store_id", "region", "share_below")
        .join(streaks, "store_id", "left")
        .join(effects, "store_id")
        .join(shortfalls, "store_id")
    )
    return with_row_number(
        audit_candidates, [F.desc("shortfall"), "store_id"], "priority"
    )
