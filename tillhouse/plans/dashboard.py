"""Publish the management dashboard tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import cohorts, regions
from tillhouse.sources.warehouse import Warehouse
from tillhouse.warehouse.star import open_stored_star


def dashboard_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    opening_year: int = 2024,
) -> DataFrame:
    """Publish the four dashboard tables from a warehouse and return the scatter plot data.

    The tables hold KPI totals, top and bottom regions, traffic versus average check, and cohort
    curves. They are replaced atomically, so all share the same anchor date.
    """
    star = open_stored_star(spark, source)
    star.keep_store_summary()
    table_builders = {
        "kpi_totals": partial(regions.kpi_totals, spark, star),
        "aov_top_bottom_regions": partial(regions.aov_top_bottom_regions, spark, star),
        "traffic_versus_check": partial(regions.traffic_versus_check, star),
        "cohort_curves": partial(cohorts.cohort_curves, spark, star, opening_year),
    }
    dashboard = Warehouse(spark, target)
    dashboard.replace_results("dashboard", table_builders)
    dashboard.publish()
    return dashboard.read("traffic_versus_check")
