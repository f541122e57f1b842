"""Load incremental deliveries into a stored warehouse, batch by batch or in a single load."""

import logging
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.rebuild import build_layers
from tillhouse.sources.inputs import ChainTables, read_deliveries, read_initial_load
from tillhouse.sources.warehouse import Warehouse
from tillhouse.warehouse.dimensions import fill_calendar, merge_regions, merge_stores
from tillhouse.warehouse.facts import (
    ensure_initial_load,
    has_initial_load,
    merge_store_days,
)
from tillhouse.warehouse.loads import finish_load
from tillhouse.warehouse.marts import STANDARD_MARTS
from tillhouse.warehouse.tables import FACT_SALES, MART_REGION_MONTH

log = logging.getLogger(__name__)

# Maps each table with rows in the batch to [row count, checksum of update IDs].
BatchManifest = dict[str, list[int]]


def warehouse_incremental_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches_at_once: int = 1,
) -> DataFrame:
    """Load pending batches and return the refreshed monthly mart.

    If ``target`` is empty, the initial load runs first. Each batch is committed with its manifest,
    so an interrupted run resumes from the first missing batch, and a batch with late-arriving rows
    is reloaded. Finally, the fact table is compacted and every mart in the warehouse is refreshed.

    Increase ``batches_at_once`` to process a backlog in fewer steps with the same result.
    """
    if batches_at_once < 1:
        raise ValueError("batches_at_once must be at least 1.")
    warehouse = Warehouse(spark, target)
    ensure_initial_load(warehouse, source)
    deliveries = read_deliveries(spark, source)
    delivered = build_batch_manifests(deliveries)
    loaded = warehouse.notes_on(FACT_SALES).setdefault("receipts", {})
    pending = get_pending_batches(
        delivered, {int(batch_no): loaded[batch_no] for batch_no in loaded}
    )
    # Invalidate the manifests of batches to reload, so they stay pending if the run is interrupted.
    loaded.update(
        {str(batch_no): {} for batch_no in pending if str(batch_no) in loaded}
    )
    for offset in range(0, len(pending), batches_at_once):
        batch_numbers = pending[offset : offset + batches_at_once]
        load_batches(warehouse, deliveries, batch_numbers)
        loaded.update(
            {str(batch_no): delivered[batch_no] for batch_no in batch_numbers}
        )
        warehouse.publish()
        log.info("Loaded batches %s.", batch_numbers)
    finish_load(warehouse, [MART_REGION_MONTH])
    return warehouse.read(MART_REGION_MONTH)


def warehouse_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply all deliveries in one load, refresh all four marts and summarise them by region.

    An empty ``target`` is first built from the raw tables. The region, store and calendar
    dimensions load before the sales facts, so a store's sales may arrive before its dimension row.
    Publishing is atomic, so the marts stay consistent with the fact table if the run is interrupted.
    """
    warehouse = Warehouse(spark, target)
    if not has_initial_load(warehouse):
        build_layers(warehouse, read_initial_load(spark, source))
        warehouse.publish()
    deliveries = read_deliveries(spark, source)
    merge_regions(warehouse, deliveries.regions)
    merge_stores(warehouse, deliveries.stores, by_batch=False)
    fill_calendar(warehouse)
    merge_store_days(warehouse, deliveries.store_days, by_batch=False)
    finish_load(warehouse, STANDARD_MARTS)
    return _summarize_marts_by_region(warehouse)


def build_batch_manifests(deliveries: ChainTables) -> dict[int, BatchManifest]:
    """Build each batch's manifest, collecting at most three rows per batch to the driver."""
    update_id_dfs = (
        df.select(F.lit(name).alias("name"), "batch_no", "update_id")
        for name, df in vars(deliveries).items()
    )
    batches = reduce(DataFrame.union, update_id_dfs).groupBy("batch_no", "name")
    manifests: dict[int, BatchManifest] = defaultdict(dict)
    for batch_no, name, *stats in batches.agg(
        F.count("*"), F.sum(F.hash("update_id"))
    ).collect():
        manifests[batch_no][name] = stats
    return manifests


def get_pending_batches(
    delivered: dict[int, BatchManifest], loaded: dict[int, BatchManifest]
) -> list[int]:
    """Return the sorted numbers of batches that are new or have changed since they were loaded.

    A dimension change also marks all later batches as pending, because their rows may have been
    skipped while the late-arriving region or store was missing.
    """
    pending, dimensions_changed = [], False
    for batch_no, manifest in sorted(delivered.items()):
        changed_tables = {
            name
            for name in manifest
            if manifest[name] != loaded.get(batch_no, {}).get(name)
        }
        dimensions_changed |= bool(changed_tables - {"store_days"})
        if changed_tables or dimensions_changed:
            pending.append(batch_no)
    return pending


def load_batches(
    warehouse: Warehouse, deliveries: ChainTables, numbers: list[int]
) -> None:
    """Merge the given batches in dependency order: regions, stores, then daily sales."""
    batch_filter = F.col("batch_no").isin(numbers)
    regions = deliveries.regions.filter(batch_filter)
    stores = deliveries.stores.filter(batch_filter)
    # Skip dimensions with no updates, as rewriting one forces the marts to rescan the full history.
    if not regions.isEmpty():
        merge_regions(warehouse, regions)
    if not stores.isEmpty():
        merge_stores(warehouse, stores)
    merge_store_days(warehouse, deliveries.store_days.filter(batch_filter))


def _summarize_marts_by_region(warehouse: Warehouse) -> DataFrame:
    months, intervals, cohorts, decomposition = map(warehouse.read, STANDARD_MARTS)
    summaries = [
        months.groupBy("region").agg(
            F.expr("CAST(sum(total_revenue) AS decimal(22,2)) AS history_revenue")
        ),
        cohorts.groupBy("region").agg(
            F.expr("count(*) AS cohort_rows"),
            F.expr("avg(avg_revenue) AS cohort_revenue"),
        ),
        intervals.select("region", "avg_check", "std_error"),
        decomposition.selectExpr(
            "region", "region_group", "total_revenue AS window_revenue"
        ),
    ]
    regions = reduce(lambda acc, df: acc.join(df, "region", "left"), summaries)
    return regions.fillna({"cohort_rows": 0})
