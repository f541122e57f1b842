"""Store-day fact table: initial load and upserts of new, late-arriving and corrected rows.

Updates are appended to a change table, so write cost depends only on batch size. Versions are
merged on read, and each run ends with a compaction that rewrites each affected month once.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import (
    broadcast_if_small,
    bloom_anti_join,
    bloom_semi_join,
    filter_to_known_keys,
)
from tillhouse.operators.keys import get_latest_per_key
from tillhouse.sources.inputs import (
    STORE_DAY_COLUMNS,
    VERSION_ORDER,
    ChainTables,
    read_initial_load,
)
from tillhouse.sources.warehouse import Warehouse, in_even_files
from tillhouse.warehouse import freshness
from tillhouse.warehouse.cleaning import (
    clean_chain_tables,
    has_valid_measures,
    filter_valid_store_days,
)
from tillhouse.warehouse.dimensions import (
    with_initial_version,
    is_known_at_delivery,
    load_dimensions,
)
from tillhouse.warehouse.tables import DIM_DATE, DIM_STORES, FACT_CHANGES, FACT_SALES


def to_fact_rows(store_days: DataFrame) -> DataFrame:
    """Rename ``sale_date`` to ``date_id`` and add the ``sales_month`` partition column."""
    renamed_df = store_days.withColumnRenamed("sale_date", "date_id")
    return renamed_df.withColumn("sales_month", F.trunc("date_id", "month"))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Drop updates with invalid measures, then return the latest version of each store-day."""
    valid_updates = updates.filter(has_valid_measures()).select(
        *STORE_DAY_COLUMNS, *VERSION_ORDER
    )
    return to_fact_rows(
        get_latest_per_key(valid_updates, ["store_id", "sale_date"], VERSION_ORDER)
    )


def filter_known_stores(
    facts: DataFrame, stores: DataFrame, by_batch: bool = True
) -> DataFrame:
    """Keep versioned rows whose store exists in the dimension as of their batch."""
    known_stores = stores.selectExpr("store_id AS known_store", "first_batch")
    return facts.join(
        known_stores,
        F.expr("store_id = known_store") & is_known_at_delivery(by_batch),
        "left_semi",
    )


def run_initial_load(
    warehouse: Warehouse, tables: ChainTables, raw: bool = False
) -> None:
    """Upsert the dimensions and overwrite the fact table, cleaning the input first if ``raw``.

    Raw sales are deduplicated and partitioned by month in a single shuffle.
    """
    clean_tables = clean_chain_tables(tables, by_month=True) if raw else tables
    load_dimensions(warehouse, clean_tables.regions, clean_tables.stores)
    valid_raw_sales = filter_valid_store_days(tables.store_days) if raw else None
    facts_in_calendar = _filter_to_calendar(
        warehouse, with_initial_version(to_fact_rows(clean_tables.store_days))
    )
    repartition_by_month = partial(in_even_files, FACT_SALES)
    facts = filter_to_known_keys(
        facts_in_calendar,
        warehouse.read(DIM_STORES),
        ["store_id"],
        valid_raw_sales,
        repartition_by_month,
    )
    # Batch and streaming updates applied to the previous fact table must be merged again.
    warehouse.drop(FACT_CHANGES)
    warehouse.drop(FACT_SALES)
    warehouse.replace(FACT_SALES, facts if raw else repartition_by_month(facts))
    warehouse.notes_on(FACT_SALES)["has_first_load"] = True


def has_initial_load(warehouse: Warehouse) -> bool:
    """Return whether the fact table contains the initial load, not just incremental updates."""
    return warehouse.notes_on(FACT_SALES).get("has_first_load", False)


def ensure_initial_load(warehouse: Warehouse, source: str) -> None:
    """Run and publish the initial load from the input directory, unless it has already run."""
    if not has_initial_load(warehouse):
        run_initial_load(
            warehouse, read_initial_load(warehouse.spark, source), raw=True
        )
        warehouse.publish()


def merge_store_days(
    warehouse: Warehouse, updates: DataFrame, by_batch: bool = True
) -> DataFrame:
    """Append the latest valid update per store-day to the change table and return those rows.

    A newer version replaces both measures; an older or duplicate one has no effect. The store must
    exist in the dimension, and with ``by_batch`` must have existed as of the row's batch.
    """
    updates_in_calendar = _filter_to_calendar(warehouse, get_latest_updates(updates))
    valid_updates = filter_known_stores(
        updates_in_calendar, warehouse.read(DIM_STORES), by_batch
    )
    if FACT_CHANGES not in warehouse:
        warehouse.record_inputs(FACT_SALES, [FACT_CHANGES])
    return warehouse.append(FACT_CHANGES, in_even_files(FACT_CHANGES, valid_updates))


def read_fact_versions(warehouse: Warehouse) -> DataFrame:
    """Return the union of the fact and change tables. A store-day may have multiple versions."""
    return warehouse.read(FACT_SALES, may_be_stale=True).unionByName(
        warehouse.read(FACT_CHANGES)
    )


def read_facts(warehouse: Warehouse) -> DataFrame:
    """Return the latest version of each fact row, including uncompacted changes."""
    facts = warehouse.read(FACT_SALES, may_be_stale=True)
    if not (months := _changed_months(warehouse)):
        return facts
    unchanged, resolved = _resolve_fact_versions(warehouse, months)
    return (
        facts.filter(~F.col("sales_month").isin(months))
        .unionByName(unchanged)
        .unionByName(resolved)
    )


def compact_facts(warehouse: Warehouse) -> list[date]:
    """Compact pending changes into the fact table and return the rewritten month partitions."""
    current_tables = [
        table
        for table in warehouse.tables.values()
        if freshness.is_current(warehouse, table)
    ]
    if months := _changed_months(warehouse):
        unchanged, resolved = _resolve_fact_versions(warehouse, months)
        warehouse.replace_partitions(
            FACT_SALES, unchanged.unionByName(in_even_files(FACT_SALES, resolved))
        )
    warehouse.drop(FACT_CHANGES)
    # Compaction only changes the physical layout, so marts that were up to date remain so.
    for table in current_tables:
        if table.layer != FACT_SALES.layer:
            freshness.mark_current(warehouse, table)
    return months


def _changed_months(warehouse: Warehouse) -> list[date]:
    return [date.fromisoformat(month) for month in warehouse.partitions(FACT_CHANGES)]


def _resolve_fact_versions(
    warehouse: Warehouse, months: list[date]
) -> tuple[DataFrame, DataFrame]:
    """Return the unchanged facts in ``months`` and the latest version of each changed key.

    Only the second DataFrame is shuffled, and it is about the size of the change table.
    """
    key_cols = FACT_SALES.key
    changes = warehouse.read(FACT_CHANGES)
    facts = warehouse.read(FACT_SALES, may_be_stale=True).filter(
        F.col("sales_month").isin(months)
    )
    versions = bloom_semi_join(facts, changes, key_cols).unionByName(changes)
    latest = get_latest_per_key(versions, [*key_cols, "sales_month"], VERSION_ORDER)
    return bloom_anti_join(facts, changes, key_cols), latest


def _filter_to_calendar(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    calendar_dates = broadcast_if_small(warehouse.read(DIM_DATE).select("date_id"))
    return facts.join(calendar_dates, "date_id", "left_semi")
