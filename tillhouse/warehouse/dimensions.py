"""Region, store and calendar dimensions. Updates overwrite values without history (SCD Type 1)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import rules
from tillhouse.execution import run_concurrently
from tillhouse.functions.dates import calendar_parts
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keys import (
    insert_missing,
    get_latest_per_key,
    with_surrogate_ids,
)
from tillhouse.sources import inputs
from tillhouse.sources.inputs import VERSION_COLUMNS, VERSION_ORDER, read_input
from tillhouse.sources.warehouse import Warehouse
from tillhouse.warehouse import cleaning
from tillhouse.warehouse.tables import DIM_DATE, DIM_REGIONS, DIM_STORES


def with_initial_version(df: DataFrame) -> DataFrame:
    """Set the version columns to null so that any incremental update takes precedence."""
    return df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in VERSION_COLUMNS.items()}
    )


def is_known_at_delivery(by_batch: bool = True) -> Column:
    """Return a predicate for whether the joined dimension row existed as of the update's batch.

    Always true without ``by_batch``: all batches form one load, with the dimensions loaded first.
    """
    return (
        F.expr("first_batch IS NULL OR first_batch <= batch_no")
        if by_batch
        else F.lit(True)
    )


def apply_region_updates(dimension: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert versioned region rows into the dimension.

    Invalid rows are ignored. Existing regions keep their surrogate ID; new IDs are assigned in
    order of batch, then name.
    """
    latest = _keep_latest_versions(
        dimension.drop("region_id"),
        cleaning.filter_valid_regions(updates),
        DIM_REGIONS.key,
    )
    return with_surrogate_ids(
        latest, dimension, DIM_REGIONS.key, "region_id", ["first_batch"]
    )


def apply_store_updates(
    dimension: DataFrame, updates: DataFrame, regions: DataFrame, by_batch: bool = True
) -> DataFrame:
    """Upsert versioned store rows into the dimension, looking up region IDs by name.

    A row whose region is unknown as of its batch is skipped permanently and overwrites nothing.
    """
    region_ids = regions.select("region", "region_id", "first_batch")
    incoming = lookup_join(
        cleaning.filter_valid_stores(updates), region_ids, ["region"], "store_id"
    )
    return _keep_latest_versions(
        dimension, incoming.filter(is_known_at_delivery(by_batch)), DIM_STORES.key
    )


def merge_regions(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert versioned rows into the warehouse's region dimension."""
    warehouse.replace(
        DIM_REGIONS, apply_region_updates(warehouse.read(DIM_REGIONS), updates)
    )


def merge_stores(
    warehouse: Warehouse, updates: DataFrame, by_batch: bool = True
) -> None:
    """Upsert versioned rows into the warehouse's store dimension. Regions must be merged first."""
    stores = warehouse.read(DIM_STORES)
    regions = warehouse.read(DIM_REGIONS)
    warehouse.replace(
        DIM_STORES, apply_store_updates(stores, updates, regions, by_batch)
    )


def with_region_names(
    stores: DataFrame, regions: DataFrame, region_count: int | None = None
) -> DataFrame:
    """Add ``region`` to rows of the store dimension."""
    region_names = regions.select("region_id", "region")
    return lookup_join(
        stores, region_names, ["region_id"], "store_id", lookup_rows=region_count
    )


def build_calendar(
    spark: SparkSession,
    start: date = rules.CALENDAR_START,
    end: date = rules.CALENDAR_END,
) -> DataFrame:
    """Return one row per date from ``start`` to ``end``, inclusive."""
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    dates = offsets.selectExpr(f"date_add(DATE '{start}', int(id)) AS date_id")
    return dates.withColumns(calendar_parts("date_id"))


def fill_calendar(
    warehouse: Warehouse,
    start: date = rules.CALENDAR_START,
    end: date = rules.CALENDAR_END,
) -> DataFrame:
    """Insert missing dates into the calendar and return it with new rows flagged ``inserted``."""
    existing = warehouse.read(DIM_DATE)
    calendar = build_calendar(warehouse.spark, start, end)
    warehouse.replace(DIM_DATE, insert_missing(existing, calendar, DIM_DATE.key))
    existing_dates = existing.select("date_id", F.lit(False).alias("inserted"))
    return (
        warehouse.read(DIM_DATE)
        .join(existing_dates, "date_id", "left")
        .fillna({"inserted": True})
    )


def load_dimensions(
    warehouse: Warehouse, regions: DataFrame, stores: DataFrame
) -> None:
    """Upsert the initial load's cleaned regions and stores, and insert missing calendar dates."""

    def load_regions_and_stores() -> None:
        merge_regions(warehouse, with_initial_version(regions))
        merge_stores(warehouse, with_initial_version(stores))

    run_concurrently(
        warehouse.spark, load_regions_and_stores, lambda: fill_calendar(warehouse)
    )


def ensure_dimensions(warehouse: Warehouse, source: str) -> None:
    """Load the dimensions from the raw tables in the input directory, unless all three exist."""
    if all(dimension in warehouse for dimension in (DIM_REGIONS, DIM_STORES, DIM_DATE)):
        return
    regions = cleaning.cleaned_regions(
        read_input(warehouse.spark, source, inputs.RAW_REGIONS)
    )
    stores = cleaning.cleaned_stores(
        read_input(warehouse.spark, source, inputs.RAW_STORES)
    )
    load_dimensions(warehouse, regions, stores)


def _keep_latest_versions(
    existing: DataFrame, incoming: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Keep the latest version per key, preferring incoming rows on ties such as initial reloads."""
    incoming = incoming.withColumn("first_batch", F.col("batch_no")).select(
        *existing.columns
    )
    versions = existing.selectExpr("*", "0 AS turn").union(
        incoming.selectExpr("*", "1 AS turn")
    )
    return get_latest_per_key(
        versions, key_cols, [*VERSION_ORDER, "turn"], ["first_batch"]
    ).drop("turn")
