"""Clean the raw tables: trim names, drop invalid rows, deduplicate and enforce key uniqueness.

Only spaces are trimmed. Names that differ in case, tabs or Unicode normalization remain distinct.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.gathering import repartition_by_group
from tillhouse.operators.keys import deduplicate_strict
from tillhouse.sources.inputs import (
    RAW_REGIONS,
    RAW_STORE_DAYS,
    RAW_STORES,
    ChainTables,
    read_input,
)
from tillhouse.sources.warehouse import publish_table
from tillhouse.warehouse.tables import CLEAN_REGIONS, CLEAN_STORE_DAYS, CLEAN_STORES


def has_valid_demographics() -> Column:
    """Return a predicate for a positive population and a non-negative income."""
    return F.expr("population > 0 AND avg_income >= 0")


def has_valid_measures() -> Column:
    """Return a predicate for non-null, non-negative revenue and transactions."""
    return F.expr("revenue >= 0 AND transactions >= 0")


def filter_valid_regions(df: DataFrame) -> DataFrame:
    """Keep regions with a non-null name and valid demographics, and trim the names."""
    non_null_df = df.filter("region IS NOT NULL")
    return non_null_df.filter(has_valid_demographics()).withColumn(
        "region", F.trim("region")
    )


def filter_valid_stores(df: DataFrame) -> DataFrame:
    """Keep stores with a non-null ID and region, and trim city and region."""
    non_null_df = df.filter("store_id IS NOT NULL AND region IS NOT NULL")
    return non_null_df.withColumns({"city": F.trim("city"), "region": F.trim("region")})


def cleaned_regions(raw_df: DataFrame) -> DataFrame:
    """Conform regions to the schema, drop invalid rows and deduplicate."""
    return deduplicate_strict(
        filter_valid_regions(CLEAN_REGIONS.conform(raw_df)), CLEAN_REGIONS.key
    )


def cleaned_stores(raw_df: DataFrame) -> DataFrame:
    """Conform stores to the schema, drop invalid rows and deduplicate."""
    return deduplicate_strict(
        filter_valid_stores(CLEAN_STORES.conform(raw_df)), CLEAN_STORES.key
    )


def filter_valid_store_days(raw_df: DataFrame) -> DataFrame:
    """Conform store-days to the schema and keep rows with valid measures, including duplicates."""
    return CLEAN_STORE_DAYS.conform(raw_df).filter(has_valid_measures())


def cleaned_store_days(raw_df: DataFrame, by_month: bool = False) -> DataFrame:
    """Return one typed row per store-day with valid measures. Duplicates are dropped, not summed.

    Rows are partitioned by store, so per-store operations need no further shuffle. With
    ``by_month`` they are range-partitioned by month and store, ready for a month-partitioned table.
    """
    store_days = CLEAN_STORE_DAYS.conform(raw_df)
    month_cols = []
    if by_month:
        store_days = store_days.withColumn("_month", F.trunc("sale_date", "month"))
        month_cols = ["_month"]
    store_days = repartition_by_group(
        store_days, [*month_cols, "store_id"], in_ranges=by_month
    ).filter(has_valid_measures())
    return deduplicate_strict(store_days, CLEAN_STORE_DAYS.key, month_cols).select(
        *CLEAN_STORE_DAYS.columns
    )


def clean_chain_tables(raw_tables: ChainTables, by_month: bool = False) -> ChainTables:
    """Clean all three tables. Conflicting valid rows for a key raise an error when evaluated."""
    return ChainTables(
        cleaned_regions(raw_tables.regions),
        cleaned_stores(raw_tables.stores),
        cleaned_store_days(raw_tables.store_days, by_month),
    )


def clean_regions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the cleaned regions: one row per trimmed name with valid demographics."""
    regions = cleaned_regions(read_input(spark, source, RAW_REGIONS))
    return publish_table(CLEAN_REGIONS, regions, target)


def clean_stores(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the cleaned stores: one row per store with a non-null region, even an unknown one."""
    stores = cleaned_stores(read_input(spark, source, RAW_STORES))
    return publish_table(CLEAN_STORES, stores, target)


def clean_store_days(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish cleaned sales: one row per store-day with valid measures, for any store and year."""
    store_days = cleaned_store_days(read_input(spark, source, RAW_STORE_DAYS))
    return publish_table(CLEAN_STORE_DAYS, store_days, target)
