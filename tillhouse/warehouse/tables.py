"""Warehouse table definitions, grouped by layer.

Dimension and fact rows carry the ``batch_no`` and ``update_id`` of their latest update, and
dimension rows also carry the ``first_batch`` that inserted them; all are null for the initial load.
These columns make merges idempotent, and merging several batches at once gives the same tables as
merging them sequentially.
"""

from dataclasses import replace

from tillhouse.sources.inputs import (
    MEASURE_COLUMNS,
    REGION_COLUMNS,
    STORE_COLUMNS,
    STORE_DAY_COLUMNS,
    VERSION_COLUMNS,
)
from tillhouse.sources.table import Table

CLEAN_REGIONS = Table("staging", "clean_regions", REGION_COLUMNS, ["region"])
CLEAN_STORES = Table("staging", "clean_stores", STORE_COLUMNS, ["store_id"])
CLEAN_STORE_DAYS = Table(
    "staging", "clean_store_days", STORE_DAY_COLUMNS, ["store_id", "sale_date"]
)

DIM_REGIONS = Table(
    "dimensions",
    "dim_regions",
    {"region_id": "int", **REGION_COLUMNS, "first_batch": "int", **VERSION_COLUMNS},
    key=["region"],
)
DIM_STORES = Table(
    "dimensions",
    "dim_stores",
    {
        "store_id": "bigint",
        "city": "string",
        "region_id": "int",
        "opening_date": "date",
        "first_batch": "int",
        **VERSION_COLUMNS,
    },
    key=["store_id"],
)
DIM_DATE = Table(
    "dimensions",
    "dim_date",
    {
        "date_id": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "day": "int",
        "weekday": "int",
    },
    key=["date_id"],
)

FACT_SALES = Table(
    "fact",
    "fact_sales",
    {
        "store_id": "bigint",
        "date_id": "date",
        **MEASURE_COLUMNS,
        **VERSION_COLUMNS,
        "sales_month": "date",
    },
    key=["store_id", "date_id"],
    partition_by="sales_month",
)
# Pending fact versions that a running or interrupted load has not yet merged into the fact table.
FACT_CHANGES = replace(FACT_SALES, name="fact_changes")

MART_REGION_MONTH = Table(
    "marts",
    "mart_region_month",
    {
        "region": "string",
        "year": "int",
        "month": "int",
        "total_revenue": "decimal(18,2)",
        "total_transactions": "bigint",
        "stores_count": "int",
    },
    key=["region", "year", "month"],
)
MART_AOV_CI = Table(
    "marts",
    "mart_aov_ci",
    {
        "region": "string",
        "avg_check": "double",
        "std_error": "double",
        "ci_lower": "double",
        "ci_upper": "double",
        "sort_pos": "int",
    },
    key=["region"],
)
LIVE_AOV_CI = Table(
    "marts",
    "live_aov_ci",
    {
        "region": "string",
        "store_days": "bigint",
        "avg_check": "double",
        "std_error": "double",
        "ci_lower": "double",
        "ci_upper": "double",
    },
    key=["region"],
)
# Per-store partial aggregates for the live intervals, so a batch recomputes only affected stores.
LIVE_STORE_WINDOWS = Table(
    "marts",
    "live_store_windows",
    {
        "store_id": "bigint",
        "region": "string",
        "store_days": "bigint",
        "aov": "struct<n: bigint, mean: double, ss: double>",
    },
    key=["store_id"],
)
MART_COHORT_REVENUE = Table(
    "marts",
    "mart_cohort_revenue",
    {
        "region": "string",
        "region_group": "string",
        "cohort_month": "date",
        "sales_month": "date",
        "avg_revenue": "double",
        "sort_pos": "bigint",
    },
    key=["region", "cohort_month", "sales_month"],
)
MART_REVENUE_DECOMPOSITION = Table(
    "marts",
    "mart_revenue_decomposition",
    {
        "region": "string",
        "region_group": "string",
        "total_revenue": "decimal(22,2)",
        "total_transactions": "bigint",
        "avg_check": "double",
    },
    key=["region"],
)
STAR_EXPORT = Table(
    "marts",
    "star_export",
    {
        "store_id": "bigint",
        "date_id": "date",
        **MEASURE_COLUMNS,
        "city": "string",
        "opening_date": "date",
        **REGION_COLUMNS,
        "year": "int",
        "quarter": "int",
        "month": "int",
        "weekday": "int",
    },
    key=["store_id", "date_id"],
)
