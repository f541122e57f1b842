"""Rebuild the full warehouse from the raw tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.execution import run_concurrently
from tillhouse.sources.inputs import ChainTables, read_initial_load
from tillhouse.sources.warehouse import Warehouse
from tillhouse.warehouse import staging
from tillhouse.warehouse.cleaning import clean_chain_tables
from tillhouse.warehouse.facts import run_initial_load
from tillhouse.warehouse.marts import refresh_marts
from tillhouse.warehouse.tables import CLEAN_REGIONS, CLEAN_STORE_DAYS, CLEAN_STORES
from tillhouse.warehouse.validation import build_constraint_report, raise_on_violations


def warehouse_rebuild(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Rebuild all four layers from the raw tables and return control totals for the stored tables.

    The new tables atomically replace everything at ``target``. Readers see the previous warehouse
    until the commit, including if the run fails. With ``strict``, invalid raw rows are not dropped:
    any staging constraint violation fails the load before anything is written.
    """
    raw = read_initial_load(spark, source)
    if strict:
        raise_on_violations(build_constraint_report(raw))
    warehouse = Warehouse(spark, target)
    warehouse.start_over()
    build_layers(warehouse, raw)
    warehouse.publish()
    return compute_control_totals(warehouse)


def warehouse_rebuild_from_exports(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from the three text exports and return its control totals.

    Records are validated against all constraints during staging. Valid records feed the downstream
    layers, while rejected records are quarantined and included in the control totals.
    """
    warehouse = Warehouse(spark, target)
    warehouse.start_over()
    staging.stage_with_parents(warehouse, source, staging.STORE_DAY_EXPORT)
    exports = (staging.REGION_EXPORT, staging.STORE_EXPORT, staging.STORE_DAY_EXPORT)
    build_layers(
        warehouse, ChainTables(*(warehouse.read(export.staged) for export in exports))
    )
    warehouse.publish()
    return compute_control_totals(warehouse)


def build_layers(warehouse: Warehouse, raw: ChainTables) -> None:
    """Write the clean tables, then build each downstream layer from the persisted one before it.

    Writing the clean tables also validates their keys.
    """
    clean = clean_chain_tables(raw)
    tables = {
        CLEAN_REGIONS: clean.regions,
        CLEAN_STORES: clean.stores,
        CLEAN_STORE_DAYS: clean.store_days,
    }
    run_concurrently(
        warehouse.spark, *(partial(warehouse.replace, *item) for item in tables.items())
    )
    run_initial_load(warehouse, ChainTables(*map(warehouse.read, tables)))
    refresh_marts(warehouse)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each stored table's row count, plus revenue and transaction totals where present."""

    def compute_table_totals(table_name: str) -> DataFrame:
        columns = warehouse.tables[table_name].columns

        def build_sum_sql(measure: str) -> str:
            matches = [
                column for column in (measure, f"total_{measure}") if column in columns
            ]
            return f"sum({matches[0]})" if matches else "NULL"

        return warehouse.read(table_name).selectExpr(
            f"'{table_name}' AS table_name",
            "count(*) AS row_count",
            f"CAST({build_sum_sql('revenue')} AS decimal(22,2)) AS total_revenue",
            f"CAST({build_sum_sql('transactions')} AS bigint) AS total_transactions",
        )

    return reduce(
        DataFrame.unionByName, map(compute_table_totals, sorted(warehouse.tables))
    )
