"""Validate the raw tables against the staging schema constraints, before any cleaning."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import rules
from tillhouse.errors import DataError
from tillhouse.operators import constraints
from tillhouse.sources.inputs import (
    MEASURE_COLUMNS,
    RAW_REGIONS,
    RAW_STORE_DAYS,
    RAW_STORES,
    ChainTables,
    read_initial_load,
)
from tillhouse.sources.table import Table


def staging_constraint_report(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Count the raw rows that violate each staging constraint, returning one row per constraint.

    With ``strict``, any violation raises :class:`DataError` instead.
    """
    report = build_constraint_report(read_initial_load(spark, source))
    if strict:
        raise_on_violations(report)
    return report


def build_constraint_report(raw: ChainTables) -> DataFrame:
    """Check the not-null, primary key, foreign key, non-negative and max-length constraints."""
    reports = [
        _check_table_constraints(RAW_REGIONS, raw.regions, {}),
        _check_table_constraints(RAW_STORES, raw.stores, {"region": raw.regions}),
        _check_table_constraints(
            RAW_STORE_DAYS, raw.store_days, {"store_id": raw.stores}
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def raise_on_violations(report: DataFrame) -> None:
    """Raise :class:`DataError` listing all violated constraints, if any. Used by strict loads."""
    violations = sorted(
        f"{row.table_name}.{row.column_name} {row.rule} ({row.violations:,} rows)"
        for row in report.filter("violations > 0").collect()
    )
    if violations:
        raise DataError(
            f"The raw tables break these constraints: {'; '.join(violations)}."
        )


def _check_table_constraints(
    table: Table, df: DataFrame, parents: dict[str, DataFrame]
) -> DataFrame:
    row_rules = [constraints.not_null(column) for column in table.columns]
    for column, data_type in table.columns.items():
        if data_type == "string":
            row_rules.append(constraints.max_length(column, rules.MAX_NAME_LENGTH))
        if column in MEASURE_COLUMNS:
            row_rules.append(constraints.non_negative(column))
    report = constraints.check_table(df, row_rules, table.key, parents)
    return report.select(F.lit(table.name).alias("table_name"), "*")
