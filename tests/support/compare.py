"""Helpers for running reference SQL against an input folder and comparing results."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support.chains import INPUT_TABLES
from tillhouse.plain_sql import prepend_shared_definitions


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


@cache
def plain_rows(folder: str, definition: str) -> pd.DataFrame:
    """Query a shared SQL definition, casting decimals to floats. Do not mutate the cached result."""
    table = run_sql(folder, prepend_shared_definitions(f"SELECT * FROM {definition}"))
    decimal_cols = [
        field.name for field in table.schema if pa.types.is_decimal(field.type)
    ]
    return table.to_pandas().astype(dict.fromkeys(decimal_cols, float))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        assert actual[name].equals(expected[name]), name
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, 1e-9, err_msg=name
        )


def assert_columns(
    df: DataFrame | pd.DataFrame, expected: Mapping, rtol: float = 1e-8
) -> None:
    """Assert that numeric columns are close to the expected scalars or arrays, in row order."""
    pandas_df = df if isinstance(df, pd.DataFrame) else df.toPandas()
    assert len(pandas_df)
    for name, values in expected.items():
        values = np.array(math.nan if values is None else values, float)
        np.testing.assert_allclose(
            pandas_df[name].astype(float), values, rtol, 1e-14, err_msg=name
        )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with dates cast to strings and nulls first."""
    select_exprs = [
        f"string({name})" if dict(df.dtypes)[name] == "date" else name
        for name in columns or df.columns
    ]
    rows = map(tuple, df.selectExpr(*select_exprs).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_rows(df: DataFrame, expected: Sequence[tuple]) -> None:
    """Assert that ``collect_sorted_rows(df)`` matches the expected rows, allowing for rounding."""

    def to_approx(value):
        needs_tolerance = isinstance(value, float | Decimal)
        return pytest.approx(float(value), 1e-9, 1e-9) if needs_tolerance else value

    assert [tuple(map(to_approx, row)) for row in collect_sorted_rows(df)] == list(
        expected
    )


def count_shuffle_rows(df: DataFrame) -> int:
    """Run a query and return the total number of shuffle records written."""
    return _sum_shuffle_metric(df, "shuffleRecordsWritten")


def count_shuffle_bytes(df: DataFrame) -> int:
    """Run a query and return the total shuffle bytes written, before compression."""
    return _sum_shuffle_metric(df, "dataSize")


def _sum_shuffle_metric(df: DataFrame, metric: str) -> int:
    def sum_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_subtree(node.plan())
        metrics = node.metrics()
        children = node.children()
        child_total = sum(
            sum_subtree(children.apply(n)) for n in range(children.size())
        )
        return child_total + (
            metrics.apply(metric).value()
            if metrics.contains("shuffleRecordsWritten")
            else 0
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def to_indexed_pandas(df: DataFrame, *key_cols: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame indexed and sorted by the key columns."""
    return df.toPandas().set_index(list(key_cols), verify_integrity=True).sort_index()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
