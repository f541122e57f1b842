"""Data quality checks that count constraint violations, since Parquet enforces no constraints."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.gathering import repartition_by_group


class RowRule(NamedTuple):
    """A row-level constraint, violated when ``broken`` is true. A null result is not a violation."""

    rule: str
    column: str
    broken: Column


def not_null(column: str) -> RowRule:
    return RowRule("not_null", column, F.isnull(column))


def non_negative(column: str) -> RowRule:
    return RowRule("non_negative", column, F.col(column) < 0)


def max_length(column: str, max_chars: int) -> RowRule:
    return RowRule("max_length", column, F.length(column) > max_chars)


def check_table(
    df: DataFrame,
    row_rules: Sequence[RowRule],
    key_cols: Sequence[str],
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Count violations of all constraints in a single scan, using one aggregate per key.

    Returns ``rule``, ``column_name``, ``violations`` and ``rows_checked`` for each row rule, for
    the ``unique`` key and for the ``foreign_key`` of each column in ``parents``, even if the table
    is empty. The uniqueness check counts duplicates beyond the first row per key. A foreign key
    check counts rows with no match in the parent table's column of the same name. Both ignore nulls.

    Rows are first repartitioned by the key columns that are also foreign keys, or by the full key
    if there are none. To avoid skew, no parent value should cover a large share of distinct keys.
    """
    flags = {f"_broken{i}": rule.broken for i, rule in enumerate(row_rules)}
    violations = {
        rule[:2]: F.sum(name) for rule, name in zip(row_rules, flags, strict=True)
    }
    key_not_null = " AND ".join(f"`{name}` IS NOT NULL" for name in key_cols)
    conditions = {name: name for name in flags} | {
        "_rows": "true",
        "_keyed": key_not_null,
    }
    counts = {
        name: F.expr(f"sum(IF({cond}, _copies, 0))")
        for name, cond in conditions.items()
    }
    group_cols = list(dict.fromkeys([*key_cols, *parents]))

    def count_duplicates(hot_df: DataFrame) -> DataFrame:
        return hot_df.groupBy(*group_cols, *flags).agg(F.count("*").alias("_copies"))

    def sum_counts(
        counts_df: DataFrame, by: Sequence[str], *extra_aggs: Column
    ) -> DataFrame:
        return counts_df.groupBy(*by).agg(
            *(F.sum(name).alias(name) for name in counts), *extra_aggs
        )

    flagged = df.withColumns(flags).select(*group_cols, *flags, F.expr("1L AS _copies"))
    flagged = repartition_by_group(
        flagged,
        [name for name in key_cols if name in parents] or key_cols,
        count_duplicates,
    )
    # Rows sharing a key may reference different parents, so count the key in only one group.
    groups = flagged.groupBy(*group_cols).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    is_first = F.col("_keyed") > 0
    if set(parents) - set(key_cols):
        is_first &= (
            F.row_number().over(Window.partitionBy(*key_cols).orderBy(*parents)) == 1
        )
    groups = sum_counts(
        groups.withColumn("_first", is_first),
        list(parents),
        F.count_if("_first").alias("_keys"),
    )
    violations["unique", ",".join(key_cols)] = F.sum("_keyed") - F.sum("_keys")

    for column, parent in parents.items():
        parent_keys = (
            parent.select(column).distinct().withColumn(f"_has_{column}", F.lit(True))
        )
        groups = groups.join(parent_keys, column, "left")
        is_orphan = F.isnotnull(column) & F.isnull(f"_has_{column}")
        violations["foreign_key", column] = F.sum(F.when(is_orphan, F.col("_rows")))
    results = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"),
            F.zeroifnull(count).alias("violations"),
            F.zeroifnull(F.sum("_rows")).alias("rows_checked"),
        )
        for (rule, column), count in violations.items()
    ]
    return groups.agg(F.array(*results).alias("findings")).select(F.inline("findings"))
