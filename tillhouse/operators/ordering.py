"""Global row numbers, ranks and running totals, and top-k selection.

An unpartitioned window would move the whole table to a single task. Instead, the table is range
partitioned; each partition is processed independently and offset by the preceding totals.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.execution import create_local_df, materialize

Order = Sequence[Column | str]


def with_row_number(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Add a global row number, starting at 1, in the given order."""
    return _accumulate(df, order, output_col, F.row_number().over, F.count("*"))


def with_rank(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Add a global rank: 1 plus the number of strictly preceding rows, so ties share a rank."""
    return _accumulate(df, order, output_col, F.rank().over, F.count("*"))


def with_running_total(
    df: DataFrame, order: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add the running total of non-null ``value_col``, including the current row and its ties."""
    return _accumulate(df, order, output_col, F.sum(value_col).over, F.sum(value_col))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Keep each group's first ``k`` rows and number them in ``place``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def top_and_bottom_k(
    df: DataFrame, value_col: str, tie_break_col: str, k: int
) -> DataFrame:
    """Return the top and bottom ``k`` rows by ``value_col``, tagged in ``side``. Skips nulls."""
    sides = F.expr(
        f"inline(array(named_struct('side', 'top', '_away', -`{value_col}`),"
        f" named_struct('side', 'bottom', '_away', `{value_col}`)))"
    )
    candidates_df = df.filter(F.col(value_col).isNotNull()).select("*", sides)
    ranked_df = top_k_per_group(candidates_df, ["side"], ["_away", tie_break_col], k)
    return ranked_df.select("side", "place", *df.columns)


def _accumulate(
    df: DataFrame,
    order: Order,
    output_col: str,
    window_fn: Callable[[WindowSpec], Column],
    partition_total: Column,
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both later steps the same partitions.
    partitioned_df = df.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    totals_df = partitioned_df.groupBy("_range").agg(partition_total)
    dtype = totals_df.dtypes[1][1]
    local_value = window_fn(Window.partitionBy("_range").orderBy(*order))
    result_df = partitioned_df.withColumn(output_col, local_value.cast(dtype))
    if partitioned_df.rdd.getNumPartitions() > 1:
        # Safe to collect: one row per partition, regardless of table size.
        partition_totals = dict(sorted(totals_df.collect()))
        offsets = zip(
            partition_totals,
            accumulate(partition_totals.values(), initial=0),
            strict=False,
        )
        offsets_df = create_local_df(
            df.sparkSession,
            [(partition_id, str(offset)) for partition_id, offset in offsets],
            "_range int, _offset string",
        )
        global_value = F.col(output_col) + F.col("_offset").cast(dtype)
        result_df = result_df.join(F.broadcast(offsets_df), "_range").withColumn(
            output_col, global_value.cast(dtype)
        )
    return result_df.select(*df.columns, output_col)
