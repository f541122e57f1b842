"""Repartitioning by group ahead of high-cardinality aggregations.

When nearly all keys are distinct, partial aggregation holds a whole input split in memory, spills,
and shuffles aggregation buffers that are wider than the input rows. Repartitioning first shuffles
the raw rows once, and later aggregations, windows and joins on the same columns need no shuffle.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import get_shuffle_partitions

# Aggregating this many narrow rows takes a few hundred megabytes.
ROWS_PER_TASK = 1_000_000
# A group is hot above 10% of a task's rows. This many samples per task detect that reliably.
_SAMPLES_PER_TASK = 400
_MAX_HOT_GROUPS = 2000


def repartition_by_group(
    df: DataFrame,
    by: Sequence[str],
    pre_aggregate: Callable[[DataFrame], DataFrame] = DataFrame.distinct,
    in_ranges: bool = False,
) -> DataFrame:
    """Repartition on the ``by`` columns, scaling the number of partitions with the row count.

    Large groups are assumed to consist mostly of duplicates. They are first reduced with
    ``pre_aggregate``, which must preserve the columns. Other groups keep their duplicates. Set
    ``in_ranges`` to use range partitioning, as needed for a write partitioned by the first column.

    This counts ``df`` and scans the ``by`` columns, so the input should be cheap to read.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(df.count() / ROWS_PER_TASK)
    if num_partitions <= 2:
        return df.repartitionByRange(*by) if in_ranges else df.repartition(*by)
    if hot_hashes := _estimate_hot_groups(df, by):
        is_hot = F.xxhash64(*by).isin(hot_hashes)
        df = df.filter(~is_hot).unionByName(pre_aggregate(df.filter(is_hot)))
    if in_ranges:
        return df.repartitionByRange(
            max(num_partitions, spark.sparkContext.defaultParallelism), *by
        )
    # A join reshuffles the side with fewer partitions, so use at least the shuffle partition count.
    return df.repartition(max(num_partitions, get_shuffle_partitions(spark)), *by)


def _estimate_hot_groups(df: DataFrame, by: Sequence[str]) -> list[int]:
    """Find the hashes of hot groups by sampling. Errors affect performance, not correctness."""
    fraction = min(_SAMPLES_PER_TASK / ROWS_PER_TASK, 1.0)
    sample_counts = (
        df.select(*by).sample(fraction, seed=0).groupBy(F.xxhash64(*by)).count()
    )
    hot_groups = sample_counts.filter(F.col("count") > fraction * ROWS_PER_TASK / 10)
    return [
        key_hash
        for key_hash, _ in hot_groups.orderBy(F.desc("count")).take(_MAX_HOT_GROUPS)
    ]
