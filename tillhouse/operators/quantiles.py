"""Compute the exact median of a column without moving all its values to a single task."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordering import with_running_total

_SKETCH_ACCURACY = 2000
_BRACKET = (0.5 - 4 / _SKETCH_ACCURACY, 0.5 + 4 / _SKETCH_ACCURACY)


def exact_median(df: DataFrame, column: str) -> float | None:
    """Return the median of a column's non-null values, or None if there are none.

    Approximate percentiles bound the median first. Values outside the bounds are only counted, so
    under 1% of the rows are sorted. Falls back to a full sort if the median is outside the bounds.
    """
    value = F.col("value")
    values_df = df.select(F.col(column).cast("double").alias("value")).dropna()
    n, bounds = values_df.agg(
        F.count("*"), F.percentile_approx(value, _BRACKET, _SKETCH_ACCURACY)
    ).first()
    if n == 0:
        return None
    low, high = bounds
    bucketed_value = (
        F.when(value < low, -math.inf).when(value > high, math.inf).otherwise(value)
    )
    median = _median_by_rank(values_df.withColumn("value", bucketed_value), n)
    return median if math.isfinite(median) else _median_by_rank(values_df, n)


def _median_by_rank(values_df: DataFrame, n: int) -> float:
    ranked_df = with_running_total(
        values_df.groupBy("value").count(), ["value"], "count", "last_rank"
    )
    lower, upper = (
        f"min(value) FILTER (WHERE last_rank >= {rank})"
        for rank in ((n + 1) // 2, n // 2 + 1)
    )
    return ranked_df.selectExpr(f"({lower} + {upper}) / 2").first()[0]
