"""Publish the quarterly board report."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import rules
from tillhouse.functions.dates import month_number
from tillhouse.operators.moments import mean_interval, pool_summaries, summarize
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import publish_table
from tillhouse.warehouse.star import Star, open_stored_star

_METRICS = ("revenue", "transactions", "aov")


def board_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish mean daily revenue, traffic and AOV by region and quarter, with confidence intervals.

    ``verdict`` is up or down if the quarter-over-quarter change exceeds its 95% margin of error,
    and noise otherwise. It is null unless both quarters have a standard error.
    """
    report = quarterly_means(open_stored_star(spark, source))
    return publish_table(
        Table.shaped_like("board", "board_report", report), report, target
    )


def quarterly_means(star: Star) -> DataFrame:
    """Aggregate facts by store and quarter, roll up to regions and compare consecutive quarters."""
    store_quarters = (
        star.days()
        .groupBy("store_id", F.trunc("date_id", "quarter").alias("quarter_start"))
        .agg(*(summarize(metric).alias(metric) for metric in _METRICS))
    )
    window = Window.partitionBy("region", "metric").orderBy(
        month_number("quarter_start")
    )
    previous_quarter = F.first(F.struct("mean_value", "std_error")).over(
        window.rangeBetween(-3, -3)
    )
    ci_columns = mean_interval("summary", rules.Z_95)
    is_significant = F.abs("change") > rules.Z_95 * F.hypot(
        "std_error", "before.std_error"
    )
    verdict = F.when(is_significant, F.expr("IF(change > 0, 'up', 'down')")).when(
        ~is_significant, "noise"
    )
    group_keys = ["region", "quarter_start", "metric"]
    return (
        star.with_store(store_quarters)
        .unpivot(["region", "quarter_start"], list(_METRICS), "metric", "summary")
        .filter("summary.n > 0")
        .groupBy(*group_keys)
        .agg(pool_summaries("summary").alias("summary"))
        .withColumns(ci_columns)
        .selectExpr(*group_keys, "summary.n", "summary.mean AS mean_value", *ci_columns)
        .withColumn("before", previous_quarter)
        .withColumn("change", F.expr("mean_value - before.mean_value"))
        .withColumn("verdict", verdict)
        .drop("before")
    )
