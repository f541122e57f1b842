"""Revenue growth and maturity models for new stores.

The growth models fit ln(revenue) on ln(1 + days since opening), using days with positive revenue.
The slope is an elasticity: the percentage change in revenue for a 1% increase in store age.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import rules
from tillhouse.operators.clustering import find_best_split
from tillhouse.operators.panel import fit_level_effects
from tillhouse.operators.regression import fit_lines_by_group
from tillhouse.warehouse.star import Source, open_star

_QUARTER_DAYS = 91


def store_growth_models(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a growth curve per store opened in the last year with at least three trading days."""
    star = open_star(spark, source).of_new_stores()
    points = _growth_points(star.with_store(star.days(since=star.year_start)))
    return fit_lines_by_group(
        points, ["store_id", "region"], "ln_age", "ln_revenue"
    ).filter("n >= 3")


def income_segment_growth(
    spark: SparkSession, source: Source, first_days: int = 365
) -> DataFrame:
    """Split regions into low- and high-income segments and fit a first-year growth curve for each.

    The split threshold minimizes the deviation of incomes from their segment mean.
    """
    star = open_star(spark, source)
    is_high_income = F.col("avg_income") > F.lit(
        find_best_split(star.regions, "avg_income")
    )
    regions = star.regions.withColumn(
        "segment", F.when(is_high_income, "high").otherwise("low")
    )
    segments = regions.groupBy("segment").agg(
        F.expr("count(*) AS regions"),
        F.expr("double(sum(avg_income)) / count(*) AS mean_income"),
    )
    points = _growth_points(star.with_store(star.store_days)).filter(
        F.col("age") <= first_days
    )
    points = star.join_by_region(points, regions.select("region", "segment"))
    curves = fit_lines_by_group(points, ["segment"], "ln_age", "ln_revenue")
    return segments.join(curves, "segment", "left").selectExpr(
        *segments.columns, "zeroifnull(n) AS n", "intercept", "slope"
    )


def store_maturity_curve(
    spark: SparkSession, source: Source, quarters: int = 8
) -> DataFrame:
    """Estimate store revenue as a share of mature revenue, by income group and store age.

    Age is measured in 91-day quarters, and a store is mature after ``quarters`` of them. Store and
    date fixed effects control for store size, seasonality and day of week. ``maturity`` is null
    where the effect is not identifiable from the data.
    """
    star = open_star(spark, source)
    quarter_expr = f"int(age DIV {_QUARTER_DAYS})"
    panel = _growth_points(
        star.with_region(star.with_store(star.store_days))
    ).selectExpr(
        "region_group AS grp",
        "store_id AS unit",
        f"datediff(date_id, DATE '{rules.CALENDAR_START}') AS period",
        f"IF({quarter_expr} < {quarters}, {quarter_expr}, NULL) AS level",
        "ln_revenue AS y",
    )
    return (
        panel.groupBy("grp", "level")
        .agg(F.count("*").alias("n"), F.count_distinct("unit").alias("stores"))
        .join(fit_level_effects(panel, star.stores.count()), ["grp", "level"])
        .selectExpr(
            "grp region_group",
            "level age_quarter",
            "n",
            "stores",
            "exp(effect) maturity",
        )
    )


def _growth_points(facts: DataFrame) -> DataFrame:
    facts_with_age = facts.withColumn("age", F.datediff("date_id", "opening_date"))
    log_columns = {"ln_age": F.log1p("age"), "ln_revenue": F.ln("revenue")}
    return facts_with_age.filter("age >= 0 AND revenue > 0").withColumns(log_columns)
