"""Input datasets for the statistical tests and models."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.features import with_dummies
from tillhouse.operators.moments import pool_summaries
from tillhouse.warehouse.star import Source, Star, open_star

OLD_STORE = "store_age_old"


def with_old_store_indicator(df: DataFrame) -> DataFrame:
    """Add the ``store_age_old`` dummy variable. New stores are the baseline."""
    return with_dummies(df, "store_age", ["new", "old"])


def with_predictors(star: Star, df: DataFrame) -> DataFrame:
    """Add region attributes and store age to a DataFrame that already has store attributes."""
    return with_old_store_indicator(star.with_store_age(star.with_region(df)))


def aov_observations(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the AOV and region of every store-day in the analysis window.

    Days without transactions are included, with a null ``aov``.
    """
    star = open_star(spark, source)
    return star.with_store(star.window()).select("store_id", "date_id", "region", "aov")


def revenue_observations(spark: SparkSession, source: Source) -> DataFrame:
    """Extract revenue, regional income and store age for every store-day in the analysis window."""
    star = open_star(spark, source)
    facts = with_predictors(star, star.with_store(star.window()))
    return facts.select(
        "store_id", "date_id", "revenue", "avg_income", "store_age", "region"
    )


def regression_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the mean daily AOV per region and store age, with regional income and population."""
    star = open_star(spark, source)
    stores = star.with_store_age(star.store_summary)
    cells = stores.groupBy("region", "store_age").agg(
        pool_summaries("aov")["mean"].alias("avg_check")
    )
    return star.with_region(cells).select(
        "region", "store_age", "avg_check", "avg_income", "population"
    )
