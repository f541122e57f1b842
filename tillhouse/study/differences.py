"""Significance tests for regional differences in average order value (AOV) and their stability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.anova import (
    anova_table,
    baseline_contrasts,
    one_way_anova,
    tukey_hsd,
)
from tillhouse.operators.moments import pool_summaries
from tillhouse.operators.resampling import cluster_bootstrap, permutation_anova
from tillhouse.warehouse.star import Source, Star, open_star


def aov_anova(spark: SparkSession, source: Source) -> DataFrame:
    """Test whether daily AOV differs between regions, using one-way ANOVA."""
    return anova_table(_aov_by_region(open_star(spark, source)), "aov", "region")


def aov_oneway_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Return each region's mean AOV and its difference from the baseline region (first by name)."""
    fit = baseline_contrasts(_aov_by_region(open_star(spark, source)), "aov", "region")
    return fit.withColumnRenamed("mean", "mean_aov")


def aov_tukey_hsd(
    spark: SparkSession, source: Source, alpha: float = 0.05
) -> DataFrame:
    """Test each pair of regions for a difference in AOV, using Tukey's HSD.

    ``alpha`` is the family-wise error rate across all pairs. ``meandiff`` is the second
    region's mean minus the first's.
    """
    return tukey_hsd(_aov_by_region(open_star(spark, source)), "aov", "region", alpha)


def aov_region_standing(
    spark: SparkSession, source: Source, alpha: float = 0.05
) -> DataFrame:
    """Derive each region's range of plausible ranks from the Tukey HSD results.

    A strict ranking overstates what the data support. A region's best rank is behind all regions
    significantly above it; its worst rank is also behind those with no significant difference.
    """
    comparisons = aov_tukey_hsd(spark, source, alpha).selectExpr(
        "stack(2, group1, meandiff, group2, -meandiff) AS (region, other_leads_by)",
        "reject",
    )
    counts = comparisons.groupBy("region").agg(
        F.expr("count_if(reject AND other_leads_by > 0) AS regions_above"),
        F.expr("count_if(NOT reject) AS regions_alike"),
        F.expr("count_if(reject AND other_leads_by < 0) AS regions_below"),
    )
    return counts.selectExpr(
        "*",
        "regions_above + 1 AS best_rank",
        "regions_above + regions_alike + 1 AS worst_rank",
    )


def anova_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Run the regional ANOVA for every month of history, to check whether differences persist."""
    store_months = open_star(spark, source).store_months()
    regions = store_months.groupBy("sales_month", "region").agg(
        pool_summaries("aov").alias("aov")
    )
    results = one_way_anova(regions, "aov", by=["sales_month"])
    return results.selectExpr(
        "sales_month", "n", "groups AS regions", "f", "p", "eta_squared"
    )


def within_region_store_anova(spark: SparkSession, source: Source) -> DataFrame:
    """Test whether daily revenue differs between stores within each region.

    ``eta_squared`` is the share of the region's variance explained by differences between stores.
    """
    results = one_way_anova(
        open_star(spark, source).store_summary, "revenue", by=["region"]
    )
    return results.selectExpr(
        "region", "n", "groups AS stores", "f", "p", "eta_squared"
    )


def bootstrap_aov_ci(
    spark: SparkSession, source: Source, replicates: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute 95% confidence intervals for regional AOV with a cluster bootstrap over stores.

    Daily values are correlated within a store. These intervals account for that, while the mart's
    assume independent days and are therefore narrower.
    """
    stores = open_star(spark, source).store_summary
    intervals = cluster_bootstrap(
        stores, "region", "store_id", "aov", replicates, seed=seed
    )
    return intervals.withColumnsRenamed({"units": "stores", "mean": "avg_check"})


def region_permutation_test(
    spark: SparkSession, source: Source, replicates: int = 2000, seed: int = 0
) -> DataFrame:
    """Test for regional AOV differences within each income group by permuting region labels.

    Daily values need not be normal or independent: each store's mean is a single observation.
    """
    star = open_star(spark, source)
    stores = star.with_region(star.store_summary).withColumn(
        "store_aov", F.col("aov.mean")
    )
    results = permutation_anova(
        stores, "region_group", "region", "store_id", "store_aov", replicates, seed
    )
    return results.withColumnsRenamed({"units": "stores", "labels": "regions"})


def _aov_by_region(star: Star) -> DataFrame:
    return star.store_summary.groupBy("region").agg(pool_summaries("aov").alias("aov"))
