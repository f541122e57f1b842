"""PCA of traffic and average check, to distinguish price-driven from volume-driven markets.

Regions and stores with no transactions in the analysis window are excluded, as their average check
is undefined. Each component is oriented towards higher average check.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import create_local_df, materialize
from tillhouse.functions.retail import average_check
from tillhouse.operators.clustering import with_clusters
from tillhouse.operators.features import with_z_scores
from tillhouse.operators.ordering import top_and_bottom_k
from tillhouse.operators.pca import PrincipalAxes, fit_pca
from tillhouse.warehouse.marts import region_totals
from tillhouse.warehouse.star import Source, Star, open_star

_REGION_FEATURES = {"total_transactions": "z_transactions", "avg_check": "z_avg_check"}
_STORE_FEATURES = {"traffic": "z_traffic", "avg_check": "z_check"}
_COMPONENTS = ("PC1", "PC2")


def pca_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return the PCA loadings and explained variance for regional traffic and average check."""
    pca = fit_pca(_trading_regions(open_star(spark, source)), _REGION_FEATURES)
    columns = (_COMPONENTS, *pca.loadings.T, pca.explained_variance, pca.variance_ratio)
    return create_local_df(
        spark,
        zip(*columns, strict=True),
        "component string, loading_transactions double, loading_avg_check double,"
        " explained_variance double, variance_ratio double",
    )


def pca_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each region's scores on the two principal components."""
    regions, pca = _fit_region_pca(open_star(spark, source))
    return pca.with_scores(regions).select(
        "region", *_REGION_FEATURES.values(), "pc1", "pc2"
    )


def pca_extremes(
    spark: SparkSession, source: Source, k: int = 10, headline: int = 5
) -> DataFrame:
    """Return the top and bottom ``k`` regions by PC2, flagging the first ``headline`` of each."""
    scores = pca_scores(spark, source).select("region", "pc1", "pc2")
    extremes = top_and_bottom_k(scores, "pc2", "region", k)
    return extremes.withColumn("headline", F.col("place") <= headline)


def market_type(spark: SparkSession, source: Source) -> DataFrame:
    """Label each region as price-driven or volume-driven.

    ``contrast`` is its score on the component that contrasts average check with traffic. That is
    PC2 only if the two are positively correlated, so the label does not rely on component order.
    """
    regions, pca = _fit_region_pca(open_star(spark, source))
    contrast = F.expr("(z_avg_check - z_transactions) / sqrt(2)")
    return pca.with_scores(regions).select(
        "region", *_REGION_FEATURES, contrast.alias("contrast"), _market_label(contrast)
    )


def pca_revenue_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of variance in regional revenue that each component explains."""
    regions, pca = _fit_region_pca(open_star(spark, source))
    correlations = zip(
        _COMPONENTS, pca.correlations(regions, "total_revenue"), strict=True
    )
    df = create_local_df(spark, correlations, "component string, correlation double")
    return df.withColumn("revenue_r2", F.expr("correlation * correlation"))


def store_market_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return each store's PCA scores and market type, from daily traffic and average check."""
    stores = _store_profiles(open_star(spark, source))
    scored = fit_pca(stores, _STORE_FEATURES).with_scores(stores)
    label = _market_label(F.expr("z_check - z_traffic"))
    return scored.select("store_id", "region", "pc1", "pc2", label)


def store_segments(
    spark: SparkSession, source: Source, k: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster stores into ``k`` segments by k-means on standardised traffic and average check."""
    stores = with_z_scores(_store_profiles(open_star(spark, source)), _STORE_FEATURES)
    features = list(_STORE_FEATURES.values())
    return with_clusters(
        stores.select("store_id", *features), features, k, "segment", seed
    )


def _trading_regions(star: Star) -> DataFrame:
    return region_totals(star).filter("total_transactions > 0")


def _fit_region_pca(star: Star) -> tuple[DataFrame, PrincipalAxes]:
    regions = materialize(_trading_regions(star))
    return regions, fit_pca(regions, _REGION_FEATURES)


def _store_profiles(star: Star) -> DataFrame:
    profiles = star.store_summary.filter("total_transactions > 0").select(
        "store_id",
        "region",
        F.expr("total_transactions / store_days AS traffic"),
        average_check("total_revenue", "total_transactions").alias("avg_check"),
    )
    return materialize(profiles)


def _market_label(contrast: Column) -> Column:
    # Use a tolerance so that floating-point error cannot make a zero contrast count as positive.
    return (
        F.when(contrast > 1e-12, "price_driven")
        .otherwise("volume_driven")
        .alias("market_type")
    )
