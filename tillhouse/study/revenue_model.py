"""Mixed-effects models of daily revenue by region and store, controlling for income and store age.

The model has an intercept, regional income and store age as fixed effects, and a random intercept
per region. The nested model adds one per store. Both use all facts in the window, including zeros.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.execution import create_local_df
from tillhouse.functions.distributions import APPROXIMATE_P_FLOOR, normal_tail
from tillhouse.operators.mixed import MixedFit, MixedModel
from tillhouse.study.extracts import OLD_STORE, with_predictors
from tillhouse.warehouse.star import Source, Star, open_star

_NESTED_LEVELS = ("region", "store_id")


def build_revenue_model(star: Star, levels: Sequence[str] = ("region",)) -> MixedModel:
    """Build the model from per-store revenue summaries, with random intercepts at ``levels``."""
    stores = with_predictors(star, star.store_summary)
    return MixedModel(stores, "revenue", ["avg_income", OLD_STORE], levels, [OLD_STORE])


def variance_summary(fit: MixedFit) -> DataFrame:
    """Return one row with the sample sizes, variances and log-likelihood of a region-level fit."""
    model, (region_var,), residual_var = fit.model, fit.variances, fit.error_variance
    sizes = (model.n, *model.counts, model.smallest_group, model.largest_group)
    return create_local_df(
        model.groups.sparkSession,
        [
            (
                *sizes,
                region_var,
                residual_var,
                region_var / (region_var + residual_var),
                fit.log_likelihood,
            )
        ],
        "n_obs bigint, n_groups bigint, min_group_size bigint, max_group_size bigint,"
        " region_variance double, residual_variance double, icc double, log_likelihood double",
    )


def mixed_fixed_effects(
    spark: SparkSession, source: Source, restricted: bool = True
) -> DataFrame:
    """Estimate income and store age effects on daily revenue, with random intercepts by region."""
    return build_revenue_model(open_star(spark, source)).fit(restricted).coefficients()


def mixed_variance(
    spark: SparkSession, source: Source, restricted: bool = True
) -> DataFrame:
    """Estimate the between-region revenue variance not explained by income and store age.

    ``icc`` (intraclass correlation) is its share of the total unexplained variance.
    """
    return variance_summary(
        build_revenue_model(open_star(spark, source)).fit(restricted)
    )


def mixed_region_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each region's random effect on daily revenue, given income and store age."""
    effects = build_revenue_model(open_star(spark, source)).fit().effects()
    return effects.select("region", "n", "mean_residual", "effect", "effect_se")


def mixed_likelihood_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Run a likelihood ratio test for the regional intercepts, using full maximum likelihood.

    A variance cannot be negative, so ``p`` is half the chi-square tail (Self and Liang, 1987).
    """
    model = build_revenue_model(open_star(spark, source))
    fit = model.fit(restricted=False)
    null_fit = model.fit_without_groups(restricted=False)
    lr_statistic = max(2 * (fit.log_likelihood - null_fit.log_likelihood), 0.0)
    p_value = max(normal_tail(math.sqrt(lr_statistic)), APPROXIMATE_P_FLOOR)
    log_likelihoods = (fit.log_likelihood, null_fit.log_likelihood)
    return create_local_df(
        spark,
        [
            (
                model.n,
                *fit.variances,
                fit.error_variance,
                *log_likelihoods,
                lr_statistic,
                p_value,
            )
        ],
        "n_obs bigint, region_variance double, residual_variance double,"
        " log_likelihood double, null_log_likelihood double, lr double, p double",
    )


def nested_variance_components(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose unexplained revenue variance into region, nested store and residual components.

    ``store_share`` is the proportion attributable to individual store performance.
    """
    model = build_revenue_model(open_star(spark, source), _NESTED_LEVELS)
    fit = model.fit()
    region_var, store_var, residual_var = *fit.variances, fit.error_variance
    return create_local_df(
        spark,
        [
            (
                model.n,
                *model.counts,
                region_var,
                store_var,
                residual_var,
                store_var / (region_var + store_var + residual_var),
            )
        ],
        "n_obs bigint, regions bigint, stores bigint, region_variance double,"
        " store_variance double, residual_variance double, store_share double",
    )


def nested_store_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each store's random effect on revenue, with more shrinkage for smaller samples.

    The effect is ``store_revenue`` minus ``expected_revenue``, the baseline for the store's region,
    income and age.
    """
    effects = (
        build_revenue_model(open_star(spark, source), _NESTED_LEVELS).fit().effects()
    )
    return effects.selectExpr(
        "store_id",
        "region",
        "n",
        "fixed_part + parent_effect AS expected_revenue",
        "fixed_part + parent_effect + effect AS store_revenue",
    )
