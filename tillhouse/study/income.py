"""Regressions of order value on regional income, population and store age.

The two main regressions are unweighted and have one observation per region and store age. The
store age indicator is omitted when all stores are in the same age group.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import rules
from tillhouse.execution import run_concurrently, create_local_df, materialize
from tillhouse.operators.diagnostics import residual_diagnostics
from tillhouse.operators.features import with_logs
from tillhouse.operators.moments import pool_summaries, summarize
from tillhouse.operators.regression import LinearFit, fit_least_squares
from tillhouse.operators.robust import fit_huber_regression
from tillhouse.reports.anomalies import detect_anomalous_days
from tillhouse.study.extracts import (
    OLD_STORE,
    regression_cells,
    with_old_store_indicator,
    with_predictors,
)
from tillhouse.warehouse.star import Source, Star, open_star

LOG_INCOME = "ln_avg_income"
_LOG_PREDICTORS = (LOG_INCOME, "population", OLD_STORE)
_GROUP_KEY = ("region", "store_age")


def fit_levels(cells: DataFrame) -> LinearFit:
    """Fit the average check on income, population and store age, without an intercept."""
    return fit_least_squares(
        with_old_store_indicator(cells),
        "avg_check",
        ["avg_income", "population", OLD_STORE],
        intercept=False,
        omit_if_constant=[OLD_STORE],
        keep=_GROUP_KEY,
    )


def fit_loglog(cells: DataFrame) -> LinearFit:
    """Fit the log average check on log income, population and store age, with an intercept."""
    return _fit_on_log_income(with_logs(cells, ["avg_check"]), "ln_avg_check")


def fit_store_days(star: Star) -> LinearFit:
    """Fit the log-log model with one observation per store-day in the analysis window.

    Rows with the same region and store age share predictors, so the fit uses summary statistics.
    """
    store_days = with_logs(star.window(), ["aov"])
    store_stats = star.with_store(
        store_days.groupBy("store_id").agg(summarize("ln_aov").alias("ln_aov"))
    )
    cells = (
        star.with_store_age(store_stats)
        .groupBy(*_GROUP_KEY)
        .agg(pool_summaries("ln_aov").alias("ln_aov"))
    )
    return _fit_on_log_income(materialize(star.with_region(cells)), "ln_aov")


def ols_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Regress the average check on income, population and store age, without an intercept."""
    fit = fit_levels(regression_cells(spark, source))
    return fit.coefficients().withColumnRenamed("n", "n_cells")


def ols_loglog(spark: SparkSession, source: Source) -> DataFrame:
    """Regress the log average check on log income, population and store age."""
    fit = fit_loglog(regression_cells(spark, source))
    return fit.coefficients().withColumnRenamed("n", "n_cells")


def income_elasticity(
    spark: SparkSession, source: Source, income_rise: float = 0.10
) -> DataFrame:
    """Estimate the percent change in order value for ``income_rise``, with a 95% interval."""
    z_scores = {
        "percent_change": 0,
        "percent_lower": -rules.Z_95,
        "percent_upper": rules.Z_95,
    }
    percent_exprs = (
        f"100 * expm1((coef + {z} * se) * log1p({income_rise})) AS {name}"
        for name, z in z_scores.items()
    )
    income_term = ols_loglog(spark, source).filter(F.col("term") == LOG_INCOME)
    return income_term.selectExpr("coef AS elasticity", "se", *percent_exprs)


def ols_fit_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Report R-squared, the F test, likelihood and information criteria for both regressions.

    The levels model has no intercept, so its R-squared is uncentred and not comparable.
    """
    return _describe_both_fits(regression_cells(spark, source), LinearFit.statistics)


def ols_diagnostics(spark: SparkSession, source: Source) -> DataFrame:
    """Check both regressions for non-normal or correlated residuals and for ill-conditioning."""
    describe_fn = partial(residual_diagnostics, order=_GROUP_KEY)
    return _describe_both_fits(regression_cells(spark, source), describe_fn)


def ols_residuals(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the actual average check with the log-log regression's prediction.

    Returns one row per region and store age. A large shortfall is not explained by income.
    """
    fit = fit_loglog(materialize(regression_cells(spark, source)))
    return fit.rows.select(
        *_GROUP_KEY,
        F.exp(fit.fitted() + fit.residual()).alias("avg_check"),
        F.exp(fit.fitted()).alias("expected_check"),
        (100 * F.expm1(fit.residual())).alias("percent_off"),
    )


def store_day_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Fit the log-log model on all store-days, with standard errors clustered by region.

    Income varies only between regions, so use ``cluster_se`` rather than ``se`` for inference.
    """
    fit = fit_store_days(open_star(spark, source))
    terms = zip(fit.terms, fit.coef, fit.se, fit.clustered_se("region"), strict=True)
    schema = "term string, coef double, se double, cluster_se double, n bigint"
    return create_local_df(spark, [(*term, fit.n) for term in terms], schema)


def robust_income_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Fit the log-log model on all store-days with Huber loss to limit the effect of outliers."""
    star = open_star(spark, source)
    facts = with_logs(
        with_predictors(star, star.with_store(star.window())), ["aov", "avg_income"]
    )
    fit = fit_huber_regression(
        facts, "ln_aov", _LOG_PREDICTORS, omit_if_constant=[OLD_STORE]
    )
    terms = zip(fit.start.terms, fit.coef, fit.start.coef, strict=True)
    schema = "term string, coef double, ols_coef double, scale double, n bigint"
    return create_local_df(
        spark, [(*term, fit.scale, fit.start.n) for term in terms], schema
    )


def screened_income_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Run :func:`store_day_elasticity` excluding days distorted by returns, tests or typos."""
    star = open_star(spark, source)
    distorted_days = detect_anomalous_days(star, star.window()).filter("distorted")
    return store_day_elasticity(spark, star.without(distorted_days))


def _fit_on_log_income(cells: DataFrame, response_col: str) -> LinearFit:
    cells = with_logs(with_old_store_indicator(cells), ["avg_income"])
    return fit_least_squares(
        cells,
        response_col,
        _LOG_PREDICTORS,
        omit_if_constant=[OLD_STORE],
        keep=_GROUP_KEY,
    )


def _describe_both_fits(
    cells: DataFrame, describe_fn: Callable[[LinearFit], DataFrame]
) -> DataFrame:
    cells = materialize(cells)

    def describe_model(
        model_name: str, fit_fn: Callable[[DataFrame], LinearFit]
    ) -> DataFrame:
        return describe_fn(fit_fn(cells)).select(F.lit(model_name).alias("model"), "*")

    results = run_concurrently(
        cells.sparkSession,
        partial(describe_model, "levels", fit_levels),
        partial(describe_model, "loglog", fit_loglog),
    )
    return reduce(DataFrame.unionByName, results)
