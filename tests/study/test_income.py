import numpy as np
import pytest

from tests.support import brute_force
from tests.support.compare import assert_columns, to_indexed_pandas
from tillhouse.study import income

LEVEL_TERMS = ["avg_income", "population", "store_age_old"]
LOG_TERMS = ["intercept", "ln_avg_income", "population", "store_age_old"]


def add_log_columns(df):
    df = df[(df.aov > 0) & (df.avg_income > 0)]
    return df.assign(ln_avg_income=np.log(df.avg_income), ln_aov=np.log(df.aov))


def fit(df, terms, response):
    return brute_force.least_squares(df[terms].to_numpy(float), df[response].to_numpy())


@pytest.fixture
def fits(facts):
    cell_means = facts.groupby(["region", "store_age"])[
        ["intercept", "aov", *LEVEL_TERMS]
    ].mean()
    return {
        "levels": fit(cell_means.dropna(), LEVEL_TERMS, "aov"),
        "loglog": fit(add_log_columns(cell_means), LOG_TERMS, "ln_aov"),
    }


@pytest.mark.parametrize(
    ("job", "model", "terms"),
    [
        (income.ols_levels, "levels", LEVEL_TERMS),
        (income.ols_loglog, "loglog", LOG_TERMS),
    ],
)
def test_coefficient_tables(spark, star, fits, job, model, terms):
    expected = fits[model]
    actual = job(spark, star).toPandas()
    t_stats = expected.coef / expected.se
    p_values = [max(brute_force.f_tail(t**2, 1, expected.df), 1e-12) for t in t_stats]
    assert list(actual.term) == terms
    assert_columns(
        actual, {"coef": expected.coef, "se": expected.se, "n_cells": len(expected.y)}
    )
    assert_columns(
        actual,
        {"t": t_stats, "p": p_values, "ci_lower": 2 * actual.coef - actual.ci_upper},
    )
    for t_critical in (actual.ci_upper - actual.coef) / actual.se:
        assert brute_force.f_tail(t_critical**2, 1, expected.df) == pytest.approx(0.05)


def test_elasticity(spark, star, fits):
    coef = fits["loglog"].coef[1]
    se = fits["loglog"].se[1]
    expected = {
        "elasticity": coef,
        "se": se,
        "percent_change": 100 * (1.1**coef - 1),
        "percent_lower": 100 * (1.1 ** (coef - 1.96 * se) - 1),
        "percent_upper": 100 * (1.1 ** (coef + 1.96 * se) - 1),
    }
    assert_columns(income.income_elasticity(spark, star), expected)


def test_fit_statistics(spark, star, fits):
    actual = to_indexed_pandas(income.ols_fit_stats(spark, star), "model")
    for model, expected in fits.items():
        (n, k), centred = expected.x.shape, model == "loglog"
        variance = np.mean(expected.residuals**2)
        r2 = 1 - variance / np.mean((expected.y - centred * expected.y.mean()) ** 2)
        f_stat = r2 / (k - centred) / ((1 - r2) / (n - k))
        log_likelihood = (
            -np.sum(expected.residuals**2 / variance + np.log(2 * np.pi * variance)) / 2
        )
        statistics = {
            "n": n,
            "df_model": k - centred,
            "df_resid": n - k,
            "centred": centred,
            "r2": r2,
            "adj_r2": 1 - (1 - r2) * (n - centred) / (n - k),
            "f": f_stat,
            "p": max(brute_force.f_tail(f_stat, k - centred, n - k), 1e-12),
            "log_likelihood": log_likelihood,
            "aic": 2 * k - 2 * log_likelihood,
            "bic": k * np.log(n) - 2 * log_likelihood,
        }
        assert_columns(actual.loc[[model]], statistics)


def test_diagnostics(spark, star, fits):
    actual = to_indexed_pandas(income.ols_diagnostics(spark, star), "model")
    for model, expected in fits.items():
        residuals = expected.residuals
        z = (residuals - residuals.mean()) / residuals.std()
        skew, kurtosis = np.mean(z**3), np.mean(z**4)
        jarque_bera = len(z) / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
        statistics = {
            "skew": skew,
            "kurtosis": kurtosis,
            "jarque_bera": jarque_bera,
            "jarque_bera_p": max(np.exp(-jarque_bera / 2), 1e-12),
            "omnibus_p": max(np.exp(-actual.omnibus[model] / 2), 1e-12),
            "durbin_watson": np.sum(np.diff(residuals) ** 2) / np.sum(residuals**2),
            "condition_number": np.linalg.cond(expected.x),
        }
        assert_columns(actual.loc[[model]], statistics, 1e-7)


def test_residuals(spark, star, fits):
    observed_aov = np.exp(fits["loglog"].y)
    ratios = np.exp(fits["loglog"].residuals)
    actual = to_indexed_pandas(income.ols_residuals(spark, star), "region", "store_age")
    assert_columns(
        actual, {"avg_check": observed_aov, "expected_check": observed_aov / ratios}
    )
    assert_columns(actual, {"percent_off": 100 * (ratios - 1)})


def test_store_day_fit_with_clustered_standard_errors(spark, star, facts):
    daily_df = add_log_columns(facts)
    expected = fit(daily_df, LOG_TERMS, "ln_aov")
    scores = (
        daily_df[LOG_TERMS]
        .mul(expected.residuals, axis=0)
        .groupby(daily_df.region)
        .sum()
        .to_numpy()
    )
    sandwich_cov = expected.bread @ scores.T @ scores @ expected.bread
    correction = len(scores) / (len(scores) - 1) * (len(daily_df) - 1) / expected.df
    actual = income.store_day_elasticity(spark, star).toPandas()
    assert_columns(
        actual, {"coef": expected.coef, "se": expected.se, "n": len(daily_df)}
    )
    assert_columns(actual, {"cluster_se": np.sqrt(correction * np.diag(sandwich_cov))})


def test_robust_fit(spark, star, facts):
    ols_fit = fit(add_log_columns(facts), LOG_TERMS, "ln_aov")
    coef, scale = brute_force.huber(ols_fit.x, ols_fit.y)
    expected = {
        "coef": coef,
        "ols_coef": ols_fit.coef,
        "scale": scale,
        "n": len(ols_fit.y),
    }
    assert_columns(income.robust_income_elasticity(spark, star), expected, 1e-7)


def test_screened_fit_excludes_aov_outliers(spark, star, facts):
    daily_df = add_log_columns(facts)
    inliers_df = daily_df[
        (daily_df.aov / daily_df.groupby("store_id").aov.transform("median")).between(
            0.2, 5
        )
    ]
    assert len(inliers_df) < len(daily_df)
    actual = income.screened_income_elasticity(spark, star)
    assert_columns(
        actual,
        {"coef": fit(inliers_df, LOG_TERMS, "ln_aov").coef, "n": len(inliers_df)},
    )
