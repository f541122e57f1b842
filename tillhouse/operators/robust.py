"""Huber regression: squared loss for inliers and linear loss for outliers."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import FitError
from tillhouse.execution import cached
from tillhouse.operators.features import weighted_sum
from tillhouse.operators.moments import unpack_symmetric
from tillhouse.operators.quantiles import exact_median
from tillhouse.operators.regression import LinearFit, fit_least_squares

# Median absolute deviation (MAD) of the standard normal distribution.
_NORMAL_MAD = 0.6745
# In units of the residual scale. Gives 95% efficiency under normal errors (Huber, 1964).
HUBER_THRESHOLD = 1.345

_MAX_ITERATIONS = 200
# Convergence tolerance on the RMS change in fitted values, relative to the residual scale.
_TOLERANCE = 1e-8
# Outliers have zero curvature. A small weight keeps the Hessian invertible if all rows are outliers.
_OUTLIER_CURVATURE = 1e-4


@dataclass(frozen=True)
class RobustFit:
    """Huber fit result. ``start`` is the initial OLS fit; ``coef`` is ordered by ``start.terms``."""

    start: LinearFit
    coef: np.ndarray
    scale: float


def fit_huber_regression(
    df: DataFrame,
    response: str,
    predictors: Sequence[str],
    omit_if_constant: Sequence[str] = (),
    threshold: float = HUBER_THRESHOLD,
) -> RobustFit:
    """Fit a Huber regression with an intercept, treating each row as one observation.

    The scale is estimated once from the exact median absolute OLS residual. The loss is piecewise
    quadratic, so Newton's method (one aggregation per step) converges in a few passes, whereas
    iteratively reweighted least squares would take dozens.
    """
    with cached(df.select(response, *predictors)) as model_df:
        ols_fit = fit_least_squares(
            model_df, response, predictors, omit_if_constant=omit_if_constant
        )
        abs_residuals = ols_fit.rows.select(F.abs(ols_fit.residual()).alias("size"))
        scale = exact_median(abs_residuals, "size") / _NORMAL_MAD
        if scale <= 1e-12 * _rms_fitted_value(ols_fit, ols_fit.coef):
            raise FitError(
                f"Most rows fit {response} exactly, so the residuals have no scale."
            )
        return RobustFit(
            ols_fit,
            _minimise_huber_loss(ols_fit, threshold * scale, _TOLERANCE * scale),
            scale,
        )


def _minimise_huber_loss(
    ols_fit: LinearFit, delta: float, tolerance: float
) -> np.ndarray:
    coef = ols_fit.coef
    loss, step = _compute_loss_and_step(ols_fit, coef, delta)
    for _ in range(_MAX_ITERATIONS):
        if _rms_fitted_value(ols_fit, step) <= tolerance:
            return coef + step
        next_loss, next_step = _compute_loss_and_step(ols_fit, coef + step, delta)
        if next_loss <= loss * (1 + 1e-12):
            coef = coef + step
            loss = next_loss
            step = next_step
        else:
            step = step / 2
    raise FitError(f"The robust fit did not settle in {_MAX_ITERATIONS} passes.")


def _compute_loss_and_step(
    ols_fit: LinearFit, coef: np.ndarray, delta: float
) -> tuple[float, np.ndarray]:
    design = ols_fit.design
    residuals = (
        ols_fit.rows.withColumn(
            "_residual", F.col("_y.mean") - weighted_sum(design, coef)
        )
        .selectExpr(
            "*", f"greatest(-{delta!r}D, least({delta!r}D, _residual)) AS _pull"
        )
        .selectExpr(
            "*",
            f"IF(_pull = _residual, 1D, {_OUTLIER_CURVATURE}D * _pull / _residual) AS _bend",
        )
    )
    neg_gradient_sql = ", ".join(f"sum(_pull * {term})" for term in design)
    hessian_sql = ", ".join(
        f"sum(_bend * {row_term} * {col_term})"
        for index, row_term in enumerate(design)
        for col_term in design[: index + 1]
    )
    loss, neg_gradient, packed_hessian = residuals.selectExpr(
        "sum(_pull * (_residual - _pull / 2))",
        f"array({neg_gradient_sql})",
        f"array({hessian_sql})",
    ).first()
    norms = np.sqrt(np.diag(ols_fit.gram))
    scaled_hessian = unpack_symmetric(packed_hessian, len(design)) / np.outer(
        norms, norms
    )
    return loss, np.linalg.solve(scaled_hessian, neg_gradient / norms) / norms


def _rms_fitted_value(fit: LinearFit, coef: np.ndarray) -> float:
    """Return the root mean square of ``X @ coef``, where ``X`` is the fit's design matrix."""
    return float(np.sqrt(abs(coef @ fit.gram @ coef) / fit.n))
