"""Dense-matrix reference implementations of the statistics, using different methods from the library."""

import math
from collections.abc import Callable, Sequence
from types import SimpleNamespace

import numpy as np
import pandas as pd


def f_tail(f_stat: float, df1: float, df2: float) -> float:
    """Compute the F distribution's upper-tail probability by integrating the density of ln F."""
    nodes, weights = np.polynomial.legendre.leggauss(20)
    width = math.sqrt(2 / df1 + 2 / df2) / 2
    u = math.log(f_stat * df1 / df2) + width * (
        np.arange(400)[:, None] + (nodes + 1) / 2
    )
    log_beta = (
        math.lgamma(df1 / 2) + math.lgamma(df2 / 2) - math.lgamma((df1 + df2) / 2)
    )
    density = np.exp(df1 / 2 * u - (df1 + df2) / 2 * np.logaddexp(0, u) - log_beta)
    return float((density @ weights).sum() * width / 2)


def anova(values: pd.Series, labels: pd.Series) -> dict:
    means = values.groupby(labels).transform("mean")
    ss_between = ((means - values.mean()) ** 2).sum()
    ss_within = ((values - means) ** 2).sum()
    n, n_groups = len(values), labels.nunique()
    result = {"n": n, "groups": n_groups, "between": ss_between, "within": ss_within}
    if not (1 < n_groups < n and ss_within > 0):
        return result | dict.fromkeys(["f", "p", "eta_squared"], math.nan)
    f_stat = ss_between / (n_groups - 1) / (ss_within / (n - n_groups))
    p_value = max(f_tail(f_stat, n_groups - 1, n - n_groups), 1e-12)
    return result | {
        "f": f_stat,
        "p": p_value,
        "eta_squared": ss_between / (ss_between + ss_within),
    }


def least_squares(x: np.ndarray, y: np.ndarray) -> SimpleNamespace:
    column_norms = np.linalg.norm(x, axis=0)
    pseudoinverse = np.linalg.pinv(x / column_norms) / column_norms[:, None]
    coef = pseudoinverse @ y
    xtx_inv = pseudoinverse @ pseudoinverse.T
    residuals = y - x @ coef
    dof = len(y) - len(coef)
    se = np.sqrt(np.diag(xtx_inv) * (residuals @ residuals) / dof)
    return SimpleNamespace(
        x=x, y=y, coef=coef, se=se, residuals=residuals, bread=xtx_inv, df=dof
    )


def huber(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a Huber regression by iteratively reweighted least squares with a fixed scale."""
    ols_fit = least_squares(x, y)
    coef = ols_fit.coef
    scale = np.median(np.abs(ols_fit.residuals)) / 0.6745
    for _ in range(200):
        sqrt_weights = np.sqrt(
            1.345 * scale / np.maximum(np.abs(y - x @ coef), 1.345 * scale)
        )
        coef = least_squares(x * sqrt_weights[:, None], y * sqrt_weights).coef
    return coef, scale


def mixed_model(
    x: np.ndarray,
    y: np.ndarray,
    levels: Sequence[np.ndarray],
    variances: Sequence[float],
    reml: bool = True,
) -> SimpleNamespace:
    """Evaluate a linear mixed model using the dense covariance matrix of each top-level group.

    ``variances`` has one entry per grouping level, followed by the residual variance.
    """
    data = np.column_stack([x, y])
    weighted_data, log_det = np.empty_like(data), 0.0
    for group in pd.unique(levels[0]):
        row_indices = np.flatnonzero(levels[0] == group)
        covariance = variances[-1] * np.eye(len(row_indices))
        for labels, variance in zip(levels, variances, strict=False):
            codes = pd.factorize(labels[row_indices])[0]
            covariance += variance * (codes[:, None] == codes)
        weighted_data[row_indices] = np.linalg.solve(covariance, data[row_indices])
        log_det += np.linalg.slogdet(covariance).logabsdet
    information = x.T @ weighted_data[:, :-1]
    coef = np.linalg.solve(information, x.T @ weighted_data[:, -1])
    weighted_residuals = weighted_data @ np.append(-coef, 1)
    deviance = (
        len(y) * math.log(2 * math.pi) + log_det + (y - x @ coef) @ weighted_residuals
    )
    if reml:
        deviance += np.linalg.slogdet(information).logabsdet - len(coef) * math.log(
            2 * math.pi
        )
    random_effects = [
        variance
        * pd.Series(weighted_residuals).groupby(labels).transform("sum").to_numpy()
        for labels, variance in zip(levels, variances, strict=False)
    ]
    se = np.sqrt(np.diag(np.linalg.inv(information)))
    return SimpleNamespace(
        coef=coef, se=se, log_likelihood=-deviance / 2, effects=random_effects
    )


def is_maximum(
    log_likelihood: Callable[[np.ndarray], float], variances: Sequence[float]
) -> bool:
    """Return whether perturbing each variance, keeping it non-negative, lowers the likelihood."""
    variances = np.array(variances)
    steps = np.diag(np.where(variances > 0, 1e-3 * variances, 1e-5 * variances[-1]))
    neighbours = [
        point
        for point in (*(variances + steps), *(variances - steps))
        if point.min() >= 0
    ]
    baseline = log_likelihood(variances)
    return all(log_likelihood(point) < baseline for point in neighbours)


def k_means_cost(points: np.ndarray, k: int, restarts: int = 200) -> float:
    """Return the lowest k-means cost found by Lloyd's algorithm across random restarts."""
    rng, costs = np.random.default_rng(1), []
    for _ in range(restarts):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(30):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            for cluster in set(labels := squared_distances.argmin(axis=1)):
                centroids[cluster] = points[labels == cluster].mean(axis=0)
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)
