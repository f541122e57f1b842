"""Tail probabilities missing from Spark SQL, evaluated per statistical test, not per fact row."""

import math
import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from numpy.polynomial import Chebyshev
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Minimum reported p-values: one for exact distributions, and one for numerically integrated or
# asymptotic distributions.
EXACT_P_FLOOR = 1e-12
APPROXIMATE_P_FLOOR = 1e-4

# Standard normal probability mass beyond this bound is negligible at double precision.
_NORMAL_INTEGRATION_BOUND = 9.0
# This degree approximates the tails to about ten digits, even with thousands of groups.
_CHEBYSHEV_DEGREE = 200


def normal_tail(z: float) -> float:
    """Return P(Z > z) for a standard normal Z."""
    return math.erfc(z / math.sqrt(2)) / 2


def t_two_sided(t: float, dof: float) -> float:
    """Return P(|T| > |t|) under Student's t distribution."""
    return f_tail(t * t, 1, dof)


def f_tail(f: float, dof1: float, dof2: float) -> float:
    """Return P(F > f), accurate even at a large fact table's trillions of degrees of freedom."""
    odds = f * dof1 / dof2
    if odds <= 0 or math.isinf(odds):
        return float(odds <= 0)
    x, y = 1 / (1 + odds), odds / (1 + odds)
    if x * (dof1 + 2) < y * (dof2 + 2):
        return _incomplete_beta(dof2 / 2, dof1 / 2, x, y)
    return 1 - _incomplete_beta(dof1 / 2, dof2 / 2, y, x)


def studentized_range_tail(num_groups: int, dof: float) -> Callable:
    """Return the studentized range survival function q -> P(Q > q), for scalars and arrays.

    Q is the range of ``num_groups`` normal values divided by an independent estimate of their
    standard deviation. The tail of the unscaled range is smooth, so it is integrated at Chebyshev
    nodes and interpolated, then averaged over the log of the estimated standard deviation.
    """
    z = np.linspace(-_NORMAL_INTEGRATION_BOUND, _NORMAL_INTEGRATION_BOUND, 289)
    normal_cdf = np.vectorize(lambda value: normal_tail(-value))
    quadrature_weights = (
        num_groups * np.exp(-z * z / 2) / math.sqrt(2 * math.pi) * (z[1] - z[0])
    )

    def range_tail(widths: np.ndarray) -> np.ndarray:
        interval_probs = normal_cdf(z) - normal_cdf(z - widths[:, None])
        return 1 - interval_probs ** (num_groups - 1) @ quadrature_weights

    max_width = 2 * _NORMAL_INTEGRATION_BOUND
    interpolant = Chebyshev.interpolate(range_tail, _CHEBYSHEV_DEGREE, [0, max_width])

    std_error = 1 / math.sqrt(2 * dof)
    bound = _NORMAL_INTEGRATION_BOUND * std_error
    log_stddev = np.arange(-bound - 32 / dof, bound, min(0.04, std_error / 2))
    density = np.exp(dof * (log_stddev - np.expm1(2 * log_stddev) / 2))

    def tail(q):
        widths = np.minimum(np.multiply.outer(q, np.exp(log_stddev)), max_width)
        return np.clip(interpolant(widths) @ density / density.sum(), 0, 1)

    return tail


def critical_value(tail: Callable[[float], float], alpha: float) -> float:
    """Find the positive value where a decreasing tail probability equals ``alpha`` by bisection."""
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie between 0 and 1.")
    low, high = 0.0, 1.0
    while tail(high) > alpha:
        low, high = high, 2 * high
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if tail(mid) > alpha else (low, mid)
    return (low + high) / 2


def f_tail_column(f_col: str, dof1_col: str, dof2_col: str) -> Column:
    """Return each F statistic's p-value, floored at ``EXACT_P_FLOOR``. Nulls are preserved."""

    @F.pandas_udf("double")
    def f_tail_udf(
        statistics: pd.Series, dof1: pd.Series, dof2: pd.Series
    ) -> pd.Series:
        tests = zip(statistics, dof1, dof2, strict=True)
        p_values = [math.nan if pd.isna(test[0]) else f_tail(*test) for test in tests]
        return pd.Series(p_values, dtype=float).clip(lower=EXACT_P_FLOOR)

    return f_tail_udf(f_col, dof1_col, dof2_col)


def tail_column(statistic: Column, tail: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Return the p-value of each row's non-negative statistic under a single smooth distribution.

    The tail is approximated by a Chebyshev series that Spark evaluates natively, without a UDF.
    Results are floored at ``APPROXIMATE_P_FLOOR``.
    """
    bound = math.log1p(critical_value(tail, APPROXIMATE_P_FLOOR))
    series = Chebyshev.interpolate(
        lambda u: np.log(tail(np.expm1(u))), _CHEBYSHEV_DEGREE, [0, bound]
    )
    scaled_stat = F.log1p(statistic) / bound
    angle = F.acos(2 * scaled_stat - 1)
    terms = F.transform(
        F.expr(f"array({', '.join(f'{coef!r}D' for coef in series.coef.tolist())})"),
        lambda coef, degree: coef * F.cos(degree * angle),
    )
    log_tail = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    p_value = F.least(F.exp(log_tail), F.lit(1.0))
    return F.when(scaled_stat < 1, p_value).when(scaled_stat >= 1, APPROXIMATE_P_FLOOR)


def _incomplete_beta(a: float, b: float, x: float, y: float) -> float:
    """Evaluate the regularised incomplete beta function for x up to about the mean and y = 1 - x.

    Uses the continued fraction of DiDonato and Morris (1992). Unlike the textbook form, it works
    from the distance to the mean, which avoids catastrophic cancellation when a or b is very large.
    """
    distance = a * y - b * x
    fraction = lentz_c = a * (distance + 1) / (a + 1)
    lentz_d, delta, m = 0.0, 0.0, 0
    while abs(delta - 1) > 1e-14:
        m += 1
        common_term = m * (b - m) * x / (a + 2 * m - 1)
        numer = common_term * (a + m - 1) * (a + b + m - 1) * x / (a + 2 * m - 1)
        denom = (
            m + common_term + (a + m) * (distance + 1 + m * (1 + y)) / (a + 2 * m + 1)
        )
        lentz_d = 1 / (denom + numer * lentz_d)
        lentz_c = denom + numer / lentz_c
        delta = lentz_c * lentz_d
        fraction *= delta

    def log_power(shape: float, value: float, offset: float) -> float:
        near_mean = abs(offset) < shape / 2
        log_ratio = (
            math.log1p(offset / shape)
            if near_mean
            else math.log(value * (a + b) / shape)
        )
        return shape * log_ratio - _stirling_remainder(shape)

    log_factor = (
        log_power(a, x, -distance)
        + log_power(b, y, distance)
        + _stirling_remainder(a + b)
    )
    return math.sqrt(a * b / (2 * math.pi * (a + b))) * math.exp(log_factor) / fraction


def _stirling_remainder(z: float) -> float:
    """Return ln Gamma(z) minus its Stirling approximation."""
    if z > 50:
        return 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return math.lgamma(z) - (z - 0.5) * math.log(z) + z - math.log(2 * math.pi) / 2
