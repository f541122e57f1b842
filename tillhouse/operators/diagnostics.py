"""Regression diagnostics: residual normality, serial correlation and condition number."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import create_local_df
from tillhouse.functions.distributions import EXACT_P_FLOOR
from tillhouse.operators.ordering import with_row_number
from tillhouse.operators.regression import LinearFit

_OMNIBUS_MIN_ROWS = 8


def residual_diagnostics(fit: LinearFit, order: Sequence[str]) -> DataFrame:
    """Return a single row of residual diagnostics for a fit with one observation per row.

    Durbin-Watson compares consecutive residuals sorted by ``order``. These columns must be
    retained in the fit and uniquely identify a row.
    """
    residuals = fit.rows.select(*order, fit.residual().alias("_residual"))
    numbered = with_row_number(residuals, order, "_position")
    lagged = numbered.selectExpr("_position + 1 AS _position", "_residual AS _previous")
    skew, kurtosis, durbin_watson = (
        numbered.join(lagged, "_position", "left")
        .agg(
            F.skewness("_residual"),
            F.kurtosis("_residual") + 3,
            F.expr(
                "try_divide(sum(pow(_residual - _previous, 2)), sum(pow(_residual, 2)))"
            ),
        )
        .first()
    )
    n, jarque_bera, omnibus = fit.n, None, None
    if skew is not None:
        jarque_bera = n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
        if n >= _OMNIBUS_MIN_ROWS:
            omnibus = _skew_score(skew, n) ** 2 + _kurtosis_score(kurtosis, n) ** 2
    normality_stats = (
        jarque_bera,
        _chi_square_2_tail(jarque_bera),
        omnibus,
        _chi_square_2_tail(omnibus),
    )
    return create_local_df(
        fit.rows.sparkSession,
        [(n, skew, kurtosis, *normality_stats, durbin_watson, fit.condition_number)],
        "n bigint, skew double, kurtosis double, jarque_bera double, jarque_bera_p double,"
        " omnibus double, omnibus_p double, durbin_watson double, condition_number double",
    )


def _chi_square_2_tail(statistic: float | None) -> float | None:
    return None if statistic is None else max(math.exp(-statistic / 2), EXACT_P_FLOOR)


def _skew_score(skew: float, n: int) -> float:
    """Convert sample skewness to a z-score (D'Agostino, 1970)."""
    variance = 6 * (n - 2) / ((n + 1) * (n + 3))
    excess = (
        36 * (n - 7) * (n * n + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    # W^2 - 1, rearranged to avoid loss of precision for large n.
    w2_minus_1 = 2 * excess / (math.sqrt(4 + 2 * excess) + 2)
    return math.asinh(skew * math.sqrt(w2_minus_1 / (2 * variance))) / math.sqrt(
        math.log1p(w2_minus_1) / 2
    )


def _kurtosis_score(kurtosis: float, n: int) -> float:
    """Convert sample kurtosis to a z-score (Anscombe and Glynn, 1983)."""
    expected = 3 * (n - 1) / (n + 1)
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardized = (kurtosis - expected) / math.sqrt(variance)
    kurtosis_skew = (6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))) * math.sqrt(
        6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))
    )
    dof = 6 + 8 / kurtosis_skew * (
        2 / kurtosis_skew + math.sqrt(1 + 4 / kurtosis_skew**2)
    )
    cube_root = math.cbrt((1 - 2 / dof) / (1 + standardized * math.sqrt(2 / (dof - 4))))
    return (1 - 2 / (9 * dof) - cube_root) / math.sqrt(2 / (9 * dof))
