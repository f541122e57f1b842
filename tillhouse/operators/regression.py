"""Least squares regression from a cross-product matrix computed in a single Spark aggregation."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import FitError
from tillhouse.execution import create_local_df
from tillhouse.functions.distributions import (
    EXACT_P_FLOOR,
    critical_value,
    f_tail,
    t_two_sided,
)
from tillhouse.operators.features import (
    prepare_model_input,
    model_value_exprs,
    weighted_sum,
)
from tillhouse.operators.moments import Scatter, scatter

INTERCEPT = "intercept"

# Unit-norm columns are collinear if a linear combination of them has a squared norm below this.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """A least squares fit. ``gram`` is X'X in the order of ``terms``."""

    rows: DataFrame
    predictors: list[str]
    has_intercept: bool
    coef: np.ndarray
    gram: np.ndarray
    gram_inverse: np.ndarray
    n: int
    rss: float
    tss: float

    @property
    def terms(self) -> list[str]:
        return [INTERCEPT] * self.has_intercept + self.predictors

    @property
    def design(self) -> list[str]:
        """The SQL expression for each column of the design matrix."""
        return ["1D"] * self.has_intercept + [f"`{name}`" for name in self.predictors]

    @property
    def df_resid(self) -> int:
        return self.n - len(self.coef)

    @property
    def se(self) -> np.ndarray:
        """Classical standard errors."""
        return np.sqrt(np.diag(self.gram_inverse) * self.rss / self.df_resid)

    @property
    def condition_number(self) -> float:
        """The ratio of the largest to the smallest singular value of the unscaled design matrix."""
        # The smallest eigenvalue of X'X is lost to rounding, so use the largest of its inverse.
        return math.sqrt(
            np.linalg.norm(self.gram, 2) * np.linalg.norm(self.gram_inverse, 2)
        )

    def fitted(self) -> Column:
        return weighted_sum(self.design, self.coef)

    def residual(self) -> Column:
        """Return the residual (observed minus fitted) expression for the model's ``rows``."""
        return F.col("_y.mean") - self.fitted()

    def coefficients(self, alpha: float = 0.05) -> DataFrame:
        """Return one row per term, with its t-test and confidence interval.

        ``t`` and ``p`` are null for a perfect fit.
        """
        t_critical = critical_value(lambda t: t_two_sided(t, self.df_resid), alpha)
        records = []
        for term, coef, se in zip(self.terms, self.coef, self.se, strict=True):
            t = p = None
            if se > 0:
                t = coef / se
                p = max(t_two_sided(t, self.df_resid), EXACT_P_FLOOR)
            records.append(
                (
                    term,
                    coef,
                    se,
                    t,
                    p,
                    coef - t_critical * se,
                    coef + t_critical * se,
                    self.n,
                )
            )
        return create_local_df(
            self.rows.sparkSession,
            records,
            "term string, coef double, se double, t double, p double,"
            " ci_lower double, ci_upper double, n bigint",
        )

    def statistics(self) -> DataFrame:
        """Return one row of fit statistics. R-squared is centred only with an intercept."""
        n = self.n
        num_terms = len(self.coef)
        df_model = len(self.predictors)
        df_resid = self.df_resid
        r2 = adj_r2 = f = p = log_likelihood = aic = bic = None
        if self.tss > 0:
            r2 = 1 - self.rss / self.tss
            adj_r2 = 1 - (1 - r2) * (df_model + df_resid) / df_resid
        if self.rss > 0:
            log_likelihood = -n / 2 * (math.log(2 * math.pi * self.rss / n) + 1)
            aic = 2 * num_terms - 2 * log_likelihood
            bic = num_terms * math.log(n) - 2 * log_likelihood
        if self.rss > 0 and df_model > 0:
            f = ((self.tss - self.rss) / df_model) / (self.rss / df_resid)
            p = max(f_tail(f, df_model, df_resid), EXACT_P_FLOOR)
        model_info = (n, df_model, df_resid, self.has_intercept)
        return create_local_df(
            self.rows.sparkSession,
            [(*model_info, r2, adj_r2, f, p, log_likelihood, aic, bic)],
            "n bigint, df_model int, df_resid bigint, centred boolean, r2 double, adj_r2 double,"
            " f double, p double, log_likelihood double, aic double, bic double",
        )

    def clustered_se(self, cluster_col: str) -> list[float | None]:
        """Return cluster-robust (sandwich) standard errors, clustered by ``cluster_col``.

        The column must be retained in the fit's ``rows`` (see ``keep``). Applies the standard
        small-sample correction. Every value is None if there is only one cluster.
        """
        score_cols = [f"_score{index}" for index in range(len(self.coef))]
        residuals_df = self.rows.withColumn("_summed", self.residual() * F.col("_y.n"))
        cluster_scores_df = residuals_df.groupBy(cluster_col).agg(
            *(
                F.expr(f"sum(_summed * {term_expr}) AS {score_col}")
                for term_expr, score_col in zip(self.design, score_cols, strict=True)
            )
        )
        influences = [
            weighted_sum(score_cols, weights) for weights in self.gram_inverse
        ]
        num_clusters, *variances = cluster_scores_df.agg(
            F.count("*"), *(F.sum(influence * influence) for influence in influences)
        ).first()
        if num_clusters < 2:
            return [None] * len(variances)
        correction = num_clusters / (num_clusters - 1) * (self.n - 1) / self.df_resid
        return [math.sqrt(correction * variance) for variance in variances]


def fit_least_squares(
    df: DataFrame,
    response: str,
    predictors: Sequence[str],
    intercept: bool = True,
    omit_if_constant: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> LinearFit:
    """Regress ``response``, a numeric or summary column, on the predictors using complete rows.

    Columns in ``keep`` are retained in the fit's ``rows``, for clustering or ordering residuals.
    Raises :class:`FitError` if the terms are collinear or leave no residual degrees of freedom.
    """
    df = prepare_model_input(df, response, predictors, keep)
    moments_row, ss_within_rows = df.agg(
        scatter(model_value_exprs(predictors), weight="_y.n"), F.sum("_y.ss")
    ).first()
    moments = Scatter.from_row(moments_row)
    col_indices = select_predictor_indices(
        predictors, np.diag(moments.products), omit_if_constant
    )
    names = [predictors[index] for index in col_indices]
    if moments.n <= len(col_indices) + intercept:
        raise FitError(f"{moments.n} observations are too few to fit {response}.")

    n = moments.n
    mean = moments.mean[[*col_indices, -1]]
    centred = moments.products[np.ix_([*col_indices, -1], [*col_indices, -1])]
    centred[-1, -1] += ss_within_rows
    uncentred = centred + n * np.outer(mean, mean)
    products = centred if intercept else uncentred
    if column_rank(products[:-1, :-1]) < len(col_indices):
        raise FitError(f"The terms for {response} are collinear: {', '.join(names)}.")

    inverse = _scaled_inverse(products[:-1, :-1])
    coef = inverse @ products[:-1, -1]
    tss = float(products[-1, -1])
    rss = max(tss - float(coef @ products[:-1, -1]), 0.0)
    gram = uncentred[:-1, :-1]
    if intercept:
        x_mean = mean[:-1]
        coef = np.r_[mean[-1] - x_mean @ coef, coef]
        gram = _build_bordered_matrix(n, n * x_mean, gram)
        inverse = _build_bordered_matrix(
            1 / n + x_mean @ inverse @ x_mean, -inverse @ x_mean, inverse
        )
    return LinearFit(df, names, intercept, coef, gram, inverse, n, rss, tss)


def fit_lines_by_group(
    df: DataFrame, group_cols: Sequence[str], x: str, y: str
) -> DataFrame:
    """Fit a simple linear regression of ``y`` on ``x`` per group in a single aggregation.

    Returns ``n``, ``intercept``, ``slope``, ``slope_se`` and ``r2``, null where undefined.
    """
    moments = scatter([f"double(`{x}`)", f"double(`{y}`)"]).alias("m")
    moments_df = df.dropna(subset=[x, y]).groupBy(*group_cols).agg(moments)
    return (
        moments_df.selectExpr(
            "*", "m.products[0] AS xx", "m.products[1] AS xy", "m.products[2] AS yy"
        )
        .withColumn("slope", F.try_divide("xy", "xx"))
        .selectExpr(
            *(f"`{name}`" for name in group_cols),
            "m.n",
            "m.mean[1] - slope * m.mean[0] AS intercept",
            "slope",
            "sqrt(try_divide(greatest(yy - slope * xy, 0), (m.n - 2) * xx)) AS slope_se",
            "try_divide(slope * xy, yy) AS r2",
        )
    )


def select_predictor_indices(
    predictors: Sequence[str], variation: np.ndarray, omit_if_constant: Sequence[str]
) -> list[int]:
    """Return the predictor indices, excluding constant predictors in ``omit_if_constant``."""
    return [
        index
        for index, name in enumerate(predictors)
        if variation[index] > 0 or name not in omit_if_constant
    ]


def column_rank(products: np.ndarray, squared_norms: np.ndarray | None = None) -> int:
    """Return the numerical rank of a cross-product matrix, independent of column scale."""
    norms = np.sqrt(np.diag(products) if squared_norms is None else squared_norms)
    norms[norms == 0] = 1
    eigenvalues = np.linalg.eigvalsh(products / np.outer(norms, norms))
    return int((eigenvalues > _RANK_TOLERANCE).sum())


def _scaled_inverse(products: np.ndarray) -> np.ndarray:
    """Invert a cross-product matrix, scaling it to a unit diagonal for numerical stability.

    Column scales can differ widely, such as a population count and a 0/1 indicator.
    """
    norms = np.sqrt(np.diag(products))
    scale = np.outer(norms, norms)
    return np.linalg.inv(products / scale) / scale


def _build_bordered_matrix(
    corner: float, border: np.ndarray, submatrix: np.ndarray
) -> np.ndarray:
    return np.block(
        [[np.array([[corner]]), border[None, :]], [border[:, None], submatrix]]
    )
