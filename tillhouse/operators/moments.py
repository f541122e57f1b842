"""Mergeable moment aggregates used by the statistical tests and models.

A *summary* is a struct column ``(n, mean, ss)``: the count, the mean and the sum of squared
deviations from the mean. Fine-grained summaries roll up exactly into coarser ones, so the fact
table is scanned once, aggregated by store, and all later steps work on one row per store.

Deviations use Spark's streaming covariance instead of raw sums of squares, which suffer from
catastrophic cancellation when the mean is large relative to the spread. Constant values have a
variance of exactly zero.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def summarize(value_expr: str) -> Column:
    """Aggregate the non-null values of a SQL expression into a summary."""
    x = f"double({value_expr})"
    mean = f"IF({_is_constant_sql(x)}, min({x}), avg({x}))"
    ss = f"IF({_is_constant_sql(x)}, 0D, var_pop({x}) * count({x}))"
    return F.expr(
        f"named_struct('n', count({x}), 'mean', {mean}, 'ss', coalesce({ss}, 0D))"
    )


def pool_summaries(summary_col: str) -> Column:
    """Aggregate a summary column into the summary of all the underlying values."""
    n, mean, ss_between, ss_within = _pooled_moments_sql(summary_col)
    return F.expr(
        f"named_struct('n', {n}, 'mean', {mean}, 'ss', {ss_between} + {ss_within})"
    )


def decompose_variance(summary_col: str) -> list[Column]:
    """Aggregate one summary per group into ``n``, ``groups``, ``ss_between`` and ``ss_within``."""
    n, _, ss_between, ss_within = _pooled_moments_sql(summary_col)
    return [
        F.expr(f"{n} AS n"),
        F.expr(f"count_if({summary_col}.n > 0) AS groups"),
        F.expr(f"{ss_between} AS ss_between"),
        F.expr(f"{ss_within} AS ss_within"),
    ]


def sample_variance(summary_col: str) -> Column:
    """Return a summary's sample variance (divisor n - 1), or null for fewer than two values."""
    return F.expr(
        f"IF({summary_col}.n > 1, {summary_col}.ss / ({summary_col}.n - 1), NULL)"
    )


def mean_interval(
    summary_col: str, z: float, sample_size_col: str | None = None
) -> dict[str, Column]:
    """Return the ``std_error``, ``ci_lower`` and ``ci_upper`` columns for a summary's mean.

    The standard error uses ``sample_size_col``, which defaults to the summary's count.
    """
    mean = F.col(f"{summary_col}.mean")
    se = F.sqrt(
        sample_variance(summary_col) / F.col(sample_size_col or f"{summary_col}.n")
    )
    se = F.when(F.col(f"{summary_col}.n") > 1, se)
    return {"std_error": se, "ci_lower": mean - z * se, "ci_upper": mean + z * se}


def scatter(value_exprs: Sequence[str], weight: str = "1") -> Column:
    """Aggregate several non-null SQL expressions into the struct ``(n, mean, products)``.

    ``weight`` is each row's frequency weight. ``products`` is the lower triangle of the centred
    cross-product matrix, in row-major order.
    """
    means = ", ".join(_weighted_mean_sql(expr, weight) for expr in value_exprs)
    products = ", ".join(
        _cross_product_sql(x, y, weight)
        for index, x in enumerate(value_exprs)
        for y in value_exprs[: index + 1]
    )
    return F.expr(
        f"named_struct('n', coalesce(sum({weight}), 0),"
        f" 'mean', array({means}), 'products', array({products}))"
    )


@dataclass(frozen=True)
class Scatter:
    """The count, means and centred cross-product matrix of a small set of columns."""

    n: int
    mean: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Scatter":
        """Compute the moments of non-null numeric columns in one pass."""
        value_exprs = [f"double(`{name}`)" for name in columns]
        return cls.from_row(df.agg(scatter(value_exprs)).first()[0])

    @classmethod
    def from_row(cls, row: Row) -> "Scatter":
        return cls(
            row.n,
            np.array(row.mean, float),
            unpack_symmetric(row.products, len(row.mean)),
        )

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations (divisor n)."""
        return np.sqrt(np.diag(self.products) / max(self.n, 1))


def unpack_symmetric(triangles: Sequence, size: int) -> np.ndarray:
    """Expand one packed lower triangle, or a list of them, into full symmetric matrices."""
    values = np.asarray(triangles, float)
    matrices = np.empty((*values.shape[:-1], size, size))
    row_idx, col_idx = np.tril_indices(size)
    matrices[..., row_idx, col_idx] = matrices[..., col_idx, row_idx] = values
    return matrices


def _is_constant_sql(x: str) -> str:
    """Build a SQL check that ``x`` is constant, allowing for rounding error in equal ratios."""
    return f"(max({x}) - min({x}) <= 1e-15 * abs(max({x})))"


def _weighted_mean_sql(x: str, weight: str) -> str:
    return f"IF({_is_constant_sql(x)}, min({x}), try_divide(sum({weight} * {x}), sum({weight})))"


def _cross_product_sql(x: str, y: str, weight: str) -> str:
    """Build SQL for the weighted sum of (x - mean x)(y - mean y) from two unweighted co-moments."""
    product = f"regr_sxy({x}, {weight} * {y}) - {_weighted_mean_sql(y, weight)} * regr_sxy({x}, {weight})"
    if x == y:
        product = f"greatest({product}, 0D)"
    return f"coalesce(IF({_is_constant_sql(x)} OR {_is_constant_sql(y)}, 0D, {product}), 0D)"


def _pooled_moments_sql(summary_col: str) -> tuple[str, str, str, str]:
    n = f"{summary_col}.n"
    mean = f"{summary_col}.mean"
    return (
        f"coalesce(sum({n}), 0)",
        _weighted_mean_sql(mean, n),
        _cross_product_sql(mean, mean, n),
        f"coalesce(sum({summary_col}.ss), 0D)",
    )
