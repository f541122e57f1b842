"""Principal component analysis (PCA) of standardised columns, using their correlation matrix."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tillhouse.errors import FitError
from tillhouse.operators.features import weighted_sum, with_z_scores
from tillhouse.operators.moments import Scatter

# Correlations and eigenvalues closer to zero than this are treated as rounding error.
_ZERO_TOLERANCE = 1e-13


@dataclass(frozen=True)
class PrincipalAxes:
    """A fitted PCA model.

    ``loadings`` has one row per component, by descending variance, and one column per feature.
    """

    z_names: Mapping[str, str]
    measured: Scatter
    loadings: np.ndarray
    eigenvalues: np.ndarray

    @property
    def explained_variance(self) -> np.ndarray:
        """The sample variance (divisor n - 1) of each component's scores."""
        return self.eigenvalues * self.measured.n / (self.measured.n - 1)

    @property
    def variance_ratio(self) -> np.ndarray:
        return self.eigenvalues / self.eigenvalues.sum()

    @property
    def score_names(self) -> list[str]:
        return [f"pc{number}" for number in range(1, len(self.loadings) + 1)]

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add the features' z-scores and the component scores ``pc1``, ``pc2`` and so on."""
        features = [f"`{name}`" for name in self.z_names.values()]
        projections = [weighted_sum(features, axis) for axis in self.loadings]
        standardized_df = with_z_scores(df, self.z_names, self.measured)
        return standardized_df.withColumns(
            dict(zip(self.score_names, projections, strict=True))
        )

    def correlations(self, df: DataFrame, column: str) -> list[float | None]:
        """Return each component's correlation with ``column``, or None if either is constant."""
        products = Scatter.of(
            self.with_scores(df), [*self.score_names, column]
        ).products
        return [
            (
                products[index, -1]
                / math.sqrt(products[index, index] * products[-1, -1])
                if eigenvalue > 0 and products[-1, -1] > 0
                else None
            )
            for index, eigenvalue in enumerate(self.eigenvalues)
        ]


def fit_pca(df: DataFrame, z_names: Mapping[str, str]) -> PrincipalAxes:
    """Fit PCA on non-null features in one pass. ``z_names`` maps each to its z-score column.

    Each component's sign is chosen so that the last feature's loading is positive. Raises
    :class:`FitError` if a feature is constant.
    """
    moments = Scatter.of(df, list(z_names))
    norms = np.sqrt(np.diag(moments.products))
    if constant_cols := [
        name for name, norm in zip(z_names, norms, strict=True) if norm == 0
    ]:
        raise FitError(
            f"A constant feature cannot be standardised: {', '.join(constant_cols)}."
        )
    correlation = moments.products / np.outer(norms, norms)
    if len(z_names) == 2:
        # With two features, the axes are always the diagonals. Hardcoding them makes the
        # uncorrelated case, where any axes are valid, deterministic: the same-sign axis is first.
        loadings = np.array([[1.0, 1.0], [-1.0, 1.0]]) / math.sqrt(2)
        loadings = loadings[::-1] if correlation[0, 1] < -_ZERO_TOLERANCE else loadings
    else:
        loadings = np.linalg.eigh(correlation).eigenvectors.T[::-1]
        loadings = loadings * np.where(loadings[:, -1:] < 0, -1, 1)
    eigenvalues = np.diag(loadings @ correlation @ loadings.T)
    eigenvalues = np.where(eigenvalues > _ZERO_TOLERANCE, eigenvalues, 0)
    return PrincipalAxes(z_names, moments, loadings, eigenvalues)
