"""Profile likelihood for random-intercept models, computed from statistics aggregated in Spark.

Let Z be the columns (1, predictors, response), and let *ratio* be an intercept variance divided by
the error variance. For a group of n rows, the group mean of Z has weight n / (1 + n * ratio), and
the deviations from that mean have weight 1. The coefficients and error variance have closed-form
solutions, so only the ratios need numerical optimisation (Patterson and Thompson, 1971).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from tillhouse.errors import FitError

_LARGEST_RATIO_EXPONENT = 12
_RATIO_TOLERANCE = 1e-11
_MAX_REFINEMENTS = 200


@dataclass(frozen=True)
class SizeClasses:
    """Sufficient statistics for groups bucketed by size, and also by parent in a nested model.

    Arrays have one entry per class, and ``mean`` and ``scatter`` summarise its group means.
    ``within`` is a single matrix of the pooled within-group cross-products.
    """

    parent: np.ndarray
    size: np.ndarray
    groups: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray
    within: np.ndarray

    def weights(self, ratio: float) -> np.ndarray:
        return self.size / (1 + self.size * ratio)

    def log_determinant(self, ratio: float) -> float:
        return float(self.groups @ np.log1p(self.size * ratio))

    def between(
        self, weights: np.ndarray, centre: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return the weighted cross-products of the group means about ``centre``."""
        deviations = self.mean - centre
        weighted_scatter = np.einsum("c,cij->ij", weights, self.scatter)
        return weighted_scatter + (deviations.T * (weights * self.groups)) @ deviations

    def parents(self, ratio: float) -> "SizeClasses":
        """Integrate out this level's intercepts at ``ratio`` and return parent-level statistics."""
        weights = self.weights(ratio)
        class_weights = weights * self.groups
        size = np.bincount(self.parent, class_weights)
        sums = np.column_stack(
            [np.bincount(self.parent, class_weights * column) for column in self.mean.T]
        )
        mean = sums / size[:, None]
        return SizeClasses(
            parent=np.zeros(len(size), int),
            size=size,
            groups=np.ones(len(size)),
            mean=mean,
            scatter=np.zeros((len(size), *self.within.shape)),
            within=self.within + self.between(weights, mean[self.parent]),
        )


@dataclass(frozen=True)
class Profile:
    """The best fit at fixed ratios (outermost first), with the deviance slope in the last ratio."""

    ratios: tuple[float, ...]
    coef: np.ndarray
    inverse_information: np.ndarray
    error_variance: float
    deviance: float
    restricted: bool
    slope: float = math.nan

    def rate_of_change(self, d_cross_products: np.ndarray, d_log_det: float) -> float:
        """Differentiate the deviance, given the cross-product and log-determinant derivatives."""
        residual = np.append(-self.coef, 1)
        derivative = (
            d_log_det + residual @ d_cross_products @ residual / self.error_variance
        )
        if self.restricted:
            derivative += (self.inverse_information * d_cross_products[:-1, :-1]).sum()
        return float(derivative)


def evaluate_profile(
    classes: SizeClasses, ratio: float, n: int, restricted: bool
) -> Profile:
    """Evaluate the profile likelihood of a one-level model at the given variance ratio."""
    weights = classes.weights(ratio)
    cross_products = classes.within + classes.between(weights)
    information = cross_products[:-1, :-1]
    xty = cross_products[:-1, -1]
    inverse = np.linalg.inv(information)
    coef = inverse @ xty
    dof = n - len(coef) * restricted
    variance = float(cross_products[-1, -1] - coef @ xty) / dof
    deviance = dof * (math.log(2 * math.pi * variance) + 1) + classes.log_determinant(
        ratio
    )
    if restricted:
        deviance += np.linalg.slogdet(information).logabsdet
    fit = Profile((ratio,), coef, inverse, variance, deviance, restricted)
    slope = fit.rate_of_change(-classes.between(weights**2), classes.groups @ weights)
    return replace(fit, slope=slope)


def best_one_level(classes: SizeClasses, n: int, restricted: bool) -> Profile:
    """Maximise the likelihood of a one-level model over its variance ratio."""
    return _minimise_deviance(
        lambda ratio: evaluate_profile(classes, ratio, n, restricted),
        classes.size.max(),
    )


def best_two_levels(classes: SizeClasses, n: int, restricted: bool) -> Profile:
    """Maximise a two-level nested likelihood, refitting the outer ratio for each inner ratio."""

    def evaluate(ratio: float) -> Profile:
        parents = classes.parents(ratio)
        outer_fit = best_one_level(parents, n, restricted)
        (outer_ratio,) = outer_fit.ratios
        conditional_var = (outer_ratio / (1 + outer_ratio * parents.size))[
            classes.parent
        ]
        predicted = (parents.mean.T * parents.size).T[classes.parent] * conditional_var[
            :, None
        ]
        weights = classes.weights(ratio)
        slope = outer_fit.rate_of_change(
            -classes.between(weights**2, predicted),
            classes.groups @ (weights - conditional_var * weights**2),
        )
        deviance = outer_fit.deviance + classes.log_determinant(ratio)
        return replace(
            outer_fit, ratios=(outer_ratio, ratio), deviance=deviance, slope=slope
        )

    return _minimise_deviance(evaluate, classes.size.max())


def _minimise_deviance(
    evaluate: Callable[[float], Profile], max_group_size: float
) -> Profile:
    """Bracket local minima on a grid of powers of ten, refine each, and return the lowest.

    The search uses the slope rather than the deviance itself because, with billions of rows,
    rounding error in the deviance exceeds the differences near its minimum.
    """
    min_exponent = -math.ceil(math.log10(max_group_size)) - 1
    exponents = range(min_exponent, _LARGEST_RATIO_EXPONENT + max(min_exponent, 0) + 1)
    grid = [evaluate(0.0), *(evaluate(10.0**exponent) for exponent in exponents)]
    minima = [grid[0]] if grid[0].slope >= 0 else []
    for low, high in pairwise(grid):
        if low.slope < 0 <= high.slope:
            minima.append(_find_slope_root(evaluate, low, high))
    if not minima:
        raise FitError("The likelihood has no maximum: the errors have no variance.")
    return min(minima, key=lambda minimum: minimum.deviance)


def _find_slope_root(
    evaluate: Callable[[float], Profile], low: Profile, high: Profile
) -> Profile:
    """Find a bracketed root of the slope using the Illinois variant of false position."""
    far_ratio = low.ratios[-1]
    far_slope = low.slope
    current = high
    for _ in range(_MAX_REFINEMENTS):
        ratio = current.ratios[-1]
        if current.slope == 0 or abs(far_ratio - ratio) <= _RATIO_TOLERANCE * ratio:
            break
        trial = evaluate(
            ratio + (far_ratio - ratio) * current.slope / (current.slope - far_slope)
        )
        if (trial.slope < 0) == (current.slope < 0):
            far_slope /= 2
        else:
            far_ratio, far_slope = ratio, current.slope
        current = trial
    return current
