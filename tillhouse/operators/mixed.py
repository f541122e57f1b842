"""Linear mixed models with random intercepts at one level or two nested levels.

Spark aggregates the input to one row per innermost group, then to one row per *size class*: the
groups of equal size under one parent. These are sufficient statistics for the likelihood, so the
optimiser never rescans the input. Random effects are predicted in Spark, one row per group.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.errors import FitError
from tillhouse.execution import create_local_df, materialize
from tillhouse.functions.distributions import APPROXIMATE_P_FLOOR, normal_tail
from tillhouse.operators import likelihood
from tillhouse.operators.features import (
    prepare_model_input,
    model_value_exprs,
    weighted_sum,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.moments import scatter, unpack_symmetric
from tillhouse.operators.regression import (
    INTERCEPT,
    column_rank,
    select_predictor_indices,
)


@dataclass(frozen=True)
class MixedFit:
    """Estimates of a :class:`MixedModel`. ``variances`` is ordered by level, outermost first."""

    model: "MixedModel"
    coef: np.ndarray
    se: np.ndarray
    variances: tuple[float, ...]
    error_variance: float
    log_likelihood: float

    def coefficients(self, alpha: float = 0.05) -> DataFrame:
        """Return one row per fixed effect, with its z-test and confidence interval."""
        z_critical = NormalDist().inv_cdf(1 - alpha / 2)
        records = []
        for term, coef, se in zip(self.model.terms, self.coef, self.se, strict=True):
            p = max(2 * normal_tail(abs(coef / se)), APPROXIMATE_P_FLOOR)
            records.append(
                (
                    term,
                    coef,
                    se,
                    coef / se,
                    p,
                    coef - z_critical * se,
                    coef + z_critical * se,
                )
            )
        return create_local_df(
            self.model.groups.sparkSession,
            records,
            "term string, coef double, se double, z double, p double,"
            " ci_lower double, ci_upper double",
        )

    def effects(self) -> DataFrame:
        """Predict the random intercepts. Smaller groups are shrunk further towards zero.

        Returns one row per innermost group: ``n``, the mean ``fixed_part`` and ``mean_residual``,
        the ``parent_effect`` (zero with one level), and the group's own ``effect`` with its
        standard error ``effect_se``, which treats all other estimates as known.
        """
        model = self.model
        ratios = [variance / self.error_variance for variance in self.variances]
        mean_exprs = [f"mean[{position}]" for position in model.positions]
        fixed_part = weighted_sum(mean_exprs, self.coef[1:], self.coef[0])
        n = F.col("n")
        groups_df = model.groups.select(
            *model.levels,
            n,
            fixed_part.alias("fixed_part"),
            (F.element_at("mean", -1) - fixed_part).alias("mean_residual"),
            (n / (1 + n * ratios[-1])).alias("_weight"),
        )
        if len(model.levels) == 1:
            groups_df = groups_df.withColumn("parent_effect", F.lit(0.0))
        else:
            parent_col, child_col = model.levels
            numerator = ratios[0] * F.expr("sum(_weight * mean_residual)")
            parent_effect = numerator / (1 + ratios[0] * F.sum("_weight"))
            parents_df = groups_df.groupBy(parent_col).agg(
                parent_effect.alias("parent_effect")
            )
            groups_df = lookup_join(
                groups_df,
                parents_df,
                [parent_col],
                child_col,
                lookup_rows=model.counts[0],
            )
        effect_cols = {
            "effect": ratios[-1] * F.expr("_weight * (mean_residual - parent_effect)"),
            "effect_se": F.sqrt(self.variances[-1] * F.expr("_weight / n")),
        }
        return groups_df.withColumns(effect_cols).drop("_weight")


class MixedModel:
    """Linear mixed model with a fixed intercept, predictors and random intercepts.

    ``response`` is a numeric or summary column. ``levels`` names the grouping column, or an outer
    and an inner one. The constructor scans the input; fitting, even repeatedly, does not. ``n`` is
    the number of observations and ``counts`` the number of groups at each level.
    """

    def __init__(
        self,
        df: DataFrame,
        response: str,
        predictors: Sequence[str],
        levels: Sequence[str],
        omit_if_constant: Sequence[str] = (),
    ):
        if len(levels) not in (1, 2):
            raise ValueError("A model has one or two levels of groups.")
        self.levels = list(levels)
        self.groups = materialize(
            _compute_group_moments(df, response, predictors, self.levels)
        )
        class_rows = _collect_size_classes(
            self.groups, self.levels[:-1], len(predictors) + 1
        )
        if not class_rows:
            raise FitError(f"There are no observations of {response}.")
        classes = _size_classes_to_arrays(class_rows, len(predictors) + 1)
        self.n = sum(row.size * row.means.n for row in class_rows)
        self.counts = (int(classes.parent.max()) + 1, int(classes.groups.sum()))[
            -len(levels) :
        ]
        self.smallest_group = int(classes.size.min())
        self.largest_group = int(classes.size.max())

        mean, std = _compute_overall_moments(classes)
        self.positions = select_predictor_indices(predictors, std, omit_if_constant)
        self.terms = [INTERCEPT, *(predictors[position] for position in self.positions)]
        col_indices = [*self.positions, -1]
        if constant_cols := [
            [*predictors, response][index] for index in col_indices if not std[index]
        ]:
            raise FitError(
                f"Constant, and so collinear with the intercept: {', '.join(constant_cols)}."
            )
        self._centre = mean[col_indices]
        self._deviation = std[col_indices]
        self._classes = _standardize(
            classes, col_indices, self._centre, self._deviation
        )
        self._require_determined()

    def fit(self, restricted: bool = True) -> MixedFit:
        """Fit by restricted maximum likelihood (REML), or by full ML if not ``restricted``."""
        if restricted and self._spanned_by_level()[0] <= len(self.terms):
            raise FitError(
                f"The fixed terms leave no variation between {self.levels[0]} groups."
            )
        optimize = (
            likelihood.best_one_level
            if len(self.levels) == 1
            else likelihood.best_two_levels
        )
        return self._in_original_units(optimize(self._classes, self.n, restricted))

    def fit_without_groups(self, restricted: bool = True) -> MixedFit:
        """Fit the null model for a test, with every random-intercept variance fixed at zero."""
        profile = likelihood.evaluate_profile(self._classes, 0.0, self.n, restricted)
        return self._in_original_units(
            replace(profile, ratios=(0.0,) * len(self.levels))
        )

    def _require_determined(self) -> None:
        classes = self._classes
        total_products = classes.within + classes.between(classes.size)
        if column_rank(total_products[:-1, :-1]) < len(self.terms):
            raise FitError(f"The fixed terms are collinear: {', '.join(self.terms)}.")
        if self._rank(classes.within) == self._rank(classes.within[:-1, :-1]):
            raise FitError(f"Nothing is left to vary within {self.levels[-1]} groups.")
        if len(set(self._spanned_by_level())) < len(self.levels):
            raise FitError(
                f"The variances of {' and '.join(self.levels)} cannot be separated."
            )

    def _spanned_by_level(self) -> list[int]:
        """Return the rank of the fixed-effects design combined with each level's intercepts."""
        within = [self._classes.parents(0.0).within, self._classes.within][
            -len(self.levels) :
        ]
        return [
            count + self._rank(products[:-1, :-1])
            for count, products in zip(self.counts, within, strict=True)
        ]

    def _rank(self, products: np.ndarray) -> int:
        return column_rank(products, np.full(len(products), float(self.n)))

    def _in_original_units(self, profile: likelihood.Profile) -> MixedFit:
        x_scale = self._deviation[:-1]
        y_scale = float(self._deviation[-1])
        transform = np.diag(np.r_[1, 1 / x_scale]) * y_scale
        transform[0, 1:] = -self._centre[:-1] / x_scale * y_scale
        coef = transform @ profile.coef
        coef[0] += self._centre[-1]
        se = np.sqrt(
            np.diag(transform @ profile.inverse_information @ transform.T)
            * profile.error_variance
        )
        log_likelihood = -profile.deviance / 2 - self.n * math.log(y_scale)
        if profile.restricted:
            log_likelihood += np.linalg.slogdet(transform).logabsdet
        error_variance = profile.error_variance * y_scale**2
        variances = tuple(ratio * error_variance for ratio in profile.ratios)
        return MixedFit(
            self, coef, se, variances, error_variance, float(log_likelihood)
        )


def _compute_group_moments(
    df: DataFrame, response: str, predictors: Sequence[str], levels: list[str]
) -> DataFrame:
    """Compute the size, means and centred cross-products of each innermost group."""
    complete_df = prepare_model_input(df, response, predictors, keep=levels).dropna(
        subset=levels
    )
    moments = scatter(model_value_exprs(predictors), weight="_y.n").alias("_moments")
    grouped_df = complete_df.groupBy(*levels).agg(
        moments, F.sum("_y.ss").alias("ss_within_rows")
    )
    return grouped_df.select(*levels, "_moments.*", "ss_within_rows")


def _collect_size_classes(
    groups_df: DataFrame, parent_cols: list[str], num_cols: int
) -> list[Row]:
    sum_exprs = [
        f"sum(products[{index}])" for index in range(num_cols * (num_cols + 1) // 2)
    ]
    sum_exprs[-1] += " + sum(ss_within_rows)"
    keys = [
        (F.col(*parent_cols) if parent_cols else F.lit("")).alias("parent"),
        F.col("n").alias("size"),
    ]
    classes_df = groups_df.groupBy(*keys).agg(
        scatter([f"mean[{index}]" for index in range(num_cols)]).alias("means"),
        F.expr(f"array({', '.join(sum_exprs)}) AS within"),
    )
    # Safe to collect: one row per parent and distinct size, regardless of the number of groups.
    # For stores in regions, that is at most the number of regions times the days in the window.
    return sorted(classes_df.collect())


def _size_classes_to_arrays(
    class_rows: list[Row], num_cols: int
) -> likelihood.SizeClasses:
    parent_ids = {
        name: index
        for index, name in enumerate(dict.fromkeys(row.parent for row in class_rows))
    }
    return likelihood.SizeClasses(
        parent=np.array([parent_ids[row.parent] for row in class_rows]),
        size=np.array([row.size for row in class_rows], float),
        groups=np.array([row.means.n for row in class_rows], float),
        mean=np.array([row.means.mean for row in class_rows]),
        scatter=unpack_symmetric([row.means.products for row in class_rows], num_cols),
        within=unpack_symmetric([row.within for row in class_rows], num_cols).sum(
            axis=0
        ),
    )


def _compute_overall_moments(
    classes: likelihood.SizeClasses,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's overall mean and standard deviation (exactly zero if constant)."""
    row_counts = classes.size * classes.groups
    mean = row_counts @ classes.mean / row_counts.sum()
    products = classes.within + classes.between(classes.size, mean)
    std = np.sqrt(np.diag(products) / row_counts.sum())
    return mean, np.where(std > 1e-13 * np.abs(mean), std, 0)


def _standardize(
    classes: likelihood.SizeClasses,
    col_indices: list[int],
    mean: np.ndarray,
    std: np.ndarray,
) -> likelihood.SizeClasses:
    """Select the given columns, convert them to z-scores and prepend an intercept column."""
    projection = np.zeros((classes.mean.shape[1], len(col_indices) + 1))
    projection[col_indices, range(1, len(col_indices) + 1)] = 1 / std
    z_scores = (classes.mean[:, col_indices] - mean) / std
    return replace(
        classes,
        mean=np.column_stack([np.ones(len(z_scores)), z_scores]),
        scatter=projection.T @ classes.scatter @ projection,
        within=projection.T @ classes.within @ projection,
    )
