"""Least-squares panel regression with two-way (unit and period) fixed effects.

The number of units can be very large, so unit effects are absorbed by the within transformation:
each task demeans the rows per unit and emits their cross-products. Spark aggregates these into
normal equations with one row per period and per level. Only those are collected to the driver.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import cached, create_local_df
from tillhouse.session import distribute_package

BLOCK_UNITS = 1000

# Term IDs count up from 0 for periods and down from -2 for levels; -1 is reserved for the response.
_RESPONSE_INDEX = -1
_CROSS_PRODUCT_SCHEMA = "grp string, first int, second int, product double"


def fit_level_effects(
    panel_df: DataFrame, units: int, block_units: int = BLOCK_UNITS
) -> DataFrame:
    """Fit ``y`` as the sum of unit, period and level effects, separately per ``grp``.

    ``panel_df`` has columns ``grp`` (string), ``unit``, ``period``, ``level`` and ``y``. Periods
    and levels are zero-based indices, up to a few thousand; a null level is the baseline. ``units``
    is the approximate unit count. Returns ``grp``, ``level`` and ``effect``, which is null if the
    effect is not identifiable.
    """
    distribute_package(panel_df.sparkSession)
    block_id = F.pmod(F.xxhash64("unit"), F.lit(max(math.ceil(units / block_units), 1)))
    cross_products_df = (
        panel_df.select("grp", "unit", "period", "level", "y", block_id.alias("block"))
        .groupBy("grp", "block")
        .applyInPandas(_compute_centred_cross_products, _CROSS_PRODUCT_SCHEMA)
        .groupBy("grp", "first", "second")
        .agg(F.sum("product").alias("product"))
    )
    effects = []
    with cached(cross_products_df):
        for (group,) in cross_products_df.select("grp").distinct().collect():
            equations = (
                cross_products_df.where(F.col("grp") == group).drop("grp").toArrow()
            )
            effects += [
                (group, *estimate)
                for estimate in _solve_normal_equations(
                    *(column.to_numpy() for column in equations)
                )
            ]
    return create_local_df(
        panel_df.sparkSession, effects, "grp string, level int, effect double"
    )


def _compute_centred_cross_products(block: pd.DataFrame) -> pd.DataFrame:
    """Return the upper triangle of X'X and the vector X'y for a block, demeaned per unit.

    The indicator matrix X is never materialised: demeaning subtracts, for each unit, the outer
    product of its term counts divided by its row count.
    """
    unit_idx = block["unit"].factorize()[0]
    unit_sizes = np.bincount(unit_idx)
    demeaned_y = (
        block["y"].to_numpy()
        - (np.bincount(unit_idx, block["y"]) / unit_sizes)[unit_idx]
    )

    level_rows = np.flatnonzero(block["level"].notna())
    row_idx = np.append(np.arange(len(block)), level_rows)
    term_ids = np.append(
        block["period"], -2 - block["level"].to_numpy()[level_rows].astype(int)
    )
    terms, term_idx = np.unique(term_ids, return_inverse=True)
    counts = np.zeros((len(unit_sizes), len(terms)))
    np.add.at(counts, (unit_idx[row_idx], term_idx), 1)

    gram = np.diag(counts.sum(axis=0)) - counts.T @ (counts / unit_sizes[:, None])
    np.add.at(gram, (term_idx[len(block) :], term_idx[level_rows]), 1)
    i, j = np.nonzero(np.triu(gram))
    cross_products = {
        "first": np.append(terms[i], terms),
        "second": np.append(terms[j], np.full(len(terms), _RESPONSE_INDEX)),
        "product": np.append(gram[i, j], np.bincount(term_idx, demeaned_y[row_idx])),
    }
    return pd.DataFrame(cross_products).assign(grp=block["grp"].iloc[0])


def _solve_normal_equations(
    row_terms: np.ndarray, col_terms: np.ndarray, cross_products: np.ndarray
) -> list[tuple[int, float | None]]:
    """Solve possibly rank-deficient normal equations and return ``(level, effect)`` pairs.

    An effect is identifiable if it has no component in the null space; otherwise it is ``None``.
    """
    is_response = col_terms == _RESPONSE_INDEX
    order = np.argsort(row_terms[is_response])
    terms = row_terms[is_response][order]
    rhs = cross_products[is_response][order]
    gram = np.zeros((len(terms), len(terms)))
    row_idx, col_idx = (
        np.searchsorted(terms, ids[~is_response]) for ids in (row_terms, col_terms)
    )
    gram[row_idx, col_idx] = cross_products[~is_response]

    scale = np.sqrt(np.maximum(gram.diagonal(), 1))
    eigvals, eigvecs = np.linalg.eigh(gram / scale / scale[:, None], "U")
    is_zero = eigvals < 1e-11
    effects = (
        eigvecs[:, ~is_zero]
        @ (rhs / scale @ eigvecs[:, ~is_zero] / eigvals[~is_zero])
        / scale
    )
    identifiable = np.linalg.norm(eigvecs[:, is_zero], axis=1) < 1e-6
    return [
        (int(-2 - terms[i]), effects[i] if identifiable[i] else None)
        for i in np.flatnonzero(terms < 0)
    ]
