"""Test extracts, factor fits and demand profiles against hand-calculated results."""

from math import sqrt

import pytest

from tests.support.compare import assert_rows
from tillhouse.study import demand, differences, extracts


def test_window_spans_91_days_and_is_not_shifted_by_dropped_rows(spark, tiny_chain):
    expected = [
        (1, "2024-10-02", "Alpha", 20),
        (1, "2024-12-31", "Alpha", 10),
        (2, "2024-12-30", "Alpha", None),
        (2, "2024-12-31", "Alpha", 30),
        (3, "2024-12-31", "Beta", 10),
        (4, "2024-12-31", "Gamma", None),
    ]
    assert_rows(extracts.aov_observations(spark, tiny_chain), expected)


def test_store_is_new_if_opened_at_most_one_year_before_anchor_date(spark, chain_of):
    stores = [
        (1, "", "Alpha", "2023-12-31"),
        (2, "", "Alpha", "2023-12-30"),
        (4, "", "Gamma", None),
    ]
    expected = [
        (1, "2024-10-02", 600, 45000, "new", "Alpha"),
        (1, "2024-12-31", 100, 45000, "new", "Alpha"),
        (2, "2024-12-30", 50, 45000, "old", "Alpha"),
        (2, "2024-12-31", 300, 45000, "old", "Alpha"),
        (4, "2024-12-31", 0, 26000.01, "old", "Gamma"),
    ]
    assert_rows(
        extracts.revenue_observations(spark, chain_of(raw_stores=stores)), expected
    )


def test_factor_fit_uses_first_region_as_reference_level(spark, tiny_chain, chain_of):
    expected = [
        ("Alpha", 3, 20, 100, None, None),
        ("Beta", 1, 10, None, -10, sqrt(100 * (1 + 1 / 3))),
    ]
    assert_rows(differences.aov_oneway_fit(spark, tiny_chain), expected)
    single_day_source = chain_of(
        raw_store_days=[(1, "2024-01-01", 5, 1), (3, "2024-01-01", 7, 1)]
    )
    expected = [("Alpha", 1, 5, None, None, None), ("Beta", 1, 7, None, 2, None)]
    assert_rows(differences.aov_oneway_fit(spark, single_day_source), expected)


@pytest.fixture
def markets(chain_of):
    """Build inputs with z-scores -a, 0, a for traffic and -a, a, 0 for AOV, where a = sqrt(1.5)."""
    profiles = {1: (10, 10), 3: (20, 30), 4: (30, 20)}
    return chain_of(
        raw_store_days=[
            (store_id, "2024-01-01", n * aov, n)
            for store_id, (n, aov) in profiles.items()
        ]
    )


def test_zero_contrast_is_classified_as_volume_driven(spark, markets):
    expected = [
        ("Alpha", 10, 10, 0, "volume_driven"),
        ("Beta", 20, 30, sqrt(0.75), "price_driven"),
        ("Gamma", 30, 20, -sqrt(0.75), "volume_driven"),
    ]
    assert_rows(demand.market_type(spark, markets), expected)


def test_pca_extremes_are_short_and_overlap_with_few_regions(spark, markets):
    score = sqrt(0.75)
    ascending_rows = [
        ("Gamma", score, -score),
        ("Alpha", -2 * score, 0),
        ("Beta", score, score),
    ]
    rankings = {"bottom": ascending_rows, "top": ascending_rows[::-1]}
    expected = [
        (side, rank, *row, True)
        for side in rankings
        for rank, row in enumerate(rankings[side], 1)
    ]
    assert_rows(demand.pca_extremes(spark, markets), expected)


def test_pca_revenue_share_per_component_and_null_for_constant_revenue(
    spark, markets, chain_of
):
    assert_rows(
        demand.pca_revenue_share(spark, markets), [("PC1", 1, 1), ("PC2", 0, 0)]
    )
    constant_source = chain_of(
        raw_store_days=[
            (store_id, "2024-01-01", 120, store_id) for store_id in (1, 3, 4)
        ]
    )
    assert_rows(
        demand.pca_revenue_share(spark, constant_source),
        [("PC1", None, None), ("PC2", None, None)],
    )
