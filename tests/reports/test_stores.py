from tests.support.compare import assert_rows
from tillhouse.reports import stores
from tillhouse.reports.anomalies import aov_ci_without_outliers


def make_december_sales(*measures_by_store: list[tuple]) -> list[tuple]:
    """Build sales rows for consecutive days from 2024-12-01, with store IDs starting at 1."""
    return [
        (store, f"2024-12-{day:02}", *measures)
        for store, daily_measures in enumerate(measures_by_store, 1)
        for day, measures in enumerate(daily_measures, 1)
    ]


def test_zero_transaction_days_count_toward_ci_but_not_share_below_ci(spark, chain_of):
    daily_sales = make_december_sales(
        [(10, 1), (30, 1), (10, 1), (5, 0)],
        [(30, 1), (20, 1), *[(0, 0)] * 10],
        [(1, 1)],
    )
    result = stores.stores_below_ci(spark, chain_of(raw_store_days=daily_sales))
    assert_rows(result, [])
    daily_sales += [(2, f"2024-11-{day:02}", 0, 0) for day in range(1, 21)]
    result = stores.stores_below_ci(spark, chain_of(raw_store_days=daily_sales))
    assert_rows(result, [(1, "Alpha", 50 / 3, 20 - 1.96 * 10 / 6, 3, 2 / 3)])


def test_null_aov_month_breaks_streak_and_latest_longest_streak_is_reported(
    spark, chain_of
):
    months = [
        "2023-07",
        "2023-08",
        "2023-09",
        "2023-10",
        "2023-11",
        "2023-12",
        "2024-01",
        "2024-03",
    ]
    daily_sales = [
        (2, f"{month}-0{day}", 100, 1) for month in months for day in range(1, 6)
    ]
    daily_sales += [(1, f"{month}-01", 10, int(month != "2023-10")) for month in months]
    source = chain_of(raw_store_days=daily_sales)
    assert_rows(
        stores.persistent_underperformers(spark, source),
        [(1, "Alpha", 7, 3, "2023-11-01")],
    )
    assert_rows(stores.persistent_underperformers(spark, source, months=4), [])


def test_attribution_effects_sum_to_daily_revenue_gap(spark, chain_of):
    daily_sales = make_december_sales([(100, 10)], [(900, 30)], [(80, 8)], [(5, 0)])
    expected = [
        (1, "Alpha", 10, 10, -175, -225, 100 - 500, "check"),
        (2, "Alpha", 30, 30, 275, 125, 900 - 500, "traffic"),
        (3, "Beta", 8, 10, 0, 0, 0, "none"),
    ]
    assert_rows(
        stores.store_gap_attribution(spark, chain_of(raw_store_days=daily_sales)),
        expected,
    )


def test_store_drag_lists_only_stores_strictly_below_region_mean_and_breaks_ties_by_id(
    spark, chain_of
):
    source = chain_of(
        raw_stores=[(n, "", "Alpha" if n < 6 else "Beta", None) for n in range(1, 7)],
        raw_store_days=make_december_sales(
            [(10, 1)], [(10, 1)], [(0, 0)], [(20, 1)], [(60, 1)], [(1, 1)]
        ),
    )
    expected = [
        ("Alpha", 1, 3, 0, 20, 25, 5),
        ("Alpha", 2, 1, 10, 20, 22.5, 2.5),
        ("Alpha", 3, 2, 10, 20, 22.5, 2.5),
    ]
    assert_rows(stores.store_drag_on_region(spark, source), expected)
    assert_rows(stores.store_drag_on_region(spark, source, k=2), expected[:2])


def test_outliers_are_strictly_outside_per_store_iqr_bounds(spark, chain_of):
    at_bound, above_bound = (
        [(value, 1) for value in (10, 20, 30, 40, max_value)]
        for max_value in (70, 70.01)
    )
    result = aov_ci_without_outliers(
        spark,
        chain_of(
            raw_store_days=make_december_sales(at_bound, [], above_bound, [(7, 1)])
        ),
    )
    wide_margin = 1.96 * (530 / 5) ** 0.5
    narrow_margin = 1.96 * (500 / 3 / 4) ** 0.5
    expected = [
        ("Alpha", 0, 5, 34, 34, 34 - wide_margin, 34 + wide_margin),
        ("Beta", 1, 4, 34.002, 25, 25 - narrow_margin, 25 + narrow_margin),
        ("Gamma", 0, 1, 7, 7, None, None),
    ]
    assert_rows(result, expected)
