from tests.support.compare import assert_rows
from tillhouse.plans.board import board_report
from tillhouse.reports import regions


def test_scorecard_ranks_ties_equally_and_returns_null_for_zero_denominator(
    spark, chain_of
):
    source = chain_of(
        raw_regions=[("Alpha", 100, 45000), ("Beta", 50, 0), ("Gamma", 10, 30000)],
        raw_store_days=[
            (1, "2024-12-31", 900, 10),
            (2, "2024-12-31", 0, 0),
            (3, "2024-12-31", 900, 5),
            (4, "2024-12-31", 90, 0),
        ],
    )
    expected = [
        ("Alpha", "Rich", 2, 900, 450, 9, 0.1, 0.002, 1, 2),
        ("Beta", "Depressed", 1, 900, 900, 18, 0.1, None, 1, 1),
        ("Gamma", "Moderate", 1, 90, 90, 9, 0, None, 3, 2),
    ]
    assert_rows(regions.region_scorecard(spark, source), expected)


def test_bridge_effects_sum_to_change_and_skip_missing_or_zero_transaction_months(
    spark, chain_of
):
    monthly_sales = {
        "2023-12": (100, 10),
        "2024-01": (600, 20),
        "2024-02": (50, 0),
        "2024-04": (70, 7),
    }
    source = chain_of(
        raw_store_days=[
            (3, f"{month}-15", *measures) for month, measures in monthly_sales.items()
        ]
    )
    expected = [
        ("Beta", "2024-01-01", 500, 200, 300),
        ("Beta", "2024-02-01", -550, None, None),
    ]
    assert_rows(regions.region_month_bridge(spark, source), expected)


def test_like_for_like_aligns_weekdays_and_excludes_new_stores_and_closed_days(
    spark, chain_of
):
    daily_sales = [
        (1, "2024-12-31", 110, 1),
        (1, "2024-01-02", 100, 1),
        (1, "2024-01-03", 9999, 1),
        (1, "2024-10-02", 0, 0),
        (1, "2023-10-04", 100, 1),
        (1, "2023-10-03", 9999, 1),
        (2, "2024-12-31", 190, 1),
        (3, "2023-12-01", 50, 1),
        (4, "2024-12-01", 50, 1),
    ]
    expected = [
        ("Alpha", 300, 200, 0.5, 1, 0.1),
        ("Beta", 0, 50, -1, 0, None),
        ("Gamma", 50, 0, None, 0, None),
    ]
    assert_rows(
        regions.like_for_like_growth(spark, chain_of(raw_store_days=daily_sales)),
        expected,
    )


def test_board_report_checks_significance_only_between_consecutive_quarters(
    spark, chain_of
):
    revenues = {
        "2023-07": [9, 11],
        "2023-12": [19, 21],
        "2024-01": [18, 20],
        "2024-04": [5],
        "2024-10": [1, 3],
    }
    daily_sales = [
        (3, f"{month}-0{day}", revenue, 0)
        for month in revenues
        for day, revenue in enumerate(revenues[month], 1)
    ]
    report_df = board_report(spark, chain_of(raw_store_days=daily_sales))
    expected = [
        ("2023-07-01", 2, 10, 1, 8.04, 11.96, None, None),
        ("2023-10-01", 2, 20, 1, 18.04, 21.96, 10, "up"),
        ("2024-01-01", 2, 19, 1, 17.04, 20.96, -1, "noise"),
        ("2024-04-01", 1, 5, None, None, None, -14, None),
        ("2024-10-01", 2, 2, 1, 0.04, 3.96, None, None),
    ]
    assert_rows(
        report_df.filter("metric = 'revenue'").drop("region", "metric"), expected
    )
    assert report_df.filter("metric = 'aov'").isEmpty()
