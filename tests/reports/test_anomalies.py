import random

import pytest

from tests.support import chains
from tests.support.compare import to_indexed_pandas, plain_rows
from tillhouse.reports.anomalies import DATA_QUALITY_CAUSES, anomalous_day_causes

# Synthetic anomalies as (day index, transform applied to the measures, expected cause).
INJECTED_ANOMALIES = [
    (5, lambda revenue, count: (-300, count), "returns"),
    (12, lambda revenue, count: (0.2 * revenue, count), "returns"),
    (13, lambda revenue, count: (0.2 * revenue, count), "returns"),
    (20, lambda revenue, count: (0, count), "returns"),
    (27, lambda revenue, count: (0.03, 3), "test_transactions"),
    (34, lambda revenue, count: (10 * revenue, count), "entry_error"),
    (41, lambda revenue, count: (revenue, 0), "entry_error"),
    (48, lambda revenue, count: (revenue, 10 * count), "entry_error"),
    (55, lambda revenue, count: (0, 0), "closed"),
    (62, lambda revenue, count: (5 * revenue, 5 * count), "traffic_surge"),
    (69, lambda revenue, count: (revenue / 5, count // 5), "traffic_slump"),
    *(
        (day, lambda revenue, count: (3 * revenue, count), "check_shift")
        for day in range(80, 90)
    ),
]


def test_classifies_injected_anomalies_and_ignores_normal_days(spark, tmp_path):
    rng = random.Random(3)
    days = chains.date_range_ending("2024-12-31", 150)
    transforms = {day: transform for day, transform, _ in INJECTED_ANOMALIES}
    rows = []
    for store, (traffic, aov) in {1: (60, 8), 2: (900, 20), 3: (150, 400)}.items():
        for index, day in enumerate(days):
            count = round(traffic * rng.lognormvariate(0, 0.15))
            measures = (count * aov * rng.lognormvariate(0, 0.08), count)
            rows += 2 * [
                (store, day, *transforms.get(index, lambda *args: args)(*measures))
            ]
    rows += [(4, days[0], 100, 10), (4, days[1], None, 3), (99, days[0], -1, 1)]
    source = chains.write_input_tables(
        tmp_path, **chains.TINY_TABLES | {"raw_store_days": rows}
    )

    result = to_indexed_pandas(
        anomalous_day_causes(spark, source), "store_id", "date_id"
    )
    expected = {
        (store, days[day]): cause
        for store in (1, 2, 3)
        for day, _, cause in INJECTED_ANOMALIES
    }
    assert result.cause.to_dict() == expected
    assert (result.distorted == result.cause.isin(DATA_QUALITY_CAUSES)).all()


def test_marks_new_store_test_transactions_and_moderate_returns_as_distorted_but_not_price_changes(
    spark, chain_of
):
    rng = random.Random(5)
    days = chains.date_range_ending("2024-12-31", 120)

    def make_daily_sales(factor=1.0):
        return 200 * 25 * factor * rng.lognormvariate(0, 0.02), 200

    sales = {(store, day): make_daily_sales() for store in (1, 2, 3) for day in days}
    sales |= {(3, day): make_daily_sales(0.75) for day in days[-25:]}
    sales |= {(4, day): make_daily_sales() for day in days[-8:]}
    test_transactions = {(4, day): (0.01, 1) for day in days[-12:-8]}
    test_transactions |= {(1, day): (0.1, 10) for day in days[40:43]}
    returns = {(2, days[60]): make_daily_sales(0.55)}
    rows = [
        (*key, *measures)
        for key, measures in (sales | test_transactions | returns).items()
    ]

    result = to_indexed_pandas(
        anomalous_day_causes(spark, chain_of(raw_store_days=rows)),
        "store_id",
        "date_id",
    )
    expected = dict.fromkeys(test_transactions, "test_transactions") | dict.fromkeys(
        returns, "returns"
    )
    assert result.cause[result.distorted].to_dict() == expected
    assert result.cause[3].tolist() == ["check_shift"] * 25


def test_precision_and_recall_on_anomalies_of_random_magnitude(spark, chain_of):
    """Use synthetic sales with weekends, promotions, price changes and 2% to 10% daily noise."""
    rng = random.Random(11)
    days = chains.date_range_ending("2024-12-31", 250)
    rows, injected = [], set()
    for store in range(60):
        traffic = rng.uniform(60, 600)
        base_aov = rng.uniform(12, 50)
        noise = rng.uniform(0.02, 0.1)
        price_change_date = rng.choice(days)
        price_factor = rng.choice([1, 1, rng.uniform(0.8, 1.25)])
        for day in days[-rng.choice([12, 250, 250]) :]:
            weekend_factor = 1.4 if day.weekday() > 4 else 1
            promotion_factor = rng.uniform(2, 4) if rng.random() < 0.01 else 1
            count = round(
                traffic
                * weekend_factor
                * promotion_factor
                * rng.lognormvariate(0, 0.15)
            )
            aov = base_aov * price_factor if day >= price_change_date else base_aov
            revenue = count * aov * rng.lognormvariate(0, noise)
            if rng.random() < 0.03:
                test_count = rng.randint(1, 40)
                returns = (revenue * rng.uniform(-0.2, 0.7), count)
                test_transactions = (test_count * rng.uniform(0.01, 1), test_count)
                revenue, count = rng.choice(
                    [returns, test_transactions, (10 * revenue, count)]
                )
                injected.add((store, day))
            rows.append((store, day, revenue, count))
    stores = [
        (store, "", ["Alpha", "Beta", "Gamma"][store % 3], None) for store in range(60)
    ]

    result = anomalous_day_causes(
        spark, chain_of(raw_stores=stores, raw_store_days=rows)
    )
    flagged = set(
        to_indexed_pandas(result.where("distorted"), "store_id", "date_id").index
    )
    assert len(flagged & injected) / len(flagged) > 0.97
    assert len(flagged & injected) / len(injected) > 0.95


def test_detects_known_data_quality_issues_with_few_false_positives(spark, chain):
    result = to_indexed_pandas(
        anomalous_day_causes(spark, chain), "store_id", "date_id"
    )
    facts = (
        plain_rows(chain, "facts").set_index(["store_id", "date_id"]).join(result.cause)
    )
    ratio = facts.aov / facts.groupby("store_id").aov.transform("median")
    assert set(facts.cause[facts.revenue == 0.01]) == {"test_transactions"}
    assert (facts.cause[ratio > 5] == "entry_error").mean() == pytest.approx(
        1, abs=0.02
    )
    assert set(result.cause[result.revenue < 0]) == {"returns"}
    assert not facts.cause[ratio.between(0.55, 1.8)].isin(DATA_QUALITY_CAUSES).any()
