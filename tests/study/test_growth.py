from datetime import date, timedelta
from math import log

import numpy as np
import pandas as pd

from tests.support.compare import assert_rows, plain_rows
from tillhouse.execution import create_local_df
from tillhouse.operators.panel import fit_level_effects
from tillhouse.study import growth

OPENING_DATE = date(2024, 1, 1)


def make_sales_by_store_age(
    store_id: int, revenue_by_age: dict[int, float]
) -> list[tuple]:
    return [
        (store_id, OPENING_DATE + timedelta(age), revenue, 1)
        for age, revenue in revenue_by_age.items()
    ]


def test_growth_curves_require_three_observations_on_or_after_opening(spark, chain_of):
    source = chain_of(
        raw_stores=[
            (n, "", "Beta", OPENING_DATE if n < 4 else "2020-01-01")
            for n in range(1, 5)
        ],
        raw_store_days=[
            *make_sales_by_store_age(1, {-1: 999, 0: 100, 1: 400, 2: 0, 3: 1600}),
            *make_sales_by_store_age(2, {0: 50, 1: 50, 2: 50}),
            *make_sales_by_store_age(3, {0: 10, 1: 20}),
            *make_sales_by_store_age(4, {0: 10, 1: 20, 2: 30}),
        ],
    )
    expected = [(1, "Beta", 3, log(100), 2, 1), (2, "Beta", 3, log(50), 0, None)]
    curves_df = growth.store_growth_models(spark, source)
    assert_rows(curves_df.where("slope_se < 1e-7").drop("slope_se"), expected)


def test_segments_include_regions_without_stores_and_use_first_365_days(
    spark, chain_of
):
    source = chain_of(
        raw_stores=[(1, "", "Alpha", OPENING_DATE), (3, "", "Beta", OPENING_DATE)],
        raw_store_days=make_sales_by_store_age(1, {5: 10})
        + make_sales_by_store_age(3, {0: 10, 365: 3660, 366: 1}),
    )
    expected = [("high", 1, 45000, 1, None, None), ("low", 2, 26000.005, 2, log(10), 1)]
    assert_rows(growth.income_segment_growth(spark, source), expected)


def test_maturity_curve_matches_dummy_variable_regression(spark, odd_chain):
    facts_df = plain_rows(odd_chain, "facts")
    age_days = (
        pd.to_datetime(facts_df.date_id) - pd.to_datetime(facts_df.opening_date)
    ).dt.days
    observations_df = facts_df.assign(quarter=age_days // 91)[
        (age_days >= 0) & (facts_df.revenue > 0)
    ]
    expected = []
    for group, group_df in observations_df.groupby("region_group"):
        ramp_up_stores = group_df[group_df.quarter < 8].groupby("quarter").store_id
        factors = (
            group_df.quarter.where(group_df.quarter < 8),
            group_df.store_id,
            group_df.date_id,
        )
        design = np.hstack([pd.get_dummies(factor) for factor in factors]).astype(float)
        pseudoinverse = np.linalg.pinv(design, 1e-10)
        for i, (quarter, store_ids) in enumerate(ramp_up_stores):
            is_identifiable = np.isclose(pseudoinverse[i] @ design[:, i], 1)
            maturity = (
                np.exp(pseudoinverse[i] @ np.log(group_df.revenue))
                if is_identifiable
                else None
            )
            expected.append(
                (group, quarter, len(store_ids), store_ids.nunique(), maturity)
            )
    assert_rows(growth.store_maturity_curve(spark, odd_chain), expected)


def test_level_effect_is_null_when_collinear_with_unit_and_period_effects(spark):
    rows = [
        ("with control", 1, 0, 0, 1.0),
        ("with control", 1, 1, None, 5.0),
        ("with control", 2, 0, None, 10.0),
        ("with control", 2, 1, None, 11.0),
        ("with control", 3, 0, 1, 7.0),
        ("with control", 3, 1, 1, 8.0),
        ("alone", 1, 0, 0, 1.0),
        ("alone", 1, 1, None, 5.0),
        ("all mature", 1, 0, None, 1.0),
    ]
    panel_df = create_local_df(
        spark, rows, "grp string, unit int, period int, level int, y double"
    )
    expected = [("alone", 0, None), ("with control", 0, -3), ("with control", 1, None)]
    assert_rows(fit_level_effects(panel_df, units=3, block_units=1), expected)
