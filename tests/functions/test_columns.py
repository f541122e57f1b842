from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted_rows, settings
from tillhouse.execution import create_local_df
from tillhouse.functions import dates, retail


def values(spark, data_type, inputs, column):
    df = create_local_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(column).collect()]


def test_income_boundary_values_map_to_lowest_and_highest_groups(spark):
    incomes = [26000, 26000.01, 44999.99, 45000, None]
    groups = values(spark, "double", incomes, retail.income_group("x"))
    assert groups == ["Depressed", "Moderate", "Moderate", "Rich", "Moderate"]


def test_store_without_opening_date_is_old(spark):
    opening_dates = [date(2023, 12, 31), date(2023, 12, 30), None]
    age = retail.store_age(F.lit(opening_dates[0]), "x")
    assert values(spark, "date", opening_dates, age) == ["new", "old", "old"]


def test_weeks_run_from_monday_to_sunday(spark):
    weekday = dates.calendar_parts("x")["weekday"]
    assert values(spark, "date", [date(2024, 12, 29), date(2024, 12, 30)], weekday) == [
        7,
        1,
    ]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_utc_date_ignores_session_time_zone(spark, zone):
    epoch_micros = [-1, 0, 86_399_999_999, 86_400_000_000]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        utc_dates = values(
            spark, "bigint", epoch_micros, dates.utc_date("timestamp_micros(x)")
        )
    assert [utc_date.day for utc_date in utc_dates] == [31, 1, 1, 2]


def test_previous_month_value_handles_year_boundaries_and_missing_months(spark):
    rows = [
        ("a", date(2023, 12, 1), 1),
        ("a", date(2024, 1, 1), 2),
        ("a", date(2024, 3, 1), 3),
    ]
    monthly_df = create_local_df(spark, rows, "name string, sales_month date, x int")
    lagged_df = monthly_df.select(
        "x", dates.previous_month_value("x", ["name"]).alias("previous")
    )
    assert collect_sorted_rows(lagged_df) == [(1, None), (2, 1), (3, None)]
