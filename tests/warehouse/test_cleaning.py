"""Cleaning and staging tests on hand-written rows. All names and malformed lines are synthetic."""

from tests.support.compare import assert_rows
from tillhouse.warehouse import cleaning, staging


def number_lines(*lines):
    return [(line_id, "export.csv", line) for line_id, line in enumerate(lines)]


def test_clean_stores_trims_only_spaces_and_is_idempotent(spark, chain_of):
    stores = [
        (1, " Town ", " Nowhere", None),
        (1, "Town", "Nowhere ", None),
        (2, "  ", "\tTab ", "2020-01-01"),
        (3, None, " ", None),
        (4, "No region", None, None),
        (None, "No id", "Alpha", None),
    ]
    expected = [
        (1, "Town", "Nowhere", None),
        (2, "", "\tTab", "2020-01-01"),
        (3, None, "", None),
    ]
    cleaned_df = cleaning.clean_stores(spark, chain_of(raw_stores=stores))
    assert_rows(cleaned_df, expected)
    assert_rows(cleaning.cleaned_stores(cleaned_df), expected)


def test_clean_store_days_deduplicates_and_keeps_zeros_orphans_and_any_year(
    spark, chain_of
):
    valid = [(1, "1970-01-01", 5, 1), (1, "2024-01-01", 0, 0), (99, "2099-01-01", 0, 3)]
    invalid = [
        (1, f"2024-02-0{n}", *measures)
        for n, measures in enumerate([(None, 1), (1, None), (-0.01, 1), (1, -1)], 1)
    ]
    df = cleaning.clean_store_days(
        spark, chain_of(raw_store_days=valid + invalid + valid[::-1])
    )
    assert_rows(df, valid)
    assert_rows(cleaning.cleaned_store_days(df), valid)


def test_region_staging_rounds_income_and_accepts_negative_values(spark, chain_of):
    lines = number_lines(
        "region,population,avg_income",
        "North,1,99999999.995",
        " North , 007 , -1.005",
        "North,8,1",
        "north,0,0",
        '"A, B",1,1',
        None,
        "South, ,1",
        "x" * 256 + ",1,1",
    )
    null_fields = (None, None, None)
    expected = [
        (1, "type", *null_fields),
        (2, "accepted", "North", 7, -1.01),
        (3, "duplicate", *null_fields),
        (4, "accepted", "north", 0, 0),
        (5, "malformed", *null_fields),
        (6, "malformed", *null_fields),
        (7, "missing", *null_fields),
        (8, "type", *null_fields),
    ]
    assert_rows(
        staging.staging_load_regions(spark, chain_of(region_lines=lines)), expected
    )


def test_store_staging_deduplicates_only_against_accepted_lines(spark, chain_of):
    lines = number_lines(
        "1,Town,north,2020-01-01",
        "1,Town,Refused,2020-01-01",
        "01, Town ,North,2020-02-29",
        "1,Again,North,2020-01-01",
        "2,Town,Unknown,2021-02-29",
        "9223372036854775808,Town,North,2020-01-01",
    )
    source = chain_of(
        region_lines=number_lines("North,1,1", "Refused,x,1"), store_lines=lines
    )
    null_fields = (None, None, None, None)
    expected = [
        (0, "orphan", *null_fields),
        (1, "orphan", *null_fields),
        (2, "accepted", 1, "Town", "North", "2020-02-29"),
        (3, "duplicate", *null_fields),
        (4, "type", *null_fields),
        (5, "type", *null_fields),
    ]
    assert_rows(staging.staging_load_stores(spark, source), expected)
