from tests.support.chains import NOON, date_range_ending
from tests.support.compare import assert_rows, to_indexed_pandas, plain_rows, run_sql
from tillhouse.warehouse import delivery_audits, load_audits


def test_duplicate_report_counts_distinct_versions_and_excludes_null_keys(
    spark, chain_of
):
    measures = [(1, None), (1, None), (1, 1)]
    source = chain_of(
        raw_regions=[
            (" A", 1, 1),
            ("A ", 1, 1),
            ("a", 1, 1),
            (None, 1, 1),
            (None, 1, 1),
        ],
        raw_stores=[(7, None, "A", None)] * 2,
        raw_store_days=[(7, "1970-01-01", -1, None)] * 3,
        store_day_updates=[
            *(
                (n, 1, NOON, 7, "2025-01-01", *values)
                for n, values in enumerate(measures)
            ),
            *[(9, 1, NOON, 7, None, 1, 1)] * 2,
        ],
    )
    expected = [
        ("raw_regions", "A", 2, 1),
        ("raw_store_days", "7|1970-01-01", 3, 1),
        ("raw_stores", "7", 2, 1),
        ("store_day_updates", "7|2025-01-01", 3, 2),
    ]
    assert_rows(load_audits.duplicate_key_report(spark, source), expected)


def test_orphans_are_classified_as_filtered_or_unknown_per_foreign_key(spark, chain_of):
    source = chain_of(
        raw_stores=[
            (1, "", " Void", None),
            (2, "", "alpha", None),
            (2, "", "alpha", None),
            (3, "", None, None),
        ],
        raw_store_days=[
            (1, "2030-12-31", 1, 1),
            (3, "2015-01-01", None, 1),
            *[(9, "2031-01-01", 1, 1)] * 2,
        ],
    )
    expected = [
        ("sale_date", "2031-01-01", "unknown", 2),
        ("sale_store", "1", "filtered", 1),
        ("sale_store", "3", "filtered", 1),
        ("sale_store", "9", "unknown", 2),
        ("store_region", "Void", "filtered", 1),
        ("store_region", "alpha", "unknown", 2),
    ]
    assert_rows(load_audits.orphan_key_report(spark, source), expected)


def test_each_raw_row_gets_the_first_matching_outcome(spark, chain_of):
    sales = [
        *[(99, "1970-01-01", None, -2)] * 2,
        *[(1, "2024-01-01", -1, 1)] * 2,
        *[(99, "1970-01-02", 10, 1)] * 3,
        (5, "1970-01-01", 20, 2),
        (1, "2014-12-31", 30, 3),
        (1, "2015-01-01", 40, 4),
        (2, "2015-01-01", 0, 0),
    ]
    expected = [
        ("loaded", 2, 2, 40, 4),
        ("negative_measure", 2, 1, -2, 2),
        ("no_region", 1, 1, 20, 2),
        ("null_measure", 2, 1, 0, -4),
        ("outside_calendar", 1, 1, 30, 3),
        ("repeat", 2, 1, 20, 2),
        ("unknown_store", 1, 1, 10, 1),
    ]
    assert_rows(
        load_audits.load_loss_report(spark, chain_of(raw_store_days=sales)), expected
    )


def test_load_loss_report_reconciles_with_raw_and_fact_tables(spark, odd_chain):
    report = to_indexed_pandas(
        load_audits.load_loss_report(spark, odd_chain), "outcome"
    ).drop(columns="stores")
    raw = run_sql(
        odd_chain,
        "SELECT count(*), sum(revenue), sum(transactions) FROM raw_store_days",
    )
    assert report.sum().tolist() == list(raw.to_pylist()[0].values())
    assert report.row_count.loaded == len(plain_rows(odd_chain, "facts"))


def test_gaps_include_nonreporting_late_and_undated_stores_and_ignore_bad_dates(
    spark, chain_of
):
    opening_dates = {
        1: "2010-01-01",
        2: "2024-12-05",
        3: "2024-12-01",
        4: None,
        5: "2025-03-01",
        6: "2024-12-30",
    }
    december = date_range_ending("2024-12-31", 31)
    sale_dates = {
        1: ["2016-05-05", *december[:4], *december[6:]],
        2: [december[0], *december[20:]],
        4: december[3:28],
    }
    source = chain_of(
        raw_stores=[
            (store, "", "Beta", opened) for store, opened in opening_dates.items()
        ],
        raw_store_days=[
            (store, day, 0, 0) for store, days in sale_dates.items() for day in days
        ],
    )
    expected = [
        (2, "Beta", "2024-12-05", "2024-12-20", 16, False),
        (3, "Beta", "2024-12-01", "2024-12-31", 31, True),
        (4, "Beta", "2024-12-01", "2024-12-03", 3, False),
        (4, "Beta", "2024-12-29", "2024-12-31", 3, True),
    ]
    assert_rows(load_audits.reporting_gaps(spark, source), expected)
    recent_gaps_df = load_audits.reporting_gaps(
        spark, source, min_days=4, since="2024-12-22"
    )
    assert_rows(recent_gaps_df, [(3, "Beta", "2024-12-22", "2024-12-31", 10, True)])


def test_upsert_audit_compares_updates_to_pre_batch_fact_table(spark, chain_of):
    updates = [
        (1, 1, NOON, 1, "2024-12-31", 110, 10),
        (2, 1, NOON, 1, "2024-12-31", 120, 10),
        (3, 1, NOON, 1, "2024-12-31", -1, 10),
        *[(4, 1, NOON, 2, "2025-01-01", 5, 1)] * 2,
        (5, 1, NOON, 5, "2025-01-01", 5, 1),
        (6, 2, NOON, 1, "2024-12-31", 100, 10),
        (7, 2, NOON, 2, "2025-01-01", 5, 1),
        (8, 3, NOON, None, None, 5, 1),
    ]
    expected = [
        (1, 5, 2, 1, 1, 1, 0, 25),
        (2, 2, 0, 0, 0, 1, 1, -20),
        (3, 1, 1, 0, 0, 0, 0, 0),
    ]
    assert_rows(
        delivery_audits.fact_upsert_audit(spark, chain_of(store_day_updates=updates)),
        expected,
    )


def test_update_outcome_counts_sum_to_received_count(spark, odd_chain):
    audit = to_indexed_pandas(
        delivery_audits.fact_upsert_audit(spark, odd_chain), "batch_no"
    )
    assert audit.loc[:, "rejected":"unchanged"].sum(axis=1).equals(audit.received)


def test_restatement_separates_region_moves_from_corrections_and_omits_net_zero(
    spark, chain_of
):
    source = chain_of(
        store_updates=[(1, 1, 3, "B-town", "Gamma", None)],
        store_day_updates=[
            (1, 1, NOON, 3, "2024-12-31", 85, 9),
            (2, 1, NOON, 1, "2024-10-01", 998, 1),
            (3, 1, NOON, 1, "2024-10-02", 601, 30),
        ],
    )
    expected = [
        ("Beta", 2023, 12, 110, 0, -11, -110, 0),
        ("Beta", 2024, 12, 80, 0, -8, -80, 0),
        ("Gamma", 2023, 12, 0, 110, 11, 110, 0),
        ("Gamma", 2024, 12, 0, 85, 9, 80, 5),
    ]
    assert_rows(delivery_audits.mart_restatement(spark, source), expected)
