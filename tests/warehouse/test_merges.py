"""Tests for merge cost and for data integrity across repeated warehouse loads."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import chains
from tests.support.chains import NOON
from tests.support.compare import (
    assert_rows,
    assert_same_table,
    to_indexed_pandas,
    collect_sorted_rows,
    settings,
    count_shuffle_rows,
)
from tests.support.failures import stopped_at_publish
from tillhouse.plans.incremental import (
    get_pending_batches,
    warehouse_incremental_load,
    warehouse_refresh,
)
from tillhouse.plans.rebuild import compute_control_totals, warehouse_rebuild
from tillhouse.reports.regions import kpi_totals
from tillhouse.sources.inputs import STORE_DAY_UPDATES, read_input
from tillhouse.sources.warehouse import Warehouse
from tillhouse.study.scoring import mixed_score_new_days
from tillhouse.warehouse import facts, freshness, marts
from tillhouse.warehouse.tables import FACT_CHANGES, FACT_SALES


def assert_marts_match_fact_table(spark, target):
    warehouse = Warehouse(spark, target)
    assert all(freshness.is_current(warehouse, mart) for mart in marts.STANDARD_MARTS)
    revenue = to_indexed_pandas(
        compute_control_totals(warehouse), "table_name"
    ).total_revenue
    assert revenue.mart_region_month == revenue.fact_sales


@pytest.mark.usefixtures("too_large_to_broadcast")
def test_batches_append_only_changes_and_run_compacts_each_partition_once(
    spark, odd_chain, tmp_path
):
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        warehouse_incremental_load(spark, odd_chain, str(tmp_path))
    appended_count = sum(
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("fact/fact_changes/**/*.parquet")
    )
    assert 0 < appended_count < len(chains.odd_tables()["store_day_updates"])
    write_counts = Counter(
        path.name for path in tmp_path.glob("fact/fact_sales/*/sales_month=*")
    )
    assert set(write_counts.values()) == {1, 2}
    warehouse = Warehouse(spark, str(tmp_path))
    file_counts = Counter(
        Path(f).parent.name for f in warehouse.read(FACT_SALES).inputFiles()
    )
    assert max(file_counts.values()) <= 2 and FACT_CHANGES not in warehouse

    scored_df = mixed_score_new_days(spark, odd_chain, str(tmp_path))
    assert scored_df.count() > 0
    assert_same_table(scored_df, mixed_score_new_days(spark, odd_chain))


def test_reading_uncompacted_facts_shuffles_only_changed_rows(spark, sample_chain):
    warehouse = Warehouse(spark)
    facts.ensure_initial_load(warehouse, sample_chain)
    updates_df = read_input(spark, sample_chain, STORE_DAY_UPDATES).where(
        "update_id % 20 = 0"
    )
    merged_count = facts.merge_store_days(warehouse, updates_df).count()
    assert count_shuffle_rows(facts.read_facts(warehouse)) <= 4 * merged_count


def test_applies_late_arriving_rows_of_loaded_batch(spark, chain_of, tmp_path):
    on_time_row = (1, 2, NOON, 1, "2025-01-01", 10, 1)
    unknown_store_row = (2, 3, NOON, 6, "2025-01-01", 5, 1)
    source = chain_of(store_day_updates=[on_time_row, unknown_store_row])
    target = str(tmp_path)

    def load_january_revenue():
        mart_df = warehouse_incremental_load(spark, source, target)
        return collect_sorted_rows(
            mart_df.where("year = 2025"), "region", "total_revenue"
        )

    assert load_january_revenue() == [("Alpha", 10)]
    chains.append_input_file(
        source, "store_day_updates", [(3, 2, NOON, 1, "2025-01-02", 700, 7)]
    )
    assert load_january_revenue() == [("Alpha", 710)]
    chains.append_input_file(source, "store_updates", [(1, 2, 6, "Late", "Beta", None)])
    with stopped_at_publish(lambda _: True, after=True):
        load_january_revenue()
    assert load_january_revenue() == [("Alpha", 710), ("Beta", 5)]


def test_late_sales_reload_only_their_batch_and_expired_files_trigger_no_reload():
    loaded = {1: {"stores": [1, 7], "store_days": [2, 9]}, 2: {"store_days": [1, 4]}}
    assert (
        get_pending_batches(loaded, loaded)
        == get_pending_batches({2: loaded[2]}, loaded)
        == []
    )
    assert get_pending_batches(
        loaded | {1: {"stores": [1, 7], "store_days": [3, 1]}}, loaded
    ) == [1]


def test_refresh_applies_all_batches_in_one_load_and_is_idempotent(
    spark, chain_of, tmp_path
):
    source = chain_of(
        region_updates=[(1, 3, "Delta", 10, 50000)],
        store_updates=[(1, 2, 6, None, "Delta", None)],
        store_day_updates=[(1, 1, NOON, 6, "2026-06-01", 20, 2)],
    )
    with stopped_at_publish(lambda state: state.release == 1):
        warehouse_refresh(spark, source, str(tmp_path))
    assert_marts_match_fact_table(spark, str(tmp_path))
    empty_window_metrics = (0, None, None, None, None, None)
    expected = [
        ("Alpha", 2049, *empty_window_metrics),
        ("Beta", 190, *empty_window_metrics),
        ("Delta", 20, 1, 20, 10, None, "Rich", 20),
        ("Gamma", 0, *empty_window_metrics),
    ]
    for _ in range(2):
        assert_rows(warehouse_refresh(spark, source, str(tmp_path)), expected)
