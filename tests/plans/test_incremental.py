from unittest.mock import patch

import pytest

from tests.support import chains
from tests.support.chains import NOON
from tests.support.compare import assert_same_table, collect_sorted_rows, run_sql
from tests.support.failures import stopped_at_publish
from tillhouse.plain_sql import get_job_sql
from tillhouse.plans import incremental
from tillhouse.plans.incremental import warehouse_incremental_load
from tillhouse.plans.rebuild import warehouse_rebuild
from tillhouse.sources.warehouse import Warehouse
from tillhouse.warehouse.tables import FACT_SALES


def test_load_resumes_from_failed_batch(spark, odd_chain, tmp_path):
    with stopped_at_publish(
        lambda state: "4" in state.notes_on(FACT_SALES).get("receipts", ())
    ):
        warehouse_incremental_load(spark, odd_chain, str(tmp_path))
    with patch.object(
        incremental, "load_batches", wraps=incremental.load_batches
    ) as load_spy:
        mart_df = warehouse_incremental_load(spark, odd_chain, str(tmp_path))
    assert [call.args[-1] for call in load_spy.call_args_list] == [[4], [7]]
    assert_same_table(
        mart_df, run_sql(odd_chain, get_job_sql(warehouse_incremental_load))
    )


def test_loading_backlog_in_one_step_matches_reference_sql(spark, odd_chain):
    mart_df = warehouse_incremental_load(spark, odd_chain, batches_at_once=10)
    assert_same_table(
        mart_df, run_sql(odd_chain, get_job_sql(warehouse_incremental_load))
    )


def test_rejects_non_positive_batches_at_once(spark, odd_chain):
    with pytest.raises(ValueError, match="at least 1"):
        warehouse_incremental_load(spark, odd_chain, batches_at_once=-1)


def test_incremental_load_after_rebuild_updates_all_marts(spark, tmp_path):
    source = chains.write_input_tables(tmp_path / "in", **chains.TINY_TABLES)
    target = str(tmp_path / "out")
    warehouse_rebuild(spark, source, target)
    chains.append_input_file(source, "region_updates", [(1, 2, "Delta", 10, 50000)])
    moved_store = (1, 2, 3, "", "Delta", None)
    new_store = (2, 2, 6, "", "Beta", None)
    chains.append_input_file(source, "store_updates", [moved_store, new_store])
    early_arriving_fact = (1, 1, NOON, 6, "2024-12-30", 1, 1)
    on_time_fact = (2, 2, NOON, 6, "2024-12-31", 2, 1)
    chains.append_input_file(
        source, "store_day_updates", [early_arriving_fact, on_time_fact]
    )

    mart_df = warehouse_incremental_load(spark, source, target)
    assert collect_sorted_rows(mart_df.filter("region IN ('Beta', 'Delta')")) == [
        ("Beta", 2024, 12, 2, 1, 1),
        ("Delta", 2023, 12, 110, 11, 1),
        ("Delta", 2024, 12, 80, 8, 1),
    ]
    decomposition_df = Warehouse(spark, target).read("mart_revenue_decomposition")
    assert ("Delta", "Rich", 80, 8, 10) in collect_sorted_rows(decomposition_df)


def test_sales_only_batch_does_not_read_other_month_partitions(spark, tmp_path):
    source = chains.write_input_tables(tmp_path / "in", **chains.TINY_TABLES)
    target = tmp_path / "out"
    before = collect_sorted_rows(warehouse_incremental_load(spark, source, str(target)))
    (old_partition_file,) = target.glob("fact/*/*/sales_month=2023-12-01/*.parquet")
    # Deliberately corrupt the file so that any read of this partition fails the test.
    old_partition_file.write_bytes(b"unreadable")
    chains.append_input_file(
        source, "store_day_updates", [(1, 1, NOON, 4, "2025-01-01", 7, 1)]
    )
    after = collect_sorted_rows(warehouse_incremental_load(spark, source, str(target)))
    assert after == [*before, ("Gamma", 2025, 1, 7, 1, 1)]
