"""Tests for the query plan properties that jobs need to scale to a large retail chain."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support.compare import assert_same_table, run_sql, count_shuffle_rows
from tillhouse.catalog import JOBS
from tillhouse.plain_sql import get_job_sql
from tillhouse.sources.inputs import ChainTables
from tillhouse.warehouse.star import Star, open_star


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def test_raw_scan_pushes_down_date_filter_and_prunes_columns(spark, odd_chain, plan_of):
    plan = plan_of(JOBS["kpi_totals"](spark, odd_chain))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(sale_date,2023-12-01\)", plan
    )
    assert "ReadSchema: struct<store_id:bigint,region:string>" in plan
    assert "city" not in plan


def test_anchor_date_is_computed_without_shuffling_store_days(
    spark, odd_chain, plan_of
):
    plan = plan_of(open_star(spark, odd_chain).latest_days)
    shuffle_keys = ", ".join(re.findall(r"hashpartitioning\((.*?), \d+\)", plan)).split(
        ", "
    )
    assert {key.partition("#")[0] for key in shuffle_keys} == {"store_id", "region"}


def test_top_stores_are_limited_before_the_shuffle_by_region(spark, odd_chain, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        JOBS["store_drag_on_region"](spark, odd_chain)
    )


@pytest.mark.usefixtures("too_large_to_broadcast")
@pytest.mark.parametrize(
    "name",
    [
        "staging_load_store_days",
        "mart_cohort_revenue",
        "revenue_observations",
        "persistent_underperformers",
        "region_scorecard",
    ],
)
def test_salted_joins_and_partitioned_sorts_match_reference_sql(
    spark, odd_chain, plan_of, name
):
    result_df = JOBS[name](spark, odd_chain)
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython", plan_of(result_df)
    )
    assert_same_table(result_df, run_sql(odd_chain, get_job_sql(JOBS[name])))


@pytest.mark.usefixtures("too_large_to_broadcast")
def test_skewed_store_day_and_region_keys_produce_balanced_partitions(spark):
    raw_tables = ChainTables(
        spark.range(20).selectExpr("string(id) region", "1 population", "1 avg_income"),
        spark.range(3000).selectExpr(
            "id store_id",
            "'' city",
            "string(IF(id < 1500, 0, id % 20)) region",
            "NULL opening_date",
        ),
        spark.range(-30_000, 30_000).selectExpr(
            "greatest(id, 0) DIV 10 store_id",
            "date_add('2024-01-01', int(greatest(id, 0) % 10)) sale_date",
            "1 revenue",
            "1 transactions",
        ),
    )
    result_df = JOBS["revenue_observations"](spark, Star.from_raw(raw_tables))
    partition_sizes = dict(result_df.groupBy(F.spark_partition_id()).count().collect())
    assert sum(partition_sizes.values()) == 30_000
    assert max(partition_sizes.values()) < 1.3 * 30_000 / 8


@pytest.mark.usefixtures("too_large_to_broadcast")
def test_export_is_parsed_once_and_store_key_is_salted(
    spark, odd_chain, plan_of, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    JOBS["staging_load_store_days"](spark, odd_chain)
    assert len(re.findall(r"Location: .*store_day_lines", "".join(plans))) == 1
    assert re.search(r"hashpartitioning\(store_id#\d+L, _salt", "".join(plans))
    assert not re.search(r"hashpartitioning\(line_id", "".join(plans))


def test_constraint_report_scans_store_days_once(spark, odd_chain, plan_of):
    plan = plan_of(JOBS["staging_constraint_report"](spark, odd_chain))
    assert len(re.findall(r"Location: .*raw_store_days", plan)) == 1


def test_old_store_rows_are_filtered_before_the_shuffle(spark, sample_chain):
    star = open_star(spark, sample_chain)
    assert (
        count_shuffle_rows(star.of_new_stores().store_days)
        < 0.3 * star.store_days.count()
    )
