import numpy as np
import pandas as pd

from tests.support.compare import to_indexed_pandas, plain_rows
from tillhouse.reports import regions
from tillhouse.sources.inputs import ChainTables
from tillhouse.warehouse.star import Star


def test_approx_active_stores_are_close_to_exact_counts(spark, star, chain):
    facts = plain_rows(chain, "facts")
    days = pd.to_datetime(facts.date_id).dt.to_period("D").dt
    period_formats = ("%Y-%m", "%Y-Q%q", "%Y")
    period_facts = pd.concat(
        facts.assign(period=days.strftime(fmt)) for fmt in period_formats
    )
    exact_counts = period_facts.groupby(["region", "period"]).store_id.agg(
        ["size", "nunique"]
    )
    result = to_indexed_pandas(
        regions.approx_active_stores(spark, star), "region", "period"
    )
    assert result.store_days.to_dict() == exact_counts["size"].to_dict()
    np.testing.assert_allclose(result.active_stores, exact_counts["nunique"], rtol=0.03)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, star, chain):
    result = to_indexed_pandas(
        regions.approx_aov_quantiles(spark, star), "region", "pct"
    )
    aov_by_region = (
        plain_rows(chain, "window_facts").dropna(subset="aov").groupby("region").aov
    )
    assert len(result) == 7 * aov_by_region.ngroups
    for (region, pct), (n, aov) in result.iterrows():
        values = np.sort(aov_by_region.get_group(region))
        ranks = np.flatnonzero(values == aov) + 1
        assert n == len(values)
        assert np.abs(ranks - n * pct / 100).min() <= 0.001 * n + 1


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    num_stores = 120_000
    raw_tables = ChainTables(
        spark.sql("SELECT 'Hub' region, 1 population, 1 avg_income"),
        spark.range(num_stores).selectExpr(
            "id store_id", "'' city", "'Hub' region", "NULL opening_date"
        ),
        spark.range(2 * num_stores).selectExpr(
            "id DIV 2 store_id",
            "add_months('2024-01-05', int(id % 2)) sale_date",
            "id + 1 revenue",
            "1 transactions",
        ),
    )
    star = Star.from_raw(raw_tables)
    counts = to_indexed_pandas(regions.approx_active_stores(spark, star), "period")
    assert list(counts.index) == ["2024", "2024-01", "2024-02", "2024-Q1"]
    np.testing.assert_allclose(counts.active_stores, num_stores, rtol=0.03)
    quantiles = to_indexed_pandas(regions.approx_aov_quantiles(spark, star), "pct")
    np.testing.assert_allclose(
        quantiles.aov / (2 * num_stores), quantiles.index / 100, atol=0.001
    )
