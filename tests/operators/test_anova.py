import numpy as np
import pytest

from tests.support.compare import assert_columns, to_indexed_pandas
from tillhouse.execution import create_local_df
from tillhouse.operators import anova
from tillhouse.operators.moments import pool_summaries, summarize


def create_summaries_df(spark, **groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_local_df(spark, rows, "g string, y double").repartition(3)
    return df.groupBy("g").agg(summarize("y").alias("s"))


@pytest.fixture
def textbook(spark):
    return create_summaries_df(
        spark, a=[1, 2, 3], b=[2, 3, 4], c=[6, 7, 8, None], d=[None]
    )


def test_pool_summaries_is_numerically_stable_with_large_mean(spark):
    rng = np.random.default_rng(0)
    groups = {
        f"g{size}": (1e10 + rng.normal(size=size)).tolist() for size in range(1, 30)
    }
    pooled = create_summaries_df(spark, **groups).agg(pool_summaries("s")).first()[0]
    offsets = np.concatenate(list(groups.values())) - 1e10
    assert pooled.n == len(offsets)
    assert pooled.ss == pytest.approx(offsets.var() * len(offsets), rel=1e-5)


def test_one_way_anova(textbook):
    expected = {
        "n": 9,
        "groups": 3,
        "ss_between": 42,
        "ss_within": 6,
        "f": 21,
        "p": 1 / 512,
    }
    assert_columns(anova.one_way_anova(textbook, "s"), expected)
    expected_table = {
        "sum_sq": [42, 6],
        "df": [2, 6],
        "f": [21, None],
        "p": [1 / 512, None],
    }
    assert_columns(anova.anova_table(textbook, "s", "g"), expected_table)


def test_tukey_comparisons(textbook):
    pairs = to_indexed_pandas(anova.tukey_hsd(textbook, "s", "g"), "group1", "group2")
    differences = np.array([1, 5, 4])
    assert list(pairs.index) == [("a", "b"), ("a", "c"), ("b", "c")]
    assert list(pairs.reject) == [False, True, True]
    assert_columns(
        pairs, {"meandiff": differences, "ci_lower": differences - 2.505236}, 1e-6
    )
    np.testing.assert_allclose(pairs.p_adj, [0.482727, 0.002101, 0.006494], atol=1e-6)


def test_tukey_returns_each_pair_once_for_many_groups(spark):
    summaries_df = spark.range(700).selectExpr(
        "id", "named_struct('n', 5L, 'mean', id / 1, 'ss', 4D) s"
    )
    pairs_df = anova.tukey_hsd(summaries_df, "s", "id").where("group1 < group2")
    counts = pairs_df.selectExpr("count(*)", "count(DISTINCT group1, group2)").first()
    assert tuple(counts) == (700 * 699 / 2, 700 * 699 / 2)


@pytest.mark.parametrize(
    "groups",
    [
        {"a": [1, 2, 3]},
        {"a": [1], "b": [2]},
        {"a": [0.1] * 7, "b": [30.3 / 3, 10.1, 70.7 / 7, 111.1 / 11]},
    ],
    ids=["one group", "single rows", "constant groups"],
)
def test_degenerate_groups_return_null_statistics(spark, groups):
    summaries_df = create_summaries_df(spark, **groups)
    assert_columns(
        anova.one_way_anova(summaries_df, "s"),
        {"f": None, "p": None, "eta_squared": None},
    )
    assert_columns(anova.anova_table(summaries_df, "s", "g"), {"f": None, "p": None})
    assert anova.tukey_hsd(summaries_df, "s", "g").collect() == []


def test_single_row_groups_have_contrasts_with_null_standard_errors(spark):
    contrasts = to_indexed_pandas(
        anova.baseline_contrasts(create_summaries_df(spark, b=[5], a=[2]), "s", "g"),
        "g",
    )
    assert_columns(contrasts, {"coef": [None, 3], "se": None, "variance": None})
