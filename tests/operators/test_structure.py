"""Tests for PCA and clustering."""

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.compare import assert_columns, to_indexed_pandas, collect_sorted_rows
from tillhouse.errors import FitError
from tillhouse.execution import create_local_df
from tillhouse.operators.clustering import find_best_split, with_clusters
from tillhouse.operators.features import with_z_scores
from tillhouse.operators.pca import fit_pca

Z_SCORE_COLUMNS = {"a": "za", "b": "zb"}


def create_points_df(spark, points):
    rows = [(index, *map(float, point)) for index, point in enumerate(points)]
    return create_local_df(spark, rows, "id int, a double, b double")


def test_pca_with_two_features(spark):
    df = create_points_df(spark, [(1, 2), (2, 1), (3, 4), (4, 3)])
    pca = fit_pca(df, Z_SCORE_COLUMNS)
    np.testing.assert_allclose(pca.explained_variance, [32 / 15, 8 / 15])
    np.testing.assert_allclose(pca.variance_ratio, [0.8, 0.2])
    pc1 = 1.264911 * np.array([-1, -1, 1, 1])
    pc2 = 0.632456 * np.array([1, -1, 1, -1])
    assert_columns(
        to_indexed_pandas(pca.with_scores(df), "id"), {"pc1": pc1, "pc2": pc2}, 1e-6
    )


@pytest.mark.parametrize(
    ("points", "sign"),
    [
        ([(0.1, 0.3), (0.1, 0.9), (0.7, 0.3), (0.7, 0.9)], 1),
        ([(1, 9), (2, 5), (3, 4)], -1),
    ],
    ids=["uncorrelated", "opposed"],
)
def test_first_component_follows_correlation_sign(spark, points, sign):
    loadings = fit_pca(create_points_df(spark, points), Z_SCORE_COLUMNS).loadings
    assert np.sign(loadings).tolist() == [[sign, 1], [-sign, 1]]


def test_pca_with_three_features_matches_svd(spark):
    df = spark.range(50).selectExpr(
        "sin(id) a", "1e9 + sin(id) + id % 2 b", "id * cos(id) c"
    )
    pca = fit_pca(df, Z_SCORE_COLUMNS | {"c": "zc"})
    data = df.toPandas().to_numpy()
    _, singular_values, expected = np.linalg.svd(
        (data - data.mean(axis=0)) / data.std(axis=0)
    )
    np.testing.assert_allclose(
        pca.loadings, expected * np.sign(expected[:, -1:]), atol=1e-5
    )
    np.testing.assert_allclose(
        pca.explained_variance, singular_values**2 / 49, rtol=1e-5
    )


def test_constant_feature_has_zero_z_scores_and_fails_pca(spark):
    df = create_points_df(spark, [(0.1, 1), (0.1, 2), (0.1, 4)])
    assert_columns(with_z_scores(df, Z_SCORE_COLUMNS), {"za": 0})
    with pytest.raises(FitError, match="constant"):
        fit_pca(df, Z_SCORE_COLUMNS)


def test_zero_variance_component_has_null_correlation(spark):
    df = create_points_df(spark, [(0.1, 0.3), (0.2, 0.6), (0.7, 2.1)])
    assert fit_pca(df, Z_SCORE_COLUMNS).correlations(df, "a") == [
        pytest.approx(1),
        None,
    ]


def test_clusters_are_near_optimal_and_independent_of_partitioning(spark):
    points = np.random.default_rng(4).lognormal(0, 0.6, (5000, 2))
    df = create_points_df(spark, points)
    result = to_indexed_pandas(with_clusters(df, ["a", "b"], 4, "cluster"), "id")
    centroids = result.groupby("cluster")[["a", "b"]].mean().to_numpy()
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.995
    assert distances.min(axis=1).sum() <= 1.01 * brute_force.k_means_cost(
        points, 4, restarts=20
    )
    assert result.equals(
        to_indexed_pandas(
            with_clusters(df.repartition(7), ["a", "b"], 4, "cluster"), "id"
        )
    )


@pytest.mark.parametrize(
    ("points", "clusters"),
    [
        ([(0, 0)] * 50 + [(0, 1e-8), (40, 0), (0, 40)], 4),
        ([(1, 1), (1, 1), (2, 2)], 2),
        ([], 0),
    ],
    ids=["outliers beside a dense spot", "too few points", "no points"],
)
def test_cluster_count_is_min_of_k_and_distinct_points(spark, points, clusters):
    result = with_clusters(create_points_df(spark, points), ["a", "b"], 4, "cluster")
    assert sorted(set(collect_sorted_rows(result, "cluster"))) == [
        (cluster_id,) for cluster_id in range(clusters)
    ]


@pytest.mark.parametrize(
    ("values", "cut"),
    [
        ([1, 2, 3, 10, 11, None], 3),
        ([1, 2, 3], 1),
        ([0] + [4] * 9 + [7] * 9, 4),
        ([5, 5], None),
    ],
    ids=["gap", "tie", "repeats weigh", "one value"],
)
def test_find_best_split(spark, values, cut):
    assert (
        find_best_split(
            create_local_df(spark, [(value,) for value in values], "x int"), "x"
        )
        == cut
    )
