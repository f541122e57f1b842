import pytest

from tests.support import brute_force
from tests.support.compare import assert_columns, to_indexed_pandas
from tillhouse.errors import FitError
from tillhouse.study import demand


def test_store_segments(spark, star, facts):
    store_means = (
        facts.groupby("store_id")[["transactions", "revenue"]]
        .mean()
        .query("transactions > 0")
    )
    features = store_means.assign(
        revenue=store_means.revenue / store_means.transactions
    )
    z_scores = ((features - features.mean()) / features.std(ddof=0)).to_numpy()

    actual = to_indexed_pandas(demand.store_segments(spark, star), "store_id")
    assert_columns(actual, {"z_traffic": z_scores[:, 0], "z_check": z_scores[:, 1]})
    assert set(actual.segment) == {0, 1, 2, 3}
    centroids = actual.groupby("segment").mean().to_numpy()
    nearest_cluster = ((z_scores[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_cluster == actual.segment).mean() >= 0.99
    cost = ((z_scores - centroids[actual.segment]) ** 2).sum()
    assert cost <= 1.05 * brute_force.k_means_cost(z_scores, 4)


@pytest.mark.parametrize("job", [demand.pca_scores, demand.store_market_type])
def test_pca_raises_fit_error_on_empty_input(spark, empty_chain, job):
    with pytest.raises(FitError):
        job(spark, empty_chain)
