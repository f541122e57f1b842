import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force
from tests.support.compare import assert_columns, to_indexed_pandas
from tillhouse.errors import FitError
from tillhouse.execution import create_local_df
from tillhouse.operators.mixed import MixedModel


def create_one_way_model(spark, **groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return MixedModel(
        create_local_df(spark, rows, "g string, y double"), "y", [], ["g"]
    )


@pytest.fixture(scope="module")
def unbalanced():
    """Return nested data with highly unbalanced child groups whose IDs repeat across parents."""
    rng = np.random.default_rng(2)
    parent = rng.integers(7, size=260)
    child = rng.geometric(0.35, 260)
    data = pd.DataFrame({"parent": parent, "child": child, "x": rng.normal(50, 3, 260)})
    data["z"] = 1e5 * np.sin(parent)
    noise = (
        3 * np.cos(parent**2)
        + 2 * np.sin(parent * 31 + child**3)
        + rng.normal(size=260)
    )
    return data.assign(y=1000 + 0.5 * data.x + 1e-5 * data.z + noise)


def test_balanced_fit_matches_anova_estimates(spark):
    fit = create_one_way_model(spark, a=[1, 2, 3], b=[2, 3, 4], c=[6, 7, 8, None]).fit()
    assert_columns(fit.coefficients(), {"coef": 4, "se": 1.527525}, 1e-6)
    assert (*fit.variances, fit.error_variance) == pytest.approx((20 / 3, 1), rel=1e-8)


def test_group_variance_is_bounded_at_zero(spark):
    fit = create_one_way_model(spark, a=[1, 5, 9], b=[2, 5, 8.3], c=[0, 10]).fit()
    assert fit.variances == (0,)
    assert_columns(fit.effects(), {"effect": 0, "effect_se": 0})


def test_variances_stay_accurate_with_trillions_of_rows(spark):
    summaries_df = spark.range(5).selectExpr(
        "id AS g",
        "named_struct('n', 2000000000000, 'mean', 5000D + 100 * id, 'ss', 2e18) AS y",
    )
    fit = MixedModel(summaries_df, "y", [], ["g"]).fit()
    assert (*fit.variances, fit.error_variance) == pytest.approx(
        (25_000, 1e6), rel=1e-8
    )


@pytest.mark.parametrize("restricted", [True, False])
@pytest.mark.parametrize("levels", [["parent"], ["parent", "child"]])
def test_fit_maximizes_dense_reference_likelihood(
    spark, unbalanced, levels, restricted
):
    fit = MixedModel(spark.createDataFrame(unbalanced), "y", ["x", "z"], levels).fit(
        restricted
    )
    x = np.column_stack([np.ones(len(unbalanced)), unbalanced.x, unbalanced.z])
    labels = [
        unbalanced.parent.to_numpy(),
        (unbalanced.parent * 100 + unbalanced.child).to_numpy(),
    ]

    def fit_dense_reference(variances):
        y = unbalanced.y.to_numpy()
        return brute_force.mixed_model(
            x, y, labels[: len(levels)], variances, restricted
        )

    variances = (*fit.variances, fit.error_variance)
    assert min(variances) > 0
    assert brute_force.is_maximum(
        lambda point: fit_dense_reference(point).log_likelihood, variances
    )
    expected = fit_dense_reference(variances)
    assert fit.log_likelihood == pytest.approx(expected.log_likelihood, rel=1e-10)
    assert_columns(fit.coefficients(), {"coef": expected.coef, "se": expected.se})
    effects = unbalanced.assign(own=expected.effects[-1], both=sum(expected.effects))
    effects = effects.groupby(levels).first()
    expected_effects = {
        "effect": effects.own,
        "parent_effect": effects.both - effects.own,
    }
    assert_columns(to_indexed_pandas(fit.effects(), *levels), expected_effects, 1e-6)


@pytest.mark.parametrize(
    ("parent", "child", "x", "reason"),
    [
        ("id % 6", "0", "sin(id)", "cannot be separated"),
        ("id % 6", "id", "sin(id)", "vary within"),
        ("0", "id % 6", "sin(id)", "no variation between"),
        ("id % 2", "id % 6", "id % 2", "no variation between"),
        ("id % 3", "id % 6", "0.1", "collinear"),
    ],
    ids=[
        "only children",
        "single rows",
        "one parent",
        "parents explained",
        "constant term",
    ],
)
def test_unidentifiable_models_raise_fit_error(spark, parent, child, x, reason):
    df = spark.range(60).selectExpr(
        f"{parent} p", f"{child} c", f"{x} AS x", "cos(id * id) y"
    )
    with pytest.raises(FitError, match=reason):
        MixedModel(df, "y", ["x"], ["p", "c"]).fit()


def test_collinear_terms_raise_fit_error(spark, unbalanced):
    df = spark.createDataFrame(unbalanced.assign(twice=2 * unbalanced.x + 1))
    with pytest.raises(FitError, match="collinear"):
        MixedModel(df, "y", ["x", "twice"], ["parent"])
