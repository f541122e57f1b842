import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import brute_force
from tillhouse.functions.distributions import (
    critical_value,
    f_tail,
    normal_tail,
    studentized_range_tail,
    t_two_sided,
    tail_column,
)

statistics = st.floats(0.05, 20)
degrees = st.integers(1, 400)
deterministic_settings = settings(derandomize=True, database=None, deadline=None)


@deterministic_settings
@given(statistics, degrees, degrees)
def test_f_tail_matches_integrated_density(f, df1, df2):
    assert f_tail(f, df1, df2) == pytest.approx(
        brute_force.f_tail(f, df1, df2), rel=1e-9, abs=0
    )


@deterministic_settings
@given(st.floats(1e-9, 1e9), st.integers(1, 10**11), st.integers(1, 10**13))
def test_f_tail_satisfies_reciprocal_identity(f, df1, df2):
    assert f_tail(f, df1, df2) + f_tail(1 / f, df2, df1) == pytest.approx(1, abs=1e-8)


@pytest.mark.parametrize(
    ("f", "df1", "df2", "expected"),
    [
        (21, 2, 6, 1 / 512),
        (0, 3, 4, 1),
        (math.inf, 3, 4, 0),
        (3, 2, 1e13, math.exp(-3)),
        (4, 1, 1e13, 2 * normal_tail(2)),
        (1, 1e10, 1e10, 0.5),
    ],
)
def test_f_tail_at_known_points(f, df1, df2, expected):
    assert f_tail(f, df1, df2) == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize(
    ("df", "tabulated"), [(1, 12.706205), (3, 3.182446), (60, 2.000298)]
)
def test_t_critical_values(df, tabulated):
    assert critical_value(lambda t: t_two_sided(t, df), 0.05) == pytest.approx(
        tabulated
    )


@pytest.mark.parametrize(
    ("groups", "df", "tabulated"),
    [
        (3, 1, 26.976),
        (3, 6, 4.339),
        (3, 10, 3.877),
        (20, 20, 5.714),
        (100, 1e12, 6.085),
    ],
)
def test_studentized_range_critical_values(groups, df, tabulated):
    actual = critical_value(studentized_range_tail(groups, df), 0.05)
    assert actual == pytest.approx(tabulated, abs=6e-4)


@pytest.mark.parametrize("df", [1, 2, 7, 1000, 1e12])
def test_two_group_studentized_range_matches_t_test(df):
    ranges = np.array([0, 0.5, 3, 6, 40, 1e6])
    expected = [t_two_sided(q / math.sqrt(2), df) for q in ranges]
    np.testing.assert_allclose(
        studentized_range_tail(2, df)(ranges), expected, atol=1e-10
    )


def test_studentized_range_matches_simulation():
    rng = np.random.default_rng(0)
    ranges = np.ptp(rng.normal(size=(100_000, 40)), axis=1)
    studentized = ranges / np.sqrt(rng.chisquare(5, len(ranges)) / 5)
    assert studentized_range_tail(40, 5)(6.0) == pytest.approx(
        (studentized > 6).mean(), abs=0.005
    )


@pytest.mark.parametrize(("groups", "df"), [(2, 1), (3, 6), (40, 25_000), (5000, 1e12)])
def test_tail_column_matches_numerical_integration(spark, groups, df):
    tail = studentized_range_tail(groups, df)
    ranges_df = spark.range(1000).selectExpr("expm1(id / 100) AS q")
    actual = ranges_df.withColumn("p", tail_column(ranges_df.q, tail)).toPandas()
    np.testing.assert_allclose(
        actual.p, tail(actual.q.to_numpy()).clip(1e-4), rtol=1e-7
    )


def test_rejects_invalid_significance_level():
    with pytest.raises(ValueError):
        critical_value(normal_tail, 0)
