"""Verify that every job with a reference SQL query returns the same result as that query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support.compare import assert_same_table, run_sql
from tillhouse.catalog import JOBS, SECTIONS
from tillhouse.plain_sql import get_job_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]
# PCA is undefined for empty input; tests/study checks that these jobs fail in that case.
JOBS_REQUIRING_DATA = [
    name
    for name in JOBS_WITH_SQL
    if name.startswith("pca_") or name.endswith("market_type")
]
REPORTS = [job.__name__ for job in SECTIONS["Reports"] if get_job_sql(job)]
CASES = [
    *((name, "odd_chain") for name in JOBS_WITH_SQL),
    *((name, "sample_chain") for name in JOBS_WITH_SQL),
    *((name, "tied_chain") for name in [*REPORTS, "mart_aov_ci"]),
    *(
        (name, "empty_chain")
        for name in JOBS_WITH_SQL
        if name not in JOBS_REQUIRING_DATA
    ),
]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Start the selected jobs concurrently before their tests, as one job leaves most cores idle."""

    def run_job(name, source):
        return JOBS[name](spark, source).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_job, case[0], request.getfixturevalue(case[1]))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_job_matches_reference_sql(request, results, name, data):
    expected = run_sql(request.getfixturevalue(data), get_job_sql(JOBS[name]))
    assert expected.num_rows > 0 or data in ("tied_chain", "empty_chain")
    assert_same_table(results.pop((name, data)).result(), expected)
