"""All URLs and labels in these tests are synthetic."""

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support.compare import to_indexed_pandas, collect_sorted_rows
from tillhouse.execution import create_local_df
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.url_filter import filter_urls, estimate_host_reputation
from tillhouse.llm.urls import PUBLIC_SUFFIXES, with_domain


def create_outcomes_df(spark, host_counts: dict[str, tuple[int, int]]):
    """Create labeled URLs from a mapping of host to (bad page count, total page count)."""
    rows = [
        (f"http://{host}/{n}", bool(n < bad_count))
        for host, (bad_count, page_count) in host_counts.items()
        for n in range(page_count)
    ]
    return create_local_df(spark, rows, "url string, bad boolean")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://A.Example.ORG/es/X?q=/en/#f",
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/12", "example.org", "/EN/12", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("x://com/de/://y\nz", "com", "/de/://y\nz", "com/de/", "block"),
        ("http://ÉCOLE.com/fr/#", "École.com", "/fr/", "com/fr/", "allow"),
        ("file:///de/", "", "/de/", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://a.net/" + "x" * 500_000, "a.net", "/" + "x" * 500_000, None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = create_local_df(
        spark, [(n, case[0]) for n, case in enumerate(cases)] * 2, "n int, url string"
    )
    result = filter_urls(
        with_conflicting_columns(pages_df), create_outcomes_df(spark, {}), URL_RULES
    )
    expected = sorted(
        2 * [(n, *case, "site") for n, case in enumerate(cases)], key=lambda row: row[0]
    )
    assert (
        collect_sorted_rows(
            result, "n", "url", "host", "path", "rule", "verdict", "site"
        )
        == expected
    )


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_reputation_requires_enough_samples_and_is_inherited_from_domain(spark):
    host_counts = {
        f"h{n}.good{d}.test": (n % 3, 30) for n in range(6) for d in range(8)
    }
    host_counts |= {f"h{n}.spam.test": (30 - n % 3, 30) for n in range(6)}
    host_counts |= {"unlucky.good0.test": (1, 1), "hacked.good1.test": (55, 60)}
    expected = {
        "http://h0.good0.test/": "allow",
        "http://unlucky.good0.test/": "allow",
        "http://hacked.good1.test/": "block",
        "http://user@HACKED.good1.test.:8080/": "block",
        "http://new.good1.test/": "allow",
        "http://new.spam.test/": "block",
        "http://h0.spam.test/vetted/": "allow",
        "http://never.seen.invalid/": "allow",
    }
    pages_df = create_local_df(spark, [(url,) for url in expected], "url string")
    result = filter_urls(
        pages_df, create_outcomes_df(spark, host_counts), {"spam.test/vetted/": "allow"}
    )
    assert dict(collect_sorted_rows(result, "url", "verdict")) == expected


def test_estimated_posterior_approximates_posterior_under_true_prior(spark):
    rng = np.random.default_rng(7)
    true_rates = rng.beta(3, 7, 600)
    page_counts = rng.integers(1, 30, 600)
    bad_counts = rng.binomial(page_counts, true_rates)
    host_counts = {
        f"h{n:03}.hoster.test": (bad_counts[n], page_counts[n]) for n in range(600)
    }
    result = to_indexed_pandas(
        estimate_host_reputation(create_outcomes_df(spark, host_counts)), "site"
    )
    np.testing.assert_allclose(
        result.bad_rate, (bad_counts + 3) / (page_counts + 10), atol=0.03
    )
    assert np.mean((result.bad_rate - true_rates) ** 2) < 0.6 * np.mean(
        (bad_counts / page_counts - true_rates) ** 2
    )
    assert 0.93 < np.mean(result.bad_rate_bound < true_rates) < 0.99


def test_extracts_registered_domain_and_public_suffix(spark):
    expected = [
        ("", "", ""),
        ("192.0.2.1", "192.0.2.1", ""),
        ("a.b.example.com", "example.com", "com"),
        ("a.school.k12.ca.us", "school.k12.ca.us", "k12.ca.us"),
        ("localhost", "localhost", ""),
        ("www.example.co.uk", "example.co.uk", "co.uk"),
    ]
    sites_df = create_local_df(spark, [row[:1] for row in expected], "site string")
    assert (
        collect_sorted_rows(
            with_domain(sites_df, PUBLIC_SUFFIXES | {"ca.us", "k12.ca.us"})
        )
        == expected
    )
