"""URL filtering by explicit rules, with empirical Bayes host reputation as the fallback.

Each site's bad-page rate has a beta prior centered on its registered domain's rate. Domains are in
turn shrunk toward their suffix, and suffixes toward the whole crawl. The prior strength at each
level is estimated from the variance between its labeled groups. As a result, a few bad pages do not
block a site, while a new site on a bad domain inherits that domain's reputation. Pages are
pre-aggregated to one row per site before any shuffle.
"""

from collections.abc import Collection, Mapping
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import scratch_tables, stored
from tillhouse.llm.urls import (
    PUBLIC_SUFFIXES,
    normalize_host,
    url_host,
    url_path,
    with_domain,
)
from tillhouse.operators.joins import lookup_join

# Hierarchy levels, each followed by its parent. ``crawl`` is the root shared by all sites.
_LEVELS = ("site", "domain", "suffix", "crawl")
# Prior strength in pages: minimum, maximum, and the default when there are too few labels.
_WEAKEST = 1.0
_STRONGEST = 1000.0
_UNDETERMINED = 10.0


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Mapping[str, str] | None = None,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    public_suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Assign an allow or block ``verdict`` to each row of ``pages`` based on its ``url``.

    ``rules`` maps a host and path prefix, such as ``example.org/ads/``, to a verdict. A rule
    matches its host and all subdomains, and the longest match takes precedence. If no rule matches,
    a page is blocked when its site's bad rate exceeds ``max_bad_rate`` at the given ``confidence``.
    ``outcomes`` holds labeled pages; see ``estimate_host_reputation``.

    Adds ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound``, overwriting
    any columns with those names. Returns one row per input row, including duplicates. URLs that are
    null or lack ``://`` get an empty host and path and are scored together as one site.
    """
    reputation = estimate_host_reputation(outcomes, pages, confidence, public_suffixes)
    added_cols = ("host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound")
    parsed_pages = pages.drop(*added_cols).select(
        F.struct("*").alias("page"),
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        normalize_host(url_host(F.col("url"))).alias("site"),
    )
    scored_pages = lookup_join(
        parsed_pages, reputation, ["site"], spread_by=F.to_json("page")
    )
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, "block"
    ).otherwise("allow")
    return (
        scored_pages.withColumn("fit", _longest_matching_rule(rules or {}))
        .withColumns(
            {
                "rule": F.col("fit.rule"),
                "verdict": F.coalesce("fit.verdict", reputation_verdict),
            }
        )
        .select("page.*", *added_cols)
    )


def estimate_host_reputation(
    outcomes: DataFrame,
    pages: DataFrame | None = None,
    confidence: float = 0.95,
    public_suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Estimate the bad-page rate of every site in ``outcomes`` or ``pages``.

    ``outcomes`` has ``url`` and a boolean ``bad`` column, where null means unlabeled. Returns
    ``site``, the posterior mean ``bad_rate`` and its lower bound ``bad_rate_bound``. The bound is
    the mean minus z posterior standard deviations, where z is the normal quantile of
    ``confidence``.
    """
    observations = outcomes.select("url", "bad")
    if pages is not None:
        observations = observations.unionByName(
            pages.select("url"), allowMissingColumns=True
        )
    site_counts = observations.groupBy(
        normalize_host(url_host(F.col("url"))).alias("site")
    ).agg(F.expr("double(count(bad)) AS pages"), F.expr("double(count_if(bad)) AS bad"))
    with scratch_tables(outcomes.sparkSession) as materialize:
        # Bottom-up pass: the ``voice`` weight caps a group's contribution to its parent at about
        # the prior strength, so one very large site cannot dominate its domain.
        groups, levels = (
            with_domain(site_counts, public_suffixes).withColumn("crawl", F.lit(0)),
            [],
        )
        for depth, level in enumerate(_LEVELS[:-1]):
            groups, parent_col = materialize(groups), _LEVELS[depth + 1]
            prior_strength = _estimate_prior_strength(groups, parent_col)
            groups = groups.withColumn(
                "voice", (prior_strength + 1) / (prior_strength + F.col("pages"))
            )
            groups = groups.withColumn("voice", F.least("voice", F.lit(1.0)))
            levels.append((level, parent_col, groups, prior_strength))
            groups = groups.groupBy(*_LEVELS[depth + 1 :]).agg(
                F.expr("sum(voice * pages) AS pages"), F.expr("sum(voice * bad) AS bad")
            )

        # Top-down pass: each leave-one-out prior excludes the group's contribution to its parent.
        posterior = groups.selectExpr(
            "crawl", "bad + 1 AS alpha", "pages + 2 AS weight"
        )
        for level, parent_col, groups, prior_strength in reversed(levels):
            prior_mean = "(alpha - voice * bad) / (weight - voice * pages)"
            posterior = lookup_join(
                groups, materialize(posterior), [parent_col], level
            ).selectExpr(
                level,
                f"bad + {prior_strength}D * {prior_mean} AS alpha",
                f"pages + {prior_strength}D AS weight",
            )
        mean = F.col("alpha") / F.col("weight")
        stddev = F.sqrt(
            F.greatest(mean * (1 - mean), F.lit(0.0)) / (F.col("weight") + 1)
        )
        lower_bound = F.greatest(
            mean - NormalDist().inv_cdf(confidence) * stddev, F.lit(0.0)
        )
        return stored(
            posterior.select(
                "site", mean.alias("bad_rate"), lower_bound.alias("bad_rate_bound")
            )
        )


def _estimate_prior_strength(groups: DataFrame, parent_col: str) -> float:
    """Estimate beta prior strength as the ratio of within-group to between-sibling variance."""
    parent_stats = (
        groups.filter("pages > 0")
        .groupBy(parent_col)
        .agg(
            F.expr("sum(bad - bad * bad / pages) AS within"),
            F.expr("sum(pages - 1) AS within_df"),
            F.expr(
                "sum(bad * bad / pages) - sum(bad) * sum(bad) / sum(pages) AS among"
            ),
            F.expr("count(*) - 1 AS among_df"),
            F.expr("sum(pages) - sum(pages * pages) / sum(pages) AS leverage"),
        )
        .drop(parent_col)
    )
    within_ss, within_dof, between_ss, between_dof, size_factor = (
        parent_stats.groupBy().sum().first()
    )
    if not between_dof or within_dof < 1:
        return _UNDETERMINED
    within_var = within_ss / within_dof
    between_var = (between_ss - between_dof * within_var) / size_factor
    return (
        min(max(within_var / between_var, _WEAKEST), _STRONGEST)
        if between_var > 1e-12
        else _STRONGEST
    )


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest rule matching ``host`` and ``path``, preferring block rules on ties."""
    if invalid_verdicts := set(rules.values()) - {"allow", "block"}:
        raise ValueError(f"A rule must allow or block, not {sorted(invalid_verdicts)}.")
    match_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), rules[rule], rule), reverse=True
    ):
        host, slash, path = rule.partition("/")
        host_matches = F.concat(F.lit("."), "host").endswith(f".{host.lower()}")
        rule_struct = F.struct(
            F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
        )
        match_exprs.append(
            F.when(host_matches & F.col("path").startswith(slash + path), rule_struct)
        )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
