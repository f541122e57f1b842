"""ANOVA and comparisons of group means. Inputs have one row of summary statistics per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import create_local_df, materialize
from tillhouse.functions import distributions
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.moments import sample_variance, decompose_variance
from tillhouse.operators.ordering import with_row_number

_COMPARISON_SCHEMA = (
    "meandiff double, p_adj double, ci_lower double, ci_upper double, reject boolean"
)
_PAIRS_PER_TASK = 100_000


def f_statistics(
    groups: DataFrame, summary_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the between- and within-group sums of squares and F statistic per ``by`` value.

    ``f`` and ``eta_squared`` are null if there is only one group or no within-group variance.
    """
    is_testable = "df_between > 0 AND df_within > 0 AND ss_within > 0"
    return (
        groups.groupBy(*by)
        .agg(*decompose_variance(summary_col))
        .filter("n > 0")
        .selectExpr("*", "groups - 1 AS df_between", "n - groups AS df_within")
        .selectExpr(
            "*",
            f"IF({is_testable}, (ss_between / df_between) / (ss_within / df_within), NULL) AS f",
            f"IF({is_testable}, ss_between / (ss_between + ss_within), NULL) AS eta_squared",
        )
    )


def one_way_anova(
    groups: DataFrame, summary_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return :func:`f_statistics` with the p-value ``p`` of each F test."""
    p_value = distributions.f_tail_column("f", "df_between", "df_within")
    return f_statistics(groups, summary_col, by).withColumn("p", p_value)


def anova_table(groups: DataFrame, summary_col: str, factor: str) -> DataFrame:
    """Build a one-way ANOVA table with one row for the factor and one for the residual."""
    table_rows = []
    if stats := f_statistics(groups, summary_col).first():
        p_value = None
        if stats.f is not None:
            p_value = distributions.f_tail(stats.f, stats.df_between, stats.df_within)
            p_value = max(p_value, distributions.EXACT_P_FLOOR)
        table_rows = [
            (factor, stats.ss_between, stats.df_between, stats.f, p_value),
            ("residual", stats.ss_within, stats.df_within, None, None),
        ]
    schema = "term string, sum_sq double, df bigint, f double, p double"
    return create_local_df(groups.sparkSession, table_rows, schema)


def baseline_contrasts(
    groups: DataFrame, summary_col: str, group_col: str
) -> DataFrame:
    """Compute treatment contrasts, using the first group in sort order as the baseline.

    Returns each group's ``n``, ``mean`` and ``variance``, its difference from the baseline mean
    (``coef``) and the standard error of that difference (``se``).
    """
    groups = materialize(
        groups.filter(f"{summary_col}.n > 0").select(group_col, summary_col)
    )
    stats = groups.agg(
        F.min(F.struct(group_col, summary_col)).alias("baseline"),
        *decompose_variance(summary_col),
    ).first()
    n = F.col(f"{summary_col}.n")
    mean = F.col(f"{summary_col}.mean")
    coef = se = F.lit(None).cast("double")
    if stats.groups > 1:
        baseline_name, baseline = stats.baseline
        is_non_baseline = F.col(group_col) != baseline_name
        coef = F.when(is_non_baseline, mean - baseline.mean)
        if stats.n > stats.groups:
            mse = stats.ss_within / (stats.n - stats.groups)
            se = F.when(is_non_baseline, F.sqrt(mse * (1 / n + 1 / baseline.n)))
    variance = sample_variance(summary_col).alias("variance")
    return groups.select(
        group_col, n, mean, variance, coef.alias("coef"), se.alias("se")
    )


def tukey_hsd(
    groups: DataFrame, summary_col: str, group_col: str, alpha: float = 0.05
) -> DataFrame:
    """Compare all pairs of group means at family-wise error rate ``alpha`` (Kramer, 1956).

    Returns one row per pair, or no rows if there is no within-group variance. To avoid a cross
    join, each group is joined only to the groups with a higher row number.
    """
    non_empty = groups.filter(f"{summary_col}.n > 0").selectExpr(
        f"`{group_col}` AS name", f"{summary_col} AS s"
    )
    numbered = with_row_number(non_empty, ["name"], "position")
    n, k, _, ss_within = numbered.agg(*decompose_variance("s")).first()
    if k < 2 or ss_within == 0:
        group_type = groups.schema[group_col].dataType.simpleString()
        return create_local_df(
            groups.sparkSession,
            [],
            f"group1 {group_type}, group2 {group_type}, {_COMPARISON_SCHEMA}",
        )
    mse = ss_within / (n - k)
    tail_fn = distributions.studentized_range_tail(k, n - k)
    q_critical = distributions.critical_value(tail_fn, alpha)

    repartitioned = numbered.filter(f"position < {k}").repartition(
        1 + k * k // (2 * _PAIRS_PER_TASK)
    )
    left = repartitioned.selectExpr(
        "name AS group1", "s.n AS n1", "s.mean AS mean1", "position"
    )
    left = left.withColumn("partner", F.expr(f"explode(sequence(position + 1, {k}L))"))
    right = numbered.selectExpr(
        "name AS group2", "s.n AS n2", "s.mean AS mean2", "position"
    )
    right = right.withColumnRenamed("position", "partner")
    mean_diff = F.expr("mean2 - mean1")
    std_error = F.sqrt(mse / 2 * F.expr("1 / n1 + 1 / n2"))
    q_statistic = F.abs(mean_diff) / std_error
    return lookup_join(left, right, ["partner"], "group1", lookup_rows=k).select(
        "group1",
        "group2",
        mean_diff.alias("meandiff"),
        distributions.tail_column(q_statistic, tail_fn).alias("p_adj"),
        (mean_diff - q_critical * std_error).alias("ci_lower"),
        (mean_diff + q_critical * std_error).alias("ci_upper"),
        (q_statistic > q_critical).alias("reject"),
    )
