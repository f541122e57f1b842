"""Distributed cluster bootstrap and permutation test for groups of any size.

Exploding every unit into a thousand replicates would make the shuffle too large. Instead, each
group's units are hash partitioned into blocks of bounded size. A task samples all replicates of
one block in NumPy and emits only their partial sums, which Spark aggregates across blocks.

Blocking does not change the sampling distribution. For each replicate, the group's draws (or
labels) are first allocated to its blocks by recursive bisection, with a binomial (or
hypergeometric) draw at each split. All tasks use the same seed for a given split, so they need no
coordination, and results do not depend on partitioning, row order or task retries.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.operators.anova import f_statistics
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.moments import pool_summaries, summarize
from tillhouse.session import distribute_package

BLOCK_UNITS = 20_000

# Given counts and the sizes of two halves, samples the counts allocated to the first half.
CountSplitter = Callable[[np.random.Generator, np.ndarray, int, int], np.ndarray]


def cluster_bootstrap(
    units_df: DataFrame,
    group_col: str,
    unit_col: str,
    summary_col: str,
    replicates: int = 1000,
    alpha: float = 0.05,
    seed: int = 0,
    block_units: int = BLOCK_UNITS,
) -> DataFrame:
    """Compute percentile intervals for each group's mean by resampling units with replacement.

    ``units_df`` has one row per unit, with the summary of its observations. Returns ``units``,
    ``mean``, ``ci_lower`` and ``ci_upper`` per group; the bounds are null for single-unit groups.
    """

    def bootstrap_block(block_pdf: pd.DataFrame, plan: pd.Series) -> pd.DataFrame:
        draws, rng = _allocate_block_counts(
            plan, np.full(replicates, plan["units"]), _split_with_replacement
        )
        values = block_pdf[["n", "total"]].to_numpy(float)
        sums = np.array(
            [values[rng.integers(len(block_pdf), size=n)].sum(axis=0) for n in draws]
        )
        return pd.DataFrame(sums, columns=["n", "total"]).assign(
            grp=plan["grp"], replicate=range(replicates)
        )

    observed_df = units_df.where(f"{summary_col}.n > 0")
    units_df = materialize(
        observed_df.selectExpr(
            f"`{group_col}` grp", f"`{unit_col}` unit", f"{summary_col} s"
        )
    )
    groups_df = materialize(
        units_df.groupBy("grp").agg(
            F.count("*").alias("units"), pool_summaries("s")["mean"].alias("mean")
        )
    )
    order_clause = "WITHIN GROUP (ORDER BY mean)"
    totals_df = units_df.selectExpr("grp", "unit", "s.n", "s.n * s.mean AS total")
    schema = f"{_field_ddl(units_df, 'grp')}, replicate int, n double, total double"
    bounds_df = (
        _resample_by_block(
            totals_df,
            groups_df.where("units > 1"),
            bootstrap_block,
            schema,
            block_units,
            seed,
        )
        .groupBy("grp", "replicate")
        .agg(F.expr("sum(total) / sum(n) AS mean"))
        .groupBy("grp")
        .agg(
            F.expr(f"percentile_disc({alpha / 2}) {order_clause} AS ci_lower"),
            F.expr(f"percentile_disc({1 - alpha / 2}) {order_clause} AS ci_upper"),
        )
    )
    return groups_df.join(bounds_df, "grp", "left").withColumnRenamed("grp", group_col)


def permutation_anova(
    units_df: DataFrame,
    group_col: str,
    label_col: str,
    unit_col: str,
    value_col: str,
    replicates: int = 2000,
    seed: int = 0,
    block_units: int = BLOCK_UNITS,
) -> DataFrame:
    """Run a permutation ANOVA per group to test whether the units' values differ by label.

    Returns ``units``, ``labels``, the one-way ``f``, and ``p``: the fraction of permutations,
    including the observed one, with F at least ``f``. Both are null where F is undefined.
    """

    def permute_block(block_pdf: pd.DataFrame, plan: pd.Series) -> pd.DataFrame:
        sizes = plan["label_sizes"]
        label_counts, rng = _allocate_block_counts(
            plan, np.tile(sizes, (replicates, 1)), _split_without_replacement
        )
        values = block_pdf["value"].to_numpy() - plan["centre"]
        labels = np.arange(len(sizes))
        sums = [
            np.bincount(labels.repeat(counts), rng.permutation(values), len(sizes))
            for counts in label_counts
        ]
        return pd.DataFrame(
            {
                "grp": plan["grp"],
                "label": labels,
                "n": sizes,
                "sums": list(np.transpose(sums)),
            }
        )

    units_df = materialize(
        units_df.dropna(subset=[value_col]).selectExpr(
            f"`{group_col}` grp",
            f"`{label_col}` label",
            f"`{unit_col}` unit",
            f"double(`{value_col}`) value",
        )
    )
    labels_df = units_df.groupBy("grp", "label").agg(summarize("value").alias("s"))
    group_stats_df = labels_df.groupBy("grp").agg(
        pool_summaries("s")["mean"].alias("centre"),
        F.sort_array(F.collect_list("s.n")).alias("label_sizes"),
    )
    groups_df = materialize(
        f_statistics(labels_df, "s", ["grp"])
        .selectExpr("grp", "n AS units", "groups AS labels", "f", "ss_between")
        .join(group_stats_df, "grp")
    )
    schema = f"{_field_ddl(units_df, 'grp')}, label int, n bigint, sums array<double>"
    # Permuting preserves the total sum of squares, so F increases with the between-label part.
    permuted_df = (
        _resample_by_block(
            units_df.drop("label"),
            groups_df.where("f IS NOT NULL"),
            permute_block,
            schema,
            block_units,
            seed,
        )
        .selectExpr("grp", "label", "n", "posexplode(sums) AS (replicate, total)")
        .groupBy("grp", "replicate", "label", "n")
        .agg(F.expr("pow(sum(total), 2) / n AS part"))
        .groupBy("grp", "replicate")
        .agg(F.sum("part").alias("between"))
        .groupBy("grp")
        .agg(F.collect_list("between").alias("replicates"))
    )
    # Use a tolerance so that ties with the observed statistic count despite rounding error.
    extreme_count_sql = (
        "size(filter(replicates, ss -> ss >= ss_between * (1 - 1e-11) OR f < 1e-18))"
    )
    return groups_df.join(permuted_df, "grp", "left").selectExpr(
        f"grp AS `{group_col}`",
        "units",
        "labels",
        "f",
        f"IF(f IS NULL, NULL, ({extreme_count_sql} + 1) / {replicates + 1}) AS p",
    )


def _resample_by_block(
    units_df: DataFrame,
    groups_df: DataFrame,
    resample_fn: Callable[[pd.DataFrame, pd.Series], pd.DataFrame],
    schema: str,
    block_units: int,
    seed: int,
) -> DataFrame:
    """Call ``resample_fn`` with each block's rows, sorted by unit, and its sampling plan.

    The plan is the group's row, plus its ``seed``, the ``sizes`` of all its blocks and the
    ``position`` of the current block among them.
    """
    bucketed_df = lookup_join(
        units_df, groups_df.select("grp", "units"), ["grp"], "unit"
    ).withColumn("block", F.expr(f"pmod(xxhash64(unit), ceil(units / {block_units}))"))
    plans_df = materialize(
        bucketed_df.groupBy("grp", "block")
        .count()
        .groupBy("grp")
        .agg(F.sort_array(F.collect_list(F.struct("block", "count"))).alias("blocks"))
        .selectExpr(
            "grp",
            f"shiftrightunsigned(xxhash64({seed}, grp), 1) AS seed",
            "blocks.count AS sizes",
            "posexplode(blocks.block) AS (position, block)",
        )
        .join(groups_df, "grp")
    )
    distribute_package(units_df.sparkSession)
    return (
        bucketed_df.groupBy("grp", "block")
        .cogroup(plans_df.toDF(*plans_df.columns).groupBy("grp", "block"))
        .applyInPandas(
            lambda block_pdf, plan_pdf: resample_fn(
                block_pdf.sort_values("unit"), plan_pdf.iloc[0]
            ),
            schema,
        )
    )


def _allocate_block_counts(
    plan: pd.Series, counts: np.ndarray, split_fn: CountSplitter
) -> tuple[np.ndarray, np.random.Generator]:
    """Split ``counts`` by repeated bisection and return this block's allocation and RNG."""
    start, end = 0, len(plan["sizes"])
    while True:
        rng = np.random.default_rng([plan["seed"], start, end])
        if end - start == 1:
            return counts, rng
        mid = (start + end) // 2
        lower_counts = split_fn(
            rng, counts, sum(plan["sizes"][start:mid]), sum(plan["sizes"][mid:end])
        )
        if plan["position"] < mid:
            counts, end = lower_counts, mid
        else:
            counts, start = counts - lower_counts, mid


def _split_with_replacement(
    random: np.random.Generator, draws: np.ndarray, lower: int, upper: int
) -> np.ndarray:
    return random.binomial(draws, lower / (lower + upper))


def _split_without_replacement(
    random: np.random.Generator, labels: np.ndarray, lower: int, _: int
) -> np.ndarray:
    return np.array(
        [random.multivariate_hypergeometric(counts, lower) for counts in labels]
    )


def _field_ddl(df: DataFrame, name: str) -> str:
    return f"{name} {df.schema[name].dataType.simpleString()}"
