"""Deterministic k-means and exact two-cluster splitting of a single column.

MLlib's k-means initialisation depends on the partitioning, and each restart scans the data on every
iteration. Here all restarts run together on the full dataset, in one aggregation per iteration, and
the lowest-cost result is selected. Only per-cluster results are collected to the driver.
"""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import FitError
from tillhouse.execution import materialize
from tillhouse.operators.ordering import with_running_total

_RESTARTS = 24
_MAX_ITERATIONS = 200
# A restart has converged once an iteration reassigns at most this fraction of the points.
_CONVERGENCE_TOLERANCE = 0.002

Centres = dict[int, np.ndarray]


def with_clusters(
    points: DataFrame, features: Sequence[str], k: int, output_col: str, seed: int = 0
) -> DataFrame:
    """Add each point's k-means cluster label, numbered from 0 in the sort order of the centres.

    Features must be standardised and non-null. If there are fewer than ``k`` distinct points, each
    gets its own cluster.
    """
    vectors = points.withColumn("_point", F.array(*features).cast("array<double>"))
    weighted_points = materialize(
        vectors.groupBy("_point").agg(F.count("*").alias("weight"))
    )
    if not (initial_centres := _init_centres(weighted_points, k, seed)):
        return points.withColumn(output_col, F.lit(0))
    results = _run_lloyd_iterations(weighted_points, initial_centres)
    min_cost = min(cost for cost, _ in results)
    best_centres = next(
        centres for cost, centres in results if cost <= min_cost * (1 + 1e-9)
    )
    distances = _squared_distances_sql(
        _centres_literal_sql(np.array(sorted(best_centres.tolist()))),
        best_centres.shape,
    )
    return vectors.withColumn(output_col, F.expr(_nearest_centre_sql(distances))).drop(
        "_point"
    )


def find_best_split(df: DataFrame, column: str) -> Decimal | int | None:
    """Find the split of an integer or decimal column that minimises within-group sum of squares.

    Returns the maximum value of the lower group, or None if there are fewer than two distinct
    values. Ties go to the lowest threshold. Running totals score all candidate splits at once.
    """
    value_counts = df.groupBy(F.col(column).alias("value")).agg(
        F.count(column).alias("n"), F.sum(column).alias("total")
    )
    splits = with_running_total(value_counts.filter("n > 0"), ["value"], "n", "n_below")
    splits = with_running_total(splits, ["value"], "total", "total_below")
    n, total = splits.agg(F.sum("n"), F.sum("total")).first()
    if not n:
        return None
    n_below = F.col("n_below")
    imbalance = (F.col("total_below") * n - n_below * F.lit(total)).cast("double")
    gain = imbalance * imbalance / (n_below.cast("double") * (n - n_below))
    splits = splits.filter(n_below < n).withColumn("gain", gain)
    max_gain = splits.agg(F.max("gain")).scalar()
    return (
        splits.filter(F.col("gain") >= max_gain * (1 - 1e-14))
        .agg(F.min("value"))
        .first()[0]
    )


def _init_centres(points: DataFrame, k: int, seed: int) -> Centres:
    """Initialise the centres of every restart with k-means++.

    Each point gets a hash-derived exponential variate with a rate of weight times squared distance.
    Taking the minimum samples a point with probability proportional to that rate.
    """
    initial_centres: Centres = {}
    for centre_index in range(k):
        if initial_centres:
            distances = _squared_distances_sql("centres", initial_centres[0].shape)
            candidates = _replicate_per_restart(
                points, centres=initial_centres
            ).withColumn("weight", F.expr(f"weight * array_min({distances})"))
        else:
            candidates = points.selectExpr(
                "*", f"explode(sequence(0, {_RESTARTS - 1})) AS restart"
            )
        # Hash in single precision so that floating-point noise does not change the sample.
        hash_sql = (
            f"xxhash64({seed}, restart, {centre_index}, CAST(_point AS array<float>))"
        )
        uniform_sql = f"(shiftrightunsigned({hash_sql}, 11) + 1) / pow(2, 53)"
        sampled_point = F.expr(
            f"min(struct(-ln({uniform_sql}) / weight, _point))._point"
        )
        samples = candidates.filter("weight > 0").groupBy("restart").agg(sampled_point)
        for restart, point in samples.collect():
            initial_centres[restart] = np.array(
                [*initial_centres.get(restart, []), point]
            )
    return dict(sorted(initial_centres.items()))


def _run_lloyd_iterations(
    points: DataFrame, centres: Centres
) -> list[tuple[float, np.ndarray]]:
    """Run Lloyd's algorithm to convergence and return the cost and centres of each restart."""
    shape = centres[0].shape
    previous = centres
    converged = []
    distances = _squared_distances_sql("centres", shape)
    means = ", ".join(
        f"sum(weight * _point[{axis}]) / sum(weight)" for axis in range(shape[1])
    )
    for iteration in range(_MAX_ITERATIONS):
        previous_cluster = (
            _nearest_centre_sql(_squared_distances_sql("previous", shape))
            if iteration
            else "-1"
        )
        cluster_stats = (
            _replicate_per_restart(points, centres=centres, previous=previous)
            .withColumn("cluster", F.expr(_nearest_centre_sql(distances)))
            .groupBy("restart", "cluster")
            .agg(
                F.expr(f"array({means}) AS mean"),
                F.expr("sum(weight) AS n"),
                F.expr(f"sum(IF(cluster = {previous_cluster}, 0, weight)) AS moved"),
                F.expr(f"sum(weight * array_min({distances})) AS cost"),
            )
            .collect()
        )
        next_centres = {}
        for restart, current in centres.items():
            stats = [row for row in cluster_stats if row.restart == restart]
            if sum(row.moved for row in stats) <= _CONVERGENCE_TOLERANCE * sum(
                row.n for row in stats
            ):
                converged.append((sum(row.cost for row in stats), previous[restart]))
            else:
                next_centres[restart] = current.copy()
                next_centres[restart][[row.cluster for row in stats]] = [
                    row.mean for row in stats
                ]
        if not next_centres:
            return converged
        previous, centres = centres, next_centres
    raise FitError(f"The clusters did not settle in {_MAX_ITERATIONS} steps.")


def _replicate_per_restart(
    points: DataFrame, centres: Centres, previous: Centres | None = None
) -> DataFrame:
    """Replicate each point per ``restart``, adding its ``centres`` and ``previous`` centres."""
    restarts_sql = ", ".join(
        f"({restart}, {_centres_literal_sql(current)}, {_centres_literal_sql((previous or centres)[restart])})"
        for restart, current in centres.items()
    )
    return points.selectExpr(
        "*", f"inline(array({restarts_sql})) AS (restart, centres, previous)"
    )


def _centres_literal_sql(centres: np.ndarray) -> str:
    return f"from_json('{centres.tolist()}', 'array<array<double>>')"


def _squared_distances_sql(centres: str, shape: tuple[int, int]) -> str:
    """Build a SQL array of the squared distances from ``_point`` to each centre."""
    distance_exprs = (
        " + ".join(
            f"pow(_point[{axis}] - {centres}[{centre}][{axis}], 2)"
            for axis in range(shape[1])
        )
        for centre in range(shape[0])
    )
    return f"array({', '.join(distance_exprs)})"


def _nearest_centre_sql(distances: str) -> str:
    return f"int(array_position({distances}, array_min({distances}))) - 1"
