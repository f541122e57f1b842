"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Every edge points from a larger id to a smaller one. Each step redirects edges to a smaller
neighbour, until every component is a star rooted at its minimum id. The edge count never grows,
and a path graph converges in O(log n) steps.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import Materializer
from tillhouse.operators.joins import lookup_join


def connected_components(pairs: DataFrame, materialize: Materializer) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for each id connected to a smaller one.

    ``pairs`` has two id columns; self-loops, duplicates and nulls are ignored. ``materialize``
    checkpoints each step's edges to shared storage, so a lost executor costs at most one step.
    """
    endpoints = F.greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias(
        "low"
    )
    edges = materialize(pairs.select(*endpoints).filter("high != low").distinct())
    steps = cycle([_large_star, _small_star])
    while not _is_star_forest(edges):
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        edges = materialize(next(steps)(edges, parents).distinct())
    return edges.selectExpr("high AS doc_id", "low AS component_id")


def _large_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its neighbourhood."""
    joined = lookup_join(
        edges, parents.withColumnRenamed("high", "low"), ["low"], "high", "left"
    )
    return joined.selectExpr("high", "coalesce(parent, low) AS low")


def _small_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    joined = lookup_join(edges, parents, ["high"], "low")
    return joined.selectExpr("IF(low = parent, high, low) AS high", "parent AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_child)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_child) AND count(*) > 1 AS tangled")
    )
    return nodes.filter("tangled").isEmpty()
