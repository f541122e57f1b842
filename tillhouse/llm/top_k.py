"""Exact top-k inner product search using tiled matrix multiplication and a tree merge.

Queries are partitioned into blocks and the corpus into shards, both of bounded size, so neither has
to fit on one machine. Each task multiplies one block by one shard, tile by tile, and keeps each
query's top k by partial selection. Per-shard results are merged ``fan_in`` at a time.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.llm.corpus import deduplicate_by_id
from tillhouse.session import distribute_package, get_shuffle_partitions

BLOCK_ELEMENTS = 2_000_000
_SCORES_PER_TILE = 1_000_000
# Below this shard size, splitting a small corpus for parallelism is not worth the overhead.
_MIN_SHARD_ROWS = 256


def top_k_inner_product(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_self: bool = False,
    block_numbers: int = BLOCK_ELEMENTS,
    fan_in: int = 16,
) -> DataFrame:
    """Return each query's top ``k`` corpus vectors by inner product, or all if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, a one-based ``rank``,
    ``vec_id`` and ``score``, with ties broken by the smaller ID. ``exclude_self`` skips the corpus
    row with the query's own ID. Integer vectors produce exact scores clipped to the ``bigint``
    range; other types produce doubles. ``block_numbers`` is the approximate number of vector
    elements per block or shard.

    Null vectors and vectors with null or non-finite elements are dropped. Shorter vectors are
    zero-padded. IDs are handled by ``deduplicate_by_id``, other columns are ignored, and the result
    is empty if either input is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2.")
    spark = corpus.sparkSession
    input_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, corpus)
    )
    element_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    queries, corpus = _filter_valid_vectors(
        queries, element_type
    ), _filter_valid_vectors(corpus, element_type)

    shape_aggs = F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))
    (num_queries, query_dim), (num_vectors, dim) = (
        df.agg(*shape_aggs).first() for df in (queries, corpus)
    )
    dim = max(query_dim, dim, 1)
    block_rows = max(block_numbers // max(dim, k), 1)
    num_blocks = max(math.ceil(num_queries / block_rows), 1)
    shards_for_parallelism = min(
        get_shuffle_partitions(spark) // num_blocks, num_vectors // _MIN_SHARD_ROWS
    )
    num_shards = max(math.ceil(num_vectors / block_rows), shards_for_parallelism, 1)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, dim, k, exclude_self)

    distribute_package(spark)
    hits = (
        _partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .groupBy("block", "shard")
        .cogroup(
            _partition_and_replicate(
                corpus, "shard", num_shards, "block", num_blocks
            ).groupBy("block", "shard")
        )
        .applyInArrow(
            search,
            f"query_id bigint, shard int, ids array<bigint>, scores array<{element_type}>",
        )
        # Invert the ID bits so that a descending sort breaks ties by the smaller ID.
        .selectExpr(
            "query_id",
            "shard",
            "zip_with(scores, ids, (s, i) -> (s score, ~i id)) hits",
        )
    )
    top_k_agg = F.slice(
        F.sort_array(F.flatten(F.collect_list("hits")), asc=False), 1, k
    ).alias("hits")
    while num_shards > 1:
        hits = hits.groupBy(
            "query_id", F.expr(f"shard DIV {fan_in}").alias("shard")
        ).agg(top_k_agg)
        num_shards = math.ceil(num_shards / fan_in)
    return hits.selectExpr("query_id", "posexplode(hits) AS (place, hit)").selectExpr(
        "query_id", "place + 1 AS rank", "~hit.id AS vec_id", "hit.score"
    )


def _filter_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    typed_vectors = vectors.selectExpr(
        "bigint(vec_id) vec_id", f"CAST(embedding AS array<{element_type}>) embedding"
    )
    is_finite = "forall(embedding, x -> abs(double(x)) < double('inf'))"
    return deduplicate_by_id(typed_vectors, "vec_id").filter(is_finite)


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition vectors by ID and replicate them for each partition of the other input."""
    partition_id = F.pmod(F.hash("vec_id"), F.lit(num_partitions)).alias(partition_col)
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(
        replica_col
    )
    return vectors.select("vec_id", "embedding", partition_id, replica_id)


def _search_shard(
    block: pa.Table, shard: pa.Table, dim: int, k: int, exclude_self: bool
) -> pa.Table:
    """Return a shard's top ``k`` IDs and scores, in rank order, for each query in a block."""
    shard = shard.sort_by("vec_id")
    block = block if len(shard) else block[:0]
    query_ids = block["vec_id"].to_numpy()
    corpus_ids = shard["vec_id"].to_numpy()
    queries = _to_matrix(block, dim)
    vectors = _to_matrix(shard, dim)

    top_ids, top_scores = [], []
    tile_rows = max(_SCORES_PER_TILE // max(len(corpus_ids), 1), 1)
    for start in range(0, len(queries), tile_rows):
        tile = slice(start, start + tile_rows)
        scores = _compute_inner_products(queries[tile], vectors)
        top_indices = _top_k_indices(scores, min(k + exclude_self, len(corpus_ids)))
        for query_id, query_scores, indices in zip(
            query_ids[tile], scores, top_indices, strict=True
        ):
            indices = (
                indices[corpus_ids[indices] != query_id][:k]
                if exclude_self
                else indices
            )
            top_ids.append(corpus_ids[indices])
            top_scores.append(query_scores[indices])
    return pa.table(
        {
            "query_id": block["vec_id"],
            "shard": block["shard"],
            "ids": pa.array(top_ids, pa.list_(pa.int64())),
            "scores": pa.array(top_scores, block["embedding"].type),
        }
    )


def _to_matrix(vectors: pa.Table, dim: int) -> np.ndarray:
    embeddings = vectors["embedding"].combine_chunks()
    values = embeddings.flatten().to_numpy()
    matrix = np.zeros((len(embeddings), dim), values.dtype)
    matrix[np.arange(dim) < embeddings.value_lengths().to_numpy()[:, None]] = values
    return matrix


def _compute_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner products in floating point.

    For integer inputs, scores that may have lost precision are recomputed exactly.
    """
    left = queries.astype(float, copy=False)
    right = vectors.astype(float, copy=False)
    if queries.dtype.kind == "f":
        return np.nan_to_num(left @ right.T, copy=False, nan=-np.inf)
    scores = (left @ right.T).clip(-(2**53), 2**53).astype(np.int64)
    norms = [np.sqrt(np.einsum("ij,ij->i", matrix, matrix)) for matrix in (left, right)]
    if norms[0].max() * norms[1].max() >= 2**52:
        for row, column in np.argwhere(np.outer(*norms) >= 2**52):
            exact_score = queries[row].astype(object) @ vectors[column].astype(object)
            scores[row, column] = min(max(exact_score, -(2**63)), 2**63 - 1)
    return scores


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's top ``k`` column indices by descending score, lowest index on ties."""
    kth_scores = np.partition(scores, -k, axis=1)[:, [-k]]
    rows, columns = np.nonzero(scores >= kth_scores)
    order = np.lexsort((-columns, scores[rows, columns], rows))
    row_ends = np.cumsum(np.bincount(rows))
    return columns[order][row_ends[:, None] - 1 - np.arange(k)]
