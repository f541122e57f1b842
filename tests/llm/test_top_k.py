import math
import random

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support.compare import collect_sorted_rows
from tillhouse.execution import create_local_df
from tillhouse.llm.top_k import top_k_inner_product


def create_vectors_df(spark, rows, element_type="bigint"):
    return create_local_df(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    ).repartition(3)


def brute_force_top_k(queries, corpus, k, exclude_self=False):
    rows = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in corpus
            if not (exclude_self and vec_id == query_id)
        ]
        rows += [
            (query_id, rank, neighbor_id, -score)
            for rank, (score, neighbor_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("exclude_self", [False, True])
def test_matches_brute_force_across_blocks_shards_and_merge_levels_with_ties_and_skew(
    spark, exclude_self
):
    rng = random.Random(5)
    corpus = [
        (n, [2, 2, 2] if n % 3 else rng.choices(range(-2, 3), k=3))
        for n in range(-150, 150)
    ]
    queries = corpus[::7]
    input_dfs = create_vectors_df(spark, queries), create_vectors_df(spark, corpus)
    result = top_k_inner_product(
        *input_dfs, 5, exclude_self, block_numbers=100, fan_in=3
    )
    assert collect_sorted_rows(result) == brute_force_top_k(
        queries, corpus, 5, exclude_self
    )


def test_drops_invalid_vectors_and_pads_short_vectors(spark):
    valid_rows = [(1, [0.5, -1.0]), (2, [2.0]), (3, []), (4, [0.25, 0.25, 8.0])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_vectors_df(spark, valid_rows + valid_rows + invalid_rows, "float")
    )
    assert collect_sorted_rows(
        top_k_inner_product(vectors_df, vectors_df, 10, True)
    ) == brute_force_top_k(valid_rows, valid_rows, 10, True)


def test_integer_scores_are_exact_beyond_double_precision_and_clipped_to_long_range(
    spark,
):
    corpus = [(1, [2**30, 0]), (2, [2**30, 1]), (3, [2**62, 0]), (4, [-(2**62), 0])]
    result = top_k_inner_product(
        create_vectors_df(spark, [(0, [2**30, 1])]), create_vectors_df(spark, corpus), 4
    )
    scores = [(3, 2**63 - 1), (2, 2**60 + 1), (1, 2**60), (4, -(2**63))]
    assert collect_sorted_rows(result) == [
        (0, rank, *hit) for rank, hit in enumerate(scores, 1)
    ]


def test_returns_no_rows_for_empty_input_or_excluded_self_match(spark):
    single_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    for queries_df, corpus_df in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert (
            collect_sorted_rows(
                top_k_inner_product(queries_df, corpus_df, 3, exclude_self=True)
            )
            == []
        )
