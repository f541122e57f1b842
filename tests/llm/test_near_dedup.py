import random
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    expected_near_duplicates,
    generate_random_text,
    expected_components,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows
from tillhouse.execution import create_local_df, stored
from tillhouse.llm.components import connected_components
from tillhouse.llm.minhash import SimilarityConfig, TensoredBanding
from tillhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicates


def corpus() -> list[str | None]:
    """Generate texts for near-duplicate detection.

    Includes clusters near the similarity threshold (with and without their source text), a chain
    of overlapping documents, and documents that share a passage.
    """
    rng = random.Random(4)
    included_base, omitted_base, passage, long_text = (
        generate_random_text(rng, count) for count in (150, 150, 100, 30_000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO words",
        *[included_base] * 30,
        long_text,
        apply_random_edits(rng, long_text, 200),
    ]
    texts += [
        apply_random_edits(rng, base, rng.randint(1, 7))
        for base in (included_base, omitted_base)
        for _ in range(70)
    ]
    texts += [
        f"{passage} {generate_random_text(rng, rng.randint(6, 60))}" for _ in range(90)
    ]
    chain_words = generate_random_text(rng, 200).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 7)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_clusters_match_all_pairs_comparison(spark, size, percent):
    result = find_near_duplicates(
        create_documents_df(spark, corpus()), SimilarityConfig(size, percent / 100)
    )
    assert collect_sorted_rows(result) == expected_near_duplicates(
        corpus(), size, percent
    )


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_tiling_oversized_buckets_preserves_clusters(spark):
    docs = create_documents_df(spark, corpus())
    result = find_near_duplicates(
        docs, SimilarityConfig(3, 0.85), crowded_bucket=3, block_words=9000
    )
    assert collect_sorted_rows(result) == expected_near_duplicates(corpus(), 3, 85)


def test_drop_uses_inclusive_threshold_preserves_columns_and_deduplicates_rows(spark):
    def make_numeric_text(start, count):
        return " ".join(map(str, range(start, start + count)))

    texts = [
        make_numeric_text(0, 100),
        make_numeric_text(0, 85),
        make_numeric_text(500, 100),
        make_numeric_text(500, 84),
        None,
        None,
    ]
    docs = with_conflicting_columns(create_documents_df(spark, texts))
    deduped_df = drop_near_duplicates(docs.union(docs), SimilarityConfig(1, 0.85))
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        docs.filter("doc_id != 1")
    )


def test_half_key_collision_rate_matches_theoretical_probability():
    banding = TensoredBanding.for_threshold(0.8)
    hashes = np.random.default_rng(0).integers(2**64, size=(3000, 50), dtype=np.uint64)
    collisions = banding.half_keys(list(hashes[:, :45])) == banding.half_keys(
        list(hashes[:, 5:])
    )
    prob = 0.8**banding.half_rows
    assert collisions.mean() == pytest.approx(prob, abs=0.01)
    assert collisions.sum(axis=2).var() == pytest.approx(
        banding.halves * prob * (1 - prob), rel=0.1
    )
    assert collisions.any(axis=2).all()


def test_connected_components_handles_paths_stars_and_degenerate_edges(spark):
    path_nodes = random.Random(2).sample(range(-20, 20), 40)
    edges = [
        *pairwise(path_nodes),
        *((150, leaf) for leaf in range(100, 200)),
        (7, 7),
        (300, 301),
        (301, 300),
    ]
    edges_df = create_local_df(spark, [*edges, (None, 400)], "a bigint, b bigint")
    components = expected_components({node for edge in edges for node in edge}, edges)
    expected = sorted((node, root) for node, root in components.items() if node != root)
    assert collect_sorted_rows(connected_components(edges_df, stored)) == expected
