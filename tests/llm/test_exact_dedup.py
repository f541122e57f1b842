import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    folded,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows
from tillhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

LONG_TEXT = "long " * 400_000
TEXTS = [
    *EDGE_CASE_TEXTS,
    "ONE",
    "É",
    "é",
    LONG_TEXT,
    LONG_TEXT + ".",
    LONG_TEXT,
    *EDGE_CASE_TEXTS[5:],
    *["hot"] * 40,
]


def expected_duplicates(texts, select_id):
    rows = []
    for doc_id, text in enumerate(texts):
        group = [
            other_id for other_id, other_text in enumerate(texts) if other_text == text
        ]
        digest = hashlib.sha256(text.encode()).hexdigest()
        rows.append(
            (doc_id, select_id(group), len(group), doc_id == select_id(group), digest)
        )
    return rows


def test_keeps_smallest_id_and_treats_null_as_empty(spark):
    result = find_exact_duplicates(
        with_conflicting_columns(create_documents_df(spark, TEXTS))
    )
    assert collect_sorted_rows(result) == expected_duplicates(
        [text or "" for text in TEXTS], min
    )


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_folds_case_and_keeps_largest_id_with_salted_hot_key(spark):
    result = find_exact_duplicates(
        create_documents_df(spark, TEXTS), fold_case=True, keep="largest"
    )
    assert collect_sorted_rows(result) == expected_duplicates(
        [folded(text) for text in TEXTS], max
    )


def test_hash_collisions_do_not_merge_different_texts(spark):
    result = find_exact_duplicates(
        create_documents_df(spark, TEXTS), digest=lambda text: F.hex(F.length(text) % 2)
    )
    expected = expected_duplicates([text or "" for text in TEXTS], min)
    assert collect_sorted_rows(result.drop("digest")) == [row[:-1] for row in expected]


def test_drop_preserves_columns_and_deduplicates_repeated_rows(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, ["a", "b", "a", None, ""])
    )
    deduped_df = drop_exact_duplicates(docs.union(docs))
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        docs.filter("doc_id IN (0, 1, 3)")
    )
