import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, folded, words_of
from tests.support.compare import collect_sorted_rows
from tillhouse.execution import create_local_df
from tillhouse.llm.columns import fold_ascii
from tillhouse.llm.corpus import deduplicate_by_id
from tillhouse.llm.texts import SLICE_BYTES, TokenizedTexts, as_strings, slice_batches


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAzÉ@[\x00\x08\x0e \t\r\xa0", max_size=40)),
    st.booleans(),
)
def test_tokenizes_encodes_and_hashes_words_by_bytes(texts, fold_case):
    tokenized = TokenizedTexts(
        pa.array(["left out", *texts], pa.string())[1:], fold_case
    )
    expected = [words_of(folded(text) if fold_case else text) for text in texts]
    word_bytes = [word.encode() for words in expected for word in words]
    indices = np.arange(len(word_bytes))
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    assert tokenized.excerpts(indices, np.ones_like(indices)) == word_bytes
    for word_ids in (tokenized.codes, tokenized.hashes(indices, 1)):
        assert (
            len(set(word_ids))
            == len(set(word_bytes))
            == len(set(zip(word_ids, word_bytes, strict=True)))
        )


def test_ngram_hash_depends_on_word_order_but_not_position_or_whitespace():
    left = TokenizedTexts(pa.array(["a b c b a"]))
    right = TokenizedTexts(pa.array(["x", "y a\n\n b"]))
    forward_hash, reversed_hash = left.hashes(np.array([0, 3]), 2)
    assert forward_hash == right.hashes(np.array([2]), 2)[0] != reversed_hash


def test_slice_batches_preserves_rows_and_bounds_slice_size():
    sizes = [0, 3 * SLICE_BYTES, 5, *[SLICE_BYTES // 3] * 10]
    batch = pa.record_batch({"text": [None, *("x" * size for size in sizes)]})
    slices = list(slice_batches([batch, batch[:0]]))
    assert pa.Table.from_batches(slices).equals(pa.table(batch))
    assert all(batch_slice[1:].nbytes < SLICE_BYTES + 100 for batch_slice in slices)


def test_replaces_invalid_utf8_bytes():
    # Deliberately corrupted for the test.
    assert as_strings(pa.array([b"a\xffb", None])) == ["a\ufffdb", ""]


def test_fold_ascii_lowercases_only_ascii_letters(spark):
    result = create_documents_df(spark, EDGE_CASE_TEXTS[1:]).withColumn(
        "text", fold_ascii(F.col("text"))
    )
    assert collect_sorted_rows(result) == list(
        enumerate(map(folded, EDGE_CASE_TEXTS[1:]))
    )


def test_deduplicates_by_id_regardless_of_row_order(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (3, None)]
    for ordered_rows in (rows, rows[::-1]):
        docs_df = create_local_df(
            spark, ordered_rows, "doc_id bigint, text string"
        ).withColumn("row", F.expr("map(1, 2)"))
        assert collect_sorted_rows(deduplicate_by_id(docs_df), "doc_id", "text") == [
            (1, "a"),
            (2, "c"),
            (3, None),
        ]
