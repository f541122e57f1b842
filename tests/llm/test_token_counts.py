import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows
from tillhouse.llm import token_counts
from tillhouse.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from tillhouse.llm.token_counts import CountingTransducer, PieceModel, count_tokens


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def transducer(model):
    return CountingTransducer(model.scores)


@pytest.fixture(scope="module")
def library_counts():
    processor = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    )
    return lambda texts: [len(processor.encode(text or "")) for text in texts]


@settings(deadline=None)
@given(
    texts=st.lists(st.text() | st.text("ab =-\r\n▁e"), max_size=6),
    chunk=st.integers(1, 64),
)
def test_counts_match_sentencepiece_for_any_text_and_chunk_size(
    transducer, library_counts, texts, chunk
):
    assert transducer.count(texts, chunk).tolist() == library_counts(texts)


def test_counts_match_sentencepiece_on_shuffled_vocabulary(
    model, transducer, library_counts
):
    pieces = random.Random(0).sample(sorted(model.scores), len(model.scores))
    texts = ["".join(pieces[start : start + 20]) for start in range(0, len(pieces), 20)]
    assert transducer.count(texts).tolist() == library_counts(texts)


def test_counts_match_sentencepiece_on_repeats_with_long_range_state(
    transducer, library_counts
):
    texts = [
        f"{'x' * prefix_len}{pattern * 3001}."
        for prefix_len in range(4)
        for pattern in (" ", "=", "-", "ab", "*")
    ]
    assert transducer.count(texts).tolist() == library_counts(texts)
    assert transducer.count(texts, chunk=37).tolist() == library_counts(texts)


def test_worker_resets_state_cache_above_max_states(
    model, library_counts, sample_texts, monkeypatch
):
    monkeypatch.setattr(token_counts, "MAX_STATES", 100)
    for texts in (sample_texts[:20], ["short"]):
        assert token_counts._count_on_worker(model, texts).tolist() == library_counts(
            texts
        )
    assert len(token_counts._get_transducer(model)) < 100


def test_count_tokens_counts_full_text_and_preserves_rows_and_columns(
    spark, model, library_counts, sample_texts
):
    texts = [*EDGE_CASE_TEXTS, " ".join(sample_texts[:600])]
    docs_df = with_conflicting_columns(create_documents_df(spark, texts))
    result = count_tokens(docs_df.union(docs_df), model)
    expected = [(*row, "count") for row in enumerate(library_counts(texts))]
    assert collect_sorted_rows(result, "doc_id", "n_tokens", "count") == sorted(
        2 * expected
    )
