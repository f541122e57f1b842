import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows
from tillhouse.llm import bpe
from tillhouse.llm.queries import BYTE_PAIR_MODEL, resolve_tokenizer_path


@pytest.fixture(scope="module")
def model():
    return bpe.BytePairModel.load(resolve_tokenizer_path(BYTE_PAIR_MODEL))


@pytest.fixture(scope="module")
def codec(model):
    return bpe.BytePairCodec(model)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_PAIR_MODEL))


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_with_reference(tokenizer, texts) -> list[bytes]:
    return [
        pack_token_ids(tokenizer.encode(text or "", add_special_tokens=False).ids)
        for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.text() | st.text("aes' \n\t1.=é"), min_size=1, max_size=4))
def test_encode_matches_reference_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == encode_with_reference(library, texts)
    assert codec.decode(ids) == texts


def test_pretokenize_matches_reference_for_all_unicode_characters(library):
    all_chars = map(chr, range(sys.maxunicode + 1))
    valid_chars = [char for char in all_chars if unicodedata.category(char) != "Cs"]
    for offset in range(0, len(valid_chars), 500):
        text = "".join(
            f"a{char}1{char}!{char}" for char in valid_chars[offset : offset + 500]
        )
        expected = [
            text[start:end]
            for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert bpe.pretokenize(text) == expected


def test_letter_unknown_to_reference_is_grouped_with_apostrophe(codec, library):
    texts = ["\U000323b0's", "\U00020000's"]
    assert [bpe.pretokenize(text)[-1] for text in texts] == ["s", "'s"]
    assert codec.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)))
def test_decode_matches_reference(codec, library, ids):
    assert codec.decode(pa.array([pack_token_ids(ids)])) == [
        library.decode(ids, skip_special_tokens=False)
    ]


def test_dataframe_round_trip_preserves_text_and_other_columns(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, "a" * 300_001, "thein" * 50_000, " " * 5000 + "x"]
    docs = with_conflicting_columns(create_documents_df(spark, texts))
    encoded_df = bpe.encode(docs.union(docs), model)
    assert collect_sorted_rows(encoded_df, "doc_id", "token_ids") == sorted(
        2 * list(enumerate(encode_with_reference(library, texts)))
    )
    expected = [(doc_id, text or "", "count") for doc_id, text in enumerate(texts)]
    assert collect_sorted_rows(
        bpe.decode(encoded_df, model), "doc_id", "decoded", "count"
    ) == sorted(2 * expected)


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairModel.load(resolve_tokenizer_path("word_bpe_49k.json"))
