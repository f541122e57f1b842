import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.fm_index import FMIndex, RankBitVector, WaveletTree


def to_dense_ranks(values) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


@settings(deadline=None)
@given(st.lists(st.booleans(), max_size=200))
def test_bit_vector_rank_matches_prefix_sums(bits):
    ranks = RankBitVector(np.array(bits, bool)).rank(np.arange(len(bits) + 1))
    assert ranks.tolist() == [sum(bits[:pos]) for pos in range(len(bits) + 1)]


@settings(deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 40), min_size=1, max_size=150))
def test_wavelet_tree_rank_for_all_symbols_and_positions(values):
    sequence = to_dense_ranks(values)
    symbols, positions = np.indices((sequence.max() + 1, len(sequence) + 1)).reshape(
        2, -1
    )
    expected = [
        (sequence[:pos] == symbol).sum() for symbol, pos in zip(symbols, positions)
    ]
    assert WaveletTree(sequence).rank(symbols, positions).tolist() == expected


def test_wavelet_tree_size_is_close_to_entropy():
    sequence = to_dense_ranks(
        np.random.default_rng(1).zipf(1.3, 100_000) * 7919 % 100_003
    )
    probs = np.bincount(sequence) / len(sequence)
    entropy = -(probs * np.log2(probs)).sum()
    assert (
        WaveletTree(sequence).bits.size / len(sequence)
        < entropy + 2
        < np.log2(len(probs))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), max_size=120), st.integers(1, 40))
def test_matching_statistics_equal_brute_force_search(values, depth):
    text = to_dense_ranks([*values, *values[3:], 0])
    text_str = "".join(map(str, text))

    def is_repeated(pattern: str) -> bool:
        return "0" not in pattern and text_str.find(pattern) != text_str.rfind(pattern)

    lengths, first_positions = FMIndex(text, depth).matching_statistics(
        text, np.arange(len(text))
    )
    for end, (length, first_pos) in enumerate(
        zip(lengths, first_positions, strict=True), start=1
    ):
        matches = [
            n
            for n in range(1, min(depth, end) + 1)
            if is_repeated(text_str[end - n : end])
        ]
        assert length == max(matches, default=0)
        assert first_pos == (
            text_str.find(text_str[end - depth : end]) if length == depth else -1
        )
