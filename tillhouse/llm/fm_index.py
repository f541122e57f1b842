"""A compressed FM-index over one shard, with vectorised backward search.

Based on Ferragina and Manzini (2000), with the Burrows-Wheeler transform stored in a wavelet tree
(Grossi, Gupta and Vitter, 2003). Symbols are consecutive integers starting at 0.
"""

import numpy as np

_LEAF = -1


class RankBitVector:
    """A packed bit vector with cumulative popcounts for constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_through = np.cumsum(np.bitwise_count(self._words), dtype=np.int32)
        self.size = len(bits)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        high_bits = self._words[word_idx] >> (positions & 63).view(np.uint64)
        return self._ones_through[word_idx] - np.bitwise_count(high_bits)


class WaveletTree:
    """Stores a sequence in at most entropy + 2 bits per symbol, plus a node table.

    Each node splits its symbol range at the frequency-weighted median, so frequent symbols have
    short paths. The bits of all nodes are concatenated into one vector in level order.
    """

    def __init__(self, sequence: np.ndarray):
        self.smaller = np.insert(np.cumsum(np.bincount(sequence, minlength=2)), 0, 0)
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        levels, num_nodes = [], 0
        while len(low):
            sizes = self.smaller[high] - self.smaller[low]
            split = self._halving_cut(low, high)
            is_right = sequence >= np.repeat(split, sizes)
            is_internal = np.stack([split - low, high - split]) > 1
            num_nodes += len(low)
            children = np.where(
                is_internal,
                num_nodes - 1 + np.cumsum(is_internal).reshape(2, -1),
                _LEAF,
            )
            levels.append((is_right, sizes, split, children.T.ravel()))
            is_active = np.repeat(is_internal, sizes, axis=1)
            sequence = np.append(
                sequence[~is_right & is_active[0]], sequence[is_right & is_active[1]]
            )
            low = np.stack([low, split])[is_internal]
            high = np.stack([split, high])[is_internal]

        bits, sizes, self._cuts, self._children = map(
            np.concatenate, zip(*levels, strict=True)
        )
        self.bits = RankBitVector(bits)
        self._starts = np.cumsum(sizes) - sizes
        self._ones_before = self.bits.rank(self._starts)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its corresponding position."""
        ranks = np.empty_like(positions)
        active = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        while len(active):
            ones = (
                self.bits.rank(self._starts[node] + positions) - self._ones_before[node]
            )
            is_right = symbols >= self._cuts[node]
            positions = np.where(is_right, ones, positions - ones)
            node = self._children[2 * node + is_right]
            ranks[active] = positions
            internal_idx = np.flatnonzero(node != _LEAF)
            if len(internal_idx) < len(node):
                active = active[internal_idx]
                node = node[internal_idx]
                symbols = symbols[internal_idx]
                positions = positions[internal_idx]
        return ranks

    def _halving_cut(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        midpoint = (self.smaller[low] + self.smaller[high]) // 2
        split = np.searchsorted(self.smaller, midpoint).clip(1)
        split -= midpoint - self.smaller[split - 1] < self.smaller[split] - midpoint
        return split.clip(low + 1, high - 1)


class FMIndex:
    """Finds repeated substrings of up to ``depth`` symbols in a text.

    The text consists of segments terminated by the sentinel 0, which no match crosses. Neither the
    text nor its suffix array is stored, only the first position of each repeat of length ``depth``.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.depth = depth
        suffix_array, is_run_start = _sort_suffixes(text, depth)
        self.transform = WaveletTree(text[suffix_array - 1])
        run_starts = np.flatnonzero(is_run_start)
        is_repeat = np.diff(run_starts, append=len(text)) > 1
        self._first_positions = np.minimum.reduceat(suffix_array, run_starts)[is_repeat]
        is_run_start[run_starts[~is_repeat]] = False
        self._sampled = RankBitVector(is_run_start)

    def matching_statistics(
        self, text: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search of the indexed text from each position in ``ends``.

        For each, returns the length (capped at ``depth``) of the longest substring that ends there
        and also occurs elsewhere. Also returns the start of its first occurrence if the length
        reaches ``depth``, and -1 otherwise.
        """
        lengths = np.zeros(len(ends), np.int64)
        first_positions = np.full(len(ends), -1)
        active = np.arange(len(ends))
        low = np.zeros(len(ends), np.int64)
        high = np.full(len(ends), len(text))
        for length in range(1, self.depth + 1):
            symbols = text[ends[active] - length + 1]
            ranks = self.transform.rank(np.tile(symbols, 2), np.append(low, high))
            low, high = self.transform.smaller[symbols] + ranks.reshape(2, -1)
            is_repeat = (high - low > 1) & (symbols != 0)
            active = active[is_repeat]
            low = low[is_repeat]
            high = high[is_repeat]
            lengths[active] = length
        first_positions[active] = self._first_positions[self._sampled.rank(low)]
        return lengths, first_positions


def _sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort rotations by their first ``depth`` symbols, and flag the start of each equal run.

    Each iteration packs as many shorter-prefix ranks as fit into a 63-bit sort key.
    """
    ranks, prefix_len = text.astype(np.int64), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        next_prefix_len = min(63 // rank_bits * prefix_len, depth)
        keys = np.zeros_like(ranks)
        for shift in range(0, next_prefix_len, prefix_len):
            keys = keys << rank_bits | np.roll(
                ranks, -min(shift, next_prefix_len - prefix_len)
            )
        order = np.argsort(keys)
        is_run_start = np.diff(keys[order], prepend=-1) != 0
        if next_prefix_len == depth or is_run_start.all():
            return order, is_run_start
        ranks[order], prefix_len = np.cumsum(is_run_start) - 1, next_prefix_len
