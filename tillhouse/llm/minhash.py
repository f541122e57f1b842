"""Word shingling, exact Jaccard verification, and MinHash signatures for tensored LSH banding."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm.texts import TokenizedTexts, expand_ranges


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and Jaccard threshold for near-duplicate detection.

    Each text is represented as a set of word n-grams of length ``shingle_words``, with ASCII letters
    lowercased. A shorter text yields a single shingle, and a text with no words yields an empty set.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be in (0, 1]."
            )

    def reached(self, overlap, size, other_size):
        """Check whether two sets that share ``overlap`` elements meet the Jaccard threshold.

        Uses integer arithmetic. The arguments may be numbers, arrays or Spark columns.
        """
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return ratio.denominator * overlap >= ratio.numerator * (
            size + other_size - overlap
        )

    def hashed_sets(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes, and each text's word count."""
        tokenized, doc_indices, starts, lengths = self._shingles(texts)
        hashes = tokenized.hashes(starts, lengths)
        bounds = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        return [
            distinct(hashes[start:end]) for start, end in pairwise(bounds)
        ], tokenized.counts

    def exact_sets(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, shingle id) pairs, free of hash collisions.

        Shingle ids are local to the call. Two shingles share an id only if their words are equal.
        """
        tokenized, doc_indices, starts, lengths = self._shingles(texts)
        offsets = np.arange(self.shingle_words)
        codes = tokenized.codes.take(starts[:, None] + offsets, mode="clip")
        codes[offsets >= lengths[:, None]] = -1
        shingle_type = pa.binary(codes.itemsize * self.shingle_words)
        shingles = pa.Array.from_buffers(
            shingle_type, len(codes), [None, pa.py_buffer(codes)]
        )
        pairs = distinct(
            doc_indices << 32 | shingles.dictionary_encode().indices.to_numpy()
        )
        return pairs >> 32, pairs & 0xFFFFFFFF

    def _shingles(
        self, texts
    ) -> tuple[TokenizedTexts, np.ndarray, np.ndarray, np.ndarray]:
        tokenized = TokenizedTexts(texts, fold_case=True)
        lengths = np.minimum(tokenized.counts, self.shingle_words)
        doc_indices, starts = expand_ranges(
            tokenized.firsts, tokenized.counts - lengths + (tokenized.counts > 0)
        )
        return tokenized, doc_indices, starts, lengths[doc_indices]


@dataclass(frozen=True)
class TensoredBanding:
    """LSH tables keyed by pairs of half-keys from two collections (Christiani, 2019).

    Each set gets ``halves`` left and ``halves`` right half-keys of ``half_rows`` minhashes each.
    Table (i, j) is keyed by left half i and right half j, so ``halves ** 2`` tables need only
    ``2 * halves * half_rows`` minhashes: 160 instead of 3,200 at a threshold of 0.85.
    """

    halves: int
    half_rows: int = 4

    @classmethod
    def for_threshold(
        cls, threshold: float, miss_rate: float = 1e-6
    ) -> "TensoredBanding":
        """Create a banding whose false negative rate at the threshold is at most ``miss_rate``."""
        half_rows = 4 if threshold >= 0.7 else 2
        mismatch_prob = max(1 - threshold**half_rows, miss_rate)
        return cls(math.ceil(math.log(miss_rate / 2, mismatch_prob)), half_rows)

    def half_keys(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the half-keys, indexed by shingle set, side (left, right) and position."""
        signatures = np.full(
            (len(shingle_sets), len(self._multipliers)), 0xFFFFFFFF, np.uint32
        )
        for signature, hashes in zip(signatures, shingle_sets, strict=True):
            values = (hashes >> 32 | 1).astype(np.uint32)
            for start in range(0, len(values), 1024):
                permuted = self._multipliers * values[start : start + 1024]
                np.minimum(signature, permuted.min(axis=1), out=signature)
        weighted = (signatures * self._seeds).reshape(
            len(shingle_sets), 2, self.halves, self.half_rows
        )
        return weighted.sum(axis=3).view(np.int64)

    @cached_property
    def _seeds(self) -> np.ndarray:
        n_hashes = 2 * self.halves * self.half_rows
        return np.array(
            [xxhash.xxh3_64_intdigest(b"", n) | 1 for n in range(n_hashes)], np.uint64
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Odd multipliers, each of which defines a permutation of the 32-bit integers."""
        return (self._seeds >> 32 | 1).astype(np.uint32)[:, None]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate; for integers this is several times faster than ``numpy.unique``."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
