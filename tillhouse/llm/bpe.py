"""Byte-level BPE encoding and decoding, from a ``tokenizer.json`` vocabulary.

Text is pre-tokenized into words with the byte-level regex. Each word's bytes form a doubly linked
list, and merges are applied in rank order from a priority queue, skipping entries invalidated by
earlier merges. This is O(n log n) even for multi-megabyte words. Decoding concatenates the tokens'
byte strings. Both are map-only operations with no shuffle.

Token ids are stored as one binary value of little-endian unsigned 32-bit integers per text, the
format that training loaders read with ``numpy.frombuffer(ids, "<u4")``.
"""

import json
import re
import struct
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame

from tillhouse.llm.texts import as_bytes, as_strings, replace_column

# Limits of the per-worker word cache: number of entries, and word length in characters.
MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 64

# Byte-level BPE pre-tokenizer: contractions, letters, numbers, other symbols, and whitespace.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Letters and numbers added after Unicode 16.0. The tokenizers library splits them like punctuation.
_POST_UNICODE_16_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_POST_UNICODE_16_CHAR_CLASS = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _POST_UNICODE_16_CODE_POINTS
)
# The leading range is a cheap prefilter, so most characters skip the full character class.
_POST_UNICODE_16_PATTERN = re.compile(
    f"[{_POST_UNICODE_16_CHAR_CLASS[0]}-{_POST_UNICODE_16_CHAR_CLASS[-1]}](?<=[{_POST_UNICODE_16_CHAR_CLASS}])"
)
# Bytes that map to themselves in the vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_TOMBSTONE = -1


@dataclass(frozen=True)
class BytePairModel:
    """A BPE vocabulary. ``ranks[left][right]`` is a merge's rank and ``merged[rank]`` its token."""

    digest: str
    strings: list[bytes] = field(compare=False, repr=False)
    byte_ids: list[int] = field(compare=False, repr=False)
    ranks: list[dict[int, int]] = field(compare=False, repr=False)
    merged: list[int] = field(compare=False, repr=False)
    special_ids: dict[str, int] = field(compare=False, repr=False)

    @classmethod
    def load(cls, path: str) -> "BytePairModel":
        """Load a plain byte-level BPE file: no normaliser, dropout, affixes or prefix space."""
        content = Path(path).read_bytes()
        config = json.loads(content)
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")
        vocab = config["model"]["vocab"]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_to_char = {byte: chr(byte) for byte in _PRINTABLE_BYTES}
        byte_to_char |= {
            byte: chr(0x100 + offset) for offset, byte in enumerate(non_printable)
        }
        char_to_byte = {char: byte for byte, char in byte_to_char.items()}
        strings = [b""] * (max([*vocab.values(), *special_ids.values()]) + 1)
        for token, token_id in (vocab | special_ids).items():
            is_mapped = all(char in char_to_byte for char in token)
            strings[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_mapped else token.encode()
            )

        # The extra entry stays empty, so indexing with ``_TOMBSTONE`` finds no merges.
        ranks = [{} for _ in range(len(strings) + 1)]
        merged = []
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            ranks[vocab[left]][vocab[right]] = rank
            merged.append(vocab[left + right])
        byte_ids = [vocab[byte_to_char[byte]] for byte in range(256)]
        digest = xxhash.xxh3_128_hexdigest(content)
        return cls(digest, strings, byte_ids, ranks, merged, special_ids)


def encode(df: DataFrame, model: BytePairModel, text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` with ``token_ids``, without adding tokens, truncating or padding.

    Special tokens in the text are encoded as their ids. Null is treated as empty. Returns one row
    per input row, including duplicates. Other columns pass through, except that an existing
    ``token_ids`` is overwritten.
    """
    return _apply_codec(
        df,
        model,
        text_col,
        "token_ids binary",
        lambda codec, texts: [codec.encode(texts)],
    )


def decode(
    df: DataFrame, model: BytePairModel, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Replace ``token_ids_col`` with the text column ``decoded``, handling rows as in ``encode``.

    Special tokens are included, unknown ids and a truncated trailing id are skipped, and invalid
    UTF-8 is replaced with U+FFFD.
    """
    return _apply_codec(
        df,
        model,
        token_ids_col,
        "decoded string",
        lambda codec, ids: [codec.decode(ids)],
    )


def round_trip(
    df: DataFrame, model: BytePairModel, text_col: str = "text"
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, keeping both ``token_ids`` and ``decoded``."""

    def encode_and_decode(codec: BytePairCodec, texts: pa.Array) -> list:
        token_ids = codec.encode(texts)
        return [token_ids, codec.decode(token_ids)]

    return _apply_codec(
        df, model, text_col, "token_ids binary, decoded string", encode_and_decode
    )


def pretokenize(text: str) -> list[str]:
    """Split text into words using Unicode 16.0 character classes. Merges never span words."""
    masked_text, num_masked = _POST_UNICODE_16_PATTERN.subn("?", text)
    if not num_masked:
        return _PRETOKENIZE_PATTERN.findall(text, concurrent=False)
    return [
        text[match.start() : match.end()]
        for match in _PRETOKENIZE_PATTERN.finditer(masked_text)
    ]


class BytePairCodec:
    """Encodes and decodes arrays of texts with one model."""

    def __init__(self, model: BytePairModel):
        self._model = model
        self._strings = pa.array([*model.strings, b""], pa.binary())
        self._ids_of_word = _WordCache(self._encode_word).__getitem__
        longest_first = sorted(model.special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        return pa.array(
            [self._encode_text(text) for text in as_strings(texts)], pa.binary()
        )

    def decode(self, token_ids: pa.Array) -> list[str]:
        id_arrays = [
            np.frombuffer(ids, "<u4", len(ids) // 4)
            for ids in as_bytes(token_ids).to_pylist()
        ]
        tokens = self._strings.take(
            np.concatenate(id_arrays).clip(max=len(self._strings) - 1)
        )
        tokens_by_text = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, id_arrays)]), tokens
        )
        return as_strings(pc.binary_join(tokens_by_text, b""))

    def _encode_text(self, text: str) -> bytes:
        parts = []
        for i, segment in enumerate(self._specials.split(text)):
            if i % 2:
                parts.append(struct.pack("<I", self._model.special_ids[segment]))
            else:
                parts += map(self._ids_of_word, pretokenize(segment))
        return b"".join(parts)

    def _encode_word(self, word: str) -> bytes:
        ranks = self._model.ranks
        merged = self._model.merged
        byte_ids = self._model.byte_ids
        # The trailing sentinel never merges. Index -1 wraps to it, so it terminates both ends.
        symbols = [*map(byte_ids.__getitem__, word.encode()), _TOMBSTONE]
        size = len(symbols)
        prev_links = list(range(-1, size - 1))
        next_links = list(range(1, size + 1))
        # Entries pack the rank (high bits) and left position (low bits), so ties break leftmost.
        heap = [
            rank << 32 | left
            for left in range(size - 2)
            if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, left = entry >> 32, entry & 0xFFFFFFFF
            right = next_links[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            symbols[left] = token_id = merged[rank]
            symbols[right] = _TOMBSTONE
            prev_pos = prev_links[left]
            next_pos = next_links[right]
            next_links[left], prev_links[next_pos] = next_pos, left
            if (rank := ranks[symbols[prev_pos]].get(token_id)) is not None:
                heappush(heap, rank << 32 | prev_pos)
            if (rank := ranks[token_id].get(symbols[next_pos])) is not None:
                heappush(heap, rank << 32 | left)
        token_ids = [symbol for symbol in symbols if symbol != _TOMBSTONE]
        return struct.pack(f"<{len(token_ids)}I", *token_ids)


class _WordCache(dict):
    """Caches token ids by word. Encodes on a cache miss and evicts all entries when full."""

    def __init__(self, encode_word: Callable[[str], bytes]):
        super().__init__()
        self._encode_word = encode_word

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        ids = self._encode_word(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )


@lru_cache(maxsize=1)
def _get_codec(model: BytePairModel) -> BytePairCodec:
    return BytePairCodec(model)


def _apply_codec(
    df: DataFrame,
    model: BytePairModel,
    column: str,
    schema: str,
    batch_fn: Callable[[BytePairCodec, pa.Array], list],
) -> DataFrame:
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    return replace_column(
        df,
        column,
        lambda values: batch_fn(_get_codec(broadcast_model.value), values),
        schema,
    )
