"""Token counting for SentencePiece BPE models using a deterministic finite-state transducer.

A state is the pending text whose tokenization may still depend on later input. A transition
consumes one character and emits the number of tokens it finalizes. The state space is finite
because BPE needs only bounded lookahead (Berglund and van der Merwe, 2023), but any corpus visits
just a small part of it, so each worker compiles transitions lazily and caches them.

Texts are split into chunks that are processed in lockstep. Each chunk yields a map from its
possible entry states to its exit state and token count, and a parallel prefix scan composes those
maps. Counting is a map-only operation and requires no shuffle.
"""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame

from tillhouse.llm.texts import as_strings, replace_column

CHUNK_CHARACTERS = 256
# To bound memory use, a worker resets its transducer once it exceeds this many states.
MAX_STATES = 500_000

_SPACE = "▁"
# A lone surrogate never appears in valid text, so it is safe as an end-of-text marker.
_END_SENTINEL = "\ud800"
_LOOKBACK = 24
_NONE = -1
_PROBE_TEXT = " Unbelievably  ﬁne,\t\U0001f9ec 2024 Ａ\n"


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary of a SentencePiece BPE model, with each piece's merge score."""

    digest: str
    scores: Mapping[str, float] = field(compare=False, repr=False)

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a ``.model`` file. It must use BPE with byte fallback and no normalization."""
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in reserved_checks)
        }
        probe_count = CountingTransducer(scores).count([_PROBE_TEXT])[0]
        if processor.normalize(_PROBE_TEXT) != _escape_whitespace(
            _PROBE_TEXT
        ) or probe_count != len(processor.encode(_PROBE_TEXT)):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation."
            )
        return cls(
            xxhash.xxh3_128_hexdigest(processor.serialized_model_proto()), scores
        )


def count_tokens(df: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Replace the ``text`` column with its token count, ``n_tokens``, excluding BOS and EOS.

    Strings such as ``<s>`` are treated as plain text. Null and empty texts have 0 tokens, and long
    texts are never truncated. Returns one row per input row, including duplicates. Other columns
    pass through, except that an existing ``n_tokens`` is overwritten.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        return [_count_on_worker(broadcast_model.value, as_strings(texts))]

    return replace_column(df, text, count_batch, "n_tokens bigint")


class CountingTransducer:
    """A lazily compiled finite-state transducer that counts BPE tokens."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._unfinished = {
            piece[:size] for piece in scores for size in range(len(piece))
        }
        self._pieces = lru_cache(maxsize=1 << 15)(self._merge)
        self._pending = [""]
        self._states = {"": 0}
        self._transitions = _HashTable()

    def __len__(self) -> int:
        return len(self._pending)

    def count(self, texts: list[str], chunk: int = CHUNK_CHARACTERS) -> np.ndarray:
        """Count the tokens in each text."""
        stream = "".join(_escape_whitespace(text) + _END_SENTINEL for text in texts)
        stream += _END_SENTINEL * (chunk - len(stream) % chunk)
        symbols = np.frombuffer(stream.encode("utf-32-le", "surrogatepass"), "<i4")
        symbol_matrix = np.ascontiguousarray(symbols.reshape(-1, chunk).T)

        successors, emitted = self._chunk_maps(symbol_matrix)
        successors, totals = _compose_prefixes(
            successors, emitted[:, -1].astype(np.int64)
        )
        entry_idx = np.insert(successors[0], 0, 0)
        prefix_counts = np.insert(totals[0], 0, 0)

        chunk_idx, offsets = np.divmod(
            np.flatnonzero(symbols == ord(_END_SENTINEL))[: len(texts)], chunk
        )
        return np.diff(
            prefix_counts[chunk_idx]
            + emitted[entry_idx[chunk_idx], offsets, chunk_idx],
            prepend=0,
        )

    def _chunk_maps(self, symbol_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run each chunk (a column of ``symbol_matrix``) from every candidate entry state.

        The first candidate is predicted from the characters just before the chunk and is almost
        always the only one. In long periodic runs, candidates are added until every exit state is
        an entry candidate of the next chunk. Returns, per candidate and chunk, the index of the
        next chunk's candidate and the cumulative token count at each step.
        """
        predicted_states, _ = self._run(
            np.zeros(symbol_matrix.shape[1] - 1, np.int64),
            symbol_matrix[-_LOOKBACK:, :-1],
        )
        entry_states = [np.insert(predicted_states, 0, 0)]
        exit_states = []
        emitted = []
        while True:
            active_chunks = (
                np.flatnonzero(entry_states[-1] != _NONE)
                if exit_states
                else slice(None)
            )
            exit_states.append(np.full(symbol_matrix.shape[1], _NONE))
            emitted.append(np.zeros(symbol_matrix.shape, np.int32))
            exit_states[-1][active_chunks], emitted[-1][:, active_chunks] = self._run(
                entry_states[-1][active_chunks], symbol_matrix[:, active_chunks]
            )
            exit_matrix = np.stack(exit_states)
            matches_next = exit_matrix[:, None] == np.roll(entry_states, -1, axis=1)
            candidate_idx, chunk_idx = np.nonzero(
                ((exit_matrix != _NONE) & ~matches_next.any(axis=1))[:, :-1]
            )
            if not len(chunk_idx):
                return matches_next.argmax(axis=1), np.stack(emitted)
            # Chunks with the same prediction share candidates, resolving a whole run at once.
            candidate_by_prediction = np.full(len(self), _NONE)
            candidate_by_prediction[entry_states[0][chunk_idx + 1]] = exit_matrix[
                candidate_idx, chunk_idx
            ]
            entry_states.append(candidate_by_prediction[entry_states[0]])

    def _run(
        self, states: np.ndarray, symbol_matrix: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        emitted = np.empty(symbol_matrix.shape, np.int32)
        total = 0
        for step, symbols in enumerate(symbol_matrix):
            keys = states.astype(np.int64) << 21 | symbols
            transitions = self._transitions.get(keys)
            missing = np.flatnonzero(transitions == _NONE)
            if len(missing):
                new_keys, inverse = np.unique(keys[missing], return_inverse=True)
                compiled = np.array(
                    [self._compile(*divmod(key, 1 << 21)) for key in new_keys.tolist()]
                )
                self._transitions.add(new_keys, compiled)
                transitions[missing] = compiled[inverse]
            states = transitions >> 8
            emitted[step] = total = total + (transitions & 0xFF)
        return states, emitted

    def _compile(self, state: int, symbol: int) -> int:
        """Return a transition's target state, with its token count packed into the low byte.

        For any later input, some token starts at a position where the remaining text is a proper
        prefix of a piece, and the text before a token boundary is tokenized independently. The
        common prefix of the tokenizations up to those positions is therefore final.
        """
        text = self._pending[state]
        if symbol == ord(_END_SENTINEL):
            finalized = self._pieces(text)
        else:
            text += chr(symbol)
            boundaries = [
                pos for pos in range(len(text) + 1) if text[pos:] in self._unfinished
            ]
            finalized = os.path.commonprefix(
                [self._pieces(text[:pos]) for pos in boundaries]
            )
        pending = text[sum(map(len, finalized)) :]
        if pending not in self._states:
            self._states[pending] = len(self._pending)
            self._pending.append(pending)
        num_tokens = sum(
            1 if piece in self._scores else len(piece.encode()) for piece in finalized
        )
        return self._states[pending] << 8 | num_tokens

    def _merge(self, text: str) -> tuple[str, ...]:
        """Apply BPE merges until none remain, highest score first and leftmost on ties."""
        pieces = list(text)
        while len(pieces) > 1:
            scores = [
                self._scores.get(left + right, -np.inf)
                for left, right in pairwise(pieces)
            ]
            if (best_score := max(scores)) == -np.inf:
                break
            idx = scores.index(best_score)
            pieces[idx : idx + 2] = [pieces[idx] + pieces[idx + 1]]
        return tuple(pieces)


class _HashTable:
    """A linear-probing hash table of non-negative integers with vectorized lookup and insert."""

    def __init__(self):
        self._allocate(16)

    def get(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._slots(keys)]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        if 2 * (self._size + len(keys)) > len(self._keys):
            occupied = self._keys != _NONE
            keys = np.append(self._keys[occupied], keys)
            values = np.append(self._values[occupied], values)
            self._allocate(len(keys).bit_length() + 1)
        self._size += len(keys)
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _allocate(self, bits: int) -> None:
        self._bits, self._size = bits, 0
        self._keys, self._values = np.full(1 << bits, _NONE), np.full(
            1 << bits, _NONE, np.int32
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mask = len(self._keys) - 1
        slots = (keys * 0x61C8864680B583EB >> (64 - self._bits)) & mask
        probing = np.flatnonzero(self._keys[slots] != keys)
        while len(probing):
            stored_keys = self._keys[slots[probing]]
            probing = probing[(stored_keys != _NONE) & (stored_keys != keys[probing])]
            slots[probing] = (slots[probing] + 1) & mask
        return slots


def _compose_prefixes(
    successors: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose the chunk maps with an inclusive prefix scan in O(log n) vectorized steps."""
    stride = 1
    while stride < successors.shape[1]:
        prev_successors = successors[:, :-stride]
        counts[:, stride:] = counts[:, :-stride] + np.take_along_axis(
            counts[:, stride:], prev_successors, 0
        )
        successors[:, stride:] = np.take_along_axis(
            successors[:, stride:], prev_successors, 0
        )
        stride *= 2
    return successors, counts


def _escape_whitespace(text: str) -> str:
    return _SPACE + text.replace(" ", _SPACE) if text else ""


@lru_cache(maxsize=1)
def _get_transducer(model: PieceModel) -> CountingTransducer:
    return CountingTransducer(model.scores)


def _count_on_worker(model: PieceModel, texts: list[str]) -> np.ndarray:
    if len(_get_transducer(model)) > MAX_STATES:
        _get_transducer.cache_clear()
    return _get_transducer(model).count(texts)
