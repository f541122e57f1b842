"""Whitespace tokenization and helpers for processing text in size-bounded Arrow batches.

Words are delimited by space, tab, line feed, vertical tab, form feed and carriage return.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.session import distribute_package

# Intermediate arrays take about 20x the text size, so Spark's batches are sliced to this size.
SLICE_BYTES = 1 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Any odd number works as the base of a polynomial hash modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package and set a small Arrow batch size unless one is already configured.

    With Spark's 64 MB default, workers would hold several copies of each batch off-heap.
    """
    distribute_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(4 * SLICE_BYTES))


def slice_batches(
    batches: Iterator[pa.RecordBatch], texts: Sequence[str] = ("text",)
) -> Iterator[pa.RecordBatch]:
    """Split batches into row slices with about ``SLICE_BYTES`` in their ``texts`` columns."""
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in texts
        )
        _, starts = np.unique(np.cumsum(row_sizes) // SLICE_BYTES, return_index=True)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch[start:end]
    # Workers are reused across tasks, and Arrow's pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    texts: Sequence[str] = ("text",),
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` produced by ``slice_batches``.

    ``func`` must return one array or list per column of ``schema``.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, texts):
            yield pa.record_batch(list(func(batch)), schema=arrow_schema)

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_batches, spark_schema)


def replace_column(
    df: DataFrame, col_name: str, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Replace a string or binary column with the columns ``func`` derives from it, row for row.

    Other columns pass through unless a new column of the same name overwrites them.
    """
    added_schema = StructType.fromDDL(schema)
    df = df.drop(*(name for name in added_schema.names if name != col_name))
    output_schema = StructType([*df.drop(col_name).schema.toNullable(), *added_schema])
    return map_slices(
        df,
        lambda batch: [*batch.drop_columns(col_name).columns, *func(batch[col_name])],
        output_schema,
        [col_name],
    )


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """Return texts as a single binary array of UTF-8 bytes, treating nulls as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, treating nulls as empty and invalid UTF-8 as U+FFFD."""
    return [value.decode(errors="replace") for value in as_bytes(texts).to_pylist()]


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into their elements, returning each element's range index and value."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    shifts = starts - (np.cumsum(lengths) - lengths)
    return range_idx, np.arange(len(range_idx)) + shifts[range_idx]


class TokenizedTexts:
    """A batch of texts split into words, with words indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` is ``data[offsets[t]:offsets[t + 1]]`` and
    has ``counts[t]`` words, starting at word index ``firsts[t]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, fold_case: bool = False):
        values = as_bytes(texts)
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
        self.offsets = offsets - offsets[0]
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        if fold_case:
            self.data = self.data | ((self.data - ord("A") < 26).view(np.uint8) << 5)

        is_word_byte = (self.data != ord(" ")) & (self.data - ord("\t") > 4)
        in_word = np.append(is_word_byte, False)
        prev_in_word = np.insert(is_word_byte, 0, False)
        is_boundary = in_word != prev_in_word
        is_boundary[self.offsets] = True
        self.starts = np.flatnonzero(is_boundary & in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        word_offsets = np.searchsorted(self.starts, self.offsets)
        self.firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    @cached_property
    def codes(self) -> np.ndarray:
        """Dictionary-encoded words, with one zero-based code per distinct word."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        words = words_and_gaps.take(np.arange(0, len(boundaries) - 1, 2))
        return words.dictionary_encode().indices.to_numpy()

    def hashes(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit hash per word range that depends only on its words and their order."""
        prefix_sums, inverse_powers = self._polynomial
        return (
            prefix_sums[start_indices + lengths] - prefix_sums[start_indices]
        ) * inverse_powers[start_indices]

    def excerpts(self, start_indices: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Extract non-empty word ranges, preserving their original whitespace."""
        data = self.data.tobytes()
        starts = self.starts[start_indices].tolist()
        ends = self.ends[start_indices + lengths - 1].tolist()
        return [data[start:end] for start, end in zip(starts, ends, strict=True)]

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        terms = np.insert(self._word_hashes(), 0, 0)
        powers, inverse_powers = (
            np.cumprod(np.full(len(terms), base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        return np.cumsum(terms * powers), inverse_powers

    def _word_hashes(self) -> np.ndarray:
        """Hash each word by mixing its 8-byte chunks with their positions and summing them."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        sliding_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        chunk_counts = (self.ends - self.starts + 7) >> 3
        word_idx, chunk_idx = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
        starts = self.starts[word_idx] + 8 * chunk_idx
        remaining_bytes = (self.ends[word_idx] - starts).view(np.uint64)
        chunks = sliding_view[starts] << 8 * (8 - np.minimum(remaining_bytes, 8))
        return np.add.reduceat(
            _mix_bits(_mix_bits(chunks) + remaining_bytes),
            np.cumsum(chunk_counts) - chunk_counts,
        )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that every input bit affects every output bit."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
