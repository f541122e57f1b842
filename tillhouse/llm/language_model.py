"""Text likelihoods by language, from a naive Bayes model of hashed byte trigrams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.texts import as_bytes, prepare_workers, replace_column, slice_batches

UNDETERMINED = "und"

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# Probability mass reserved in each language for trigrams not seen in training.
_TRIGRAM_SMOOTHING = 0.01
# Lowercases ASCII letters, maps other ASCII bytes to spaces, and leaves non-ASCII bytes unchanged.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Log probabilities by language and trigram bucket.

    The last language is ``UNDETERMINED``. Its trigram distribution is uniform, so it scores highest
    for gibberish and for scripts not seen in training.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def language_code(tag: Column) -> Column:
    """Return the lowercase primary subtag of a language tag like ``pt-BR``, or null if absent."""
    return F.nullif(F.regexp_extract(F.lower(tag), r"^\s*([a-z]+)", 1), F.lit(""))


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Train on the trigram counts of all rows (``text``, ``lang``), including rare languages.

    Each task emits its partial counts once, and the driver collects at most languages x buckets
    rows. The model takes 256 KiB per language. Rows with no language or no letters are ignored.
    """
    labelled = labelled.select("text", language_code(F.col("lang")).alias("lang"))
    labelled = labelled.filter(F.col("lang") != UNDETERMINED)
    languages = sorted(row.lang for row in labelled.select("lang").distinct().collect())

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * _BUCKETS, np.int64)
        for batch in slice_batches(batches):
            buckets, num_trigrams = _hash_trigrams(batch["text"])
            lang_ids = np.searchsorted(languages, batch["lang"].to_pylist())
            np.add.at(counts, np.repeat(lang_ids * _BUCKETS, num_trigrams) + buckets, 1)
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    prepare_workers(labelled.sparkSession)
    partial_counts = labelled.mapInArrow(count_trigrams, "cell bigint, n bigint")
    cell, totals = (
        column.to_numpy()
        for column in partial_counts.groupBy("cell").sum("n").toArrow().columns
    )
    seen_lang_ids, row_idx = np.unique(cell // _BUCKETS, return_inverse=True)
    probs = totals / np.bincount(row_idx, totals)[row_idx]
    log_probs = np.full(
        (len(seen_lang_ids) + 1, _BUCKETS),
        np.log(_TRIGRAM_SMOOTHING / _BUCKETS),
        np.float32,
    )
    log_probs[row_idx, cell % _BUCKETS] = np.log(
        (1 - _TRIGRAM_SMOOTHING) * probs + _TRIGRAM_SMOOTHING / _BUCKETS
    )
    log_probs[-1] = np.log(1 / _BUCKETS)
    return LanguageModel(
        (*(languages[i] for i in seen_lang_ids), UNDETERMINED), log_probs
    )


def compute_log_likelihoods(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with ``likelihoods``: its log likelihood under each language in the model.

    The result is null for text that is null or has no letters.
    """
    broadcast_log_probs = df.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def score_batch(texts: pa.Array) -> list:
        buckets, num_trigrams = _hash_trigrams(texts)
        starts = (np.cumsum(num_trigrams) - num_trigrams)[num_trigrams > 0]
        # Each byte appears in three trigrams, so divide by 3 to count its evidence once.
        sums = [
            np.add.reduceat(log_probs.take(buckets), starts) / 3
            for log_probs in broadcast_log_probs.value
        ]
        scores = iter(np.transpose(sums).tolist())
        return [[next(scores) if count else None for count in num_trigrams]]

    return replace_column(df, "text", score_batch, "likelihoods array<double>")


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all trigrams centred on a letter, and their count per text."""
    values = as_bytes(texts).to_pylist()
    data = b" ".join([b"", *values, b"  "]).translate(_LETTER_TRANSLATION_TABLE)
    windows = np.ndarray(len(data) - 3, "<u4", data, strides=1)
    letter_idx = np.flatnonzero(np.frombuffer(data, np.uint8)[1:-2] != ord(" "))
    buckets = (windows[letter_idx] & 0xFFFFFF) * np.uint32(
        0x9E3779B1
    ) >> 32 - _BUCKET_BITS
    offsets = np.searchsorted(
        letter_idx, np.cumsum([0, *(len(value) + 1 for value in values)])
    )
    return buckets.astype(np.intp), np.diff(offsets)
