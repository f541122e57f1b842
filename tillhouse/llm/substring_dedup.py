"""Substring deduplication using backward search over one compressed FM-index per shard.

A *window* is ``min_words`` consecutive words of a document. Searching every shard for every
document would be quadratic, so the corpus is sharded by content instead:

1. A window's *anchor* is its minimizer: the n-gram with the smallest hash, where n is two fifths of
   the window size. Identical windows have identical anchors, and adjacent windows usually share
   one. A run of windows with the same anchor is a *piece*.
2. Pieces whose anchor occurs only once in the corpus cannot match and are dropped. The rest are
   deduplicated before the shuffle, so only the earliest copy is searched.
3. Pieces are sharded by anchor. To handle skew, pieces with a hot anchor (e.g. a common phrase) are
   repeatedly split into shorter pieces with longer anchors, down to single windows that are their
   own anchors.
4. Each shard indexes its pieces and queries the index with them. A window is a duplicate if its
   matching statistic reaches ``min_words`` and the match starts at an earlier position.

Hashes are only used for sharding. Matching compares the actual words.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import Materializer, scratch_tables, stored
from tillhouse.llm.corpus import deduplicate_by_id
from tillhouse.llm.fm_index import FMIndex
from tillhouse.llm.texts import TokenizedTexts, map_slices, expand_ranges
from tillhouse.operators.joins import bloom_anti_join, lookup_join, bloom_semi_join

SHARD_WORDS = 500_000
HOT_ANCHOR_THRESHOLD = 1000

_PIECE_SCHEMA = "doc_id bigint, anchor bigint, start int, stop int, occurrences int"
_EXCERPT_SCHEMA = (
    "anchor bigint, crowded boolean, excerpt binary, doc_id bigint, start int"
)
_RUN_SCHEMA = "doc_id bigint, start int, stop int"


def find_repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    shard_words: int = SHARD_WORDS,
    hot_anchor_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Find the spans covered by windows of ``min_words`` words that also occur earlier.

    An earlier occurrence has a smaller ``doc_id``, or a smaller offset in the same document.
    Returns ``doc_id`` and ``spans`` for each document with repeats. Spans are maximal and sorted,
    with zero-based word offsets ``start`` and ``stop`` (exclusive). ``shard_words`` and
    ``hot_anchor_threshold`` control task size and do not affect the result.

    Null texts and texts shorter than a window have no repeats. IDs are handled by
    ``deduplicate_by_id``, other columns are ignored, and empty input returns an empty result.
    """
    if min_words < 1:
        raise ValueError("A window needs at least one word.")
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("bigint"), "text"))
    with scratch_tables(docs.sparkSession) as materialize:
        with scratch_tables(docs.sparkSession) as materialize_temp:
            pieces = materialize_temp(
                map_slices(docs, partial(_pieces, min_words), _PIECE_SCHEMA)
            )
            anchors = (
                pieces.groupBy("anchor")
                .agg(F.sum("occurrences").alias("n"))
                .filter("n > 1")
            )
            anchors = materialize_temp(
                anchors.selectExpr("anchor", f"n > {hot_anchor_threshold} crowded")
            )
            candidates = materialize(
                lookup_join(pieces, anchors, ["anchor"], "doc_id")
                .groupBy("doc_id")
                .agg(
                    F.collect_list(
                        F.struct("anchor", "start", "stop", "crowded")
                    ).alias("pieces")
                )
            )
        candidate_docs = bloom_semi_join(docs, candidates, ["doc_id"]).join(
            candidates, "doc_id"
        )
        excerpts = map_slices(
            candidate_docs, partial(_extract_excerpts, min_words), _EXCERPT_SCHEMA
        )
        excerpts = _split_hot_anchors(
            excerpts, min_words, hot_anchor_threshold, materialize
        )
        # Each piece has fewer than 2 * min_words words.
        num_shards = max(math.ceil(excerpts.count() * 2 * min_words / shard_words), 1)
        first_occurrences = (
            excerpts.selectExpr(
                f"pmod(anchor, {num_shards}) AS shard", "excerpt", "doc_id", "start"
            )
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _find_first_occurrence_windows(shard, min_words),
                _RUN_SCHEMA,
            )
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("start", "stop")).alias("originals"))
        )
        return stored(
            _windows_to_spans(
                candidates.join(first_occurrences, "doc_id", "left"), min_words
            )
        )


def remove_repeated_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``.

    Returns every document with all its columns, plus ``n_words`` (before removal) and
    ``n_removed``, overwriting any columns with those names. The remaining text keeps its
    whitespace, and texts without repeats, including nulls, are unchanged. IDs are handled by
    ``deduplicate_by_id``.
    """
    docs = deduplicate_by_id(docs.drop("n_words", "n_removed"))
    # Alias the spans to an output column name so they cannot collide with an input column.
    spans = find_repeated_spans(docs, min_words).select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType),
        F.col("spans").alias("n_removed"),
    )
    docs_with_spans = bloom_semi_join(docs, spans, ["doc_id"]).join(
        spans, "doc_id", "left"
    )
    unmatched_docs = bloom_anti_join(docs, spans, ["doc_id"])
    docs_with_spans = docs_with_spans.unionByName(
        unmatched_docs, allowMissingColumns=True
    )
    output_schema = (
        docs.schema.toNullable().add("n_words", "long").add("n_removed", "long")
    )

    def remove_batch_spans(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts(batch["text"])
        text, removed_counts = _remove_spans(
            words, batch["n_removed"], batch["text"].is_valid()
        )
        new_columns = {
            "text": text,
            "n_words": words.counts,
            "n_removed": removed_counts,
        }
        return [
            new_columns[name] if name in new_columns else batch[name]
            for name in output_schema.names
        ]

    return map_slices(docs_with_spans, remove_batch_spans, output_schema)


def _count_anchor_positions(min_words: int) -> int:
    """Return the number of possible anchor positions in a window."""
    return min_words - max(2 * min_words // 5, 1) + 1


def _split_by_anchor(
    words: TokenizedTexts, min_words: int, most_windows: int
) -> tuple[np.ndarray, ...]:
    """Split each text into pieces of at most ``most_windows`` windows that share an anchor.

    Anchor positions within a window are bucketed into groups of ``most_windows``, and the anchor is
    extended to all words shared by a group's windows. Returns each piece's text index, anchor,
    first window and window count, and whether the anchor repeats within the piece.
    """
    num_positions = _count_anchor_positions(min_words)
    anchor_words = min_words - num_positions + 1
    positions = np.arange(len(words.starts) - anchor_words + 1)
    hashes = words.hashes(positions, anchor_words).view(np.int64)

    # Pack the position into the low bits so the sliding minimum picks the leftmost hash on ties.
    minima = hashes >> 32 << 32 | positions
    covered = 1
    while covered < num_positions:
        step = min(covered, num_positions - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    text_idx, windows = expand_ranges(
        words.firsts, (words.counts - min_words + 1).clip(0)
    )
    anchor_starts = minima[windows] & 0xFFFFFFFF
    anchors = hashes[anchor_starts]
    if most_windows < num_positions:
        words_before = (anchor_starts - windows) // most_windows * most_windows
        words_after = (num_positions - most_windows - words_before).clip(0)
        anchors = words.hashes(
            anchor_starts - words_before, words_before + anchor_words + words_after
        ).view(np.int64)

    # Periodic text can keep the same anchor indefinitely, so long runs are split as well.
    first_idx, lengths = _find_runs(
        (anchors[1:] == anchors[:-1]) & (text_idx[1:] == text_idx[:-1]), len(text_idx)
    )
    run_idx, split_idx = expand_ranges(
        np.zeros_like(first_idx), -(-lengths // most_windows)
    )
    first_idx = first_idx[run_idx] + split_idx * most_windows
    lengths = np.diff(first_idx, append=len(text_idx))
    starts = windows[first_idx] - words.firsts[text_idx[first_idx]]
    anchor_repeats = anchor_starts[first_idx] != anchor_starts[first_idx + lengths - 1]
    return text_idx[first_idx], anchors[first_idx], starts, lengths, anchor_repeats


def _pieces(min_words: int, docs: pa.RecordBatch) -> list:
    """Return the metadata of each document's pieces, without their text."""
    words = TokenizedTexts(docs["text"])
    num_positions = _count_anchor_positions(min_words)
    doc_idx, anchors, starts, lengths, anchor_repeats = _split_by_anchor(
        words, min_words, num_positions
    )
    return [
        docs["doc_id"].take(doc_idx),
        anchors,
        starts,
        starts + lengths,
        1 + anchor_repeats,
    ]


def _extract_excerpts(min_words: int, docs: pa.RecordBatch) -> list:
    """Extract the text of each piece in the ``pieces`` column."""
    words = TokenizedTexts(docs["text"])
    anchors, starts, stops, is_hot = docs["pieces"].flatten().flatten()
    doc_idx = docs["pieces"].value_parent_indices().to_numpy()
    lengths = stops.to_numpy() - starts.to_numpy() + min_words - 1
    excerpts = words.excerpts(words.firsts[doc_idx] + starts.to_numpy(), lengths)
    return [anchors, is_hot, excerpts, docs["doc_id"].take(doc_idx), starts]


def _split_excerpts(min_words: int, most_windows: int, pieces: pa.RecordBatch) -> list:
    """Split pieces further, normalizing whitespace so equal word sequences are byte-identical."""
    words = TokenizedTexts(pieces["excerpt"])
    piece_idx, anchors, starts, lengths, _ = _split_by_anchor(
        words, min_words, most_windows
    )
    excerpts = words.excerpts(words.firsts[piece_idx] + starts, lengths + min_words - 1)
    excerpts = [b" ".join(excerpt.split()) for excerpt in excerpts]
    is_hot, doc_ids, offsets = (
        pieces.select(["crowded", "doc_id", "start"]).take(piece_idx).columns
    )
    return [anchors, is_hot, excerpts, doc_ids, offsets.to_numpy() + starts]


def _split_hot_anchors(
    excerpts: DataFrame, min_words: int, threshold: int, materialize: Materializer
) -> DataFrame:
    """Deduplicate pieces and split them until no anchor has more than ``threshold`` pieces.

    The earliest copy of each piece is kept. Only anchors flagged as potentially hot (``crowded``)
    are counted, and each iteration divides their maximum piece size by four. Single-window pieces
    cannot cause skew, because those that share an anchor are identical.
    """
    finished_dfs = []
    most_windows = _count_anchor_positions(min_words)
    while True:
        deduplicated = materialize(
            excerpts.groupBy("anchor", "crowded", "excerpt")
            .agg(F.min(F.struct("doc_id", "start")).alias("earliest"))
            .select("anchor", "crowded", "excerpt", "earliest.*")
        )
        hot_candidates = deduplicated.filter("crowded")
        hot_anchors = materialize(
            hot_candidates.groupBy("anchor").count().filter(F.col("count") > threshold)
        )
        if most_windows == 1 or hot_anchors.isEmpty():
            return reduce(DataFrame.unionByName, finished_dfs, deduplicated)
        with_counts = lookup_join(
            hot_candidates, hot_anchors, ["anchor"], "excerpt", "left"
        )
        finished_dfs += [
            deduplicated.filter("NOT crowded"),
            with_counts.filter("count IS NULL").drop("count"),
        ]
        most_windows = math.ceil(most_windows / 4)
        split_batch = partial(_split_excerpts, min_words, most_windows)
        excerpts = map_slices(
            with_counts.filter("count IS NOT NULL"),
            split_batch,
            _EXCERPT_SCHEMA,
            ["excerpt"],
        )


def _find_first_occurrence_windows(shard: pa.Table, min_words: int) -> pa.Table:
    """Index a shard and return the runs of windows that have no earlier match.

    Returning first occurrences rather than duplicates avoids a join back to the later copies of
    each piece, whose windows are all duplicates anyway.
    """
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    words = TokenizedTexts(shard["excerpt"])
    symbols = np.insert(words.codes + 1, words.firsts + words.counts, 0)
    offsets = words.firsts + np.arange(len(shard))
    piece_idx, windows = expand_ranges(offsets, words.counts - min_words + 1)

    match_lengths, earliest = FMIndex(symbols, min_words).matching_statistics(
        symbols, windows + min_words - 1
    )
    is_duplicate = (match_lengths >= min_words) & (earliest < windows)

    piece_idx = piece_idx[~is_duplicate]
    windows = windows[~is_duplicate]
    run_starts, run_lengths = _find_runs(np.diff(windows) == 1, len(windows))
    piece_idx = piece_idx[run_starts]
    starts = (
        shard["start"].to_numpy()[piece_idx] + windows[run_starts] - offsets[piece_idx]
    )
    bounds = {
        "start": starts.astype(np.int32),
        "stop": (starts + run_lengths).astype(np.int32),
    }
    return pa.table({"doc_id": shard["doc_id"].take(piece_idx), **bounds})


def _find_runs(continues_run: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's start index and length, given a mask of the items that continue a run."""
    run_starts = np.flatnonzero(np.insert(~continues_run, 0, True)[:size])
    return run_starts, np.diff(run_starts, append=size)


def _windows_to_spans(candidates: DataFrame, min_words: int) -> DataFrame:
    """Subtract first occurrences from the candidate windows and convert the rest to word spans.

    Each set of windows is represented by its interval boundaries, so subtracting a subset is the
    symmetric difference of the two sets of boundaries.
    """

    def symmetric_difference(left: Column, right: Column) -> Column:
        return F.concat(F.array_except(left, right), F.array_except(right, left))

    def get_boundaries(runs_col: str) -> Column:
        boundaries = symmetric_difference(
            F.col(f"{runs_col}.start"), F.col(f"{runs_col}.stop")
        )
        return F.coalesce(boundaries, F.array()).alias(runs_col)

    # Merge runs less than min_words apart, since their windows cover one contiguous word span.
    is_short_gap = f"abs(get(flips, IF(i % 2 = 0, i - 1, i + 1)) - point) < {min_words}"
    span_expr = (
        f"named_struct('start', flips[i], 'stop', flips[i + 1] + {min_words - 1})"
    )
    return (
        candidates.select(
            "doc_id", get_boundaries("pieces"), get_boundaries("originals")
        )
        .select(
            "doc_id",
            F.sort_array(
                symmetric_difference(F.col("pieces"), F.col("originals"))
            ).alias("flips"),
        )
        .filter("size(flips) > 0")
        .selectExpr(
            "doc_id", f"filter(flips, (point, i) -> ({is_short_gap}) IS NOT TRUE) flips"
        )
        .selectExpr(
            "doc_id",
            f"transform(sequence(0, size(flips) - 1, 2), i -> {span_expr}) spans",
        )
    )


def _remove_spans(
    words: TokenizedTexts, spans: pa.ListArray, has_text: pa.BooleanArray
) -> tuple[pa.Array, np.ndarray]:
    """Remove each span and its trailing whitespace (leading whitespace if it ends the text)."""
    doc_idx = spans.value_parent_indices().to_numpy()
    starts, stops = (field.to_numpy() for field in spans.flatten().flatten())
    start_word = words.firsts[doc_idx] + starts
    stop_word = words.firsts[doc_idx] + stops
    at_end = stops == words.counts[doc_idx]
    prev_word_end = np.where(
        starts == 0, words.offsets[doc_idx], words.ends[start_word - 1]
    )
    byte_starts = np.where(at_end, prev_word_end, words.starts[start_word])
    byte_stops = np.where(
        at_end, words.offsets[doc_idx + 1], words.starts[stop_word - at_end]
    )

    boundaries = np.column_stack([byte_starts, byte_stops]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(words.data))
    retained_bytes = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    offset_shifts = np.bincount(
        doc_idx + 1, byte_stops - byte_starts, len(words.offsets)
    ).cumsum()
    offsets = (words.offsets - offset_shifts).astype(np.int32)
    buffers = [
        has_text.buffers()[1],
        pa.py_buffer(offsets),
        pa.py_buffer(retained_bytes),
    ]
    removed_counts = np.bincount(doc_idx, stops - starts, len(spans)).astype(np.int64)
    return pa.Array.from_buffers(pa.string(), len(spans), buffers), removed_counts
