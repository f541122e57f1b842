"""Near-duplicate detection using tensored MinHash LSH, verified on the full shingle sets.

Two documents are candidates if they collide in any LSH table, i.e. share both a left and a right
half-key. No candidate is dropped, but the full list of pairs is never materialized:

1. Identical shingle sets are deduplicated. The rest are shuffled by left half-key only, which
   groups an entire row of tables into one *bucket*.
2. Each document is verified against its most central candidate in the diagonal tables. This links
   most of a large cluster into a *star* with one comparison per member.
3. A hot bucket is often caused by boilerplate that many documents share. Counting the shingles that
   also occur outside a star identifies documents that can have no more edges, which are pruned.
4. Buckets that still contain multiple stars are split into tiles of bounded size. Each tile verifies
   the pairs that share a table key and are not yet connected, and emits only a spanning forest.
5. The connected components of all edges are the duplicate clusters.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import Materializer, scratch_tables, stored
from tillhouse.llm.components import connected_components
from tillhouse.llm.corpus import deduplicate_by_id, exclude_documents
from tillhouse.llm.minhash import SimilarityConfig, TensoredBanding
from tillhouse.llm.texts import map_slices
from tillhouse.operators.joins import lookup_join, salted_join, selective_join

HOT_BUCKET_THRESHOLD = 64
BLOCK_WORDS = 250_000
# Fixed overhead added to each document's word count, to also bound the documents per block.
_DOCUMENT_WEIGHT = 1000

_SIGNATURE_SCHEMA = (
    "doc_id bigint, n_words bigint, n_shingles bigint, set_digest binary,"
    " lefts array<bigint>, rights array<bigint>"
)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    miss_rate: float = 1e-6,
    crowded_bucket: int = HOT_BUCKET_THRESHOLD,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) into connected components of near duplicates.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its cluster) and ``kept`` (whether the two ids are equal). A pair exactly at the threshold is
    missed with probability ``miss_rate``, and more similar pairs far less often. ``crowded_bucket``
    and ``block_words`` control task size and do not affect the result.

    A text that is null or has no words matches nothing. Ids are handled by ``deduplicate_by_id``,
    other columns are ignored, and empty input returns an empty result.
    """
    banding = TensoredBanding.for_threshold(similarity.threshold, miss_rate)
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("bigint"), "text"))
    with scratch_tables(docs.sparkSession) as materialize:
        signatures = materialize(
            map_slices(
                docs,
                partial(_compute_signatures, similarity, banding),
                _SIGNATURE_SCHEMA,
            )
        )
        unique_signatures = materialize(
            signatures.filter("n_shingles > 0")
            .groupBy("set_digest")
            .agg(F.min(F.struct(*signatures.columns)).alias("first"))
            .select("first.*")
        )
        candidates = materialize(
            _filter_to_shared_buckets(unique_signatures, materialize)
        )
        texts = materialize(
            selective_join(docs, candidates.select("doc_id"), ["doc_id"])
        )
        candidates = materialize(
            _assign_star_centres(candidates, texts, similarity, materialize)
        )
        members = materialize(
            _prune_bucket_members(
                candidates, texts, similarity, crowded_bucket, materialize
            )
        )
        tile_edges = (
            _assign_tiles(members, block_words, materialize)
            .join(candidates.select("doc_id", "star", "lefts", "rights"), "doc_id")
            .join(texts, "doc_id")
            .selectExpr("inline(tiles)", "star", "lefts", "rights", "text")
            .groupBy("half", "first_block", "second_block")
            .applyInArrow(
                lambda tile: _find_tile_edges(tile, similarity),
                "doc_id bigint, star bigint",
            )
        )
        edges = candidates.select("doc_id", "star").unionByName(tile_edges)
        clusters = unique_signatures.join(
            connected_components(edges, materialize), "doc_id", "left"
        )
        clusters = materialize(
            clusters.selectExpr("set_digest", "coalesce(component_id, doc_id) AS class")
        )
        return stored(
            salted_join(signatures, clusters, ["set_digest"], "doc_id", "left")
            .selectExpr(
                "doc_id", "n_shingles", "coalesce(class, doc_id) AS component_id"
            )
            .withColumn("kept", F.expr("doc_id = component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, find_near_duplicates(docs, similarity).filter("NOT kept")
    )


def _compute_signatures(
    similarity: SimilarityConfig, banding: TensoredBanding, docs: pa.RecordBatch
) -> list:
    shingle_sets, n_words = similarity.hashed_sets(docs["text"])
    left_keys, right_keys = map(list, banding.half_keys(shingle_sets).swapaxes(0, 1))
    digests = [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets]
    return [
        docs["doc_id"],
        n_words,
        [len(hashes) for hashes in shingle_sets],
        digests,
        left_keys,
        right_keys,
    ]


def _filter_to_shared_buckets(
    signatures: DataFrame, materialize: Materializer
) -> DataFrame:
    """Keep signatures that share a left half-key with another, and list their shared ``buckets``."""
    half_keys = signatures.selectExpr(
        "doc_id", "n_shingles", "posexplode(lefts) AS (slot, half)"
    )
    buckets = materialize(
        half_keys.groupBy("half")
        .agg(F.count("*").alias("size"), F.min("n_shingles").alias("smallest_set"))
        .filter("size > 1")
    )
    return (
        lookup_join(half_keys, buckets, ["half"], "doc_id")
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("slot", "half", "size", "smallest_set")).alias(
                "buckets"
            ),
            F.sum("size").alias("company"),
        )
        .join(signatures.drop("set_digest"), "doc_id")
    )


def _assign_star_centres(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Add ``star``: the id of a verified near duplicate, falling back to the document's own id.

    The candidate with the most bucket collisions is the one verified as the centre.
    """
    table_keys = candidates.selectExpr(
        "doc_id",
        "struct(-company AS loneliness, doc_id) AS rank",
        "explode(zip_with(lefts, rights, (l, r) -> l ^ r)) AS table_key",
    )
    centres = table_keys.groupBy("table_key").agg(
        F.min("rank").alias("best"), F.count("*").alias("n")
    )
    pairs = materialize(
        lookup_join(
            table_keys, materialize(centres.filter("n > 1")), ["table_key"], "doc_id"
        )
        .groupBy("doc_id")
        .agg(F.min("best")["doc_id"].alias("centre"))
        .filter("centre != doc_id")
        .join(texts, "doc_id")
    )
    pairs = salted_join(
        pairs, texts.toDF("centre", "centre_text"), ["centre"], "doc_id"
    )
    verified_pairs = map_slices(
        pairs,
        partial(_verify_pairs, similarity),
        "doc_id bigint, star bigint",
        ["text", "centre_text"],
    )
    candidates = candidates.join(verified_pairs, "doc_id", "left")
    return candidates.withColumn("star", F.coalesce("star", "doc_id"))


def _verify_pairs(similarity: SimilarityConfig, pairs: pa.RecordBatch) -> list:
    doc_indices, shingle_ids = similarity.exact_sets(
        pa.concat_arrays([pairs["text"], pairs["centre_text"]])
    )
    sizes = np.bincount(doc_indices, minlength=2 * len(pairs)).reshape(2, -1)
    pair_shingles = np.sort(doc_indices % len(pairs) << 32 | shingle_ids)
    overlap = np.bincount(
        pair_shingles[1:][pair_shingles[1:] == pair_shingles[:-1]] >> 32,
        minlength=len(pairs),
    )
    return (
        pairs.select(["doc_id", "centre"])
        .filter(similarity.reached(overlap, *sizes))
        .columns
    )


def _prune_bucket_members(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    hot_bucket_threshold: int,
    materialize: Materializer,
) -> DataFrame:
    """List each bucket's members, pruning those that cannot match another star in the bucket.

    A document's overlap with any document in another star is bounded by its own star's number of
    ``contested`` shingles: those that also occur in another star in the hot buckets.
    """

    def explode_shingles(docs: pa.RecordBatch) -> list:
        shingle_sets, _ = similarity.hashed_sets(docs["text"])
        stars = np.repeat(
            docs["star"].to_numpy(), [len(hashes) for hashes in shingle_sets]
        )
        return [stars, np.concatenate(shingle_sets).view(np.int64)]

    hot_bucket_docs = candidates.filter(
        f"array_max(buckets.size) > {hot_bucket_threshold}"
    ).select("doc_id", "star")
    star_shingles = map_slices(
        hot_bucket_docs.join(texts, "doc_id"),
        explode_shingles,
        "star bigint, shingle bigint",
    )
    star_shingles = materialize(star_shingles.distinct())
    shingle_counts = star_shingles.groupBy("shingle").agg(
        F.min("star").alias("star"), F.count("*").alias("n")
    )
    shared_counts = materialize(
        star_shingles.selectExpr("star", "1 AS change")
        .unionByName(shingle_counts.filter("n = 1").selectExpr("star", "-1 AS change"))
        .groupBy("star")
        .agg(F.sum("change").alias("contested"))
    )
    max_overlap = F.least("contested", "n_shingles")
    may_match = similarity.reached(
        max_overlap, F.col("n_shingles"), F.greatest("smallest_set", max_overlap)
    )
    return (
        lookup_join(candidates, shared_counts, ["star"], "doc_id", "left")
        .selectExpr(
            "doc_id", "star", "n_words", "n_shingles", "contested", "inline(buckets)"
        )
        .filter((F.col("size") <= hot_bucket_threshold) | may_match)
        .selectExpr(
            "half", "slot", "doc_id", "star", f"n_words + {_DOCUMENT_WEIGHT} AS weight"
        )
    )


def _assign_tiles(
    members: DataFrame, block_words: int, materialize: Materializer
) -> DataFrame:
    """Assign each document the ``tiles`` that cover all its cross-star pairs within its buckets.

    A bucket's largest star is hash-partitioned into dedicated blocks, which need not be compared
    with each other. They are numbered after the ``mixed`` blocks of the remaining members, and each
    tile pairs a mixed block with a later block. Buckets with identical members are deduplicated,
    keeping the first.
    """
    star_stats = members.groupBy("half", "slot", "star").agg(
        F.sum("weight").alias("weight"), F.bit_xor(F.xxhash64("doc_id")).alias("roster")
    )
    buckets = materialize(
        star_stats.groupBy("half", "slot")
        .agg(
            F.expr("max(struct(weight, star)).star AS largest"),
            F.expr(f"ceil((sum(weight) - max(weight)) / {block_words}) AS mixed"),
            F.expr(f"ceil(max(weight) / {block_words}) AS pure"),
            F.expr("bit_xor(roster) AS roster"),
        )
        .filter("mixed > 0")
        .groupBy("roster", "largest", "mixed", "pure")
        .agg(F.min_by("half", "slot").alias("half"))
    )
    block_expr = "IF(star = largest, mixed + pmod(hash(doc_id), pure), pmod(hash(doc_id), mixed))"
    other_blocks_expr = (
        "array_remove(sequence(0L, IF(block < mixed, mixed + pure, mixed) - 1), block)"
    )
    tile_expr = "(half, slot, least(block, other) first_block, greatest(block, other) second_block)"
    return (
        lookup_join(members, buckets, ["half"], "doc_id")
        .withColumn("block", F.expr(block_expr))
        .withColumn("other", F.explode(F.expr(other_blocks_expr)))
        .groupBy("doc_id")
        .agg(F.collect_list(F.expr(tile_expr)).alias("tiles"))
    )


def _find_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Verify a tile's candidate pairs and return the edges that connect its stars.

    Pairs that also share an earlier left half-key are skipped, as that key's bucket handles them.
    """
    slot = tile["slot"][0].as_py()
    stars = tile["star"].to_numpy().copy()
    left_keys, right_keys = (
        np.stack(tile[side].to_numpy()) for side in ("lefts", "rights")
    )
    table_keys = left_keys[:, [slot]] ^ right_keys
    earlier_left_keys = left_keys[:, :slot]
    sizes, bitsets = _build_shared_shingle_bitsets(*similarity.exact_sets(tile["text"]))

    star_ids, star_sizes = np.unique(stars, return_counts=True)
    unvisited, edges = np.ones(len(stars), bool), []
    for doc_idx in np.flatnonzero(stars != star_ids[star_sizes.argmax()]):
        unvisited[doc_idx] = False
        candidates = np.flatnonzero(unvisited & (stars != stars[doc_idx]))
        candidates = candidates[
            (earlier_left_keys[candidates] != earlier_left_keys[doc_idx]).all(axis=1)
        ]
        candidates = candidates[
            (table_keys[candidates] == table_keys[doc_idx]).any(axis=1)
        ]
        if len(candidates):
            overlap = np.bitwise_count(bitsets[candidates] & bitsets[doc_idx]).sum(
                axis=1, dtype=np.int64
            )
            for star in set(
                stars[
                    candidates[
                        similarity.reached(overlap, sizes[candidates], sizes[doc_idx])
                    ]
                ]
            ):
                edges.append((star, stars[doc_idx]))
                stars[stars == star] = stars[doc_idx]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["doc_id", "star"]
    )


def _build_shared_shingle_bitsets(
    doc_indices: np.ndarray, shingle_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle set's size and its bitset over shingles that occur in multiple sets."""
    sizes = np.bincount(doc_indices)
    is_shared = np.bincount(shingle_ids) > 1
    doc_indices = doc_indices[is_shared[shingle_ids]]
    bit_indices = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    bitsets = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (doc_indices, bit_indices >> 6),
        np.uint64(1) << (bit_indices & 63).view(np.uint64),
    )
    return sizes, bitsets
