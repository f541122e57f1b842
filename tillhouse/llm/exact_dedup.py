"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

Uses only DataFrame functions. The first pass shuffles only hashes, and texts are grouped only when
their hash is duplicated. Duplicates are aggregated map-side before each shuffle, and the join that
assigns ``keep_id`` salts hot keys, so no task receives an entire skewed group.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import scratch_tables, stored
from tillhouse.llm.columns import fold_ascii, sha256
from tillhouse.llm.corpus import deduplicate_by_id, exclude_documents
from tillhouse.operators.joins import lookup_join, salted_join, selective_join

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def find_exact_duplicates(
    docs: DataFrame,
    fold_case: bool = False,
    keep: Literal["smallest", "largest"] = "smallest",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Find groups of documents (``doc_id``, ``text``) with byte-identical text.

    Returns one row per document: ``doc_id``, ``keep_id`` (the smallest or largest id in its group),
    ``group_size``, ``kept`` and ``digest``. The hash is the first 128 bits of that hex digest;
    collisions never merge different texts. ``fold_case`` lowercases ASCII letters first.

    Null text is treated as empty. Ids are deduplicated with ``deduplicate_by_id``, other columns
    are ignored, and empty input returns an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    content = (fold_ascii(text) if fold_case else text).cast("binary").alias("content")
    content_hash = F.unhex(F.substring("digest", 1, 32)).alias("hash")
    docs = deduplicate_by_id(docs.select("doc_id", "text"))

    with scratch_tables(docs.sparkSession) as materialize:
        digests = materialize(docs.select("doc_id", digest(content).alias("digest")))
        hashes = digests.select("doc_id", content_hash)
        dup_hashes = materialize(
            hashes.groupBy("hash").count().filter("count > 1").select("hash")
        )
        candidates = materialize(lookup_join(hashes, dup_hashes, ["hash"], "doc_id"))
        candidate_docs = materialize(
            selective_join(docs, candidates, ["doc_id"]).select(
                "doc_id", "hash", content
            )
        )
        groups = candidate_docs.groupBy("hash", "content").agg(
            _KEEP_AGGREGATES[keep]("doc_id").alias("keep_id"),
            F.count("*").alias("group_size"),
        )
        group_assignments = salted_join(
            candidate_docs, groups, ["hash", "content"], "doc_id"
        )
        keep_id = F.coalesce("keep_id", "doc_id")
        return stored(
            digests.join(group_assignments, "doc_id", "left").select(
                "doc_id",
                keep_id.alias("keep_id"),
                F.coalesce("group_size", F.lit(1)).alias("group_size"),
                (keep_id == F.col("doc_id")).alias("kept"),
                "digest",
            )
        )


def drop_exact_duplicates(docs: DataFrame, fold_case: bool = False) -> DataFrame:
    """Deduplicate documents by text, keeping the smallest id and preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, find_exact_duplicates(docs, fold_case).filter("NOT kept")
    )
