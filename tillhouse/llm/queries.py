"""Batch jobs that run the LLM data operators over the full tables in a corpus directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import BytePairModel, round_trip
from tillhouse.llm.columns import sha256
from tillhouse.llm.corpus import DOCUMENTS, EMBEDDINGS, FILES, LABELS, PAGES
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.language_id import (
    extract_document_signals,
    identify_languages,
    extract_page_signals,
)
from tillhouse.llm.language_model import train_language_model
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.minhash import SimilarityConfig
from tillhouse.llm.near_dedup import find_near_duplicates
from tillhouse.llm.packing import pack_sequences
from tillhouse.llm.substring_dedup import remove_repeated_spans
from tillhouse.llm.token_counts import PieceModel, count_tokens
from tillhouse.llm.top_k import top_k_inner_product
from tillhouse.llm.url_filter import filter_urls
from tillhouse.llm.urls import url_path
from tillhouse.operators.joins import salted_join
from tillhouse.sources.inputs import read_input

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_MODEL = "byte_bpe_50k.json"

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def resolve_tokenizer_path(filename: str) -> str:
    """Resolve a tokenizer file name against ``TOKENIZER_DIR``; absolute paths are unchanged."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), filename)


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and keep the newest document in each group."""
    groups = find_exact_duplicates(
        read_input(spark, source, DOCUMENTS), fold_case=True, keep="largest"
    )
    return groups.withColumnRenamed("digest", "text_sha256")


def repeated_passage_removal(
    spark: SparkSession, source: str, min_words: int = 20
) -> DataFrame:
    """Count the words removed from each document as repeated spans, and hash the remaining text."""
    docs = read_input(spark, source, DOCUMENTS).select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s+", " ")
    )
    return remove_repeated_spans(docs, min_words).select(
        "doc_id", "n_words", "n_removed", sha256(normalized_text).alias("kept_sha256")
    )


def token_counts(
    spark: SparkSession, source: str, tokenizer: str = PIECE_MODEL, limit: int = 4096
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    docs = read_input(spark, source, DOCUMENTS).selectExpr(
        "doc_id", "bigint(coalesce(octet_length(text), 0)) AS n_bytes", "text"
    )
    counts = count_tokens(docs, PieceModel.load(resolve_tokenizer_path(tokenizer)))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicate_classes(
    spark: SparkSession, source: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Cluster near duplicates and keep the oldest document in each cluster."""
    docs = read_input(spark, source, DOCUMENTS)
    return find_near_duplicates(docs, SimilarityConfig(shingle_words, threshold))


def nearest_embeddings(
    spark: SparkSession, source: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find each query vector's top-k matches, excluding itself, on vectors quantized to 1/256."""
    vectors = read_input(spark, source, EMBEDDINGS).selectExpr(
        "vec_id",
        "transform(embedding, x -> IF(abs(x) < double('inf'), floor(256 * x), NULL)) AS embedding",
    )
    query_vectors = vectors.filter(F.col("vec_id") % query_every == 0)
    return top_k_inner_product(query_vectors, vectors, k, exclude_self=True)


def packed_sequences(
    spark: SparkSession, source: str, tokenizer: str = PIECE_MODEL, capacity: int = 2048
) -> DataFrame:
    """Pack all documents into training sequences, each with no repeated source or text."""
    return pack_documents(read_input(spark, source, DOCUMENTS), tokenizer, capacity)


def pack_documents(
    docs: DataFrame, tokenizer: str = PIECE_MODEL, capacity: int = 2048
) -> DataFrame:
    """Pack documents by token count, treating identical texts as a duplicate cluster."""
    docs = docs.select("doc_id", "source", F.xxhash64("text").alias("cluster"), "text")
    return pack_sequences(
        count_tokens(docs, PieceModel.load(resolve_tokenizer_path(tokenizer))), capacity
    )


def url_verdicts(
    spark: SparkSession, source: str, max_bad_rate: float = 0.5
) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    A page's URL path ends with the id of its document. The page counts as bad if that document is
    labelled toxic or low quality.
    """
    pages = read_input(spark, source, PAGES).select("page_id", "url")
    labels = read_input(spark, source, LABELS).selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 bad"
    )
    doc_id = F.regexp_extract(
        url_path(F.col("url")), r"/(\d+)(\.html|/)?$", 1
    ).try_cast("bigint")
    pages_with_doc_id = pages.withColumn("doc_id", doc_id).dropna(subset="doc_id")
    labelled_pages = salted_join(pages_with_doc_id, labels, ["doc_id"], "page_id")
    return filter_urls(pages, labelled_pages, URL_RULES, max_bad_rate).drop("url")


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer: str = BYTE_PAIR_MODEL
) -> DataFrame:
    """Encode and decode each document, and hash its token ids and decoded text."""
    docs = read_input(spark, source, DOCUMENTS).select("doc_id", "text")
    return round_trip(
        docs, BytePairModel.load(resolve_tokenizer_path(tokenizer))
    ).select(
        "doc_id",
        F.expr("octet_length(token_ids) DIV 4 AS n_tokens"),
        sha256("token_ids").alias("ids_sha256"),
        sha256("decoded").alias("decoded_sha256"),
    )


def corpus_languages(spark: SparkSession, source: str) -> DataFrame:
    """Identify the language of every document and page; each row has a document id or a page id.

    The text model is trained on the documents' own language column.
    """
    docs = read_input(spark, source, DOCUMENTS)
    page_signals = extract_page_signals(read_input(spark, source, PAGES))
    signals = extract_document_signals(docs).unionByName(
        page_signals, allowMissingColumns=True
    )
    return identify_languages(signals, train_language_model(docs))


def file_licenses(
    spark: SparkSession, source: str, min_similarity: float = 0.6
) -> DataFrame:
    """Detect the declared or inherited license of each file in a code corpus."""
    return scan_licenses(
        read_input(spark, source, FILES), min_similarity=min_similarity
    )
