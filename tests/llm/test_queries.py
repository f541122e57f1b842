import hashlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.support.compare import assert_same_table, collect_sorted_rows
from tillhouse.cli import main
from tillhouse.execution import create_local_df
from tillhouse.llm import corpus, queries
from tillhouse.llm.__main__ import SECTIONS
from tillhouse.plain_sql import get_job_sql

QUERIES_WITH_SQL = [
    queries.exact_duplicate_groups,
    queries.repeated_passage_removal,
    queries.near_duplicate_classes,
    queries.nearest_embeddings,
]
QUERIES_WITHOUT_SQL = [
    queries.token_counts,
    queries.packed_sequences,
    queries.url_verdicts,
    queries.bpe_round_trip,
    queries.corpus_languages,
    queries.file_licenses,
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for table in (
        corpus.DOCUMENTS,
        corpus.LABELS,
        corpus.PAGES,
        corpus.FILES,
        corpus.EMBEDDINGS,
    ):
        create_local_df(spark, [], table.schema).write.parquet(
            f"{corpus_dir}/{table.name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize("job", QUERIES_WITH_SQL)
def test_job_matches_reference_sql(spark, sample_corpus, job):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_corpus}/{name}.parquet'"
            )
        expected = connection.sql(get_job_sql(job)).to_arrow_table()
    assert_same_table(job(spark, sample_corpus), expected)


@pytest.mark.parametrize("job", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_empty_input_returns_empty_result(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_token_counts_match_sentencepiece(spark, sample_corpus, sample_texts):
    tokenizer = sentencepiece.SentencePieceProcessor(
        queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    expected = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 4096)
        for doc_id, (text, ids) in enumerate(
            zip(sample_texts, tokenizer.encode(sample_texts))
        )
    ]
    assert collect_sorted_rows(queries.token_counts(spark, sample_corpus)) == expected


def test_round_trip_digests_match_reference_tokenizer(
    spark, sample_corpus, sample_texts
):
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.BYTE_PAIR_MODEL)
    )
    expected = []
    for doc_id, text in enumerate(sample_texts):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        digests = (
            hashlib.sha256(content).hexdigest() for content in (ids, text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(queries.bpe_round_trip(spark, sample_corpus)) == expected


def test_packing_preserves_token_counts(spark, sample_corpus):
    chunks = queries.packed_sequences(spark, sample_corpus).toPandas()
    counts = collect_sorted_rows(
        queries.token_counts(spark, sample_corpus), "doc_id", "n_tokens"
    )
    assert list(chunks.groupby("doc_id").n_tokens.sum().items()) == counts
    assert chunks.groupby("bin_id").n_tokens.sum().mean() > 0.98 * 2048


def test_url_verdict_uses_matching_rule_or_falls_back_to_host(spark, sample_corpus):
    pages = queries.url_verdicts(spark, sample_corpus, max_bad_rate=0.2).toPandas()
    page_count = pq.read_metadata(f"{sample_corpus}/pages.parquet").num_rows
    assert len(pages) == pages.page_id.nunique() == page_count
    host_verdicts = (pages.bad_rate_bound > 0.2).map({True: "block", False: "allow"})
    assert pages.verdict.equals(pages.rule.map(queries.URL_RULES).fillna(host_verdicts))


def test_predicted_page_language_matches_url_path(spark, sample_corpus, sample_texts):
    predictions = queries.corpus_languages(spark, sample_corpus).toPandas()
    pages = predictions.merge(
        pq.read_table(f"{sample_corpus}/pages.parquet").to_pandas(), on="page_id"
    )
    assert len(predictions) == len(pages) + len(sample_texts)
    assert (pages.language == pages.url.str.split("/").str[3]).mean() > 0.97


def test_cli_runs_job_with_options(spark, sample_corpus, tmp_path):
    options = ["--k", "2", "--export", f"{tmp_path}/out"]
    assert main(["run", "nearest_embeddings", sample_corpus, *options], SECTIONS) == 0
    assert set(pq.read_table(tmp_path / "out")["rank"].to_pylist()) == {1, 2}
