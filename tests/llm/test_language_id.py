"""Tests for language identification. All URLs and pages are synthetic."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support.compare import to_indexed_pandas, collect_sorted_rows
from tillhouse.execution import create_local_df
from tillhouse.llm.corpus import DOCUMENTS
from tillhouse.llm.language_id import (
    identify_languages,
    keep_languages,
    extract_page_signals,
)
from tillhouse.llm.language_model import train_language_model
from tillhouse.sources.inputs import read_input

# Both texts have the same letter count and contain "hotel", so it is equally likely in either.
ENGLISH = "the weather is lovely hotel"
GERMAN = "das wetter ist herbes hotel"


@pytest.fixture(scope="module")
def model(spark):
    train_rows = [
        (ENGLISH, "en-GB"),
        (GERMAN, "DE"),
        ("unlabelled", None),
        (None, "fr"),
        ("123", "es"),
    ]
    return train_language_model(
        create_local_df(spark, train_rows, "text string, lang string")
    )


def run_language_id(spark, model, rows):
    input_df = create_local_df(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "n int, text string, declared string, host string",
    )
    return to_indexed_pandas(
        identify_languages(with_conflicting_columns(input_df), model), "n"
    )


def test_held_out_accuracy_from_text_alone(spark, sample_corpus):
    docs = read_input(spark, sample_corpus, DOCUMENTS)
    test_df = docs.where("doc_id % 2 = 1").withColumns(
        {"declared": F.lit(""), "host": F.lit("")}
    )
    predictions = identify_languages(
        test_df, train_language_model(docs.where("doc_id % 2 = 0"))
    ).toPandas()
    assert (
        (predictions.language == predictions.lang) & predictions.accepted
    ).mean() > 0.98


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_metadata_signals_resolve_ambiguous_text_without_overriding_unambiguous_text(
    spark, model
):
    cases = {
        ("hotel", "de", "new.invalid"): "de",
        ("hotel", "en-US", "other.example"): "en",
        ("hotel", None, "unseen.de"): "de",
        ("hotel", None, "unseen.co.uk"): "en",
        ("hotel", None, "new.english.de"): "en",
        ("hotel", None, "deutsch.english.de"): "de",
        (ENGLISH, "de", "site0.de"): "en",
    }
    crawl = [(GERMAN, "de", f"site{n}.de") for n in range(90)]
    crawl += [(ENGLISH, "en", f"site{n}.co.uk") for n in range(70)]
    crawl += [(ENGLISH, "en", "www.english.de")] * 40 + [
        (GERMAN, "de", "deutsch.english.de")
    ] * 20
    assert run_language_id(spark, model, [*cases, *crawl]).language[
        :7
    ].tolist() == list(cases.values())


def test_downweights_language_declared_by_all_pages(spark, model):
    crawl = [(GERMAN, "en", "site.de")] * 300 + [(ENGLISH, "en", "site.de")] * 100
    prediction = run_language_id(
        spark, model, [("hotel", "en", "site.de"), *crawl]
    ).loc[0]
    assert (prediction.language, prediction.confidence) == (
        "de",
        pytest.approx(0.75, abs=0.02),
    )


def test_rejects_texts_without_letters_or_in_unknown_scripts(spark, model):
    texts = [
        None,
        "",
        " 12 + 34 ",
        "это другой язык",
        "qzxj vvkq pfff zzzt",
        f"{GERMAN} " * 100_000,
    ]
    predictions = run_language_id(spark, model, [(text, "en", None) for text in texts])
    assert model.languages == ("de", "en", "und")
    assert predictions.language.tolist() == ["und"] * 5 + ["de"]
    assert predictions.accepted.tolist() == [False] * 5 + [True]
    np.testing.assert_allclose(predictions.confidence, [0, 0, 0, 1, 1, 1], atol=1e-3)
    assert set(predictions.site) == {"site"}


def test_keeps_only_requested_languages(spark, model):
    rows = [(1, ENGLISH, None, None), (2, GERMAN, "en", "a"), (3, None, "de", "a")]
    docs = create_local_df(
        spark, rows + rows, "doc_id bigint, text string, lang string, source string"
    )
    assert collect_sorted_rows(keep_languages(docs, model, ["de"])) == [rows[1]]


def test_rare_languages_are_modelled_and_kept(spark):
    # Synthetic languages, each using a single unique character.
    codes = ["".join(letters) for letters in product("abcdefghijklmno", repeat=2)]
    rows = [(n, chr(0x4E00 + 67 * n) * 30, code, "a") for n, code in enumerate(codes)]
    rows += [(len(codes) + n, *rest) for n, *rest in rows[:200]]
    docs = create_local_df(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )
    trained_model = train_language_model(docs)
    assert trained_model.languages == (*codes, "und")
    assert (
        collect_sorted_rows(keep_languages(docs, trained_model, codes[200:]))
        == rows[200 : len(codes)]
    )


def test_unlabelled_corpus_keeps_texts_with_letters(spark):
    rows = [
        (n, text, None, "a")
        for n, text in enumerate([ENGLISH, "язык", "12 + 34", "", None])
    ]
    docs = create_local_df(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )
    untrained_model = train_language_model(docs)
    assert collect_sorted_rows(keep_languages(docs, untrained_model)) == rows[:2]
    assert collect_sorted_rows(keep_languages(docs, untrained_model, ["en"])) == []


def test_extracts_body_text_declared_language_and_host(spark):
    html = """<HTML dir=ltr LANG='pt-BR'><script>a("</p>")</script><nav><a>menu</a></nav>
        <!-- <p>hidden --><p lang="en">bom&nbsp;dia</p><style>never closed"""
    pages = create_local_df(
        spark,
        [(1, "http://A.test/x", html), (2, None, None)],
        "page_id int, url string, html string",
    )
    first, second = collect_sorted_rows(extract_page_signals(pages))
    assert (first[1].split(), *first[2:]) == (["bom", "dia"], "pt", "a.test")
    assert second == (2, None, None, "")
