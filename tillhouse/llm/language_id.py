"""Language identification by Bayesian fusion of text, markup and URL signals.

    P(language | all) ~ P(text | language) P(declared | language) P(language | site)

The last two factors are estimated from the corpus, using grouped counts of text-only predictions.
An unreliable declaration, such as a template's ``lang="en"``, therefore gets little weight. Priors
are smoothed hierarchically: site towards registered domain, domain towards public suffix, and
suffix towards the corpus. The text likelihood dominates for long texts; the other signals
disambiguate short ones.
"""

from collections.abc import Collection

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import Materializer, create_local_df, scratch_tables, stored
from tillhouse.llm.corpus import deduplicate_by_id, exclude_documents
from tillhouse.llm.language_model import (
    UNDETERMINED,
    LanguageModel,
    language_code,
    compute_log_likelihoods,
)
from tillhouse.llm.urls import PUBLIC_SUFFIXES, normalize_host, url_host, with_domain
from tillhouse.operators.joins import lookup_join

MIN_CONFIDENCE = 0.5
# Weight of the parent level's prior, as a pseudo-count of documents.
PRIOR_DOCUMENTS = 10
# Prior probability that a declared language is correct, before updating on the corpus.
_DECLARED_LANG_ACCURACY = 0.9

_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]+)"""
_BOILERPLATE_PATTERN = r"(?is)<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"


def extract_page_signals(pages: DataFrame) -> DataFrame:
    """Extract text, declared language and host from raw pages (``page_id``, ``url``, ``html``)."""
    return pages.select(
        "page_id",
        F.regexp_replace("html", _BOILERPLATE_PATTERN, " ").alias("text"),
        F.regexp_extract("html", _HTML_LANG_PATTERN, 1).alias("declared"),
        url_host(F.col("url")).alias("host"),
    )


def extract_document_signals(docs: DataFrame) -> DataFrame:
    """Use an extracted document's ``lang`` as its declared language and ``source`` as its host."""
    return docs.selectExpr("doc_id", "text", "lang AS declared", "source AS host")


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    min_confidence: float = MIN_CONFIDENCE,
    public_suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Predict the language of each row from its ``text``, ``declared`` language tag and ``host``.

    Those three columns are replaced with ``language``, its posterior probability ``confidence``,
    and ``accepted``: whether it is a known language with at least ``min_confidence``. Other columns
    pass through unless their names collide with the output columns.

    Text that is null or has no letters is ``und`` with confidence 0. A missing or unknown
    declaration is ignored, rows without a host are grouped as one site, and ties are broken
    alphabetically. Returns one row per input row, including duplicates.
    """
    languages = F.lit(list(model.languages))
    other_cols = df.drop(
        "text", "declared", "host", "language", "confidence", "accepted"
    ).columns
    df = df.select(
        # Parquet cannot store an empty struct, so add a placeholder to the pass-through columns.
        F.struct(
            *(f"`{name}`" for name in other_cols), F.lit(0).alias("language")
        ).alias("item"),
        "text",
        F.array_position(languages, language_code(F.col("declared"))).alias("declared"),
        normalize_host(F.col("host")).alias("site"),
    )
    with scratch_tables(df.sparkSession) as materialize:
        # ``suggested`` and ``declared`` are 1-based indices into the model's languages.
        scored = compute_log_likelihoods(df, model).withColumn(
            "suggested", _argmax("likelihoods")
        )
        # Row ids are stable once materialised. As a salt, they spread even a hot site's duplicates.
        scored = materialize(
            scored.withColumn("number", F.monotonically_increasing_id())
        )
        corpus_priors, declared_log_probs = _estimate_corpus_priors(
            scored, len(model.languages)
        )
        site_priors = materialize(
            _estimate_site_priors(scored, corpus_priors, public_suffixes, materialize)
        )
        joined = lookup_join(scored, site_priors, ["site"], "number")
        joined = lookup_join(
            joined,
            declared_log_probs,
            ["declared"],
            "number",
            "left",
            len(corpus_priors),
        )

        # Exclude each row's own prediction from its site's counts to avoid double counting.
        prior = (
            f"on_site[i] - int(suggested = i + 1) + {PRIOR_DOCUMENTS} * inherited[i]"
        )
        fused = f"transform(likelihoods, (x, i) -> x + ln({prior}) + coalesce(if_declared[i], 0))"
        posterior = (
            "1 / aggregate(fused, 0D, (total, x) -> total + exp(x - array_max(fused)))"
        )
        predictions = joined.withColumn("fused", F.expr(fused)).select(
            "item",
            F.coalesce(
                F.element_at(languages, _argmax("fused")), F.lit(UNDETERMINED)
            ).alias("language"),
            F.expr(f"coalesce({posterior}, 0D) AS confidence"),
        )
        is_accepted = (F.col("language") != UNDETERMINED) & (
            F.col("confidence") >= min_confidence
        )
        predictions = predictions.withColumn(
            "item", F.col("item").withField("language", F.col("language"))
        )
        return stored(
            predictions.select("item.*", "confidence", is_accepted.alias("accepted"))
        )


def keep_languages(
    docs: DataFrame, model: LanguageModel, languages: Collection[str] | None = None
) -> DataFrame:
    """Filter to documents accepted as one of ``languages``, preserving all columns.

    Defaults to all of the model's languages. If it has none, as after training without labels, the
    default keeps any text that contains letters. Ids are deduplicated with ``deduplicate_by_id``.
    """
    docs = deduplicate_by_id(docs)
    if languages is None and model.languages == (UNDETERMINED,):
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_allowed = F.col("language").isin(
        list(model.languages if languages is None else languages)
    )
    predictions = identify_languages(extract_document_signals(docs), model)
    return exclude_documents(
        docs, predictions.filter(~(F.col("accepted") & is_allowed))
    )


def _argmax(scores_col: str) -> Column:
    return F.array_position(scores_col, F.array_max(scores_col)).cast("int")


def _estimate_corpus_priors(
    scored: DataFrame, num_langs: int
) -> tuple[list[float], DataFrame]:
    """Return the corpus-wide language priors and a lookup table of log P(declared | language)."""
    counts = np.zeros((num_langs, num_langs + 1))
    pair_counts = (
        scored.filter("suggested IS NOT NULL").groupBy("suggested", "declared").count()
    )
    for suggested, declared, count in pair_counts.collect():
        counts[suggested - 1, declared or 0] += count
    priors = (counts.sum(axis=1) + 1) / (counts.sum() + num_langs)

    expected = (
        _DECLARED_LANG_ACCURACY * np.eye(num_langs)
        + (1 - _DECLARED_LANG_ACCURACY) / num_langs
    )
    confusion = counts[:, 1:] + PRIOR_DOCUMENTS * expected
    log_probs = np.log(confusion / confusion.sum(axis=1, keepdims=True)).T.tolist()
    schema = "declared bigint, if_declared array<double>"
    return priors.tolist(), create_local_df(
        scored.sparkSession, enumerate(log_probs, 1), schema
    )


def _estimate_site_priors(
    scored: DataFrame,
    corpus_priors: list[float],
    public_suffixes: Collection[str],
    materialize: Materializer,
) -> DataFrame:
    """Return each site's counts by language and the prior inherited from its parent levels.

    Each level excludes the documents already counted at its child level.
    """
    site_counts = materialize(
        with_domain(scored.groupBy("site", "suggested").count(), public_suffixes)
    )
    count_exprs = [
        f"sum(IF(suggested = {i + 1}, count, 0))" for i in range(len(corpus_priors))
    ]

    def count_by_level(level: str, *parent_levels: str) -> DataFrame:
        return site_counts.groupBy(level, *parent_levels).agg(
            F.expr(f"array({', '.join(count_exprs)}) on_{level}")
        )

    def compute_inherited_prior(level: str, child_level: str) -> Column:
        sibling_counts = F.zip_with(
            f"on_{level}", f"on_{child_level}", lambda parent, child: parent - child
        )
        weights = F.zip_with(
            sibling_counts, "inherited", lambda n, prior: n + PRIOR_DOCUMENTS * prior
        )
        total = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
        return F.transform(weights, lambda weight: weight / total).alias("inherited")

    priors = count_by_level("suffix").withColumn("inherited", F.lit(corpus_priors))
    for level, child_level in (("suffix", "domain"), ("domain", "site")):
        joined = lookup_join(
            count_by_level(child_level, level),
            materialize(priors),
            [level],
            child_level,
        )
        priors = joined.select(
            child_level,
            f"on_{child_level}",
            compute_inherited_prior(level, child_level),
        )
    return priors
