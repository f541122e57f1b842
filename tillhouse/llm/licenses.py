"""License detection using TF-IDF cosine similarity to templates, with directory inheritance.

Only DataFrame functions are used. A single scan of the full texts extracts the candidate *passages*
that may declare a license, and only those are shuffled. Their sparse unigram and bigram vectors are
joined to the template vectors on the term. A term's weight decreases with the number of licenses
whose templates contain it, so names and versions drive the match rather than shared boilerplate.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import Materializer, scratch_tables, stored
from tillhouse.llm.corpus import deduplicate_by_id
from tillhouse.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    create_standard_templates,
)
from tillhouse.operators.joins import lookup_join

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w.-]+|\.(txt|md|rst|lesser|lib))?\z"
)
# A paragraph must contain at least one of these keywords to count as part of a license notice.
_LEGAL_KEYWORDS = (
    "cc by",
    "cc-by",
    "cc0",
    "copyright",
    "creative commons",
    "free software",
    "licen",
    "permission",
    "public domain",
    "redistribut",
    "rights reserved",
)
# Lines with no letter or digit, such as empty comment lines, end a paragraph.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}]*\n"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.6
) -> DataFrame:
    """Detect the license of each file (``doc_id``, ``path``, ``text``).

    A license declared anywhere in the file's own text takes precedence. Otherwise the file inherits
    from the license files (LICENSE, COPYING, etc.) in the nearest ancestor directory that has any.
    Multiple licenses in that directory are joined with AND, and a license file that matches no
    template is ``NOASSERTION``. Paths from different repositories must be prefixed with the
    repository name.

    ``templates`` has ``license`` and ``text`` and defaults to ``create_standard_templates``.
    Returns ``doc_id``, ``path``, ``license``, the cosine ``similarity``, ``origin`` (own or
    inherited) and ``stated_in`` (the id of the declaring file). The last four are null if no
    license is found.

    A header is any number of consecutive paragraphs with legal keywords. A match on the full header
    takes precedence, because a subset of its clauses may match a different license. Otherwise its
    most similar paragraph or line is used. If a file has multiple headers, the one with the most
    similar passage is used.

    A license with no template may be misclassified as a closely related one, at a lower similarity.
    A bare "all rights reserved" ranks below any license in the same file. Ties are broken by
    license name. A null text declares no license, and a null path inherits none. Ids are handled by
    ``deduplicate_by_id``, other columns are ignored, and empty input returns an empty result.
    """
    spark = files.sparkSession
    templates = create_standard_templates(spark) if templates is None else templates
    files = deduplicate_by_id(files.select("doc_id", "path", "text"))
    with scratch_tables(spark) as materialize:
        scanned_files = materialize(_with_passages(files))
        template_weights = materialize(_compute_template_weights(templates))
        matches = _find_best_matches(scanned_files, template_weights, min_similarity)
        own_licenses = materialize(
            scanned_files.drop("passages")
            .join(matches, "doc_id", "left")
            .withColumn(
                "license", F.coalesce("license", F.when(F.col("governs"), UNRECOGNISED))
            )
        )
        own_finding_expr = (
            "struct(license, similarity, 'own' AS origin, doc_id AS stated_in)"
        )
        return stored(
            lookup_join(
                own_licenses,
                materialize(_resolve_inherited_licenses(own_licenses, materialize)),
                ["directory"],
                "doc_id",
                "left",
            )
            .selectExpr(
                "doc_id",
                "path",
                f"IF(license IS NULL, inherited, {own_finding_expr}) AS finding",
            )
            .select("doc_id", "path", "finding.*")
        )


def _with_passages(files: DataFrame) -> DataFrame:
    """Replace each text with its header passages, plus the full text for license files."""
    header_passages = F.flatten(F.transform("headers", _extract_passages))
    full_text_passage = _passage_struct(F.lit(-1), True, F.col("text"))
    passages = F.array_compact(
        F.array_append(header_passages, F.when(F.col("governs"), full_text_passage))
    )
    path_segments = F.filter(
        F.split("path", "/"), lambda segment: ~segment.isin("", ".")
    )
    headers = F.when(
        F.col("governs") | _has_legal_keywords(F.col("text")),
        _extract_headers(F.col("text")),
    )
    return (
        files.select(
            "doc_id",
            "path",
            path_segments.alias("steps"),
            F.lower("text").alias("text"),
        )
        .withColumn(
            "governs", F.try_element_at("steps", F.lit(-1)).rlike(_LICENSE_FILE_PATTERN)
        )
        .withColumn("headers", headers)
        .select(
            "doc_id",
            "path",
            "governs",
            F.expr(
                "array_join(slice(steps, 1, greatest(size(steps) - 1, 0)), '/') AS directory"
            ),
            passages.alias("passages"),
        )
    )


def _extract_headers(text: Column) -> Column:
    """Return the distinct runs of consecutive paragraphs that contain legal keywords."""
    paragraphs = F.split(text, _PARAGRAPH_BREAK_PATTERN)
    masked = F.transform(
        paragraphs,
        lambda paragraph: F.when(_has_legal_keywords(paragraph), paragraph).otherwise(
            ""
        ),
    )
    # Paragraphs contain no blank lines, so consecutive blank lines always mark a masked paragraph.
    return F.array_distinct(
        F.filter(F.split(F.array_join(masked, "\n\n"), r"\n{4,}"), _has_legal_keywords)
    )


def _extract_passages(header: Column, number: Column) -> Column:
    """Return the full header, its paragraphs, and its lines that contain legal keywords."""
    header = F.btrim(header, F.lit("\n"))
    full_texts = F.array_distinct(F.array(header, _extract_legal_span(header)))
    paragraphs = F.split(header, "\n\n")
    lines = F.filter(F.split(header, "\n"), _has_legal_keywords)
    fragments = F.concat(
        paragraphs, F.transform(paragraphs, _extract_legal_span), lines
    )
    return F.concat(
        F.transform(full_texts, lambda text: _passage_struct(number, True, text)),
        F.transform(
            F.array_except(fragments, full_texts),
            lambda text: _passage_struct(number, False, text),
        ),
    )


def _passage_struct(header: Column, is_whole: bool, text: Column) -> Column:
    return F.struct(
        header.alias("header"), F.lit(is_whole).alias("whole"), text.alias("text")
    )


def _extract_legal_span(text: Column) -> Column:
    """Return the span from the first to the last line with legal keywords, dropping nearby code."""
    lines = F.split(text, "\n")
    has_keyword = F.transform(lines, _has_legal_keywords)
    first_pos = F.array_position(has_keyword, True)
    last_pos_from_end = F.array_position(F.reverse(has_keyword), True)
    return F.array_join(
        F.slice(lines, first_pos, F.size(lines) - last_pos_from_end - first_pos + 2),
        "\n",
    )


def _has_legal_keywords(text: Column) -> Column:
    return reduce(or_, map(text.contains, _LEGAL_KEYWORDS))


def _compute_term_frequencies(texts: DataFrame, *key_cols: str) -> DataFrame:
    """Compute log-scaled unigram and bigram frequencies for lowercase texts.

    Years are removed, and versions such as 2.0 are normalized to 2.
    """
    normalized = F.replace("text", F.lit("licenc"), F.lit("licens"))
    cleaned = F.regexp_replace(normalized, r"\d{4}|\.0\b", " ")
    words = F.regexp_extract_all(cleaned, F.lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)
    bigrams_expr = "transform(words, (word, i) -> word || ' ' || get(words, i + 1))"
    return (
        texts.select(*key_cols, words.alias("words"))
        .selectExpr(*key_cols, f"explode(concat(words, {bigrams_expr})) AS term")
        .filter("term IS NOT NULL")
        .groupBy(*key_cols, "term")
        .agg((1 + F.log(F.count("*"))).alias("tf"))
    )


def _compute_template_weights(templates: DataFrame) -> DataFrame:
    """Return each term's ``idf`` and its ``postings`` in the L2-normalized template vectors."""
    templates = templates.dropna(subset=["license", "text"])
    templates = templates.selectExpr(
        "license", "xxhash64(text) AS wording", "lower(text) AS text"
    )
    term_freqs = _compute_term_frequencies(templates.distinct(), "license", "wording")
    n_licenses = templates.select("license").distinct().count()
    idf = term_freqs.groupBy("term").agg(
        F.expr(f"1 + ln({n_licenses} / count(DISTINCT license)) AS idf")
    )
    vectors = term_freqs.join(idf, "term").withColumn("weight", F.expr("tf * idf"))
    norms = vectors.groupBy("license", "wording").agg(
        F.expr("sqrt(sum(weight * weight)) AS norm")
    )
    return (
        vectors.join(norms, ["license", "wording"])
        .groupBy("term", "idf")
        .agg(
            F.expr(
                "collect_list(struct(license, wording, weight / norm AS unit)) AS postings"
            )
        )
    )


def _find_best_matches(
    scanned_files: DataFrame, template_weights: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best ``license`` and ``similarity`` for each file that matches a template.

    Out-of-vocabulary terms get the minimum IDF, so a copyright holder's name has little effect on
    the similarity.
    """
    passages = scanned_files.selectExpr(
        "doc_id", "posexplode(passages) AS (passage, found)"
    )
    passages = passages.select("doc_id", "passage", "found.*")
    key_cols = ("doc_id", "passage", "header", "whole")
    # Every grouping below includes doc_id, so all reuse this one shuffle, done before exploding terms.
    term_freqs = _compute_term_frequencies(passages.repartition("doc_id"), *key_cols)
    vectors = lookup_join(
        term_freqs, template_weights, ["term"], "doc_id", "left"
    ).selectExpr(*key_cols, "postings", "tf * coalesce(idf, 1) AS weight")
    # An extra posting with a null license yields the passage's squared norm.
    self_posting_expr = "struct(string(NULL) AS license, 0L AS wording, weight AS unit)"
    norm_expr = "sqrt(max(IF(license IS NULL, product, NULL)) OVER (PARTITION BY doc_id, passage))"
    is_rights_reserved = f"license = '{ALL_RIGHTS_RESERVED}'"
    header_sort_key = f"struct({is_rights_reserved}, -as_whole, -similarity, license)"
    file_sort_key = f"struct({is_rights_reserved}, -similarity, license)"
    return (
        vectors.selectExpr(
            "*", f"inline(array_append(nvl(postings, array()), {self_posting_expr}))"
        )
        .groupBy(*key_cols, "license", "wording")
        .agg(F.expr("sum(weight * unit) AS product"))
        .withColumn("similarity", F.expr(f"round(product / {norm_expr}, 9)"))
        .filter("license IS NOT NULL")
        .filter(F.col("similarity") >= min_similarity)
        .groupBy("doc_id", "header", "license")
        .agg(
            F.expr("max(similarity) AS similarity"),
            F.expr("max(IF(whole, similarity, 0)) AS as_whole"),
        )
        .groupBy("doc_id", "header")
        .agg(F.expr(f"min_by(struct(license, similarity), {header_sort_key}) AS best"))
        .select("doc_id", "best.*")
        .groupBy("doc_id")
        .agg(F.expr(f"min_by(struct(license, similarity), {file_sort_key}) AS best"))
        .select("doc_id", "best.*")
    )


def _resolve_inherited_licenses(
    files: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the ``inherited`` license of each ``directory`` from its nearest licensed ancestor."""
    finding_expr = (
        "struct(array_join(array_sort(collect_set(license)), ' AND ') AS license,"
        " min(similarity) AS similarity, 'inherited' AS origin, min(doc_id) AS stated_in)"
    )
    licensed_dirs = files.filter("governs").groupBy(
        F.col("directory").alias("ancestor")
    )
    licensed_dirs = materialize(licensed_dirs.agg(F.expr(f"{finding_expr} AS finding")))
    prefixes_expr = (
        "transform(sequence(0, size(steps)), n -> array_join(slice(steps, 1, n), '/'))"
    )
    ancestors = (
        files.select("directory")
        .dropna()
        .distinct()
        .withColumn("steps", F.split("directory", "/"))
        .selectExpr("directory", f"posexplode({prefixes_expr}) AS (depth, ancestor)")
    )
    return (
        lookup_join(ancestors, licensed_dirs, ["ancestor"], "directory")
        .groupBy("directory")
        .agg(F.max_by("finding", "depth").alias("inherited"))
    )
