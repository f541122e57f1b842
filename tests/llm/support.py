"""Small test corpora and naive reference implementations. All texts are synthetic."""

import random
import re
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "  two  Words ",
    "no\xa0break\u2003and\x1cother\x85spaces",
    "nul\x00inside \x00 \x00\x00",
    "İstanbul ÉCOLE école Straße ΣΑΣ",
    "日本語のテキスト 🧬🙂 ▁marker ﬁ①\ufffd",
    "<s> </s><unk> <0x41> a<|endoftext|> b <|endoftext|><|endoftext",
    "it's I'LL we've 12345 3.14\r\n\r\n\tindented   \n",
]

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = """
    count row hash digest content keep_id kept dropped_id others spans pieces start n_words
    star half set_digest n_tokens cluster pool site item language confidence likelihoods suggested
    page fit rule verdict directory license shard block score n_removed _salt _word _bits
""".split()


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create documents with IDs from 0, repartitioned so results cannot rely on input order."""
    return create_local_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def generate_random_text(
    rng: random.Random, n_words: int, vocab_size: int = 100_000
) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = generate_random_text(rng, rng.choice([0, 1, 1, 2]))
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def expected_removed_positions(
    texts: list[str | None], window_size: int
) -> list[set[int]]:
    seen, removed = set(), []
    for words in map(words_of, texts):
        removed.append(set())
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed[-1].update(range(start, start + window_size))
            seen.add(window)
    return removed


def shingle_set(text: str | None, size: int) -> set[tuple]:
    words = words_of(folded(text))
    starts = range(max(len(words) - size, 0) + 1) if words else []
    return {tuple(words[start : start + size]) for start in starts}


def expected_components(nodes, edges) -> dict[int, int]:
    components = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((components[src], components[dst]))
        if low != high:
            components = {
                node: low if root == high else root for node, root in components.items()
            }
    return components


def expected_near_duplicates(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = [shingle_set(text, shingle_size) for text in texts]
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    components = expected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in components.items()
    ]
