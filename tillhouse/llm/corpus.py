"""Corpus table definitions, and helpers to deduplicate and filter rows by id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import selective_join
from tillhouse.sources.table import Table

DOCUMENTS = Table(
    "input",
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table(
    "input", "labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"}
)
PAGES = Table(
    "input", "pages", {"page_id": "bigint", "url": "string", "html": "string"}
)
FILES = Table(
    "input", "files", {"doc_id": "bigint", "path": "string", "text": "string"}
)
EMBEDDINGS = Table(
    "input", "embeddings", {"vec_id": "bigint", "embedding": "array<double>"}
)


def deduplicate_by_id(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep one row per id, treating the rest as redeliveries.

    If rows with the same id differ, the choice is deterministic. Only the ids are shuffled unless
    there are duplicates.
    """
    df = df.filter(F.col(id_col).isNotNull())
    if df.select(id_col).groupBy(id_col).count().filter("count > 1").isEmpty():
        return df
    packed = df.select(id_col, F.struct("*").alias("row"))
    return (
        packed.groupBy(id_col)
        .agg(F.max_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded``, with the same schema."""
    excluded_ids = excluded.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType))
    return selective_join(docs, excluded_ids, ["doc_id"], "left_anti").to(docs.schema)
