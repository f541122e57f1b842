"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes a session, the previous stage's output and the corpus directory. All stages except
the last preserve their input columns. Every stage drops rows with a null ``doc_id``, deduplicates
on ``doc_id`` and returns an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py CORPUS TARGET [--resume STOPPED_TARGET]
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import stored
from tillhouse.llm.corpus import DOCUMENTS
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.language_id import keep_languages
from tillhouse.llm.language_model import train_language_model
from tillhouse.llm.minhash import SimilarityConfig
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.queries import pack_documents
from tillhouse.llm.substring_dedup import remove_repeated_spans
from tillhouse.session import new_shared_path, start_session
from tillhouse.sources.files import Folder
from tillhouse.sources.inputs import read_input


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that match none of the corpus languages or contain no letters.

    The model is trained on the ``lang`` labels. If all are null, every text with letters is kept.
    """
    return keep_languages(docs, train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate byte-identical texts, keeping the lowest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID document per near-duplicate cluster. Texts without words are kept."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate spans of 50 or more words, keeping the first occurrence, and update ``n_chars``.

    Documents with all their words removed are dropped. Those with no removals are unchanged.
    """
    metadata = F.struct("*").dropFields("text").alias("others")
    deduped_df = remove_repeated_spans(
        docs.select("doc_id", "text", metadata), min_words=50
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("others.n_chars")
    )
    updated_columns = {"text": F.col("text"), "n_chars": n_chars}
    return deduped_df.filter("n_removed = 0 OR n_removed < n_words").select(
        *(
            updated_columns.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, splitting them into chunks where needed.

    Documents with no tokens appear in the output with no sequence assigned.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume_dir: str | None = None,
) -> DataFrame:
    """Run all stages on the corpus and return the final stage's output.

    Each stage is written as Parquet to ``<output_dir>/<stage>`` and read back for the next.
    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``. ``resume_dir`` is the
    output directory of an interrupted run on the same documents; the pipeline resumes after that
    run's last completed stage.
    """
    output_dir = output_dir or new_shared_path(spark)
    docs = read_input(spark, sf_dir, DOCUMENTS)
    pending_stages = STAGES
    for stage_number, (name, _) in enumerate(STAGES, start=1):
        if resume_dir and Folder(spark, resume_dir).exists(f"{name}/_SUCCESS"):
            docs = spark.read.parquet(f"{resume_dir}/{name}")
            pending_stages = STAGES[stage_number:]
    for name, stage in pending_stages:
        docs = stored(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("target", help="new folder for the table of each stage")
    parser.add_argument(
        "--resume", help="target of a stopped run, whose finished stages are used"
    )
    options = parser.parse_args()
    run(start_session(), options.corpus, options.target, options.resume)
