import random

import pytest

import corpus_pipeline
from tests.llm.support import with_conflicting_columns
from tests.support.compare import collect_sorted_rows
from tillhouse.execution import create_local_df
from tillhouse.llm.corpus import DOCUMENTS


def generate_synthetic_text(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` random words in a synthetic language."""
    return " ".join(
        "".join(rng.choices(["ka", "lo", "mi", "ne", "ru", "sa"], k=3))
        for _ in range(n_words)
    )


def create_documents_df(spark, texts):
    rows = [
        (doc_id, text, "xx" if doc_id in (1, 5, 7) else None, None, text and len(text))
        for doc_id, text in texts.items()
    ]
    return create_local_df(spark, rows, DOCUMENTS.schema)


def test_each_stage_removes_expected_content_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(3)
    original, passage, quote, unique_text, clean_text = (
        generate_synthetic_text(rng, n) for n in (300, 60, 49, 200, 3000)
    )
    texts = {
        0: "это совсем другой язык",
        1: original,
        2: None,
        3: original,
        4: f"{original} kalomi",
        5: f"{generate_synthetic_text(rng, 200)}\n{passage} {quote}",
        6: f"{unique_text}\n{passage}",
        7: f"{clean_text}\n\n{quote}",
        8: passage,
        None: clean_text,
    }
    docs = create_documents_df(spark, texts)
    docs.union(docs).write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")

    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs.dtypes for stage_df in stage_outputs)
    ids = [
        [row[0] for row in collect_sorted_rows(stage_df)] for stage_df in stage_outputs
    ]
    assert ids == [
        [1, 3, 4, 5, 6, 7, 8],
        [1, 4, 5, 6, 7, 8],
        [1, 5, 6, 7, 8],
        [1, 5, 6, 7],
    ]
    expected = {1: original, 5: texts[5], 6: unique_text, 7: texts[7]}
    assert collect_sorted_rows(stage_outputs[-1]) == collect_sorted_rows(
        create_documents_df(spark, expected)
    )
    assert {
        row.doc_id for row in packed_df.filter("bin_id IS NOT NULL").collect()
    } == set(expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_conflicting_columns_and_empty_input(spark, name, stage):
    docs = with_conflicting_columns(
        create_documents_df(spark, {1: generate_synthetic_text(random.Random(1), 80)})
    )
    result = stage(spark, docs, "")
    empty_result = stage(spark, docs.limit(0), "")
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes
    assert (
        result.count() == 1
        if name == "packing"
        else collect_sorted_rows(result) == collect_sorted_rows(docs)
    )


def test_interrupted_run_resumes_after_last_completed_stage(spark, tmp_path):
    rng = random.Random(5)
    docs = create_documents_df(
        spark, {n: generate_synthetic_text(rng, 80) for n in range(3)}
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.filter("doc_id > 0").write.parquet(f"{tmp_path}/stopped/near_dedup")
    (tmp_path / "stopped/substring_dedup/_temporary").mkdir(parents=True)

    packed_df = corpus_pipeline.run(
        spark, str(tmp_path), f"{tmp_path}/new", f"{tmp_path}/stopped"
    )
    assert collect_sorted_rows(packed_df, "doc_id") == [(1,), (2,)]
    assert {stage.name for stage in (tmp_path / "new").iterdir()} == {
        "substring_dedup",
        "packing",
    }
