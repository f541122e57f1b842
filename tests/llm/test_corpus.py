import pytest

from tests.llm.support import with_conflicting_columns
from tests.support.compare import collect_sorted_rows, count_shuffle_rows
from tillhouse.llm.corpus import exclude_documents
from tillhouse.operators import joins

pytestmark = pytest.mark.usefixtures("nothing_is_broadcast")


@pytest.fixture
def docs(spark):
    return spark.range(5000).selectExpr("string(id) AS text", "int(id) AS doc_id")


@pytest.fixture
def dropped(spark):
    return spark.range(0, 5000, 100).toDF("doc_id")


def test_shuffles_only_excluded_documents(docs, dropped):
    docs = with_conflicting_columns(docs).selectExpr("*", "1 AS `with.dot`")
    filtered_df = exclude_documents(docs, dropped)
    assert filtered_df.dtypes == docs.dtypes
    assert count_shuffle_rows(filtered_df) <= 3 * 50
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (n,) for n in range(5000) if n % 100
    ]


def test_table_bucketed_by_id_is_not_shuffled_for_large_exclusion_lists(
    spark, docs, dropped, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "FILTERED_KEYS", 0)
    docs.write.bucketBy(8, "doc_id").saveAsTable(
        "bucketed_documents", path=str(tmp_path)
    )
    try:
        filtered_df = exclude_documents(spark.table("bucketed_documents"), dropped)
        assert (count_shuffle_rows(filtered_df), filtered_df.count()) == (50, 4950)
    finally:
        spark.sql("DROP TABLE bucketed_documents")
