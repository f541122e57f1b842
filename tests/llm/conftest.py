import pyarrow.parquet as pq
import pytest

from tests.support.compare import settings
from tillhouse.operators import joins


@pytest.fixture(scope="session")
def sample_corpus(sample_chain: str) -> str:
    return sample_chain


@pytest.fixture(scope="session")
def sample_texts(sample_corpus: str) -> list[str]:
    return (
        pq.read_table(f"{sample_corpus}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture
def nothing_is_broadcast(spark, monkeypatch):
    """Disable broadcast joins to force the shuffle and salted joins used for large tables."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
