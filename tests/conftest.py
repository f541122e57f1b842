import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import chains
from tests.support.compare import settings
from tillhouse.operators import joins
from tillhouse.session import start_session
from tillhouse.warehouse.star import Star, open_star


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = start_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_chain(tmp_path_factory: pytest.TempPathFactory) -> str:
    return chains.write_input_tables(
        tmp_path_factory.mktemp("tiny"), **chains.TINY_TABLES
    )


@pytest.fixture(scope="session")
def odd_chain(tmp_path_factory: pytest.TempPathFactory) -> str:
    return chains.write_input_tables(
        tmp_path_factory.mktemp("odd"), **chains.odd_tables()
    )


@pytest.fixture(scope="session")
def tied_chain(tmp_path_factory: pytest.TempPathFactory) -> str:
    return chains.write_input_tables(
        tmp_path_factory.mktemp("tied"), **chains.make_tables_with_ties()
    )


@pytest.fixture(scope="session")
def empty_chain(tmp_path_factory: pytest.TempPathFactory) -> str:
    return chains.write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_chain() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session", params=["odd_chain", "sample_chain"])
def chain(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def star(spark: SparkSession, chain: str) -> Star:
    """Return the star schema for ``chain``, with its store summary computed once for all tests."""
    star = open_star(spark, chain)
    star.keep_store_summary()
    return star


@pytest.fixture
def chain_of(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes the given input tables, using ``TINY_TABLES`` for the rest."""
    return lambda **overrides: chains.write_input_tables(
        tmp_path_factory.mktemp("in"), **chains.TINY_TABLES | overrides
    )


@pytest.fixture
def too_large_to_broadcast(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Disable broadcast joins and partition coalescing to force large-table query plans."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_conf):
        yield
