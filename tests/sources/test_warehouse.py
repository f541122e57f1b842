from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from tests.support.compare import collect_sorted_rows
from tillhouse.errors import ConcurrentWriteError
from tillhouse.execution import create_local_df
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse

UNPARTITIONED_TABLE = Table("test", "flat", {"v": "int", "part": "int"})
PARTITIONED_TABLE = Table(
    "test", "parted", {"v": "int", "part": "int"}, partition_by="part"
)


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, UNPARTITIONED_TABLE.schema)


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Warehouse(spark, str(tmp_path / "ware house"))


def test_tables_and_metadata_are_published_atomically(reopen, rows):
    writer = reopen()
    writer.replace(UNPARTITIONED_TABLE, rows((1, 1)))
    writer.replace(PARTITIONED_TABLE, rows((2, 1)))
    writer.notes_on(UNPARTITIONED_TABLE)["step"] = 1
    assert collect_sorted_rows(writer.read(UNPARTITIONED_TABLE)) == [(1, 1)]
    assert (
        UNPARTITIONED_TABLE not in reopen()
        and collect_sorted_rows(reopen().read(PARTITIONED_TABLE)) == []
    )
    writer.publish()
    assert collect_sorted_rows(reopen().read("parted")) == [(2, 1)]
    assert reopen().notes_on(UNPARTITIONED_TABLE) == {"step": 1}


def test_overwriting_table_from_itself_preserves_reader_snapshot(reopen, rows):
    warehouse = reopen()
    warehouse.replace(UNPARTITIONED_TABLE, rows((1, 1)))
    snapshot_df = warehouse.read(UNPARTITIONED_TABLE)
    warehouse.replace(UNPARTITIONED_TABLE, snapshot_df.selectExpr("v + 1 AS v", "part"))
    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(warehouse.read(UNPARTITIONED_TABLE)),
    ) == ([(1, 1)], [(2, 1)])


def test_partition_overwrite_supersedes_only_written_partitions(reopen, rows, tmp_path):
    warehouse = reopen()
    warehouse.replace(PARTITIONED_TABLE, rows((1, 1), (2, 2)))
    assert collect_sorted_rows(warehouse.append(PARTITIONED_TABLE, rows((3, 2)))) == [
        (3, 2)
    ]
    warehouse.replace_partitions(PARTITIONED_TABLE, rows((4, 2), (5, 3)))
    warehouse.publish()
    assert collect_sorted_rows(reopen().read(PARTITIONED_TABLE)) == [
        (1, 1),
        (4, 2),
        (5, 3),
    ]
    assert reopen().partitions(PARTITIONED_TABLE) == ["1", "2", "3"]

    current_files = {
        Path(unquote(urlparse(uri).path))
        for uri in reopen().read(PARTITIONED_TABLE).inputFiles()
    }
    folders = map(Path, reopen().superseded_folders())
    superseded_files = {
        file for folder in folders for file in folder.rglob("*.parquet")
    }
    assert superseded_files == set(tmp_path.rglob("*.parquet")) - current_files != set()


def test_partition_is_compacted_when_appends_exceed_folder_limit(
    reopen, rows, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.warehouse.MAX_PARTITION_FOLDERS", 2)
    warehouse = reopen()
    warehouse.append(PARTITIONED_TABLE, rows((0, 9)))
    for value in range(1, 4):
        assert collect_sorted_rows(
            warehouse.append(PARTITIONED_TABLE, rows((value, 1)))
        ) == [(value, 1)]
    assert collect_sorted_rows(warehouse.read(PARTITIONED_TABLE)) == [
        (0, 9),
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert len(warehouse.read(PARTITIONED_TABLE).inputFiles()) == 2


def test_concurrent_write_is_rejected(reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.publish()
    with pytest.raises(ConcurrentWriteError):
        second_writer.publish()
