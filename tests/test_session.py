from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tillhouse.errors import DataError
from tillhouse.execution import collect_bounded, scratch_tables, stored
from tillhouse.session import new_shared_path, get_shared_folder


def cluster_session(conf):
    spark = Mock(conf=conf)
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_shared_path(spark).startswith("hdfs:///shared/tillhouse-")
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session({}))


def test_local_mode_falls_back_to_temp_checkpoint_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = cluster_session({})
    spark.sparkContext.master = "local[2]"
    folder = get_shared_folder(spark)
    assert folder.startswith(str(tmp_path))
    spark.sparkContext.setCheckpointDir.assert_called_with(folder)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(DataError):
        collect_bounded(spark.range(4), 3, "rows")


def test_scratch_tables_are_deleted_on_exit_and_stored_tables_persist(spark):
    with scratch_tables(spark) as write_scratch:
        scratch_df = write_scratch(spark.range(3))
        stored_df = stored(scratch_df)
    assert not any(
        Path(urlparse(file).path).exists() for file in scratch_df.inputFiles()
    )
    assert stored_df.count() == 3
