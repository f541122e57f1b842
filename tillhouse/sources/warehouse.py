"""A directory of Parquet tables with atomic multi-table commits.

Overwriting Parquet in place loses the table if the job fails mid-write. So every write goes to a
new directory, and a small JSON manifest, the *release*, lists the current directories::

    fact/fact_sales/write=20250126T060000-3f9c51d2/sales_month=2025-01-01/part-....parquet
    _releases/0000000007.json

Changes are invisible to readers until :meth:`Warehouse.publish` commits them atomically. Nothing
is ever deleted; :meth:`Warehouse.superseded_folders` lists what a retention job may expire. Each
warehouse supports a single writer at a time.
"""

import hashlib
import json
import logging
import uuid
import warnings
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import ConcurrentWriteError, StaleTableWarning
from tillhouse.execution import run_concurrently, create_local_df
from tillhouse.session import new_shared_path
from tillhouse.sources.files import Folder
from tillhouse.sources.table import Table

log = logging.getLogger(__name__)

MAX_PARTITION_FOLDERS = 50
_RELEASES = "_releases"
_INPUTS = "inputs"


class Warehouse:
    """The latest release at ``location``, plus any later writes made through this instance.

    Without a location, it starts empty in a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, location or new_shared_path(spark))
        manifest = {"release": 0, "tables": {}, "folders": {}, "notes": {}}
        if releases := self.folder.children(_RELEASES):
            manifest = json.loads(self.folder.read_text(f"{_RELEASES}/{releases[-1]}"))
        self.release: int = manifest["release"]
        self.tables = {
            name: Table(**fields) for name, fields in manifest["tables"].items()
        }
        self._notes: dict[str, dict[str, Any]] = manifest["notes"]
        self._folders: dict[str, list[str]] = manifest["folders"]

    def __contains__(self, table: Table) -> bool:
        return table.name in self.tables

    def read(self, table: Table | str, may_be_stale: bool = False) -> DataFrame:
        """Return a table's current snapshot. A declared table that was never written is empty.

        Unless ``may_be_stale`` is set, warn if its inputs changed since it was built, e.g. mid-load.
        """
        if isinstance(table, str):
            table = self.tables[table]
        if not may_be_stale and (changed := self.changed_inputs(table)):
            message = f"{table.name} is behind {' and '.join(changed)}; run the job that writes it."
            warnings.warn(message, StaleTableWarning, stacklevel=2)
        return self._read(table, self._folders.get(table.name, []))

    def record_inputs(self, table: Table, inputs: Iterable[Table]) -> None:
        """Record the current fingerprints of the upstream tables that a table was built from."""
        self.notes_on(table)[_INPUTS] = {
            upstream.name: self.stamp(upstream) for upstream in inputs
        }

    def changed_inputs(self, table: Table) -> list[str] | None:
        """List the inputs written since the table was built, or None if there is no record."""
        if (inputs := self._notes.get(table.name, {}).get(_INPUTS)) is None:
            return None
        return [
            name
            for name, fingerprint in inputs.items()
            if fingerprint != self.stamp(name)
        ]

    def notes_on(self, table: Table | str) -> dict[str, Any]:
        """Return a table's mutable metadata, e.g. load progress. Changes are published with it."""
        return self._notes.setdefault(_table_name(table), {})

    def partitions(self, table: Table) -> list[str]:
        """List a table's stored partition values in sorted order."""
        return sorted(
            {_partition_value(folder) for folder in self._folders.get(table.name, [])}
        )

    def stamp(self, table: Table | str, partition: str | None = None) -> str:
        """Return a fingerprint that changes whenever the table, or given partition, is written."""
        folders = self._folders.get(_table_name(table), [])
        matching = [
            folder
            for folder in folders
            if partition in (None, _partition_value(folder))
        ]
        return hashlib.sha256(" ".join(matching).encode()).hexdigest()[:16]

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``."""
        self._folders[table.name] = self._write(table, rows)

    def replace_partitions(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving the others untouched."""
        written = self._write(table, rows)
        replaced = {_partition_value(folder) for folder in written}
        existing = self._folders.get(table.name, [])
        retained = [
            folder for folder in existing if _partition_value(folder) not in replaced
        ]
        self._folders[table.name] = retained + written

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a partitioned table and return them as stored.

        A partition that exceeds ``MAX_PARTITION_FOLDERS`` is compacted into one directory, so that
        a long-running stream does not slow down.
        """
        written = self._write(table, rows)
        self._folders[table.name] = self._folders.get(table.name, []) + written
        folder_counts = Counter(map(_partition_value, self._folders[table.name]))
        if fragmented := [
            value for value, n in folder_counts.items() if n > MAX_PARTITION_FOLDERS
        ]:
            rows_to_compact = self.read(table).filter(
                F.col(table.partition_by).isin(fragmented)
            )
            self.replace_partitions(table, in_even_files(table, rows_to_compact))
        return self._read(table, written)

    def drop(self, table: Table) -> None:
        """Remove a table and its metadata from the next release."""
        for entries in (self.tables, self._folders, self._notes):
            entries.pop(table.name, None)

    def replace_results(
        self, layer: str, results: Mapping[str, Callable[[], DataFrame]]
    ) -> None:
        """Compute independent results concurrently, each overwriting the table of the same name."""

        def write_result(name: str) -> None:
            df = results[name]()
            self.replace(Table.shaped_like(layer, name, df), df)

        run_concurrently(self.spark, *(partial(write_result, name) for name in results))

    def start_over(self) -> None:
        """Remove all current tables and their metadata from the next release."""
        self.tables, self._folders, self._notes = {}, {}, {}

    def publish(self) -> None:
        """Atomically commit all pending writes and metadata as a new release."""
        version = self.release + 1
        manifest = {
            "release": version,
            "tables": {name: asdict(table) for name, table in self.tables.items()},
            "folders": self._folders,
            "notes": self._notes,
        }
        if not self.folder.create(
            f"{_RELEASES}/{version:010}.json", json.dumps(manifest).encode()
        ):
            raise ConcurrentWriteError(
                f"Release {version} of {self.folder.path} exists already."
            )
        self.release = version
        log.info("Published release %d of %s.", version, self.folder.path)

    def superseded_folders(self) -> list[str]:
        """List the data directories that this release does not reference.

        They may belong to earlier releases, interrupted runs or a write still in progress.
        """
        referenced = {
            f"{_table_path(self.tables[name])}/{folder}"
            for name, folders in self._folders.items()
            for folder in folders
        }
        referenced_parents = {path.rpartition("/")[0] for path in referenced}

        def listdir(paths: Iterable[str]) -> set[str]:
            return {
                f"{path}/{child}"
                for path in paths
                for child in self.folder.children(path)
            }

        writes = {
            path
            for path in listdir(listdir(self.folder.children(".")))
            if "/write=" in path
        }
        folders = (writes - referenced_parents) | listdir(writes & referenced_parents)
        return [self.folder / path for path in sorted(folders - referenced)]

    def create_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def _read(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], table.schema)
        base_path = self.folder / _table_path(table)
        reader = self.spark.read.schema(table.schema).option("basePath", base_path)
        return table.conform(
            reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
        )

    def _write(self, table: Table, rows: DataFrame) -> list[str]:
        write_dir = f"write={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        path = f"{_table_path(table)}/{write_dir}"
        table.conform(rows).write.parquet(
            self.folder / path, partitionBy=table.partition_by
        )
        log.info("Wrote %s.", path)
        self.tables[table.name] = table
        if table.partition_by is None:
            return [write_dir]
        return [f"{write_dir}/{partition}" for partition in self.folder.children(path)]


def in_even_files(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance by the partition column to write evenly sized files instead of many small ones."""
    return rows.hint("rebalance", table.partition_by)


def publish_table(table: Table, rows: DataFrame, location: str | None) -> DataFrame:
    """Overwrite and publish one table at ``location``, and return its rows as stored."""
    warehouse = Warehouse(rows.sparkSession, location)
    warehouse.replace(table, rows)
    warehouse.publish()
    return warehouse.read(table)


def _table_name(table: Table | str) -> str:
    return table if isinstance(table, str) else table.name


def _table_path(table: Table) -> str:
    return f"{table.layer}/{table.name}"


def _partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
