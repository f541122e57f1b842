"""The retail chain's input tables and their readers. Schemas are declared, never inferred.

An input directory contains one file or subdirectory per table, named ``<table>.<extension>``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.ordering import with_row_number
from tillhouse.sources.files import Folder
from tillhouse.sources.table import Table

REGION_COLUMNS = {
    "region": "string",
    "population": "bigint",
    "avg_income": "decimal(10,2)",
}
STORE_COLUMNS = {
    "store_id": "bigint",
    "city": "string",
    "region": "string",
    "opening_date": "date",
}
MEASURE_COLUMNS = {"revenue": "decimal(12,2)", "transactions": "int"}
STORE_DAY_COLUMNS = {"store_id": "bigint", "sale_date": "date", **MEASURE_COLUMNS}
VERSION_COLUMNS = {"update_id": "bigint", "batch_no": "int"}
LINE_COLUMNS = {"line_id": "bigint", "file_name": "string", "line": "string"}

# Sort key for row versions; higher values are newer.
VERSION_ORDER = ("batch_no", "update_id")

RAW_REGIONS = Table("input", "raw_regions", REGION_COLUMNS, ["region"])
RAW_STORES = Table("input", "raw_stores", STORE_COLUMNS, ["store_id"])
RAW_STORE_DAYS = Table(
    "input", "raw_store_days", STORE_DAY_COLUMNS, ["store_id", "sale_date"]
)

REGION_UPDATES = Table("input", "region_updates", VERSION_COLUMNS | REGION_COLUMNS)
STORE_UPDATES = Table("input", "store_updates", VERSION_COLUMNS | STORE_COLUMNS)
STORE_DAY_UPDATES = Table(
    "input",
    "store_day_updates",
    VERSION_COLUMNS | {"received_at": "timestamp"} | STORE_DAY_COLUMNS,
)

REGION_LINES = Table("input", "region_lines", LINE_COLUMNS, ["line_id"])
STORE_LINES = Table("input", "store_lines", LINE_COLUMNS, ["line_id"])
STORE_DAY_LINES = Table("input", "store_day_lines", LINE_COLUMNS, ["line_id"])

# Reader options by file extension, in lookup order.
_TYPED_FORMATS = {
    "parquet": {},
    "orc": {},
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}
_PLAIN_TEXT = "txt"


@dataclass(frozen=True)
class ChainTables:
    """A related set of region, store and daily sales DataFrames."""

    regions: DataFrame
    stores: DataFrame
    store_days: DataFrame


def read_initial_load(spark: SparkSession, source: str) -> ChainTables:
    """Read the three raw tables."""
    tables = (RAW_REGIONS, RAW_STORES, RAW_STORE_DAYS)
    return ChainTables(*(read_input(spark, source, table) for table in tables))


def read_deliveries(spark: SparkSession, source: str) -> ChainTables:
    """Read the three incremental update tables, whose rows have batch and sequence numbers."""
    tables = (REGION_UPDATES, STORE_UPDATES, STORE_DAY_UPDATES)
    return ChainTables(*(read_input(spark, source, table) for table in tables))


def read_input(spark: SparkSession, source: str, table: Table) -> DataFrame:
    """Read one table from Parquet, ORC, CSV or JSON, or an export from its plain text files."""
    folder = Folder(spark, source)
    extension = _find_extension(folder, table)
    path = folder / f"{table.name}.{extension}"
    if extension == _PLAIN_TEXT:
        return _with_line_ids(spark.read.text(path))
    return spark.read.load(path, extension, table.schema, **_TYPED_FORMATS[extension])


def stream_input(
    spark: SparkSession, source: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read one table as a file stream. Plain text lines get a null ``line_id`` when streamed."""
    folder = Folder(spark, source)
    extension = _find_extension(folder, table)
    # A glob pattern matches a single file as well as a directory.
    path = folder / f"{{{table.name}.{extension}}}"
    # By default Spark would ignore a file that arrives with a modification time a week old.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if extension == _PLAIN_TEXT:
        lines = reader.text(path).selectExpr(
            "NULL AS line_id", "_metadata.file_name", "value line"
        )
        return table.conform(lines)
    return reader.load(path, extension, table.schema, **_TYPED_FORMATS[extension])


def _find_extension(folder: Folder, table: Table) -> str:
    extensions = list(_TYPED_FORMATS)
    if table.columns == LINE_COLUMNS:
        extensions.append(_PLAIN_TEXT)
    for extension in extensions:
        if folder.exists(f"{table.name}.{extension}"):
            return extension
    raise FileNotFoundError(
        f"{folder.path} has no {table.name}.{{{','.join(extensions)}}}"
    )


def _with_line_ids(text: DataFrame) -> DataFrame:
    """Assign ``line_id`` in read order: by file, then split, then position within the split."""
    lines = text.select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    numbered = with_row_number(
        lines, ["file_path", "file_block_start", "place"], "line_id"
    )
    return numbered.select(*LINE_COLUMNS)
