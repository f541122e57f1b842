"""Load text exports into typed staging tables.

Every non-header line is written either to the staging table or to a reject table with a
``status``. The status is the first match among ``malformed``, ``missing``, ``type``,
``negative``, ``orphan`` (its region or store was not accepted) and ``duplicate`` (an earlier
accepted line has the same key).
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import rules
from tillhouse.execution import scratch_tables
from tillhouse.operators.delimited import parse_delimited_lines
from tillhouse.operators.joins import lookup_join
from tillhouse.sources import inputs
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse

REJECTED_LINE_COLUMNS = inputs.LINE_COLUMNS | {"status": "string"}


@dataclass(frozen=True)
class Export:
    """A text export: its raw lines, header, typed schema and the parent export it references."""

    name: str
    lines: Table
    header: str
    typed: Table
    parent: "Export | None" = None

    @property
    def staged(self) -> Table:
        columns = {"line_id": "bigint", **self.typed.columns}
        return Table("staging", f"staged_{self.name}", columns, self.typed.key)

    @property
    def refused(self) -> Table:
        return Table(
            "staging", f"refused_{self.lines.name}", REJECTED_LINE_COLUMNS, ["line_id"]
        )

    def split(self, lines: DataFrame) -> DataFrame:
        """Parse lines into typed columns, recording any row-level validation error in ``fault``."""
        measures = [
            name for name in self.typed.columns if name in inputs.MEASURE_COLUMNS
        ]
        return parse_delimited_lines(
            lines, self.header, self.typed.columns, rules.MAX_NAME_LENGTH, measures
        )


REGION_EXPORT = Export(
    "regions", inputs.REGION_LINES, "region,population,avg_income", inputs.RAW_REGIONS
)
STORE_EXPORT = Export(
    "stores",
    inputs.STORE_LINES,
    "store_id,city,region,opening_date",
    inputs.RAW_STORES,
    parent=REGION_EXPORT,
)
STORE_DAY_EXPORT = Export(
    "store_days",
    inputs.STORE_DAY_LINES,
    "store_id,date,revenue,transactions",
    inputs.RAW_STORE_DAYS,
    parent=STORE_EXPORT,
)


def staging_load_regions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the region export and return each line's status, with its values if accepted."""
    return _stage_and_report(Warehouse(spark, target), source, REGION_EXPORT)


def staging_load_stores(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the region and store exports and return each store line's status and values."""
    return _stage_and_report(Warehouse(spark, target), source, STORE_EXPORT)


def staging_load_store_days(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the daily sales export after its parents and return each line's status and values."""
    return _stage_and_report(Warehouse(spark, target), source, STORE_DAY_EXPORT)


def stage_with_parents(warehouse: Warehouse, source: str, export: Export) -> None:
    """Stage an export from the input folder, recursively staging its parents first."""
    if export.parent:
        stage_with_parents(warehouse, source, export.parent)
    stage_lines(
        warehouse, export, inputs.read_input(warehouse.spark, source, export.lines)
    )


def stage_lines(warehouse: Warehouse, export: Export, lines: DataFrame) -> None:
    """Overwrite an export's staging and reject tables. Its parent must already be staged.

    The lines are parsed once and shuffled once, by key. Foreign keys are checked per distinct
    value, and only the orphan and duplicate keys are joined back to the lines.
    """
    key = export.typed.key
    with scratch_tables(warehouse.spark) as write_scratch:
        parsed = write_scratch(export.split(lines))
        if export.parent:
            foreign_key = list(export.parent.typed.key)
            parent_df = warehouse.read(export.parent.staged)
            orphan_keys = write_scratch(
                parsed.select(foreign_key)
                .distinct()
                .join(parent_df, foreign_key, "left_anti")
            )
            orphan_keys = orphan_keys.withColumn("orphan", F.lit("orphan"))
            parsed = lookup_join(parsed, orphan_keys, foreign_key, "line_id", "left")
            parsed = parsed.withColumn("fault", F.coalesce("fault", "orphan"))
        valid_lines = parsed.filter("fault IS NULL")
        first_line = F.min(F.struct(*export.staged.columns)).alias("first")
        key_groups = valid_lines.groupBy(*key).agg(
            first_line, F.count("*").alias("lines")
        )
        deduplicated = write_scratch(key_groups.select("first.*", "lines"))
        warehouse.replace(export.staged, deduplicated)

        duplicate_keys = deduplicated.filter("lines > 1").selectExpr(
            *key, "line_id AS first_line"
        )
        later_lines = lookup_join(valid_lines, duplicate_keys, key, "line_id").filter(
            "line_id != first_line"
        )
        duplicates = later_lines.drop("first_line").withColumn(
            "fault", F.lit("duplicate")
        )
        rejected = parsed.filter("fault IS NOT NULL").unionByName(duplicates)
        warehouse.replace(export.refused, rejected.withColumnRenamed("fault", "status"))


def _stage_and_report(warehouse: Warehouse, source: str, export: Export) -> DataFrame:
    stage_with_parents(warehouse, source, export)
    warehouse.publish()
    accepted = warehouse.read(export.staged).withColumn("status", F.lit("accepted"))
    rejected = warehouse.read(export.refused).select("line_id", "status")
    return rejected.unionByName(accepted, allowMissingColumns=True)
