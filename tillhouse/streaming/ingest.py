"""Streaming ingestion of daily sales from text exports and raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import cached, run_concurrently, materialize
from tillhouse.functions.dates import in_calendar
from tillhouse.operators.gathering import repartition_by_group
from tillhouse.sources import inputs
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import CATCH_UP, Pace, run_stream
from tillhouse.streaming.sinks import add_to_totals, append_unseen
from tillhouse.warehouse import cleaning
from tillhouse.warehouse.facts import to_fact_rows
from tillhouse.warehouse.staging import REJECTED_LINE_COLUMNS, STORE_DAY_EXPORT
from tillhouse.warehouse.star import Star

LANDED_STORE_DAYS = Table(
    "landing",
    "landed_store_days",
    {
        "line_id": "bigint",
        "file_name": "string",
        **inputs.STORE_DAY_COLUMNS,
        "landed_on": "date",
    },
    partition_by="landed_on",
)
UNPARSEABLE_LINES = Table(
    "landing",
    "unreadable_lines",
    {**REJECTED_LINE_COLUMNS, "landed_on": "date"},
    partition_by="landed_on",
)
FILE_TOTALS = Table(
    "landing",
    "file_totals",
    {
        "file_name": "string",
        "status": "string",
        "line_count": "bigint",
        "total_revenue": "decimal(22,2)",
    },
    key=["file_name", "status"],
)

COUNTED_STORE_DAYS = Table(
    "live",
    "counted_store_days",
    {
        "store_id": "bigint",
        "date_id": "date",
        **inputs.MEASURE_COLUMNS,
        "sales_month": "date",
    },
    key=["store_id", "date_id"],
    partition_by="sales_month",
)
REGION_DAYS = Table(
    "live",
    "region_days",
    {
        "region": "string",
        "date_id": "date",
        "total_revenue": "decimal(18,2)",
        "total_transactions": "bigint",
        "stores_count": "int",
    },
    key=["region", "date_id"],
)


def stream_line_ingest(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Ingest sales text files as they arrive, and return line counts per file and status.

    Parsed lines are appended to a typed landing table; malformed lines are quarantined with their
    error. Deduplication is left to the downstream load, so duplicate lines are counted again.
    """
    warehouse = Warehouse(spark, target)

    def process_batch(batch: DataFrame) -> None:
        audit_cols = {
            "status": F.expr("coalesce(fault, 'valid')"),
            "landed_on": F.current_date(),
        }
        with cached(STORE_DAY_EXPORT.split(batch).withColumns(audit_cols)) as parsed:
            valid = parsed.filter("fault IS NULL")
            rejected = parsed.filter("fault IS NOT NULL")
            counts = parsed.selectExpr(
                "*",
                "1 AS line_count",
                "IF(fault IS NULL, revenue, NULL) AS total_revenue",
            )
            run_concurrently(
                spark,
                lambda: warehouse.append(LANDED_STORE_DAYS, valid),
                lambda: warehouse.append(UNPARSEABLE_LINES, rejected),
                lambda: add_to_totals(warehouse, FILE_TOTALS, counts),
            )

    run_stream(
        warehouse,
        source,
        inputs.STORE_DAY_LINES,
        LANDED_STORE_DAYS,
        process_batch,
        pace,
    )
    return warehouse.read(FILE_TOTALS)


def stream_daily_totals(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Keep each region's daily revenue, transactions and reporting stores current.

    A store-day counts once, however often and however late it is sent.
    """
    warehouse = Warehouse(spark, target)
    stores = Star.from_raw(inputs.read_initial_load(spark, source)).stores
    stores = materialize(stores.select("store_id", "region"))

    def process_batch(batch: DataFrame) -> None:
        facts = to_fact_rows(cleaning.cleaned_store_days(batch, by_month=True))
        new_rows = append_unseen(
            warehouse, COUNTED_STORE_DAYS, facts.filter(in_calendar("date_id"))
        )
        new_rows = repartition_by_group(new_rows, ["store_id"]).join(stores, "store_id")
        totals = new_rows.groupBy("region", "date_id").agg(
            F.expr("sum(revenue) AS total_revenue"),
            F.expr("sum(transactions) AS total_transactions"),
            F.expr("count(*) AS stores_count"),
        )
        add_to_totals(warehouse, REGION_DAYS, totals)

    run_stream(
        warehouse, source, inputs.RAW_STORE_DAYS, REGION_DAYS, process_batch, pace
    )
    return warehouse.read(REGION_DAYS)
