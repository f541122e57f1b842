"""Streaming jobs that monitor sales updates without modifying the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import in_calendar, utc_date
from tillhouse.functions.retail import average_check
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.inputs import STORE_DAY_UPDATES
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import CATCH_UP, Pace, run_stream
from tillhouse.streaming.sinks import add_to_totals, append_unseen
from tillhouse.warehouse.cleaning import has_valid_measures
from tillhouse.warehouse.facts import to_fact_rows
from tillhouse.warehouse.marts import aov_intervals
from tillhouse.warehouse.star import Star, open_stored_or_raw_star

ALERT_BOUNDS = Table(
    "live",
    "alert_bounds",
    {
        "store_id": "bigint",
        "region": "string",
        "ci_lower": "double",
        "anchor_date": "date",
    },
    key=["store_id"],
)
LOW_AOV_ALERTS = Table(
    "live",
    "low_aov_alerts",
    {
        "update_id": "bigint",
        "store_id": "bigint",
        "date_id": "date",
        "region": "string",
        "aov": "double",
        "ci_lower": "double",
        "sales_month": "date",
    },
    key=["update_id"],
    partition_by="sales_month",
)

RECEIPTS = Table(
    "live",
    "receipts",
    {"update_id": "bigint", "lag_days": "int", "received_date": "date"},
    key=["update_id"],
    partition_by="received_date",
)
DELIVERY_LAG = Table(
    "live",
    "delivery_lag",
    {
        "received_date": "date",
        "updates": "bigint",
        "undated": "bigint",
        "on_time": "bigint",
        "late": "bigint",
        "max_lag_days": "int",
    },
    key=["received_date"],
)

# An update is on time if it arrives at most this many days after the sale date.
ON_TIME_DAYS = 1


def stream_low_aov_alerts(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Alert on each incoming store-day whose AOV is below its region's confidence interval.

    The intervals are computed once, on the first run, from the fact table at ``target`` or else
    the raw tables, and apply to dates after their anchor date. Each update triggers at most one
    alert; later versions of the row do not retract it.
    """
    warehouse = Warehouse(spark, target)
    if ALERT_BOUNDS not in warehouse:
        warehouse.replace(
            ALERT_BOUNDS, _bounds_by_store(open_stored_or_raw_star(warehouse, source))
        )
        warehouse.publish()
    bounds = warehouse.read(ALERT_BOUNDS)
    n_stores = bounds.count()

    def process_batch(batch: DataFrame) -> None:
        valid = batch.drop("received_at").filter(
            has_valid_measures() & in_calendar("sale_date")
        )
        alerts = (
            lookup_join(
                to_fact_rows(valid),
                bounds,
                ["store_id"],
                "update_id",
                lookup_rows=n_stores,
            )
            .withColumn("aov", average_check("revenue", "transactions"))
            .filter("date_id > anchor_date AND aov < ci_lower")
            .distinct()
        )
        append_unseen(warehouse, LOW_AOV_ALERTS, alerts)

    run_stream(
        warehouse, source, STORE_DAY_UPDATES, LOW_AOV_ALERTS, process_batch, pace
    )
    return warehouse.read(LOW_AOV_ALERTS).drop("sales_month")


def stream_delivery_lag(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Count updates per UTC arrival date that are on time, late or missing a valid sale date."""
    warehouse = Warehouse(spark, target)

    def process_batch(batch: DataFrame) -> None:
        lag = F.when(in_calendar("sale_date"), F.datediff("received_date", "sale_date"))
        updates = batch.withColumn("received_date", utc_date("received_at"))
        arrivals = updates.select(
            "update_id", "received_date", lag.alias("lag_days")
        ).distinct()
        new_rows = append_unseen(warehouse, RECEIPTS, arrivals)
        counts = new_rows.groupBy("received_date").agg(
            F.expr("count(*) AS updates"),
            F.expr("count_if(lag_days IS NULL) AS undated"),
            F.expr(f"count_if(lag_days <= {ON_TIME_DAYS}) AS on_time"),
            F.expr(f"count_if(lag_days > {ON_TIME_DAYS}) AS late"),
            F.expr("max(lag_days) AS max_lag_days"),
        )
        add_to_totals(warehouse, DELIVERY_LAG, counts, maxima=["max_lag_days"])

    run_stream(warehouse, source, STORE_DAY_UPDATES, DELIVERY_LAG, process_batch, pace)
    return warehouse.read(DELIVERY_LAG)


def _bounds_by_store(star: Star) -> DataFrame:
    bounds = aov_intervals(star.store_summary).select("region", "ci_lower")
    return star.join_by_region(star.stores, bounds).withColumn(
        "anchor_date", F.lit(star.anchor)
    )
