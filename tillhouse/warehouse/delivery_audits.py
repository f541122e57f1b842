"""Incremental load audits: upsert outcomes per batch and restatements of published figures.

Both audits read from the input directory and process all batches in one query plan, so they can
also preview updates that have not been loaded yet.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.execution import create_local_df, materialize
from tillhouse.functions.dates import in_calendar
from tillhouse.sources import inputs
from tillhouse.sources.inputs import ChainTables
from tillhouse.warehouse import dimensions
from tillhouse.warehouse.cleaning import has_valid_measures
from tillhouse.warehouse.facts import get_latest_updates, filter_known_stores
from tillhouse.warehouse.star import Star
from tillhouse.warehouse.tables import DIM_REGIONS, DIM_STORES, FACT_SALES

_KEY = list(FACT_SALES.key)


def fact_upsert_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report upsert outcome counts and the net revenue change for each batch of sales updates.

    An update is ``rejected`` if invalid, or ``superseded`` by a later one in its batch. Otherwise
    it is ``inserted``, ``updated`` or ``unchanged`` relative to the fact table just before the
    batch. These counts sum to ``received``.
    """
    star = Star.from_raw(inputs.read_initial_load(spark, source))
    updates = inputs.read_input(spark, source, inputs.STORE_DAY_UPDATES)
    updates = updates.drop("received_at").withColumnRenamed("sale_date", "date_id")
    is_valid = has_valid_measures() & in_calendar("date_id")
    min_date = updates.filter(is_valid).agg(F.min("date_id")).first()[0]

    measures = F.struct("revenue", "transactions")
    latest_measures = F.max(
        F.when(is_valid, F.struct("update_id", measures.alias("measures")))
    )["measures"]
    initial_facts = star.days(since=min_date or date.max).select(
        *_KEY, measures.alias("first_load")
    )
    known_stores = star.stores.select("store_id", F.lit(True).alias("known"))
    known_store_exprs = {
        "valid": F.expr("IF(known, valid, 0)"),
        "new": F.expr("IF(known, new, NULL)"),
    }
    batch_window = Window.partitionBy(*_KEY).orderBy("batch_no")
    batch_changes = (
        updates.distinct()
        .groupBy(*_KEY, "batch_no")
        .agg(
            F.count("*").alias("received"),
            F.count_if(is_valid).alias("valid"),
            latest_measures.alias("new"),
        )
        .join(known_stores, "store_id", "left")
        .withColumns(known_store_exprs)
        .join(initial_facts, _KEY, "left")
        .withColumn(
            "old",
            F.coalesce(
                F.expr("lag(new) IGNORE NULLS").over(batch_window), "first_load"
            ),
        )
    )
    revenue_change_expr = "zeroifnull(sum(new.revenue - zeroifnull(old.revenue)))"
    return batch_changes.groupBy("batch_no").agg(
        F.expr("sum(received) AS received"),
        F.expr("sum(received - valid) AS rejected"),
        F.expr("sum(valid) - count(new) AS superseded"),
        F.expr("count_if(new IS NOT NULL AND old IS NULL) AS inserted"),
        F.expr("count_if(new != old) AS updated"),
        F.expr("count_if(new = old) AS unchanged"),
        F.expr(f"CAST({revenue_change_expr} AS decimal(22,2)) AS revenue_change"),
    )


def mart_restatement(spark: SparkSession, source: str) -> DataFrame:
    """List the monthly figures restated by incremental updates, broken down by cause.

    ``moved_revenue`` comes from stores whose history was reassigned to another region.
    ``delivered_revenue`` comes from new, late-arriving and corrected store-days.
    """
    star = Star.from_raw(inputs.read_initial_load(spark, source))
    updates = inputs.read_deliveries(spark, source)
    final_stores = materialize(_stores_after(star, updates))
    valid_updates = filter_known_stores(
        get_latest_updates(updates.store_days).filter(in_calendar("date_id")),
        final_stores,
    )
    store_months = (
        _store_month_changes(star, valid_updates)
        .join(final_stores.selectExpr("store_id", "region AS new_region"), "store_id")
        .selectExpr(
            "*",
            "old_revenue - replaced_revenue + delivered_revenue AS new_revenue",
            "old_transactions - replaced_transactions + delivered_transactions AS new_transactions",
        )
    )
    # Subtract each store-month from its original region and add it to its final region.
    adjustments = store_months.selectExpr(
        "year",
        "month",
        "inline(array("
        " (old_region AS region, old_revenue AS before, 0 AS after,"
        "  -old_revenue AS moved, -old_transactions AS transactions),"
        " (new_region AS region, 0 AS before, new_revenue AS after,"
        "  old_revenue AS moved, new_transactions AS transactions)))",
    )
    amount_cols = ("before", "after", "moved", "transactions")
    return (
        adjustments.groupBy("region", "year", "month")
        .agg(*(F.expr(f"zeroifnull(sum({name})) AS {name}") for name in amount_cols))
        .filter("before != after OR transactions != 0")
        .selectExpr(
            "region",
            "year",
            "month",
            "CAST(before AS decimal(18,2)) AS revenue_before",
            "CAST(after AS decimal(18,2)) AS revenue_after",
            "transactions AS transactions_change",
            "CAST(moved AS decimal(18,2)) AS moved_revenue",
            "CAST(after - before - moved AS decimal(18,2)) AS delivered_revenue",
        )
    )


def _store_month_changes(initial_load: Star, valid_updates: DataFrame) -> DataFrame:
    """Sum the ``old``, ``replaced`` and ``delivered`` measures by store and month.

    Initial load totals and update totals are returned as separate, additive rows. Update dates are
    joined as one array per store to reuse the partitioning from cleaning and avoid a shuffle.
    """
    initial_aggs, update_aggs = {}, {}
    for measure in inputs.MEASURE_COLUMNS:
        initial_aggs[f"old_{measure}"] = f"sum({measure})"
        initial_aggs[f"replaced_{measure}"] = f"sum({measure}) FILTER (WHERE replaced)"
        update_aggs[f"delivered_{measure}"] = f"sum({measure})"

    def aggregate_monthly(df: DataFrame, agg_exprs: dict[str, str]) -> DataFrame:
        month_cols = F.year("date_id").alias("year"), F.month("date_id").alias("month")
        return df.groupBy("store_id", *month_cols).agg(
            *(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
        )

    update_dates = valid_updates.groupBy("store_id").agg(
        F.collect_list("date_id").alias("dates")
    )
    store_days = initial_load.store_days.join(update_dates, "store_id", "left")
    store_days = store_days.withColumn(
        "replaced", F.expr("array_contains(dates, date_id)")
    )
    return (
        aggregate_monthly(store_days, initial_aggs)
        # Exclude stores added by later batches, as their raw rows were never loaded.
        .join(
            initial_load.stores.selectExpr("store_id", "region AS old_region"),
            "store_id",
        )
        .unionByName(
            aggregate_monthly(valid_updates, update_aggs), allowMissingColumns=True
        )
        .withColumns({name: F.zeroifnull(name) for name in initial_aggs | update_aggs})
    )


def _stores_after(initial_load: Star, updates: ChainTables) -> DataFrame:
    """Return each store's region after all updates, and the batch that introduced the store."""
    spark = updates.regions.sparkSession
    regions = dimensions.apply_region_updates(
        create_local_df(spark, [], DIM_REGIONS.schema),
        dimensions.with_initial_version(initial_load.regions).unionByName(
            updates.regions
        ),
    )
    stores = dimensions.apply_store_updates(
        create_local_df(spark, [], DIM_STORES.schema),
        dimensions.with_initial_version(initial_load.stores).unionByName(
            updates.stores
        ),
        regions,
    )
    return dimensions.with_region_names(stores, regions).select(
        "store_id", "region", "first_batch"
    )
