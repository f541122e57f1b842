"""Initial load audits: duplicate keys, orphan keys, dropped rows and reporting gaps."""

from collections import Counter
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, materialize
from tillhouse.functions.dates import in_calendar
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keys import all_equal
from tillhouse.sources import inputs
from tillhouse.sources.inputs import ChainTables, read_initial_load, read_input
from tillhouse.sources.table import Table
from tillhouse.warehouse.cleaning import has_valid_demographics
from tillhouse.warehouse.star import Source, Star, open_star


def duplicate_key_report(spark: SparkSession, source: str) -> DataFrame:
    """List every duplicate key with its row count and number of distinct versions.

    A single version means harmless exact duplicates. Multiple versions are corrections in an
    update batch, but conflicts in a raw table. Keys containing a null are excluded.
    """
    raw = read_initial_load(spark, source)
    regions = raw.regions.withColumn("region", F.trim("region"))
    updates = read_input(spark, source, inputs.STORE_DAY_UPDATES).select(
        *inputs.STORE_DAY_COLUMNS
    )
    reports = run_concurrently(
        spark,
        partial(
            _find_duplicate_keys, inputs.RAW_REGIONS, regions, inputs.RAW_REGIONS.key
        ),
        partial(
            _find_duplicate_keys, inputs.RAW_STORES, raw.stores, inputs.RAW_STORES.key
        ),
        partial(
            _find_duplicate_keys,
            inputs.RAW_STORE_DAYS,
            raw.store_days,
            inputs.RAW_STORE_DAYS.key,
        ),
        partial(
            _find_duplicate_keys,
            inputs.STORE_DAY_UPDATES,
            updates,
            inputs.RAW_STORE_DAYS.key,
        ),
    )
    return reduce(DataFrame.unionByName, reports)


def orphan_key_report(spark: SparkSession, source: str) -> DataFrame:
    """List the regions, stores and dates referenced by raw rows but missing from the dimensions.

    ``cause`` is ``filtered`` if the key is in the raw parent table but was dropped by cleaning, so
    the record needs fixing, and ``unknown`` if the key was never received.
    """
    raw = read_initial_load(spark, source)
    region_refs = _count_key_references(
        raw.stores.withColumn("region", F.trim("region")), "region"
    )
    store_refs = _count_key_references(raw.store_days, "store_id")
    orphan_dates = _count_key_references(
        raw.store_days.filter(~in_calendar("sale_date")), "sale_date"
    )
    relations = {
        "store_region": region_refs.join(_region_load_status(raw), "region", "left"),
        "sale_store": store_refs.join(_store_load_status(raw), "store_id", "left"),
        "sale_date": orphan_dates.withColumn("loaded", F.lit(None).cast("boolean")),
    }
    reports = [
        keys.filter("loaded IS NOT TRUE").selectExpr(
            f"'{relation}' AS relation",
            "key_value",
            "IF(loaded IS NULL, 'unknown', 'filtered') AS cause",
            "row_count",
        )
        for relation, keys in relations.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def load_loss_report(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile raw sales with the fact table: row counts, store counts and totals by outcome.

    A row's ``outcome`` is the first match among ``null_measure``, ``negative_measure``,
    ``repeat``, ``unknown_store``, ``no_region``, ``outside_calendar`` and ``loaded``. The outcomes
    add up to the raw table, and ``loaded`` matches the fact table.
    """
    raw = read_initial_load(spark, source)
    reject_reason = F.expr(
        "CASE WHEN revenue IS NULL OR transactions IS NULL THEN 'null_measure'"
        " WHEN revenue < 0 OR transactions < 0 THEN 'negative_measure' END"
    )
    # The first copy of a valid row proceeds to the joins; the rest count as duplicates.
    split_duplicates = F.expr(
        "stack(2, fault, 1L, coalesce(fault, 'repeat'), copies - 1) AS (dropped_as, row_count)"
    )
    store_totals = (
        raw.store_days.groupBy(*inputs.STORE_DAY_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .withColumn("fault", reject_reason)
        .select("*", split_duplicates)
        .filter("row_count > 0")
        .groupBy(
            "store_id", "dropped_as", in_calendar("sale_date").alias("in_calendar")
        )
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(revenue * row_count) AS revenue"),
            F.expr("sum(transactions * row_count) AS transactions"),
        )
    )
    outcome = F.expr(
        "CASE WHEN dropped_as IS NOT NULL THEN dropped_as"
        " WHEN loaded IS NULL THEN 'unknown_store' WHEN NOT loaded THEN 'no_region'"
        " WHEN NOT in_calendar THEN 'outside_calendar' ELSE 'loaded' END AS outcome"
    )
    return (
        store_totals.join(_store_load_status(raw), "store_id", "left")
        .groupBy(outcome)
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("count(DISTINCT store_id) AS stores"),
            F.expr("CAST(zeroifnull(sum(revenue)) AS decimal(22,2)) AS total_revenue"),
            F.expr("zeroifnull(sum(transactions)) AS total_transactions"),
        )
    )


def reporting_gaps(
    spark: SparkSession, source: Source, min_days: int = 3, since: str = ""
) -> DataFrame:
    """List the gaps of at least ``min_days`` consecutive days in an opened store's facts.

    Closed days are reported with zeros, so a gap is missing data that understates the region's
    totals. Every store is expected to report from its opening date, or from the start of the
    chain's history if that is later or the opening date is unknown. That start is the ISO date
    ``since``, defaulting to :func:`find_history_start`. ``still_silent`` flags a gap that extends
    to the anchor date: the store has stopped reporting, or never started.
    """
    star = open_star(spark, source)
    history_start = F.lit(
        date.fromisoformat(since) if since else find_history_start(star)
    ).cast("date")
    anchor = F.lit(star.anchor).cast("date")
    reported_days = star.store_days.groupBy("store_id").agg(
        F.collect_set("date_id").alias("days")
    )
    # Add a sentinel just outside each end of the expected range, so every gap has two boundaries.
    days_in_range_sql = "filter(nvl(days, array()), day -> day >= first_day)"
    boundaries_sql = (
        f"array_sort(array(first_day - 1, anchor + 1) || {days_in_range_sql})"
    )
    gaps_sql = "transform(marks, (day, i) -> (day + 1 AS gap_start, get(marks, i + 1) - 1 AS gap_end))"
    return (
        star.stores.join(reported_days, "store_id", "left")
        .withColumns(
            {"first_day": F.greatest("opening_date", history_start), "anchor": anchor}
        )
        .filter("first_day <= anchor")
        .withColumn("marks", F.expr(boundaries_sql))
        .selectExpr("store_id", "region", f"inline({gaps_sql})")
        .withColumn("missing_days", F.datediff("gap_end", "gap_start") + 1)
        .withColumn("still_silent", F.col("gap_end") == anchor)
        .filter(F.col("missing_days") >= min_days)
    )


def find_history_start(star: Star) -> date | None:
    """Find the start date of the chain's history, ignoring outlier dates caused by clock errors.

    Only days with at least 5% of the peak daily fact count are considered. These are split into
    periods at gaps of more than 31 days, and the start of the one with the most facts is returned.
    """
    # Safe to collect: at most one row per calendar day.
    daily_counts = sorted(
        star.with_store(star.store_days).groupBy("date_id").count().collect()
    )
    peak_count = max((fact_count for _, fact_count in daily_counts), default=0)
    period_counts = Counter()
    period_start = None
    prev_day = date.min
    for day, fact_count in daily_counts:
        if 20 * fact_count >= peak_count:
            period_start = day if (day - prev_day).days > 31 else period_start
            prev_day = day
            period_counts[period_start] += fact_count
    return max(
        period_counts, key=lambda start: (period_counts[start], start), default=None
    )


def _find_duplicate_keys(
    table: Table, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Find duplicate keys in one shuffle, then count versions only for keys whose rows differ."""
    key = list(key)
    all_equal_sql = " AND ".join(
        all_equal(name) for name in rows.columns if name not in key
    )
    key_groups = rows.dropna(subset=key).groupBy(*key)
    key_groups = key_groups.agg(
        F.expr("count(*) AS row_count"), F.expr(f"{all_equal_sql} AS copies")
    )
    duplicate_keys = materialize(key_groups.filter("row_count > 1"))
    report = duplicate_keys.filter("copies").selectExpr(
        *key, "row_count", "1L AS versions"
    )
    multi_version_keys = duplicate_keys.filter("NOT copies")
    if not multi_version_keys.isEmpty():
        versions = (
            rows.groupBy(*rows.columns)
            .count()
            .join(multi_version_keys, key, "left_semi")
        )
        report = report.union(versions.groupBy(*key).agg(F.sum("count"), F.count("*")))
    return report.select(
        F.lit(table.name).alias("table_name"),
        F.concat_ws("|", *(F.col(name).cast("string") for name in key)).alias(
            "key_value"
        ),
        "row_count",
        "versions",
    )


def _count_key_references(rows: DataFrame, column: str) -> DataFrame:
    counts = (
        rows.dropna(subset=[column])
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
    return counts.withColumn("key_value", F.col(column).cast("string"))


def _region_load_status(raw: ChainTables) -> DataFrame:
    """Return one row per raw region name, with a ``loaded`` flag."""
    region_groups = raw.regions.groupBy(F.trim("region").alias("region"))
    return region_groups.agg((F.count_if(has_valid_demographics()) > 0).alias("loaded"))


def _store_load_status(raw: ChainTables) -> DataFrame:
    """Return one row per raw store ID, with a ``loaded`` flag."""
    stores = raw.stores.select("store_id", F.trim("region").alias("region")).distinct()
    joined = lookup_join(
        stores, _region_load_status(raw), ["region"], "store_id", "left"
    )
    return joined.groupBy("store_id").agg(F.expr("count_if(loaded) > 0 AS loaded"))
