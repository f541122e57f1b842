"""Read interface to the star schema, used by every mart, model and report.

The data comes either from a stored warehouse, whose fact table is already clean and supports
partition pruning by month, or from raw tables cleaned on the fly. Both give the same results.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import rules
from tillhouse.execution import materialize
from tillhouse.functions.dates import in_calendar
from tillhouse.functions.retail import average_check, income_group, store_age
from tillhouse.operators.joins import lookup_join, bloom_semi_join
from tillhouse.operators.moments import summarize
from tillhouse.sources.inputs import (
    REGION_COLUMNS,
    STORE_COLUMNS,
    ChainTables,
    read_initial_load,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.warehouse.cleaning import clean_chain_tables, filter_valid_store_days
from tillhouse.warehouse.dimensions import with_region_names
from tillhouse.warehouse.facts import (
    to_fact_rows,
    ensure_initial_load,
    read_facts,
    read_fact_versions,
)
from tillhouse.warehouse.tables import DIM_REGIONS, DIM_STORES, FACT_CHANGES, FACT_SALES


@dataclass
class Star:
    """Valid regions, their stores, and sales facts with one row per store and calendar day.

    ``store_days`` may still contain unknown stores, which :meth:`with_store` drops. Jobs aggregate
    per store before that join where possible: the store dimension grows with the fact table, so
    joining unaggregated facts would shuffle them. ``latest_days`` includes the latest fact date.
    ``region_count`` is an upper bound on the number of regions, used for the broadcast size check.
    """

    regions: DataFrame
    stores: DataFrame
    store_days: DataFrame
    latest_days: DataFrame
    region_count: int
    window_days: int = rules.WINDOW_DAYS

    @classmethod
    def from_raw(cls, raw: ChainTables, window_days: int = rules.WINDOW_DAYS) -> "Star":
        """Build the star schema from raw DataFrames, regardless of their source."""
        cleaned = clean_chain_tables(raw)
        region_count = raw.regions.count()
        # ``dropna`` evaluates every demographic column, so conflicting regions fail even a job
        # that uses none of them.
        valid_regions = cleaned.regions.dropna().select("region")
        stores = lookup_join(
            cleaned.stores,
            valid_regions,
            ["region"],
            "store_id",
            lookup_rows=region_count,
        )
        facts = to_fact_rows(cleaned.store_days).filter(in_calendar("date_id"))
        # Duplicates cannot change a store's latest date, so skip the deduplication shuffle.
        valid_days = filter_valid_store_days(raw.store_days).filter(
            in_calendar("sale_date")
        )
        latest_days = valid_days.groupBy("store_id").agg(
            F.max("sale_date").alias("date_id")
        )
        return cls(
            cleaned.regions,
            stores,
            facts,
            latest_days.join(stores, "store_id"),
            region_count,
            window_days,
        )

    @classmethod
    def from_warehouse(
        cls, warehouse: Warehouse, window_days: int = rules.WINDOW_DAYS
    ) -> "Star":
        """Read the star schema from the warehouse's dimension and fact tables."""
        regions = warehouse.read(DIM_REGIONS)
        region_count = regions.count()
        months = sorted(
            warehouse.partitions(FACT_SALES) + warehouse.partitions(FACT_CHANGES)
        )
        latest_month = [date.fromisoformat(month) for month in months[-1:]]
        return cls(
            regions.select(*REGION_COLUMNS),
            with_region_names(warehouse.read(DIM_STORES), regions, region_count).select(
                *STORE_COLUMNS
            ),
            read_facts(warehouse).drop("update_id", "batch_no"),
            read_fact_versions(warehouse).filter(
                F.col("sales_month").isin(latest_month)
            ),
            region_count,
            window_days,
        )

    @cached_property
    def anchor(self) -> date | None:
        """The latest fact date, or None. Used as a literal so date filters can be pushed down."""
        return self.latest_days.agg(F.max("date_id")).first()[0]

    @property
    def window_start(self) -> date:
        """The first day of the analysis window."""
        return (self.anchor or date.max) - timedelta(self.window_days)

    @property
    def year_start(self) -> date:
        """The date one calendar year before the anchor. Stores opened since then count as new."""
        anchor = self.anchor or date.max
        day = min(anchor.day, 28) if anchor.month == 2 else anchor.day
        return anchor.replace(year=anchor.year - 1, day=day)

    def days(self, since: date | None = None) -> DataFrame:
        """Return store-days on or after ``since``, each with its average order value ``aov``."""
        facts = self.store_days
        if since:
            first_month = since.replace(day=1)
            facts = facts.filter(
                f"date_id >= DATE '{since}' AND sales_month >= DATE '{first_month}'"
            )
        return facts.withColumn("aov", average_check("revenue", "transactions"))

    def window(self) -> DataFrame:
        """Return the store-days in the analysis window."""
        return self.days(self.window_start)

    def with_store(self, df: DataFrame) -> DataFrame:
        """Add ``city``, ``region`` and ``opening_date``, dropping the rows of unknown stores."""
        return df.join(self.stores, "store_id")

    def with_store_age(self, df: DataFrame) -> DataFrame:
        """Add ``store_age`` as of the anchor, not the sale date, so it is constant per store."""
        return df.withColumn("store_age", store_age(F.lit(self.year_start)))

    def with_region(self, df: DataFrame) -> DataFrame:
        """Add the region's ``population``, ``avg_income`` and ``region_group``."""
        return self.join_by_region(
            df, self.regions.withColumn("region_group", income_group())
        )

    def join_by_region(self, df: DataFrame, region_lookup: DataFrame) -> DataFrame:
        """Join a lookup table with one row per region to ``df``, which may be skewed by region."""
        salt_column = "store_id" if "store_id" in df.columns else "region"
        return lookup_join(
            df, region_lookup, ["region"], salt_column, lookup_rows=self.region_count
        )

    def store_months(self, since: date | None = None) -> DataFrame:
        """Compute the :attr:`store_summary` columns per known store and ``sales_month``."""
        month_groups = self.days(since).groupBy("store_id", "sales_month")
        return self.with_store(month_groups.agg(*_measure_aggregates()))

    @cached_property
    def month_totals(self) -> DataFrame:
        """Each known store's ``total_revenue`` and ``total_transactions`` by ``sales_month``."""
        return self.store_months()

    @cached_property
    def last_year_months(self) -> DataFrame:
        """Each known store's monthly ``store_days`` and ``total_revenue`` for the trailing year."""
        return self.store_months(self.year_start)

    def keep_store_months(self, unchanged_months: Sequence[date] = ()) -> None:
        """Materialize :attr:`month_totals` and :attr:`last_year_months` in one fact table scan.

        The totals may omit ``unchanged_months``, which the caller is expected to have already.
        """
        year_filter_sql = f"FILTER (WHERE date_id >= DATE '{self.year_start}')"
        month = F.col("sales_month")
        partition_filter = ~month.isin(list(unchanged_months)) | (
            month >= self.year_start.replace(day=1)
        )
        totals = (
            self.store_days.filter(partition_filter)
            .groupBy("store_id", "sales_month")
            .agg(
                F.expr("sum(revenue) AS total_revenue"),
                F.expr("sum(transactions) AS total_transactions"),
                F.expr(f"count(*) {year_filter_sql} AS store_days"),
                F.expr(f"sum(revenue) {year_filter_sql} AS revenue_in_year"),
            )
        )
        self.month_totals = materialize(self.with_store(totals).drop("city"))
        last_year = self.month_totals.filter("store_days > 0")
        self.last_year_months = last_year.withColumn(
            "total_revenue", F.col("revenue_in_year")
        )

    @cached_property
    def store_summary(self) -> DataFrame:
        """One row per known store with facts in the analysis window.

        Includes the store's attributes, ``store_days``, ``total_revenue``, ``total_transactions``
        and the summary statistics ``aov`` and ``revenue``. Spark prunes the aggregates that a job
        does not use.
        """
        return self.with_store(
            self.window().groupBy("store_id").agg(*_measure_aggregates())
        )

    def keep_store_summary(self) -> None:
        """Materialize the store summary so that multiple jobs share one fact table scan."""
        self.store_summary = materialize(self.store_summary.drop("city"))

    def without(self, excluded_keys: DataFrame) -> "Star":
        """Exclude the given ``store_id`` and ``date_id`` pairs, preserving the anchor date."""
        return self._with(
            store_days=self.store_days.join(
                excluded_keys, list(FACT_SALES.key), "left_anti"
            )
        )

    def of_stores(self, stores: DataFrame) -> "Star":
        """Filter to the given subset of :attr:`stores`, preserving the anchor date.

        Other stores' facts are dropped at the scan, before the deduplication shuffle.
        """
        return self._with(
            stores=stores,
            store_days=bloom_semi_join(self.store_days, stores, ["store_id"]),
        )

    def of_new_stores(self) -> "Star":
        """Filter to the stores that opened in the trailing year."""
        return self.of_stores(
            self.stores.filter(F.col("opening_date") >= self.year_start)
        )

    def _with(self, **tables: DataFrame) -> "Star":
        star = replace(self, **tables)
        star.anchor = self.anchor
        return star


Source = str | Star


def open_star(spark: SparkSession, source: Source) -> Star:
    """Open a warehouse folder or a folder of raw tables. A :class:`Star` is returned unchanged."""
    return (
        source
        if isinstance(source, Star)
        else open_stored_or_raw_star(Warehouse(spark, source), source)
    )


def open_stored_or_raw_star(warehouse: Warehouse, source: str) -> Star:
    """Read from the warehouse if it has a fact table, otherwise from raw tables at ``source``."""
    if FACT_SALES in warehouse or FACT_CHANGES in warehouse:
        return Star.from_warehouse(warehouse)
    return Star.from_raw(read_initial_load(warehouse.spark, source))


def open_stored_star(spark: SparkSession, source: str) -> Star:
    """Open the warehouse at ``source``. Raw tables there are first loaded into a new warehouse."""
    warehouse = Warehouse(spark, source)
    if FACT_SALES not in warehouse and FACT_CHANGES not in warehouse:
        warehouse = Warehouse(spark)
        ensure_initial_load(warehouse, source)
    return Star.from_warehouse(warehouse)


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each additive column, aliased to its original name."""
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def mean_daily_revenue() -> Column:
    """Return an aggregate for the mean revenue per store-day, from pre-aggregated totals."""
    return F.expr("double(sum(total_revenue)) / sum(store_days)")


def _measure_aggregates() -> list[Column]:
    return [
        F.expr("count(*) AS store_days"),
        F.expr("sum(revenue) AS total_revenue"),
        F.expr("sum(transactions) AS total_transactions"),
        summarize("aov").alias("aov"),
        summarize("revenue").alias("revenue"),
    ]
