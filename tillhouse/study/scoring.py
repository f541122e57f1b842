"""Persist the fitted revenue model and use it to score new store-days."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import in_calendar
from tillhouse.functions.retail import store_age
from tillhouse.operators.features import weighted_sum
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.regression import INTERCEPT
from tillhouse.sources.inputs import STORE_DAY_UPDATES, read_initial_load, read_input
from tillhouse.sources.warehouse import Warehouse
from tillhouse.study.extracts import with_old_store_indicator
from tillhouse.study.revenue_model import build_revenue_model, variance_summary
from tillhouse.warehouse.facts import get_latest_updates
from tillhouse.warehouse.star import Star

_TERMS = "revenue_model_terms"
_EFFECTS = "revenue_model_effects"
_VARIANCES = "revenue_model_variances"


def save_revenue_model(star: Star, warehouse: Warehouse) -> None:
    """Fit the model and publish its coefficients, region effects, variances and reference dates."""
    fit = build_revenue_model(star).fit()
    table_builders = {
        _TERMS: fit.coefficients,
        _EFFECTS: fit.effects,
        _VARIANCES: partial(variance_summary, fit),
    }
    warehouse.replace_results("models", table_builders)
    warehouse.notes_on(_TERMS).update(
        anchor=str(star.anchor), new_stores_from=str(star.year_start)
    )
    warehouse.publish()


def score_store_days(
    warehouse: Warehouse, star: Star, store_days: DataFrame
) -> DataFrame:
    """Return known stores' rows after the saved model's anchor date, with ``expected_revenue``.

    ``star`` supplies only stores and regions. Store ages are as of the time of the fit, and regions
    not seen in training get a random effect of zero.
    """
    model_dates = {
        name: date.fromisoformat(value)
        for name, value in warehouse.notes_on(_TERMS).items()
    }
    coefficients = dict(warehouse.read(_TERMS).select("term", "coef").collect())
    intercept = coefficients.pop(INTERCEPT)
    effects = warehouse.read(_EFFECTS).select("region", "effect")

    stores = lookup_join(
        star.with_region(star.stores), effects, ["region"], "store_id", "left"
    )
    stores = stores.withColumn(
        "store_age", store_age(F.lit(model_dates["new_stores_from"]))
    )
    fixed_part = weighted_sum(
        list(coefficients), list(coefficients.values()), intercept
    )
    predictions = with_old_store_indicator(stores).select(
        "store_id", (fixed_part + F.zeroifnull("effect")).alias("expected_revenue")
    )
    return store_days.filter(F.col("date_id") > model_dates["anchor"]).join(
        predictions, "store_id"
    )


def mixed_score_new_days(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fit and save the revenue model, then return actual and predicted revenue for new store-days.

    To prevent data leakage, the model is fitted on the initial load only, even if ``target`` is a
    warehouse that has already merged the incremental updates.
    """
    warehouse = Warehouse(spark, target)
    star = Star.from_raw(read_initial_load(spark, source))
    save_revenue_model(star, warehouse)
    updates = get_latest_updates(read_input(spark, source, STORE_DAY_UPDATES))
    scored = score_store_days(warehouse, star, updates.filter(in_calendar("date_id")))
    return scored.select("store_id", "date_id", "revenue", "expected_revenue")
