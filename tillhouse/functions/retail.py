"""Column expressions for retail metrics and classifications."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse import rules


def average_check(revenue: str, transactions: str) -> Column:
    """Return unrounded revenue per transaction (AOV), or null if there are no transactions."""
    return F.expr(f"try_divide(double({revenue}), {transactions})")


def income_group(
    income_col: str = "avg_income",
    lower: float = rules.DEPRESSED_INCOME,
    upper: float = rules.RICH_INCOME,
) -> Column:
    """Classify income as ``Rich`` (>= upper), ``Depressed`` (<= lower) or ``Moderate``."""
    income = F.col(income_col)
    return (
        F.when(income >= upper, "Rich")
        .when(income <= lower, "Depressed")
        .otherwise("Moderate")
    )


def store_age(cutoff_date: Column, opening_date: str = "opening_date") -> Column:
    """Label stores opened on or after the cutoff ``new``, and earlier or undated ones ``old``."""
    return F.when(F.col(opening_date) >= cutoff_date, "new").otherwise("old")


def revenue_effects(
    traffic: str, aov: str, base_traffic: str, base_aov: str
) -> dict[str, Column]:
    """Decompose a revenue change into traffic and average order value (AOV) effects.

    Each factor's change is weighted by the other's midpoint, so the effects leave no residual.
    """
    return {
        "traffic_effect": F.expr(
            f"({traffic} - {base_traffic}) * ({aov} + {base_aov}) / 2"
        ),
        "check_effect": F.expr(
            f"({aov} - {base_aov}) * ({traffic} + {base_traffic}) / 2"
        ),
    }
