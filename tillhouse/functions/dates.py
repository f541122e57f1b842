"""Date and calendar column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from tillhouse import rules


def in_calendar(date_col: str) -> Column:
    """Return whether a date is within the warehouse calendar range, or null for a null date."""
    return F.expr(
        f"{date_col} BETWEEN DATE '{rules.CALENDAR_START}' AND DATE '{rules.CALENDAR_END}'"
    )


def calendar_parts(date_col: str) -> dict[str, Column]:
    """Return a date's year, quarter, month, day and ISO weekday (Monday 1 to Sunday 7)."""
    return {
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
        "weekday": F.weekday(date_col) + 1,
    }


def month_number(date_col: str) -> Column:
    """Return a consecutive month index, so that subtraction gives a difference in months."""
    return F.expr(f"year({date_col}) * 12 + month({date_col})")


def utc_date(timestamp_col: str) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )


def previous_month_value(
    column: str, keys: Sequence[str], month: str = "sales_month"
) -> Column:
    """Return the previous calendar month's value per key, or null if that month has no row."""
    previous_month_window = (
        Window.partitionBy(*keys).orderBy(month_number(month)).rangeBetween(-1, -1)
    )
    return F.first(column).over(previous_month_window)
