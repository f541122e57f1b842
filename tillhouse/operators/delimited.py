"""Strict parsing of comma-separated lines, with a rejection reason for each invalid line.

Spark's CSV reader accepts scientific notation and loosely formatted dates, and does not report why
a line was rejected.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The only accepted formats. Anchored with ``\z`` because ``$`` would allow a trailing newline.
_INTEGER_PATTERN = r"^-?[0-9]+\z"
_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": _DECIMAL_PATTERN,
    "date": _DATE_PATTERN,
}


def parse_delimited_lines(
    lines: DataFrame,
    header: str,
    column_types: Mapping[str, str],
    max_text_length: int,
    non_negative_cols: Sequence[str] = (),
) -> DataFrame:
    """Drop header lines and parse each remaining ``line`` according to ``column_types``.

    Lines are split on every comma, with no quote handling, and fields are trimmed. ``fault`` is
    null for a valid line. Otherwise it is the first failed check: ``malformed`` (wrong field
    count), ``missing`` (empty field), ``type`` (unparseable or too large) or ``negative``.
    """
    raw_fields = {
        name: f"trim(get(_fields, {index}))" for index, name in enumerate(column_types)
    }
    parsed_fields = {
        name: _parse_field(raw_fields[name], dtype, max_text_length)
        for name, dtype in column_types.items()
    }
    reject_conditions = {
        "malformed": ["line IS NULL", f"size(_fields) != {len(column_types)}"],
        "missing": [f"{field_sql} = ''" for field_sql in raw_fields.values()],
        "type": [f"`{name}` IS NULL" for name in column_types],
        "negative": [f"`{name}` < 0" for name in non_negative_cols],
    }
    when_clauses = " ".join(
        f"WHEN {' OR '.join(conditions)} THEN '{reason}'"
        for reason, conditions in reject_conditions.items()
        if conditions
    )
    return (
        lines.filter(~F.col("line").eqNullSafe(header))
        .withColumn("_fields", F.split("line", ","))
        .withColumns(parsed_fields)
        .withColumn("fault", F.expr(f"CASE {when_clauses} END"))
        .drop("_fields")
    )


def _parse_field(field_sql: str, dtype: str, max_text_length: int) -> Column:
    field = F.expr(field_sql)
    if dtype == "string":
        return F.when(F.length(field) <= max_text_length, field)
    return F.when(
        field.rlike(_PATTERNS_BY_TYPE[dtype.partition("(")[0]]), field.try_cast(dtype)
    )
