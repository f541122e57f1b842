"""Feature engineering and model input preparation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.execution import collect_bounded
from tillhouse.operators.moments import Scatter

_MAX_LEVELS = 1000


def prepare_model_input(
    df: DataFrame, response: str, predictors: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Cast the model columns to double and keep only rows where all of them are finite.

    The response is either numeric or a struct summarising observations with the same predictor
    values. In both cases it is returned as the summary struct ``_y``.
    """
    if isinstance(df.schema[response].dataType, StructType):
        summary_sql = f"`{response}`"
    else:
        summary_sql = (
            f"named_struct('n', 1L, 'mean', try_cast(`{response}` AS double), 'ss', 0D)"
        )
    numeric_df = df.selectExpr(
        *(f"`{name}`" for name in keep if name not in predictors),
        *(f"try_cast(`{name}` AS double) AS `{name}`" for name in predictors),
        f"{summary_sql} AS _y",
    )
    # Spark orders NaN above infinity, so one comparison filters out NaN, infinity and null.
    finite_checks = (
        f"abs({expr}) < double('inf')" for expr in model_value_exprs(predictors)
    )
    return numeric_df.filter(" AND ".join(finite_checks))


def model_value_exprs(predictors: Sequence[str]) -> list[str]:
    """Return SQL for the predictors, then the response, of :func:`prepare_model_input` output."""
    return [*(f"`{name}`" for name in predictors), "_y.mean"]


def with_logs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter to rows where all ``columns`` are positive and add ``ln_<column>`` for each."""
    all_positive = " AND ".join(
        f"`{name}` > 0 AND NOT isnan(`{name}`)" for name in columns
    )
    return df.filter(all_positive).withColumns(
        {f"ln_{name}": F.ln(name) for name in columns}
    )


def with_dummies(
    df: DataFrame, column: str, levels: Sequence[str] | None = None
) -> DataFrame:
    """Add a 0/1 dummy column ``<column>_<level>`` for each level except the first (the baseline).

    ``levels`` defaults to the column's distinct non-null values in sorted order.
    """
    if levels is None:
        levels_df = df.select(column).dropna().distinct()
        levels = sorted(
            row[0]
            for row in collect_bounded(levels_df, _MAX_LEVELS, f"{column} levels")
        )
    return df.withColumns(
        {
            f"{column}_{level}": (F.col(column) == level).cast("double")
            for level in levels[1:]
        }
    )


def with_z_scores(
    df: DataFrame, output_cols: Mapping[str, str], stats: Scatter | None = None
) -> DataFrame:
    """Add population z-scores. ``output_cols`` maps each input column to its output column.

    Constant columns get a z-score of zero. Requires one pass unless ``stats`` is provided.
    """
    stats = stats or Scatter.of(df, list(output_cols))
    z_scores = {}
    for index, (input_col, output_col) in enumerate(output_cols.items()):
        mean = float(stats.mean[index])
        stddev = float(stats.deviation[index])
        centred = F.col(input_col).cast("double") - mean
        z_scores[output_col] = centred / stddev if stddev > 0 else F.lit(0.0)
    return df.withColumns(z_scores)


def weighted_sum(
    exprs: Sequence[str], weights: Sequence[float], constant: float = 0.0
) -> Column:
    """Return a linear combination of SQL expressions plus a constant."""
    terms = (
        f"{float(weight)!r}D * {expr}"
        for expr, weight in zip(exprs, weights, strict=True)
    )
    return F.expr(" + ".join([f"{float(constant)!r}D", *terms]))
