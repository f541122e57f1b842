"""Key-based operators: deduplication, latest-version selection, upserts and surrogate ids.

Deduplication always uses an aggregation, so Spark's partial aggregation reduces even a heavily
skewed key to one row per task before the shuffle. Large tables with few duplicates should go
through ``gathering.repartition_by_group`` first, which pre-aggregates only the hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordering import with_row_number


def all_equal(column: str) -> str:
    """Build a null-safe SQL aggregate that checks whether a column is constant within a group."""
    return f"min(`{column}`) <=> max(`{column}`) AND count(`{column}`) IN (0, count(*))"


def deduplicate_strict(
    df: DataFrame, key_cols: Sequence[str], dependent_cols: Sequence[str] = ()
) -> DataFrame:
    """Drop exact duplicates and validate key uniqueness in a single shuffle.

    If rows with the same key conflict, the query fails and reports the key instead of picking one.
    The check is embedded in each column's expression, so pruned columns are not read or checked.
    ``dependent_cols`` are functionally dependent on the key and are not checked. Input that is
    already partitioned by them needs no shuffle.
    """
    group_cols = [*key_cols, *dependent_cols]
    key_sql = ", ".join(f"string(`{name}`)" for name in key_cols)

    def require_single_value(name: str) -> Column:
        message = f"concat('Conflicting {name} for key ', concat_ws(', ', {key_sql}))"
        return F.expr(
            f"IF({all_equal(name)}, min(`{name}`), raise_error({message})) AS `{name}`"
        )

    agg_exprs = [
        require_single_value(name) for name in df.columns if name not in group_cols
    ]
    return df.groupBy(*group_cols).agg(*agg_exprs) if agg_exprs else df.distinct()


def get_latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
    lowest: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols`` with nulls sorting lowest.

    Columns in ``lowest`` take their minimum across all rows for the key instead.
    """
    value_cols = [
        name for name in df.columns if name not in (*key_cols, *version_cols, *lowest)
    ]
    latest = F.max(F.struct(*version_cols, *value_cols)).alias("_latest")
    min_exprs = [F.min(F.struct(name))[name].alias(name) for name in lowest]
    return (
        df.groupBy(*key_cols)
        .agg(latest, *min_exprs)
        .select(*key_cols, "_latest.*", *lowest)
    )


def upsert(target: DataFrame, source: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Replace matching target rows with source rows and insert the rest. Keys must be unique."""
    return target.join(source, list(key_cols), "left_anti").unionByName(
        source.select(*target.columns)
    )


def insert_missing(
    target: DataFrame, source: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Insert source rows whose key is not in the target, leaving existing rows unchanged."""
    return target.unionByName(source.join(target, list(key_cols), "left_anti"))


def with_surrogate_ids(
    df: DataFrame,
    existing: DataFrame,
    key_cols: Sequence[str],
    id_col: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Add surrogate ids, reusing existing ones. New keys get the next ids by ``order``, then key."""
    id_mapping = existing.select(*key_cols, id_col)
    max_id = id_mapping.agg(F.zeroifnull(F.max(id_col))).scalar()
    new_rows = with_row_number(
        df.join(id_mapping, list(key_cols), "left_anti"), [*order, *key_cols], id_col
    )
    new_id = (F.col(id_col) + max_id).cast(id_mapping.schema[id_col].dataType)
    return df.join(id_mapping, list(key_cols)).unionByName(
        new_rows.withColumn(id_col, new_id)
    )
