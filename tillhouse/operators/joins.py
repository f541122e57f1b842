"""Join strategies that avoid shuffling a large table where possible and otherwise salt hot keys."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.session import get_shuffle_partitions

# Lookup rows hold a key and a few numbers, so this many rows take tens of megabytes.
BROADCAST_ROWS = 200_000
# Cap on the number of hot keys. A key is hot above 1/16 of an average partition's rows.
_MAX_HOT_KEYS = 2000
# Bloom filter size in 64-bit words, giving a false positive rate of about 1% at ten million keys.
_BLOOM_FILTER_WORDS = 1 << 21
# Beyond this many keys the false positive rate exceeds 25% and the filter is not worth its cost.
FILTERED_KEYS = 50_000_000


def broadcast_if_small(lookup: DataFrame, lookup_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table if it has few rows. Use for joins without key skew."""
    return F.broadcast(lookup) if _is_broadcastable(lookup, lookup_rows) else lookup


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join ``df`` (``inner`` or ``left``) to a narrow lookup table with few rows per key.

    Uses a broadcast join if the lookup is small and ``salted_join`` otherwise. The lookup is
    counted unless ``lookup_rows`` gives an upper bound on its row count.
    """
    if _is_broadcastable(lookup, lookup_rows):
        return df.join(F.broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, spread_by, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join in a single shuffle, salting each hot key of ``df`` in proportion to its frequency.

    The salt is derived from ``spread_by``, which must vary within a key. Only lookup rows for hot
    keys are replicated, at most thousands of times in total. Detecting hot keys counts ``df`` and
    scans its key columns, so it should be cheap to read: stored, cached or a simple projection.
    """
    salt_counts = _estimate_salt_counts(df, on)
    if not salt_counts:
        return df.join(lookup, list(on), how)
    key_hash = F.xxhash64(*(F.col(name).cast(df.schema[name].dataType) for name in on))
    salt_map = F.expr(
        f"map({', '.join(f'{hot_hash}L, {n}' for hot_hash, n in salt_counts.items())})"
    )
    num_salts = F.when(key_hash.isin(list(salt_counts)), salt_map[key_hash]).otherwise(
        1
    )
    salt = F.when(
        key_hash.isin(list(salt_counts)), F.pmod(F.hash(spread_by), salt_map[key_hash])
    ).otherwise(0)
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        df.withColumn("_salt", salt)
        .join(salted_lookup, [*on, "_salt"], how)
        .drop("_salt")
    )


def filter_to_known_keys(
    df: DataFrame,
    known_keys: DataFrame,
    on: Sequence[str],
    key_source: DataFrame | None = None,
    repartition_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Keep rows whose key is in ``known_keys``. Assumes non-null keys and that nearly all match.

    If there are too many known keys to broadcast, the unknown keys are broadcast for an anti join.
    They are taken from ``key_source`` if given, a cheaper table containing every key of ``df``.
    Only if neither set can be broadcast is ``df`` shuffled and then passed to ``repartition_fn``.
    """
    join_cols = list(on)
    if _is_broadcastable(known_keys, None):
        return df.join(
            F.broadcast(known_keys.select(join_cols)), join_cols, "left_semi"
        )
    distinct_keys = (
        (df if key_source is None else key_source).select(join_cols).distinct()
    )
    unknown_keys = materialize(distinct_keys.join(known_keys, join_cols, "left_anti"))
    if _is_broadcastable(unknown_keys, None):
        return df.join(F.broadcast(unknown_keys), join_cols, "left_anti")
    return repartition_fn(df.join(unknown_keys, join_cols, "left_anti"))


def selective_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a wide ``df`` (``inner`` or ``left_anti``) to a narrow table with a subset of its keys.

    A small lookup is broadcast. For a larger one, up to ``FILTERED_KEYS`` rows, a Bloom filter keeps
    most unmatched rows out of the shuffle. Join keys must have matching types and no skew.
    """
    join_cols, lookup_rows = list(on), lookup.count()
    if not BROADCAST_ROWS < lookup_rows <= FILTERED_KEYS:
        return df.join(broadcast_if_small(lookup, lookup_rows), join_cols, how)
    joined = bloom_semi_join(df, lookup, join_cols).join(lookup, join_cols, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(bloom_anti_join(df, lookup, join_cols))
    )


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, plus some false positives, without shuffling ``df``.

    Use as a pre-filter before an exact join of a large table to a much smaller one. The keys are
    broadcast as a Bloom filter of bounded size and must have the same types on both sides.
    """
    return _filter_by_bloom(df, keys_df, on, "left_semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` filters out."""
    return _filter_by_bloom(df, keys_df, on, "left_anti")


def _filter_by_bloom(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
    word_index = f"shiftright({key_hash}, 18) & {_BLOOM_FILTER_WORDS - 1}"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_df = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    might_contain = F.expr(
        f"_bloom._word = ({word_index}) AND ({mask}) & ~_bloom._bits = 0"
    )
    return df.join(F.broadcast(bloom_df.alias("_bloom")), might_contain, how)


def _is_broadcastable(lookup: DataFrame, lookup_rows: int | None) -> bool:
    return (lookup.count() if lookup_rows is None else lookup_rows) <= BROADCAST_ROWS


def _estimate_salt_counts(df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to a salt count proportional to the key's frequency.

    Frequencies are estimated from a bounded sample, as in Spark's range partitioning. They only
    affect how rows are distributed across tasks, not the join result.
    """
    max_hot_keys = min(16 * get_shuffle_partitions(df.sparkSession), _MAX_HOT_KEYS)
    row_count = max(df.count(), 1)
    sample_size = min(200 * max_hot_keys, row_count)
    hot_threshold = max(sample_size / max_hot_keys, 8)
    sampled_keys = df.select(F.xxhash64(*on).alias("key")).sample(
        sample_size / row_count, seed=0
    )
    hot_keys = (
        sampled_keys.groupBy("key").count().filter(F.col("count") > hot_threshold)
    )
    return {
        key: math.ceil(8 * count / hot_threshold) for key, count in hot_keys.collect()
    }
