"""Best-fit bin packing of documents into training sequences, with conflict constraints.

A document is split only if it exceeds the sequence length (Ding et al., 2024). The pieces are
hash-partitioned into pools of bounded size, so each pool is a random sample and a hot source is
spread across all pools. Each pool is packed by one task, starting with the hardest pieces to place.

All partially filled bins are then repartitioned by fill level, which brings together bins from
different pools. Their pieces are repacked wherever that reduces the number of bins.

A bin never contains two pieces from the same source or duplicate cluster, so there are at least as
many bins as the largest source has pieces. Pass a null ``source`` if that is too costly.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.execution import create_local_df, scratch_tables, stored
from tillhouse.llm.corpus import deduplicate_by_id
from tillhouse.operators.joins import lookup_join
from tillhouse.session import distribute_package

PIECES_PER_POOL = 4096

_PACKED_SCHEMA = (
    "doc_id bigint, piece int, doc_offset bigint, n_tokens int, source string,"
    " bin_id bigint, bin_offset int"
)


def pack_sequences(
    docs: DataFrame, capacity: int = 2048, pieces_per_pool: int = PIECES_PER_POOL
) -> DataFrame:
    """Pack documents (``doc_id``, ``n_tokens``, ``source``, ``cluster``) into bins of ``capacity``.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, ``doc_offset``,
    ``n_tokens``, ``source``, and the assigned ``bin_id`` and ``bin_offset``. Bin ids are unique but
    not consecutive. The result does not depend on partitioning; ties go to the smaller id.

    A null source or cluster never conflicts. A document with a null or non-positive length yields
    one empty piece with no bin. Ids are handled by ``deduplicate_by_id``, other columns are
    ignored, and empty input returns an empty result.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "greatest(bigint(n_tokens), 0) AS total",
        "string(source) AS source",
        "cluster",
    )
    docs = deduplicate_by_id(stored(docs))
    pieces = docs.selectExpr(
        "*",
        f"posexplode(sequence(0L, greatest(total - 1, 0), {capacity})) AS (piece, doc_offset)",
    ).withColumn("n_tokens", F.expr(f"int(least(total - doc_offset, {capacity}))"))
    n_pools = max(math.ceil(pieces.count() / pieces_per_pool), 1)
    distribute_package(docs.sparkSession)
    schema = StructType.fromDDL(_PACKED_SCHEMA).add(
        "cluster", docs.schema["cluster"].dataType
    )
    schema = schema.add("filled", "integer")
    packed = (
        pieces.withColumn("pool", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_pools)))
        .groupBy("pool")
        .applyInArrow(lambda pool: _pack_pool(pool, capacity), schema)
    )
    if n_pools == 1:
        return packed.drop("cluster", "filled")
    with scratch_tables(docs.sparkSession) as materialize:
        packed = materialize(packed)
        is_partially_filled = F.col("filled").between(1, capacity - 1)
        repacked = (
            _assign_pools_by_fill(packed.filter(is_partially_filled), pieces_per_pool)
            .groupBy("pool")
            .applyInArrow(lambda pool: _repack_pool(pool, capacity), schema)
        )
        return stored(
            packed.filter(~is_partially_filled)
            .union(repacked)
            .drop("cluster", "filled")
        )


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
) -> list[tuple[int, int] | None]:
    """Assign each piece, in input order, to the best-fitting bin that has no conflict.

    Returns each piece's bin index and offset, or None for an empty piece. Ties go to the bin that
    was opened first.
    """
    # Sorted ascending: (remaining capacity, bin index, source bitmask, cluster bitmask).
    open_bins: list[tuple[int, int, int, int]] = []
    placements, n_bins = [], 0
    for size, source_bit, cluster_bit in zip(
        sizes, _bits(sources), _bits(clusters), strict=True
    ):
        if not size:
            placements.append(None)
            continue
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_idx, source_mask, cluster_mask = open_bins[i]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[i]
                break
        else:
            remaining = capacity
            bin_idx = n_bins
            source_mask = 0
            cluster_mask = 0
            n_bins += 1
        placements.append((bin_idx, capacity - remaining))
        if remaining > size:
            insort(
                open_bins,
                (
                    remaining - size,
                    bin_idx,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )
    return placements


def _bits(values: Sequence[Hashable]) -> list[int]:
    """Encode each distinct value as a unique single-bit mask, and None as 0."""
    bit_by_value = {value: 1 << i for i, value in enumerate(dict.fromkeys(values))} | {
        None: 0
    }
    return [bit_by_value[value] for value in values]


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Assign each piece a bin and offset, and add its bin's total token count as ``filled``."""
    pool = _sort_by_packing_difficulty(pool, capacity)
    sizes = pool["n_tokens"].to_pylist()
    placements = pack_best_fit(
        sizes, pool["source"].to_pylist(), pool["cluster"].to_pylist(), capacity
    )
    fill_by_bin = {
        pos[0]: pos[1] + size
        for pos, size in zip(placements, sizes, strict=True)
        if pos
    }
    base_bin_id = pool["pool"][0].as_py() << 32
    return (
        pool.select(["doc_id", "piece", "doc_offset", "n_tokens", "source"])
        .append_column(
            "bin_id",
            pa.array([pos and base_bin_id + pos[0] for pos in placements], pa.int64()),
        )
        .append_column(
            "bin_offset", pa.array([pos and pos[1] for pos in placements], pa.int32())
        )
        .append_column("cluster", pool["cluster"])
        .append_column(
            "filled",
            pa.array(
                [fill_by_bin[pos[0]] if pos else 0 for pos in placements], "int32"
            ),
        )
    )


def _assign_pools_by_fill(pieces: DataFrame, pieces_per_pool: int) -> DataFrame:
    """Partition whole bins by ascending fill level into pools of about ``pieces_per_pool`` pieces.

    Collects one count per fill level, so the rows sent to the driver are bounded by bin capacity.
    """
    fill_levels, cumulative_count = [], 0
    for fill_level, count in sorted(pieces.groupBy("filled").count().collect()):
        fill_levels.append((fill_level, cumulative_count, count))
        cumulative_count += count
    ranges = create_local_df(
        pieces.sparkSession, fill_levels, "filled int, emptier bigint, alike bigint"
    )
    pool = F.expr(
        f"(emptier + pmod(xxhash64(bin_id), alike)) DIV {pieces_per_pool} AS pool"
    )
    joined = lookup_join(
        pieces, ranges, ["filled"], "bin_id", "inner", len(fill_levels)
    )
    return joined.select(*pieces.columns, pool)


def _repack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Repack a pool into fewer bins, reusing its bin ids; keep its packing if no bin is saved."""
    repacked = _pack_pool(pool, capacity)
    original_bin_ids = np.unique(pool["bin_id"])
    new_bin_ids, bin_indices = np.unique(repacked["bin_id"], return_inverse=True)
    if len(new_bin_ids) >= len(original_bin_ids):
        return pool.select(repacked.column_names)
    col_idx = repacked.column_names.index("bin_id")
    return repacked.set_column(
        col_idx, "bin_id", pa.array(original_bin_ids[bin_indices])
    )


def _sort_by_packing_difficulty(pool: pa.Table, capacity: int) -> pa.Table:
    """Sort pieces, descending, by fraction of bin capacity plus fraction of the pool in conflict.

    Sorting by size alone would put a hot source's small pieces last, where each needs its own bin.
    """
    difficulty = pool["n_tokens"].to_numpy() / capacity
    for col_name in ("source", "cluster"):
        values = pool[col_name].to_pylist()
        conflict_counts = Counter(value for value in values if value is not None)
        difficulty += [conflict_counts[value] / len(pool) for value in values]
    return pool.take(np.lexsort((pool["piece"], pool["doc_id"], -difficulty)))
