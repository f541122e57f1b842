import random
import statistics
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted_rows, settings, count_shuffle_rows
from tillhouse.execution import create_local_df
from tillhouse.operators import joins, keys, ordering, quantiles

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_df(spark, rows, "k string, v int")


def test_deduplicate_strict_removes_exact_duplicates_including_nulls(pairs):
    df = pairs(("a", 1), ("a", 1), ("b", None), ("b", None))
    assert collect_sorted_rows(keys.deduplicate_strict(df, ["k"])) == [
        ("a", 1),
        ("b", None),
    ]


@pytest.mark.parametrize("other", [2, None])
def test_deduplicate_strict_raises_on_conflict_and_reports_key(pairs, other):
    with pytest.raises(SparkRuntimeException, match="Conflicting v for key a"):
        keys.deduplicate_strict(pairs(("a", 1), ("a", other)), ["k"]).collect()


def test_get_latest_per_key_preserves_nulls(spark):
    versions = [("a", None, "first", None), ("a", 2, None, 2), ("a", 1, "older", 1)]
    df = create_local_df(spark, versions, "k string, version int, v string, since int")
    latest_df = keys.get_latest_per_key(df, ["k"], ["version"], lowest=["since"])
    assert collect_sorted_rows(latest_df) == [("a", 2, None, None)]


def test_upsert_overwrites_existing_rows_and_insert_missing_preserves_them(pairs):
    target_df = pairs(("a", 1), ("b", 2))
    source_df = pairs(("b", None), ("c", 3))
    merged_df = keys.upsert(target_df, source_df, ["k"])
    assert collect_sorted_rows(merged_df) == [("a", 1), ("b", None), ("c", 3)]
    assert collect_sorted_rows(
        keys.upsert(merged_df, source_df, ["k"])
    ) == collect_sorted_rows(merged_df)
    assert collect_sorted_rows(keys.insert_missing(target_df, source_df, ["k"])) == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
    ]


def test_new_surrogate_ids_start_after_max_existing_id(pairs):
    df = pairs(("z", 0), ("m", 0), ("a", 0)).select("k")
    result = keys.with_surrogate_ids(df, pairs(("m", 2), ("gone", 7)), ["k"], "v")
    assert collect_sorted_rows(result) == [("a", 8), ("m", 2), ("z", 9)]


def test_range_partitioned_ordering_matches_global_window(spark):
    rng = random.Random(1)
    data = [
        (n, rng.choice([None, 5, 5, rng.randrange(60)]), Decimal(n) / 4)
        for n in range(400)
    ]
    df = create_local_df(spark, data, "id int, score int, amount decimal(10,2)")
    sort_cols = [F.desc_nulls_first("score")]
    score_window = Window.orderBy(*sort_cols)
    expected = df.select(
        "*",
        F.row_number().over(Window.orderBy(*sort_cols, "id")).alias("number"),
        F.rank().over(score_window).alias("rank"),
        F.sum("amount").over(score_window).alias("total"),
    )
    with settings(spark, NO_COALESCE_CONF):
        actual = ordering.with_row_number(df, [*sort_cols, "id"], "number")
        actual = ordering.with_rank(actual, sort_cols, "rank")
        actual = ordering.with_running_total(actual, sort_cols, "amount", "total")
        assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_top_and_bottom_k_breaks_ties_by_name_and_skips_nulls(pairs):
    result = ordering.top_and_bottom_k(
        pairs(("b", 1), ("a", 1), ("c", 9), ("d", None)), "v", "k", 2
    )
    assert collect_sorted_rows(result, "side", "place", "k") == [
        ("bottom", 1, "a"),
        ("bottom", 2, "b"),
        ("top", 1, "c"),
        ("top", 2, "a"),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join_and_mitigates_skew(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    df = spark.range(6000).selectExpr(
        "id", "IF(id % 2 = 0, 0, nullif(id % 50, 7)) AS k"
    )
    lookup_df = spark.range(40).selectExpr("id AS k", "id * 10 AS v")
    with settings(
        spark, NO_COALESCE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = joins.lookup_join(df, lookup_df, ["k"], "id", how)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(lookup_df, "k", how)
        )
        partition_sizes_df = (
            joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        assert max(size for _, size in partition_sizes_df.collect()) < 6000 / 5


@pytest.mark.parametrize(
    "values",
    [
        [4.0],
        [1.0, None, 2.0],
        [5.0] * 900 + [1.0, 9.0],
        [n**3 % 7919 for n in range(20_000)],
    ],
    ids=["single", "even with null", "ties", "many"],
)
def test_median_is_exact(spark, values):
    df = create_local_df(spark, [(value,) for value in values], "x double")
    expected = statistics.median(value for value in values if value is not None)
    assert quantiles.exact_median(df, "x") == expected


def test_median_is_exact_when_outside_initial_bracket(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "_BRACKET", (0.1, 0.2))
    assert quantiles.exact_median(spark.range(1000), "id") == 499.5
    assert quantiles.exact_median(spark.range(0), "id") is None


@pytest.mark.usefixtures("too_large_to_broadcast")
def test_salted_join_shuffles_each_side_about_once(spark):
    df = spark.range(20_000).selectExpr("id", "IF(id % 3 = 0, 0, id DIV 4) AS k")
    lookup_df = spark.range(5000).selectExpr("int(id) AS k")
    joined_df = joins.salted_join(df, lookup_df, ["k"], "id")
    assert 25_000 < count_shuffle_rows(joined_df) < 25_500
    assert joined_df.count() == 20_000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("id", "nullif(id % 7, 0) AS part")
    keys_df = df.filter("id % 10 = 0")
    filtered_df = joins.bloom_semi_join(df, keys_df, ["id", "part"])
    assert keys_df.exceptAll(filtered_df).isEmpty() and filtered_df.count() < 20_020
    assert (
        filtered_df.count() + joins.bloom_anti_join(df, keys_df, ["id", "part"]).count()
        == 200_000
    )


@pytest.mark.usefixtures("too_large_to_broadcast")
@pytest.mark.parametrize("how", ["inner", "left_anti"])
@pytest.mark.parametrize(
    ("broadcast_rows", "filtered_keys", "most_shuffled"),
    [(50, 50, 0), (0, 50, 150), (0, 0, 5050)],
)
def test_selective_join_matches_plain_join_for_every_strategy(
    spark, monkeypatch, how, broadcast_rows, filtered_keys, most_shuffled
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "FILTERED_KEYS", filtered_keys)
    df = spark.range(5000).selectExpr("nullif(id, 7) AS id")
    keys_df = spark.range(0, 5000, 100)
    joined_df = joins.selective_join(df, keys_df, ["id"], how)
    assert count_shuffle_rows(joined_df) <= most_shuffled
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(keys_df, "id", how)
    )
