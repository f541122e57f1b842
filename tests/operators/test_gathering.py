import pytest
from pyspark.sql import functions as F

from tillhouse.operators import gathering


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(gathering, "ROWS_PER_TASK", 1000)


@pytest.mark.parametrize("in_ranges", [False, True])
@pytest.mark.parametrize("distinct", [10_000, 40_000])
def test_partition_size_is_bounded_regardless_of_table_size_or_skew(
    spark, distinct, in_ranges
):
    df = spark.range(-distinct // 2, distinct).selectExpr(
        "IF(id > 0, id DIV 10, NULL) AS owner", "greatest(id, 0) AS item"
    )
    repartitioned_df = gathering.repartition_by_group(
        df, ["owner"], in_ranges=in_ranges
    )
    result = repartitioned_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(result["item"]) == list(range(distinct))
    assert result.groupby("owner").task.nunique().max() == 1
    assert result.task.value_counts().max() < 1500
