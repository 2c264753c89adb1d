"""Joins that return every pair of equal keys deal them evenly over tasks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rill.operators import joins
from rill.plans import people


@pytest.mark.parametrize("job", [people.join_streams_inner, people.join_streams_inner_watermarked],
                         ids=lambda j: j.__name__)
def test_no_task_makes_most_pairs_of_a_frequent_name(spark, work_dir, job):
    # Made up for the test: one person is in nearly all lines.
    for table, second in (("left_lines", "female"), ("right_lines", "30")):
        name = F.when(F.col("id") < 2_500, "Ana").otherwise(F.concat(F.lit("Bo"), F.col("id")))
        spark.range(2_600).select(
            F.col("id").alias("line_id"), F.concat(name, F.lit(f",{second},2024-05-01 09:00:00")).alias("value"),
            F.lit(dt.datetime(2024, 5, 1, 9, 30)).alias("arrival_ts"),
        ).write.parquet(f"{work_dir}/{table}.parquet")
    made = [r["count"] for r in job(spark, work_dir).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(made) == 2_500**2 + 100
    assert max(made) < sum(made) / 2


@pytest.mark.parametrize("row_id", ["id", None])
def test_blocks_lose_and_repeat_no_pair(spark, monkeypatch, row_id):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 3)
    keys = ["a"] * 20 + ["b"] * 4 + ["c", None, None, "d"]
    left = spark.createDataFrame([(i, k, i % 5) for i, k in enumerate(keys)], "id int, k string, x int")
    right = spark.createDataFrame([(i, k, i % 3) for i, k in enumerate(keys[5:] + ["b", "e"])], "id int, k string, y int")
    if row_id is None:
        left, right = left.drop("id"), right.drop("id")
    found = joins.join_all_pairs(left, right, "k", row_id).select("k", "x", "y")
    plain = left.join(right, "k").select("k", "x", "y")
    assert sorted(found.collect()) == sorted(plain.collect())
    assert joins.join_all_pairs(left.limit(0), right, ["k"], row_id).count() == 0
