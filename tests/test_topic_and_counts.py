import datetime as dt

from rill.operators.aggregates import count_by, distinct_values, sorted_result, top_k

T = dt.datetime(2019, 9, 2, 0, 0)

# Made-up message-log records: null keys and payloads, an invalid UTF-8
# payload, and a producer retry that repeats a key and value later.
LOG = [
    (b"k1", b"a b", "lines", 0, 200000, T, 0),
    (b"k1", b"a", "lines", 0, 200001, T, 0),
    (None, b"\xffx", "lines", 0, 200002, T, 0),
    (b"k1", b"a", "lines", 0, 200004, T, 0),
    (None, None, "lines", 1, 5, T, 0),
    (b"k2", b"", "lines-audit", 0, 0, T, 1),
]
SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def test_counts_order_and_top_k_ties(spark):
    words = spark.createDataFrame([(w,) for w in "b a c b a d".split()], "word string")
    counts = count_by(words, "word")
    assert sorted(tuple(r) for r in counts.collect()) == [("a", 2), ("b", 2), ("c", 1), ("d", 1)]
    assert [(r["rank"], r.word) for r in top_k(counts, "word", "count", 3).collect()] == [(1, "a"), (2, "b"), (3, "c")]
    assert [r.word for r in sorted_result(counts, "word").collect()] == ["a", "b", "c", "d"]
    assert sorted(r.word for r in distinct_values(words, "word").collect()) == ["a", "b", "c", "d"]


def test_a_table_keeps_its_scan_partitions(spark, work_dir):
    from rill.sources.tables import read_table
    for files in (1, 3):
        root = f"{work_dir}/{files}"
        spark.range(0, 90, 1, files).write.parquet(f"{root}/numbers.parquet")
        plan = read_table(spark, root, "numbers").groupBy("id").count()._jdf.queryExecution().optimizedPlan().toString()
        assert "Repartition" not in plan
