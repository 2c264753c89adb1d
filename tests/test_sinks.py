import os

import pytest
from pyspark.sql import functions as F

from rill.functions.text import SPACE
from rill.operators.aggregates import count_by, top_k
from rill.operators.tokens import tokenize
from rill.plans.integers import run_integer_fan_out
from rill.sources.lines import read_lines
from rill.streaming.runner import run_available, start
from rill.streaming.sinks import preview, publish_table, sample_rows, topic_log_writer, topic_message
from rill.streaming.versions import read_versioned
from tests.streams import LineFeed


def values(spark, path):
    return sorted(r.value for r in spark.read.json(path).collect())


def test_integer_fan_out_per_batch(spark, work_dir):
    feed = LineFeed(f"{work_dir}/ints")
    out = f"{work_dir}/out"
    q = run_integer_fan_out(read_lines(spark, feed.root, max_files_per_trigger=1), out,
                            trigger={"processingTime": "100 milliseconds"})
    try:
        for line in ["1 2", "3", "x -"]:
            feed.add(line)
            q.processAllAvailable()
    finally:
        q.stop()
    batches = sorted(os.listdir(f"{out}/batches"))
    assert batches == ["0", "1"]
    assert values(spark, f"{out}/batches/0") == [1, 2]
    assert values(spark, f"{out}/batches/1") == [3]
    assert sorted(r.value for r in read_versioned(spark, f"{out}/table").collect()) == [3]
    assert [r.token for r in spark.read.json(f"{out}/quarantine/2").collect()] == ["x"]


def test_published_table_and_update_mode(spark, work_dir):
    feed = LineFeed(f"{work_dir}/words")
    lines = read_lines(spark, feed.root, max_files_per_trigger=1)
    counts = count_by(tokenize(lines, "value", SPACE), "word")
    published = start(counts, foreach_batch=publish_table("live_counts", f"{work_dir}/table", spark),
                      mode="complete", checkpoint=f"{work_dir}/ck1",
                      trigger={"processingTime": "100 milliseconds"})
    updates = start(counts, fmt="memory", query_name="update_counts", mode="update",
                    checkpoint=f"{work_dir}/ck2", trigger={"processingTime": "100 milliseconds"})
    try:
        feed.add("a b a")
        published.processAllAvailable()
        updates.processAllAvailable()
        first = len(spark.table("update_counts").collect())
        feed.add("b c")
        published.processAllAvailable()
        updates.processAllAvailable()
        table = {r.word: r["count"] for r in spark.sql("SELECT word, count FROM live_counts").collect()}
        assert table == {"a": 2, "b": 2, "c": 1}
        step2 = {r.word: r["count"] for r in spark.table("update_counts").collect()[first:]}
        assert step2 == {"b": 2, "c": 1}
        top = [(r["rank"], r.word) for r in top_k(spark.table("live_counts"), "word", "count", 2).collect()]
        assert top == [(1, "a"), (2, "b")]
    finally:
        published.stop()
        updates.stop()


def test_file_sink_restart_neither_loses_nor_repeats(spark, work_dir):
    feed = LineFeed(f"{work_dir}/in")
    feed.add("ab1", "cd")

    def run():
        words = tokenize(read_lines(spark, feed.root), "value", SPACE) \
            .select("word", F.reverse("word").alias("reversed"))
        run_available(words, fmt="json", path=f"{work_dir}/out", checkpoint=f"{work_dir}/ck")
        return sorted((r.word, r.reversed) for r in spark.read.json(f"{work_dir}/out").collect())

    assert run() == [("ab1", "1ba"), ("cd", "dc")]
    assert run() == [("ab1", "1ba"), ("cd", "dc")]
    feed.add("ef")
    assert run() == [("ab1", "1ba"), ("cd", "dc"), ("ef", "fe")]


def test_topic_log_messages(spark, work_dir):
    feed = LineFeed(f"{work_dir}/in")
    feed.add("b,2", "c,1", "b,2")
    messages = topic_message(read_lines(spark, feed.root), ["value"])
    run_available(messages, foreach_batch=topic_log_writer(f"{work_dir}/log", "out", partitions=4),
                  checkpoint=f"{work_dir}/ck")
    log = spark.read.parquet(f"{work_dir}/log")
    rows = log.collect()
    assert sorted(bytes(r.value).decode() for r in rows) == ["b,2", "b,2", "c,1"]
    assert all(r.key is None and r.topic == "out" for r in rows)
    assert log.select("partition", "offset").distinct().count() == 3


def test_topic_log_offsets_unique_per_partition(spark, work_dir):
    feed = LineFeed(f"{work_dir}/in")
    for i in range(6):
        feed.add(*[f"w{i}-{j}" for j in range(50)], "hot", "hot")
    lines = read_lines(spark, feed.root)
    messages = topic_message(lines.withColumn("k", F.when(F.col("value") == "hot", F.lit("h"))),
                             ["value"], key_col="k")
    run_available(messages, foreach_batch=topic_log_writer(f"{work_dir}/log", "out", partitions=3),
                  checkpoint=f"{work_dir}/ck")
    log = spark.read.parquet(f"{work_dir}/log")
    assert log.count() == 312
    assert log.select("partition", "offset").distinct().count() == 312
    assert log.where(F.col("key").isNotNull()).select("partition").distinct().count() == 1


def test_preview_is_bounded(spark, capsys):
    df = spark.range(1000).withColumnRenamed("id", "n")
    assert sample_rows(df, 5).count() == 5
    assert preview(df, 3) is None
    assert "only showing top 3 rows" in capsys.readouterr().out


def test_stream_preview_shows_each_batch(spark, work_dir, capsys):
    feed = LineFeed(f"{work_dir}/in")
    lines = read_lines(spark, feed.root)
    writer = preview(lines, 2)
    feed.add("a", "b", "c")
    run_available(lines, foreach_batch=writer, checkpoint=f"{work_dir}/ck")
    out = capsys.readouterr().out
    assert "batch 0" in out and "only showing top 2 rows" in out


def test_write_topic_log_orders_offsets_by_batch(spark, work_dir):
    from rill.streaming.sinks import BATCH_SHIFT, write_topic_log
    rows = [(None, f"w{i},{b}".encode(), b) for b in range(3) for i in range(40)] + \
           [(b"hot", b"h,1", 0), (b"hot", b"h,2", 2)]
    messages = spark.createDataFrame(rows, "key binary, value binary, batch_id bigint").repartition(5)
    write_topic_log(messages, f"{work_dir}/log", "counts", "batch_id", partitions=3)
    log = spark.read.parquet(f"{work_dir}/log")
    assert log.count() == 122
    assert log.select("partition", "offset").distinct().count() == 122
    per = {(r.partition, r.batch): r.n for r in log.groupBy(
        "partition", F.shiftright("offset", BATCH_SHIFT).alias("batch")).agg(F.count("*").alias("n")).collect()}
    assert sum(per.values()) == 122 and {b for _, b in per} == {0, 1, 2}
    hot = sorted((bytes(r.value), r.offset) for r in log.where(F.col("key").isNotNull()).collect())
    assert hot[0][0] == b"h,1" and hot[0][1] < hot[1][1]


class Upper:
    """A row writer for the tests; it fails at the word "bad", which is made up."""

    def open(self, partition_id, epoch_id):
        self.place = f"{epoch_id}"

    def process(self, row):
        if row.value == "bad":
            raise ValueError("bad row")
        return f"{self.place} {row.value.upper()}" if row.value else None

    def close(self, error):
        self.place = None


def test_row_writer_stores_its_lines_once(spark, work_dir):
    from rill.streaming.sinks import rows_through
    write = rows_through(Upper(), f"file:{work_dir}/rows")
    batch = spark.createDataFrame([("a",), ("b",), ("",)], "value string").repartition(3)
    write(batch, 4)
    write(batch, 4)
    with pytest.raises(Exception, match="bad row"):
        write(spark.createDataFrame([(w,) for w in ("x", "y", "bad", "z")], "value string").repartition(4), 5)
    assert sorted(r.value for r in spark.read.text(f"{work_dir}/rows").collect()) == ["4 A", "4 B"]


def test_split_files_in_one_job(spark, work_dir):
    from rill.streaming.sinks import split_files
    write = split_files({"valid": f"{work_dir}/good", "invalid": f"{work_dir}/bad"}, "outcome")
    rows = spark.createDataFrame([(1, None, "valid"), (None, "x", "invalid"), (1, None, "valid")], "value int, token string, outcome string")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("split", "split")
    assert write(rows, 0) == {"valid", "invalid"}
    assert len(tracker.getJobIdsForGroup("split")) == 1
    spark.sparkContext.setJobGroup("rest", "rest")
    assert write(rows, 0) == {"valid", "invalid"}  # replayed
    assert write(rows.where("value = 1"), 1) == {"valid"} and write(rows.limit(0), 2) == set()
    assert values(spark, f"{work_dir}/good/0") == values(spark, f"{work_dir}/good/1") == [1, 1]
    assert [r.token for r in spark.read.json(f"{work_dir}/bad/0").collect()] == ["x"]
    assert sorted(os.listdir(f"{work_dir}/good")) == ["0", "1"] and os.listdir(f"{work_dir}/bad") == ["0"]
