"""Streams over delivered line files resume from their checkpoint."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from rill.plans import event_time, ids, integers, word_counts


class Files:
    """A folder of Parquet line files, each newer than the one before."""

    def __init__(self, folder):
        self.folder, self.count = folder, 0
        os.makedirs(folder)

    def add(self, *lines):
        path = f"{self.folder}/{self.count}.parquet"
        pq.write_table(pa.table({"value": list(lines)}), path)
        self.count += 1
        os.utime(path, (1_600_000_000 + self.count,) * 2)


def test_dedup_remembers_ids_and_watermark(spark, work_dir):
    files = Files(f"{work_dir}/in")

    def passed():
        rows = ids.dedup_delivered(spark, files.folder, f"{work_dir}/out", state_partitions=1)
        return sorted((r.id, r.name) for r in rows.collect())

    files.add("1,2019-09-03 10:00:00,a", "4,2019-09-03 10:05:00,b")
    files.add("2,2019-09-03 10:03:00,late", "5,2019-09-03 10:03:01,on time")
    assert passed() == [("1", "a"), ("4", "b"), ("5", "on time")]
    files.add("1,2019-09-03 12:00:00,again", "3,2019-09-03 10:01:00,late", "6,2019-09-03 12:00:00,c")
    assert passed() == [("1", "a"), ("4", "b"), ("5", "on time"), ("6", "c")]


def test_windows_are_written_once(spark, work_dir):
    files = Files(f"{work_dir}/in")

    def word(name):
        rows = event_time.window_counts_delivered(spark, files.folder, f"{work_dir}/out", state_partitions=1)
        return sorted((r.window_start.strftime("%H:%M"), r["count"]) for r in rows.where(f"word = '{name}'").collect())

    files.add("2019-09-03 10:00:00,a")
    assert word("a") == []
    files.add("2019-09-03 10:01:00,a", "2019-09-03 10:08:00,b")
    assert [n for _, n in word("a")] == [2, 2, 2]  # those that end by 10:06
    files.add("2019-09-03 11:00:00,b")
    assert [n for _, n in word("a")] == [2, 2, 2, 2, 2]


def test_topic_gets_each_changed_total(spark, work_dir):
    files = Files(f"{work_dir}/in")

    def messages():
        rows = word_counts.publish_delivered_counts(spark, files.folder, f"{work_dir}/out", state_partitions=1)
        return sorted((r.batch_id, r.value) for r in rows.collect())

    files.add("a b", "a")
    assert messages() == [(0, "a,2"), (0, "b,1")]
    files.add("b c")
    assert messages() == [(0, "a,2"), (0, "b,1"), (1, "b,2"), (1, "c,1")]


def test_integers_fan_out(spark, work_dir):
    files, out = Files(f"{work_dir}/in"), f"{work_dir}/out"
    files.add("1 2 x", "2")
    files.add("y")
    files.add("7")
    files.add("z")
    integers.fan_out_delivered(spark, files.folder, out)
    assert sorted(map(tuple, integers.fan_out_batches(spark, out).collect())) == [(0, 1), (0, 2), (0, 2), (2, 7)]
    assert [r.value for r in integers.fan_out_table(spark, out).collect()] == [7]
    bad = spark.read.option("recursiveFileLookup", "true").json(f"{out}/quarantine")
    assert sorted(r.token for r in bad.collect()) == ["x", "y", "z"]
