import glob
import os

import pytest
from pyspark.sql import functions as F
from rill.streaming.versions import VersionedTable, read_versioned


def ids(df):
    return sorted(r.id for r in df.collect())


def ints(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "value int")


def data_files(folder):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{folder}/data/**/*.parquet", recursive=True)}


def test_readers_see_the_old_or_the_new_table(spark, work_dir, monkeypatch):
    table = VersionedTable(f"{work_dir}/t")
    assert table.read(spark) is None
    with pytest.raises(FileNotFoundError):
        read_versioned(spark, f"{work_dir}/t")
    table.replace(spark.range(3), 0)
    old = table.read(spark)
    seen, commit = [], VersionedTable._commit

    def look_first(self, *args):
        # All new data is written by now, but its version is not.
        seen.append(ids(read_versioned(spark, f"{work_dir}/t")))
        commit(self, *args)

    monkeypatch.setattr(VersionedTable, "_commit", look_first)
    table.replace(spark.range(5), 1)
    failing = spark.range(9).select(F.raise_error(F.lit("lost")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="lost"):
        table.replace(failing, 2)
    assert seen == [[0, 1, 2]]
    assert ids(read_versioned(spark, f"{work_dir}/t")) == [0, 1, 2, 3, 4]
    assert ids(old) == [0, 1, 2]  # a reader that began earlier finishes on its version


def test_old_versions_go_but_not_those_of_other_runs(spark, work_dir):
    VersionedTable(f"{work_dir}/t").replace(spark.range(1), 0)
    table = VersionedTable(f"{work_dir}/t", keep=2)
    for number in range(1, 6):
        table.replace(spark.range(number), number)
    folders = sorted(name.split("-")[0] for name in os.listdir(f"{work_dir}/t/data"))
    assert folders == ["0", "4", "5"]
    table.replace(spark.range(99), 5)  # replayed
    assert ids(table.read(spark)) == [0, 1, 2, 3, 4]
