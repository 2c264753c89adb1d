"""Each job equals its SQL restatement, run by DuckDB over the same tables."""

import collections
import datetime as dt
import os

import duckdb
import pytest

from rill.plans import event_time, ids, integers, people, topics, word_counts
from rill.plans.sql import BY_JOB

MODULES = [word_counts, event_time, ids, people, topics, integers]
TABLES = ["word_lines", "timed_lines", "id_lines", "int_lines", "left_lines", "right_lines",
          "person_csv", "person_json", "person_profiles", "topic_records"]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    return value


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, collections.Counter(tuple(norm(v) for v in row) for row in result.fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_equals_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    df = job(name)(spark, root)
    got = collections.Counter(tuple(norm(v) for v in row) for row in df.collect())
    cols, want = duck(root, BY_JOB[name])
    assert df.columns == cols
    assert got == want
