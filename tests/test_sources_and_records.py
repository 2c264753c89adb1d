import datetime as dt
import os

from rill.operators.joins import enrich
from rill.operators.records import map_records, parse_json_people
from rill.sources.files import read_csv_stream, read_json_stream
from rill.sources.lines import read_lines
from rill.sources.rate import read_rate_batches
from rill.sources.tables import static_table
from rill.streaming.runner import run_available
from tests.streams import LineFeed

# Made up for the test: above, at and below the limit of 20, without an age, and with one as text.
PEOPLE = ['{"name": "Orla", "age": 21, "sex": "female"}', '{"age": 64, "name": "Tomas Brandt"}',
          '{"name": "Pia", "age": 20}', '{"name": "Kofi", "age": null, "sex": "male"}',
          '{"name": "Edda", "age": "33"}']


def test_enrich_inner_and_left(spark):
    stream = spark.createDataFrame([("Orla", 7), ("Nils", None), ("Orla", 8)], "name string, age int")
    table = static_table(spark, [("Orla", "female"), ("Edda", None)], "name string, sex string")
    inner = sorted(tuple(r) for r in enrich(stream, table, "name").collect())
    assert inner == [("Orla", 7, "female"), ("Orla", 8, "female")]
    left = sorted(tuple(r) for r in enrich(stream, table, "name", "left").collect())
    assert left == [("Nils", None, None), ("Orla", 7, "female"), ("Orla", 8, "female")]


def test_arrival_stamp_is_file_time(spark, work_dir):
    feed = LineFeed(f"{work_dir}/lines")
    feed.add("a b", "", "  ")
    df = read_lines(spark, feed.root, arrival_time=True, stream=False)
    rows = df.collect()
    assert sorted(r.value for r in rows) == ["", "  ", "a b"]
    assert {r.timestamp for r in rows} == {dt.datetime.fromtimestamp(1_600_000_000)}


def test_rate_micro_batch_rows(spark, work_dir):
    rate = read_rate_batches(spark, rows_per_batch=100)
    run_available(rate, fmt="parquet", path=f"{work_dir}/out", checkpoint=f"{work_dir}/ck")
    out = spark.read.parquet(f"{work_dir}/out")
    assert out.columns == ["timestamp", "value"]
    assert sorted(r.value for r in out.collect()) == list(range(100))


def test_declared_schema_file_streams(spark, work_dir):
    os.makedirs(f"{work_dir}/csv/year=2019/month=9")
    with open(f"{work_dir}/csv/year=2019/month=9/a.csv", "w") as fh:
        fh.write("Edda,52,female\nKofi,male,9\n\n")
    people = read_csv_stream(spark, f"{work_dir}/csv", "name string, age int, sex string")
    run_available(people, fmt="parquet", path=f"{work_dir}/out", checkpoint=f"{work_dir}/ck")
    rows = sorted(tuple(r) for r in spark.read.parquet(f"{work_dir}/out")
                  .select("name", "age", "sex", "year", "month").collect())
    assert rows == [("Edda", 52, "female", 2019, 9), ("Kofi", None, "9", 2019, 9)]
    os.makedirs(f"{work_dir}/json")
    with open(f"{work_dir}/json/a.json", "w") as fh:
        fh.write("\n".join(PEOPLE[:2]) + "\n")
    people = read_json_stream(spark, f"{work_dir}/json", "name string, age bigint")
    run_available(people, fmt="orc", path=f"{work_dir}/orc", checkpoint=f"{work_dir}/ck2")
    assert sorted(tuple(r) for r in spark.read.orc(f"{work_dir}/orc").collect()) == [("Orla", 21), ("Tomas Brandt", 64)]


def test_json_lines_must_be_one_object(spark):
    lines = ['{"name": "Pia"}\t', '{"name": "Pia"} {"b": 2}', '{"name": "Pia"} }', "{'name': 'Pia'}", "[1]", "7"]
    rows = parse_json_people(spark.createDataFrame(enumerate(lines), "i int, value string"), keep=("i",)).collect()
    assert {r.i: r.name for r in rows} == {0: "Pia", 1: None, 2: None, 3: None, 4: None, 5: None}


def test_map_records_keeps_integers_and_nulls(spark):
    numbers = spark.createDataFrame([(9007199254740993,), (None,)], "n bigint").coalesce(1)
    rows = map_records(numbers, lambda r: [{"n": r["n"], "kind": type(r["n"]).__name__}], "n bigint, kind string").collect()
    assert {tuple(r) for r in rows} == {(9007199254740993, "int"), (None, "NoneType")}
