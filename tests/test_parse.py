import csv
import json

from pyspark.sql import functions as F

from rill.functions.parse import csv_fields, to_event_time, to_int32
from rill.operators.records import parse_delimited


def test_event_time_is_strict(spark):
    texts = ["2019-09-30 10:00:00", "2019-09-31 10:00:00", "2019/09/03 10:00:00", "10:55",
             "", "null", " 2019-09-30 10:00:00", "2019-09-30 24:00:00", "2020-02-29 23:59:59",
             "2019-09-30 10:00:00.5"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r.s: r.t for r in df.select("s", to_event_time("s").alias("t")).collect()}
    valid = {t for t, v in got.items() if v is not None}
    assert valid == {"2019-09-30 10:00:00", "2020-02-29 23:59:59"}


def test_int32(spark):
    texts = ["7", "007", "-5", "+5", " 42 ", "2147483647", "2147483648", "1.5", "1e3", "x", "", "٣"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", to_int32("s").alias("u"), to_int32("s", signed=True, trim=True).alias("s2")).collect()
    got = {r.s: (r.u, r.s2) for r in rows}
    assert got["7"] == (7, 7) and got["007"] == (7, 7)
    assert got["-5"] == (None, -5) and got["+5"] == (None, 5)
    assert got[" 42 "] == (None, 42)
    assert got["2147483647"] == (2147483647, 2147483647)
    for bad in ["2147483648", "1.5", "1e3", "x", "", "٣"]:
        assert got[bad] == (None, None), bad


# Made-up person lines for the tests, including malformed ones.
CSV_LINES = ['lisi,18,male', 'lisi,male,18', '"li, si",20,male', 'a,"1,5",b', 'x, 30 ,f',
             'short,1', 'extra,2,m,more', '"q""uote",3,f', 'name,age,sex', '﻿bom,4,m',
             'big,9999999999,m', ',,', 'neg,-3,f']


def test_csv_fields_match_python_csv(spark):
    df = spark.createDataFrame([(v,) for v in CSV_LINES], "v string")
    got = {r.v: list(r.f) for r in df.select("v", csv_fields("v").alias("f")).collect()}
    for line in CSV_LINES:
        assert got[line] == next(csv.reader([line])), line


# Made-up JSON person lines for the tests, including malformed ones.
JSON_LINES = ['{"name": "ana", "age": 20, "sex": "female"}', '{"name": "bo", "age": null}',
              '{"name": "cy", "age": "30"}', '{"name": "di", "age": 30.5}', '{"name": "ed", "age": true}',
              '{"name": "fu", "age": 1e3}', '{"Name": "ga", "AGE": 3, "sex": "m"}',
              '{"name": "hu", "age": 99999999999999999999}', '{"name": "ik"', '[1, 2]',
              '{"name": "jo", "age": 5} trailing', '{"sex": "f", "age": 41, "name": "ka", "x": 1}',
              'not json', '{"name": null, "age": 21}']


def python_person(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return (None, None, None)
    if not isinstance(obj, dict):
        return (None, None, None)
    age = obj.get("age")
    if not (isinstance(age, int) and not isinstance(age, bool) and -2**63 <= age < 2**63):
        age = None
    text = lambda v: v if isinstance(v, str) else None
    return (text(obj.get("name")), age, text(obj.get("sex")))


def python_bad(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return True
    if not isinstance(obj, dict):
        return True
    age = obj.get("age")
    return age is not None and not (isinstance(age, int) and not isinstance(age, bool)
                                    and -2**63 <= age < 2**63)


def test_positional_fields(spark):
    df = spark.createDataFrame([("1,2019-09-14 11:50:00,dog",), ("2,bad",), ("3,2019-09-14 11:50:00,,x",)], "value string")
    rows = parse_delimited(df, [("id", "text"), ("ts", "time"), ("name", "text")]).collect()
    assert [(r.id, r.ts is not None, r["name"]) for r in rows] == [("1", True, "dog"), ("2", False, None), ("3", True, "")]


def test_on_error_policies(spark):
    lines = ["1,2019-09-14 11:50:00,5", "2,bad,6", "3,2019-09-14 11:51:00"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    fields = [("id", "text"), ("ts", "time"), ("n", "int")]
    assert len(parse_delimited(df, fields).collect()) == 3
    assert [r.id for r in parse_delimited(df, fields, on_error="drop").collect()] == ["1"]
    import pytest
    with pytest.raises(Exception, match="malformed line"):
        parse_delimited(df, fields, on_error="fail").collect()


def test_declared_schema_types(spark):
    from rill.operators.records import parse_csv_records, parse_json_records
    df = spark.createDataFrame([("x, -7 ,9999999999,2019-09-14 11:50:00,TRUE,1.5",), ("",)], "value string")
    r = parse_csv_records(df, "s string, i int, l bigint, t timestamp, b boolean, d double").collect()
    assert len(r) == 1
    assert (r[0].s, r[0].i, r[0].l, r[0].b, r[0].d) == ("x", -7, 9999999999, True, 1.5)
    assert r[0].t is not None
    j = spark.createDataFrame([('{"a": 1, "b": "z"}',), ('{"a": "1"}',)], "value string")
    assert [tuple(x) for x in parse_json_records(j, "a bigint, b string").collect()] == [(1, "z"), (None, None)]


def test_age_fields_follow_the_jvm_integer_parser(spark):
    df = spark.createDataFrame([("a,30",), ("b, 30",), ("c,-1",), ("d,+2",), ("e,18.5",), ("f,",)], "value string")
    got = {r["name"]: r.age for r in parse_delimited(df, [("name", "text"), ("age", "signed_int")]).collect()}
    assert got == {"a": 30, "b": None, "c": -1, "d": 2, "e": None, "f": None}
    padded = parse_delimited(df, [("name", "text"), ("age", "padded_int")]).collect()
    assert {r["name"]: r.age for r in padded}["b"] == 30


def test_event_time_is_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2019-09-02 00:05:34",), ("2019-03-10 02:30:00",)], "s string")
        got = [r.u for r in df.select(F.unix_seconds(to_event_time("s")).alias("u")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [1567382734, 1552185000]
