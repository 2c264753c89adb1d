"""Reports over small hand-written tables."""

import datetime as dt

from rill.operators.joins import replayed_interval_join
from rill.plans.event_time import window_top_words
from rill.plans.people import person_visits
from rill.plans.topics import topic_latest_by_key


def at(text):
    return dt.datetime.fromisoformat(f"2024-05-01 {text}")


def write_lines(spark, root, name, values, arrival="12:00:00"):
    rows = [(i, v, arrival) for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "line_id long, value string, t string")
    table.selectExpr("line_id", "value", "to_timestamp('2024-05-01 ' || t) AS arrival_ts").write.parquet(f"{root}/{name}.parquet")


def as_text(rows, *cols):
    return sorted(tuple(str(r[c]) for c in cols) for r in rows)


def test_visits_end_after_more_than_ten_minutes(spark, work_dir):
    write_lines(spark, work_dir, "left_lines", ["Orla,f,2024-05-01 09:00:00", "Orla,f,2024-05-01 09:20:01", "Pia,f,bad"])
    write_lines(spark, work_dir, "right_lines", ["Orla,21,2024-05-01 09:10:00", "Orla,21,2024-05-01 09:10:00"])
    rows = person_visits(spark, work_dir).collect()
    assert as_text(rows, "first_seen", "last_seen", "left_n", "right_n") == [
        ("2024-05-01 09:00:00", "2024-05-01 09:10:00", "1", "2"), ("2024-05-01 09:20:01", "2024-05-01 09:20:01", "1", "0")]


def test_latest_message_of_each_key(spark, work_dir):
    rows = [("t", 0, 1, "k", "old"), ("t", 0, 5, "k", "new"), ("t", 1, 2, "k", "other"), ("t", 0, 7, "gone", None),
            ("t", 0, 3, "gone", "x"), ("t", 0, 8, None, "x"), ("t", 0, 9, "empty", "")]
    table = spark.createDataFrame(rows, "topic string, partition int, offset long, k string, v string")
    table.selectExpr("topic", "partition", "offset", "cast(k AS binary) AS key", "cast(v AS binary) AS value",
                     "current_timestamp() AS timestamp").write.parquet(f"{work_dir}/topic_records.parquet")
    found = topic_latest_by_key(spark, work_dir).collect()
    assert sorted((r.partition, bytes(r.key), r.offset, bytes(r.value)) for r in found) == [
        (0, b"empty", 9, b""), (0, b"k", 5, b"new"), (1, b"k", 2, b"other")]


def test_top_words_of_final_windows(spark, work_dir):
    write_lines(spark, work_dir, "timed_lines", ["2024-05-01 09:00:30,b a c b", "2024-05-01 10:00:00,z"])
    rows = [r for r in window_top_words(spark, work_dir).collect() if str(r.window_end).endswith("09:02:00")]
    assert sorted((r["rank"], r.word, r["count"]) for r in rows) == [(1, "b", 2), (2, "a", 1)]


def test_no_watermark_until_both_streams_have_rows(spark):
    left = spark.createDataFrame([("Orla", at("09:00:00"), 1), ("Pia", at("05:00:00"), 2), ("Edda", at("09:30:00"), 3)],
                                 "n1 string, t1 timestamp, batch_start int")
    right = spark.createDataFrame([("Pia", at("05:00:30"), 2), ("Orla", at("09:00:20"), 3), ("Kofi", at("09:40:00"), 3)],
                                  "n2 string, t2 timestamp, batch_start int")
    joined = replayed_interval_join(left, right, ("n1", "n2"), ("t1", "t2"))
    # Pia's row of the second batch is hours older than Orla's of the first, but the right stream was silent then.
    assert sorted((r.n1, r.n2) for r in joined.collect()) == [("Orla", "Orla"), ("Pia", "Pia")]
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan


def test_refreshing_profiles_again_changes_nothing(spark):
    from rill.plans.people import refreshed_profiles

    stored = spark.createDataFrame([("Orla", "f"), ("Orla", "x"), ("Pia", None), ("Pia", None)], "name string, sex string")
    reports = spark.createDataFrame([("Orla", "old", at("09:00"), at("10:00"), 1), ("Orla", "", at("09:30"), at("09:40"), 2),
                                     ("Kofi", "m", at("09:00"), at("10:00"), 3)],
                                    "name string, sex string, ts timestamp, arrival_ts timestamp, line_id long")
    once = refreshed_profiles(stored, reports)
    rows = sorted(map(str, once.collect()))
    assert sorted((r.name, r.sex or "") for r in once.collect()) == [("Kofi", "m"), ("Orla", ""), ("Pia", ""), ("Pia", "")]
    assert sorted(map(str, refreshed_profiles(once, reports).collect())) == rows


def test_latest_fact_of_an_earlier_period_or_the_same_moment(spark):
    from rill.operators.joins import join_as_of

    rows = spark.createDataFrame([(1, "k", at("12:00")), (2, "k", at("08:00")), (3, None, at("12:00")), (4, "k", at("09:10"))],
                                 "id int, k string, t timestamp")
    facts = spark.createDataFrame([("k", at("09:10"), 1, "a"), ("k", at("09:10"), 2, "b"), (None, at("09:00"), 1, "none"),
                                   ("k", at("12:01"), 3, "later")], "k string, t timestamp, n int, v string")
    found = join_as_of(rows, facts, "k", "t", order=("n",)).select("id", "fact.v").collect()
    assert sorted((r.id, r.v) for r in found) == [(1, "b"), (2, None), (3, None), (4, "b")]
