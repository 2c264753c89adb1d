import datetime as dt
import os

from pyspark.sql import functions as F

from rill.operators.dedup import deduplicate, first_arrivals
from rill.operators import lateness
from rill.operators.joins import interval_join, join_streams
from rill.operators.records import parse_id_lines, parse_person_lines
from rill.operators.tokens import timed_tokens
from rill.operators.windows import windowed_count
from rill.plans.event_time import admitted_window_words
from rill.sources.lines import read_lines
from rill.streaming.runner import start
from tests.streams import LineFeed


def t(hm, day="2019-09-25"):
    return dt.datetime.strptime(f"{day} {hm}", "%Y-%m-%d %H:%M")


def window_stream(spark, root, mode, name):
    lines = read_lines(spark, root, max_files_per_trigger=1)
    words = timed_tokens(lines, keep=(), pos=None)
    counts = windowed_count(words, "ts", ["word"], "10 minutes", "2 minutes", delay="2 minutes")
    return start(counts, fmt="memory", query_name=name, mode=mode,
                 checkpoint=os.path.join(root + "-ck"), trigger={"processingTime": "100 milliseconds"})


def test_lateness_sequence_append_and_update(spark, work_dir):
    feed_a, feed_u = LineFeed(f"{work_dir}/a"), LineFeed(f"{work_dir}/u")
    qa = window_stream(spark, feed_a.root, "append", "lateness_append")
    qu = window_stream(spark, feed_u.root, "update", "lateness_update")
    seen_u = 0
    try:
        steps = ["10:55", "11:00", "10:55", "10:40"]
        want_append = [[], ["10:46", "10:48"], [], []]
        want_update = [
            [("10:46", 1), ("10:48", 1), ("10:50", 1), ("10:52", 1), ("10:54", 1)],
            [("10:52", 2), ("10:54", 2), ("10:56", 1), ("10:58", 1), ("11:00", 1)],
            [("10:50", 2), ("10:52", 3), ("10:54", 3)],
            [],
        ]
        emitted_a = 0
        for step, hm in enumerate(steps):
            feed_a.add(f"2019-09-25 {hm}:00,w")
            feed_u.add(f"2019-09-25 {hm}:00,w")
            qa.processAllAvailable()
            qu.processAllAvailable()
            rows_a = spark.table("lateness_append").collect()
            new_a = sorted(r.window_start.strftime("%H:%M") for r in rows_a[emitted_a:])
            emitted_a = len(rows_a)
            assert new_a == want_append[step], step
            rows_u = spark.table("lateness_update").collect()
            new_u = sorted((r.window_start.strftime("%H:%M"), r["count"]) for r in rows_u[seen_u:])
            seen_u = len(rows_u)
            assert new_u == want_update[step], step
    finally:
        qa.stop()
        qu.stop()


def test_dedup_sequence(spark, work_dir):
    feed = LineFeed(f"{work_dir}/ids")
    lines = read_lines(spark, feed.root, max_files_per_trigger=1)
    rows = parse_id_lines(lines, keep=()).where(F.col("ts").isNotNull())
    q = start(deduplicate(rows, ["id"], "ts"), fmt="memory", query_name="dedup_seq",
              checkpoint=f"{work_dir}/ck", trigger={"processingTime": "100 milliseconds"})
    try:
        for line in ["a7,2024-02-29 08:00:10,first", "a7,2024-02-29 08:00:40,renamed",
                     "b2,2024-02-29 08:06:00,first", "c5,2024-02-29 08:03:59,late", "b2,2024-02-29 08:06:00,first"]:
            feed.add(line)
            q.processAllAvailable()
        assert sorted(tuple(r)[0] for r in spark.table("dedup_seq").select("id").collect()) == ["a7", "b2"]
    finally:
        q.stop()


def test_dedup_with_rocksdb_state(spark, work_dir):
    from rill.session import LARGE_STATE_CONF
    feed = LineFeed(f"{work_dir}/ids")
    lines = read_lines(spark, feed.root, max_files_per_trigger=1)
    rows = parse_id_lines(lines, keep=()).where(F.col("ts").isNotNull())
    previous = {k: spark.conf.get(k, None) for k in LARGE_STATE_CONF}
    for k, v in LARGE_STATE_CONF.items():
        spark.conf.set(k, v)
    try:
        q = start(deduplicate(rows, ["id"], "ts"), fmt="memory", query_name="dedup_rocks",
                  checkpoint=f"{work_dir}/ck", trigger={"processingTime": "100 milliseconds"})
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    try:
        for line in ["1,2024-02-29 20:10:00,x", "1,2024-02-29 20:12:00,y", "2,2024-02-29 20:01:00,late",
                     "3,2024-02-29 20:30:00,z"]:
            feed.add(line)
            q.processAllAvailable()
        assert sorted(r.id for r in spark.table("dedup_rocks").collect()) == ["1", "3"]
        metrics = q.lastProgress["stateOperators"][0]["customMetrics"]
        assert any(key.startswith("rocksdb") for key in metrics)
    finally:
        q.stop()


def person_streams(spark, work_dir):
    left_feed, right_feed = LineFeed(f"{work_dir}/left"), LineFeed(f"{work_dir}/right")
    left = parse_person_lines(read_lines(spark, left_feed.root), ("sex", "text"), time_col="ts1")
    right = parse_person_lines(read_lines(spark, right_feed.root), ("age", "signed_int"), time_col="ts2")
    return left_feed, right_feed, left, right


# Made up for the test: Orla's and Kofi's ages follow within a minute, Pia's comes first, Edda's too late.
LEFT = ["Orla,female,2024-05-01 09:00:00", "Kofi,male,2024-05-01 09:00:30", "Pia,female,2024-05-01 09:02:00",
        "Edda,female,2024-05-01 09:03:00"]
RIGHT = ["Orla,21,2024-05-01 09:00:45", "Kofi,8,2024-05-01 09:01:30", "Pia,20,2024-05-01 09:01:59",
         "Edda,52,2024-05-01 09:04:01"]


def feed_people(left_feed, right_feed):
    left_feed.add(*LEFT)
    right_feed.add(*RIGHT)


def test_stream_joins_keep_state(spark, work_dir):
    lf, rf, left, right = person_streams(spark, work_dir)
    plain = start(join_streams(left, right, "name"), fmt="memory", query_name="j_plain",
                  checkpoint=f"{work_dir}/ck1", trigger={"processingTime": "100 milliseconds"})
    marked = start(join_streams(left, right, "name", times=("ts1", "ts2")), fmt="memory",
                   query_name="j_marked", checkpoint=f"{work_dir}/ck2",
                   trigger={"processingTime": "100 milliseconds"})
    try:
        feed_people(lf, rf)
        plain.processAllAvailable()
        marked.processAllAvailable()
        assert len(spark.table("j_plain").collect()) == 4
        assert len(spark.table("j_marked").collect()) == 4
        lf.add("Ada,female,2024-05-01 10:00:00")
        rf.add("Bo,1,2024-05-01 10:00:00")
        plain.processAllAvailable()
        marked.processAllAvailable()
        rf.add("Orla,5,2024-05-01 08:00:00", "Kofi,6,2024-05-01 10:01:00")
        plain.processAllAvailable()
        marked.processAllAvailable()
        plain_names = sorted(r.name for r in spark.table("j_plain").collect())
        marked_names = sorted(r.name for r in spark.table("j_marked").collect())
        assert plain_names.count("Orla") == 2 and plain_names.count("Kofi") == 2
        assert marked_names.count("Orla") == 1 and marked_names.count("Kofi") == 2
    finally:
        plain.stop()
        marked.stop()


def test_interval_join_emits_unmatched_after_both_advance(spark, work_dir):
    lf, rf, left, right = person_streams(spark, work_dir)
    left = left.withColumnRenamed("name", "name1")
    right = right.withColumnRenamed("name", "name2")
    q = start(interval_join(left, right, ("name1", "name2"), ("ts1", "ts2")), fmt="memory",
              query_name="j_interval", checkpoint=f"{work_dir}/ck",
              trigger={"processingTime": "100 milliseconds"})
    try:
        feed_people(lf, rf)
        q.processAllAvailable()
        rows = spark.table("j_interval").collect()
        assert sorted(r.name1 for r in rows) == ["Kofi", "Orla"]
        lf.add("Ada,female,2024-05-01 10:00:00")
        q.processAllAvailable()
        assert not [r for r in spark.table("j_interval").collect() if r.name2 is None]
        rf.add("Bo,1,2024-05-01 10:00:00")
        q.processAllAvailable()
        q.processAllAvailable()
        lf.add("Ada,female,2024-05-01 10:20:00")
        rf.add("Ada,1,2024-05-01 10:20:00")
        q.processAllAvailable()
        alone = sorted(r.name1 for r in spark.table("j_interval").collect() if r.name2 is None)
        assert alone == ["Ada", "Edda", "Pia"]
    finally:
        q.stop()


# Made-up timed lines over four arrival hours, with late and re-sent rows.
HOURLY_TIMED = [
    ["2019-09-02 00:05:00,a b", "2019-09-02 00:20:00,b", "bad line", "2019-09-02 00:59:00,c "],
    ["2019-09-02 01:10:00,a", "2019-09-02 00:40:00,late a", "2019-09-02 00:58:30,a",
     "2019-09-02 01:30:00,,x", "2019-09-02 01:59:00, "],
    ["2019-09-02 01:57:00,b", "2019-09-02 02:30:00,c c", "2019-09-02 01:58:59,d"],
    ["2019-09-02 03:00:00,a", "2019-09-02 02:28:00,c", "2019-09-02 01:00:00,old"],
]


def test_hourly_backfill_equals_live_stream(spark, work_dir):
    feed = LineFeed(f"{work_dir}/timed")
    live_lines = read_lines(spark, feed.root, max_files_per_trigger=1)
    counts = windowed_count(timed_tokens(live_lines, keep=(), pos=None), "ts", ["word"],
                            "10 minutes", "2 minutes", delay="2 minutes")
    q = start(counts, fmt="memory", query_name="live_hourly", mode="update",
              checkpoint=f"{work_dir}/ck", trigger={"processingTime": "100 milliseconds"})
    try:
        for lines in HOURLY_TIMED:
            feed.add(*lines)
            q.processAllAvailable()
    finally:
        q.stop()
    live = {}
    for r in spark.table("live_hourly").collect():
        live[(r.window_start, r.word)] = r["count"]
    rows = [(i * 100 + j, line, dt.datetime(2019, 9, 2, i, 30))
            for i, lines in enumerate(HOURLY_TIMED) for j, line in enumerate(lines)]
    table = spark.createDataFrame(rows, "line_id long, value string, arrival_ts timestamp")
    backfill, _ = admitted_window_words(table)
    got = {(r.window_start, r.word): r["count"] for r in backfill.collect()}
    assert got == live


# Made-up id lines over three arrival hours, with copies and late rows.
HOURLY_IDS = [
    ["1,2019-09-14 11:50:00,dog", "2,2019-09-14 11:51:00,cat", "bad", "5,2019-09-31 10:00:00,x"],
    ["1,2019-09-14 11:50:00,dog", "3,2019-09-14 12:30:00,cow", "4,2019-09-14 11:45:00,late",
     "6,2019-09-14 11:49:30,ok"],
    ["4,2019-09-14 12:40:00,again", "7,2019-09-14 12:28:00,late", "2,2019-09-14 12:50:00,dup"],
]


def test_hourly_dedup_backfill_equals_live_stream(spark, work_dir):
    feed = LineFeed(f"{work_dir}/ids")
    lines = read_lines(spark, feed.root, max_files_per_trigger=1)
    rows = parse_id_lines(lines, keep=()).where(F.col("ts").isNotNull())
    q = start(deduplicate(rows, ["id"], "ts"), fmt="memory", query_name="live_ids",
              checkpoint=f"{work_dir}/ck", trigger={"processingTime": "100 milliseconds"})
    try:
        for hour in HOURLY_IDS:
            feed.add(*hour)
            q.processAllAvailable()
    finally:
        q.stop()
    live = {r.id: (r.ts, r["name"]) for r in spark.table("live_ids").collect()}
    recorded = [(i * 100 + j, line, dt.datetime(2019, 9, 14, 11 + i, 30))
                for i, hour in enumerate(HOURLY_IDS) for j, line in enumerate(hour)]
    table = lateness.with_batch(
        spark.createDataFrame(recorded, "line_id long, value string, arrival_ts timestamp"),
        "arrival_ts")
    parsed = parse_id_lines(table, keep=(lateness.BATCH,)).where(F.col("ts").isNotNull())
    got = {r.id: (r.ts, r["name"]) for r in first_arrivals(parsed, "id", "ts", ["name"]).collect()}
    assert got == live
    assert set(got) == {"1", "2", "3", "4", "6"}


def test_live_sorted_windows_distinct_and_sql(spark, work_dir):
    from rill.functions.text import SPACE
    from rill.operators.aggregates import distinct_values, sorted_result
    from rill.operators.records import sql_over
    from rill.operators.tokens import tokenize
    feed = LineFeed(f"{work_dir}/timed")
    lines = read_lines(spark, feed.root, max_files_per_trigger=1)
    words = timed_tokens(lines, keep=(), pos=None)
    windows = sorted_result(windowed_count(words, "ts", ["word"], "10 minutes", "4 minutes"),
                            "window_start", "word")
    names = distinct_values(lines.select(F.split("value", ",", 2)[0].alias("name")), "name")
    counted = sql_over(tokenize(lines, "value", SPACE), "live_words",
                       "SELECT word, count(*) AS count FROM live_words GROUP BY word")
    trigger = {"processingTime": "100 milliseconds"}
    qs = [start(windows, fmt="memory", query_name="live_sorted", mode="complete",
                checkpoint=f"{work_dir}/ck1", trigger=trigger),
          start(names, fmt="memory", query_name="live_names", mode="update",
                checkpoint=f"{work_dir}/ck2", trigger=trigger),
          start(counted, fmt="memory", query_name="live_sql", mode="complete",
                checkpoint=f"{work_dir}/ck3", trigger=trigger)]
    try:
        feed.add("2019-09-25 10:56:00,b a", "2019-09-25 10:55:00,a")
        for q in qs:
            q.processAllAvailable()
        feed.add("2019-09-25 10:56:00,c")
        for q in qs:
            q.processAllAvailable()
        rows = [(r.window_start.strftime("%H:%M"), r.word, r["count"])
                for r in spark.table("live_sorted").collect()]
        assert rows == [("10:48", "a", 2), ("10:48", "b", 1), ("10:48", "c", 1),
                        ("10:52", "a", 2), ("10:52", "b", 1), ("10:52", "c", 1),
                        ("10:56", "a", 1), ("10:56", "b", 1), ("10:56", "c", 1)]
        assert sorted(r.name for r in spark.table("live_names").collect()) == \
            ["2019-09-25 10:55:00", "2019-09-25 10:56:00"]
        assert len({r.word for r in spark.table("live_sql").collect()}) == 5
    finally:
        for q in qs:
            q.stop()


def test_live_arrival_windows(spark, work_dir):
    from rill.functions.text import SPACE
    from rill.operators.tokens import tokenize
    feed = LineFeed(f"{work_dir}/lines")
    lines = read_lines(spark, feed.root, arrival_time=True)
    counts = windowed_count(tokenize(lines, "value", SPACE, keep=["timestamp"]), "timestamp",
                            ["word"], "12 minutes", "4 minutes")
    q = start(counts, fmt="memory", query_name="live_arrival", mode="update",
              checkpoint=f"{work_dir}/ck", trigger={"processingTime": "100 milliseconds"})
    try:
        feed.add("x y x")
        q.processAllAvailable()
        rows = spark.table("live_arrival").collect()
        assert len(rows) == 6
        assert {(r.word, r["count"]) for r in rows} == {("x", 2), ("y", 1)}
    finally:
        q.stop()


# Made-up word lines over three arrival hours.
HOURLY_WORDS = [["a b a", "", "  "], ["b c", "c"], ["a"]]


def test_hourly_running_totals_equal_live_update_stream(spark, work_dir):
    from rill.functions.text import SPACE
    from rill.operators.aggregates import count_by
    from rill.operators.tokens import tokenize
    from rill.plans.word_counts import running_totals
    feed = LineFeed(f"{work_dir}/words")
    lines = read_lines(spark, feed.root, max_files_per_trigger=1)
    q = start(count_by(tokenize(lines, "value", SPACE), "word"), fmt="memory",
              query_name="live_totals", mode="update", checkpoint=f"{work_dir}/ck",
              trigger={"processingTime": "100 milliseconds"})
    live, seen = set(), 0
    try:
        for hour, batch in enumerate(HOURLY_WORDS):
            feed.add(*batch)
            q.processAllAvailable()
            rows = spark.table("live_totals").collect()
            live |= {(hour, r.word, r["count"]) for r in rows[seen:]}
            seen = len(rows)
    finally:
        q.stop()
    recorded = [(h * 10 + i, line, dt.datetime(2019, 9, 2, h, 15))
                for h, batch in enumerate(HOURLY_WORDS) for i, line in enumerate(batch)]
    table = spark.createDataFrame(recorded, "line_id long, value string, arrival_ts timestamp")
    got = {(r.batch_start.hour, r.word, r["count"]) for r in running_totals(table, SPACE).collect()}
    assert got == live
    assert (2, "a", 3) in got and (1, "c", 2) in got and (0, "", 1) in got


# Made-up sightings and ages over three arrival hours, with late rows.
HOURLY_LEFT = [["a,f,2019-09-16 00:10:00", "b,m,2019-09-16 00:20:00", "c,m,2019-09-16 00:50:00"],
               ["a,f,2019-09-16 01:05:00", "d,f,2019-09-16 00:30:00", "b,m,2019-09-16 01:40:00"],
               ["e,f,2019-09-16 02:30:00", "a,f,2019-09-16 02:00:00"]]
HOURLY_RIGHT = [["a,1,2019-09-16 00:10:30", "b,2,2019-09-16 00:22:00", "c,3,2019-09-16 00:50:00"],
                ["a,4,2019-09-16 01:05:59", "d,5,2019-09-16 00:30:30", "b,6,2019-09-16 01:41:00"],
                ["e,7,2019-09-16 02:31:00", "a,8,2019-09-16 02:01:00", "x,9,2019-09-16 02:59:00"]]


def test_hourly_interval_join_equals_live_stream(spark, work_dir):
    from rill.operators.joins import replayed_interval_join
    lf, rf, left, right = person_streams(spark, work_dir)
    q = start(interval_join(left.withColumnRenamed("name", "name1"),
                            right.withColumnRenamed("name", "name2"),
                            ("name1", "name2"), ("ts1", "ts2")),
              fmt="memory", query_name="live_interval", checkpoint=f"{work_dir}/ck",
              trigger={"processingTime": "100 milliseconds"})
    try:
        for lefts, rights in zip(HOURLY_LEFT, HOURLY_RIGHT):
            lf.add(*lefts)
            rf.add(*rights)
            q.processAllAvailable()
            q.processAllAvailable()
    finally:
        q.stop()
    live = sorted((r.name1, r.ts1, r.name2, r.ts2) for r in spark.table("live_interval").collect())

    def recorded(hours, second):
        rows = [(h * 10 + i, line, dt.datetime(2019, 9, 16, h, 59))
                for h, lines in enumerate(hours) for i, line in enumerate(lines)]
        table = lateness.with_batch(spark.createDataFrame(
            rows, "line_id long, value string, arrival_ts timestamp"), "arrival_ts")
        keep = ("line_id", lateness.BATCH)
        return parse_person_lines(table, second, keep=keep, time_col="ts1" if second[0] == "sex" else "ts2")

    left_t = recorded(HOURLY_LEFT, ("sex", "text")).withColumnRenamed("name", "name1")
    right_t = recorded(HOURLY_RIGHT, ("age", "signed_int")).withColumnRenamed("name", "name2") \
        .drop("line_id")
    joined = replayed_interval_join(left_t, right_t, ("name1", "name2"), ("ts1", "ts2"))
    once = sorted((r.name1, r.ts1, r.name2, r.ts2) for r in joined.collect())
    assert once == live
    assert any(r[2] is None for r in once)
    assert "d" not in {r[0] for r in once}


def test_hourly_watermarked_join_equals_live_stream(spark, work_dir):
    from rill.operators.joins import replayed_join
    lf, rf, left, right = person_streams(spark, work_dir)
    q = start(join_streams(left, right, "name", times=("ts1", "ts2")), fmt="memory",
              query_name="live_pairs", checkpoint=f"{work_dir}/ck",
              trigger={"processingTime": "100 milliseconds"})
    try:
        for lefts, rights in zip(HOURLY_LEFT, HOURLY_RIGHT):
            lf.add(*lefts)
            rf.add(*rights)
            q.processAllAvailable()
            # This join evicts nothing, so Spark runs no batch of its own to
            # move the watermark it filters late rows with; an empty batch
            # between hours does, as the next hour's trigger would live.
            lf.add()
            rf.add()
            q.processAllAvailable()
    finally:
        q.stop()
    live = sorted((r.name, r.ts1, r.ts2) for r in spark.table("live_pairs").collect())

    def recorded(hours, second, time_col):
        rows = [(h * 10 + i, line, dt.datetime(2019, 9, 16, h, 59))
                for h, lines in enumerate(hours) for i, line in enumerate(lines)]
        table = lateness.with_batch(spark.createDataFrame(
            rows, "line_id long, value string, arrival_ts timestamp"), "arrival_ts")
        return parse_person_lines(table, second, keep=(lateness.BATCH,), time_col=time_col)

    joined = replayed_join(recorded(HOURLY_LEFT, ("sex", "text"), "ts1"),
                           recorded(HOURLY_RIGHT, ("age", "signed_int"), "ts2"), "name", ("ts1", "ts2"))
    once = sorted((r.name, r.ts1, r.ts2) for r in joined.collect())
    assert once == live
    assert "d" not in {r[0] for r in once} and len({r[0] for r in once if r[0] == "a"}) == 1
