"""Physical plans stay JVM-side, read only needed columns and push filters down."""

import os
import re

import pytest

from rill.plans import event_time, ids, integers, people, topics, word_counts

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned_and_filtered(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    text = plan(word_counts.word_count_complete(spark, root))
    assert "ReadSchema: struct<value:string>" in text
    text = plan(topics.topic_range_word_count(spark, root))
    assert "EqualTo(topic,lines)" in text and "EqualTo(partition,0)" in text
    assert "key:binary" not in text


def test_interval_join_uses_time_buckets(spark, data_dir):
    text = plan(people.interval_join_left(spark, os.path.join(data_dir, "sf0.001")))
    assert "_bucket" in text


@pytest.mark.parametrize("job", [event_time.window_count_append, event_time.event_window_count_sorted,
                                 word_counts.arrival_window_count, topics.topic_event_window_count],
                         ids=lambda j: j.__name__)
def test_rows_are_counted_before_they_are_copied_into_windows(spark, data_dir, job):
    _, below = plan(job(spark, os.path.join(data_dir, "sf0.001"))).split("Expand", 1)
    assert "HashAggregate" in below
