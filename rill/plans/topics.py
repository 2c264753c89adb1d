"""Jobs over the ``topic_records`` message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions.text import SPACE, decode_utf8
from rill.operators.aggregates import count_by
from rill.operators.lateness import final_watermark
from rill.operators.tokens import tokenize
from rill.operators.windows import windowed_count
from rill.session import scratch_dir
from rill.streaming.runner import run_available
from rill.streaming.sinks import table_overwrite, topic_log_writer, topic_message
from rill.streaming.versions import read_versioned
from rill.sources.topic import (
    RECORD_COLUMNS,
    decode_records,
    key_counts,
    offset_range,
    partition_offsets,
    read_topic_log,
)

LOG = "topic_records"
TOPIC = "lines"


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_topic_log(spark, root, LOG)


def topic_words(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Space-separated words of the decoded payloads; a null payload has none."""
    text = records.select(*keep, decode_utf8("value").alias("text"))
    return tokenize(text, "text", SPACE, keep=list(keep))


def topic_latest_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The current state of a keyed log: the last record of each key per partition.

    A last record without a value deletes its key; records without a key
    belong to no state.
    """
    last = F.max(F.struct("offset", "value", "timestamp")).alias("last")
    return (_log(spark, root).where("key is not null").groupBy("topic", "partition", "key").agg(last)
            .select("topic", "partition", "key", "last.*").where("value is not null"))


def decode_topic_values(spark: SparkSession, root: str) -> DataFrame:
    """Keys and payloads of every record as text."""
    return decode_records(_log(spark, root))


def topic_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records and payload bytes per topic and key."""
    return key_counts(_log(spark, root))


def topic_partition_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and exclusive latest offset of every topic partition."""
    return partition_offsets(_log(spark, root))


def topic_range_records(spark: SparkSession, root: str,
                        ranges: dict[int, tuple[int | None, int | None]] | None = None) -> DataFrame:
    """Raw records of per-partition offset ranges of topic ``lines``."""
    return offset_range(_log(spark, root), TOPIC, ranges).select(*RECORD_COLUMNS)


def topic_range_word_count(spark: SparkSession, root: str, partition: int = 0,
                           start: int | None = None, end: int | None = None) -> DataFrame:
    """Word count of one partition's offset range, read once."""
    records = offset_range(_log(spark, root), TOPIC, {partition: (start, end)})
    return count_by(topic_words(records), "word")


def topic_word_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running word count over topic ``lines`` from the earliest offsets."""
    return count_by(topic_words(offset_range(_log(spark, root), TOPIC)), "word")


def topic_event_window_count(spark: SparkSession, root: str) -> DataFrame:
    """Words per 10/2-minute window of record time, final by the last watermark.

    All records are available when the stream starts and arrive in one
    micro-batch, so no record is late and a window is emitted once its end
    is at or before the largest timestamp minus the delay.
    """
    records = offset_range(_log(spark, root), TOPIC)
    words = topic_words(records, keep=("timestamp",))
    counts = windowed_count(words, "timestamp", ["word"], "10 minutes", "2 minutes")
    return counts.where(F.col("window_end") <= final_watermark(records, "timestamp", "2 minutes"))


def publish_topic_word_counts(spark: SparkSession, root: str, work: str,
                              out_topic: str = "word-counts",
                              state_partitions: int | None = None) -> DataFrame:
    """Stream topic ``lines``, count words and publish ``word,count`` messages.

    Update mode: each micro-batch publishes one unkeyed message per word it
    changed, carrying the running total, to a topic log under ``work``; the
    checkpoint lets a restart resume without recounting.

    ``state_partitions`` is the number of state store partitions, fixed in the
    checkpoint at the first start; by default the session's shuffle partitions.
    """
    log = read_topic_log(spark, root, LOG, stream=True)
    counts = count_by(topic_words(offset_range(log, TOPIC)), "word")
    messages = topic_message(counts, ["word", "count"])
    run_available(messages, foreach_batch=topic_log_writer(f"{work}/topic", out_topic),
                  checkpoint=f"{work}/checkpoint", mode="update",
                  state_partitions=state_partitions)
    return spark.read.parquet(f"{work}/topic")


def latest_counts(messages: DataFrame) -> DataFrame:
    """What a reader derives from ``word,count`` messages: the largest count per word.

    The word is the text before the last comma, so words holding commas
    survive; messages may repeat after a redelivery.
    """
    text = decode_utf8("value")
    cut = F.length(text) - F.locate(",", F.reverse(text))
    parsed = messages.select(F.substring(text, F.lit(1), cut).alias("word"),
                             F.substring_index(text, ",", -1).try_cast("bigint").alias("count"))
    return parsed.groupBy("word").agg(F.max("count").alias("count"))


def topic_word_count_to_topic(spark: SparkSession, root: str) -> DataFrame:
    """Per word, the largest count among the published ``word,count`` messages."""
    work = scratch_dir(spark, "topic_word_counts")
    return latest_counts(publish_topic_word_counts(spark, root, work))


def mark_tail_start(spark: SparkSession, log_folder: str, work: str) -> DataFrame:
    """Record the latest offsets of every partition when the tail job starts.

    One row per topic partition; later records (higher offsets) are the ones
    the job counts, as a subscription from the latest offsets would.
    """
    start = partition_offsets(spark.read.parquet(log_folder)) \
        .select("topic", "partition", F.col("latest").alias("start_offset"))
    start.write.mode("overwrite").parquet(f"{work}/start")
    return spark.read.parquet(f"{work}/start")


def run_tail_word_count(spark: SparkSession, log_folder: str, work: str,
                        topic: str = TOPIC, state_partitions: int | None = None) -> DataFrame:
    """Word count of the records that arrived after ``mark_tail_start``.

    The start offsets (one row per partition) join the stream of the log;
    complete mode replaces the result table each batch.

    ``state_partitions`` is the number of state store partitions, fixed in the
    checkpoint at the first start; by default the session's shuffle partitions.
    """
    schema = spark.read.parquet(log_folder).schema
    log = spark.readStream.schema(schema).parquet(log_folder)
    start = spark.read.parquet(f"{work}/start")
    records = offset_range(log, topic).join(start, ["topic", "partition"], "left") \
        .where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))
    counts = count_by(topic_words(records), "word")
    run_available(counts, foreach_batch=table_overwrite(f"{work}/table"),
                  checkpoint=f"{work}/checkpoint", mode="complete",
                  state_partitions=state_partitions)
    return read_versioned(spark, f"{work}/table")
