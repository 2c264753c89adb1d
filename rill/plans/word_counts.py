"""Word counts over the ``word_lines`` line stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rill.functions.text import NON_WORD, SPACE, decode_utf8, reverse_token
from rill.operators import lateness
from rill.operators.aggregates import count_by, top_k
from rill.operators.records import sql_over
from rill.operators.tokens import nonword_tokens as _nonword_tokens
from rill.operators.tokens import space_tokens as _space_tokens
from rill.operators.tokens import tokenize
from rill.operators.windows import windowed_count
from rill.session import scratch_dir
from rill.sources.lines import read_delivered_lines, read_recorded_lines, stamp_arrival
from rill.streaming.runner import run_available
from rill.streaming.sinks import BATCH_SHIFT, publish_table, topic_log_writer, topic_message, write_files

LINES = "word_lines"

# The word count as SQL over a view ``words(word)`` of the token stream.
WORD_COUNT_SQL = "SELECT word, count(*) AS count FROM words GROUP BY word"


def _lines(spark: SparkSession, root: str, stream: bool = False) -> DataFrame:
    return read_recorded_lines(spark, root, LINES, stream=stream)


def word_count(lines: DataFrame, sep: str = SPACE) -> DataFrame:
    """``word, count``: running count of tokens (complete or update mode)."""
    return count_by(tokenize(lines, "value", sep), "word")


def word_count_complete(spark: SparkSession, root: str) -> DataFrame:
    """Count of every space-separated word over all lines."""
    return word_count(_lines(spark, root))


def word_count_sql(spark: SparkSession, root: str) -> DataFrame:
    """The same count, written as SQL over a named view of the tokens."""
    return sql_over(tokenize(_lines(spark, root), "value", SPACE), "words", WORD_COUNT_SQL)


def untyped_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Rename the line column to ``word``, split it and count."""
    renamed = _lines(spark, root).select(F.col("value").alias("word"))
    return count_by(tokenize(renamed, "word", SPACE), "word")


def space_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, pos, token`` for single-space splitting."""
    return _space_tokens(_lines(spark, root))


def nonword_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, pos, token`` for splitting at non-word characters."""
    return _nonword_tokens(_lines(spark, root))


def line_echo(spark: SparkSession, root: str) -> DataFrame:
    """Every line unchanged, as a line source delivers it."""
    return _lines(spark, root).select("line_id", "value")


def arrival_stamped_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line stamped with its arrival time."""
    return stamp_arrival(_lines(spark, root))


def arrival_window_count(spark: SparkSession, root: str) -> DataFrame:
    """Words per sliding 12-minute window of arrival time, every 4 minutes."""
    tokens = tokenize(_lines(spark, root), "value", SPACE, keep=["arrival_ts"])
    return windowed_count(tokens, "arrival_ts", ["word"], "12 minutes", "4 minutes")


def tumbling_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Words per non-overlapping 10-minute window of arrival time."""
    tokens = tokenize(_lines(spark, root), "value", SPACE, keep=["arrival_ts"])
    return windowed_count(tokens, "arrival_ts", ["word"], "10 minutes")


def running_totals(lines: DataFrame, sep: str, period: str = "1 hour") -> DataFrame:
    """``batch_start, word, count``: what an update-mode count emits per batch.

    Each arrival period is one micro-batch; a word that occurs in a batch is
    emitted with its running total over that and all earlier batches.  The
    tokens are first reduced to one row per (batch, word), so the running sum
    per word reads at most one row per batch.
    """
    tokens = tokenize(lateness.with_batch(lines, "arrival_ts", period), "value", sep,
                      keep=[lateness.BATCH])
    per_batch = tokens.groupBy(lateness.BATCH, "word").count()
    upto = Window.partitionBy("word").orderBy(lateness.BATCH) \
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_batch.select(lateness.BATCH, "word", F.sum("count").over(upto).alias("count"))


def word_count_update(spark: SparkSession, root: str) -> DataFrame:
    """Update-mode word count with one micro-batch per arrival hour."""
    return running_totals(_lines(spark, root), SPACE)


def reversed_words_to_files(spark: SparkSession, root: str) -> DataFrame:
    """Write each word with its reversed form to JSON files and read them back."""
    work = scratch_dir(spark, "reversed_words")
    words = tokenize(_lines(spark, root, stream=True), "value", NON_WORD).select("word", reverse_token("word").alias("reversed"))
    write_files(words, f"{work}/out", f"{work}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return spark.read.schema("word string, reversed string").json(f"{work}/out")


def publish_delivered_counts(spark: SparkSession, folder: str, work: str,
                             state_partitions: int | None = None) -> DataFrame:
    """Publish each changed total of the words in the line files of ``folder`` as
    an unkeyed ``word,count`` message; one micro-batch per file.

    Call it again after more files arrive: running totals are in the
    checkpoint.  Returns what a reader of the topic gets, ``batch_id, value``:
    each distinct message with the micro-batch that wrote it.
    """
    counts = word_count(read_delivered_lines(spark, folder), NON_WORD)
    run_available(topic_message(counts, ["word", "count"]), mode="update",
                  foreach_batch=topic_log_writer(f"{work}/topic", "word-counts"),
                  checkpoint=f"{work}/checkpoint", state_partitions=state_partitions)
    log = spark.read.parquet(f"{work}/topic")
    return log.select(F.shiftright("offset", BATCH_SHIFT).alias("batch_id"),
                      decode_utf8("value").alias("value")).distinct()


def publish_word_counts(spark: SparkSession, lines_stream: DataFrame, name: str,
                        root: str, sep: str = NON_WORD,
                        state_partitions: int | None = None) -> DataFrame:
    """Run a live word count that publishes its full result as table ``name``.

    The stream runs until the available input is processed; the table stays
    readable by SQL afterwards.

    ``state_partitions`` is the number of state store partitions, fixed in the
    checkpoint at the first start; by default the session's shuffle partitions.
    """
    counts = word_count(lines_stream, sep)
    run_available(counts, foreach_batch=publish_table(name, f"{root}/table", spark),
                  checkpoint=f"{root}/checkpoint", mode="complete",
                  state_partitions=state_partitions)
    return spark.table(name)


def published_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """The published running word count, read back through SQL."""
    work = scratch_dir(spark, "published_word_counts")
    publish_word_counts(spark, _lines(spark, root, stream=True), "published_word_counts", work)
    return spark.sql("SELECT word, count FROM published_word_counts")


def live_top_words(spark: SparkSession, root: str) -> DataFrame:
    """The two most frequent words of the published live word count."""
    work = scratch_dir(spark, "live_top_words")
    table = publish_word_counts(spark, _lines(spark, root, stream=True), "live_word_counts", work)
    return top_k(table, "word", "count", 2).select(
        F.col("rank").cast("int").alias("rank"), "word", "count")


def next_words(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """The ``k`` words that most often follow each word within a line; ties by next word.

    Words are runs of ASCII letters, digits and underscores.  Pairs are counted within tasks
    before the shuffle, and Spark keeps only the first ``k`` of a word in each task before it
    ranks them.
    """
    lines = read_recorded_lines(spark, root, "word_lines")
    words = lines.select(F.regexp_extract_all("value", F.lit("[A-Za-z0-9_]+"), F.lit(0)).alias("words")).where(F.size("words") > 1)
    pairs = words.select(F.explode(F.arrays_zip(
        F.slice("words", 1, F.size("words") - 1).alias("word"), F.slice("words", 2, F.size("words") - 1).alias("next_word"))).alias("pair"))
    counts = pairs.groupBy("pair.word", "pair.next_word").count()
    place = F.row_number().over(Window.partitionBy("word").orderBy(F.desc("count"), "next_word"))
    return counts.withColumn("rank", place).where(F.col("rank") <= k).select("word", "rank", "next_word", "count")
