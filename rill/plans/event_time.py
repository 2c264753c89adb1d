"""Event-time jobs over the ``timed_lines`` stream (``time,words`` lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.functions.text import SPACE
from rill.operators import lateness
from rill.operators.aggregates import sorted_result
from rill.operators.quarantine import bad_timed_lines
from rill.operators.tokens import parse_timed_lines, timed_tokens as _timed_tokens, tokenize
from rill.operators.windows import flatten_window, floor_time, pane_counts, window_column, windowed_count
from rill.sources.lines import read_delivered_lines, read_recorded_lines
from rill.streaming.runner import run_available

LINES = "timed_lines"
SIZE, SLIDE, DELAY = "10 minutes", "2 minutes", "2 minutes"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_recorded_lines(spark, root, LINES)


def timed_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, pos, word, ts``: one row per word of each valid line."""
    return _timed_tokens(_lines(spark, root)).select("line_id", "pos", "word", "ts")


def timed_lines_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose event time cannot be parsed."""
    return bad_timed_lines(_lines(spark, root))


def event_window_count_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Words per 10-minute event-time window every 4 minutes, sorted."""
    tokens = _timed_tokens(_lines(spark, root), pos=None)
    counts = windowed_count(tokens, "ts", ["word"], "10 minutes", "4 minutes")
    return sorted_result(counts, "window_start", "word")


def marked_window_words(lines: DataFrame, size: str = SIZE, slide: str = SLIDE,
                        delay: str = DELAY) -> tuple[DataFrame, DataFrame]:
    """Word counts per window and batch watermark, and the batch watermarks.

    Lines are replayed one micro-batch per arrival hour.
    """
    valid = lateness.with_batch(parse_timed_lines(lines), "arrival_ts") \
                    .where(F.col("ts").isNotNull())
    marks = lateness.batch_watermarks(valid, "ts", delay)
    words = tokenize(lateness.attach_watermark(valid, marks), "words", SPACE,
                     keep=["ts", lateness.WATERMARK])
    panes = pane_counts(words, "ts", ["word", lateness.WATERMARK], size, slide)
    return panes.select(window_column("ts", size, slide).alias("window"), "word",
                        lateness.WATERMARK, "count"), marks


# Whether the window was still open when the batch of a word arrived.
_OPEN = f"({lateness.WATERMARK} IS NULL OR window.end > {lateness.WATERMARK})"


def admitted_window_words(lines: DataFrame, size: str = SIZE, slide: str = SLIDE,
                          delay: str = DELAY) -> tuple[DataFrame, DataFrame]:
    """Window counts of words admitted by a watermarked stream, and the batch watermarks.

    A word counts in each of its windows whose end is after the watermark of
    its batch; in a closed window it is ignored, as the stream's state for it
    is gone.
    """
    windows, marks = marked_window_words(lines, size, slide, delay)
    counts = windows.where(_OPEN).groupBy("window", "word").agg(F.sum("count").alias("count"))
    return flatten_window(counts), marks


def window_count_update_late(spark: SparkSession, root: str) -> DataFrame:
    """Update-mode window counts: the last emitted count of every window."""
    counts, _ = admitted_window_words(_lines(spark, root))
    return counts


def window_count_append(spark: SparkSession, root: str) -> DataFrame:
    """Append-mode window counts: windows final by the last watermark, once each."""
    counts, marks = admitted_window_words(_lines(spark, root))
    return counts.where(F.col("window_end") <= lateness.closing_watermark(marks, DELAY))


def window_counts_delivered(spark: SparkSession, folder: str, work: str,
                            state_partitions: int | None = None) -> DataFrame:
    """Write the append-mode window counts of the line files in ``folder`` to
    Parquet files; one micro-batch per file.

    Call it again after more files arrive: open windows and the watermark are
    in the checkpoint, so no window is lost or written twice.  Returns all
    windows written so far.
    """
    tokens = _timed_tokens(read_delivered_lines(spark, folder), keep=(), pos=None)
    counts = windowed_count(tokens, "ts", ["word"], SIZE, SLIDE, DELAY)
    run_available(counts, fmt="parquet", path=f"{work}/out", checkpoint=f"{work}/checkpoint",
                  state_partitions=state_partitions, late_at_once=True)
    return spark.read.parquet(f"{work}/out")


def window_top_words(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """The ``k`` most frequent words of each final window; ties by word."""
    place = F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("count"), "word"))
    return (window_count_append(spark, root).withColumn("rank", place).where(F.col("rank") <= k)
            .select("window_start", "window_end", "rank", "word", "count"))


def window_count_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Final window counts that late words made too small, with the count over all words.

    ``emitted_count`` is what ``window_count_append`` emitted (0 if it had no such row).  Both
    counts come from one aggregate, so the input is read and shuffled once.
    """
    windows, marks = marked_window_words(_lines(spark, root))
    counts = windows.groupBy("window", "word").agg(
        F.sum(F.expr(f"if({_OPEN}, count, 0)")).alias("emitted_count"), F.sum("count").alias("full_count"))
    final = F.col("window_end") <= lateness.closing_watermark(marks, DELAY)
    return (counts.select("window.start", "window.end", "word", "emitted_count", "full_count")
            .withColumnsRenamed({"start": "window_start", "end": "window_end"})
            .where(final & (F.col("emitted_count") < F.col("full_count"))))


def late_line_audit(spark: SparkSession, root: str, size: str = SIZE,
                    slide: str = SLIDE, delay: str = DELAY) -> DataFrame:
    """Valid lines ignored entirely because all their windows were closed.

    The newest window holding a time starts at the time floored to the
    slide; once that window's end is at or before the batch watermark, every
    window of the line is closed.
    """
    valid = lateness.with_batch(parse_timed_lines(_lines(spark, root)), "arrival_ts") \
                    .where(F.col("ts").isNotNull())
    marks = lateness.batch_watermarks(valid, "ts", delay)
    newest_end = floor_time("ts", slide) + F.expr(f"INTERVAL {size}")
    return (lateness.attach_watermark(valid, marks)
                    .where(newest_end <= F.col(lateness.WATERMARK))
                    .select("line_id", "ts", lateness.WATERMARK))


def lateness_by_hour(spark: SparkSession, root: str, size: str = SIZE, slide: str = SLIDE,
                     delay: str = DELAY) -> DataFrame:
    """Per arrival hour: the watermark in force and how the lines fared against it.

    ``lines`` all lines of the hour, ``valid`` those with a parsable event
    time, ``late`` valid lines at or before the watermark (a de-duplication
    or join would drop them), ``fully_late`` valid lines whose every window
    had closed (a window count ignores them).  A report for choosing the
    allowed delay against real arrival patterns; one partial aggregate per
    task, one row per hour.
    """
    lines = lateness.with_batch(parse_timed_lines(_lines(spark, root)), "arrival_ts")
    marks = lateness.batch_watermarks(lines.where(F.col("ts").isNotNull()), "ts", delay)
    marked = lateness.attach_watermark(lines, marks)
    wm = F.col(lateness.WATERMARK)
    late = F.col("ts").isNotNull() & (F.col("ts") <= wm)
    fully = F.col("ts").isNotNull() & (floor_time("ts", slide) + F.expr(f"INTERVAL {size}") <= wm)
    return (marked.groupBy(lateness.BATCH)
                  .agg(F.max(lateness.WATERMARK).alias(lateness.WATERMARK),
                       F.count(F.lit(1)).alias("lines"),
                       F.count("ts").alias("valid"),
                       F.count(F.when(late, 1)).alias("late"),
                       F.count(F.when(fully, 1)).alias("fully_late")))
