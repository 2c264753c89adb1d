"""Late-data rules of a micro-batch stream, applied to recorded input.

A stream that triggers once per arrival period (for example once per hour)
computes its watermark at the end of every micro-batch: the largest event
time seen so far minus the allowed delay.  A row is late when its event time
is at or before the watermark of the batch it arrives in.

When the input has been recorded with its arrival times, the same rules can
be applied in one batch job instead of replaying every micro-batch: group the
rows by arrival period, take the largest event time per period (one row per
period), turn that into each period's watermark with a running maximum, and
join it back.  The per-period table has one row per arrival period that
holds data, so it stays tiny however large the input grows; adaptive query
execution broadcasts it after measuring it.  The result equals what the live
stream emits with one micro-batch per period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BATCH = "batch_start"
WATERMARK = "watermark"


def arrival_batch(arrival: Column | str, period: str = "1 hour") -> Column:
    """Start of the arrival period (micro-batch) a row belongs to."""
    arrival = F.col(arrival) if isinstance(arrival, str) else arrival
    return F.window(arrival, period).start


def with_batch(df: DataFrame, arrival_col: str = "arrival_ts", period: str = "1 hour",
               name: str = BATCH) -> DataFrame:
    """Add the micro-batch (arrival period start) of each row."""
    return df.withColumn(name, arrival_batch(arrival_col, period))


def _interval(delay: str) -> Column:
    return F.expr(f"INTERVAL {delay}")


def batch_maxima(df: DataFrame, time_col: str, batch_col: str = BATCH,
                 name: str = "max_time") -> DataFrame:
    """Largest event time per batch; batches without a valid time keep null."""
    return df.groupBy(batch_col).agg(F.max(time_col).alias(name))


def batch_watermarks(df: DataFrame, time_col: str, delay: str = "2 minutes",
                     batch_col: str = BATCH) -> DataFrame:
    """``(batch, watermark, max_time)``: per batch, the largest event time of
    earlier batches minus ``delay``, and the batch's own largest time.

    The first batch (and any batch before a valid time was seen) has a null
    watermark, so nothing in it is late.
    """
    per_batch = batch_maxima(df, time_col, batch_col)
    earlier = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    seen = F.max("max_time").over(earlier)
    return per_batch.select(batch_col, (seen - _interval(delay)).alias(WATERMARK), "max_time")


def joint_watermarks(left: DataFrame, left_time: str, right: DataFrame, right_time: str,
                     delay: str = "2 minutes", batch_col: str = BATCH) -> DataFrame:
    """Watermarks of a two-input stream: the smaller of the two sides' watermarks.

    A side that has not delivered a valid time yet has no watermark, and the
    joint watermark stays null until both sides have one.  The rows also
    carry each side's largest time in the batch (``lmax``, ``rmax``).
    """
    lm = batch_maxima(left, left_time, batch_col, "lmax")
    rm = batch_maxima(right, right_time, batch_col, "rmax")
    both = lm.join(rm, batch_col, "full")
    earlier = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    left_max, right_max = F.max("lmax").over(earlier), F.max("rmax").over(earlier)
    smaller = F.when(left_max.isNotNull() & right_max.isNotNull(), F.least(left_max, right_max))
    return both.select(batch_col, (smaller - _interval(delay)).alias(WATERMARK), "lmax", "rmax")


def final_watermark(df: DataFrame, time_col: str, delay: str = "2 minutes") -> Column:
    """The watermark after the last batch: the largest time minus ``delay``.

    A scalar subquery, so it stays part of the lazy plan.
    """
    return df.select(F.max(time_col) - _interval(delay)).scalar()


def closing_watermark(watermarks: DataFrame, delay: str = "2 minutes") -> Column:
    """The watermark after the last batch, from a ``batch_watermarks`` table.

    It reads the same per-batch maxima as the watermarks themselves, so the
    input is scanned for them once.
    """
    return watermarks.select(F.max("max_time") - _interval(delay)).scalar()


def joint_closing_watermark(watermarks: DataFrame, delay: str = "2 minutes") -> Column:
    """The final watermark of a two-input stream, from ``joint_watermarks``:
    null (nothing is ever evicted) unless both sides delivered a time."""
    maxima = watermarks.select(F.max("lmax").alias("l"), F.max("rmax").alias("r"))
    return maxima.select(F.when(F.col("l").isNotNull() & F.col("r").isNotNull(),
                                F.least("l", "r") - _interval(delay))).scalar()


def attach_watermark(df: DataFrame, watermarks: DataFrame, batch_col: str = BATCH) -> DataFrame:
    """Add each row's batch watermark (join on the tiny per-batch table)."""
    return df.join(watermarks.select(batch_col, WATERMARK), batch_col, "left")


def on_time(time_col: str, watermark_col: str = WATERMARK) -> Column:
    """True for rows that are not late: no watermark yet, or time after it."""
    return F.col(watermark_col).isNull() | (F.col(time_col) > F.col(watermark_col))


def drop_late(df: DataFrame, time_col: str, watermarks: DataFrame,
              batch_col: str = BATCH) -> DataFrame:
    """Rows whose event time is after the watermark of their batch."""
    return attach_watermark(df, watermarks, batch_col).where(on_time(time_col))
