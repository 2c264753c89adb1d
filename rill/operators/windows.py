"""Time-window counts and watermarks.

Windows are half-open ``[start, end)`` and aligned to the epoch.  A sliding
window of ``size`` every ``slide`` puts each row in ``ceil(size / slide)``
windows.  Tables are therefore counted per pane first, the longest slot that
never lies across a window's edge, and only these counts are put in windows.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def duration_seconds(text: str) -> int:
    """Seconds in a duration such as ``"10 minutes"`` or ``"1 hour"``."""
    amount, unit = text.split()
    return int(amount) * _UNIT_SECONDS[unit.lower().rstrip("s")]


def floor_time(time_col: str, step: str):
    """``time_col`` rounded down to a multiple of ``step`` since the epoch."""
    step_us = duration_seconds(step) * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(time_col)) / step_us) * step_us)


def pane_counts(df: DataFrame, time_col: str, keys: list[str] | tuple[str, ...], size: str,
                slide: str | None = None) -> DataFrame:
    """Count rows per (pane of ``time_col``, keys): ``time_col`` (the pane's start), keys, ``count``.

    Every window of ``size`` every ``slide`` holds a pane either whole or not
    at all, so windows can be summed up from panes.
    """
    pane = gcd(duration_seconds(size), duration_seconds(slide or size))
    return df.groupBy(floor_time(time_col, f"{pane} seconds").alias(time_col), *keys).count()


def with_lateness(df: DataFrame, time_col: str, delay: str = "2 minutes") -> DataFrame:
    """Watermark ``time_col``: the latest event time seen minus ``delay``."""
    return df.withWatermark(time_col, delay)


def window_column(time_col: str, size: str, slide: str | None = None):
    """Spark's time window struct over ``time_col``."""
    return F.window(time_col, size, slide or size)


def flatten_window(df: DataFrame, name: str = "window") -> DataFrame:
    """Replace the ``window`` struct by ``window_start`` and ``window_end``."""
    rest = [c for c in df.columns if c != name]
    return df.select(F.col(f"{name}.start").alias("window_start"),
                     F.col(f"{name}.end").alias("window_end"), *rest)


def windowed_count(df: DataFrame, time_col: str, keys: list[str] | tuple[str, ...],
                   size: str, slide: str | None = None, delay: str | None = None,
                   name: str = "count") -> DataFrame:
    """Count rows per (window of ``time_col``, keys).

    With ``delay`` the input is watermarked first: in append mode a window is
    emitted once its end passes the watermark, in update mode late rows still
    update windows that are open.  Without ``delay`` state is never evicted.
    A table is counted per pane before its rows are copied into windows; a
    stream keeps one state per window.
    """
    if delay:
        df = with_lateness(df, time_col, delay)
    window = window_column(time_col, size, slide)
    if df.isStreaming:
        counts = df.groupBy(window, *keys).count()
    else:
        panes = pane_counts(df, time_col, keys, size, slide)
        counts = panes.groupBy(window, *keys).agg(F.sum("count").alias("count"))
    if name != "count":
        counts = counts.withColumnRenamed("count", name)
    return flatten_window(counts)
