"""Counts, distinct values, ordering and top-k.

The counts are plain ``groupBy().count()``: Spark combines partial counts on
the map side before the shuffle, so a key that holds a large share of the
rows costs one partial row per task, not one shuffled row per occurrence.
In a stream the state holds one row per key and is never evicted; size it
for the number of distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Number of rows per key (running totals when ``df`` is a stream)."""
    counts = df.groupBy(*keys).count()
    return counts if name == "count" else counts.withColumnRenamed("count", name)


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    """Each distinct combination of ``cols`` once; a stream emits it on first sight."""
    return df.select(*cols).distinct()


def sorted_result(df: DataFrame, *cols: str) -> DataFrame:
    """Rows ordered by ``cols`` ascending (a streaming sort needs complete mode)."""
    return df.orderBy(*cols)


def top_k(df: DataFrame, key: str = "word", by: str = "count", k: int = 2,
          rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``by``; ties go to the smaller ``key``.

    Spark plans ``orderBy().limit()`` as a per-partition top-k followed by a
    merge of ``k`` rows per partition, so nothing global is sorted.
    """
    top = df.orderBy(F.col(by).desc(), F.col(key).asc()).limit(k)
    order = Window.orderBy(F.col(by).desc(), F.col(key).asc())
    return top.select(F.row_number().over(order).alias(rank), key, by)
