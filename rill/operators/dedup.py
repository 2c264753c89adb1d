"""Streaming de-duplication by key.

``deduplicate`` is the live operator.  ``first_arrivals`` computes what that
operator emits over recorded input replayed in arrival-period micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.operators import lateness


def deduplicate(df: DataFrame, keys: list[str], time_col: str, delay: str = "2 minutes",
                bounded_state: bool = False) -> DataFrame:
    """Keep the first arrival of each key and drop rows behind the watermark.

    By default a key stays suppressed for ever, so the state grows with the
    number of distinct keys.  ``bounded_state=True`` keeps a key only until
    the watermark passes its event time plus ``delay``; after that the key
    may pass again.  Keep ``time_col`` in the output: projecting it away
    before the sink silently stops the late-row filter.
    """
    marked = df.withWatermark(time_col, delay)
    if bounded_state:
        return marked.dropDuplicatesWithinWatermark(keys)
    return marked.dropDuplicates(keys)


def first_arrivals(df: DataFrame, key: str, time_col: str, payload: list[str],
                   delay: str = "2 minutes", batch_col: str = lateness.BATCH) -> DataFrame:
    """One row per key: a non-late row of the earliest batch with one.

    ``df`` carries ``batch_col``.  Late rows are dropped by their batch's
    watermark; every key then keeps the smallest ``(batch, time, payload)``,
    a deterministic choice among the rows of its first batch.  The choice is
    a ``min`` aggregate, so a hot key is reduced on the map side before the
    shuffle.
    """
    watermarks = lateness.batch_watermarks(df, time_col, delay, batch_col)
    kept = lateness.drop_late(df, time_col, watermarks, batch_col)
    first = kept.groupBy(key).agg(
        F.min(F.struct(batch_col, time_col, *payload)).alias("_first"))
    return first.select(key, *[F.col(f"_first.{c}").alias(c) for c in (time_col, *payload)])
