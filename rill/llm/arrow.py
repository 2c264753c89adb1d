"""Run a function over Arrow batches of texts inside Spark tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utf8(column: Column | str) -> Column:
    """A text column as UTF-8 bytes, null as empty."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, after its session was set to hand rows to Python in batches of a few MB.

    Otherwise only the rows of a batch are limited, so each task would hold thousands of whole
    texts at once, both in the executor and in its Python worker.  A limit that the session
    already has stays.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_LIMIT, None) is None:
        conf.set(BATCH_LIMIT, "4m")
    return df


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], dict[str, object]], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch; it returns the output columns by name."""
    names = [field.name for field in df.sparkSession.createDataFrame([], schema).schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = fn(batch)
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c) for c in (columns[n] for n in names)], names
                )

    return df.mapInArrow(run, schema)


#: What an idle worker does to give back memory, such as emptying caches.
WHEN_IDLE: list[Callable[[], object]] = []
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
_release: list[Timer] = []


def _release_memory() -> None:
    for forget in WHEN_IDLE:
        forget()
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def _stay() -> None:
    while _release:
        _release.pop().cancel()


def release_soon() -> None:
    """Give back caches and freed memory, unless more work comes within a second.

    Workers outlive their tasks, so kept memory would be missing in whatever runs next.
    """
    _stay()
    timer = Timer(1.0, _release_memory)
    timer.daemon = True
    timer.start()
    _release.append(timer)


def text_blocks(texts: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, int, list]]:
    """Slices (from, to, values) of about ``size`` bytes of a column; a longer text is a slice of its own.
    An empty column gives one empty slice.

    Only one slice at a time is held as Python objects, and memory that Arrow kept of earlier
    batches goes back to the machine, which all workers share.
    """
    _stay()
    pa.default_memory_pool().release_unused()
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64) + 1)
    if not len(texts):
        yield 0, 0, []
    a = 0
    while a < len(texts):
        done = int(ends[a - 1]) if a else 0
        b = max(a + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield a, b, texts.slice(a, b - a).to_pylist()
        a = b
    release_soon()
