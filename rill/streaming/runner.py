"""Start, drain and stop streaming queries.

Every query gets a checkpoint folder so that a restart resumes from the last
committed micro-batch: sources replay uncommitted input, state stores
restore keyed state and the watermark, and file sinks skip batches they have
already committed.  ``availableNow`` processes everything that is available
(split into micro-batches by the source's limits) and stops, which turns a
streaming job into a restartable bounded run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(df: DataFrame, *, fmt: str | None = None, path: str | None = None,
          checkpoint: str | None = None, mode: str = "append",
          trigger: dict | None = None, query_name: str | None = None,
          foreach_batch: Callable[[DataFrame, int], None] | None = None,
          foreach=None, options: dict[str, str] | None = None,
          state_partitions: int | None = None,
          late_at_once: bool = False) -> StreamingQuery:
    """Start ``df`` on a sink.

    ``trigger`` is a ``DataStreamWriter.trigger`` keyword dict, for example
    ``{"processingTime": "1 second"}`` (the default for long-running jobs)
    or ``{"availableNow": True}`` for bounded runs.

    ``state_partitions`` sets the number of shuffle partitions, and so of
    state store partitions, of a new stateful query.  It is recorded in the
    checkpoint at the first start and kept on every restart; the session's
    own setting is restored once the query has started.

    A batch normally drops rows as late by the watermark of the batch before
    the last.  With ``late_at_once`` the watermark that the last batch left
    holds already, so results do not depend on how soon batches follow each
    other; such a query can have one stateful operator only.
    """
    settings = {}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    if late_at_once:
        settings["spark.sql.streaming.statefulOperator.allowMultiple"] = "false"
    if settings:
        conf = df.sparkSession.conf
        previous = {key: conf.get(key) for key in settings}
        for key, value in settings.items():
            conf.set(key, value)
        try:
            return start(df, fmt=fmt, path=path, checkpoint=checkpoint, mode=mode,
                         trigger=trigger, query_name=query_name, foreach_batch=foreach_batch,
                         foreach=foreach, options=options)
        finally:
            for key, value in previous.items():
                conf.set(key, value)
    writer = df.writeStream.outputMode(mode)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    elif foreach is not None:
        writer = writer.foreach(foreach)
    elif fmt:
        writer = writer.format(fmt)
    writer = writer.trigger(**(trigger or {"processingTime": "1 second"}))
    return writer.start(path) if path else writer.start()


def run_available(df: DataFrame, *, timeout: float | None = None, **kwargs) -> StreamingQuery:
    """Process all available input in micro-batches, then stop.

    Raises the query's error if it failed, and always stops the query.
    """
    query = start(df, trigger={"availableNow": True}, **kwargs)
    try:
        finished = query.awaitTermination(timeout) if timeout else query.awaitTermination()
        if finished is False:
            raise TimeoutError(f"stream did not finish within {timeout} s")
        error = query.exception()
        if error is not None:
            raise error
    finally:
        query.stop()
    return query


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait until a running query has processed all available input."""
    query.processAllAvailable()
    return query
