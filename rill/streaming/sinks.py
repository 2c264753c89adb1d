"""Sinks: files, topics, published tables, fan-out, databases and row writers.

Writers used with ``foreachBatch`` are functions ``(batch_df, batch_id)``.
They are idempotent per batch id: a replayed batch overwrites what its first
attempt wrote, so a restart after a failure does not duplicate output.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rill.functions.text import encode_value
from rill.session import storage
from rill.streaming.runner import start
from rill.streaming.versions import VersionedTable

BatchWriter = Callable[[DataFrame, int], None]


def write_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "json",
                trigger: dict | None = None):
    """Append a stream to ``fmt`` files (``json``, ``parquet``, ``orc``, ``csv``).

    File sinks support append mode only; the sink's own log under ``path``
    makes every batch appear exactly once, also across restarts.
    """
    return start(df, fmt=fmt, path=path, checkpoint=checkpoint, mode="append", trigger=trigger)


def topic_message(df: DataFrame, value_cols: list[str], key_col: str | None = None,
                  sep: str = ",") -> DataFrame:
    """``key, value`` columns of outgoing messages (``value`` = joined columns)."""
    key = F.col(key_col).cast("binary") if key_col else F.lit(None).cast("binary")
    value = (F.col(value_cols[0]).cast("binary") if len(value_cols) == 1
             else encode_value(*value_cols, sep=sep).cast("binary"))
    return df.select(key.alias("key"), value.alias("value"))


def write_topic(df: DataFrame, servers: str, topic: str, checkpoint: str,
                mode: str = "update", trigger: dict | None = None):
    """Publish ``key``/``value`` rows to a Kafka topic (at-least-once)."""
    return start(df, fmt="kafka", checkpoint=checkpoint, mode=mode, trigger=trigger,
                 options={"kafka.bootstrap.servers": servers, "topic": topic})


# Bits of an offset below the batch number: 16 for the writing task, 28 for
# the message's place in that task.
BATCH_SHIFT, TASK_SHIFT = 44, 28


def _log_records(messages: DataFrame, topic: str, partitions: int, batch: Column) -> DataFrame:
    """``key, value`` messages in the connector's record layout.

    Keyed messages go to the partition of their key's hash, unkeyed ones
    spread over all partitions.  Messages are written by the tasks that hold
    them: an offset is made of the batch, the task and the message's place in
    the task, so it is unique and grows with the batch within a partition.
    """
    place = F.monotonically_increasing_id()
    offset = (F.shiftleft(batch.cast("bigint"), BATCH_SHIFT)
              + F.shiftleft(F.shiftright(place, 33), TASK_SHIFT) + place.bitwiseAND(F.lit((1 << 33) - 1)))
    part = (F.when(F.col("key").isNull(), F.pmod(F.xxhash64("value", place), F.lit(partitions)))
             .otherwise(F.pmod(F.hash("key"), F.lit(partitions))))
    return messages.select("key", "value", F.lit(topic).alias("topic"), part.cast("int").alias("partition"),
                           offset.alias("offset"), F.current_timestamp().alias("timestamp"),
                           F.lit(1).alias("timestampType"))


def topic_log_writer(path: str, topic: str, partitions: int = 8) -> BatchWriter:
    """Append each batch's ``key``/``value`` messages to a Parquet topic log.

    A replayed batch overwrites its own folder.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        records = _log_records(batch, topic, partitions, F.lit(batch_id))
        records.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def write_topic_log(messages: DataFrame, path: str, topic: str, batch_col: str,
                    partitions: int = 8) -> None:
    """Append messages of many micro-batches, numbered by ``batch_col``, to a topic log."""
    _log_records(messages, topic, partitions, F.col(batch_col)).write.mode("append").parquet(path)


def publish_table(name: str, root: str, spark=None) -> BatchWriter:
    """Replace the table ``name`` with the full result of every batch.

    Each result is a new version of the table in folder ``root`` (see ``versions``), and the
    temporary view ``name`` of ``spark`` (the session that reads the table) is pointed at it, so
    SQL readers see a complete result that lives in storage, not in driver memory.  Without
    ``spark`` the view is a global temporary view, ``global_temp.<name>``.  Use with complete mode.
    """
    table = VersionedTable(root)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.replace(batch, batch_id)
        if spark is not None:
            table.read(spark).createOrReplaceTempView(name)
        else:
            table.read(batch.sparkSession).createOrReplaceGlobalTempView(name)
    return write


def fan_out(*writers: BatchWriter) -> BatchWriter:
    """Write each non-empty batch to several sinks, computing it once.

    The batch is cached before the first writer runs and released after the
    last one, also when a writer fails.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            for writer in writers:
                writer(batch, batch_id)
        finally:
            batch.unpersist()
    return write


def batch_files(root: str, fmt: str = "json") -> BatchWriter:
    """Write each batch to ``<root>/<batch_id>``, replacing an earlier attempt."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{root}/{batch_id}")
    return write


def split_files(roots: dict[str, str], outcome: str) -> Callable[[DataFrame, int], set[str]]:
    """Write each batch's rows to one of several roots by the column ``outcome``, in one job.

    ``roots`` maps outcomes to folders; the rows of an outcome appear in ``<root>/<batch_id>`` as
    JSON, all at once and without the outcome and null columns.  An outcome without rows gets no
    folder.  The writer returns the outcomes that have rows.  A replayed batch keeps the folders
    that its first attempt finished.
    """
    def write(batch: DataFrame, batch_id: int) -> set[str]:
        spark = batch.sparkSession
        draft = f"{next(iter(roots.values()))}/_draft-{uuid.uuid4().hex}"
        batch.write.partitionBy(outcome).json(draft)
        found = set()
        for name, root in roots.items():
            files, rows = storage(spark, f"{draft}/{outcome}={name}")
            if not files.exists(rows):
                continue
            found.add(name)
            _, folder = storage(spark, f"{root}/{batch_id}")
            files.mkdirs(folder.getParent())
            if not files.exists(folder) and not files.rename(rows, folder):
                raise RuntimeError(f"could not move the rows of batch {batch_id} to {root}")
        files, left = storage(spark, draft)
        files.delete(left, True)
        return found
    return write


def table_overwrite(path: str) -> BatchWriter:
    """Replace the table at ``path`` with each batch, in one step for its readers.

    Read it with ``versions.read_versioned``.  A replayed batch changes nothing.
    """
    return VersionedTable(path).replace


def jdbc_overwrite(url: str, table: str, properties: dict[str, str] | None = None) -> BatchWriter:
    """Replace a database table with each batch (parallel JDBC inserts)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").jdbc(url, table, properties=properties or {})
    return write


def jdbc_upsert(url: str, table: str, staging: str, merge_sql: str,
                execute: Callable[[str], None],
                properties: dict[str, str] | None = None) -> BatchWriter:
    """Set-based upsert: load the batch into ``staging`` in parallel, then merge.

    Spark's JDBC writer only inserts, so the caller supplies ``execute``,
    which runs one statement on the database (for example ``MERGE`` with the
    table's conflict rule); ``merge_sql`` may use ``{table}``, ``{staging}``
    and ``{batch_id}``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").jdbc(url, staging, properties=properties or {})
        execute(merge_sql.format(table=table, staging=staging, batch_id=batch_id))
    return write


def rows_through(writer, path: str) -> BatchWriter:
    """Hand every row to ``writer`` on the executors and store the text lines that it returns.

    ``writer`` has ``open(partition_id, epoch_id)``, ``process(row)``, which returns a line or None,
    and ``close(error)``: one session per partition and batch.  Spark writes the lines to
    ``<path>/epoch=<batch_id>`` with its own commit protocol, on any storage that it reaches: lines of
    a failed or repeated task never appear.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        def session(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            error = None
            writer.open(TaskContext.get().partitionId(), batch_id)
            try:
                for rows in batches:
                    lines = [writer.process(Row(**row)) for row in rows.to_pylist()]
                    yield pa.RecordBatch.from_arrays([pa.array([x for x in lines if x is not None], pa.string())], ["value"])
            except Exception as e:
                error = e
                raise
            finally:
                writer.close(error)

        batch.mapInArrow(session, "value string").write.mode("overwrite").text(f"{path}/epoch={batch_id}")
    return write


def write_rows(df: DataFrame, writer, checkpoint: str | None = None, mode: str = "append",
               trigger: dict | None = None):
    """Hand every row to ``writer`` on the executors.

    ``writer`` has ``open(partition_id, epoch_id) -> bool``, ``process(row)``
    and ``close(error)``: one connection per partition and batch.
    """
    return start(df, foreach=writer, checkpoint=checkpoint, mode=mode, trigger=trigger)


def preview(df: DataFrame, n: int = 20, truncate: bool = True) -> BatchWriter | None:
    """Show at most ``n`` rows: at once for a table, per batch for a stream.

    Only ``n`` rows reach the driver, whatever the size of the result.  For
    a stream this returns the ``foreachBatch`` writer to start it with.
    """
    if not df.isStreaming:
        df.show(n, truncate=truncate)
        return None

    def write(batch: DataFrame, batch_id: int) -> None:
        print(f"batch {batch_id}")
        batch.show(n, truncate=truncate)
    return write


def sample_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """The bounded sample a preview shows, as a ``DataFrame``."""
    return df.limit(n)
