"""Integer jobs over the ``int_lines`` stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.operators.tokens import int_tokens as _int_tokens
from rill.sources.lines import read_delivered_lines, read_recorded_lines
from rill.streaming.runner import start
from rill.streaming.sinks import split_files, table_overwrite
from rill.streaming.versions import read_versioned

LINES = "int_lines"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_recorded_lines(spark, root, LINES)


def int_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, pos, token, value``: tokens and their 32-bit values (null if invalid)."""
    return _int_tokens(_lines(spark, root)).select("line_id", "pos", "token", "value")


def integer_fan_out(root: str):
    """``foreachBatch`` writer for integer tokens (``token, value``), in two jobs per batch.

    The first writes valid integers to ``<root>/batches/<batch_id>`` and invalid tokens to
    ``<root>/quarantine/<batch_id>``, as JSON.  If there are valid ones, the second makes them the
    table ``<root>/table``.  The batch is cached for both and released after.
    """
    split = split_files({"valid": f"{root}/batches", "invalid": f"{root}/quarantine"}, "outcome")
    table = table_overwrite(f"{root}/table")

    def deliver(tokens: DataFrame, batch_id: int) -> None:
        is_valid = F.col("value").isNotNull()
        rows = tokens.select(F.when(~is_valid, F.col("token")).alias("token"), "value",
                             F.when(is_valid, "valid").otherwise("invalid").alias("outcome")).persist()
        try:
            if "valid" in split(rows, batch_id):
                table(rows.where(is_valid).select("value"), batch_id)
        finally:
            rows.unpersist()
    return deliver


def run_integer_fan_out(lines: DataFrame, root: str, trigger: dict | None = None):
    """Start the fan-out job on a stream of integer lines (``value`` text)."""
    tokens = _int_tokens(lines, keep=(), pos=None).select("token", "value")
    return start(tokens, foreach_batch=integer_fan_out(root), checkpoint=f"{root}/checkpoint",
                 mode="append", trigger=trigger)


def fan_out_delivered(spark: SparkSession, folder: str, work: str) -> None:
    """Fan out the integer lines in the files of ``folder``, one micro-batch per file."""
    query = run_integer_fan_out(read_delivered_lines(spark, folder), work, trigger={"availableNow": True})
    try:
        query.awaitTermination()
    finally:
        query.stop()


def fan_out_batches(spark: SparkSession, work: str) -> DataFrame:
    """``batch_id, value``: the rows in the per-batch folders of a fan-out job."""
    rows = spark.read.schema("value int").option("recursiveFileLookup", "true").json(f"{work}/batches")
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"/batches/(\d+)/[^/]*$", 1)
    return rows.select(batch.cast("bigint").alias("batch_id"), "value")


def fan_out_table(spark: SparkSession, work: str) -> DataFrame:
    """``value``: the table a fan-out job keeps, which holds its latest non-empty batch."""
    return read_versioned(spark, f"{work}/table")
