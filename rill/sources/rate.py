"""Generated ``(timestamp, value)`` rows, produced on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_rate(spark: SparkSession, rows_per_second: int = 1_000_000, ramp_up: int = 1,
              partitions: int = 2) -> DataFrame:
    """An endless stream of ``rows_per_second`` rows with increasing ``value``."""
    return (spark.readStream.format("rate")
            .option("rowsPerSecond", rows_per_second)
            .option("rampUpTime", f"{ramp_up}s")
            .option("numPartitions", partitions)
            .load())


def read_rate_batches(spark: SparkSession, rows_per_batch: int, partitions: int = 2,
                      start_timestamp: int = 0, advance_ms: int = 1000) -> DataFrame:
    """A stream of exactly ``rows_per_batch`` rows per micro-batch.

    Unlike ``read_rate`` the row count does not depend on wall-clock time, so
    a bounded ``availableNow`` run is reproducible.
    """
    return (spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", rows_per_batch)
            .option("numPartitions", partitions)
            .option("startTimestamp", start_timestamp)
            .option("advanceMillisPerBatch", advance_ms)
            .load())
