"""De-duplication jobs over the ``id_lines`` stream (``id,time,name`` lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.operators import lateness
from rill.operators.dedup import deduplicate, first_arrivals
from rill.operators.records import parse_id_lines as _parse_id_lines
from rill.operators.windows import windowed_count
from rill.sources.lines import read_delivered_lines, read_recorded_lines
from rill.streaming.runner import run_available

LINES = "id_lines"
DELAY = "2 minutes"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_recorded_lines(spark, root, LINES)


def parse_id_lines(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, id, ts, name`` by position, nulls where a field is missing or bad."""
    return _parse_id_lines(_lines(spark, root))


def dedup_rows(lines: DataFrame, delay: str = DELAY) -> DataFrame:
    """``id, ts, name``: the first non-late arrival of every id."""
    parsed = lateness.with_batch(lines, "arrival_ts")
    rows = _parse_id_lines(parsed, keep=("line_id", lateness.BATCH, "value")) \
        .where((F.size(F.split("value", ",")) >= 3) & F.col("ts").isNotNull())
    return first_arrivals(rows, "id", "ts", ["name"], delay)


def dedup_ids(spark: SparkSession, root: str) -> DataFrame:
    """Streaming de-duplication by id with a 2-minute watermark, hourly batches."""
    return dedup_rows(_lines(spark, root))


def dedup_then_window_count(spark: SparkSession, root: str) -> DataFrame:
    """Passing ids per 10-minute tumbling event-time window."""
    passed = dedup_rows(_lines(spark, root))
    return windowed_count(passed, "ts", [], "10 minutes", name="n")


def _stream_rows(lines: DataFrame) -> DataFrame:
    return _parse_id_lines(lines, keep=("value",)).where(
        (F.size(F.split("value", ",")) >= 3) & F.col("ts").isNotNull()).select("id", "ts", "name")


def dedup_bounded_from(spark: SparkSession, folder: str, work: str,
                       state_partitions: int | None = None) -> DataFrame:
    """De-duplicate the id lines in the Parquet files of ``folder``, keeping state
    only within the watermark; one micro-batch per file.

    Once the watermark passes an id's event time plus the delay its state is
    dropped, so the id may pass again: state stays bounded by the ids seen
    within the delay.

    ``state_partitions`` is the number of state store partitions, fixed in the
    checkpoint at the first start; by default the session's shuffle partitions.
    """
    rows = _stream_rows(read_delivered_lines(spark, folder))
    run_available(deduplicate(rows, ["id"], "ts", DELAY, bounded_state=True),
                  fmt="parquet", path=f"{work}/out", checkpoint=f"{work}/checkpoint",
                  state_partitions=state_partitions)
    return spark.read.parquet(f"{work}/out").select("id", "ts", "name")


def dedup_delivered(spark: SparkSession, folder: str, work: str,
                    state_partitions: int | None = None) -> DataFrame:
    """De-duplicate the id lines in the Parquet files of ``folder``; one
    micro-batch per file.

    Call it again after more files arrive: passed ids and the watermark are in
    the checkpoint, so an id that passed before stays suppressed.  Returns all
    rows written so far.
    """
    rows = _stream_rows(read_delivered_lines(spark, folder))
    run_available(deduplicate(rows, ["id"], "ts", DELAY), fmt="parquet", path=f"{work}/out",
                  checkpoint=f"{work}/checkpoint", state_partitions=state_partitions, late_at_once=True)
    return spark.read.parquet(f"{work}/out").select("id", "ts", "name")


def dedup_by_hour(spark: SparkSession, root: str, delay: str = DELAY) -> DataFrame:
    """Per arrival hour, what the de-duplication did with the valid id rows.

    ``rows`` valid rows of the hour, ``late`` those dropped as late,
    ``passed`` ids let through for the first time, ``copies`` the remaining
    on-time rows suppressed as repeats.  Per-hour counts and per-id first
    hours are aggregates combined on the map side, so hot ids stay cheap.
    """
    parsed = lateness.with_batch(_lines(spark, root), "arrival_ts")
    rows = _parse_id_lines(parsed, keep=(lateness.BATCH, "value")) \
        .where((F.size(F.split("value", ",")) >= 3) & F.col("ts").isNotNull())
    marked = lateness.attach_watermark(rows, lateness.batch_watermarks(rows, "ts", delay))
    on_time = lateness.on_time("ts")
    per_hour = marked.groupBy(lateness.BATCH).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(~on_time, 1)).alias("late"),
        F.count(F.when(on_time, 1)).alias("_kept"))
    first = marked.where(on_time).groupBy("id").agg(F.min(lateness.BATCH).alias(lateness.BATCH))
    passed = first.groupBy(lateness.BATCH).agg(F.count(F.lit(1)).alias("passed"))
    report = per_hour.join(passed, lateness.BATCH, "left") \
        .withColumn("passed", F.coalesce("passed", F.lit(0)).cast("bigint"))
    return report.select(lateness.BATCH, "rows", "late", "passed",
                         (F.col("_kept") - F.col("passed")).alias("copies"))
