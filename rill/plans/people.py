"""Person streams: enrichment, stream-to-stream joins and distinct names.

``left_lines`` carries sightings ``name,sex,time`` and ``right_lines`` ages
``name,age,time``; ``person_profiles`` is the static lookup table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.operators import lateness
from rill.operators.aggregates import count_by, distinct_values
from rill.operators.joins import enrich, join_all_pairs, join_as_of, replayed_interval_join, replayed_join
from rill.operators.records import parse_delimited, parse_person_lines
from rill.sources.lines import read_recorded_lines
from rill.session import scratch_dir
from rill.sources.tables import read_table
from rill.streaming.versions import VersionedTable, read_versioned

DELAY = "2 minutes"


def ages(spark: SparkSession, root: str) -> DataFrame:
    """``name, age`` from ``right_lines``; lines with fewer than two fields skipped."""
    lines = read_recorded_lines(spark, root, "right_lines")
    return parse_delimited(lines, [("name", "text"), ("age", "signed_int")], min_fields=2)


def profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "person_profiles").select("name", "sex")


def enrich_inner(spark: SparkSession, root: str) -> DataFrame:
    """Stream rows with the sex of every profile of the same name."""
    return enrich(ages(spark, root), profiles(spark, root), "name").select("name", "age", "sex")


def enrich_left(spark: SparkSession, root: str) -> DataFrame:
    """As ``enrich_inner`` but unmatched stream rows stay, with a null sex."""
    return enrich(ages(spark, root), profiles(spark, root), "name", "left") \
        .select("name", "age", "sex")


def enrich_then_count_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """Enriched rows per sex value (null is its own group)."""
    return count_by(enrich_left(spark, root), "sex", name="n")


def stream_distinct_names(spark: SparkSession, root: str) -> DataFrame:
    """Each name (text before the first comma) once."""
    lines = read_recorded_lines(spark, root, "left_lines")
    names = lines.select(F.split("value", ",", 2)[0].alias("name"))
    return distinct_values(names, "name")


def sightings(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``name, sex, ts1`` of ``left_lines`` with three fields and a valid time."""
    lines = read_recorded_lines(spark, root, "left_lines")
    if keep:
        lines = lateness.with_batch(lines, "arrival_ts")
    return parse_person_lines(lines, ("sex", "text"), keep=keep, time_col="ts1")


def age_events(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``name, age, ts2`` of ``right_lines`` with three fields and a valid time."""
    lines = read_recorded_lines(spark, root, "right_lines")
    if keep:
        lines = lateness.with_batch(lines, "arrival_ts")
    return parse_person_lines(lines, ("age", "signed_int"), keep=keep, time_col="ts2")


def person_visits(spark: SparkSession, root: str, gap_seconds: int = 600) -> DataFrame:
    """Visits of each person: sightings on both streams with no longer gap between them.

    Sessions are merged within tasks before the shuffle, so a person seen very
    often costs one row per task and visit.
    """
    left = sightings(spark, root).select("name", F.col("ts1").alias("ts"), F.lit(1).alias("left"))
    right = age_events(spark, root).select("name", F.col("ts2").alias("ts"), F.lit(0).alias("left"))
    visit = F.session_window("ts", f"{gap_seconds} seconds")  # sessions that touch are one
    return left.union(right).groupBy("name", visit).agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.sum("left").alias("left_n"), F.sum(1 - F.col("left")).alias("right_n"),
    ).select("name", "first_seen", "last_seen", "left_n", "right_n")


def ages_with_sex_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each age report with the sex last reported for the person up to that moment."""
    reports = parse_person_lines(read_recorded_lines(spark, root, "right_lines"), ("age", "signed_int"), keep=("line_id",))
    sexes = parse_person_lines(read_recorded_lines(spark, root, "left_lines"), ("sex", "text"), keep=("arrival_ts", "line_id"))
    joined = join_as_of(reports, sexes, "name", "ts", order=("arrival_ts", "line_id"))
    return joined.select("line_id", "name", "age", "ts", "fact.sex", F.col("fact.ts").alias("sex_ts"))


def person_retention(spark: SparkSession, root: str) -> DataFrame:
    """People grouped by the day they were first seen, counted on every day they were seen.

    Sightings are counted per person and day before anything else, so a person seen very
    often is a handful of rows.
    """
    seen = sightings(spark, root).select("name", F.col("ts1").alias("ts")).union(
        age_events(spark, root).select("name", F.col("ts2").alias("ts")))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86_400).cast("int"))  # UTC in any session
    daily = seen.groupBy("name", day.alias("day")).agg(F.count("*").alias("sightings"))
    first = daily.withColumn("first_day", F.min("day").over(Window.partitionBy("name")))
    return first.groupBy("first_day", "day").agg(F.count("*").alias("people"), F.sum("sightings").alias("sightings"))


def refreshed_profiles(stored: DataFrame, reports: DataFrame) -> DataFrame:
    """``stored`` (name, sex) with the latest report of each name merged in.

    ``reports`` has ``name, sex, ts, arrival_ts, line_id``.  A reported name has one row, which
    replaces all stored ones; other stored rows stay as they are.
    """
    latest = (reports.groupBy("name").agg(F.max(F.struct("ts", "arrival_ts", "line_id", "sex")).alias("last"))
              .select("name", "last.sex", F.col("last.ts").alias("reported_at")))
    if "reported_at" not in stored.columns:
        stored = stored.withColumn("reported_at", F.lit(None).cast("timestamp"))
    kept = stored.join(latest.select("name"), "name", "left_anti")
    return kept.select("name", "sex", "reported_at").union(latest)


def profiles_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Write the refreshed lookup table as a new version, which readers see in one step."""
    reports = parse_person_lines(read_recorded_lines(spark, root, "left_lines"), ("sex", "text"), keep=("arrival_ts", "line_id"))
    table = scratch_dir(spark, "profiles")
    VersionedTable(table).replace(refreshed_profiles(profiles(spark, root), reports), 0)
    return read_versioned(spark, table)


def join_streams_inner(spark: SparkSession, root: str) -> DataFrame:
    """Every (sighting, age) pair with equal names, over the whole history."""
    keep = ("line_id",)
    left, right = sightings(spark, root, keep), age_events(spark, root, keep)
    return join_all_pairs(left, right, "name", "line_id").select("name", "sex", "ts1", "age", "ts2")


def join_streams_inner_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of non-late rows with equal names; hourly batches, 2-minute delay."""
    keep = ("line_id", lateness.BATCH)
    left, right = sightings(spark, root, keep), age_events(spark, root, keep)
    return replayed_join(left, right, "name", ("ts1", "ts2"), DELAY, row_id="line_id") \
        .select("name", "sex", "ts1", "age", "ts2")


def interval_join_left(spark: SparkSession, root: str) -> DataFrame:
    """Left interval join ``ts1 <= ts2 <= ts1 + 1 minute`` of watermarked streams."""
    left = sightings(spark, root, ("line_id", lateness.BATCH)).withColumnRenamed("name", "name1")
    right = age_events(spark, root, (lateness.BATCH,)).withColumnRenamed("name", "name2")
    joined = replayed_interval_join(left, right, ("name1", "name2"), ("ts1", "ts2"),
                                    upper="1 minute", delay=DELAY)
    return joined.select("name1", "sex", "ts1", "name2", "age", "ts2")


def unmatched_left_rows(spark: SparkSession, root: str) -> DataFrame:
    """The null-padded rows of ``interval_join_left``."""
    return interval_join_left(spark, root).where(F.col("ts2").isNull()) \
        .select("name1", "sex", "ts1")
