"""Stream-to-table and stream-to-stream joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rill.operators import lateness
from rill.operators.windows import duration_seconds, floor_time

#: A block of this many rows stays in memory while it is joined.
BLOCK_ROWS = 1_000
PAIRS_PER_TASK = 10_000_000


def enrich(stream: DataFrame, table: DataFrame, on: str | list[str],
           how: str = "inner") -> DataFrame:
    """Stream-to-static equi-join; ``how="left"`` keeps unmatched stream rows.

    Stateless.  Spark broadcasts the table when its measured size is under
    the broadcast threshold and shuffles both sides otherwise, so a large
    lookup table still works.
    """
    return stream.join(table, on, how)


def join_streams(left: DataFrame, right: DataFrame, on: str | list[str],
                 times: tuple[str, str] | None = None, delay: str = "2 minutes") -> DataFrame:
    """Inner equi-join of two streams over their whole history.

    With ``times`` both inputs are watermarked: late rows are dropped, but
    with no time condition no state is ever evicted.
    """
    if times:
        left = left.withWatermark(times[0], delay)
        right = right.withWatermark(times[1], delay)
    return left.join(right, on)


def join_all_pairs(left: DataFrame, right: DataFrame, on: str | list[str],
                   row_id: str | None = None) -> DataFrame:
    """Inner equi-join of two recorded inputs whose pairs are dealt evenly over tasks.

    The work of a join is its pairs, and a frequent key has the product of its rows on both
    sides, though these rows may be few bytes.  So such a key's rows are cut into blocks of
    about ``BLOCK_ROWS`` by ``row_id``, and each left block meets each right block in a group
    of its own.  ``row_id`` is a column of both inputs that tells their rows apart; it is not
    part of the result.  Without one, rows go by all their columns, and equal ones stay together.
    The pairs are counted when this is called.
    """
    on = [on] if isinstance(on, str) else on
    counts = (left.groupBy(*on).agg(F.count("*").alias("_left"))
              .join(right.groupBy(*on).agg(F.count("*").alias("_right")), on)
              .withColumn("_frequent", F.greatest("_left", "_right") > BLOCK_ROWS))
    # All other keys share one row, so little is kept of the counts.
    kept = counts.groupBy("_frequent", *(F.when(F.col("_frequent"), F.col(c)).alias(c) for c in on)).agg(
        F.max("_left").alias("_left"), F.max("_right").alias("_right"),
        F.sum(F.col("_left") * F.col("_right")).alias("_pairs")).checkpoint()
    pairs = kept.agg(F.sum("_pairs")).first()[0] or 0
    tasks = max(int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-pairs // PAIRS_PER_TASK))
    frequent = kept.where("_frequent").drop("_frequent", "_pairs")
    cells = [*on, "_left_block", "_right_block"]

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        def blocks(side: str) -> Column:
            return F.coalesce(F.ceil(F.col(side) / BLOCK_ROWS), F.lit(1)).cast("int")

        columns = [c for c in rows.columns if c != row_id]
        return rows.join(frequent, on, "left").select(
            *columns, F.pmod(F.xxhash64(*([row_id] if row_id else columns)), blocks(own)).cast("int").alias(f"{own}_block"),
            F.explode(F.sequence(F.lit(0), blocks(other) - 1)).alias(f"{other}_block"),
        ).repartition(tasks, *cells)

    return dealt(left, "_left", "_right").join(dealt(right, "_right", "_left"), cells).drop("_left_block", "_right_block")


def replayed_join(left: DataFrame, right: DataFrame, on: str | list[str],
                  times: tuple[str, str], delay: str = "2 minutes",
                  batch_col: str = lateness.BATCH, row_id: str | None = None) -> DataFrame:
    """What ``join_streams`` with watermarks emits over recorded inputs.

    Late rows of both sides are dropped by the joint watermark of their
    batch; every remaining pair with equal keys is emitted, whatever the
    times, because nothing is evicted.  ``row_id`` is as in ``join_all_pairs``.
    """
    marks = lateness.joint_watermarks(left, times[0], right, times[1], delay, batch_col)
    kept_left = lateness.drop_late(left, times[0], marks, batch_col).drop(batch_col, lateness.WATERMARK)
    kept_right = lateness.drop_late(right, times[1], marks, batch_col).drop(batch_col, lateness.WATERMARK)
    return join_all_pairs(kept_left, kept_right, on, row_id)


def within(t1: str, t2: str, lower: str = "0 seconds", upper: str = "1 minute"):
    """``t1 + lower <= t2 <= t1 + upper``, both bounds inclusive."""
    return F.col(t2).between(F.col(t1) + F.expr(f"INTERVAL {lower}"),
                             F.col(t1) + F.expr(f"INTERVAL {upper}"))


def interval_join(left: DataFrame, right: DataFrame, keys: tuple[str, str],
                  times: tuple[str, str], lower: str = "0 seconds", upper: str = "1 minute",
                  delay: str = "2 minutes", how: str = "left") -> DataFrame:
    """Join rows with equal keys whose times satisfy ``within``.

    Both inputs are watermarked, so state is evicted once no future row can
    match; an unmatched left row is emitted, padded with nulls, only after
    the watermark of both inputs passes ``t1 + upper``.
    """
    left = left.withWatermark(times[0], delay)
    right = right.withWatermark(times[1], delay)
    cond = (F.col(keys[0]) == F.col(keys[1])) & within(times[0], times[1], lower, upper)
    return left.join(right, cond, how)


def interval_matches(left: DataFrame, right: DataFrame, keys: tuple[str, str],
                     times: tuple[str, str], lower: str = "0 seconds",
                     upper: str = "1 minute") -> DataFrame:
    """Left join on equal keys and ``t1 + lower <= t2 <= t1 + upper``.

    The time condition also becomes part of the equi-join key: time is cut
    into buckets as wide as the interval, each left row stays in the bucket
    of ``t1`` and each right row is sent to the (at most two) buckets whose
    left rows it can match.  A key with very many rows is then compared only
    within nearby buckets, and one join finds both the pairs and the left
    rows without a match.
    """
    width = max(duration_seconds(upper) - duration_seconds(lower), 1) * 1_000_000

    def bucket(time: Column) -> Column:
        return F.floor(F.unix_micros(time) / width).cast("bigint")

    earliest = bucket(F.col(times[1]) - F.expr(f"INTERVAL {upper}"))
    latest = bucket(F.col(times[1]) - F.expr(f"INTERVAL {lower}"))
    right = right.withColumn("_right_bucket", F.explode(F.sequence(earliest, latest)))
    left = left.withColumn("_left_bucket", bucket(F.col(times[0])))
    same = ((F.col(keys[0]) == F.col(keys[1])) & (F.col("_left_bucket") == F.col("_right_bucket"))
            & within(times[0], times[1], lower, upper))
    return left.join(right, same, "left").drop("_left_bucket", "_right_bucket")


def replayed_interval_join(left: DataFrame, right: DataFrame, keys: tuple[str, str],
                           times: tuple[str, str], lower: str = "0 seconds",
                           upper: str = "1 minute", delay: str = "2 minutes",
                           batch_col: str = lateness.BATCH) -> DataFrame:
    """What ``interval_join`` emits over recorded inputs replayed per batch.

    Late rows of both sides are dropped by the joint watermark and every kept
    pair that satisfies the condition is emitted.  A kept left row without a
    match is emitted padded with nulls only if ``t1 + upper`` is before the
    final watermark, as the stream would have evicted it by then.
    """
    marks = lateness.joint_watermarks(left, times[0], right, times[1], delay, batch_col)
    kept_left = lateness.drop_late(left, times[0], marks, batch_col).drop(batch_col, lateness.WATERMARK)
    kept_right = lateness.drop_late(right, times[1], marks, batch_col).drop(batch_col, lateness.WATERMARK)
    joined = interval_matches(kept_left, kept_right, keys, times, lower, upper)
    final = lateness.joint_closing_watermark(marks, delay)
    evicted = (F.col(times[0]) + F.expr(f"INTERVAL {upper}")) < final
    return joined.where(F.col(times[1]).isNotNull() | evicted)


def join_as_of(rows: DataFrame, facts: DataFrame, key: str, time: str, order: tuple[str, ...] = (),
               period: str = "1 hour") -> DataFrame:
    """Each row with the latest fact of its key at or before its time, as the struct ``fact``.

    ``time`` names the time column of both inputs.  Among facts of equal times the one that is
    last by ``order`` counts.  ``fact`` holds all columns of ``facts`` but the key, and is null
    where there is none; null keys find none.

    Rows are compared with facts within one ``period`` only; the newest fact of earlier periods
    comes from a table of one row per key and period.  So a key that is in much of the input is
    spread over as many groups as there are periods.
    """
    rest = [c for c in facts.columns if c not in (key, time, *order)]
    latest = F.struct(time, *order, *rest)
    events = facts.select(key, time, latest.alias("fact"), F.lit(None).cast(rows.schema).alias("row")) \
        .unionByName(rows.select(key, time, F.struct(*rows.columns).alias("row")), allowMissingColumns=True) \
        .where(F.col(key).isNotNull() | F.col("row").isNotNull()).withColumn("period", floor_time(time, period))
    # A range frame holds all facts of the row's own time, whatever their place.
    inside = Window.partitionBy(key, "period").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("fact", F.max("fact").over(inside)).where(F.col("row").isNotNull())
    earlier = Window.partitionBy(key).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy(key, "period").agg(F.max("fact").alias("newest"))
               .select(key, "period", F.max("newest").over(earlier).alias("carried")).where(F.col("carried").isNotNull()))
    return found.join(carried, [key, "period"], "left").select("row.*", F.coalesce("fact", "carried").alias("fact"))
