"""Exact ranks of rows within groups, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 50_000


def buckets_for(rows: int) -> int:
    """Buckets that keep one bucket's rows to a task's easy load, however large the group."""
    return 1 + rows // ROWS_PER_BUCKET


def hash_bucket(hashed: Column, buckets: int) -> Column:
    """Equal slices of the order of a 64-bit hash, as numbers from 0."""
    return F.floor((hashed.cast("double") / float(1 << 64) + 0.5) * buckets).cast("long")


def with_rank(df: DataFrame, group: list[str], bucket: Column, order: list[Column], name: str) -> DataFrame:
    """Add each row's rank (from 0, without gaps) in its group by ``bucket``, then ``order``.

    Rows are ranked within one bucket of one group at a time; counts of the earlier buckets,
    one row per bucket, give where each begins.  ``df`` must give the same rows when it is
    read twice.
    """
    keyed = df.withColumn("_bucket", bucket).withColumns({f"_g{i}": F.col(g) for i, g in enumerate(group)})
    keys = [*(f"_g{i}" for i in range(len(group))), "_bucket"]
    before = Window.partitionBy(*keys[:-1]).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keyed.groupBy(*keys).count()
              .withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0)))
              .select(*(F.col(k).alias(f"{k}_") for k in keys), "_start"))
    same = [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in keys]
    placed = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (keyed.withColumn("_place", placed).join(starts, same)
            .withColumn(name, (F.col("_place") + F.col("_start")).cast("long"))
            .drop("_place", "_start", *keys, *(f"{k}_" for k in keys)))
