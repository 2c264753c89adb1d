"""Shards that all have the corpus's mixture of sources, by stratified interleaving.

Rows are shuffled by a seeded hash and ranked within their source.  The fractional rank, a
row's place in its source divided by the source's size, spreads every source evenly from 0 to
1, so equal cuts of all rows in the order of fractional rank hold each source in proportion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.arrow import utf8
from rill.llm.ranks import buckets_for, hash_bucket, with_rank


def interleaved_shards(rows: DataFrame, shards: int, stratum: str = "source", key: str = "doc_id",
                       seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's place in its shard, without gaps).

    Shard sizes differ by one row at most, and each stratum's rows differ between shards by
    about one too.  A null stratum is a stratum of its own.  Rows with equal keys are placed by
    their other columns; fully equal rows are interchangeable.  An empty table stays empty.
    ``rows`` is read several times, so pass a written or checkpointed table of few columns.
    Input columns named shard or slot are replaced.
    """
    rows = rows.drop("shard", "slot")
    total = rows.count()
    buckets = buckets_for(total)
    others = [F.col(c) for c, kind in rows.dtypes if c != key and not kind.startswith("map")]
    hashed = F.xxhash64(F.lit(seed), F.col(key))
    sizes = rows.groupBy(F.col(stratum).alias("_stratum")).agg(F.count("*").alias("_size"))
    ranked = with_rank(rows, [stratum], hash_bucket(hashed, buckets), [hashed, F.col(key), *others], "_rank")
    ranked = ranked.join(sizes, F.col(stratum).eqNullSafe(F.col("_stratum")))
    ranked = ranked.withColumn("_part", (F.col("_rank") + 0.5) / F.col("_size")).drop("_rank", "_size", "_stratum")
    ranked = ranked.checkpoint()
    slice_ = F.floor(F.col("_part") * buckets)
    ordered = with_rank(ranked, [], slice_, [F.col("_part"), F.col(stratum), F.col(key), *others], "_at")
    shard = F.expr(f"(_at * {shards}L) div {max(total, 1)}L")
    start = F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")
    return (ordered.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_at") - start)
            .drop("_at", "_part"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place all documents in 24 shards with equal row counts and the same mixture of sources."""
    text = utf8("text")
    rows = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = interleaved_shards(rows.checkpoint(), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
