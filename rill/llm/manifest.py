"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Rows are leaves in a tree per group (language), and the groups' roots are leaves of a last tree.
A level is built with window functions: nodes at fixed offsets before and after a node, masked
by its place in its run and the run's length, are its siblings, and the first node of each run
hashes the run to their parent.  Windows span whole runs of a fixed block of nodes, so a group
of any size is spread over many tasks.

A proof lists a leaf's siblings level by level.  Whoever knows the root can check one row with
its proof alone: ``folded_root`` of the row's digest must give the root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FANOUT = 8
# Levels that are built without another shuffle; a window spans FANOUT ** LEVELS_PER_BLOCK nodes.
LEVELS_PER_BLOCK = 4
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*values: Column) -> Column:
    """SHA-256 (hex) of the values, each as its UTF-8 length, a colon and itself, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    parts = (F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)
    return _digest(F.concat(*parts))


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof (an array of ``before``, ``after`` siblings) lead to."""
    return F.aggregate(proof, leaf, lambda node, run: _digest(F.concat(run["before"], node, run["after"])))


@dataclass
class _Ordered:
    """Leaves with their tree, their place ``at`` in it and its size ``n``; levels above the leaves."""

    leaves: DataFrame
    height: int


def _in_order(leaves: DataFrame, *order: str) -> _Ordered:
    """Number the leaves of each ``tree`` from 0 by ``order``; equal leaves are interchangeable.

    Ranges of the order are sorted one per task, and the ranges' sizes, one row per range and
    tree, give where each begins.
    """
    keys = ["tree", *order, "_copy"]  # copies of one row may fill more than one range
    ranges = leaves.withColumn("_copy", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranges = ranges.withColumn("_row", F.monotonically_increasing_id()).drop("_copy").checkpoint()
    ranges = ranges.withColumn("_range", F.shiftright("_row", 33))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_size")).select(
        "tree", "_range", (F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_size").over(tree).alias("n")).checkpoint()
    largest, height = sizes.agg(F.max("n")).first()[0] or 0, 0
    while FANOUT**height < largest:
        height += 1
    placed = ranges.join(sizes, ["tree", "_range"]).withColumn("at", F.col("_row") + F.col("_shift"))
    return _Ordered(placed.drop("_row", "_range", "_shift"), height)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the digests ``before`` and ``after`` each node in its run of up to FANOUT nodes."""
    block = Window.partitionBy("tree", "block").orderBy("at")
    slot = F.col("at") % FANOUT
    last = F.least(F.lit(FANOUT), F.col("n") - F.col("at") + slot) - 1
    none = F.lit("")
    before = [F.when(slot >= j, F.lag("node", j).over(block)).otherwise(none) for j in range(FANOUT - 1, 0, -1)]
    after = [F.when(slot + j <= last, F.lead("node", j).over(block)).otherwise(none) for j in range(1, FANOUT)]
    return nodes.withColumns({"before": F.concat(*before), "after": F.concat(*after)})


def _grow(ordered: _Ordered) -> tuple[list[DataFrame], DataFrame]:
    """All levels from the leaves (``tree, at, n, node``) upwards, and each tree's root."""
    whole = F.lit(FANOUT**LEVELS_PER_BLOCK)
    nodes = ordered.leaves.select("tree", "at", "n", "node").withColumn("block", F.floor(F.col("at") / whole))
    levels = []
    for level in range(1, ordered.height + 1):
        levels.append(nodes)
        # A tree that has only one node left waits for the others.
        parent = F.when(F.col("n") > 1, _digest(F.concat("node", "after"))).otherwise(F.col("node"))
        nodes = _with_siblings(nodes).where(F.col("at") % FANOUT == 0).select(
            "tree", "block", F.floor(F.col("at") / FANOUT).alias("at"), F.ceil(F.col("n") / FANOUT).alias("n"), parent.alias("node"))
        nodes = nodes.checkpoint()
        if level % LEVELS_PER_BLOCK == 0:
            nodes = nodes.withColumn("block", F.floor(F.col("at") / whole))
    return levels, nodes.select("tree", "node")


def _prove(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Hand the roots' proofs down to the leaves: the other columns of ``roots``, and ``at``."""
    known = [c for c in roots.columns if c not in ("tree", "proof")]
    above = roots.withColumn("above", F.lit(0).cast("long")).withColumnRenamed("proof", "_rest")
    for nodes in reversed(levels):
        own = F.when(F.col("n") > 1, F.array(F.struct("before", "after"))).otherwise(F.array())
        proven = _with_siblings(nodes).withColumn("above", F.floor(F.col("at") / FANOUT)).join(above, ["tree", "above"])
        above = proven.select("tree", F.col("at").alias("above"), F.concat(own, F.col("_rest")).alias("_rest"), *known)
    return above.withColumnRenamed("above", "at").withColumnRenamed("_rest", "proof")


def merkle_manifest(leaves: DataFrame, group: str, key: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows with their digest in column ``leaf``.

    Each group's leaves stand by ascending ``key``, nulls first; rows with equal keys by digest.
    Every FANOUT consecutive nodes become the digest of their hex digests, until one is left: the
    group's subroot, or the leaf itself if it is alone.  Subroots, by ascending group with null
    first, lead to the root in the same way.  ``proof`` is an array from the leaf up, with the
    siblings ``before`` and ``after`` as joined hex digests.

    Null groups form a group.  An empty table gives no rows.  ``leaves`` should hold few and
    narrow columns, for it is shuffled; columns named ``tree``, ``node``, ``at`` or ``n`` and
    those of the results must not occur in it.
    """
    # The prefix keeps the order of the groups and tells null from the empty string.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = _in_order(leaves.withColumns({"tree": tree, "node": F.col("leaf")}), key, "leaf")
    levels, subroots = _grow(rows)
    groups = _in_order(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), "name")
    top_levels, root = _grow(groups)
    no_siblings = F.array().cast("array<struct<before: string, after: string>>")
    roots = _prove(top_levels, root.select("tree", F.col("node").alias("root"), no_siblings.alias("proof")))
    named = groups.leaves.join(roots, "at").select(F.col("name").alias("tree"), F.col("node").alias("subroot"), "root", "proof")
    return rows.leaves.drop("node", "n").join(_prove(levels, named), ["tree", "at"]).drop("tree", "at")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Digests and proofs of all documents by language, and a check of partly changed copies.

    The copies differ in a third of the rows, by checksum of the id, where A-Z are lower-cased:
    the manifest must tell exactly the documents whose text this changes.
    """
    fields = [F.col(c) for c in DOCUMENT_COLUMNS]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    is_copied_badly = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", "lang", row_digest(*fields).alias("leaf"),
        F.when(is_copied_badly & (lowered != F.col("text")), row_digest(*fields[:-1], lowered)).alias("copy"))
    proven = merkle_manifest(leaves.checkpoint(), "lang", "doc_id")
    siblings = F.array_join(F.transform("proof", lambda run: F.concat(run["before"], run["after"])), "")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", _digest(siblings).alias("proof_sha256"),
        folded_root(F.coalesce("copy", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
