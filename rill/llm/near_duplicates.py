"""Link documents with similar word n-gram sets by a prefix-tree join.

A document is the set of its distinct five-word shingles, as 64-bit hashes.  Documents whose
sets are equal are joined first and stand for each other from then on.

**Tree join.**  The sets to compare with one document are kept in a prefix tree: in the global
order of hashes, sets with a common beginning share a path.  The tree is walked once, the
overlap counted along a path serves every set below it, and a subtree is left as soon as the
elements that remain cannot bring the overlap up to the threshold.

**Who meets whom.**  Sets meet in the same tree if they share a key: four minima of the set
under random orders.  A set has 48 keys, so two sets with a Jaccard similarity of 0.75 share
none with a chance of about one in 80 million, while sets that only share a passage rarely do.
No key's group is gathered or paired off.  First each set is compared with one pivot of its
keys, and links form components.  A key's pivot is its most central set, the one whose keys
meet the most sets: edited copies are closer to the text they stem from than to each other.
Then only sets that share a key but lie in different components are compared, after a parity
bitmap has shown that they may be similar at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.llm.arrow import in_small_batches, text_blocks, utf8
from rill.llm.components import components
from rill.llm.words import SPACED, blocks, mix, shingles, split_words

SHINGLE = 5
PERCENT = 75
KEYS, MINIMA = 48, 4
BITMAP_WORDS = 32
TREE_SETS = 256
BROADCAST_PAIRS = 2_000_000

_rng = np.random.default_rng(7)
_FLIPS = _rng.integers(0, 2**63, KEYS * MINIMA, dtype=np.uint64)
_FACTORS = _rng.integers(0, 2**63, KEYS * MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Each text's distinct shingles in the order of their hashes."""
    for a, b in blocks(texts):
        words = split_words(texts[a:b], SPACED)
        hashes, counts = shingles(words.hashes(), words.first, SHINGLE, whole=True)
        ends = np.cumsum(counts)
        for start, end in zip(ends - counts, ends, strict=True):
            yield np.unique(hashes[start:end])


def set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """KEYS keys for each of the non-empty sets."""
    together = np.concatenate(sets)
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])))[:-1]
    minima = np.empty((len(sets), KEYS, MINIMA), np.uint64)
    for i, (flip, factor) in enumerate(zip(_FLIPS, _FACTORS, strict=True)):
        minima[:, i // MINIMA, i % MINIMA] = np.minimum.reduceat((together ^ flip) * factor, starts)
    keys = np.broadcast_to(np.arange(KEYS, dtype=np.uint64), (len(sets), KEYS)).copy()
    for j in range(MINIMA):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + minima[:, :, j])
    return keys.view(np.int64)


def parity_bitmap(members: np.ndarray) -> np.ndarray:
    """Bit i says whether an odd number of members fall on it.

    The bits that differ between two bitmaps are at most the members that only one set has.
    """
    bits = np.bincount((members >> np.uint64(20)).astype(np.int64) % (64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        for a, b, texts in text_blocks(batch["text"], 1 << 18):
            sets = list(shingle_sets(texts))
            full = [s for s in sets if len(s)]
            keys = iter(set_keys(full) if full else [])
            columns = [np.array([len(s) for s in sets]), *np.array([_fingerprint(s) for s in sets]).T]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(a, b - a), *(pa.array(c, pa.int64()) for c in columns),
                 pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                 pa.array([parity_bitmap(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "size", "sum", "mixed_sum", "keys", "bitmap"])


def _fingerprint(members: np.ndarray) -> tuple[int, int]:
    return int(members.sum(dtype=np.uint64).view(np.int64)), int(mix(members).sum(dtype=np.uint64).view(np.int64))


def tree_links(probe: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> list[int]:
    """Which of the sorted sets have a Jaccard similarity to the sorted probe of at least percent.

    The prefix tree is held as the sets in lexical order, each sharing the path of its
    predecessor up to their first difference.
    """
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
    found, size = [], len(probe)
    path, overlap = np.zeros(0, np.uint64), np.zeros(1, np.int64)  # members met, and how many the probe has, by depth
    left_at = None  # depth at which the walk left a hopeless subtree
    for i in order:
        members = sets[i]
        n = min(len(path), len(members))
        differs = np.flatnonzero(path[:n] != members[:n])
        shared = int(differs[0]) if len(differs) else n
        if left_at is not None and shared >= left_at:
            continue
        left_at = None
        rest = members[shared:]
        has = probe[np.minimum(np.searchsorted(probe, rest), size - 1)] == rest
        path = members
        overlap = np.concatenate([overlap[: shared + 1], overlap[shared] + np.cumsum(has)])
        common = int(overlap[-1])
        if 100 * common >= percent * (size + len(members) - common):
            found.append(i)
            continue
        # Down the path, the probe's members still ahead bound what any set below can reach.
        ahead = size - np.searchsorted(probe, members, side="right")
        hopeless = np.flatnonzero(100 * (overlap[1:] + ahead) < percent * size)
        if len(hopeless):
            left_at = int(hopeless[0]) + 1
    return found


def _compare(group: pa.Table) -> pa.Table:
    """Links of one tree: its pivot's text and the texts to compare it with."""
    sets = list(shingle_sets(group["text"].to_pylist()))
    pivot = group["is_pivot"].to_pylist().index(True)
    others = [i for i in range(len(sets)) if i != pivot]
    linked = [others[i] for i in tree_links(sets[pivot], [sets[i] for i in others])]
    return pa.table({"a": group["pivot"].take(pa.array([pivot] * len(linked), pa.int64())),
                     "b": group["doc_id"].take(pa.array(linked, pa.int64()))})


def _sized_broadcast(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_PAIRS else df


def linked_pairs(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs`` (``pivot``, ``other``) that are similar, as ``a``, ``b``.

    A pivot's partners are spread over trees of about TREE_SETS sets.
    """
    trees = pairs.groupBy("pivot").agg(F.ceil(F.count("*") / TREE_SETS).cast("long").alias("trees"))
    placed = pairs.join(trees, "pivot").withColumn("tree", F.pmod(F.xxhash64("other"), F.col("trees")))
    members = placed.select("pivot", "tree", F.col("other").alias("doc_id"), F.lit(False).alias("is_pivot")).union(
        placed.select("pivot", "tree", F.col("pivot"), F.lit(True)).distinct()).checkpoint()
    kind = texts.schema["doc_id"].dataType.simpleString()
    return (texts.join(_sized_broadcast(members), "doc_id").groupBy("pivot", "tree")
            .applyInArrow(_compare, f"a {kind}, b {kind}"))


def _may_be_similar() -> Column:
    """Sizes and bitmaps allow the similarity: the sets differ in at most (1-J)/(1+J) of their sizes."""
    apart = F.aggregate(F.zip_with("bitmap", "other_bitmap", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, n: s + n)
    return ((100 * F.least("size", "other_size") >= PERCENT * F.greatest("size", "other_size"))
            & ((100 + PERCENT) * apart <= (100 - PERCENT) * (F.col("size") + F.col("other_size"))))


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """Classes of near duplicates: ``doc_id``, ``n_shingles`` and ``component_id``.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text of fewer
    than five words is one shingle; texts without words, null ones included, link with
    nothing.  Two documents link when 100 times their common shingles is at least 75 times
    those of either, and ``component_id`` is the smallest id reachable by links.  One row
    comes back per input row; rows with the same id count as one document, and a null id has no
    links and a null class.  Other columns are ignored.
    """
    texts = in_small_batches(documents).select("doc_id", utf8("text").alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    sets = texts.mapInArrow(
        _describe, f"doc_id {kind}, size long, sum long, mixed_sum long, keys array<long>, bitmap array<long>").checkpoint()
    same = ["size", "sum", "mixed_sum"]
    leaders = sets.where("size > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("leader")).checkpoint()
    first = sets.join(leaders.select("leader").distinct(), F.col("doc_id") == F.col("leader"), "left_semi")

    postings = first.select("doc_id", F.explode("keys").alias("key"))
    met = postings.groupBy("key").agg(F.count("*").alias("met")).where("met > 1")
    shared = postings.join(met, "key").checkpoint()
    central = shared.groupBy("doc_id").agg(F.sum("met").alias("centrality"))
    pivots = (shared.join(central, "doc_id").groupBy("key").agg(F.max(F.struct("centrality", "doc_id")).alias("p"))
              .select("key", F.col("p.doc_id").alias("pivot")))
    chosen = (shared.join(pivots, "key").where("doc_id <> pivot").groupBy("doc_id", "pivot").count().groupBy("doc_id")
              .agg(F.max(F.struct("count", "pivot")).alias("p")).select(F.col("p.pivot").alias("pivot"), F.col("doc_id").alias("other")))
    links = linked_pairs(texts, chosen).checkpoint()

    groups = components(links)
    grouped = shared.join(groups, shared["doc_id"] == groups["node"], "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("part"))
    split = grouped.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("key")
    apart = (grouped.join(split, "key").join(first.select("doc_id", "size", "bitmap"), "doc_id")
             .select("key", "doc_id", "part", "size", "bitmap").checkpoint())
    others = apart.select("key", *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "part", "size", "bitmap")))
    pairs = (apart.join(others, (apart["key"] == others["key"]) & (F.col("part") < F.col("other_part")) & _may_be_similar())
             .select(F.col("doc_id").alias("pivot"), F.col("other_doc_id").alias("other")).distinct().checkpoint())
    final = components(links.union(linked_pairs(texts, pairs)))
    classes = leaders.join(final, F.col("leader") == F.col("node"), "left").select(
        *same, F.coalesce("component", "leader").alias("class"))
    return sets.join(classes, same, "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("class", "doc_id")).alias("component_id"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The document with the smallest id of each near-duplicate class, with all its columns.

    Of several rows with that id the one with the smallest text stays.  Documents without
    words and rows with a null id all stay.
    """
    classes = near_duplicate_classes(documents).checkpoint()
    dropped = classes.where("doc_id <> component_id").select("doc_id").distinct()
    kept = documents.join(_sized_broadcast(dropped), "doc_id", "left_anti").select(*documents.columns)
    repeated = classes.where("doc_id = component_id and n_shingles > 0").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    repeated = _sized_broadcast(repeated)
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.col("text").asc_nulls_last()))
    one_each = kept.join(repeated, "doc_id", "left_semi").withColumn("_place", place).where("_place = 1")
    return kept.join(repeated, "doc_id", "left_anti").select(*documents.columns).union(one_each.select(*documents.columns))


def link_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{root}/documents.parquet"))
