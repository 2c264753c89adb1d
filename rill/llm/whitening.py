"""Whiten embeddings: project them on their principal components, each with variance one.

Each task reduces its centred vectors to one triangular factor by QR, block by block, and
factors are stacked and reduced again in groups until a fixed number is left, so neither a task
nor the driver holds more than some small square matrices.  ``singular`` finds the components
from the last factor.  Working on the vectors themselves instead of their covariance keeps weak
components accurate.

Entries are taken in steps of 1/1024, so counts, sums and squared deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.singular import principal_vectors

STEPS = 1024
OFFSET = 100_000
# Entries further from zero count as this far, so that sums stay whole numbers.
FARTHEST = 2.0**30
COMPONENTS = 8
BLOCK_ENTRIES = 1 << 20
# Summaries of tasks are merged into so many, then so many, then one.
MERGED_INTO = (256, 16)


@dataclass
class Centre:
    """The number of vectors and the sum of their steps in each dimension."""

    n: int
    sums: list[int]

    def deviations(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Steps less their mean, and the sum of (n * x - sum)^2 per row, null beyond 64 bits."""
        whole, rest = np.array([divmod(s, self.n) for s in self.sums], np.int64).T
        near = x - whole
        centred = near - rest / self.n
        # Products may wrap around; the total is right again if it fits.
        exact = ((near * self.n - rest) ** 2).sum(axis=1)
        fits = ((centred * self.n) ** 2).sum(axis=1) < 2.0**62
        return centred, pa.array(exact, mask=~fits)


@dataclass
class Whitening:
    """Directions as columns, already divided by the deviation along them, and their shares of the variance."""

    centre: Centre
    directions: np.ndarray
    explained: np.ndarray


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and has only finite entries."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _steps(vectors: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Blocks of rows of a batch (from, to), with their entries in whole steps."""
    rows = max(1, BLOCK_ENTRIES // size)
    for a in range(0, len(vectors), rows):
        block = vectors.slice(a, rows)
        entries = np.asarray(block.flatten(), dtype=float).reshape(len(block), size)
        yield a, a + len(block), np.floor(STEPS * np.clip(entries, -FARTHEST, FARTHEST)).astype(np.int64) + OFFSET


def find_centre(vectors: DataFrame) -> Centre:
    """Count and sums of the usable vectors in column ``vector``; of the most frequent length, if they differ."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            lengths = np.asarray(batch["size"])
            for size in np.unique(lengths).tolist():
                for a, b, x in _steps(batch["vector"].take(pa.array(np.flatnonzero(lengths == size))), size):
                    n, sums = held.get(size, (0, 0))
                    held[size] = n + b - a, sums + x.sum(axis=0)
        sizes = pa.array(held, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [sizes, pa.array([n for n, _ in held.values()], pa.int64()),
             pa.array([sums for _, sums in held.values()], pa.list_(pa.int64()))], ["size", "n", "sums"])

    parts = vectors.select(F.size("vector").alias("size"), "vector").mapInArrow(add_up, "size int, n long, sums array<long>")
    counts = parts.select("size", "n", F.posexplode("sums").alias("i", "sum")).groupBy("size", "i").agg(
        F.sum("n").alias("n"), F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum"))
    usual = counts.groupBy("size").agg(F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("i", "sum"))).alias("sums")).orderBy(
        F.desc("n"), F.desc("size")).first()
    return Centre(usual["n"], [int(s["sum"]) for s in usual["sums"]]) if usual else Centre(0, [])


def _merged(vectors: DataFrame, size: int, summarise: Callable[[np.ndarray], np.ndarray],
            merge: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray:
    """One summary (a flat array) of all blocks of vectors, merged inside tasks as far as possible."""

    def in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for _, _, x in _steps(batch["vector"], size):
                held = summarise(x) if held is None else merge([held, summarise(x)])
        if held is not None:
            yield row(TaskContext.get().partitionId(), held)

    def row(part: int, summary: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([summary], pa.list_(pa.float64()))], ["part", "summary"])

    def together(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([row(group["part"][0].as_py(), merge([np.asarray(s.values) for s in group["summary"]]))])

    schema = "part long, summary array<double>"
    parts = vectors.select("vector").mapInArrow(in_task, schema)
    for groups in MERGED_INTO:
        parts = parts.groupBy((F.col("part") % groups).alias("group")).applyInArrow(together, schema)
    return merge([np.asarray(s.values) for s in parts.toArrow()["summary"]])


def learn_whitening(vectors: DataFrame, centre: Centre, components: int = COMPONENTS) -> Whitening:
    """Principal components of the vectors in column ``vector``, all of the centre's length."""
    size = len(centre.sums)

    def factor(rows: np.ndarray) -> np.ndarray:
        return np.linalg.qr(rows, mode="r").ravel()

    r = _merged(vectors, size, lambda x: factor(centre.deviations(x)[0]),
                lambda parts: factor(np.vstack([p.reshape(-1, size) for p in parts]))).reshape(-1, size)
    values, directions = principal_vectors(r, components)
    return Whitening(centre, directions * (np.sqrt(centre.n) / values), values**2 / max((r**2).sum(), np.finfo(float).tiny))


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """The largest difference between the whitened vectors' covariance and the identity."""
    k = whitening.directions.shape[1]

    def pack(n: float, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
        return np.concatenate([[n], mean, spread.ravel()])

    def measure(x: np.ndarray) -> np.ndarray:
        y = whitening.centre.deviations(x)[0] @ whitening.directions
        apart = y - y.mean(axis=0)
        return pack(len(y), y.mean(axis=0), apart.T @ apart)

    def merge(parts: list[np.ndarray]) -> np.ndarray:
        parts = np.array(parts)
        n, means = parts[:, 0], parts[:, 1 : k + 1]
        mean = n @ means / n.sum()
        apart = means - mean
        return pack(n.sum(), mean, parts[:, k + 1 :].sum(axis=0).reshape(k, k) + (apart * n[:, None]).T @ apart)

    total = _merged(vectors, len(whitening.centre.sums), measure, merge)
    return float(np.abs(total[k + 1 :].reshape(k, k) / total[0] - np.eye(k)).max())


def whitened_vectors(rows: DataFrame, key: str, vector: str, components: int = COMPONENTS) -> DataFrame:
    """Whiten the column ``vector``: one row per vector and component.

    Returns ``key``, ``component`` (from 1, by falling variance), ``n`` (vectors), ``deviation``
    (the vector's squared distance from the mean in steps, times n squared; null beyond 64
    bits), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the whitened vectors' covariance is from the identity).

    Rows without a vector, with an empty one or with null or non-finite entries are left out, and
    so are vectors of another length than most.  Repeated rows count each time.  Components
    without variance do not exist: equal vectors, a single one or an empty table give no rows.
    """
    usable = rows.select(F.col(key), F.col(vector).alias("vector")).where(is_usable(F.col("vector")))
    centre = find_centre(usable)
    size = len(centre.sums)
    usable = usable.where(F.size("vector") == size)
    kind = rows.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, deviation long, whitened array<double>"
    model = learn_whitening(usable, centre, components) if size else None
    if model is None or not len(model.explained):
        error, explained, directions = 0.0, [], np.zeros((size, 0))
    else:
        error, explained, directions = identity_error(usable, model), model.explained.tolist(), model.directions

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, x in _steps(batch["vector"], size):
                centred, deviation = centre.deviations(x)
                found = pa.array(list(centred @ directions), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch[key].slice(a, b - a), deviation, found], [key, "deviation", "whitened"])

    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return (usable.mapInArrow(project, schema).select(key, "deviation", F.posexplode("whitened").alias("_place", "whitened"))
            .select(key, (F.col("_place") + 1).alias("component"), F.lit(centre.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("_place")).alias("explained"), F.lit(error).alias("identity_error")))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings table projected on its first components."""
    return whitened_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id", "embedding")
