import numpy as np
import pytest
from pyspark.sql import functions as F

from rill.llm.singular import principal_vectors
from rill.llm.whitening import whiten_embeddings, whitened_vectors

RNG = np.random.default_rng(5)
TURN = np.linalg.qr(RNG.normal(size=(16, 16)))[0]
AXES = np.vstack([np.eye(16), -np.eye(16)])
MATRICES = {
    "plain": RNG.normal(size=(500, 64)),
    "small values": RNG.normal(size=(500, 12)) * 10.0 ** -np.arange(12),
    "low rank": RNG.normal(size=(500, 5)) @ RNG.normal(size=(5, 20)),
    "constant columns": np.column_stack([RNG.normal(size=(90, 5)), np.ones((90, 6))]),
    "equal values": AXES @ TURN,
    "two equal pairs": AXES * ([3.0] * 2 + [2.0] * 3 + [1.0] * 11) @ TURN,
    "fewer rows than columns": RNG.normal(size=(5, 20)),
    "one column": RNG.normal(size=(50, 1)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_principal_vectors(name):
    x = MATRICES[name] - MATRICES[name].mean(axis=0)
    expected = np.linalg.svd(x, compute_uv=False)
    values, vectors = principal_vectors(np.linalg.qr(x, mode="r"), 12)
    rank = min(12, int((expected > 1e-13 * expected[0]).sum()))
    assert len(values) == rank and values == pytest.approx(expected[:rank], rel=1e-9, abs=1e-14 * expected[0])
    assert np.abs(vectors.T @ vectors - np.eye(rank)).max() < 1e-11
    assert np.abs(x.T @ (x @ vectors) - vectors * values**2).max() < 1e-13 * expected[0] ** 2


def check(found, vectors):
    """Compare rows of the operator with an eigendecomposition of the covariance."""
    x = np.floor(1024 * np.array([v for _, v in vectors], dtype=float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    cov = centred.T @ centred / n
    values, axes = (part[..., ::-1] for part in np.linalg.eigh(cov))
    deviation = {key: int(((n * row - sums) ** 2).sum()) for (key, _), row in zip(vectors, x, strict=True)}
    assert all(r.n == n and r.deviation == deviation[r.vec_id] and r.identity_error < 1e-4 for r in found)
    by_component = {}
    for r in found:
        by_component.setdefault(r.component, {})[r.vec_id] = r
    for k, rows in by_component.items():
        expected = centred @ axes[:, k - 1] / np.sqrt(values[k - 1])
        got = np.array([rows[key].whitened for key, _ in vectors])
        assert got * np.sign(got @ expected) == pytest.approx(expected, abs=1e-7)
        assert [r.explained for r in rows.values()] == pytest.approx([values[k - 1] / np.trace(cov)] * len(rows), rel=1e-9)
    return sorted(by_component)


def test_embeddings_equal_an_eigendecomposition(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet").select("vec_id", "embedding").collect()
    assert check(whiten_embeddings(spark, f"{data_dir}/sf0.001").collect(), rows) == list(range(1, 9))


def test_odd_vectors(spark):
    # Made up for the test: vectors to leave out, repeated ones, and a column of a name that the result uses.
    good = [(i, [float(i % 7), float(i * i % 11), 0.5, -float(i)]) for i in range(40)]
    bad = [(100, None), (101, []), (102, [1.0, None, 0.0, 0.0]), (103, [float("nan"), 0.0, 0.0, 0.0]),
           (104, [float("-inf"), 0.0, 0.0, 0.0]), (105, [1.0, 2.0])]
    df = spark.createDataFrame(good + bad, "vec_id long, embedding array<float>").withColumn("n", F.lit("x")).repartition(7)
    assert check(whitened_vectors(df, "vec_id", "embedding").collect(), good) == [1, 2, 3]
    again = whitened_vectors(df.union(df), "vec_id", "embedding").collect()
    assert len(again) == 2 * 3 * len(good) and {r.n for r in again} == {80}


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 9, [None]])
def test_no_variance_gives_no_rows(spark, vectors):
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    out = whitened_vectors(df, "vec_id", "embedding")
    assert out.count() == 0 and len(out.columns) == 7


def test_very_large_entries(spark):
    # Made up for the test: finite entries whose squares leave 64 bits.
    df = spark.createDataFrame([(i, [10.0 ** (i * 7), float(i)]) for i in range(6)], "vec_id long, embedding array<double>")
    found = whitened_vectors(df, "vec_id", "embedding").collect()
    assert {r.vec_id for r in found} == set(range(6)) and any(r.deviation is None for r in found)
    assert all(np.isfinite(r.whitened) for r in found)
