import numpy as np
import pytest
from pyspark.sql import functions as F

from rfmlab.llm.whitening import count_above, largest_eigenpairs, tridiagonal, whiten, whitened_embeddings


@pytest.mark.parametrize("kind", ["random", "flat", "steep", "tied", "low rank"])
def test_eigenpairs_match_a_dense_solver(kind):
    rng = np.random.default_rng(1)
    axes, _ = np.linalg.qr(rng.standard_normal((40, 40)))
    values = {
        "random": rng.random(40), "flat": 1 + 1e-6 * rng.random(40), "steep": 10.0 ** -np.arange(40), "tied": np.repeat([3.0, 2.0, 1.0, 0.5], 10),
        "low rank": np.where(np.arange(40) < 2, 5.0 - np.arange(40), 0),
    }[kind]
    matrix = axes * values @ axes.T
    matrix = (matrix + matrix.T) / 2
    want = np.sort(values)[::-1][: 2 if kind == "low rank" else 4]
    got, vectors = largest_eigenpairs(matrix, 4)
    assert np.allclose(got, want, rtol=1e-9, atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * got, atol=1e-12) and np.allclose(vectors.T @ vectors, np.eye(len(want)))
    parts = tridiagonal(matrix)
    for at in (0.7, 0.2, 2.5):
        assert count_above(*parts, at) == (np.linalg.eigvalsh(matrix) > at).sum()


def check(vectors, got):
    """Compare with a dense solver over the distinct stepped vectors."""
    x = {i: [int(np.floor(256 * float(c))) for c in v] for i, v in vectors.items()}
    fit = np.array(sorted({tuple(v) for v in x.values()}), object)
    n, sums = len(fit), fit.sum(axis=0)
    offsets = (fit * n - sums).astype(float) / n
    covariance = offsets.T @ offsets / n
    values, axes = np.linalg.eigh(covariance)
    by_component = {}
    for r in got:
        own = n * np.array(x[r.vec_id], object) - sums
        e = values[-r.component]
        assert r.n == n and r.deviation == (own * own).sum() and abs(r.explained * np.trace(covariance) / e - 1) < 1e-9 and r.identity_error < 1e-9
        by_component.setdefault(r.component, []).append((r.whitened, own.astype(float) / n @ axes[:, -r.component] / e**0.5))
    for pairs in map(np.array, by_component.values()):
        assert np.allclose(pairs[:, 0], pairs[:, 1], atol=1e-7) or np.allclose(pairs[:, 0], -pairs[:, 1], atol=1e-7)
    return by_component


def test_job_matches_a_dense_solver(spark, sf_small):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()}
    by_component = check(vectors, whitened_embeddings(spark, sf_small).collect())
    assert {c: len(x) for c, x in by_component.items()} == dict.fromkeys(range(1, 5), len(vectors))


def test_large_offsets_and_copies(spark):
    rng = np.random.default_rng(6)
    vectors = {i: (5e5 + rng.standard_normal(6) * [5, 4, 3, 2, 1, 0.5]).tolist() for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 900)}
    table = spark.createDataFrame([*vectors.items()], "vec_id long, embedding array<double>").repartition(7)
    check(vectors, whiten(table).collect())


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(1, [1.0, 0.0]), (2, [3.0, 0.0]), (2, [3.0, 0.0]), (None, [5.0, 0.0]), (3, None), (4, [nan, 1.0]), (5, [None, 1.0]), (6, []), (7, [9.0, 9.0, 9.0]), (8, [float("inf"), 0.0])]
    table = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<float>, x int")
    got = whiten(table).collect()
    root = 1.5**0.5
    assert sorted((r.vec_id or 0, r.component, r.n, r.deviation, round(abs(r.whitened), 12), round(r.explained, 12)) for r in got) == sorted(
        (i, 1, 3, (512 * 3 * d) ** 2, round(root * abs(d), 12), 1.0) for i, d in ((1, -1), (2, 0), (2, 0), (0, 1))
    )
    assert whiten(table.where("vec_id = 7")).count() == 0 == whiten(table.where(F.lit(False))).count()
    huge = whiten(spark.createDataFrame([(1, [1e15]), (2, [-1e15])], "vec_id long, embedding array<double>")).collect()
    assert [r.deviation for r in huge] == [None, None] and {round(r.whitened, 9) for r in huge} == {-1, 1}
