import numpy as np
from pyspark.sql import functions as F

from rfmlab.llm.vector_dedup import link_vectors

from .test_simhash import brute_components


def test_links_reach_high_recall_and_are_all_true(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((60, 64))
    vectors = [c + rng.standard_normal(64) * rng.choice([0.02, 0.08, 0.13]) for c in centres for _ in range(12)] + list(rng.standard_normal((400, 64)))
    vectors = np.array(vectors, np.float32)
    labels = rng.integers(0, 2, len(vectors))
    rows = [(i, v.tolist(), int(l)) for i, (v, l) in enumerate(zip(vectors, labels))]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(rows), dtype=bool)
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= linked.sum(axis=1)).all()
    assert found.sum() >= 0.9 * linked.sum() > 0
    true = brute_components(range(len(rows)), lambda a, b: linked[a, b])
    assert np.mean([got[i].component_id == true[i] for i in range(len(rows))]) > 0.95
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_pairs_at_the_threshold_are_found(spark):
    rng = np.random.default_rng(9)
    first = rng.standard_normal((1500, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    side = rng.standard_normal(first.shape)
    side -= (side * first).sum(axis=1, keepdims=True) * first
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    second = 0.9801 * first + (1 - 0.9801**2) ** 0.5 * side
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([first, second]))] + [(i, [float(i), 1.0, 0.5], 1) for i in (10_000, 10_001)]
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert got.where("vec_id < 3000 AND n_links = 1").count() >= 0.97 * 3000
    assert got.where("vec_id >= 10000 AND n_links = 1 AND component_id = 10000").count() == 2


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0), (3, [2.0, 4.0], 0), (4, [1.0, 2.0], 1), (5, [1.0, 2.0], None), (6, None, 0), (7, [0.0, 0.0], 0), (8, [0.0, 0.0], 0)]
    rows += [(9, [nan, 1.0], 0), (10, [nan, 1.0], 0), (11, [inf, 1.0], 0), (12, [None, 1.0], 0), (13, [], 0), (14, [1.0, 2.0, 3.0], 0), (2, [1.0, 2.0], 0), (None, [-1.0, 5.0], 0)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, node int")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in link_vectors(table).collect())
    assert got == [(0, 0, None), (1, 3, 1), (2, 3, 1), (2, 3, 1), (3, 3, 1), *((i, 0, i) for i in range(4, 15))]
    assert link_vectors(table.where(F.lit(False))).count() == 0
