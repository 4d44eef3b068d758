import numpy as np
from pyspark.sql import functions as F

from rfmlab.llm.nearest import nearest_embeddings, nearest_vectors


def brute_force(rows, queries, k):
    """Ids and distances of the nearest vectors by comparing every pair."""
    ids = np.array([i for i, _ in rows])
    points = np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for q in queries:
        own = points[ids == q][0]
        apart = np.sqrt(((points - own) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, apart)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(apart[i])) for i in order]
    return out


def found(table, queries, **options):
    got = {}
    for r in nearest_vectors(table, queries, **options).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    return got


def test_recall_on_clusters_and_noise(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((20, 48)) * 3
    points = np.concatenate([rng.standard_normal((3000, 48)), *(c + 0.05 * rng.standard_normal((60, 48)) for c in centres), np.repeat(centres[:1], 500, axis=0)])
    rows = [(i, v.tolist()) for i, v in enumerate(points.astype(np.float32))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    true = brute_force(rows, range(0, len(rows), 20), 10)
    got = found(table, table.where("vec_id % 20 = 0"))
    assert got.keys() == true.keys() and all(len(x) == 10 for x in got.values())
    hits = [len({i for i, _ in got[q]} & {i for i, _ in true[q]}) for q in true]
    assert np.mean(hits) >= 9.8
    scores = {(q, i): d for q in true for i, d in true[q]}
    assert all(abs(d - scores[q, i]) < 1e-9 for q in got for i, d in got[q] if (q, i) in scores)
    copies = list(range(4200, 4700))
    assert [i for i, _ in got[4400]] == copies[:10] and [i for i, _ in got[4200]] == copies[1:11]


def test_job_matches_brute_force(spark, sf_small):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()]
    true = brute_force(rows, [i for i, _ in rows if i % 100 == 0], 10)
    got = {}
    for r in nearest_embeddings(spark, sf_small).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got.keys() == true.keys()
    assert np.mean([len(set(got[q]) & {i for i, _ in true[q]}) for q in true]) >= 9.5


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, [1.0, -1.0]), (3, [5.0, 0.0]), (4, None), (5, []), (6, [0.0, 0.0])]
    rows += [(7, [nan, 1.0]), (8, [inf, 1.0]), (9, [None, 1.0]), (10, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, code string, length int")
    got = found(table, table, k=2)
    assert got == {0: [(1, 1.0), (2, 1.0)], 1: [(0, 1.0), (2, 2.0)], 2: [(0, 1.0), (1, 2.0)], 3: [(0, 4.0), (1, 17**0.5)]}
    assert found(table.where(F.lit(False)), table) == {} == found(table, table.where(F.lit(False)))
