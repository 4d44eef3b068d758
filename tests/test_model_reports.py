"""Samples, sweeps and projections against an independent NumPy version."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rfmlab.operators import features, segments
from rfmlab.plans import jobs


@pytest.fixture(scope="module")
def scaled(spark, sf_small):
    """Ids and scaled features of the customers, in order of id."""
    rows = jobs.scaled_rfm_features(spark, sf_small).toPandas().sort_values("customer_id")
    return rows["customer_id"].to_numpy(), rows[["recency", "frequency", "monetary"]].to_numpy(float)


@pytest.fixture(scope="module")
def components(scaled):
    """Eigenvalues and unit eigenvectors of the covariance, largest first, by singular values."""
    centred = scaled[1] - scaled[1].mean(axis=0)
    _, singular, vectors = np.linalg.svd(centred, full_matrices=False)
    vectors *= np.sign(vectors[np.arange(3), np.abs(vectors).argmax(axis=1)])[:, None]
    return singular**2, vectors, centred @ vectors.T


def silhouette_of(x, labels):
    """Mean silhouette by its definition, one point at a time."""
    distances = np.linalg.norm(x[:, None] - x[None], axis=2)
    scores = []
    for i, own in enumerate(labels):
        same = labels == own
        if same.sum() == 1:
            scores.append(0.0)
            continue
        a = distances[i, same].sum() / (same.sum() - 1)
        b = min(distances[i, labels == other].mean() for other in set(labels) - {own})
        scores.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return np.mean(scores)


def test_explained_variance(spark, sf_small, components):
    got = {r["component"]: r["explained_pct"] for r in jobs.pca_explained_variance(spark, sf_small).collect()}
    shares = 100 * components[0] / components[0].sum()
    assert got == {1: pytest.approx(shares[0]), 2: pytest.approx(shares[1])}


def test_labelled_projection(spark, sf_small, scaled, components):
    place = dict(zip(scaled[0].tolist(), components[2]))
    labels = spark.read.parquet(f"{sf_small}/cluster_labels.parquet").select("algorithm", "customer_id", "cluster").toPandas().drop_duplicates()
    wanted = {(a, c, k) for a, c, k in labels.itertuples(index=False) if c in place}
    rows = jobs.labelled_projection(spark, sf_small).collect()
    assert {(r["algorithm"], r["customer_id"], r["cluster"]) for r in rows} == wanted and len(rows) == len(wanted)
    for r in rows:
        assert r["is_noise"] == (r["cluster"] == -1)
        assert (r["pc1"], r["pc2"]) == pytest.approx(tuple(place[r["customer_id"]][:2]), abs=1e-8)


def test_samples_are_repeatable_and_even(spark):
    table = spark.range(20_000).withColumnRenamed("id", "customer_id")
    first, again, other = (
        {r[0] for r in features.sample_rows(t, 500, seed).collect()}
        for t, seed in ((table, 1), (table.repartition(13), 1), (table, 2))
    )
    assert len(first) == 500 and first == again != other
    # The mean of 500 of 20,000 numbers has a standard error of 258.
    assert abs(np.mean(list(first)) - 10_000) < 4 * 258
    assert features.sample_rows(table.limit(20), 500, 1).count() == 20


def log_densities(x, model):
    """Log of weight times density of each point and component."""
    out = []
    for weight, mean, covariance in zip(model.weights, model.means, model.covariances):
        d = x - mean
        distance = np.einsum("ni,ij,nj->n", d, np.linalg.inv(covariance), d)
        out.append(np.log(weight) - 0.5 * (distance + np.linalg.slogdet(2 * np.pi * covariance)[1]))
    return np.stack(out, axis=1)


def test_hot_clusters_are_joined_whole(spark):
    customers = spark.range(1000).select(F.col("id").alias("customer_id"), *(F.lit(1.0).alias(c) for c in segments.FEATURES))
    labels = customers.where("customer_id < 900").select("customer_id", F.when(F.col("customer_id") < 890, 0).otherwise(-1).alias("cluster"))
    profile = spark.createDataFrame([(0, "Champions")], "cluster int, segment string")
    got = segments.segment_customers(customers, labels, profile).groupBy("cluster", "segment").count().collect()
    assert {tuple(r) for r in got} == {(0, "Champions", 890), (-1, None, 10), (None, None, 100)}
