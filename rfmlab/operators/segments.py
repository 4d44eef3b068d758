"""Segment profiles and names, and reports that join labels to customers.

A labelling is a table (algorithm, customer_id, cluster).  Profiles are one
grouped aggregate per (algorithm, cluster); the naming windows run over the
profile rows (one per cluster), never over customers.  Joins of the
customer table with per-cluster tables spread each cluster over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmlab.functions.numeric import round_half_even
from rfmlab.functions.skew import join_hot_keys

FEATURES = ("recency", "frequency", "monetary")
NOISE = -1

# Segment names in order of the composite rank, best first; clusters past
# the eighth all take the last name.
SEGMENT_NAMES = (
    "Champions",
    "Loyal Customers",
    "Occasional Buyers",
    "At-Risk Customers",
    "Can't Lose Them",
    "Hibernating",
    "Lost Customers",
    "Low Value / Lost",
)


def _average_rank(value: Column | str, part: Sequence[str], ascending: bool) -> Column:
    """Rank with ties sharing the mean of their positions."""
    v = F.col(value) if isinstance(value, str) else value
    order = v.asc() if ascending else v.desc()
    w = Window.partitionBy(*part).orderBy(order)
    ties = Window.partitionBy(*part, v)
    return F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0


def name_segments(profile: DataFrame, part: Sequence[str] = ()) -> DataFrame:
    """Add ``segment``: rank recency ascending, frequency and monetary
    descending (average ranks on ties), order clusters by the rank sum then
    cluster, and name them in that order."""
    part = list(part)
    score = (
        _average_rank("recency", part, True)
        + _average_rank("frequency", part, False)
        + _average_rank("monetary", part, False)
    )
    scored = profile.withColumn("__score", score)
    pos = F.row_number().over(Window.partitionBy(*part).orderBy("__score", "cluster"))
    names = F.array(*[F.lit(n) for n in SEGMENT_NAMES])
    return scored.withColumn(
        "segment", F.element_at(names, F.least(pos, F.lit(len(SEGMENT_NAMES))))
    ).drop("__score")


def cluster_profile(rfm_labelled: DataFrame, part: Sequence[str] = ()) -> DataFrame:
    """Per cluster other than noise: mean raw R, F, M (2 dp, half-even),
    customer count and segment name; by monetary descending, then cluster."""
    part = list(part)
    prof = (
        rfm_labelled.where(F.col("cluster") != NOISE)
        .groupBy(*part, "cluster")
        .agg(
            *[round_half_even(F.avg(c), 2).alias(c) for c in FEATURES],
            F.count(F.lit(1)).cast("bigint").alias("customer_count"),
        )
    )
    named = name_segments(prof, part)
    return named.select(*part, "cluster", *FEATURES, "customer_count", "segment").orderBy(
        *part, F.desc("monetary"), "cluster"
    )


def segment_customers(rfm: DataFrame, labels: DataFrame, profile: DataFrame) -> DataFrame:
    """Every RFM customer with its cluster (null without a label) and segment
    (null for noise or no label)."""
    lab = labels.select("customer_id", "cluster")
    seg = profile.select("cluster", "segment")
    return join_hot_keys(rfm.join(lab, "customer_id", "left"), seg, ["cluster"], "left").select(
        "customer_id", "recency", "frequency", "monetary", F.col("cluster").cast("int"), "segment"
    )


def cluster_sizes(labels: DataFrame) -> DataFrame:
    """Customers per (algorithm, cluster), noise included, in label order."""
    return (
        labels.groupBy("algorithm", "cluster")
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
        .orderBy("algorithm", "cluster")
    )


def label_crosstab(labels: DataFrame) -> DataFrame:
    """Customers per pair of clusters of two different algorithms (a < b).

    The self-join is on customer_id: each customer meets only its own labels
    from the other algorithms (a handful of rows), so the join output is
    linear in the customers.
    """
    a = labels.select(
        F.col("customer_id"), F.col("algorithm").alias("algorithm_a"), F.col("cluster").alias("cluster_a")
    )
    b = labels.select(
        F.col("customer_id"), F.col("algorithm").alias("algorithm_b"), F.col("cluster").alias("cluster_b")
    )
    return (
        a.join(b, "customer_id")
        .where(F.col("algorithm_a") < F.col("algorithm_b"))
        .groupBy("algorithm_a", "cluster_a", "algorithm_b", "cluster_b")
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    )


def snake_profile(rfm_labelled: DataFrame, profile: DataFrame) -> DataFrame:
    """Mean min-max normalised R, F, M per non-noise cluster in long form.

    Normalisation uses all labelled customers, noise included; the label is
    the segment name or 'Cluster N'.
    """
    from rfmlab.operators.features import minmax_normalize

    norm = minmax_normalize(rfm_labelled.select("customer_id", "cluster", *FEATURES))
    long = norm.where(F.col("cluster") != NOISE).unpivot(
        ["cluster"], list(FEATURES), "metric", "value"
    )
    means = long.groupBy("cluster", "metric").agg(F.avg("value").alias("value"))
    names = profile.select("cluster", "segment")
    return means.join(names, "cluster", "left").select(
        F.col("cluster").cast("int"),
        F.coalesce(F.col("segment"), F.concat(F.lit("Cluster "), F.col("cluster").cast("string"))).alias("label"),
        "metric",
        "value",
    )


def profile_matrix(profile: DataFrame) -> DataFrame:
    """Per cluster and metric: raw mean (1 dp) and min-max scaling across
    clusters of the 2-dp means; null when all clusters share the value."""
    long = profile.unpivot(["cluster", "segment"], list(FEATURES), "metric", "m")
    w = Window.partitionBy("metric")  # one row per cluster: the profile, not customers
    lo, hi = F.min("m").over(w), F.max("m").over(w)
    return long.select(
        "cluster",
        "segment",
        "metric",
        round_half_even("m", 1).alias("raw_mean"),
        F.when(hi > lo, (F.col("m") - lo) / (hi - lo)).alias("scaled"),
    )


def centroids(points_labelled: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Mean feature vector and size of each non-noise cluster."""
    return (
        points_labelled.where(F.col("cluster") != NOISE)
        .groupBy("cluster")
        .agg(*[F.avg(c).alias(c) for c in features], F.count(F.lit(1)).cast("bigint").alias("customers"))
    )


def assign_nearest(points: DataFrame, cents: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Nearest centroid per point (ties to the lower cluster) and its distance.

    The centroid table has one row per cluster; it is collected (a few rows,
    checked) and compiled into the projection, so scoring is a narrow map
    over the points with no join and no shuffle.
    """
    rows = cents.select("cluster", *features).orderBy("cluster").limit(10001).collect()
    if len(rows) > 10000:
        raise ValueError("too many centroids to score by projection")
    if not rows:
        return points.select("customer_id", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"))
    cands = []
    for r in rows:
        d2 = sum(((F.col(c) - F.lit(float(r[c]))) ** 2 for c in features), F.lit(0.0))
        cands.append(F.struct(d2.alias("d2"), F.lit(int(r["cluster"])).alias("cluster")))
    best = F.least(*cands) if len(cands) > 1 else cands[0]
    return points.select("customer_id", best.alias("b")).select(
        "customer_id", F.col("b.cluster").cast("int").alias("cluster"), F.sqrt("b.d2").alias("distance")
    )
