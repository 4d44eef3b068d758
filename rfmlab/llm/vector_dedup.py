"""Near-duplicate embeddings by learned binary codes.

Iterative quantisation learns a rotation under which the signs of a vector's
coordinates are balanced bits that keep angles.  Vectors whose codes are close
in one half are candidates, and the original vectors decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlab.llm.graph import join_large, link_buckets
from rfmlab.llm.simhash import ball_keys
from rfmlab.session import materialize

BITS = 64
#: Codes from as many rotations; a pair that one misses, another finds.
CODES = 2
#: Vectors of one group that are compared at once to count links.
_BLOCK = 2048


def learn_codes(sample: np.ndarray, rounds: int = 30, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection whose signs give 64 bits, from a sample of unit vectors.

    Rotations of the main axes alternate with the codes nearest to them.
    Vectors with fewer than 64 dimensions get several rotations.
    """
    rng = np.random.default_rng(seed)
    centre = sample.mean(axis=0)
    _, _, axes = np.linalg.svd(np.cov((sample - centre).T).reshape(sample.shape[1], -1))
    axes = axes[:BITS].T
    points, parts = (sample - centre) @ axes, []
    while sum(p.shape[1] for p in parts) < BITS:
        rotation, _ = np.linalg.qr(rng.standard_normal((axes.shape[1],) * 2))
        for _ in range(rounds):
            left, _, right = np.linalg.svd(points.T @ np.sign(points @ rotation))
            rotation = left @ right
        parts.append(axes @ rotation)
    return centre, np.concatenate(parts, axis=1)[:, :BITS]


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Unit vectors of one length, in double precision."""
    rows = np.stack(vectors.to_list()).astype(np.float64)
    # Scaled by the largest component first, so that no square overflows.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def binary_codes(vectors: Column, sample: pd.Series) -> Column:
    """Codes (arrays of BIGINT) of vectors, learned for each length of which the sample has many; others get random ones."""
    learned = {n: [learn_codes(_matrix(own), seed=seed) for seed in range(CODES)] for n, own in sample.groupby(sample.map(len)) if len(own) > 4 * n}

    def codes_of(length: int) -> list[tuple[np.ndarray, np.ndarray]]:
        return learned.get(length) or [(np.zeros(length), np.random.default_rng(seed).standard_normal((length, BITS))) for seed in range(CODES)]

    @F.pandas_udf("array<long>")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = pd.Series(index=batch.index, dtype=object)
            for length, own in batch.groupby(batch.map(len)):
                bits = [np.packbits((_matrix(own) - centre) @ projection > 0, axis=1, bitorder="little").view(np.int64) for centre, projection in codes_of(length)]
                out.loc[own.index] = pd.Series(list(np.concatenate(bits, axis=1)), index=own.index)
            yield out

    return coded(vectors)


def count_links(groups: DataFrame, min_cosine: float) -> DataFrame:
    """How many vectors link with each ``node`` within its ``component``.

    ``groups`` also has ``embedding`` and ``n``, how often that vector occurs.
    Large components are cut into blocks, and each two blocks are compared in a
    task of their own; only counts leave it.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks")).where("blocks > 0")
    placed = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node", "embedding"), "blocks").cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def counted(rows: pd.DataFrame) -> pd.DataFrame:
        first, low, high = rows["block"].to_numpy(), rows["low"].iat[0], rows["high"].iat[0]
        own, others = np.flatnonzero(first == low), np.flatnonzero(first == high)
        points, copies = _matrix(rows["embedding"]), rows["n"].to_numpy()
        links = points[own] @ points[others].T >= min_cosine
        if low == high:
            np.fill_diagonal(links, False)
            return pd.DataFrame({"node": rows["node"], "others": links @ copies})
        return pd.DataFrame({"node": rows["node"].to_numpy()[np.concatenate([own, others])], "others": np.concatenate([links @ copies[others], links.T @ copies[own]])})

    pairs = met.select("component", "node", "embedding", "n", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return pairs.groupBy("component", "low", "high").applyInPandas(counted, "node long, others long").groupBy("node").agg(F.sum("others").alias("others"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda s, x: s + x)


def link_vectors(vectors: DataFrame, min_cosine: float = 0.98, sample: int = 20_000) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``min_cosine``.

    Takes ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest reachable
    vec_id) and ``kept`` for every row.  Equal vectors are compared once.  Codes
    are learned from at most ``sample`` distinct vectors, and all are indexed.
    Codes lead to groups, in which all pairs are then compared, so that a link is
    missed only where no path of other links leads around it.  Rows link with
    nothing if the label or vector is null, or the vector has a null or
    non-finite component or only zeros; vectors of different lengths never link.
    An empty table gives an empty result.
    """
    values = F.col("embedding")
    sound = F.col("label").isNotNull() & F.coalesce(F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)) & F.exists(values, lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding", "label", F.when(sound, F.xxhash64("label", "embedding")).alias("node"))
    distinct = materialize(
        rows.where("node IS NOT NULL").groupBy("node").agg(F.first("embedding").alias("embedding"), F.first("label").alias("label"), F.count("*").alias("n"), F.min("vec_id").alias("lowest")),
        "vectors",
    )
    some = distinct.orderBy("node").limit(sample).select("embedding").toPandas()["embedding"]
    codes = materialize(distinct.select("node", F.xxhash64("label", F.size(values)).alias("kind"), binary_codes(values, some).alias("codes")), "codes")
    codes = codes.select("node", "kind", *(F.col("codes")[i].alias(f"code{i}") for i in range(CODES)))

    def filed(i: int) -> Column:
        return F.transform(ball_keys(f"code{i}"), lambda key: F.xxhash64("kind", F.lit(i), key))

    keys = F.concat(*map(filed, range(CODES)))
    known = distinct.select("node", "embedding", F.sqrt(_dot(values, values)).alias("norm"))
    a, b = (known.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("embedding", "norm"))) for side in "ab")

    def close(pairs: DataFrame) -> DataFrame:
        cosine = _dot(F.col("embedding_a"), F.col("embedding_b")) / (F.col("norm_a") * F.col("norm_b"))
        return join_large(join_large(pairs, a, "a"), b, "b").where(F.size("embedding_a") == F.size("embedding_b")).where(cosine >= min_cosine).select("a", "b")

    components = materialize(link_buckets(codes, keys, close), "vector-groups")
    degree = count_links(join_large(distinct, components, "node").select("component", "node", "embedding", "n"), min_cosine)
    placed = join_large(distinct, components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = placed.groupBy("component").agg(F.min("lowest").alias("component_id"))
    facts = join_large(join_large(placed, lowest, "component"), degree, "node", "left").select("node", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id")
    return join_large(rows.select("vec_id", "node"), facts, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.98."""
    return link_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
