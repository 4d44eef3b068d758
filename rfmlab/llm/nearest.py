"""Nearest vectors of a set of queries by randomly rotated one-bit codes.

Every vector is stored as the signs of its rotated offset from the nearest of a
few centroids, with scalars that correct the estimate.  Packed bits and scalars
bound its distance from a query; only vectors whose bounds reach among the
nearest are compared with the query in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rfmlab.session import materialize

#: Bits of a code at least; a longer vector gets the next power of two.
CODE_BITS = 256
#: Width of the error bounds in standard deviations of an estimate.
CONFIDENCE = 1.9
CENTROIDS = 256
_CODES, _QUERIES = 4096, 1024  # compared at once


@lru_cache(8)
def rotation(length: int) -> np.ndarray:
    """Map vectors of a length to rotated ones of as many numbers as a code has bits, keeping angles."""
    bits = 1 << (max(length, CODE_BITS) - 1).bit_length()
    hadamard = np.ones((1, 1))
    while len(hadamard) < bits:
        hadamard = np.block([[hadamard, hadamard], [hadamard, -hadamard]])
    signs, out = np.random.default_rng(11).choice([-1.0, 1.0], (3, bits)), np.eye(length, bits)
    for flips in signs:
        out = (out * flips) @ hadamard / np.sqrt(bits)
    return out.astype(np.float32)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0)


def learn_centroids(sample: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Centres of at most 256 groups of near vectors."""
    centres = sample[np.random.default_rng(5).permutation(len(sample))[:CENTROIDS]]
    for _ in range(rounds):
        nearest = squared_distances(sample, centres).argmin(axis=1)
        used, group, sizes = np.unique(nearest, return_inverse=True, return_counts=True)
        sums = np.zeros((len(used), sample.shape[1]))
        np.add.at(sums, group, sample)
        centres = sums / sizes[:, None]
    return centres


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def encode_vectors(vectors: pd.DataFrame, centres: np.ndarray) -> pd.DataFrame:
    """Codes and correction scalars of vectors of one length.

    ``reach`` is the distance from the centroid ``cell``, ``fit`` the cosine of
    the rotated offset and its code, ``shift`` the part of the code's product
    with a rotated query that stems from the centroid.
    """
    points, turn = _matrix(vectors["embedding"]), rotation(centres.shape[1])
    cell = squared_distances(points, centres).argmin(axis=1)
    offsets = points - centres[cell]
    reach = np.sqrt((offsets * offsets).sum(axis=1))
    turned = offsets @ turn / np.maximum(reach, 1e-300)[:, None]
    bits, scale = turned > 0, np.sqrt(turn.shape[1])
    signs = np.where(bits, 1.0, -1.0)
    return pd.DataFrame({
        "vec_id": vectors["vec_id"], "length": np.int32(points.shape[1]), "code": [row.tobytes() for row in np.packbits(bits, axis=1)],
        "cell": cell.astype(np.int32), "reach": reach, "fit": np.abs(turned).sum(axis=1) / scale,
        "shift": (signs * (centres @ turn)[cell]).sum(axis=1) / scale,
    })


def bounds(codes: pd.DataFrame, queries: np.ndarray, centres: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Lower and upper bounds of the squared distances of codes (rows) from queries (columns), block by block.

    Comes with the first code's and the first query's number.
    """
    turn = rotation(queries.shape[1])
    turned = (queries @ turn / np.sqrt(turn.shape[1])).astype(np.float32)
    from_centres = squared_distances(centres, queries).astype(np.float32)
    for at in range(0, len(codes), _CODES):
        part = codes.iloc[at : at + _CODES]
        signs = np.unpackbits(np.frombuffer(b"".join(part["code"]), np.uint8).reshape(len(part), -1), axis=1).astype(np.float32) * 2 - 1
        cell = part["cell"].to_numpy()
        reach, fit, shift = (part[c].to_numpy(np.float32)[:, None] for c in ("reach", "fit", "shift"))
        fit = np.maximum(fit, np.float32(1e-6))
        spread = CONFIDENCE * reach * np.sqrt(np.maximum(1 - fit * fit, 0) / (turn.shape[1] - 1)) / fit
        for first in range(0, len(queries), _QUERIES):
            away = from_centres[cell, first : first + _QUERIES]
            middle = reach * reach + away - 2 * reach / fit * (signs @ turned[first : first + _QUERIES].T - shift)
            # The last addend covers the rounding of single-precision numbers.
            width = 2 * spread * np.sqrt(away) + np.float32(1e-5) * (reach * reach + away)
            yield at, first, middle - width, middle + width


def sound_vector(vector: Column) -> Column:
    """Whether a vector has a direction: not null, only finite components, and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _distance(a: Column, b: Column) -> Column:
    squares = F.zip_with(a, b, lambda x, y: F.pow(x.cast("double") - y.cast("double"), F.lit(2.0)))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, sample: int = 20_000) -> DataFrame:
    """The ``k`` vectors nearest to each query by Euclidean distance.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    distance in double precision; ties go to the smaller vec_id, and a query
    with fewer than ``k`` candidates gets all of them.  A vector with the
    query's own vec_id is no candidate.  Vectors that are null, zero or hold a
    null or non-finite component take no part, nor do rows without vec_id;
    repeated rows count once; vectors of different lengths are never compared.
    Empty tables give an empty result.

    All vectors are encoded; only the centroids are learned from at most
    ``sample`` of them.  Codes and queries meet in blocks twice: first to find
    an upper bound of each query's k-th distance, then to choose the vectors
    that may be nearer.  Error bounds hold for nearly all pairs, so that a
    neighbour is missed now and then.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & sound_vector(F.col("embedding")))

    # Of many equal vectors only the smallest ids can be among the nearest.
    copies = W.partitionBy("embedding").orderBy("vec_id")
    candidates = materialize(
        usable(vectors).withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1).drop("copy").dropDuplicates(["embedding", "vec_id"]), "vectors"
    )
    asked = materialize(usable(queries).distinct(), "queries")
    some = candidates.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()
    centres = {n: learn_centroids(_matrix(own)) for n, own in some["embedding"].groupby(some["embedding"].map(len))}

    def centres_of(length: int) -> np.ndarray:
        return centres.get(length, np.zeros((1, length)))

    def encoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, own in frame.groupby(frame["embedding"].map(len)):
                yield encode_vectors(own, centres_of(length))

    scalars = "vec_id long, length int, code binary, cell int, reach double, fit double, shift double"
    codes = materialize(candidates.mapInPandas(encoded, scalars), "codes")

    # Blocks grow with the root of each table, so that neither side is copied often.
    def blocks(rows: DataFrame, least: int, most: int) -> int:
        n = rows.count()
        return 1 + max(isqrt(n // least), n // most)

    code_blocks, query_blocks = blocks(codes, 1024, 1 << 19), blocks(asked, 256, 1 << 15)

    def numbered(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        spread = rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
        return spread.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("length", "code_block", "query_block")

    code_side = numbered(codes, "code_block", code_blocks, "query_block", query_blocks)

    def query_side(rows: DataFrame) -> DataFrame:
        return numbered(rows.withColumn("length", F.size("embedding")), "query_block", query_blocks, "code_block", code_blocks)

    def least_upper_bounds(own: pd.DataFrame, sought: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(sought):
            return pd.DataFrame({"vec_id": [], "bound": []})
        points = _matrix(sought["embedding"])
        best = np.full((k + 1, len(points)), np.inf, np.float32)
        for _, first, _, upper in bounds(own, points, centres_of(points.shape[1])):
            part = slice(first, first + _QUERIES)
            best[:, part] = np.partition(np.concatenate([best[:, part], upper]), k, axis=0)[: k + 1]
        return pd.DataFrame({"vec_id": np.repeat(sought["vec_id"].to_numpy(), k + 1), "bound": best.T.reshape(-1).astype(np.float64)})

    upper = code_side.cogroup(query_side(asked)).applyInPandas(least_upper_bounds, "vec_id long, bound double")
    limits = upper.groupBy("vec_id").agg(F.element_at(F.sort_array(F.collect_list("bound")), k + 1).alias("within"))

    def within_reach(own: pd.DataFrame, sought: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((2, 0), np.int64)]
        if len(own) and len(sought):
            points, within = _matrix(sought["embedding"]), sought["within"].to_numpy()
            for at, first, lower, _ in bounds(own, points, centres_of(points.shape[1])):
                rows, columns = np.nonzero(lower <= within[first : first + _QUERIES])
                found.append(np.stack([sought["vec_id"].to_numpy()[columns + first], own["vec_id"].to_numpy()[rows + at]]))
        pairs = np.concatenate(found, axis=1)
        return pd.DataFrame({"query_id": pairs[0], "vec_id": pairs[1]})

    limited = materialize(asked.join(limits, "vec_id"), "limited-queries")
    chosen = code_side.cogroup(query_side(limited)).applyInPandas(within_reach, "query_id long, vec_id long").where("query_id <> vec_id")
    ranked = W.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        chosen.join(asked.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("sought")), "query_id")
        .join(candidates, "vec_id").where(F.size("sought") == F.size("embedding"))
        .select("query_id", "vec_id", _distance(F.col("sought"), F.col("embedding")).alias("score"))
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))
