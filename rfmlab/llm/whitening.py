"""Whitened principal components of embeddings by contour integration.

The covariance is small, whatever the number of vectors, and summed by Spark.
Its largest eigenvalues are enclosed in intervals; integrating the resolvent
around an interval projects any vectors onto the eigenvectors inside, and
counting signs in a factorisation verifies that none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlab.session import materialize

#: Embeddings become integers of this many steps per unit, so that sums are exact.
STEPS = 256
_LONG = 1 << 63


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, by reflections."""
    a = matrix.copy()
    for i in range(len(a) - 2):
        mirror = a[i + 1 :, i].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            a[i + 1 :] -= 2 * np.outer(mirror, mirror @ a[i + 1 :])
            a[:, i + 1 :] -= 2 * np.outer(a[:, i + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, value: float) -> int:
    """How many eigenvalues exceed ``value``: by Sylvester's law, the positive pivots of the shifted matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot, positive = 1.0, 0
    for d, b in zip(diagonal.tolist(), [0.0, *(beside * beside).tolist()], strict=True):
        pivot = d - value - b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        positive += pivot > 0
    return positive


def enclose_largest(covariance: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals that hold the ``wanted`` largest eigenvalues, falling, and how many each holds.

    Eigenvalues equal to rounding cannot be parted and share an interval, so
    that the last one may hold more than wanted.  Each interval reaches half
    way to the nearest eigenvalue outside.
    """
    parts, n = tridiagonal(covariance), len(covariance)
    top = np.abs(covariance).sum(axis=1).max() * 1.01

    def nth_largest(k: int) -> float:
        low, high = -top, top
        while low < (middle := (low + high) / 2) < high and high - low > 1e-15 * top:
            low, high = (middle, high) if count_above(*parts, middle) >= k else (low, middle)
        return low

    intervals, above, first, last = [], top, nth_largest(1), nth_largest(1)
    for k in range(2, n + 2):
        following = nth_largest(k) if k <= n else last - top
        if last - following > 1e-9 * top:
            margin = min(above, last - following) / 2
            low, high = last - margin, first + margin
            intervals.append((low, high, count_above(*parts, low) - count_above(*parts, high)))
            if k > wanted:
                break
            above, first = last - following, following
        last = following
    return intervals


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, inside: int, points: int = 8, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The ``inside`` eigenvalues between two bounds, falling, and their unit eigenvectors as columns.

    The resolvent's integral around the interval is a sum over a few complex
    shifts, each a linear solve.  It damps all eigenvectors outside; the
    Rayleigh-Ritz step separates those inside.  Both repeat until the pairs
    hold to rounding.
    """
    n, half, centre = len(matrix), (high - low) / 2, (high + low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(points)
    angles = np.pi / 2 * (nodes + 1)
    shifts = half * np.exp(1j * angles)
    solvers = [np.linalg.inv((centre + z) * np.eye(n) - matrix) * (w * z / 2) for z, w in zip(shifts, weights, strict=True)]
    # Both halves of the circle: the lower one gives the conjugate.
    projector = np.real(sum(solvers))
    basis = np.random.default_rng(seed).standard_normal((n, min(n, inside + max(4, inside // 2))))
    size = max(np.abs(matrix).max(), np.finfo(float).tiny)
    for _ in range(60):
        basis, _ = np.linalg.qr(projector @ basis)
        values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
        basis, values = basis @ turn, values
        found = np.flatnonzero((values > low) & (values < high))
        apart = np.abs(matrix @ basis[:, found] - basis[:, found] * values[found]).max(initial=0)
        if len(found) == inside and apart <= 1e-14 * n**0.5 * size:
            break
    if len(found) != inside:
        raise ArithmeticError(f"{inside} eigenvalues lie between {low} and {high}, but {len(found)} were found")
    order = found[::-1]
    return values[order], basis[:, order]


def largest_eigenpairs(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues above rounding, falling, and their eigenvectors as columns; fewer if the rank is lower."""
    trace = np.trace(covariance)
    positive = count_above(*tridiagonal(covariance), 1e-13 * trace) if trace > 0 else 0
    wanted = min(wanted, positive)
    if not wanted:
        return np.zeros(0), np.zeros((len(covariance), 0))
    parts = [eigenpairs_between(covariance, *interval) for interval in enclose_largest(covariance, wanted)]
    return np.concatenate([values for values, _ in parts])[:wanted], np.concatenate([vectors for _, vectors in parts], axis=1)[:, :wanted]


@dataclass(frozen=True)
class Whitening:
    """What is learned for vectors of one length."""

    n: int
    sums: tuple[int, ...]
    projection: np.ndarray  # unit eigenvectors over the roots of their eigenvalues, as columns
    explained: np.ndarray


def centred(points: np.ndarray, n: int, sums: tuple[int, ...]) -> np.ndarray:
    """Offsets from the mean, subtracted as whole numbers where these fit, so that nothing cancels."""
    whole = np.array([s // n for s in sums], object)
    rest = np.array([s % n / n for s in sums])
    base = whole.astype(np.int64) if all(abs(int(w)) < _LONG // 4 for w in whole) else whole
    return (points - base).astype(np.float64) - rest


def deviations(points: np.ndarray, n: int, sums: tuple[int, ...]) -> list[int | None]:
    """Sum over dimensions of (n x - S) squared, exactly; null if it does not fit into 64 bits."""
    largest = n * int(np.abs(points).max(initial=0)) + max(map(abs, sums), default=0)
    if largest * largest * max(1, points.shape[1]) < _LONG:
        apart = n * points - np.array(sums, np.int64)
        return (apart * apart).sum(axis=1).tolist()
    exact = n * points.astype(object) - np.array(sums, object)
    return [x if x < _LONG else None for x in (exact * exact).sum(axis=1)]


def finite_vector(vector: Column) -> Column:
    """Whether a vector is not null and has only finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def stepped(vector: Column) -> Column:
    """Whole numbers of steps at or below each component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS).cast("bigint"))


def _by_length(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame, np.ndarray]]:
    for frame in frames:
        for length, own in frame.groupby(frame["x"].map(len)):
            if length:
                yield length, own, np.stack(own["x"].to_list())


def _moments(fit: DataFrame, offsets) -> dict[int, tuple[np.ndarray, np.ndarray, int]]:
    """By length, the mean, covariance and number of ``offsets(length, points)`` over the fit list.

    Each task centres its own rows before it multiplies, and sums of tasks are
    combined by their means; what reaches the driver is one small matrix for
    each task and length.
    """

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, tuple[np.ndarray, np.ndarray, int]] = {}
        for length, _, points in _by_length(frames):
            rows = offsets(length, points)
            mean = rows.mean(axis=0)
            held[length] = _joined(held.get(length), (mean, (rows - mean).T @ (rows - mean), len(rows)))
        for length, (mean, products, n) in held.items():
            yield pd.DataFrame({"length": [length], "mean": [mean.tobytes()], "products": [products.tobytes()], "n": [n]})

    def merged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, tuple[np.ndarray, np.ndarray, int]] = {}
        for frame in frames:
            for r in frame.itertuples():
                mean = np.frombuffer(r.mean)
                held[r.length] = _joined(held.get(r.length), (mean, np.frombuffer(r.products).reshape(len(mean), -1), r.n))
        for length, (mean, products, n) in held.items():
            yield pd.DataFrame({"length": [length], "mean": [mean.tobytes()], "products": [products.tobytes()], "n": [n]})

    packed = "length int, mean binary, products binary, n long"
    parts = fit.mapInPandas(partial, packed)
    fewer = parts.withColumn("task", F.spark_partition_id() % 16).repartition(16, "length", "task").drop("task").mapInPandas(merged, packed)
    sums: dict[int, tuple[np.ndarray, np.ndarray, int]] = {}
    for r in sorted(fewer.collect(), key=lambda r: (r.length, r.n, bytes(r.mean))):
        mean = np.frombuffer(r.mean)
        sums[r.length] = _joined(sums.get(r.length), (mean, np.frombuffer(r.products).reshape(len(mean), -1), r.n))
    return {length: (mean, products / n, n) for length, (mean, products, n) in sums.items()}


def _joined(a, b):
    """Mean, centred products and number of two sets of rows together."""
    if a is None:
        return b
    n, apart = a[2] + b[2], b[0] - a[0]
    return a[0] + apart * (b[2] / n), a[1] + b[1] + np.outer(apart, apart) * (a[2] * b[2] / n), n


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Project vectors onto their main components, scaled to unit variance.

    Takes ``vec_id`` and ``embedding``; other columns are ignored.  Components
    are turned into whole steps of 1/256.  Mean and covariance are those of the
    distinct stepped vectors, so that copies have no weight.  Returns one row
    for each vector and ``component`` (from 1, by falling variance) with ``n``,
    the number of distinct vectors, ``deviation``, the exact squared distance
    from the mean times n squared (null beyond 64 bits), ``whitened``,
    ``explained``, the component's share of the variance, and
    ``identity_error``, how far the covariance of ``whitened`` is from the
    identity at most.

    Vectors that are null or hold a null or non-finite component are left out;
    repeated rows and null ids stay.  Vectors of each length are whitened apart.
    Components without variance do not exist: equal vectors, a single one or an
    empty table give no rows.  Components of equal variance come in any rotation.
    """
    rows = vectors.where(finite_vector(F.col("embedding"))).select("vec_id", stepped(F.col("embedding")).alias("x"))
    fit = materialize(rows.select("x").distinct(), "distinct-vectors")
    totals = (
        fit.select(F.size("x").alias("length"), F.posexplode("x").alias("at", "x"))
        .groupBy("length", "at").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("sum"), F.count("*").alias("n")).orderBy("length", "at").collect()
    )
    sums: dict[int, tuple[int, ...]] = {}
    sizes = {r.length: r.n for r in totals}
    for r in totals:
        sums[r.length] = (*sums.get(r.length, ()), int(r.sum))

    moments = _moments(fit, lambda length, points: centred(points, sizes[length], sums[length])) if totals else {}
    learned: dict[int, Whitening] = {}
    for length, (_, covariance, n) in moments.items():
        values, axes = largest_eigenpairs(covariance, components)
        if len(values):
            learned[length] = Whitening(n, sums[length], axes / np.sqrt(values), values / np.trace(covariance))

    def whitened(length: int, points: np.ndarray) -> np.ndarray:
        model = learned[length]
        return centred(points, model.n, model.sums) @ model.projection

    usable = F.size("x").isin(list(learned))
    checks = _moments(fit.where(usable), whitened) if learned else {}
    errors = {length: float(np.abs(covariance - np.eye(len(covariance))).max()) for length, (_, covariance, _) in checks.items()}

    def projected(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for length, own, points in _by_length(frames):
            model, k = learned[length], learned[length].projection.shape[1]
            yield pd.DataFrame({
                "vec_id": own["vec_id"].repeat(k), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(own)), "n": model.n,
                "deviation": pd.array(deviations(points, model.n, model.sums), "Int64").repeat(k), "whitened": whitened(length, points).reshape(-1),
                "explained": np.tile(model.explained, len(own)), "identity_error": errors[length],
            })

    # Strings keep ids exact where pandas would turn integers beside nulls into floats.
    named = rows.where(usable).withColumn("vec_id", F.col("vec_id").cast("string"))
    out = named.mapInPandas(projected, "vec_id string, component int, n long, deviation long, whitened double, explained double, identity_error double")
    return out.withColumn("vec_id", F.col("vec_id").cast(vectors.schema["vec_id"].dataType))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The first four whitened components of all embeddings."""
    return whiten(spark.read.parquet(f"{tables}/embeddings.parquet"))
