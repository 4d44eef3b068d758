"""Feature transforms of the RFM table.

log1p on frequency and monetary, a robust scaler (median and IQR), min-max
normalisation and a repeatable seeded sample.  Fitted parameters are a few
figures per feature, applied as scalar subqueries so the customer table is
never collected or joined to all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlab.functions.numeric import approximate_quartiles
from rfmlab.operators.selection import exact_quantiles

FEATURES = ("recency", "frequency", "monetary")


def log_transform(rfm: DataFrame, cols: Sequence[str] = ("frequency", "monetary")) -> DataFrame:
    """ln(1 + x) on the given columns; others are cast to double and kept."""
    out = []
    for name in rfm.columns:
        if name in cols:
            out.append(F.log1p(F.col(name).cast("double")).alias(name))
        elif name in FEATURES:
            out.append(F.col(name).cast("double").alias(name))
        else:
            out.append(F.col(name))
    return rfm.select(*out)


def robust_scaler_fit(
    df: DataFrame, cols: Sequence[str] = FEATURES, exact: bool = True, accuracy: int = 10000
) -> DataFrame:
    """One row per feature: q1, median, q3 and iqr (1 when q3 == q1).

    Exact quartiles are selected in a few passes over ``df``; approximate ones
    take a single pass and err by at most n/accuracy ranks.
    """
    found = exact_quantiles(df, cols) if exact else df.agg(*[approximate_quartiles(c, accuracy).alias(c) for c in cols]).first().asDict()
    rows = [(c, *(found[c] or [None] * 3)) for c in cols]
    spread = F.col("q3") - F.col("q1")
    return df.sparkSession.createDataFrame(rows, "feature STRING, q1 DOUBLE, median DOUBLE, q3 DOUBLE").withColumn(
        "iqr", F.when(spread == 0, F.lit(1.0)).otherwise(spread)
    )


def robust_scale(
    df: DataFrame,
    cols: Sequence[str] = FEATURES,
    params: DataFrame | None = None,
    exact: bool = True,
    accuracy: int = 10000,
) -> DataFrame:
    """(x - median) / iqr per feature, using ``params`` or fitting them on ``df``."""
    if params is None:
        params = robust_scaler_fit(df, cols, exact, accuracy)
    # One row, one struct per feature; each field read through a scalar subquery.
    wide = params.agg(
        *[
            F.max(F.when(F.col("feature") == c, F.struct("median", "iqr"))).alias(c)
            for c in cols
        ]
    )
    row = wide.select(F.struct(*cols).alias("p")).scalar()
    out = []
    for name in df.columns:
        if name in cols:
            med = row.getField(name).getField("median")
            iqr = row.getField(name).getField("iqr")
            out.append(((F.col(name).cast("double") - med) / iqr).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def minmax_normalize(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """(x - min) / (max - min) per column over all rows; 0 when max == min."""
    bounds = df.agg(
        *[F.struct(F.min(c).cast("double").alias("lo"), F.max(c).cast("double").alias("hi")).alias(c) for c in cols]
    )
    row = bounds.select(F.struct(*cols).alias("b")).scalar()
    out = []
    for name in df.columns:
        if name in cols:
            lo = row.getField(name).getField("lo")
            hi = row.getField(name).getField("hi")
            out.append(
                F.when(hi > lo, (F.col(name).cast("double") - lo) / (hi - lo)).otherwise(F.lit(0.0)).alias(name)
            )
        else:
            out.append(F.col(name))
    return df.select(*out)


def sample_rows(df: DataFrame, n: int = 500, seed: int = 42, id_col: str = "customer_id") -> DataFrame:
    """A repeatable sample of ``n`` distinct rows without replacement.

    Each row gets a seeded hash of its key; the ``n`` smallest hashes win.
    The choice depends only on the seed and the keys, not on partitioning,
    and ``limit`` after the sort runs as a distributed top-k.
    """
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    return df.orderBy(h, F.col(id_col)).limit(n)
