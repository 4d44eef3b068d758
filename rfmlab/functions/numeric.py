"""Numeric helpers: rounding and approximate quartiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round a double half-to-even at ``digits`` decimals, as NumPy does.

    ``rint(x * 10^d) / 10^d``: Spark's ``bround`` rounds the decimal text of
    the double instead, which differs on values such as 1.015.
    """
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10**digits)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)


def approximate_quartiles(c: Column | str, accuracy: int = 10000) -> Column:
    """Array of q1, median, q3 whose rank error is at most n/accuracy."""
    c = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(c.cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
