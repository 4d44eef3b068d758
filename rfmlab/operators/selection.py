"""Exact order statistics of columns of any length.

Values are never gathered or sorted.  Approximate percentiles propose a few
values near each wanted rank, one pass counts the rows below them, and the
search goes on between the two nearest.  A pass leaves at most a few
ten-thousandths of the rows, so two passes suffice for ten million rows and
four for ten trillion; its buffers have the same size however many rows or
distinct values there are.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)


@dataclass
class _Gap:
    """Where a rank is still looked for: strictly between two values, either of which may be missing."""

    low: float | None
    high: float | None
    below: int
    rows: int

    def holds(self, x: Column) -> Column:
        inside = x.isNotNull()
        if self.low is not None:
            inside &= x > F.lit(self.low)
        if self.high is not None:
            inside &= x < F.lit(self.high)
        return inside


def _narrowed(gap: _Gap, rank: int, counts: Mapping[float, tuple[int, int]]) -> _Gap | float:
    """The value at ``rank``, or the smaller gap around it, from each proposed value's rows below and up to it."""
    low, high, below, end = gap.low, gap.high, gap.below, gap.below + gap.rows
    for value, (less, up_to) in counts.items():
        if less <= rank < up_to:
            return value
        if up_to <= rank and up_to > below:
            low, below = value, up_to
        elif less > rank and less < end:
            high, end = value, less
    return _Gap(low, high, below, end - below)


def values_at_ranks(
    df: DataFrame, columns: Mapping[str, Column], ranks: Mapping[str, Sequence[int]], sizes: Mapping[str, int], accuracy: int = 10_000
) -> dict[tuple[str, int], float]:
    """Value at each rank (from 0, ascending, nulls left out) of each column.

    ``sizes`` holds the numbers of non-null values, which ranks must stay
    below.  NaN counts as the largest value.  ``df`` is read twice a pass, so
    give it as a table rather than as a long computation.
    """
    doubles = {name: c.cast("double") for name, c in columns.items()}
    found: dict[tuple[str, int], float] = {}
    open_gaps = {(name, rank): _Gap(None, None, 0, sizes[name]) for name in columns for rank in set(ranks[name])}
    while open_gaps:
        asked = []
        for (name, rank), gap in open_gaps.items():
            at = (rank - gap.below + 0.5) / gap.rows
            near = [F.lit(min(1.0, max(0.0, at + shift / accuracy))) for shift in (-2, 0, 2)]
            asked.append(F.percentile_approx(F.when(gap.holds(doubles[name]), doubles[name]), F.array(*near), accuracy))
        proposed = [(name, value) for (name, _), values in zip(open_gaps, df.agg(*asked).first()) for value in values]
        proposed = list(dict.fromkeys(proposed))
        counted = df.agg(*(F.count_if(test) for name, v in proposed for test in (doubles[name] < F.lit(v), doubles[name] <= F.lit(v)))).first()
        rows = {p: (counted[2 * i], counted[2 * i + 1]) for i, p in enumerate(proposed)}
        remaining = {}
        for (name, rank), gap in open_gaps.items():
            result = _narrowed(gap, rank, {v: n for (of, v), n in rows.items() if of == name})
            if isinstance(result, _Gap):
                remaining[name, rank] = result
            else:
                found[name, rank] = result
        open_gaps = remaining
    return found


def exact_quantiles(df: DataFrame, cols: Sequence[str], probabilities: Sequence[float] = QUARTILES) -> dict[str, list[float | None]]:
    """Quantiles of each column, interpolated between neighbours at p * (n - 1); None for a column without values."""
    counted = df.agg(*(F.count(c) for c in cols)).first()
    sizes = {c: n for c, n in zip(cols, counted) if n}
    places = {c: [p * (n - 1) for p in probabilities] for c, n in sizes.items()}
    ranks = {c: [r for at in places[c] for r in (math.floor(at), math.ceil(at))] for c in sizes}
    values = values_at_ranks(df, {c: F.col(c) for c in sizes}, ranks, sizes)

    def between(c: str, at: float) -> float:
        low, high = math.floor(at), math.ceil(at)
        a, b = values[c, low], values[c, high]
        return a if low == high or a == b else (high - at) * a + (at - low) * b

    return {c: [between(c, at) for at in places[c]] if c in sizes else [None] * len(probabilities) for c in cols}
