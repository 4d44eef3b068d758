"""Exact quantiles by counting equal NumPy's, whatever the distribution."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rfmlab.operators.selection import exact_quantiles, values_at_ranks


def test_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(5)
    n = 60_000
    columns = {
        "spread": rng.standard_normal(n) * 10.0 ** rng.integers(-200, 200, n),
        "ties": np.where(rng.random(n) < 0.6, 7.0, rng.integers(0, 20, n)),
        "near": 1 + rng.integers(0, 50_000, n) * 2.0**-52,
    }
    table = spark.createDataFrame(list(zip(*(c.tolist() for c in columns.values()))), ", ".join(f"{c} double" for c in columns)).repartition(7)
    probabilities = (0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0)
    got = exact_quantiles(table, list(columns), probabilities)
    for name, values in columns.items():
        ordered = np.sort(values)
        for p, value in zip(probabilities, got[name]):
            at = p * (n - 1)
            low, high = ordered[math.floor(at)], ordered[math.ceil(at)]
            assert low <= value <= high and value == pytest.approx(np.quantile(values, p), rel=1e-12)


def test_coarse_proposals_still_end_at_the_exact_value(spark):
    table = spark.range(5_000).select((F.col("id") * 7919 % 5000).alias("x"))
    ranks = [0, 1, 2499, 4998, 4999]
    assert values_at_ranks(table, {"x": F.col("x")}, {"x": ranks}, {"x": 5000}, accuracy=10) == {("x", r): float(r) for r in ranks}


def test_odd_columns(spark):
    rows = [(None, 3, float("nan")), (None, None, 1.0), (None, 1, float("-inf"))]
    table = spark.createDataFrame(rows, "a double, b int, c double")
    got = exact_quantiles(table, ["a", "b", "c"])
    assert got["a"] == [None] * 3 and got["b"] == [1.5, 2.0, 2.5]
    assert got["c"][1] == 1.0 and math.isnan(got["c"][2])
    assert exact_quantiles(table.where("b > 9"), ["b"]) == {"b": [None] * 3}
