"""Approximate jobs stay within their stated error; the overview counts rows and nulls."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rfmlab.plans import base, jobs


def _rank_ok(values: np.ndarray, got: float, p: float) -> bool:
    """``got`` is a value whose rank lies within 0.001 n of rank p n."""
    v = np.sort(values)
    n = len(v)
    lo = np.searchsorted(v, got, side="left")
    hi = np.searchsorted(v, got, side="right")
    target = p * n
    return got in set(v.tolist()) and (hi >= target - 0.001 * n - 1) and (lo <= target + 0.001 * n + 1)


def test_approx_customers_per_month(spark, sf_small):
    got = {r["month"]: r["customers"] for r in jobs.approx_customers_per_month(spark, sf_small).collect()}
    exact = {
        r["month"]: r["n"]
        for r in base.clean_lines(spark, sf_small)
        .groupBy(F.date_format("invoice_date", "yyyy-MM").alias("month"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.02 * n


def test_approx_rfm_quantiles(spark, sf_small):
    rfm = base.customer_rfm(spark, sf_small).toPandas()
    for r in jobs.approx_rfm_quantiles(spark, sf_small).collect():
        vals = rfm[r["feature"]].to_numpy(dtype=float)
        for p, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(vals, r[col], p), (r["feature"], col)


def test_approx_scaled_features_same_customers(spark, sf_small):
    approx = jobs.approx_scaled_rfm_features(spark, sf_small)
    exact = jobs.scaled_rfm_features(spark, sf_small)
    assert approx.select("customer_id").exceptAll(exact.select("customer_id")).count() == 0
    assert approx.count() == exact.count()


def test_silhouette_sampled_close_to_exact(spark, sf_small):
    exact = {r["algorithm"]: r["silhouette"] for r in jobs.silhouette(spark, sf_small).collect()}
    for r in jobs.silhouette_sampled(spark, sf_small).collect():
        assert abs(r["silhouette"] - exact[r["algorithm"]]) <= 0.02


def test_table_overview_counts(spark, sf_small):
    rows = jobs.table_overview(spark, sf_small).collect()
    for table in ("invoice_lines", "till_events", "line_feed", "cluster_labels"):
        t = pq.read_table(os.path.join(sf_small, f"{table}.parquet"))
        mine = {r["column_name"]: r for r in rows if r["table_name"] == table}
        assert set(mine) == set(t.column_names)
        for c in t.column_names:
            assert mine[c]["non_null"] == t.num_rows - t.column(c).null_count
            assert mine[c]["row_count"] == t.num_rows
            assert mine[c]["column_count"] == t.num_columns
    kinds = {(r["table_name"], r["column_name"]): (r["data_type"], r["kind"]) for r in rows}
    assert kinds[("invoice_lines", "unit_price")] == ("decimal(18,4)", "numeric")
    assert kinds[("invoice_lines", "invoice_date")] == ("timestamp_ntz", "other")
    assert kinds[("line_feed", "raw")] == ("binary", "other")
    assert kinds[("invoice_lines", "country")] == ("string", "categorical")
