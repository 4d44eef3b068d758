"""Recency, frequency and monetary value per customer.

The aggregation runs in two levels: first per (customer, invoice), which
spreads a customer with very many lines over many tasks and combines
map-side, then per customer.  The snapshot (latest purchase plus one day)
is a scalar subquery over the per-customer result, so no row is joined to
all others and nothing returns to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def snapshot_of(last_purchases: DataFrame, col: str = "last_purchase") -> Column:
    """Scalar column: latest ``col`` plus exactly 24 hours."""
    return last_purchases.select(F.max(col) + F.expr("INTERVAL 1 DAY")).scalar()


def snapshot_date(clean: DataFrame) -> DataFrame:
    """One row with the snapshot: latest clean invoice_date plus one day."""
    return clean.agg((F.max("invoice_date") + F.expr("INTERVAL 1 DAY")).alias("snapshot"))


def customer_purchases(clean: DataFrame, part: Sequence[str] = ()) -> DataFrame:
    """Per customer (and ``part``): last purchase, distinct non-null invoices, spend as a decimal."""
    per_invoice = clean.groupBy(*part, "customer_id", "invoice_no").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.sum("total_price").alias("spend"),
    )
    return per_invoice.groupBy(*part, "customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.count("invoice_no").alias("frequency"),
        F.sum("spend").alias("spend"),
    )


def rfm_from_purchases(purchases: DataFrame, snapshot: Column | None = None) -> DataFrame:
    """RFM rows from :func:`customer_purchases` output.

    recency = whole 24-hour days from the last purchase to the snapshot.
    """
    if snapshot is None:
        snapshot = snapshot_of(purchases)
    return purchases.select(
        "customer_id",
        F.timestamp_diff("DAY", F.col("last_purchase"), snapshot).cast("bigint").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("spend").cast("double").alias("monetary"),
    )


def customer_rfm(clean: DataFrame) -> DataFrame:
    """customer_id, recency, frequency, monetary for every customer with clean lines."""
    return rfm_from_purchases(customer_purchases(clean))
