"""Cleaning of invoice lines and the audit of what each rule removes.

All of it is narrow (filter/project) except the audit's final aggregate, so
cleaning fuses into the scan and never shuffles raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlab.functions import rules


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Purchases by identified customers, each with its exact line total.

    Repeated rows stay repeated; cancellations are dropped, not netted.
    """
    return lines.where(rules.is_clean()).withColumn("total_price", rules.line_total())


def _audit_aggs() -> list:
    reason = F.col("drop_reason")
    return [
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(reason == rules.NO_CUSTOMER).alias("dropped_no_customer"),
        F.count_if(reason == rules.CANCELLATION).alias("dropped_cancellation"),
        F.count_if(reason == rules.NON_POSITIVE).alias("dropped_non_positive"),
        F.count_if(reason.isNull()).alias("clean_rows"),
        F.count_distinct(F.when(reason.isNull(), F.col("customer_id"))).alias("customers"),
    ]


def cleaning_audit(lines: DataFrame) -> DataFrame:
    """One row: rows dropped per rule (first failing rule), rows and customers left."""
    tagged = lines.select("customer_id", rules.drop_reason().alias("drop_reason"))
    return tagged.agg(*_audit_aggs())


def cleaning_audit_by_month(lines: DataFrame) -> DataFrame:
    """The cleaning audit per calendar month of sale ('yyyy-MM')."""
    tagged = lines.select(
        rules.month_of("invoice_date").alias("month"),
        "customer_id",
        rules.drop_reason().alias("drop_reason"),
    )
    return tagged.groupBy("month").agg(*_audit_aggs())
