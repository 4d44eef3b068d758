"""How customers develop over calendar months: cohorts, and RFM at every month's end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmlab.functions import rules


def _months(date: str) -> Column:
    """Calendar months since year 0."""
    return F.year(date) * 12 + F.month(date)


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Buyers and revenue of each first-purchase month in every later month with sales.

    Lines are added up per customer and month first, so that later steps see a
    few rows for each customer, however many lines one has.
    """
    monthly = clean.groupBy("customer_id", _months("invoice_date").alias("m")).agg(F.sum("total_price").alias("revenue"), F.min("invoice_date").alias("first"))
    own = Window.partitionBy("customer_id")
    placed = monthly.select("m", "revenue", F.min("m").over(own).alias("cohort_m"), rules.month_of(F.min("first").over(own)).alias("cohort"))
    cells = placed.groupBy("cohort", (F.col("m") - F.col("cohort_m")).cast("int").alias("months_since")).agg(
        F.count("*").alias("customers"), F.sum("revenue").cast("decimal(38,4)").alias("revenue")
    )
    # Every customer of a cohort buys in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return cells.withColumn("cohort_size", size).select(
        "cohort", "months_since", "customers", "cohort_size", (100 * F.col("customers") / F.col("cohort_size")).alias("retention_pct"), "revenue"
    )


def rfm_history(clean: DataFrame) -> DataFrame:
    """RFM of every customer so far, as of the end of each month with sales.

    Purchases are reduced to one row per customer and active month; running
    totals are taken over those rows, and each then stands for all months up to
    the customer's next active one.  An invoice counts in its first month only.
    """
    dated = clean.withColumn("month", rules.month_of("invoice_date"))
    per_invoice = dated.groupBy("customer_id", "invoice_no", "month").agg(F.max("invoice_date").alias("last"), F.sum("total_price").alias("spend"))
    first = F.min("month").over(Window.partitionBy("customer_id", "invoice_no"))
    active = (
        per_invoice.withColumn("new", (F.col("invoice_no").isNotNull() & (F.col("month") == first)).cast("bigint"))
        .groupBy("customer_id", "month").agg(F.max("last").alias("last"), F.sum("spend").alias("spend"), F.sum("new").alias("invoices"))
    )
    # One row for each calendar month, whatever the number of customers.
    order = Window.partitionBy(F.lit(0)).orderBy("month")
    calendar = active.groupBy("month").agg(F.max("last").alias("last")).select(
        "month", F.row_number().over(order).alias("at"), (F.max("last").over(order) + F.expr("INTERVAL 1 DAY")).alias("snapshot")
    )
    so_far = Window.partitionBy("customer_id").orderBy("at")
    running = active.join(calendar.select("month", "at"), "month").select(
        "customer_id", "at", F.coalesce(F.lead("at").over(so_far) - 1, calendar.agg(F.max("at")).scalar()).alias("upto"),
        F.max("last").over(so_far).alias("last"), F.sum("invoices").over(so_far).alias("frequency"), F.sum("spend").over(so_far).alias("spend"),
    )
    monthly = running.withColumn("at", F.explode(F.sequence("at", "upto"))).join(calendar, "at")
    return monthly.select(
        "month", "customer_id", F.timestamp_diff("DAY", F.col("last"), F.col("snapshot")).cast("bigint").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"), F.col("spend").cast("double").alias("monetary"),
    )
