"""Published labellings over time: what labelled customers bought later, and how they move between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmlab.operators.rfm import customer_purchases
from rfmlab.operators.segments import NOISE, cluster_profile


def followup_sales(labels: DataFrame, clean_sales: DataFrame) -> DataFrame:
    """Per algorithm and cluster: customers, buyers and revenue of sales later than the label.

    ``labels`` has ``algorithm``, ``customer_id``, ``cluster`` and
    ``assigned_at``.  Sales are added up per customer and time before they meet
    the labels, so that a customer with very many lines joins with few rows.
    """
    labels = labels.select("algorithm", "customer_id", "cluster", "assigned_at").distinct()
    sales = clean_sales.groupBy("customer_id", "invoice_date").agg(F.sum("total_price").alias("spend"))
    later = labels.join(sales, "customer_id").where(F.col("invoice_date") > F.col("assigned_at"))
    bought = later.groupBy("algorithm", "cluster", "customer_id").agg(F.sum("spend").alias("spend")).groupBy("algorithm", "cluster").agg(
        F.count("*").alias("buyers"), F.sum("spend").alias("revenue")
    )
    sizes = labels.select("algorithm", "cluster", "customer_id").distinct().groupBy("algorithm", "cluster").agg(F.count("*").alias("customers"))
    buyers = F.coalesce("buyers", F.lit(0).cast("bigint"))
    return sizes.join(bought, ["algorithm", "cluster"], "left").select(
        "algorithm", "cluster", "customers", buyers.alias("buyers"), (100 * buyers / F.col("customers")).alias("buyer_pct"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,4)").alias("revenue"),
    )


def rfm_at_runs(clean: DataFrame, runs: DataFrame) -> DataFrame:
    """RFM of every customer from the purchases before each run (``assigned_at``), all runs in one pass.

    Runs are few: they reach the lines as one array, and each purchase is copied
    to the runs after it once it has been added up per invoice.
    """
    times = runs.agg(F.sort_array(F.collect_set("assigned_at"))).scalar()
    invoices = clean.groupBy("customer_id", "invoice_no", "invoice_date").agg(F.sum("total_price").alias("total_price"))
    seen = invoices.withColumn("times", times).withColumn("assigned_at", F.explode(F.filter("times", lambda t: t > F.col("invoice_date")))).drop("times")
    purchases = customer_purchases(seen, ["assigned_at"])
    snapshots = purchases.groupBy("assigned_at").agg((F.max("last_purchase") + F.expr("INTERVAL 1 DAY")).alias("snapshot"))
    return purchases.join(snapshots, "assigned_at").select(
        "assigned_at", "customer_id", F.timestamp_diff("DAY", F.col("last_purchase"), F.col("snapshot")).cast("bigint").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"), F.col("spend").cast("double").alias("monetary"),
    )


def segment_transitions(labels: DataFrame, clean: DataFrame) -> DataFrame:
    """Customers by segment in each run and in the next.

    ``labels`` has ``customer_id``, ``cluster`` and ``assigned_at``, one row per
    customer and run.  Runs number clusters anew, so each run's clusters are
    named by the RFM values that its customers had then.  A customer of only one
    of two runs has no segment in the other.
    """
    labels = labels.where(F.col("cluster") != NOISE)
    profile = cluster_profile(labels.join(rfm_at_runs(clean, labels), ["assigned_at", "customer_id"]), part=["assigned_at"])
    named = labels.join(profile.select("assigned_at", "cluster", "segment"), ["assigned_at", "cluster"], "left").select(
        "customer_id", "assigned_at", F.coalesce("segment", F.concat(F.lit("Cluster "), F.col("cluster").cast("string"))).alias("segment")
    )
    order = Window.partitionBy(F.lit(0)).orderBy("assigned_at")  # one row per run
    steps = labels.select("assigned_at").distinct().select(F.col("assigned_at").alias("from_run"), F.lead("assigned_at").over(order).alias("to_run")).where("to_run IS NOT NULL")
    before = named.join(steps, F.col("assigned_at") == F.col("from_run")).select("from_run", "to_run", "customer_id", F.col("segment").alias("from_segment"))
    after = named.join(steps, F.col("assigned_at") == F.col("to_run")).select("from_run", "to_run", "customer_id", F.col("segment").alias("to_segment"))
    moves = before.join(after, ["from_run", "to_run", "customer_id"], "full").groupBy("from_run", "to_run", "from_segment", "to_segment").agg(F.count("*").alias("customers"))
    return moves.withColumn("share", F.col("customers") / F.sum("customers").over(Window.partitionBy("from_run", "to_run", "from_segment")))
