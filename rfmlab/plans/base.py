"""Building blocks shared by the named jobs: clean lines, RFM, features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlab.operators import cleaning, features, rfm
from rfmlab.sources import read_cluster_labels, read_invoice_lines


def clean_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_transactions(read_invoice_lines(spark, base_dir))


def customer_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer aggregate of the clean lines, written once as a table.

    The snapshot and the scaler's quartiles are subqueries over this table;
    reading it back keeps them from re-aggregating the whole export.
    """
    from rfmlab.session import materialize

    return materialize(rfm.customer_purchases(clean_lines(spark, base_dir)), "purchases")


def customer_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm.rfm_from_purchases(customer_purchases(spark, base_dir))


def logged_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.log_transform(customer_rfm(spark, base_dir))


def scaled_features(spark: SparkSession, base_dir: str, exact: bool = True) -> DataFrame:
    """customer_id and the three robust-scaled log-RFM features (the clustering space)."""
    return features.robust_scale(logged_rfm(spark, base_dir), exact=exact)


def distinct_labels(spark: SparkSession, base_dir: str, algorithm: str | None = None) -> DataFrame:
    """Published labellings, exported repeats counted once."""
    labels = read_cluster_labels(spark, base_dir)
    if algorithm is not None:
        labels = labels.where(F.col("algorithm") == algorithm)
    return labels.select("algorithm", "customer_id", "cluster").distinct()


def fitted_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaled features written as a table in the shared checkpoint folder.

    Iterative fits read the points once per pass; a reliable checkpoint cuts
    the lineage back to the raw export, so a lost executor re-reads the
    checkpoint instead of re-running the cleaning and RFM aggregation.
    """
    from rfmlab.session import materialize

    return materialize(scaled_features(spark, base_dir), "features")


def reliable_checkpoint(spark: SparkSession):
    """A function that writes a DataFrame to the shared checkpoint folder and
    returns it with its lineage cut (used between rounds of iterative jobs)."""
    from rfmlab.operators.dbscan import reliable_checkpoint

    return reliable_checkpoint
