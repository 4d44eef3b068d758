"""Maintenance of the published label table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABEL_COLUMNS = ["customer_id", "algorithm", "cluster", "assigned_at"]


def upsert_labels(target: DataFrame, fresh: DataFrame, algorithm: str, run_time: Column) -> DataFrame:
    """Replace or insert ``algorithm``'s rows for the customers in ``fresh``.

    Target repeats are removed; rows of other algorithms, and rows of this
    algorithm for customers absent from ``fresh``, are kept unchanged.
    Applying the same fresh labelling and run time again gives the same
    table.  Both sides are keyed by customer_id, so the merge is one
    anti-join and one union.
    """
    tgt = target.select(*LABEL_COLUMNS).distinct()
    src = fresh.select(
        "customer_id", F.lit(algorithm).alias("algorithm"), F.col("cluster").cast("int"), run_time.cast("timestamp_ntz").alias("assigned_at")
    )
    replaced = tgt.where(F.col("algorithm") == algorithm).join(src.select("customer_id"), "customer_id", "left_anti")
    others = tgt.where(F.col("algorithm") != algorithm)
    return others.unionByName(replaced).unionByName(src)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back (the published copy)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def merge_in_place(table_path: str, fresh: DataFrame, algorithm: str, run_time: Column) -> DataFrame:
    """Upsert ``fresh`` into the label table stored at ``table_path``.

    The merged rows are first written as a table in the shared folder, which
    cuts their dependency on the files about to be replaced; then the table
    is overwritten from that copy.  Rerunning with the same input gives the
    same table.
    """
    spark = fresh.sparkSession
    target = spark.read.parquet(table_path)
    from rfmlab.session import materialize

    merged = materialize(upsert_labels(target, fresh, algorithm, run_time), "labels-merge")
    merged.write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)
