"""Parquet tables of the retail data, read with explicit schemas.

Explicit schemas keep a job's plan stable across deliveries and let the
scan prune columns and push filters down; nothing is inferred at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INVOICE_FIELDS = [
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("unit_price", T.DecimalType(18, 4)),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
]

INVOICE_SCHEMA = T.StructType(INVOICE_FIELDS)
INVOICE_COLUMNS = [f.name for f in INVOICE_FIELDS]

TILL_EVENTS_SCHEMA = T.StructType(
    [T.StructField("event_id", T.LongType()), T.StructField("received_at", T.TimestampNTZType())]
    + INVOICE_FIELDS
)

LINE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("raw", T.BinaryType()),
    ]
)

CLUSTER_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("assigned_at", T.TimestampNTZType()),
    ]
)

_SCHEMAS = {
    "invoice_lines": INVOICE_SCHEMA,
    "till_events": TILL_EVENTS_SCHEMA,
    "line_feed": LINE_FEED_SCHEMA,
    "cluster_labels": CLUSTER_LABELS_SCHEMA,
    "label_history": CLUSTER_LABELS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``, with its declared schema if known."""
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_invoice_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "invoice_lines")


def read_till_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "till_events")


def read_line_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "line_feed")


def read_cluster_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cluster_labels")
