"""Readers and writers for the retail tables."""

from rfmlab.sources.tables import (
    CLUSTER_LABELS_SCHEMA,
    INVOICE_SCHEMA,
    LINE_FEED_SCHEMA,
    TILL_EVENTS_SCHEMA,
    read_cluster_labels,
    read_invoice_lines,
    read_line_feed,
    read_table,
    read_till_events,
)

__all__ = [
    "CLUSTER_LABELS_SCHEMA",
    "INVOICE_SCHEMA",
    "LINE_FEED_SCHEMA",
    "TILL_EVENTS_SCHEMA",
    "read_cluster_labels",
    "read_invoice_lines",
    "read_line_feed",
    "read_table",
    "read_till_events",
]
