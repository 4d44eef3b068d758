"""rfmlab: customer segmentation of retail invoice data on Apache Spark.

The library turns raw invoice lines into recency, frequency and monetary
(RFM) features per customer, clusters them with K-Means, Ward, DBSCAN and
Gaussian mixtures, scores the clusterings and names the segments.  Every
operator is a function from Spark DataFrames to a DataFrame, so the work is
planned by Catalyst and runs distributed.

Subpackages:

- ``sources``: readers for the invoice export, the till stream, the partner
  feed and published labels; CSV in and out.
- ``functions``: column expressions shared by operators (cleaning rules,
  rounding, quantiles).
- ``operators``: the data work itself (cleaning, RFM, features, profiling,
  clustering, metrics, segments).
- ``plans``: named jobs that read the tables from a folder and compose the
  operators, plus the end-to-end segmentation pipeline.
- ``streaming``: Structured Streaming jobs over the till stream and the
  incremental feed loader.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
