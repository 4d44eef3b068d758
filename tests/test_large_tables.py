"""Ways of working that keep large tables out of single tasks and off the disk."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from rfmlab.plans import base, jobs
from rfmlab.sources import feed


def test_lines_of_one_file_are_parsed_by_several_tasks(spark):
    # A line made up for this test.
    line = b"1,A,thing,2,3/4/2024 5:06,1.5,17850,Spain"
    lines = spark.createDataFrame([("f", i, line) for i in range(100)], "file_name string, line_no long, raw binary").coalesce(1)
    per_task = feed.parse_lines(lines).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 100
    assert len(per_task) > 1


def test_noise_customers_need_the_export_once(spark, sf_small, monkeypatch):
    reads = []
    clean_lines = base.clean_lines
    monkeypatch.setattr(base, "clean_lines", lambda *args: reads.append(args) or clean_lines(*args))
    assert set(jobs.dbscan_noise_customers(spark, sf_small).columns) == {"customer_id", "recency", "frequency", "monetary"}
    assert len(reads) == 1
