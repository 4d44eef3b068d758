"""Worked small cases with values derived by hand from the definitions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rfmlab.operators import features, segments

# Made-up invoice lines for the test, written as Latin-1.
SMALL_CSV = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1001,A1,Café mug,2,1/10/2011 9:00,2.50,1,France
1001,B2,,1,1/10/2011 9:00,10.00,1,France
1002,A1,Café mug,4,2/8/2011 18:00,2.50,1,France
1003,C3,"Tray, 7"" oak",3,2/9/2011 12:50,4.00,2,United Kingdom
1003,C3,"Tray, 7"" oak",3,2/9/2011 12:50,4.00,2,United Kingdom
1004,A1,Café mug,1,1/1/2011 8:00,2.50,3,Spain
C1005,A1,Café mug,-1,2/20/2011 10:00,2.50,3,Spain
C1006,B2,Lamp,-1,2/1/2011 10:00,10.00,,France
1007,B2,Lamp,5,2/2/2011 10:00,0.00,4,Spain
1008,B2,Lamp,0,2/2/2011 11:00,10.00,2,United Kingdom
"""


def _points(spark, xs, labels=None):
    rows = [(i + 1, float(x), 0.0, 0.0, labels[i] if labels else 0) for i, x in enumerate(xs)]
    return spark.createDataFrame(rows, "customer_id BIGINT, recency DOUBLE, frequency DOUBLE, monetary DOUBLE, cluster INT")


def _profile(spark, rows):
    return spark.createDataFrame(rows, "cluster INT, recency DOUBLE, frequency DOUBLE, monetary DOUBLE")


def test_segment_names_golden(spark):
    prof = _profile(spark, [(1, 30.49, 9.59, 5387.96), (0, 54.49, 2.02, 577.05), (2, 254.95, 1.43, 406.48)])
    names = {r["cluster"]: r["segment"] for r in segments.name_segments(prof).collect()}
    assert names == {1: "Champions", 0: "Loyal Customers", 2: "Occasional Buyers"}


def test_segment_names_ties(spark):
    prof = _profile(spark, [(1, 20.0, 5.0, 500.0), (0, 10.0, 5.0, 100.0), (2, 30.0, 1.0, 50.0)])
    names = {r["cluster"]: r["segment"] for r in segments.name_segments(prof).collect()}
    assert names == {1: "Loyal Customers", 0: "Champions", 2: "Occasional Buyers"}


def test_names_repeat_past_eight(spark):
    prof = _profile(spark, [(i, float(i), float(20 - i), float(100 - i)) for i in range(10)])
    names = [r["segment"] for r in segments.name_segments(prof).orderBy("cluster").collect()]
    assert names[:8] == list(segments.SEGMENT_NAMES)
    assert names[8:] == ["Low Value / Lost", "Low Value / Lost"]


def test_half_even_rounding_like_numpy(spark):
    from rfmlab.functions.numeric import round_half_even

    vals = [1.015, 2.675, 0.125, -1.005, 1234.565]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "x DOUBLE").select(round_half_even("x", 2)).collect()]
    assert got == [float(np.round(v, 2)) for v in vals]


def test_profile_matrix_constant_column_is_null(spark):
    prof = spark.createDataFrame(
        [(0, 10.0, 2.0, 5.0, 3, "A"), (1, 20.0, 2.0, 7.0, 4, "B")],
        "cluster INT, recency DOUBLE, frequency DOUBLE, monetary DOUBLE, customer_count BIGINT, segment STRING",
    )
    rows = {(r["cluster"], r["metric"]): r["scaled"] for r in segments.profile_matrix(prof).collect()}
    assert rows[(0, "frequency")] is None and rows[(1, "recency")] == 1.0


def test_minmax_constant_column_is_zero(spark):
    df = spark.createDataFrame([(1, 3, 1, 2.0), (2, 3, 2, 4.0)], "customer_id BIGINT, recency BIGINT, frequency BIGINT, monetary DOUBLE")
    got = {r["customer_id"]: (r["recency"], r["frequency"], r["monetary"]) for r in features.minmax_normalize(df).collect()}
    assert got == {1: (0.0, 0.0, 0.0), 2: (0.0, 1.0, 1.0)}
    assert not math.isnan(got[1][0])


def test_feed_lines_lose_one_carriage_return_and_open_quotes_run_to_the_end(spark):
    from rfmlab.sources.feed import decoded_text, field_count

    rows = spark.createDataFrame([(b"a,b\r\r",), (b"a,b\r",), (b'a,"b,c,d',), (b'"a,b",c',)], "raw binary")
    got = rows.select(decoded_text(F.col("raw")).alias("t")).select("t", field_count(F.col("t")).alias("n")).collect()
    assert [tuple(r) for r in got] == [("a,b\r", 2), ("a,b", 2), ('a,"b,c,d', 2), ('"a,b",c', 2)]


def test_cleaning_filters_are_pushed_into_the_scan(spark, sf_small):
    from rfmlab.plans import jobs

    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    plan = jobs.clean_transactions(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters") :]
    assert all(f in pushed for f in ("GreaterThan(quantity,0)", "GreaterThan(unit_price,", "IsNotNull(customer_id)", "StringStartsWith(invoice_no,C)"))


def test_feed_fields_follow_one_quoting_rule(spark):
    from rfmlab.sources.feed import parse_lines

    # Made-up feed lines: quotes inside a field, doubled quotes, and far too many commas.
    lines = [b'1,A,5" NAIL, 6" BOX,2,1/2/2024 1:00,1.5,7.0,UK', b'2,B,"x, ""y""",2,1/2/2024 1:00,1.5,,UK', b',' * 30_000, b',,,,1/2/2024 1:00,,,']
    rows = spark.createDataFrame([("f", i, bytearray(x)) for i, x in enumerate(lines)], "file_name string, line_no long, raw binary")
    got = parse_lines(rows).orderBy("line_no").collect()
    assert [r.reason for r in got] == [None, None, "field_count", None]
    assert [r.description for r in got] == ['5" NAIL, 6" BOX', 'x, "y"', None, None] and got[3].invoice_no is None


def test_large_baskets_are_cut_without_loss(spark):
    from rfmlab.operators.baskets import products_bought_together

    rows = [(str(i), f"p{j}") for i in range(6) for j in range(0, 40, i + 1)] + [("0", "p1"), (None, "p2")]
    clean = spark.createDataFrame(rows, "invoice_no string, stock_code string")
    got, cut = (sorted(map(tuple, products_bought_together(clean, n).collect())) for n in (200, 3))
    assert got == cut and len(got) == 40 * 39 // 2
