"""Feed parsing, quarantine reasons and the restartable loader."""

import pytest

from rfmlab.sources import feed

HEADER = feed.HEADER

# Made-up feed lines for the test, including deliberately broken ones.
LINES = [
    ("inbound/2024-06-03/batch-1.csv", 1, HEADER),
    ("inbound/2024-06-03/batch-1.csv", 2, '500,85123A,"MUG, ""BIG"" RED",6,6/3/2024 8:22,2.55,17850.0,United Kingdom\r'),
    ("inbound/2024-06-03/batch-1.csv", 3, ""),
    ("inbound/2024-06-03/batch-1.csv", 4, "501,22423,CAKE STAND,two,6/3/2024 8:22,12.75,17850,United Kingdom"),
    ("inbound/2024-06-03/batch-1.csv", 5, "502,22423,CAKE STAND,1,2/30/2024 8:22,12.75,17850,France"),
    ("inbound/2024-06-03/batch-1.csv", 6, '503,22423,CAKE STAND,1,6/3/2024 8:22,"1,25",17850,France'),
    ("inbound/2024-06-03/batch-1.csv", 7, "504,22423,CAKE STAND,1,6/3/2024 8:22,1.25,17850.5,France"),
    ("inbound/2024-06-04/batch-2.csv", 1, HEADER),
    ("inbound/2024-06-04/batch-2.csv", 2, "505,22423,CAKE STAND,1,6/4/2024 18:05,1.25,,France"),
    ("inbound/2024-06-04/batch-2.csv", 3, "506,22423,CAKE STAND,1,6/4/2024 18:05"),
    ("inbound/2024-06-04/batch-2.csv", 4, HEADER),
    ("inbound/2024-06-04/batch-2.csv", 5, "506,22423,Crème brûlée,,6/4/2024 18:05,,12,France "),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(f, n, t.encode("latin-1")) for f, n, t in LINES]
    return spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, raw BINARY")


def test_parse_valid_and_quarantine(lines):
    parsed = feed.parse_lines(lines)
    typed = {(r["file_name"][-11:], r["line_no"]): r for r in feed.typed_rows(parsed).collect()}
    bad = {(r["file_name"][-11:], r["line_no"]): r["reason"] for r in feed.quarantine(parsed).collect()}
    assert set(typed) == {("batch-1.csv", 2), ("batch-2.csv", 2), ("batch-2.csv", 5)}
    first = typed[("batch-1.csv", 2)]
    assert first["description"] == 'MUG, "BIG" RED'
    assert first["customer_id"] == 17850 and first["quantity"] == 6
    assert str(first["invoice_date"]) == "2024-06-03 08:22:00"
    assert first["country"] == "United Kingdom"
    last = typed[("batch-2.csv", 5)]
    assert last["quantity"] is None and last["unit_price"] is None
    assert last["description"] == "Crème brûlée" and last["country"] == "France "
    assert bad == {
        ("batch-1.csv", 4): "bad_quantity",
        ("batch-1.csv", 5): "bad_date",
        ("batch-1.csv", 6): "bad_price",
        ("batch-1.csv", 7): "bad_customer",
        ("batch-2.csv", 3): "field_count",
    }
    # Valid + quarantined + skipped covers every line.
    assert len(typed) + len(bad) + parsed.where("skipped").count() == len(LINES)
