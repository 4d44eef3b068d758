"""The raw export reader on records written by hand; all rows are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from rfmlab.sources.raw_export import load_raw_export

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"


def test_odd_records(spark, tmp_path):
    records = [
        '1,A,"two\nlines, ""quoted""",3,12/1/2023 8:26,2.5,17850.0,France',
        " 2 ,B, n/a ,-1,1/2/2024 18:05,0.0001,,caf\xe9",
        "3,NA,null,,2/29/2024 0:00,,12,N/A",
        "4,C,short,1,1/1/2024 1:00,1,1",
        "5,D,long,1,1/1/2024 1:00,1,1,UK,extra",
        "6,E,bad date,1,2/30/2024 1:00,1,1,UK",
        "7,F,bad number,two,1/1/2024 1:00,1,1,UK",
        "8" + "," * 30_000,
    ]
    path = tmp_path / "export.csv"
    path.write_bytes("\n".join([HEADER, *records, ""]).encode("latin-1"))
    got = {(r.invoice_no or r.corrupt_record[0]).strip(): r for r in load_raw_export(spark, str(path)).collect()}
    assert len(got) == 8
    assert tuple(got["1"])[1:] == ("A", 'two\nlines, "quoted"', 3, dt.datetime(2023, 12, 1, 8, 26), Decimal("2.5"), 17850, "France", None)
    assert tuple(got["2"]) == (" 2 ", "B", " n/a ", -1, dt.datetime(2024, 1, 2, 18, 5), Decimal("0.0001"), None, "caf\xe9", None)
    assert tuple(got["3"]) == ("3", None, None, None, dt.datetime(2024, 2, 29), None, 12, None, None)
    for i in "45678":
        assert tuple(got[i])[:8] == (None,) * 8 and got[i].corrupt_record == records[int(i) - 1]


def test_missing_file(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_raw_export(spark, str(tmp_path / "none.csv"))
