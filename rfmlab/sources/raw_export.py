"""The shop's raw invoice export: Latin-1 CSV with line breaks inside fields, missing-value marks and broken records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlab.sources.csv_io import csv_scan
from rfmlab.sources.feed import CUSTOMER_PATTERN, DATE_PATTERN, FIELD_NAMES, PRICE_PATTERN, QUANTITY_PATTERN, parsed_date

#: Texts that stand for a missing value, beside the empty field.
MISSING = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _typed(name: str, pattern: str, value: Column, kind: str) -> tuple[Column, Column]:
    """A field as ``kind``, and whether its text is neither missing nor of that kind."""
    typed = F.when(F.col(name).rlike(pattern), value).cast(kind)
    return typed, F.col(name).isNotNull() & typed.isNull()


def load_raw_export(spark: SparkSession, path: str) -> DataFrame:
    """Typed invoice lines of a raw export, one row per record, with ``corrupt_record``.

    ``path`` is a file or a folder of files, each with a header.  Records end at
    a line feed outside double quotes; inner quotes are doubled.  Text stays as
    it is written, and a field is null if it is empty or one of ``MISSING``.  A
    record with too few or too many fields, or with a quantity, date, price or
    customer that cannot be read, has null fields and its text in
    ``corrupt_record``; that of unreadable values is put together from the
    fields, quoted only where needed.  A missing path raises
    ``FileNotFoundError``.

    A file is read by one task, as only its start tells which line feeds end a
    record; deliver large exports as several files.
    """
    schema = ", ".join(f"{name} STRING" for name in FIELD_NAMES) + ", broken STRING"
    options = {"multiLine": True, "lineSep": "\n", "columnNameOfCorruptRecord": "broken", "columnPruning": False, "maxColumns": 1 << 17, "emptyValue": ""}
    records = csv_scan(spark, path, schema, encoding="latin-1", mode="PERMISSIVE", options=options)
    fields = records.select("broken", *(F.when((F.col(c) != "") & ~F.col(c).isin(*MISSING), F.col(c)).alias(c) for c in FIELD_NAMES))
    number = F.regexp_extract("CustomerID", CUSTOMER_PATTERN, 1)
    quantity, bad_quantity = _typed("Quantity", QUANTITY_PATTERN, F.col("Quantity").try_cast("int"), "int")
    date, bad_date = _typed("InvoiceDate", DATE_PATTERN, parsed_date(F.col("InvoiceDate")), "timestamp_ntz")
    price, bad_price = _typed("UnitPrice", PRICE_PATTERN, F.col("UnitPrice").try_cast("decimal(18,4)"), "decimal(18,4)")
    customer, bad_customer = _typed("CustomerID", CUSTOMER_PATTERN, number.try_cast("bigint"), "bigint")
    written = F.to_csv(F.struct(*FIELD_NAMES), {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    corrupt = F.coalesce("broken", F.when(bad_quantity | bad_date | bad_price | bad_customer, written))
    typed = {
        "invoice_no": F.col("InvoiceNo"), "stock_code": F.col("StockCode"), "description": F.col("Description"), "quantity": quantity,
        "invoice_date": date, "unit_price": price, "customer_id": customer, "country": F.col("Country"),
    }
    return fields.select(corrupt.alias("corrupt_record"), *(F.when(corrupt.isNull(), value).alias(name) for name, value in typed.items())).select(*typed, "corrupt_record")
