"""The partner feed: Latin-1 delimited lines, typed and validated.

Every step is a column expression (decode, split, checks, casts), so parsing
is a narrow map over the lines that runs in whole-stage code generation;
valid rows and quarantined lines come from the same scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlab.sources.tables import INVOICE_COLUMNS

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
N_FIELDS = 8
FIELD_NAMES = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]

# Validation patterns of the feed's text fields.
QUANTITY_PATTERN = r"^[+-]?[0-9]+$"
DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"
PRICE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]{0,4}|\.[0-9]{1,4})$"
CUSTOMER_PATTERN = r"^([0-9]+)(\.0)?$"

REASONS = ("field_count", "bad_quantity", "bad_date", "bad_price", "bad_customer")


def decoded_text(raw: Column) -> Column:
    """Latin-1 decode, without one trailing carriage return."""
    return F.regexp_replace(F.decode(raw, "ISO-8859-1"), r"\r\z", "")


#: A delimiter and its field: text outside quotes, and quoted segments; a quote left open runs to the end.
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+(?:"|\z))*+)'


def split_fields(text: Column) -> Column:
    """The fields between delimiters that stand outside double-quoted segments."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), F.lit(1))


def field_count(text: Column) -> Column:
    return F.size(split_fields(text))


def unquoted(field: Column) -> Column:
    """A field's text: one wholly in quotes loses them, and its doubled quotes become single; empty ones are null."""
    inner = F.replace(F.regexp_replace(field, r'(?s)^"(.*)"$', "$1"), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(field.rlike(r'(?s)^"(?:[^"]|"")*"$'), inner).otherwise(field), F.lit(""))


def parsed_date(field: Column) -> Column:
    parts = [F.regexp_extract(field, DATE_PATTERN, i).try_cast("int") for i in range(1, 6)]
    month, day, year, hour, minute = parts
    return F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))


def parse_lines(lines: DataFrame) -> DataFrame:
    """All feed lines with their text, skip flag, typed fields and first failing check.

    Lines are few bytes but much work, so they are dealt out to all cores
    instead of being parsed by the few tasks that their files fill.
    """
    text = decoded_text(F.col("raw"))
    spread = lines.repartition(2 * lines.sparkSession.sparkContext.defaultParallelism, "file_name", "line_no")
    staged = spread.select("file_name", "line_no", text.alias("text"))
    staged = staged.select(
        "*",
        ((F.col("text") == "") | (F.col("text") == HEADER)).alias("skipped"),
        split_fields(F.col("text")).alias("fields"),
    )
    staged = staged.select("file_name", "line_no", "text", "skipped", F.size("fields").alias("n_fields"), F.struct(*(unquoted(F.get("fields", F.lit(i))).alias(f"f{i}") for i in range(N_FIELDS))).alias("p"))
    q, d, pr, c = (F.col(f"p.f{i}") for i in (3, 4, 5, 6))
    qty = F.when(q.isNull(), F.lit(None).cast("int")).otherwise(F.expr("try_cast(p.f3 AS INT)"))
    ts = parsed_date(d)
    price = F.when(pr.isNull(), F.lit(None).cast("decimal(18,4)")).otherwise(F.expr("try_cast(p.f5 AS DECIMAL(18,4))"))
    cust = F.when(c.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.expr(f"try_cast(regexp_extract(p.f6, '{CUSTOMER_PATTERN}', 1) AS BIGINT)")
    )
    q_ok = q.isNull() | (q.rlike(QUANTITY_PATTERN) & qty.isNotNull())
    d_ok = d.isNotNull() & d.rlike(DATE_PATTERN) & ts.isNotNull()
    p_ok = pr.isNull() | (pr.rlike(PRICE_PATTERN) & price.isNotNull())
    c_ok = c.isNull() | (c.rlike(CUSTOMER_PATTERN) & cust.isNotNull())
    reason = (
        F.when(F.col("skipped"), F.lit(None))
        .when(F.col("n_fields") != N_FIELDS, F.lit("field_count"))
        .when(~q_ok, F.lit("bad_quantity"))
        .when(~d_ok, F.lit("bad_date"))
        .when(~p_ok, F.lit("bad_price"))
        .when(~c_ok, F.lit("bad_customer"))
    )
    return staged.select(
        "file_name",
        "line_no",
        "text",
        "skipped",
        reason.alias("reason"),
        F.col("p.f0").alias("invoice_no"),
        F.col("p.f1").alias("stock_code"),
        F.col("p.f2").alias("description"),
        qty.alias("quantity"),
        ts.alias("invoice_date"),
        price.alias("unit_price"),
        cust.alias("customer_id"),
        F.col("p.f7").alias("country"),
    )


def typed_rows(parsed: DataFrame) -> DataFrame:
    """Valid lines as typed invoice lines keyed by (file_name, line_no)."""
    return parsed.where(~F.col("skipped") & F.col("reason").isNull()).select("file_name", "line_no", *INVOICE_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Non-empty, non-header lines that fail a check, with the first failing check."""
    return parsed.where(~F.col("skipped") & F.col("reason").isNotNull()).select("file_name", "line_no", "text", "reason")


def ingest(lines: DataFrame, target_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write typed rows and quarantined lines as tables and return both read back.

    Both outputs come from one pass: a single write partitioned by outcome
    ('typed' / 'quarantine'), whose two folders are then the two tables.
    """
    spark = lines.sparkSession
    parsed = parse_lines(lines)
    outcome = F.when(F.col("reason").isNull(), F.lit("typed")).otherwise(F.lit("quarantine"))
    both = parsed.where(~F.col("skipped")).select(
        "file_name", "line_no", "text", "reason", *INVOICE_COLUMNS, outcome.alias("outcome")
    )
    staging = f"{target_path.rstrip('/')}_parsed"
    both.write.mode("overwrite").partitionBy("outcome").parquet(staging)
    parsed_back = spark.read.parquet(staging)
    typed = parsed_back.where(F.col("outcome") == "typed").select("file_name", "line_no", *INVOICE_COLUMNS)
    bad = parsed_back.where(F.col("outcome") == "quarantine").select("file_name", "line_no", "text", "reason")
    typed.write.mode("overwrite").parquet(target_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(target_path), spark.read.parquet(quarantine_path)
