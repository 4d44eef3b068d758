"""The cleaning rules as column expressions.

A line counts as a purchase by an identified customer when, in this order:

1. it has a customer_id;
2. its invoice_no does not start with an upper-case ``C`` (a null invoice
   number or a lower-case ``c`` passes);
3. quantity and unit_price are both present and above zero.

Rows failing a rule are charged to the first rule they fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_CUSTOMER = "no_customer"
CANCELLATION = "cancellation"
NON_POSITIVE = "non_positive"


def has_customer(customer_col: str = "customer_id") -> Column:
    return F.col(customer_col).isNotNull()


def not_cancellation(invoice_col: str = "invoice_no") -> Column:
    # startswith on a null invoice is null; a null invoice number is kept.
    return ~F.coalesce(F.col(invoice_col).startswith("C"), F.lit(False))


def positive(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.coalesce(F.col(c) > 0, F.lit(False))
    return cond


def is_clean(
    customer_col: str = "customer_id",
    invoice_col: str = "invoice_no",
    quantity_col: str = "quantity",
    price_col: str = "unit_price",
) -> Column:
    """Filter for purchases; plain comparisons, so that all of it is pushed into the scan."""
    invoice = F.col(invoice_col)
    return has_customer(customer_col) & (invoice.isNull() | ~invoice.startswith("C")) & (F.col(quantity_col) > 0) & (F.col(price_col) > 0)


def drop_reason(
    customer_col: str = "customer_id",
    invoice_col: str = "invoice_no",
    quantity_col: str = "quantity",
    price_col: str = "unit_price",
) -> Column:
    """Name of the first rule a row fails, or null for a clean row."""
    return (
        F.when(~has_customer(customer_col), F.lit(NO_CUSTOMER))
        .when(~not_cancellation(invoice_col), F.lit(CANCELLATION))
        .when(~positive(quantity_col, price_col), F.lit(NON_POSITIVE))
    )


def line_total(quantity_col: str = "quantity", price_col: str = "unit_price") -> Column:
    """Exact line total: INT x DECIMAL(18,4) gives DECIMAL(29,4)."""
    return F.col(quantity_col) * F.col(price_col)


def month_of(ts_col: str | Column = "invoice_date") -> Column:
    return F.date_format(ts_col, "yyyy-MM")
