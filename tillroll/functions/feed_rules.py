"""Validation and typing rules for the text feed of invoice lines.

A record is valid when every field can be typed exactly as an invoice line:

* InvoiceNo, StockCode: non-empty text;
* Quantity: blanks trimmed, an optional minus and digits, within int range;
* UnitPrice: an optional minus, digits, optionally a dot and one or two digits
  (no blanks, no comma decimals), within decimal(18,2);
* InvoiceDate: exactly ``yyyy-MM-dd HH:mm:ss`` naming an existing calendar
  time (February 30 or month 13 is invalid, never rolled over);
* CustomerID: empty (unknown), or digits optionally followed by ``.0``.

Checks are ordered; a record's reason is the first failing column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Column checks in the order a record is judged.
CHECK_ORDER = ["InvoiceNo", "StockCode", "Quantity", "UnitPrice", "InvoiceDate", "CustomerID"]

DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
QUANTITY_PATTERN = r"\A-?[0-9]+\z"
PRICE_PATTERN = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"
CUSTOMER_PATTERN = r"\A[0-9]+(\.0)?\z"


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def parse_date(text: str | Column = "InvoiceDate") -> Column:
    """Typed wall-clock time of a strict ``yyyy-MM-dd HH:mm:ss`` text, else null."""
    c = _col(text)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("timestamp_ntz"))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def typed_quantity(c: str | Column = "Quantity") -> Column:
    t = F.trim(_col(c))
    return F.when(t.rlike(QUANTITY_PATTERN), t.try_cast("int"))


def typed_price(c: str | Column = "UnitPrice") -> Column:
    c = _col(c)
    return F.when(c.rlike(PRICE_PATTERN), c.try_cast("decimal(18,2)"))


def typed_customer(c: str | Column = "CustomerID") -> Column:
    c = _col(c)
    digits = F.regexp_replace(c, r"\.0\z", "")
    return F.when(c.rlike(CUSTOMER_PATTERN), digits.try_cast("bigint"))


def checks() -> dict[str, Column]:
    """Per column, a boolean that is true when that field is valid."""
    return {
        "InvoiceNo": F.coalesce(F.length("InvoiceNo") > 0, F.lit(False)),
        "StockCode": F.coalesce(F.length("StockCode") > 0, F.lit(False)),
        "Quantity": typed_quantity(F.col("Quantity")).isNotNull(),
        "UnitPrice": typed_price(F.col("UnitPrice")).isNotNull(),
        "InvoiceDate": parse_date("InvoiceDate").isNotNull(),
        "CustomerID": _blank(F.col("CustomerID")) | typed_customer(F.col("CustomerID")).isNotNull(),
    }


def first_failure() -> Column:
    """Name of the first failing column, or null for a valid record."""
    ok = checks()
    expr = F.lit(None).cast("string")
    for name in reversed(CHECK_ORDER):
        expr = F.when(~ok[name], F.lit(name)).otherwise(expr)
    return expr


def typed_columns() -> list[Column]:
    """The invoice-line columns typed from the feed's text."""
    return [
        F.col("InvoiceNo"),
        F.col("StockCode"),
        F.when(~_blank(F.col("Description")), F.col("Description")).alias("Description"),
        typed_quantity(F.col("Quantity")).alias("Quantity"),
        parse_date("InvoiceDate").alias("InvoiceDate"),
        typed_price(F.col("UnitPrice")).alias("UnitPrice"),
        F.when(~_blank(F.col("CustomerID")), typed_customer(F.col("CustomerID"))).alias("CustomerID"),
        F.col("Country"),
    ]
