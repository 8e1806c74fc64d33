"""Expressions over invoice line columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Exact money type for sums of line amounts.
MONEY = "decimal(38,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_cancelled(invoice: str | Column = "InvoiceNo") -> Column:
    """True when the invoice number marks a cancellation: upper-case ``C`` first.

    Only the first character counts; ``c100`` or `` C100`` are not cancellations.
    """
    return _col(invoice).startswith("C")


def is_invoice_number(invoice: str | Column = "InvoiceNo") -> Column:
    """True when the text is ASCII digits only and fits a 64-bit integer."""
    c = _col(invoice)
    return c.rlike(r"\A[0-9]+\z") & c.try_cast("bigint").isNotNull()


def line_amount(price: str | Column = "UnitPrice", quantity: str | Column = "Quantity") -> Column:
    """UnitPrice x Quantity, exact: decimal(18,2) times int gives decimal(29,2)."""
    return _col(price) * _col(quantity)


def money(c: str | Column) -> Column:
    return _col(c).cast(MONEY)


def month_text(ts: str | Column = "InvoiceDate") -> Column:
    """Calendar month of a wall-clock time as ``yyyy-MM`` text."""
    return F.date_format(_col(ts), "yyyy-MM")


DAY_MICROS = 86_400_000_000


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (36 hours is 1 day),
    rounded down, on the wall clock: elapsed time, not a difference of
    calendar dates, and no session time zone enters."""
    diff = wall_clock_micros(end) - wall_clock_micros(start)
    return ((diff - F.pmod(diff, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)).cast("int")


def wall_clock_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 on the same wall clock.

    Built from the date and the time-of-day fields of a timestamp without
    time zone, so the session time zone (and its daylight saving shifts)
    never enters; order and differences are those of the wall clock.
    """
    c = _col(ts)
    days = F.unix_date(F.to_date(c)).cast("long")
    seconds = days * 86_400 + F.hour(c) * 3_600 + F.minute(c) * 60 + F.second(c)
    return seconds * 1_000_000 + F.date_format(c, "SSSSSS").cast("long")
