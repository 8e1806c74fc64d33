"""Cleaning of raw invoice lines.

The order of the steps is part of the semantics: fill missing
descriptions with the mode, drop exact repeats, drop
rows with any null, drop cancellations, make invoice numbers numeric, add the
line amount. Filling before de-duplication matters: a row with a missing
description can become a copy of another row once filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import is_cancelled, is_invoice_number, line_amount
from tillroll.schemas import LINE_COLUMNS

#: Columns that cleaning doesn't change, time first.
TIME_ORDER = ("InvoiceDate", "InvoiceNo", "StockCode", "Quantity", "UnitPrice", "CustomerID", "Country")
#: Rows that a task puts together, about, and the least for which another task is worth while.
TASK_ROWS, LEAST_ROWS = 500_000, 50_000
#: A row with so many copies is merged before a shuffle; so many of them are expected in the sample that finds
#: it, and so many different rows are treated like that at most. The numbers don't change any result.
FREQUENT_COPIES, SAMPLED_COPIES, MOST_FREQUENT = 1_000_000, 100, 1000


def most_frequent(df: DataFrame, column: str) -> DataFrame:
    """One-row frame with the most frequent non-null value of ``column``.

    Repeats count; ties go to the smallest value in code-point order. The
    count runs as a partial + final hash aggregation, so one very frequent
    value costs nothing extra.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .orderBy(F.desc("count"), F.asc(column))
        .limit(1)
        .select(column)
    )


def fill_mode(df: DataFrame, column: str = "Description", mode: Column | None = None) -> DataFrame:
    """Replace nulls in ``column`` by its most frequent value.

    The mode enters as a scalar subquery: Spark computes it once and inlines
    the value, with no join. If the column has no value at all, nulls stay.
    ``mode`` may pass that subquery in, computed over another frame of the
    same rows (for instance one without observers attached).
    """
    if mode is None:
        mode = most_frequent(df, column).scalar()
    return df.withColumn(column, F.coalesce(F.col(column), mode))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (nulls equal to nulls).

    Copies are merged map-side before the shuffle, so a value repeated in a
    third of all rows shrinks to one row per task before it moves.
    """
    return df.dropDuplicates()


def counted_together(df: DataFrame, rows: int, order: Sequence[str] = TIME_ORDER, frequent: int = FREQUENT_COPIES) -> DataFrame:
    """``df``, which has so many rows, with a column ``copies``, in partitions that follow ``order``.

    Equal rows share a partition, so that de-duplicating or summing them needs no
    other shuffle. By default partitions also hold few months and can be written
    by month as they are. Unlike a map-side merge this takes no memory in the
    tasks that read the rows, of which well-compressed files give a task very
    many. Only rows with ``frequent`` copies or more, found in a sample, are merged
    where they are read, so that they don't meet in one task; all others have
    ``copies`` 1.
    """
    counted = df.withColumn("copies", F.lit(1).cast("long"))
    if rows >= frequent:
        key = F.xxhash64(*df.columns)
        drawn = df.sample(min(1.0, SAMPLED_COPIES / frequent), seed=7).groupBy(key.alias("key")).count()
        found = drawn.where(F.col("count") >= SAMPLED_COPIES // 2).orderBy(F.desc("count"), "key").limit(MOST_FREQUENT).collect()
        if found:
            often = key.isin([r["key"] for r in found])
            counted = counted.where(~often).unionByName(df.where(often).groupBy(*df.columns).agg(F.count("*").alias("copies")))
    return in_order(counted, rows, order)


def in_order(df: DataFrame, rows: int, order: Sequence[str] = TIME_ORDER) -> DataFrame:
    """``df``, which has so many rows, in partitions of bounded size that follow ``order``."""
    parts = max(rows // TASK_ROWS, min(df.sparkSession.sparkContext.defaultParallelism, rows // LEAST_ROWS)) + 1
    return df.repartitionByRange(parts, *order)


def drop_nulls(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (default: all).

    Empty or blank text is a value, not a null.
    """
    cols = columns or df.columns
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def drop_cancelled(df: DataFrame, column: str = "InvoiceNo") -> DataFrame:
    """Drop lines whose invoice number starts with upper-case ``C``.

    Only that first character counts; rows with a null invoice stay.
    """
    return df.where(~F.coalesce(is_cancelled(column), F.lit(False)))


def numeric_invoices(df: DataFrame, column: str = "InvoiceNo") -> DataFrame:
    """Rows whose invoice number is ASCII digits fitting 64 bits, as bigint."""
    return df.where(is_invoice_number(column)).withColumn(column, F.col(column).cast("bigint"))


def non_numeric_invoices(df: DataFrame, column: str = "InvoiceNo") -> DataFrame:
    """The rows :func:`numeric_invoices` sets aside, with the reason."""
    return df.where(~F.coalesce(is_invoice_number(column), F.lit(False))).withColumn(
        "reason", F.lit("InvoiceNo is not a number")
    )


def add_total(df: DataFrame) -> DataFrame:
    """Add ``Total_amount = UnitPrice * Quantity``, exact to the cent."""
    return df.withColumn("Total_amount", line_amount())


def complete_lines(df: DataFrame, mode: Column | None = None) -> DataFrame:
    """First three cleaning steps: mode fill, de-duplication, null removal."""
    filled = fill_mode(df.select(*LINE_COLUMNS), "Description", mode)
    return filled.transform(drop_duplicates).transform(drop_nulls)


def candidate_lines(df: DataFrame, mode: Column | None = None) -> DataFrame:
    """Steps one to four: complete, distinct, non-cancelled lines (text invoice)."""
    return complete_lines(df, mode).transform(drop_cancelled)


def clean(df: DataFrame, mode: Column | None = None) -> DataFrame:
    """The whole cleaning pipeline: raw lines in, clean lines out."""
    return candidate_lines(df, mode).transform(numeric_invoices).transform(add_total)
