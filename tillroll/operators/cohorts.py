"""Monthly cohorts: customers grouped by the month of their first purchase,
followed month by month.

Each customer's set of active months is gathered in one shuffle keyed by
customer (merged map-side); the set is bounded by the number of months in
the history however many lines the customer has, so a very large customer
costs no more than a small one. The first month of the set is the cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def month_index(ts: str = "InvoiceDate") -> F.Column:
    return (F.year(ts) * 12 + F.month(ts) - 1).cast("int")


def month_label(index: F.Column) -> F.Column:
    year = F.floor(index / 12).cast("int")
    month = (index - year * 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)


def retention(clean: DataFrame) -> DataFrame:
    """cohort_month, month_offset, customers active, cohort size, retention."""
    months = (
        clean.where(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(F.collect_set(month_index()).alias("months"))
    )
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("m"))
    counts = active.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("month_offset")).agg(
        F.count("*").alias("customers")
    )
    # One row per (cohort, offset): a small table, partitioned by cohort.
    size = F.max(F.when(F.col("month_offset") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return (
        counts.withColumn("cohort_customers", size)
        .select(
            month_label(F.col("cohort")).alias("cohort_month"),
            F.col("month_offset").cast("int"),
            "customers",
            "cohort_customers",
            (F.col("customers") / F.col("cohort_customers")).cast("double").alias("retention"),
        )
        .orderBy("cohort_month", "month_offset")
    )


def purchase_intervals(clean: DataFrame) -> DataFrame:
    """Distribution of whole days between a customer's consecutive invoices.

    Invoices are the distinct (customer, invoice, time) of the clean lines,
    ordered by time then invoice number; each invoice after a customer's
    first gives one interval, in whole elapsed 24-hour periods.
    """
    from tillroll.functions import elapsed_days
    from tillroll.operators.sequences import with_previous

    invoices = clean.where(F.col("CustomerID").isNotNull()).select("CustomerID", "InvoiceNo", "InvoiceDate").distinct()
    paired = with_previous(invoices, "CustomerID", ["InvoiceDate", "InvoiceNo"], ["InvoiceDate"])
    gaps = paired.where(F.col("prev_InvoiceDate").isNotNull()).select(
        elapsed_days("prev_InvoiceDate", "InvoiceDate").alias("interval_days"), "CustomerID"
    )
    return (
        gaps.groupBy("interval_days")
        .agg(F.count("*").alias("intervals"), F.count_distinct("CustomerID").alias("customers"))
        .orderBy("interval_days")
    )
