"""Revenue figures, trends and top lists over clean lines.

All sums of money stay exact (decimal) until the end. Distinct counts are
taken after pre-aggregating to the invoice level, so the expensive distinct
step sees one row per invoice rather than one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions import is_cancelled, line_amount, money, month_text


def _ranked_top(df: DataFrame, order: list, n: int) -> DataFrame:
    """Top ``n`` rows in ``order`` numbered 1..n; a top-k, never a full sort."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def kpis(clean: DataFrame) -> DataFrame:
    """total_revenue, distinct customers, distinct orders (invoices)."""
    per_invoice = clean.groupBy("InvoiceNo", "CustomerID").agg(F.sum("Total_amount").alias("amount"))
    return per_invoice.agg(
        money(F.coalesce(F.sum("amount"), F.lit(0))).alias("total_revenue"),
        F.count_distinct("CustomerID").alias("customers"),
        F.count_distinct("InvoiceNo").alias("orders"),
    )


def overview(clean: DataFrame) -> DataFrame:
    """records (clean lines) and distinct customers."""
    per_customer = clean.groupBy("CustomerID").count()
    return per_customer.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("records"),
        F.count("CustomerID").alias("customers"),
    )


def revenue_by_hour(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy(F.hour("InvoiceDate").cast("int").alias("Hour"))
        .agg(money(F.sum("Total_amount")).alias("Revenue"))
        .orderBy("Hour")
    )


def revenue_by_month(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy(month_text("InvoiceDate").alias("Month"))
        .agg(money(F.sum("Total_amount")).alias("Revenue"))
        .orderBy("Month")
    )


def units_by_product(clean: DataFrame) -> DataFrame:
    return clean.groupBy("Description").agg(F.sum("Quantity").cast("bigint").alias("Quantity"))


def spend_by_customer(clean: DataFrame) -> DataFrame:
    return clean.groupBy("CustomerID").agg(money(F.sum("Total_amount")).alias("Total_amount"))


def customers_by_country(clean: DataFrame) -> DataFrame:
    """Distinct customers and lines per country (a customer may count twice)."""
    pairs = clean.groupBy("Country", "CustomerID").count()
    return pairs.groupBy("Country").agg(
        F.count("CustomerID").alias("customers"), F.sum("count").cast("bigint").alias("lines")
    )


def top_products(units: DataFrame, n: int = 10) -> DataFrame:
    """Largest units first, ties by Description in code-point order."""
    return _ranked_top(units, [F.desc("Quantity"), F.asc("Description")], n).select(
        F.col("rank").cast("int"), "Description", "Quantity"
    )


def top_customers(spend: DataFrame, n: int = 10) -> DataFrame:
    return _ranked_top(spend, [F.desc("Total_amount"), F.asc("CustomerID")], n).select(
        F.col("rank").cast("int"), "CustomerID", "Total_amount"
    )


def country_revenue_by_month(clean: DataFrame) -> DataFrame:
    per_invoice = clean.groupBy(
        "Country", month_text("InvoiceDate").alias("Month"), "InvoiceNo", "CustomerID"
    ).agg(F.sum("Total_amount").alias("amount"))
    return per_invoice.groupBy("Country", "Month").agg(
        money(F.sum("amount")).alias("Revenue"),
        F.count_distinct("CustomerID").alias("customers"),
        F.count_distinct("InvoiceNo").alias("orders"),
    )


def top_products_by_month(clean: DataFrame, n: int = 3) -> DataFrame:
    """The n best sellers by units in each month.

    The window partitions by month over (month, description) totals: a
    partition holds one month's distinct descriptions, bounded by the catalogue.
    """
    units = clean.groupBy(month_text("InvoiceDate").alias("Month"), "Description").agg(
        F.sum("Quantity").cast("bigint").alias("Quantity")
    )
    w = Window.partitionBy("Month").orderBy(F.desc("Quantity"), F.asc("Description"))
    return (
        units.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("Month", F.col("rank").cast("int"), "Description", "Quantity")
    )


def cancellation_rate_by_month(distinct_lines: DataFrame) -> DataFrame:
    """Share of invoices cancelled per month and the value of cancelled lines.

    Input: raw lines with exact repeats kept once.
    """
    cancelled = is_cancelled("InvoiceNo")
    per_invoice = distinct_lines.groupBy(month_text("InvoiceDate").alias("Month"), "InvoiceNo").agg(
        F.sum(F.when(cancelled, line_amount())).alias("amount")
    )
    c = is_cancelled("InvoiceNo")
    out = per_invoice.groupBy("Month").agg(
        F.count_if(~c).alias("invoices"),
        F.count_if(c).alias("cancelled"),
        money(F.coalesce(F.sum("amount"), F.lit(0))).alias("cancelled_amount"),
    )
    return out.select(
        "Month",
        "invoices",
        "cancelled",
        (F.col("cancelled") / (F.col("invoices") + F.col("cancelled"))).cast("double").alias("cancel_rate"),
        "cancelled_amount",
    )
