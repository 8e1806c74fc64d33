"""What customers will spend, and what churn puts at risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import elapsed_days
from tillroll.operators import rfm
from tillroll.operators.churn import CHURN_DAYS
from tillroll.workspace import kept


def projected_spend(customers: DataFrame, clean: DataFrame, horizon: int = CHURN_DAYS) -> DataFrame:
    """Each customer's expected spend over the next ``horizon`` days.

    ``customers`` are RFM rows of the lines ``clean``. The mean invoice value is
    spent once per purchase cycle. The cycle leans towards the common interval
    for customers with few invoices, and is never shorter than the time since
    the last purchase. A cycle of no length gives a null projection.
    """
    span = clean.groupBy("CustomerID").agg(F.min("InvoiceDate").alias("first"), F.max("InvoiceDate").alias("last"))
    base = kept(
        customers.select("CustomerID", "Recency", "frequency_invoices", "Monetary")
        .join(span.select("CustomerID", elapsed_days("first", "last").alias("active_days")), "CustomerID")
    )
    interval = F.when(F.col("frequency_invoices") >= 2, F.col("active_days") / (F.col("frequency_invoices") - 1))
    common = base.agg(F.avg(interval)).first()[0]
    usual = F.lit(float(horizon if common is None else common))
    cycle = F.greatest((F.col("active_days") + usual) / F.col("frequency_invoices"), (F.col("Recency") - 1).cast("double"))
    spend = F.col("Monetary") / F.col("frequency_invoices") * horizon / F.nullif(F.col("cycle_days"), F.lit(0.0))
    return base.withColumn("cycle_days", cycle).withColumn("projected_spend", spend)


def cutoff_time(clean: DataFrame, days: int = CHURN_DAYS) -> Column:
    """The time ``days`` before the latest purchase, as a literal, so that it reaches the scans."""
    latest = clean.agg((F.max("InvoiceDate") - F.expr(f"INTERVAL '{days}' DAY")).cast("string")).first()[0]
    return F.lit(latest).cast("timestamp_ntz")


def before_cutoff(clean: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Customers as they stood ``days`` before the latest purchase, and whether they bought nothing since.

    Recency, Frequency (lines) and Monetary come from the lines up to the cutoff
    alone; ``Churned`` is 1 for customers without a later line. Who first bought
    after the cutoff has no row.
    """
    cutoff = cutoff_time(clean, days)
    back = clean.where(F.col("InvoiceDate") > cutoff).select("CustomerID").distinct().withColumn("back", F.lit(True))
    history = rfm.customer_rfm(clean.where(F.col("InvoiceDate") <= cutoff))
    return history.join(back, "CustomerID", "left").select(
        "CustomerID", "Recency", F.col("frequency_lines").alias("Frequency"), "Monetary", F.col("back").isNull().cast("int").alias("Churned")
    )
