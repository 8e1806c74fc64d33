"""Buying patterns that tell customers about to leave from those who stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions import elapsed_days, is_cancelled
from tillroll.operators import lifetime, metrics
from tillroll.operators.churn import CHURN_DAYS
from tillroll.workspace import checkpoint_dir

SIGNS = ("Recency", "frequency_lines", "frequency_invoices", "Monetary", "products", "active_days", "recent_invoices", "cancellations")
#: Invoices count as recent for so many days before the cutoff.
RECENT_DAYS = 90


def customer_signs(clean: DataFrame, complete: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """``SIGNS`` of each customer as known ``days`` before the latest purchase, and ``Churned`` by what came after.

    ``complete`` are the lines with cancelled ones still among them.
    """
    cutoff = lifetime.cutoff_time(clean, days)
    recent = F.col("InvoiceDate") > cutoff - F.expr(f"INTERVAL '{RECENT_DAYS}' DAY")
    habits = clean.where(F.col("InvoiceDate") <= cutoff).groupBy("CustomerID").agg(
        F.count_distinct("InvoiceNo").alias("frequency_invoices"),
        F.count_distinct("StockCode").alias("products"),
        elapsed_days(F.min("InvoiceDate"), F.max("InvoiceDate")).alias("active_days"),
        F.count_distinct(F.when(recent, F.col("InvoiceNo"))).alias("recent_invoices"),
    )
    cancelled = complete.where(is_cancelled("InvoiceNo") & (F.col("InvoiceDate") <= cutoff)).groupBy("CustomerID").agg(F.count_distinct("InvoiceNo").alias("cancellations"))
    known = lifetime.before_cutoff(clean, days).withColumnRenamed("Frequency", "frequency_lines")
    return known.join(habits, "CustomerID").join(cancelled, "CustomerID", "left").fillna(0, ["cancellations"]).select("CustomerID", "Churned", *SIGNS)


def ranked_signs(customers: DataFrame) -> DataFrame:
    """A row for each sign: its mean on both sides, and how well it alone tells them apart.

    ``auc`` is the share of pairs of a churned and an active customer in which the
    churned one has the higher value, equal ones counting half. The sign furthest
    from one half comes first.
    """
    checkpoint_dir(customers.sparkSession)
    customers = customers.checkpoint()
    mean = lambda sign, side: F.avg(F.when(F.col("Churned") == side, F.col(sign).cast("double")))
    means = F.array(*(F.struct(F.lit(s).alias("sign"), mean(s, 1).alias("mean_churned"), mean(s, 0).alias("mean_active")) for s in SIGNS))
    values = customers.select(F.col("Churned").alias("actual"), *(F.col(s).cast("double").alias(s) for s in SIGNS))
    apart = metrics.roc_auc(values.unpivot(["actual"], list(SIGNS), "sign", "score"), "sign")
    # As a whole number of half pairs, so that equally good signs tie exactly.
    strength = F.round(F.abs(2 * F.col("roc_auc") - 1) * F.col("positives") * F.col("negatives"))
    # Eight rows: the unpartitioned window is bounded.
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last(strength), "sign"))
    return customers.agg(means.alias("means")).select(F.inline("means")).join(apart, "sign", "left").select(rank.alias("rank"), "sign", "mean_churned", "mean_active", F.col("roc_auc").alias("auc"))
