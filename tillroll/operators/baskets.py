"""Products bought on the same invoice."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import checkpoint_dir

#: Share of all invoices that must hold both products.
MIN_SUPPORT = 0.01


def bought_together(clean: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Ordered pairs of stock codes found together on enough invoices, with support, confidence and lift.

    A pair can only be frequent if both products are, so baskets shrink to
    frequent products before any pair is formed. Of those there are at most the
    mean basket size divided by ``min_support``, however many rows there are,
    which also bounds the pairs of the largest basket.
    """
    checkpoint_dir(clean.sparkSession)
    baskets = clean.select("InvoiceNo", "StockCode").distinct().checkpoint()
    n = baskets.agg(F.count_distinct("InvoiceNo")).first()[0]
    least = math.ceil(Fraction(str(min_support)) * n)  # exact, so that a pair at the threshold stays
    frequent = baskets.groupBy("StockCode").agg(F.count("*").alias("held_by")).where(F.col("held_by") >= least)
    kept = baskets.join(frequent, "StockCode")
    one = kept.select("InvoiceNo", F.struct("StockCode", "held_by").alias("a"))
    other = kept.select("InvoiceNo", F.struct("StockCode", "held_by").alias("b"))
    pairs = (
        one.join(other, "InvoiceNo")
        .where(F.col("a.StockCode") < F.col("b.StockCode"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("baskets"))
        .where(F.col("baskets") >= least)
    )
    both_ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    together = F.col("baskets").cast("double")
    return pairs.select("baskets", F.inline(both_ways)).select(
        F.col("a.StockCode").alias("stock_code"),
        F.col("b.StockCode").alias("other_code"),
        "baskets",
        (together / n).alias("support"),
        (together / F.col("a.held_by")).alias("confidence"),
        (together * n / (F.col("a.held_by").cast("double") * F.col("b.held_by"))).alias("lift"),
    )
