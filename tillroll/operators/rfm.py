"""Recency, frequency and monetary value per customer, and their scores.

Recency counts whole 24-hour periods from a customer's last purchase to the
snapshot (the latest purchase of all plus one day), so it is at least 1.
Frequency exists in two forms used side by side: lines (the churn model's
Frequency) and distinct invoices (the Frequency that RFM scores use).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import elapsed_days
from tillroll.operators import order_stats
from tillroll.operators.sales import _ranked_top


def customer_rfm(clean: DataFrame) -> DataFrame:
    """One row per customer: Recency, frequency_lines, frequency_invoices, Monetary.

    One aggregation over the lines. The distinct invoice count is planned by
    Spark as a shuffle on (customer, invoice) first, so a customer with a
    tenth of all lines is spread over many tasks. The snapshot is a scalar
    subquery: the latest purchase of all plus one day.
    """
    per_customer = (
        clean.where(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(
            F.max("InvoiceDate").alias("last_purchase"),
            F.count("InvoiceDate").alias("frequency_lines"),
            F.count_distinct("InvoiceNo").alias("frequency_invoices"),
            F.sum("Total_amount").cast("double").alias("Monetary"),
        )
    )
    # A one-column scan with a partial max; no second pass over the groups.
    snapshot = snapshot_of(clean.where(F.col("CustomerID").isNotNull()), "InvoiceDate").scalar()
    return per_customer.select(
        "CustomerID",
        elapsed_days("last_purchase", snapshot).alias("Recency"),
        "frequency_lines",
        "frequency_invoices",
        F.coalesce("Monetary", F.lit(0.0)).alias("Monetary"),
    )


def snapshot_of(df: DataFrame, column: str = "InvoiceDate") -> DataFrame:
    """One row: the latest ``column`` plus exactly 24 hours, as ``snapshot``."""
    return df.agg((F.max(column) + F.expr("INTERVAL '1' DAY")).alias("snapshot"))


class EdgesNotUnique(ValueError):
    """Two quartile edges coincide, so four value bins cannot be formed."""


def value_cut_points(rfm: DataFrame, column: str, n: int, on_ties: str = "error") -> list[float]:
    """[min, q1, q2, q3, max] of ``column`` (exact, linear interpolation).

    ``on_ties="error"`` fails when two edges coincide, as a quantile cut into
    four bins must; ``"merge"`` keeps them and lets the first bin win.
    """
    return value_cut_points_of(rfm, [column], n, on_ties)[column]


def value_cut_points_of(
    rfm: DataFrame, columns: list[str], n: int, on_ties: str = "error", extremes=None
) -> dict[str, list[float]]:
    """Quartile edges of several columns from one batched selection.

    ``extremes`` may carry the columns' min and max (``<col>__lo`` and
    ``<col>__hi``) when they are already known."""
    if extremes is None:
        extremes = rfm.agg(*_extreme_aggs(columns)).first()
    mm = extremes
    probs = [0.25, 0.5, 0.75]
    wanted = [order_stats.percentile_request(c, probs, n) for c in columns]
    order_stats.select(rfm, wanted)
    out = {}
    for c, w in zip(columns, wanted):
        edges = [mm[f"{c}__lo"], *order_stats.interpolate(w, probs), mm[f"{c}__hi"]]
        if on_ties == "error" and len(set(edges)) < len(edges):
            raise EdgesNotUnique(f"quartile edges of {c} are not unique: {edges}")
        out[c] = edges
    return out


def _extreme_aggs(columns: list[str]) -> list:
    aggs = []
    for c in columns:
        aggs += [F.min(c).cast("double").alias(f"{c}__lo"), F.max(c).cast("double").alias(f"{c}__hi")]
    return aggs


def value_score(column: str, edges: list[float], labels: list[int]) -> F.Column:
    """Bin by right-closed quartile intervals, the lowest also holding min."""
    q1, q2, q3 = edges[1], edges[2], edges[3]
    c = F.col(column)
    return (
        F.when(c <= F.lit(q1), labels[0])
        .when(c <= F.lit(q2), labels[1])
        .when(c <= F.lit(q3), labels[2])
        .otherwise(labels[3])
    ).cast("int")


def rank_quartile_cuts(n: int) -> list[int]:
    """Largest rank in each of the first three quartiles of ranks 1..n:
    the rank r is in quartile k when r <= 1 + k(n-1)/4."""
    return [1 + (k * (n - 1)) // 4 for k in (1, 2, 3)]


def rank_score(rfm: DataFrame, value: str, key: str, n: int) -> F.Column:
    """Quartile of each row's rank in (value, key) order, 1..4.

    Equivalent to numbering all rows with a global row_number and cutting the
    numbers into quartiles, but never puts all rows into one task: only the
    three rows that end a quartile are located (see order_stats).
    """
    cuts = rank_quartile_cuts(n)
    points = order_stats.rank_cut_points(rfm, value, key, cuts, n)
    score = F.lit(1)
    for v, k in points:
        after = (F.col(value) > F.lit(v)) | ((F.col(value) == F.lit(v)) & (F.col(key) > F.lit(k)))
        score = score + after.cast("int")
    return score.cast("int")


def score(rfm: DataFrame, on_ties: str = "error", cut_points=None) -> DataFrame:
    """Add R_Score, F_Score, M_Score (1..4) and RFM_Score (3..12).

    R and M are cut on value quartiles (equal values share a score; recent
    customers score high on R); F on the rank of frequency_invoices with
    ties in CustomerID order. ``cut_points`` may supply (recency_edges,
    monetary_edges) computed elsewhere, e.g. approximately.
    """
    base = rfm.select("CustomerID", "Recency", "frequency_invoices", "Monetary")
    # Row count and the R and M extremes in one pass.
    head = base.agg(F.count("*").alias("__n"), *_extreme_aggs(["Recency", "Monetary"])).first()
    n = head["__n"]
    cols = ["CustomerID", "Recency", "frequency_invoices", "Monetary"]
    if n == 0:
        return base.select(
            *cols,
            *[F.lit(None).cast("int").alias(c) for c in ("R_Score", "F_Score", "M_Score", "RFM_Score")],
        )
    if cut_points is None:
        edges = value_cut_points_of(base, ["Recency", "Monetary"], n, on_ties, head)
        r_edges, m_edges = edges["Recency"], edges["Monetary"]
    else:
        r_edges, m_edges = cut_points
    scored = base.select(
        *cols,
        value_score("Recency", r_edges, [4, 3, 2, 1]).alias("R_Score"),
        rank_score(base, "frequency_invoices", "CustomerID", n).alias("F_Score"),
        value_score("Monetary", m_edges, [1, 2, 3, 4]).alias("M_Score"),
    )
    return scored.withColumn("RFM_Score", (F.col("R_Score") + F.col("F_Score") + F.col("M_Score")).cast("int"))


def summary(rfm: DataFrame) -> DataFrame:
    return rfm.agg(
        F.count("*").alias("customers"),
        F.avg("Recency").alias("avg_recency"),
        F.avg("frequency_invoices").alias("avg_frequency"),
        F.avg("Monetary").alias("avg_monetary"),
    )


def score_histogram(scored: DataFrame, low: int = 3, high: int = 12) -> DataFrame:
    """Customers at every score low..high, zeros included, from one pass."""
    scores = list(range(low, high + 1))
    wide = scored.agg(*[F.count_if(F.col("RFM_Score") == s).alias(str(s)) for s in scores])
    stacked = wide.unpivot([], [str(s) for s in scores], "RFM_Score", "customers")
    return stacked.select(F.col("RFM_Score").cast("int"), F.col("customers").cast("bigint")).orderBy("RFM_Score")


def segments(scored: DataFrame) -> DataFrame:
    """Segment = RFM_Score: size and mean Recency, Frequency, Monetary."""
    return (
        scored.groupBy("RFM_Score")
        .agg(
            F.count("*").alias("customers"),
            F.avg("Recency").alias("avg_recency"),
            F.avg("frequency_invoices").alias("avg_frequency"),
            F.avg("Monetary").alias("avg_monetary"),
        )
        .orderBy("RFM_Score")
    )


def segment_churn_risk(scored: DataFrame, days: int = 180) -> DataFrame:
    return (
        scored.groupBy("RFM_Score")
        .agg(F.count("*").alias("customers"), F.count_if(F.col("Recency") > days).alias("churned"))
        .withColumn("churn_rate", (F.col("churned") / F.col("customers")).cast("double"))
        .orderBy("RFM_Score")
    )


def top_by_score(scored: DataFrame, n: int = 10) -> DataFrame:
    cols = [c for c in scored.columns]
    return _ranked_top(scored, [F.desc("RFM_Score"), F.asc("CustomerID")], n).select(
        F.col("rank").cast("int"), *cols
    )
