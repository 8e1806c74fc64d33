"""Movement of customers between RFM score segments from one month-end
snapshot to the next.

For every month m of the history and every customer whose first purchase
is in or before m, the snapshot at the end of m (the first instant of month
m+1) gives Recency (whole days since the last purchase so far), invoice
frequency so far and Monetary so far, and R, F and M scores cut on that
month's quartiles, as the RFM scores are. Each customer present at two
consecutive snapshots adds one transition (score at m, score at m+1).

Scale: the per-customer month rows are bounded by the months of history;
cumulative values are windows over one customer's months; the quartiles of
all months are found in the same few passes of batched selection; the cut
points form a table of one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions import elapsed_days
from tillroll.operators import order_stats
from tillroll.operators.cohorts import month_index, month_label
from tillroll.operators.rfm import rank_quartile_cuts
from tillroll.workspace import kept


def monthly_snapshots(clean: DataFrame) -> DataFrame:
    """(CustomerID, m, Recency, frequency_invoices, Monetary) at every month end."""
    lines = clean.where(F.col("CustomerID").isNotNull()).withColumn("m", month_index())
    first_of_invoice = lines.groupBy("CustomerID", "InvoiceNo").agg(F.min("m").alias("m"))
    new_invoices = first_of_invoice.groupBy("CustomerID", "m").agg(F.count("*").alias("new_invoices"))
    per_month = lines.groupBy("CustomerID", "m").agg(
        F.max("InvoiceDate").alias("last_in_month"), F.sum("Total_amount").alias("spent")
    )
    last_month = lines.agg(F.max("m")).scalar()
    spans = per_month.groupBy("CustomerID").agg(F.min("m").alias("first_m"))
    grid = spans.select("CustomerID", F.explode(F.sequence("first_m", last_month)).alias("m"))
    filled = grid.join(per_month, ["CustomerID", "m"], "left").join(new_invoices, ["CustomerID", "m"], "left")
    upto = Window.partitionBy("CustomerID").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    snap_time = F.make_timestamp_ntz(
        F.floor((F.col("m") + 1) / 12).cast("int"), ((F.col("m") + 1) % 12 + 1).cast("int"), F.lit(1),
        F.lit(0), F.lit(0), F.lit(0),
    )
    return filled.select(
        "CustomerID",
        "m",
        elapsed_days(F.max("last_in_month").over(upto), snap_time).alias("Recency"),
        F.coalesce(F.sum("new_invoices").over(upto), F.lit(0)).cast("bigint").alias("frequency_invoices"),
        F.coalesce(F.sum("spent").over(upto), F.lit(0)).cast("double").alias("Monetary"),
    )


def scored_snapshots(snaps: DataFrame) -> DataFrame:
    """Snapshots with R, F, M and RFM scores cut within each month (tied
    cut points merge: the first matching bin wins)."""
    spark = snaps.sparkSession
    sizes = {r["m"]: r["n"] for r in snaps.groupBy("m").agg(F.count("*").alias("n")).collect()}
    probs = [0.25, 0.5, 0.75]

    def quartiles(column):
        spots = {m: order_stats.percentile_positions(n, probs) for m, n in sizes.items()}
        requests = {m: (sorted({r for lo, hi, _ in s for r in (lo, hi)}), sizes[m]) for m, s in spots.items()}
        found = order_stats.select_by_group(snaps, "m", column, requests)
        out = {}
        for m, s in spots.items():
            out[m] = [
                float(found[(m, lo)].value) + (float(found[(m, hi)].value) - float(found[(m, lo)].value)) * frac
                if frac > 0 else float(found[(m, lo)].value)
                for lo, hi, frac in s
            ]
        return out

    r_cuts, m_cuts = quartiles("Recency"), quartiles("Monetary")
    cut_ranks = {m: rank_quartile_cuts(n) for m, n in sizes.items()}
    values = order_stats.select_by_group(
        snaps, "m", "frequency_invoices", {m: (sorted(set(c)), sizes[m]) for m, c in cut_ranks.items()}
    )
    # F ties: rank of each cut inside its value's ties, found per (month, cut).
    ties = [
        (m, i, values[(m, r)].value, r - values[(m, r)].below, values[(m, r)].ties)
        for m, cuts in cut_ranks.items()
        for i, r in enumerate(cuts)
    ]
    tie_table = F.broadcast(
        spark.createDataFrame([(m, i, v) for m, i, v, _, _ in ties], "m int, __cut int, frequency_invoices bigint")
    )
    tagged = snaps.join(tie_table, ["m", "frequency_invoices"]).withColumn(
        "__mc", (F.col("m").cast("bigint") * 4 + F.col("__cut"))
    )
    keys = order_stats.select_by_group(
        tagged, "__mc", "CustomerID", {m * 4 + i: ([t], n) for m, i, _, t, n in ties}
    )
    cut_rows = []
    for m in sizes:
        fpairs = [(v, keys[(m * 4 + i, t)].value) for mm, i, v, t, _ in ties if mm == m]
        cut_rows.append((m, *r_cuts[m], *m_cuts[m], *[x for pair in fpairs for x in pair]))
    schema = (
        "m int, r1 double, r2 double, r3 double, m1 double, m2 double, m3 double, "
        "fv1 bigint, fk1 bigint, fv2 bigint, fk2 bigint, fv3 bigint, fk3 bigint"
    )
    # One row per month of history: a bounded broadcast.
    cuts = F.broadcast(spark.createDataFrame(cut_rows, schema))
    joined = snaps.join(cuts, "m")
    rec, mon = F.col("Recency"), F.col("Monetary")
    r_score = F.when(rec <= F.col("r1"), 4).when(rec <= F.col("r2"), 3).when(rec <= F.col("r3"), 2).otherwise(1)
    m_score = F.when(mon <= F.col("m1"), 1).when(mon <= F.col("m2"), 2).when(mon <= F.col("m3"), 3).otherwise(4)
    f_score = F.lit(1)
    for i in (1, 2, 3):
        fv, fk = F.col(f"fv{i}"), F.col(f"fk{i}")
        after = (F.col("frequency_invoices") > fv) | ((F.col("frequency_invoices") == fv) & (F.col("CustomerID") > fk))
        f_score = f_score + after.cast("int")
    return joined.select("CustomerID", "m", (r_score + f_score + m_score).cast("int").alias("RFM_Score"))


def transitions(scored: DataFrame) -> DataFrame:
    """Customers moving from each score at month m to each score at m+1."""
    before = scored.select("CustomerID", F.col("m").alias("from_m"), F.col("RFM_Score").alias("from_score"))
    after = scored.select("CustomerID", (F.col("m") - 1).alias("from_m"), F.col("RFM_Score").alias("to_score"))
    moved = before.join(after, ["CustomerID", "from_m"])
    return (
        moved.groupBy("from_m", "from_score", "to_score")
        .agg(F.count("*").alias("customers"))
        .select(
            month_label(F.col("from_m")).alias("from_month"),
            month_label(F.col("from_m") + 1).alias("to_month"),
            F.col("from_score").cast("int"),
            F.col("to_score").cast("int"),
            "customers",
        )
        .orderBy("from_month", "from_score", "to_score")
    )


def segment_migration(clean: DataFrame) -> DataFrame:
    # The snapshots feed several selection passes: computed once.
    snaps = kept(monthly_snapshots(clean))
    return transitions(scored_snapshots(snaps))
