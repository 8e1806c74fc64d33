"""Classification metrics over (actual, predicted[, score]) rows, per group.

All metrics follow exactly from the rows: confusion cells, accuracy, the
per-class report, and ROC-AUC with ties counted as one half. They work for
logged predictions of several models (group column ``model``) as well as for
a freshly scored test set (no group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _groups(group: str | None) -> list[str]:
    return [group] if group else []


def cells(df: DataFrame, group: str | None = "model") -> DataFrame:
    """tp, fp, fn, tn and n per group, in one aggregation pass."""
    a, p = F.col("actual"), F.col("predicted")
    aggs = [
        F.count_if((a == 1) & (p == 1)).alias("tp"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 0) & (p == 0)).alias("tn"),
        F.count("*").alias("n"),
    ]
    g = _groups(group)
    return df.groupBy(*g).agg(*aggs) if g else df.agg(*aggs)


def confusion(df: DataFrame, group: str | None = "model") -> DataFrame:
    """Four rows per group: every (actual, predicted) pair with its count."""
    c = cells(df, group)
    pairs = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("n")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("n")),
    )
    g = _groups(group)
    return c.select(*g, F.explode(pairs).alias("cell")).select(
        *g, "cell.actual", "cell.predicted", F.col("cell.n").cast("bigint").alias("n")
    )


def accuracy(df: DataFrame, group: str | None = "model") -> DataFrame:
    """rows and accuracy in percent per group."""
    c = cells(df, group)
    return c.select(
        *_groups(group),
        F.col("n").cast("bigint").alias("rows"),
        (F.lit(100.0) * (F.col("tp") + F.col("tn")) / F.col("n")).cast("double").alias("accuracy"),
    )


def _safe_div(a: F.Column, b: F.Column) -> F.Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)


def class_report(df: DataFrame, group: str | None = "model") -> DataFrame:
    """precision, recall, f1, support per class, accuracy, macro and weighted
    averages; any ratio with a zero denominator is 0."""
    c = cells(df, group)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    f1_1 = _safe_div(2 * p1 * r1, p1 + r1)
    f1_0 = _safe_div(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    acc = _safe_div(tp + tn, n)

    def row(label, precision, recall, f1, support):
        return F.struct(
            F.lit(label).alias("label"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("bigint").alias("support"),
        )

    def weighted(x0, x1):
        return _safe_div(x0 * s0 + x1 * s1, n)

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), n),
    )
    g = _groups(group)
    return c.select(*g, F.explode(rows).alias("r")).select(*g, "r.*")


def running_totals(df: DataFrame, group: list[str], order: str, value: str, out: str) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same group with a
    smaller ``order`` (an exclusive running sum), at any scale.

    A window over a whole group would put the group into one task. Instead the
    rows are range-partitioned on (group, order); every partition's totals
    (a table of partitions x groups, small) give each partition its starting
    offset, and the running sum inside a partition only looks at that
    partition. The partitioned rows are checkpointed so the partition ids
    used for offsets and sums are the same rows.
    """
    from tillroll.workspace import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*group, order).withColumn("pid", F.spark_partition_id()).checkpoint()
    gp = [*group, "pid"]
    totals = ranged.groupBy(*gp).agg(F.sum(value).alias("part_total"))
    before = Window.partitionBy(*group).orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*gp, F.coalesce(F.sum("part_total").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(*gp).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("local", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    # offsets has one row per (partition, group): bounded by the partition count.
    return (
        local.join(F.broadcast(offsets), gp)
        .withColumn(out, F.col("offset") + F.col("local"))
        .drop("pid", "offset", "local")
    )


def roc_auc(df: DataFrame, group: str | None = "model") -> DataFrame:
    """positives, negatives and ROC-AUC per group.

    AUC = share of (positive, negative) pairs where the positive scores
    higher, ties counting one half; null when a class is missing. Computed
    from per-score class counts and the number of negatives scoring below
    each score, so no pairs are ever formed.
    """
    g = _groups(group)
    keyed = df if g else df.withColumn("__all", F.lit(1))
    gk = g or ["__all"]
    per_score = keyed.groupBy(*gk, "score").agg(
        F.count_if(F.col("actual") == 1).alias("pos"), F.count_if(F.col("actual") == 0).alias("neg")
    )
    with_below = running_totals(per_score, gk, "score", "neg", "neg_below")
    contrib = F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)
    agg = with_below.groupBy(*gk).agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(contrib).alias("u"),
    )
    auc = F.when((F.col("positives") == 0) | (F.col("negatives") == 0), F.lit(None)).otherwise(
        F.col("u") / (F.col("positives").cast("double") * F.col("negatives"))
    )
    return agg.select(*g, "positives", "negatives", auc.cast("double").alias("roc_auc"))


def comparison(scored: DataFrame, group: str = "model") -> DataFrame:
    """Per model: test rows, accuracy, precision / recall / f1 of class 1, AUC."""
    c = cells(scored, group)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    base = c.select(
        group,
        n.cast("bigint").alias("test_customers"),
        _safe_div(tp + tn, n).alias("accuracy"),
        p1.alias("precision"),
        r1.alias("recall"),
        _safe_div(2 * p1 * r1, p1 + r1).alias("f1"),
    )
    auc = roc_auc(scored, group).select(group, "roc_auc")
    # Both sides have one row per model.
    return base.join(auc, group)
