"""Approximate forms of the counting, quantile and top-k steps, for histories
too large to count exactly in one place.

* distinct counts: HyperLogLog++ (``approx_count_distinct``, 1% relative
  standard deviation);
* quantiles: Greenwald-Khanna (``percentile_approx``), rank error at most
  n / accuracy;
* most frequent values: a frequent-items sketch (``approx_top_k``), count error
  at most 3.5 N / capacity with bounded memory per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions import month_text

#: Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
#: GK accuracy: rank error of a quantile at most n / accuracy.
QUANTILE_ACCURACY = 100_000
#: Values that the frequent-items sketch tracks.
SUMMARY_CAPACITY = 10_000


def customers_by_month(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (
        clean.groupBy(month_text("InvoiceDate").alias("Month"))
        .agg(
            F.approx_count_distinct("CustomerID", rsd).alias("customers"),
            F.approx_count_distinct("InvoiceNo", rsd).alias("orders"),
        )
        .orderBy("Month")
    )


def quartiles(df: DataFrame, columns: list[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(measure, q1, q2, q3) per column, monotone by construction."""
    aggs = [
        F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(c) for c in columns
    ]
    wide = df.agg(*aggs)
    stacked = wide.unpivot([], columns, "measure", "q")
    return stacked.select(
        "measure",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("q2"),
        F.col("q")[2].alias("q3"),
    )


def line_quantiles(clean: DataFrame, columns: list[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """count, min, max exact; p25, p50, p75 estimated, per column."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs.append(
            F.struct(
                F.count(x).alias("count"),
                F.min(x).alias("min"),
                F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias("q"),
                F.max(x).alias("max"),
            ).alias(c)
        )
    stacked = clean.agg(*aggs).unpivot([], columns, "column", "s")
    return stacked.select(
        "column",
        F.col("s.count").cast("bigint").alias("count"),
        "s.min",
        F.col("s.q")[0].alias("p25"),
        F.col("s.q")[1].alias("p50"),
        F.col("s.q")[2].alias("p75"),
        "s.max",
    )


def top_values(df: DataFrame, column: str, n: int = 10, capacity: int = SUMMARY_CAPACITY) -> DataFrame:
    """Approximate n most frequent values of ``column`` with estimated counts.

    One pass with Spark's frequent-items sketch, which holds at most
    ``capacity`` values in each task; nulls don't count.
    """
    found = df.where(F.col(column).isNotNull()).agg(F.call_function("approx_top_k", F.col(column), F.lit(n), F.lit(capacity)).alias("top"))
    # At most n rows from here on.
    top = found.select(F.inline("top")).select(F.col("item").alias(column), F.col("count").cast("bigint").alias("lines"))
    rank = F.row_number().over(Window.orderBy(F.desc("lines"), F.asc(column))).cast("int")
    return top.select(rank.alias("rank"), column, "lines")
