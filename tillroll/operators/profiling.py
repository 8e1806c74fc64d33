"""Profiles of a lines table: nulls, repeats, types, summaries, previews.

Every profile is one aggregation pass (plus one shuffle where repeats must be
found); results are a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions import is_cancelled, is_invoice_number, wall_clock_micros
from tillroll.operators import order_stats
from tillroll.workspace import checkpoint_dir


def null_counts(df: DataFrame) -> DataFrame:
    """(column, nulls): number of null rows per column, in table order."""
    cols = df.columns
    wide = df.select(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])
    stacked = wide.unpivot([], cols, "column", "nulls")
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column"))
    return stacked.orderBy(order)


def duplicate_count(df: DataFrame) -> DataFrame:
    """(duplicates): rows minus distinct rows, all columns, nulls equal."""
    groups = df.groupBy(*df.columns).count()
    return groups.agg((F.sum("count") - F.count("*")).cast("bigint").alias("duplicates")).select(
        F.coalesce("duplicates", F.lit(0)).cast("bigint").alias("duplicates")
    )


def schema_info(df: DataFrame, table: str) -> DataFrame:
    """(table, column, position, data_type, non_null) for every column."""
    cols = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wide = df.select(*[F.count(F.col(c)).cast("bigint").alias(c) for c in cols])
    stacked = wide.unpivot([], cols, "column", "non_null")
    position = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column")).cast("int")
    type_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c]))])
    return stacked.select(
        F.lit(table).alias("table"),
        "column",
        position.alias("position"),
        type_map[F.col("column")].alias("data_type"),
        "non_null",
    )


def describe(df: DataFrame, columns: list[str], with_std: bool = True) -> DataFrame:
    """count, mean, std (n-1), min, p25/p50/p75 (linear interpolation), max.

    Percentiles are exact, found by distributed selection rather than by
    holding every distinct value in one task (see :mod:`order_stats`). The
    summary and the selection make several passes, so the projected columns
    are checkpointed once: an expensive input (de-duplicated lines, say) is
    computed a single time.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    data = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).checkpoint()
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"{c}__count"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__std"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    row = data.agg(*aggs).first()
    probs = [0.25, 0.5, 0.75]
    wanted = [order_stats.percentile_request(c, probs, int(row[f"{c}__count"])) for c in columns]
    order_stats.select(data, wanted)
    rows = []
    for c, w in zip(columns, wanted):
        qs = order_stats.interpolate(w, probs)
        rows.append(
            (
                c,
                int(row[f"{c}__count"]),
                row[f"{c}__mean"],
                row[f"{c}__std"],
                row[f"{c}__min"],
                qs[0],
                qs[1],
                qs[2],
                row[f"{c}__max"],
            )
        )
    schema = (
        "column string, count bigint, mean double, std double, min double, "
        "p25 double, p50 double, p75 double, max double"
    )
    out = spark.createDataFrame(rows, schema)
    return out if with_std else out.drop("std")


def seconds_since_epoch(ts: str) -> F.Column:
    """Wall-clock seconds from 1970-01-01 00:00:00, no time zone involved."""
    return wall_clock_micros(ts) / 1e6


def preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """First ``n`` rows in the stated order (ascending, nulls first), numbered.

    Runs as a top-k (TakeOrderedAndProject): every task keeps ``n`` rows.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    top = df.orderBy(*keys).limit(n)
    # The window sees at most n rows, so its single partition is bounded.
    ranked = top.withColumn("row_number", F.row_number().over(Window.orderBy(*keys)))
    return ranked.select("row_number", *df.columns)


def quality_counts(df: DataFrame) -> DataFrame:
    """One row of data-quality counts over raw lines (see line_quality_report).

    Rows are first grouped on all columns (copies merged map-side), carrying
    their multiplicity, so repeats and every per-row count come from one
    shuffle.
    """
    groups = df.groupBy(*df.columns).count()
    n = F.col("count")
    cancelled = F.coalesce(is_cancelled("InvoiceNo"), F.lit(False))
    numeric = F.coalesce(F.col("InvoiceNo").rlike(r"^[0-9]+\z"), F.lit(False))  # whatever its length
    return groups.agg(
        F.sum(n).cast("bigint").alias("rows"),
        F.sum(F.when(F.col("Description").isNull(), n).otherwise(0)).cast("bigint").alias("null_description"),
        F.sum(F.when(F.col("CustomerID").isNull(), n).otherwise(0)).cast("bigint").alias("null_customer"),
        (F.sum(n) - F.count("*")).cast("bigint").alias("duplicates"),
        F.sum(F.when(cancelled, n).otherwise(0)).cast("bigint").alias("cancelled"),
        F.sum(F.when(~cancelled & ~numeric, n).otherwise(0)).cast("bigint").alias("non_numeric_invoice"),
        F.sum(F.when(F.col("Quantity") < 0, n).otherwise(0)).cast("bigint").alias("negative_quantity"),
        F.sum(F.when(F.col("UnitPrice") == 0, n).otherwise(0)).cast("bigint").alias("zero_price"),
        F.min("InvoiceDate").alias("min_date"),
        F.max("InvoiceDate").alias("max_date"),
    ).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (
            "rows", "null_description", "null_customer", "duplicates", "cancelled",
            "non_numeric_invoice", "negative_quantity", "zero_price")],
        "min_date",
        "max_date",
    )


def stage_counts(raw: DataFrame) -> DataFrame:
    """(step, stage, rows) after each cleaning step, from one shuffle.

    Rows are grouped on all columns after the mode fill; each group carries
    its multiplicity, so the raw count is the sum of multiplicities and the
    de-duplicated count is the number of groups.
    """
    from tillroll.operators.cleaning import fill_mode
    from tillroll.schemas import LINE_COLUMNS

    filled = raw.select(*LINE_COLUMNS).transform(fill_mode)
    groups = filled.groupBy(*LINE_COLUMNS).count()
    complete = F.lit(True)
    for c in LINE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    kept = complete & ~is_cancelled("InvoiceNo")
    numeric = kept & is_invoice_number("InvoiceNo")
    wide = groups.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("read"),
        F.count("*").cast("bigint").alias("deduplicated"),
        F.count_if(complete).cast("bigint").alias("complete"),
        F.count_if(kept).cast("bigint").alias("not_cancelled"),
        F.count_if(numeric).cast("bigint").alias("numeric_invoice"),
    )
    stages = ["read", "deduplicated", "complete", "not_cancelled", "numeric_invoice"]
    stacked = wide.unpivot([], stages, "stage", "rows")
    step = F.array_position(F.array(*[F.lit(s) for s in stages]), F.col("stage")).cast("int")
    return stacked.select(step.alias("step"), "stage", "rows").orderBy("step")
