"""Streaming merge of feed lines keyed by line_id, and views over it.

State holds, per line_id, the valid record with the latest arrival (a max_by,
commutative, so micro-batch boundaries and replays do not change it). Each
micro-batch appends the lines whose latest record changed to an upsert log
(one folder per epoch, rewritten if the epoch is re-run). The current table
is the latest entry per line_id over the log: the same rows the batch merge
gives. ``compact`` reduces the log so far, so that reads only merge what came
since. The reports below read that table; a correction thus moves a line's
amount and never adds to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillroll import schemas
from tillroll.functions import elapsed_days, is_cancelled, is_invoice_number, line_amount, money, month_text
from tillroll.operators import feed
from tillroll.sources import latest_stage, write_stage
from tillroll.streaming.io import epoch_writer, read_epochs

REST = [c for c in schemas.FEED_LINE_COLUMNS if c != "line_id"]


def latest_records(source: DataFrame, delay: str | None = None) -> DataFrame:
    """The latest valid record per line_id, from streaming state.

    With a ``delay`` state is bounded: records that arrive longer than that
    after the newest sale seen are dropped, and lines of the days before are no
    longer held. Replays and corrections within the delay still count once.
    """
    valid, keys = feed.valid_lines(source), ["line_id"]
    if delay:
        valid = valid.withColumn("sold_at", F.col("InvoiceDate").cast("timestamp")).withWatermark("sold_at", delay)
        keys.append(F.window("sold_at", "1 day"))
    return valid.groupBy(*keys).agg(F.max_by(F.struct(*REST), F.struct("arrived_at", "batch_id")).alias("r"))


def _flatten(batch: DataFrame) -> DataFrame:
    return batch.select("line_id", *[F.col(f"r.{c}").alias(c) for c in REST])


def start_line_upsert(source: DataFrame, log_dir: str, checkpoint: str, delay: str | None = None, **trigger):
    """Keep the log of a feed stream up to date; see ``latest_records`` for ``delay``."""
    return (
        latest_records(source, delay)
        .writeStream.outputMode("update")
        .foreachBatch(epoch_writer(log_dir, _flatten))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Latest record per line_id over the upsert log."""
    log = read_epochs(spark, log_dir, schemas.FEED_LINES)
    if version := latest_stage(spark, _compacted(log_dir)):
        done = spark.read.schema(log.schema).parquet(version)
        # The last epoch is merged again, which changes nothing, in case it was re-run since.
        since = done.agg(F.coalesce(F.max("epoch"), F.lit(-1))).first()[0]
        log = log.where(F.col("epoch") >= since).unionByName(done)
    return feed.latest_per_line(log.drop("epoch"))


def _compacted(log_dir: str) -> str:
    return log_dir.rstrip("/") + "-compacted"


def compact(spark: SparkSession, log_dir: str) -> None:
    """Write the current table beside the log; later reads start from it. Changes no result."""
    last = read_epochs(spark, log_dir, schemas.FEED_LINES).agg(F.max("epoch")).first()[0]
    write_stage(current_lines(spark, log_dir).withColumn("epoch", F.lit(last).cast(LongType())), _compacted(log_dir))


def clean_stream_lines(lines: DataFrame) -> DataFrame:
    """Merged lines that count as sales: customer and description known, not
    a cancellation, numeric invoice. Each line_id counts once."""
    return lines.where(
        F.col("CustomerID").isNotNull()
        & F.col("Description").isNotNull()
        & ~is_cancelled("InvoiceNo")
        & is_invoice_number("InvoiceNo")
    ).withColumn("amount", line_amount())


def revenue_by(lines: DataFrame, key: str) -> DataFrame:
    clean = clean_stream_lines(lines)
    if key == "Month":
        k = month_text("InvoiceDate").alias("Month")
    else:
        k = F.hour("InvoiceDate").cast("int").alias("Hour")
    return clean.groupBy(k).agg(money(F.sum("amount")).alias("Revenue")).orderBy(key)


def kpis(lines: DataFrame) -> DataFrame:
    """Exact running totals: revenue, distinct customers, orders, lines."""
    clean = clean_stream_lines(lines)
    per_invoice = clean.groupBy("InvoiceNo", "CustomerID").agg(
        F.sum("amount").alias("amount"), F.count("*").alias("lines")
    )
    return per_invoice.agg(
        money(F.coalesce(F.sum("amount"), F.lit(0))).alias("total_revenue"),
        F.count_distinct("CustomerID").alias("customers"),
        F.count_distinct("InvoiceNo").alias("orders"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def customer_rfm(lines: DataFrame) -> DataFrame:
    """Per customer: last purchase, Recency to the stream's snapshot, line and
    invoice frequency, Monetary."""
    clean = clean_stream_lines(lines)
    per_customer = clean.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("last_purchase"),
        F.count("*").alias("frequency_lines"),
        F.count_distinct("InvoiceNo").alias("frequency_invoices"),
        F.sum("amount").cast("double").alias("Monetary"),
    )
    snapshot = per_customer.agg((F.max("last_purchase") + F.expr("INTERVAL '1' DAY"))).scalar()
    return per_customer.select(
        "CustomerID",
        "last_purchase",
        elapsed_days("last_purchase", snapshot).alias("Recency"),
        "frequency_lines",
        "frequency_invoices",
        "Monetary",
    )
