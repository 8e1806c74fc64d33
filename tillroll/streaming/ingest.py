"""Streaming ingest of the feed: validate, type, quarantine, de-duplicate.

Two queries share the source. One appends invalid records to a quarantine
table (Spark's file sink, exactly-once through its own log). The other keeps
one state entry per distinct valid record (line_id plus the eight typed
fields) holding its earliest arrival; a record is written only in the
micro-batch that first sees it, so replays and exact repeats never reach the
lines table again while a corrected line, being a new record, does.

The earliest arrival is a min over all deliveries, so the outcome does not
depend on how deliveries are grouped into micro-batches, provided deliveries
land in batch order (as a feed delivers them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import feed
from tillroll.streaming.io import epoch_writer, read_epochs

RECORD_KEY = ["line_id", *schemas.LINE_COLUMNS]


def first_deliveries(source: DataFrame) -> DataFrame:
    """Per distinct valid record: earliest (arrived_at, batch_id), and the
    processing times of the first and latest micro-batch that saw it."""
    # current_timestamp() is fixed per micro-batch (restored on re-runs), so
    # first_seen == last_seen marks keys that this micro-batch saw first.
    valid = feed.valid_lines(source).withColumn("seen", F.current_timestamp())
    return valid.groupBy(*RECORD_KEY).agg(
        F.min(F.struct("arrived_at", "batch_id")).alias("first"),
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
    )


def _new_records(batch: DataFrame) -> DataFrame:
    fresh = batch.where(F.col("first_seen") == F.col("last_seen"))
    return fresh.select(
        "line_id", F.col("first.batch_id").alias("batch_id"), F.col("first.arrived_at").alias("arrived_at"),
        *schemas.LINE_COLUMNS,
    )


def start_feed_ingest(source: DataFrame, lines_dir: str, quarantine_dir: str, checkpoint_root: str, **trigger):
    """Start both ingest queries; returns them (await with ``streaming.io.run``)."""
    trig = trigger or {"availableNow": True}
    bad = (
        feed.quarantine(source)
        .writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", checkpoint_root.rstrip("/") + "/quarantine")
        .outputMode("append")
        .trigger(**trig)
        .start()
    )
    good = (
        first_deliveries(source)
        .writeStream.outputMode("update")
        .foreachBatch(epoch_writer(lines_dir, _new_records))
        .option("checkpointLocation", checkpoint_root.rstrip("/") + "/lines")
        .trigger(**trig)
        .start()
    )
    return [bad, good]


def ingested_lines(spark: SparkSession, lines_dir: str) -> DataFrame:
    """The typed lines table written by the ingest stream."""
    return read_epochs(spark, lines_dir, schemas.FEED_LINES).select(*schemas.FEED_LINE_COLUMNS)


def quarantined(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return spark.read.schema(
        "line_id string, batch_id bigint, arrived_at timestamp_ntz, reason string, value string"
    ).parquet(quarantine_dir)
