"""Per-batch monitoring of the feed stream.

Each micro-batch computes, for the delivery batches it contains, the record,
invalid and late counts and the largest delay, and appends them. A batch whose
files fall into several micro-batches has a row from each; reading adds them up.
Re-running an epoch rewrites only that epoch's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators import feed
from tillroll.streaming.io import epoch_writer, read_epochs

QUALITY_SCHEMA = "batch_id bigint, records bigint, invalid bigint, late bigint, max_lag_seconds bigint"


def start_batch_quality(source: DataFrame, out_dir: str, checkpoint: str, **trigger):
    return (
        source.writeStream.foreachBatch(epoch_writer(out_dir, feed.arrival_lag))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def batch_quality(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per delivery batch."""
    rows = read_epochs(spark, out_dir, StructType.fromDDL(QUALITY_SCHEMA))
    sums = (F.sum(c).alias(c) for c in ("records", "invalid", "late"))
    return rows.groupBy("batch_id").agg(*sums, F.max("max_lag_seconds").alias("max_lag_seconds"))
