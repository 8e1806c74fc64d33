"""Stream sources and idempotent epoch sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll import schemas

#: Files taken per micro-batch when none is given.
FILES_PER_TRIGGER = 256


def file_stream(spark: SparkSession, landing_dir: str, schema: StructType, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Parquet files landing in a folder, oldest first, as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", False)
        .parquet(landing_dir)
    )


def feed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    return file_stream(spark, landing_dir, schemas.INVOICE_FEED, files_per_trigger)


def request_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    return file_stream(spark, landing_dir, schemas.CHURN_REQUESTS, files_per_trigger)


def epoch_writer(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch function writing each micro-batch to ``path/epoch=<id>``.

    Overwriting the epoch's own folder makes the sink idempotent: a re-run
    micro-batch replaces what its first attempt wrote.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        out = prepare(batch) if prepare else batch
        out.write.mode("overwrite").parquet(f"{path.rstrip('/')}/epoch={epoch_id}")

    return write


def read_epochs(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All epochs written by :func:`epoch_writer`, with their epoch number."""
    from pyspark.sql.types import LongType, StructField

    with_epoch = StructType([*schema.fields, StructField("epoch", LongType())])
    return spark.read.schema(with_epoch).parquet(path)


def read_latest_epoch(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest epoch of a sink where every epoch holds the full result."""
    all_epochs = read_epochs(spark, path, schema)
    latest = all_epochs.agg(F.max("epoch")).scalar()
    return all_epochs.where(F.col("epoch") == latest).drop("epoch")


def run(queries, timeout_s: float | None = None) -> None:
    """Wait for streaming queries started with an available-now trigger.

    If one isn't done within ``timeout_s`` seconds, all are stopped and
    TimeoutError is raised, so that nobody reads a half-filled table.
    """
    for q in queries:
        done = q.awaitTermination(timeout_s)
        if q.exception() is not None:
            raise q.exception()
        if timeout_s is not None and not done:
            for other in queries:
                other.stop()
            raise TimeoutError(f"a stream was not done after {timeout_s} seconds")
