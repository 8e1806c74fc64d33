"""Churn scoring of requests as they arrive.

The saved churn pipeline is loaded once when the stream starts and applied
to every micro-batch (Spark ML transformers work on streaming frames). The
file sink writes each request exactly once, also across restarts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import churn

SCORED_SCHEMA = (
    "request_id bigint, Recency double, Frequency double, Monetary double, "
    "churn_probability double, prediction int, label string"
)


def start_request_scoring(source: DataFrame, model_path: str, out_dir: str, checkpoint: str, **trigger):
    model = PipelineModel.load(model_path)
    scored = churn.score_requests(model, source)
    return (
        scored.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def scored_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(SCORED_SCHEMA).parquet(out_dir)
