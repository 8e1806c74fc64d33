"""Where outputs go: the workspace setting, keys per input, committed stages."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillroll import workspace
from tillroll.plans import churn, customers, sales
from tillroll.plans.lines import clean_transactions
from tillroll.sources import latest_stage, read_invoice_lines, stage_exists, write_stage
from tillroll.streaming.io import run


def test_setting_names_the_root(spark, scratch):
    spark.conf.set(workspace.ROOT_SETTING, scratch)
    try:
        assert workspace.root(spark) == scratch
        a = workspace.path(spark, "tables", "clean_lines", "/data/a/invoice_lines.parquet")
        b = workspace.path(spark, "tables", "clean_lines", "/data/b/invoice_lines.parquet")
        assert a.startswith(scratch) and b.startswith(scratch) and a != b
        assert a == workspace.path(spark, "tables", "clean_lines", "/data/a/invoice_lines.parquet")
    finally:
        spark.conf.unset(workspace.ROOT_SETTING)


def test_default_root_is_inside_the_checkpoint_folder(spark):
    assert workspace.root(spark).startswith(spark.sparkContext.getCheckpointDir())


def test_stage_counts_only_once_committed(spark, scratch):
    path = os.path.join(scratch, "stage")
    assert not stage_exists(spark, path)
    os.makedirs(path)
    assert not stage_exists(spark, path)
    write_stage(spark.range(3), path)
    assert stage_exists(spark, path)
    first = latest_stage(spark, path)
    earlier = spark.read.parquet(first)
    second = write_stage(spark.range(5), path)
    assert latest_stage(spark, path).endswith(second.rsplit("/", 1)[1])
    assert spark.read.parquet(second).count() == 5
    assert earlier.count() == 3


def test_reports_follow_a_changed_input(spark, sf001, scratch):
    """The made-up second input is the first one with each price doubled."""
    lines = read_invoice_lines(spark, sf001)
    table = f"{scratch}/invoice_lines.parquet"
    lines.write.parquet(table)
    cleaned, before = clean_transactions(spark, scratch), sales.revenue_kpis(spark, scratch).first()
    rows, model = cleaned.count(), churn.fitted_model(spark, scratch, "logistic")
    spent = customers.customer_rfm(spark, scratch).agg({"Monetary": "sum"}).first()[0]
    lines.withColumn("UnitPrice", (F.col("UnitPrice") * 2).cast("decimal(18,2)")).write.mode("overwrite").parquet(table)
    assert sales.revenue_kpis(spark, scratch).first()[0] == 2 * before[0]
    assert abs(customers.customer_rfm(spark, scratch).agg({"Monetary": "sum"}).first()[0] / spent - 2) < 1e-9
    assert churn.fitted_model(spark, scratch, "logistic").stages[-1].coefficients != model.stages[-1].coefficients
    assert cleaned.count() == rows


def test_a_stream_that_is_not_done_in_time_is_stopped(spark):
    stream = spark.readStream.format("rate").load().writeStream.format("noop").start()
    with pytest.raises(TimeoutError):
        run([stream], timeout_s=1)
    assert not stream.isActive
