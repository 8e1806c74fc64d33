"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import os

from tillroll import cli


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    names = {line.split()[0] for line in out.splitlines() if line.strip()}
    assert {"clean_transactions", "rfm_scores", "churn_model_training", "segment_migration"} <= names
    assert "fitted_model" not in names and "test_scores" not in names


def test_writes_a_job_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "kpis")
    assert cli.main(["revenue_kpis", sf0001, "--out", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.customers > 0 and row.orders >= row.customers
