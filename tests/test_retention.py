"""Forecasts, lifetime value, baskets and text exports on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll import cli, schemas
from tillroll.operators import baskets, cleaning, lifetime, rfm
from tillroll.operators.sequences import numbered
from tillroll.plans import churn, retention
from tillroll.sources import read_table, write_export

T0 = dt.datetime(2024, 1, 1, 12, 0)


def sale(inv, day, cust, code="a", price="10.00"):
    return (str(inv), code, "mug", 1, T0 + dt.timedelta(days=day), Decimal(price), cust, "X")


def clean(spark, rows):
    return cleaning.clean(spark.createDataFrame(rows, schemas.INVOICE_LINES))


def test_spend_is_projected_over_the_purchase_cycle(spark):
    # 1: every 10 days, last one today; 2: one purchase 40 days ago; 3: two on one day, 40 days ago
    lines = clean(spark, [sale(1, 20, 1), sale(2, 30, 1), sale(3, 40, 1), sale(4, 0, 2), sale(5, 0, 3), sale(6, 0, 3, "b")])
    got = {r.CustomerID: (r.active_days, r.cycle_days, r.projected_spend) for r in lifetime.projected_spend(rfm.customer_rfm(lines), lines).collect()}
    common = (20 / 2 + 0 / 1) / 2
    assert got[1] == (20, pytest.approx((20 + common) / 3), pytest.approx(10 * 180 / ((20 + common) / 3)))
    assert got[2] == (0, 40.0, 45.0) and got[3] == (0, 40.0, 45.0)


def test_no_cycle_gives_no_projection(spark):
    lines = clean(spark, [sale(1, 0, 1), sale(2, 0, 1)])  # two invoices at once, and nothing else
    assert lifetime.projected_spend(rfm.customer_rfm(lines), lines).first().projected_spend is None


def test_features_end_at_the_cutoff(spark):
    lines = clean(spark, [sale(1, 0, 1), sale(2, 20, 1), sale(3, 200, 1), sale(4, 10, 2), sale(5, 199, 3)])
    got = {r.CustomerID: tuple(r)[1:] for r in lifetime.before_cutoff(lines).collect()}
    assert got == {1: (1, 2, 20.0, 0), 2: (11, 1, 10.0, 1)}  # 3 bought only after day 20


def test_forecast_tells_who_leaves(spark, sf001):
    forecast = retention.churn_forecast_training(spark, sf001)
    labels = churn.churn_labels(spark, sf001).select("CustomerID", "Churned")
    assert forecast.join(labels, "CustomerID").where("actual <> Churned").count() == 0
    test = sorted((r.score, r.actual) for r in forecast.where("side = 'test'").collect())
    left, stayed = [s for s, a in test if a], [s for s, a in test if not a]
    assert sum((x > y) + (x == y) / 2 for x in left for y in stayed) / (len(left) * len(stayed)) >= 0.75
    ranking = retention.retention_offer_ranking(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in ranking] == list(range(1, len(ranking) + 1)) and len(ranking) == labels.count()
    losses = [r.expected_loss for r in ranking if r.expected_loss is not None]
    assert losses == sorted(losses, reverse=True)


def test_pairs_at_the_threshold_stay(spark):
    rows = [sale(i, 0, 1, c) for i in range(1, 101) for c in ("x", "X" if i <= 10 else "x")]
    rows += [sale(1, 0, 1, "rare"), sale(1, 1, 1, "rare")]
    got = {(r.stock_code, r.other_code): (r.baskets, r.support, r.confidence, r.lift) for r in baskets.bought_together(clean(spark, rows)).collect()}
    assert got["x", "X"] == (10, 0.1, 0.1, 1.0) and got["X", "x"] == (10, 0.1, 1.0, 1.0)
    assert got["rare", "X"] == (1, 0.01, 1.0, 10.0) and len(got) == 6
    assert len(baskets.bought_together(clean(spark, rows), 0.1).collect()) == 2


def test_numbering_spans_partitions(spark):
    df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("x"))
    assert all(r.rank == 1000 - r.x for r in numbered(df.repartition(5), [F.desc("x")]).collect())


ODD_TEXTS = [None, "", " ", " a ", 'say "hi"', '"', '""', "a,b", "back\\slash\\", '\\"', "two\nlines", "cr\rhere", "crlf\r\nhere", "É中😀", "null", "#x", "\t", "007", "{}"]


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_exports_keep_every_value(spark, scratch, fmt):
    times = [dt.datetime(2024, 3, 31, 2, 30), dt.datetime(1999, 12, 31, 23, 59, 59, 123456), None]
    rows = [(t, "0" + str(i), t, None if i == 3 else i - 5, times[i % 3], Decimal("-0.07") * i, i, t) for i, t in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame(rows, schemas.INVOICE_LINES)
    write_export(df, os.path.join(scratch, "x"), fmt)
    back = read_table(spark, os.path.join(scratch, "x"), schemas.INVOICE_LINES, fmt)
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, map(tuple, df.collect())))


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_exports_are_compressed(spark, scratch, fmt):
    df = spark.createDataFrame([sale(1, day, 1) for day in range(300)], schemas.INVOICE_LINES).coalesce(1)
    write_export(df, os.path.join(scratch, "x"), fmt)
    files = [f for f in os.scandir(os.path.join(scratch, "x")) if f.name.startswith("part-")]
    assert 0 < sum(f.stat().st_size for f in files) < 300 * 20
    assert read_table(spark, os.path.join(scratch, "x"), schemas.INVOICE_LINES, fmt).count() == 300


def test_command_line_reads_a_csv_export(spark, scratch):
    df = spark.createDataFrame([sale(1, 0, 1), sale(2, 1, 2, price="2.50")], schemas.INVOICE_LINES)
    write_export(df, os.path.join(scratch, "invoice_lines.csv"), "csv")
    try:
        assert cli.main(["revenue_kpis", scratch, "--format", "csv", "--out", os.path.join(scratch, "out")]) == 0
    finally:
        spark.conf.unset("tillroll.format")
    assert spark.read.parquet(os.path.join(scratch, "out")).first().total_revenue == Decimal("12.50")
