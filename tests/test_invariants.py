"""Invariants that must hold whatever the data and the parallelism."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import churn, cleaning, rfm, sales
from tillroll.sources import read_invoice_lines


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def partitions(spark):
    def run(n, build):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            return sorted_rows(build())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.adaptive.enabled")

    return run


def test_same_results_under_1_8_and_64_partitions(spark, odd, partitions):
    raw = read_invoice_lines(spark, odd)

    def build():
        clean = cleaning.clean(raw)
        return rfm.score(rfm.customer_rfm(clean))

    results = [partitions(n, build) for n in (1, 8, 64)]
    assert results[0] == results[1] == results[2]


def test_scores_ranges_and_money_balance(spark, odd):
    clean = cleaning.clean(read_invoice_lines(spark, odd))
    table = rfm.customer_rfm(clean)
    scored = rfm.score(table).collect()
    assert all(1 <= r[c] <= 4 for r in scored for c in ("R_Score", "F_Score", "M_Score"))
    assert all(3 <= r.RFM_Score <= 12 for r in scored)
    assert all(r.Recency >= 1 for r in scored)
    revenue = sales.kpis(clean).first().total_revenue
    spend = sum((r.Total_amount for r in sales.spend_by_customer(clean).collect()), Decimal(0))
    assert spend == revenue
    monetary = table.agg(F.sum("Monetary")).first()[0]
    assert monetary == pytest.approx(float(revenue), rel=1e-9)


def test_sides_partition_the_customers(spark, odd):
    table = rfm.customer_rfm(cleaning.clean(read_invoice_lines(spark, odd)))
    sides = churn.split(churn.label(table)).collect()
    ids = [r.CustomerID for r in sides]
    assert len(ids) == len(set(ids)) == table.count()
    assert {r.side for r in sides} == {"train", "test"}
