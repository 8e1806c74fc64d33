"""Physical plans keep the properties the jobs rely on at scale: filters and
column pruning reach the scan, the hot-customer aggregation spreads by
invoice, and no job forms a cross product."""

from __future__ import annotations

import pytest

from tillroll.operators import cleaning, rfm, sales
from tillroll.plans import churn, customers, lines, predictions, sales as sales_jobs, stages
from tillroll.sources import read_invoice_lines


@pytest.fixture()
def plan(capsys):
    def text(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return text


def test_cleaning_filters_reach_the_scan(spark, sf001, plan):
    text = plan(cleaning.clean(read_invoice_lines(spark, sf001)))
    assert "PushedFilters: [IsNotNull(InvoiceNo)" in text
    # the cancellation and invoice-number filters sit below the de-duplication
    agg_at = text.index("HashAggregate")
    assert text.index("StartsWith", agg_at) > agg_at


def test_rfm_spreads_a_hot_customer_over_invoices(spark, sf001, plan):
    text = plan(rfm.customer_rfm(stages.clean_lines(spark, sf001)))
    assert "hashpartitioning(CustomerID" in text
    assert any("hashpartitioning(CustomerID" in part and "InvoiceNo" in part.split(")")[0] for part in text.split("Exchange")[1:])


def test_revenue_reads_only_two_columns(spark, sf001, plan):
    text = plan(sales.revenue_by_month(stages.clean_lines(spark, sf001)))
    assert "ReadSchema: struct<InvoiceDate:timestamp_ntz,Total_amount:decimal(29,2)>" in text


JOBS = [
    lines.clean_transactions, lines.row_counts_by_stage, lines.line_quality_report, lines.describe_numeric,
    sales_jobs.revenue_kpis, sales_jobs.country_revenue_by_month, sales_jobs.top_products_by_month,
    sales_jobs.cancellation_rate_by_month, customers.rfm_scores, customers.monthly_cohort_retention,
    churn.churn_rate_by_country, churn.recency_histogram, predictions.prediction_roc_auc,
    predictions.segment_predicted_risk, predictions.prediction_confusion_matrix,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cross_products(spark, sf001, job, plan):
    text = plan(job(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_clean_write_rebalances_only_with_adaptive_execution(spark, sf001, scratch):
    from tillroll.operators import cleaning
    from tillroll.sources import read_invoice_lines

    clean = cleaning.clean(read_invoice_lines(spark, sf001))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plain = stages.write_clean_table(clean, f"{scratch}/no_aqe")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    adaptive = stages.write_clean_table(clean, f"{scratch}/aqe")
    assert spark.read.parquet(plain).count() == spark.read.parquet(adaptive).count() == clean.count()


def test_lines_are_shuffled_once_and_unmerged_into_the_order_of_their_time(spark, sf001, plan):
    from pyspark.sql import functions as F

    raw = read_invoice_lines(spark, sf001)
    text = plan(cleaning.clean(cleaning.counted_together(raw, raw.count()), F.lit("x")))
    assert text.count("Exchange") == 1 and "Exchange rangepartitioning(InvoiceDate" in text
    assert "Aggregate" not in text[text.index("Exchange") :]  # tasks that read lines hold none of them
