"""Every job that has an SQL statement of its result returns exactly the SQL's rows (DuckDB,
over the same Parquet tables), on the regular and the odd data."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck
from tillroll.plans import churn, customers, deliveries, feed, lines, predictions, retention, sales

CASES = {
    "clean_transactions": (lines.clean_transactions, lines.CLEAN_TRANSACTIONS_SQL),
    "clean_table_roundtrip": (lines.clean_table_roundtrip, lines.CLEAN_TABLE_ROUNDTRIP_SQL),
    "null_counts": (lines.null_counts, lines.NULL_COUNTS_SQL),
    "duplicate_count": (lines.duplicate_count, lines.DUPLICATE_COUNT_SQL),
    "row_counts_by_stage": (lines.row_counts_by_stage, lines.ROW_COUNTS_BY_STAGE_SQL),
    "schema_info": (lines.schema_info, lines.SCHEMA_INFO_SQL),
    "describe_numeric": (lines.describe_numeric, lines.DESCRIBE_NUMERIC_SQL),
    "describe_dates": (lines.describe_dates, lines.DESCRIBE_DATES_SQL),
    "preview_lines": (lines.preview_lines, lines.PREVIEW_LINES_SQL),
    "line_quality_report": (lines.line_quality_report, lines.LINE_QUALITY_REPORT_SQL),
    "fill_mode_description": (lines.fill_mode_description, lines.FILL_MODE_DESCRIPTION_SQL),
    "drop_duplicate_lines": (lines.drop_duplicate_lines, lines.DROP_DUPLICATE_LINES_SQL),
    "drop_null_lines": (lines.drop_null_lines, lines.DROP_NULL_LINES_SQL),
    "drop_cancelled_lines": (lines.drop_cancelled_lines, lines.DROP_CANCELLED_LINES_SQL),
    "cast_invoice_numbers": (lines.cast_invoice_numbers, lines.CAST_INVOICE_NUMBERS_SQL),
    "total_amount": (lines.total_amount, lines.TOTAL_AMOUNT_SQL),
    "dataset_overview": (sales.dataset_overview, sales.DATASET_OVERVIEW_SQL),
    "revenue_kpis": (sales.revenue_kpis, sales.REVENUE_KPIS_SQL),
    "revenue_by_hour": (sales.revenue_by_hour, sales.REVENUE_BY_HOUR_SQL),
    "revenue_by_month": (sales.revenue_by_month, sales.REVENUE_BY_MONTH_SQL),
    "units_by_product": (sales.units_by_product, sales.UNITS_BY_PRODUCT_SQL),
    "spend_by_customer": (sales.spend_by_customer, sales.SPEND_BY_CUSTOMER_SQL),
    "customers_by_country": (sales.customers_by_country, sales.CUSTOMERS_BY_COUNTRY_SQL),
    "top_products": (sales.top_products, sales.TOP_PRODUCTS_SQL),
    "top_customers": (sales.top_customers, sales.TOP_CUSTOMERS_SQL),
    "country_revenue_by_month": (sales.country_revenue_by_month, sales.COUNTRY_REVENUE_BY_MONTH_SQL),
    "top_products_by_month": (sales.top_products_by_month, sales.TOP_PRODUCTS_BY_MONTH_SQL),
    "cancellation_rate_by_month": (sales.cancellation_rate_by_month, sales.CANCELLATION_RATE_BY_MONTH_SQL),
    "clean_table_refresh": (deliveries.clean_table_refresh, deliveries.CLEAN_TABLE_REFRESH_SQL),
    "net_revenue_after_returns": (sales.net_revenue_after_returns, sales.NET_REVENUE_AFTER_RETURNS_SQL),
    "products_bought_together": (sales.products_bought_together, sales.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "customer_lifetime_value": (retention.customer_lifetime_value, retention.CUSTOMER_LIFETIME_VALUE_SQL),
    "churn_warning_signs": (retention.churn_warning_signs, retention.CHURN_WARNING_SIGNS_SQL),
    "customer_rfm": (customers.customer_rfm, customers.CUSTOMER_RFM_SQL),
    "rfm_table_roundtrip": (customers.rfm_table_roundtrip, customers.RFM_TABLE_ROUNDTRIP_SQL),
    "rfm_snapshot": (customers.rfm_snapshot, customers.RFM_SNAPSHOT_SQL),
    "rfm_scores": (customers.rfm_scores, customers.RFM_SCORES_SQL),
    "top_rfm_customers": (customers.top_rfm_customers, customers.TOP_RFM_CUSTOMERS_SQL),
    "rfm_summary": (customers.rfm_summary, customers.RFM_SUMMARY_SQL),
    "rfm_score_histogram": (customers.rfm_score_histogram, customers.RFM_SCORE_HISTOGRAM_SQL),
    "rfm_segments": (customers.rfm_segments, customers.RFM_SEGMENTS_SQL),
    "segment_churn_risk": (customers.segment_churn_risk, customers.SEGMENT_CHURN_RISK_SQL),
    "churn_labels": (churn.churn_labels, churn.CHURN_LABELS_SQL),
    "recency_histogram": (churn.recency_histogram, churn.RECENCY_HISTOGRAM_SQL),
    "churn_class_share": (churn.churn_class_share, churn.CHURN_CLASS_SHARE_SQL),
    "churn_period_sensitivity": (churn.churn_period_sensitivity, churn.CHURN_PERIOD_SENSITIVITY_SQL),
    "monthly_cohort_retention": (customers.monthly_cohort_retention, customers.MONTHLY_COHORT_RETENTION_SQL),
    "repeat_purchase_intervals": (customers.repeat_purchase_intervals, customers.REPEAT_PURCHASE_INTERVALS_SQL),
    "segment_migration": (customers.segment_migration, customers.SEGMENT_MIGRATION_SQL),
    "churn_request_drift": (customers.churn_request_drift, customers.CHURN_REQUEST_DRIFT_SQL),
    "churn_rate_by_country": (churn.churn_rate_by_country, churn.CHURN_RATE_BY_COUNTRY_SQL),
    "feed_replay_dedup": (feed.feed_replay_dedup, feed.FEED_REPLAY_DEDUP_SQL),
    "feed_ingest": (feed.feed_ingest, feed.FEED_INGEST_SQL),
    "feed_quarantine": (feed.feed_quarantine, feed.FEED_QUARANTINE_SQL),
    "parse_feed_dates": (feed.parse_feed_dates, feed.PARSE_FEED_DATES_SQL),
    "feed_arrival_lag": (feed.feed_arrival_lag, feed.FEED_ARRIVAL_LAG_SQL),
    "feed_upsert_lines": (feed.feed_upsert_lines, feed.FEED_UPSERT_LINES_SQL),
    "rfm_refresh_with_feed": (feed.rfm_refresh_with_feed, feed.RFM_REFRESH_WITH_FEED_SQL),
    "prediction_confusion_matrix": (predictions.prediction_confusion_matrix, predictions.PREDICTION_CONFUSION_MATRIX_SQL),
    "prediction_accuracy": (predictions.prediction_accuracy, predictions.PREDICTION_ACCURACY_SQL),
    "prediction_class_report": (predictions.prediction_class_report, predictions.PREDICTION_CLASS_REPORT_SQL),
    "prediction_roc_auc": (predictions.prediction_roc_auc, predictions.PREDICTION_ROC_AUC_SQL),
    "segment_predicted_risk": (predictions.segment_predicted_risk, predictions.SEGMENT_PREDICTED_RISK_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    df = job(spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duck(data_dir, sql)
    assert_same_rows(rows, df.columns, expected, cols, name=name)
