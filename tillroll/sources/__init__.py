"""Readers and writers. Every read passes an explicit schema."""

from tillroll.sources.tables import (
    read_churn_predictions,
    read_clean_lines,
    read_customer_rfm,
    read_churn_requests,
    read_invoice_feed,
    read_invoice_lines,
    read_table,
    table_path,
    write_export,
)
from tillroll.sources.store import latest_stage, list_version, new_version, read_stage, stage_exists, write_stage

__all__ = [
    "read_churn_predictions",
    "read_clean_lines",
    "read_customer_rfm",
    "read_churn_requests",
    "read_invoice_feed",
    "read_invoice_lines",
    "read_table",
    "latest_stage",
    "list_version",
    "new_version",
    "read_stage",
    "stage_exists",
    "table_path",
    "write_export",
    "write_stage",
]
