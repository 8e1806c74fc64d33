"""Batch jobs over the text feed of new invoice lines.

``feed_ingest`` validates and types the records of new deliveries and appends
the good ones to a typed lines table. The merged table keeps the latest valid
record per line_id. Both read only files that they have not taken in yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas, workspace
from tillroll.operators import cleaning, feed, rfm
from tillroll.plans import deliveries, sql
from tillroll.sources import read_invoice_feed, read_invoice_lines, read_stage, table_path, write_stage


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and type the records of new deliveries; quarantine the invalid
    ones and append the valid ones to the typed feed lines table."""
    return deliveries.ingested(spark, data_dir).select(*schemas.FEED_LINE_COLUMNS)


FEED_INGEST_SQL = "WITH " + sql.FEED_CHECKED_CTES + " SELECT * FROM feed_valid"


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid feed record with its first failing column and text."""
    return feed.quarantine(read_invoice_feed(spark, data_dir))


FEED_QUARANTINE_SQL = "WITH " + sql.FEED_CHECKED_CTES + """
SELECT line_id, batch_id, arrived_at, reason,
       CASE reason WHEN 'InvoiceNo' THEN InvoiceNo WHEN 'StockCode' THEN StockCode WHEN 'Quantity' THEN Quantity
                   WHEN 'UnitPrice' THEN UnitPrice WHEN 'InvoiceDate' THEN InvoiceDate ELSE CustomerID END AS value
FROM feed_judged WHERE reason IS NOT NULL
"""


def parse_feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's date text parsed strictly; unreadable dates are null."""
    return feed.parse_dates(read_invoice_feed(spark, data_dir))


PARSE_FEED_DATES_SQL = r"""
SELECT line_id, batch_id, InvoiceDate AS date_text,
       CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS InvoiceDate
FROM invoice_feed
"""


def feed_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct delivered record with deliveries, first and last
    arrival and number of batches."""
    return feed.replay_summary(read_invoice_feed(spark, data_dir))


FEED_REPLAY_DEDUP_SQL = """
SELECT line_id, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       count(*) AS deliveries, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       count(DISTINCT batch_id) AS batches
FROM invoice_feed
GROUP BY line_id, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
"""


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: records, invalid records, late records, largest delay."""
    return feed.arrival_lag(read_invoice_feed(spark, data_dir))


FEED_ARRIVAL_LAG_SQL = "WITH " + sql.FEED_CHECKED_CTES + """,
lags AS (
    SELECT batch_id, reason IS NULL AS valid,
           CASE WHEN reason IS NULL THEN epoch_us(arrived_at) - epoch_us(strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S')) END AS lag_us
    FROM feed_judged)
SELECT batch_id, count(*) AS records, count(*) FILTER (WHERE NOT valid) AS invalid,
       count(*) FILTER (WHERE valid AND lag_us > 86400000000) AS late,
       CAST(floor(max(lag_us) / 1000000) AS BIGINT) AS max_lag_seconds
FROM lags GROUP BY batch_id
"""


def feed_upsert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's valid records into a table keyed by line_id: replays
    collapse, corrections replace earlier values (latest arrival wins).

    Merging is an associative, idempotent reduction (latest record per
    line), so merging all new deliveries at once gives the table that
    merging them one by one in batch order gives.
    """
    return deliveries.merged(spark, data_dir).select(*schemas.FEED_LINE_COLUMNS)


FEED_UPSERT_LINES_SQL = "WITH " + sql.FEED_CHECKED_CTES + " SELECT * FROM feed_merged"


def rfm_refresh_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the RFM table over history lines plus the merged feed lines,
    cleaned together, and write it as the refreshed RFM table."""
    history = read_invoice_lines(spark, data_dir)
    merged = feed.as_invoice_lines(deliveries.merged(spark, data_dir))
    union = history.unionByName(merged)
    table = rfm.customer_rfm(cleaning.clean(union))
    path = workspace.path(
        spark, "tables", "customer_rfm_refreshed", table_path(spark, data_dir, "invoice_lines"), table_path(spark, data_dir, "invoice_feed")
    )
    return read_stage(spark, write_stage(table, path), schemas.CUSTOMER_RFM)


RFM_REFRESH_WITH_FEED_SQL = (
    "WITH "
    + sql.FEED_CHECKED_CTES
    + """,
history_and_feed AS (
    SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country FROM invoice_lines
    UNION ALL
    SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country FROM feed_merged
),"""
    + sql.clean_lines_ctes("history_and_feed")
    + sql.RFM_FROM_CLEAN
    + " SELECT * FROM customer_rfm"
)
