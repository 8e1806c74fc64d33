"""Independent SQL statements of what the jobs return, used by the tests:
DuckDB statements over the input tables registered as views under their
table names.

``CLEAN_LINES_CTES`` restates the cleaning pipeline in plain SQL (mode fill,
distinct, no nulls, no cancellations, numeric invoices, exact amount); each
job's statement builds on it.
"""

def clean_lines_ctes(source: str = "invoice_lines") -> str:
    """The cleaning CTEs over any table with the eight invoice-line columns."""
    return CLEAN_LINES_TEMPLATE.replace("FROM invoice_lines", f"FROM {source}")


CLEAN_LINES_TEMPLATE = """
description_mode AS (
    SELECT Description FROM invoice_lines WHERE Description IS NOT NULL
    GROUP BY Description ORDER BY count(*) DESC, Description ASC LIMIT 1
),
filled_lines AS (
    SELECT InvoiceNo, StockCode,
           coalesce(Description, (SELECT Description FROM description_mode)) AS Description,
           Quantity, InvoiceDate, UnitPrice, CustomerID, Country
    FROM invoice_lines
),
distinct_lines AS (SELECT DISTINCT * FROM filled_lines),
complete_lines AS (
    SELECT * FROM distinct_lines
    WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND Description IS NOT NULL
      AND Quantity IS NOT NULL AND InvoiceDate IS NOT NULL AND UnitPrice IS NOT NULL
      AND CustomerID IS NOT NULL AND Country IS NOT NULL
),
clean_lines AS (
    SELECT CAST(InvoiceNo AS BIGINT) AS InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
           UnitPrice, CustomerID, Country,
           CAST(UnitPrice * Quantity AS DECIMAL(29,2)) AS Total_amount
    FROM complete_lines
    WHERE NOT starts_with(InvoiceNo, 'C')
      AND regexp_full_match(InvoiceNo, '[0-9]+')
      AND TRY_CAST(InvoiceNo AS BIGINT) IS NOT NULL
)
"""

CLEAN_LINES_CTES = CLEAN_LINES_TEMPLATE

RFM_FROM_CLEAN = """,
customer_totals AS (
    SELECT CustomerID, max(InvoiceDate) AS last_purchase, count(InvoiceDate) AS frequency_lines,
           count(DISTINCT InvoiceNo) AS frequency_invoices, sum(Total_amount) AS monetary
    FROM clean_lines GROUP BY CustomerID
),
rfm_snapshot AS (SELECT max(last_purchase) + INTERVAL 1 DAY AS snapshot FROM customer_totals),
customer_rfm AS (
    SELECT CustomerID,
           CAST(date_sub('day', last_purchase, (SELECT snapshot FROM rfm_snapshot)) AS INTEGER) AS Recency,
           frequency_lines, frequency_invoices, CAST(monetary AS DOUBLE) AS Monetary
    FROM customer_totals
)
"""

CUSTOMER_RFM_CTES = CLEAN_LINES_CTES + RFM_FROM_CLEAN

RFM_SCORES_CTES = CUSTOMER_RFM_CTES + """,
rfm_cuts AS (
    SELECT quantile_cont(Recency, 0.25) AS r1, quantile_cont(Recency, 0.5) AS r2,
           quantile_cont(Recency, 0.75) AS r3,
           quantile_cont(Monetary, 0.25) AS m1, quantile_cont(Monetary, 0.5) AS m2,
           quantile_cont(Monetary, 0.75) AS m3, count(*) AS n
    FROM customer_rfm
),
ranked_rfm AS (
    SELECT *, row_number() OVER (ORDER BY frequency_invoices, CustomerID) AS f_rank FROM customer_rfm
),
rfm_scores AS (
    SELECT CustomerID, Recency, frequency_invoices, Monetary,
           CAST(CASE WHEN Recency <= r1 THEN 4 WHEN Recency <= r2 THEN 3 WHEN Recency <= r3 THEN 2 ELSE 1 END AS INTEGER) AS R_Score,
           CAST(CASE WHEN f_rank <= 1 + (n - 1) / 4.0 THEN 1 WHEN f_rank <= 1 + 2 * (n - 1) / 4.0 THEN 2
                     WHEN f_rank <= 1 + 3 * (n - 1) / 4.0 THEN 3 ELSE 4 END AS INTEGER) AS F_Score,
           CAST(CASE WHEN Monetary <= m1 THEN 1 WHEN Monetary <= m2 THEN 2 WHEN Monetary <= m3 THEN 3 ELSE 4 END AS INTEGER) AS M_Score
    FROM ranked_rfm, rfm_cuts
),
scored_rfm AS (
    SELECT *, CAST(R_Score + F_Score + M_Score AS INTEGER) AS RFM_Score FROM rfm_scores
)
"""


def with_clean(select: str) -> str:
    return "WITH " + CLEAN_LINES_CTES + select


def with_rfm(select: str) -> str:
    return "WITH " + CUSTOMER_RFM_CTES + select


def with_scores(select: str) -> str:
    return "WITH " + RFM_SCORES_CTES + select


#: Feed records judged and typed: first failing column (or null) and typed values.
FEED_CHECKED_CTES = r"""
feed_checks AS (
    SELECT *,
        coalesce(length(InvoiceNo) > 0, false) AS ok_invoice,
        coalesce(length(StockCode) > 0, false) AS ok_stock,
        coalesce(regexp_full_match(trim(Quantity), '-?[0-9]+') AND TRY_CAST(trim(Quantity) AS INTEGER) IS NOT NULL, false) AS ok_quantity,
        coalesce(regexp_full_match(UnitPrice, '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(UnitPrice AS DECIMAL(18,2)) IS NOT NULL, false) AS ok_price,
        coalesce(regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 AND try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS ok_date,
        coalesce(CustomerID IS NULL OR trim(CustomerID) = ''
                 OR (regexp_full_match(CustomerID, '[0-9]+(\.0)?')
                     AND TRY_CAST(regexp_replace(CustomerID, '\.0$', '') AS BIGINT) IS NOT NULL), false) AS ok_customer
    FROM invoice_feed
),
feed_judged AS (
    SELECT *, CASE WHEN NOT ok_invoice THEN 'InvoiceNo' WHEN NOT ok_stock THEN 'StockCode'
                   WHEN NOT ok_quantity THEN 'Quantity' WHEN NOT ok_price THEN 'UnitPrice'
                   WHEN NOT ok_date THEN 'InvoiceDate' WHEN NOT ok_customer THEN 'CustomerID' END AS reason
    FROM feed_checks
),
feed_valid AS (
    SELECT line_id, batch_id, arrived_at, InvoiceNo, StockCode,
           CASE WHEN Description IS NULL OR trim(Description) = '' THEN NULL ELSE Description END AS Description,
           CAST(trim(Quantity) AS INTEGER) AS Quantity,
           CAST(strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS InvoiceDate,
           CAST(UnitPrice AS DECIMAL(18,2)) AS UnitPrice,
           CASE WHEN CustomerID IS NULL OR trim(CustomerID) = '' THEN NULL
                ELSE CAST(regexp_replace(CustomerID, '\.0$', '') AS BIGINT) END AS CustomerID,
           Country
    FROM feed_judged WHERE reason IS NULL
),
feed_merged AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY arrived_at DESC, batch_id DESC) AS rn
        FROM feed_valid) WHERE rn = 1
)
"""
