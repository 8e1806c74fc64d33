"""Explicit schemas of every table the jobs read or write.

Nothing is inferred: readers pass these schemas so that a file with a drifted
type fails loudly instead of silently changing downstream results.
"""

from pyspark.sql import types as T

#: Raw invoice lines, one row per line of an invoice.
INVOICE_LINES = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", T.DecimalType(18, 2)),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Country", T.StringType()),
    ]
)

LINE_COLUMNS = [f.name for f in INVOICE_LINES.fields]

#: Clean lines: numeric invoice numbers and the exact line amount.
CLEAN_LINES = T.StructType(
    [
        T.StructField("InvoiceNo", T.LongType()),
        *INVOICE_LINES.fields[1:],
        T.StructField("Total_amount", T.DecimalType(29, 2)),
    ]
)

CLEAN_COLUMNS = [f.name for f in CLEAN_LINES.fields]

#: The clean table as stored: partitioned by Month (yyyy-MM of InvoiceDate).
CLEAN_TABLE = T.StructType([*CLEAN_LINES.fields, T.StructField("Month", T.StringType())])

#: Text feed of new invoice lines, every invoice field delivered as text.
INVOICE_FEED = T.StructType(
    [
        T.StructField("line_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.StringType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.StringType()),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Country", T.StringType()),
    ]
)

FEED_TEXT_COLUMNS = [f.name for f in INVOICE_FEED.fields[3:]]

#: Feed records after validation and typing.
FEED_LINES = T.StructType(
    [
        T.StructField("line_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        *INVOICE_LINES.fields,
    ]
)

FEED_LINE_COLUMNS = [f.name for f in FEED_LINES.fields]

#: Customer profiles sent in for churn scoring.
CHURN_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("Recency", T.DoubleType()),
        T.StructField("Frequency", T.DoubleType()),
        T.StructField("Monetary", T.DoubleType()),
    ]
)

#: Logged outputs of churn models.
CHURN_PREDICTIONS = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("actual", T.IntegerType()),
        T.StructField("predicted", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]
)

#: One row per customer: recency, two frequencies and monetary value.
CUSTOMER_RFM = T.StructType(
    [
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Recency", T.IntegerType()),
        T.StructField("frequency_lines", T.LongType()),
        T.StructField("frequency_invoices", T.LongType()),
        T.StructField("Monetary", T.DoubleType()),
    ]
)

RFM_COLUMNS = [f.name for f in CUSTOMER_RFM.fields]

#: Customers with quartile scores: R and M on value quartiles, F on rank.
RFM_SCORES = T.StructType(
    [
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Recency", T.IntegerType()),
        T.StructField("frequency_invoices", T.LongType()),
        T.StructField("Monetary", T.DoubleType()),
        *[T.StructField(c, T.IntegerType()) for c in ("R_Score", "F_Score", "M_Score", "RFM_Score")],
    ]
)
