"""Jobs over raw and clean invoice lines: cleaning, the cleaning steps one
at a time, profiles, previews and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.operators import cleaning, profiling, sampling
from tillroll.plans import sql, stages
from tillroll.sources import read_invoice_lines, table_path

LINE_SELECT = "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country"


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw lines and write the clean table every analysis reads.

    Reads invoice lines with an explicit schema; fills missing descriptions
    with the mode, drops repeats, rows with nulls and cancellations, makes
    InvoiceNo numeric (setting aside rows where it is not) and adds the exact
    line amount. Writes the clean table partitioned by month, the set-aside
    rows and a report of rows and nulls before and after; returns the clean
    lines as stored.
    """
    path = stages.build_clean_table(spark, data_dir)
    return stages.read_clean_table(spark, path).select(*schemas.CLEAN_COLUMNS)


CLEAN_TRANSACTIONS_SQL = sql.with_clean("SELECT * FROM clean_lines")


def clean_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean lines partitioned by Month, replacing earlier content,
    and read them back with the explicit schema (Month included)."""
    path = stages.build_clean_table(spark, data_dir)
    return stages.read_clean_table(spark, path)


CLEAN_TABLE_ROUNDTRIP_SQL = sql.with_clean(
    "SELECT *, strftime(InvoiceDate, '%Y-%m') AS Month FROM clean_lines"
)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of the raw lines, repeats included."""
    return profiling.null_counts(read_invoice_lines(spark, data_dir))


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(count(*) - count({c}) AS BIGINT) AS nulls FROM invoice_lines"
    for c in schemas.LINE_COLUMNS
)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of exactly repeated raw rows."""
    return profiling.duplicate_count(read_invoice_lines(spark, data_dir))


DUPLICATE_COUNT_SQL = (
    "SELECT CAST((SELECT count(*) FROM invoice_lines) - "
    f"(SELECT count(*) FROM (SELECT DISTINCT {LINE_SELECT} FROM invoice_lines)) AS BIGINT) AS duplicates"
)


def row_counts_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning step, from one shuffle."""
    return profiling.stage_counts(read_invoice_lines(spark, data_dir))


ROW_COUNTS_BY_STAGE_SQL = sql.with_clean(
    """
SELECT 1 AS step, 'read' AS stage, (SELECT count(*) FROM invoice_lines) AS "rows"
UNION ALL SELECT 2, 'deduplicated', (SELECT count(*) FROM distinct_lines)
UNION ALL SELECT 3, 'complete', (SELECT count(*) FROM complete_lines)
UNION ALL SELECT 4, 'not_cancelled', (SELECT count(*) FROM complete_lines WHERE NOT starts_with(InvoiceNo, 'C'))
UNION ALL SELECT 5, 'numeric_invoice', (SELECT count(*) FROM clean_lines)
"""
)


def schema_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count of every column of the raw and clean lines."""
    raw = read_invoice_lines(spark, data_dir)
    clean = stages.clean_lines(spark, data_dir)
    return profiling.schema_info(raw, "raw").unionByName(profiling.schema_info(clean, "clean"))


def _schema_info_sql() -> str:
    raw_types = ["string", "string", "string", "int", "timestamp_ntz", "decimal(18,2)", "bigint", "string"]
    clean_types = ["bigint", *raw_types[1:], "decimal(29,2)"]
    parts = []
    for i, (c, t) in enumerate(zip(schemas.LINE_COLUMNS, raw_types), start=1):
        parts.append(
            f"SELECT 'raw' AS \"table\", '{c}' AS \"column\", {i} AS position, '{t}' AS data_type, "
            f"CAST(count({c}) AS BIGINT) AS non_null FROM invoice_lines"
        )
    for i, (c, t) in enumerate(zip(schemas.CLEAN_COLUMNS, clean_types), start=1):
        parts.append(f"SELECT 'clean', '{c}', {i}, '{t}', CAST(count({c}) AS BIGINT) FROM clean_lines")
    return sql.with_clean(" UNION ALL ".join(parts))


SCHEMA_INFO_SQL = _schema_info_sql()


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles, max of Quantity, UnitPrice,
    CustomerID after the mode fill, de-duplication and null removal."""
    complete = cleaning.complete_lines(read_invoice_lines(spark, data_dir))
    return profiling.describe(complete, ["Quantity", "UnitPrice", "CustomerID"])


DESCRIBE_NUMERIC_SQL = sql.with_clean(
    " UNION ALL ".join(
        f"""SELECT '{c}' AS "column", count(*) AS count, avg(CAST({c} AS DOUBLE)) AS mean,
        stddev_samp(CAST({c} AS DOUBLE)) AS std, CAST(min({c}) AS DOUBLE) AS min,
        quantile_cont(CAST({c} AS DOUBLE), 0.25) AS p25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS p50,
        quantile_cont(CAST({c} AS DOUBLE), 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max
        FROM complete_lines"""
        for c in ("Quantity", "UnitPrice", "CustomerID")
    )
)


def describe_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of InvoiceDate as wall-clock seconds since 1970, same rows as
    describe_numeric; no standard deviation."""
    complete = cleaning.complete_lines(read_invoice_lines(spark, data_dir))
    secs = complete.select(profiling.seconds_since_epoch("InvoiceDate").alias("InvoiceDate"))
    return profiling.describe(secs, ["InvoiceDate"], with_std=False).drop("column")


DESCRIBE_DATES_SQL = sql.with_clean(
    """
SELECT count(*) AS count, avg(s) AS mean, min(s) AS min, quantile_cont(s, 0.25) AS p25,
       quantile_cont(s, 0.5) AS p50, quantile_cont(s, 0.75) AS p75, max(s) AS max
FROM (SELECT CAST(epoch_us(InvoiceDate) AS DOUBLE) / 1e6 AS s FROM complete_lines)
"""
)

PREVIEW_ORDER = ["InvoiceDate", "InvoiceNo", "StockCode", "Description", "Quantity", "UnitPrice", "CustomerID", "Country"]


def preview_lines(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First n raw lines in a stated order, numbered; replaces head()."""
    return profiling.preview(read_invoice_lines(spark, data_dir), PREVIEW_ORDER, n)


PREVIEW_LINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in PREVIEW_ORDER)}) AS INTEGER) AS row_number,
       {LINE_SELECT}
FROM invoice_lines
ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in PREVIEW_ORDER)}
LIMIT 5
"""


def sample_lines(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 43) -> DataFrame:
    """Exactly n raw lines drawn without replacement, seeded, independent of
    partitioning; fails when n exceeds the rows."""
    raw = read_invoice_lines(spark, data_dir)
    return sampling.exactly_n(sampling.with_copy_numbers(raw), n, seed, raw.count())


def sample_fraction_lines(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 43) -> DataFrame:
    """Every raw line kept independently with chance ``fraction``, seeded."""
    return sampling.bernoulli(sampling.with_copy_numbers(read_invoice_lines(spark, data_dir)), fraction, seed)


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of data-quality counts over the raw lines."""
    return profiling.quality_counts(read_invoice_lines(spark, data_dir))


LINE_QUALITY_REPORT_SQL = f"""
WITH grouped AS (SELECT {LINE_SELECT}, count(*) AS n FROM invoice_lines GROUP BY ALL)
SELECT CAST(sum(n) AS BIGINT) AS "rows",
       CAST(sum(CASE WHEN Description IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_description,
       CAST(sum(CASE WHEN CustomerID IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_customer,
       CAST(sum(n) - count(*) AS BIGINT) AS duplicates,
       CAST(sum(CASE WHEN starts_with(InvoiceNo, 'C') THEN n ELSE 0 END) AS BIGINT) AS cancelled,
       CAST(sum(CASE WHEN NOT starts_with(InvoiceNo, 'C') AND NOT regexp_full_match(InvoiceNo, '[0-9]+') THEN n ELSE 0 END) AS BIGINT) AS non_numeric_invoice,
       CAST(sum(CASE WHEN Quantity < 0 THEN n ELSE 0 END) AS BIGINT) AS negative_quantity,
       CAST(sum(CASE WHEN UnitPrice = 0 THEN n ELSE 0 END) AS BIGINT) AS zero_price,
       min(InvoiceDate) AS min_date, max(InvoiceDate) AS max_date
FROM grouped
"""


def fill_mode_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line, null descriptions replaced by the most frequent one."""
    return cleaning.fill_mode(read_invoice_lines(spark, data_dir))


FILL_MODE_DESCRIPTION_SQL = sql.with_clean("SELECT * FROM filled_lines")


def drop_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of every exactly repeated raw line."""
    return cleaning.drop_duplicates(read_invoice_lines(spark, data_dir))


DROP_DUPLICATE_LINES_SQL = f"SELECT DISTINCT {LINE_SELECT} FROM invoice_lines"


def drop_null_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with no null in any column."""
    return cleaning.drop_nulls(read_invoice_lines(spark, data_dir))


DROP_NULL_LINES_SQL = f"SELECT {LINE_SELECT} FROM invoice_lines WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in schemas.LINE_COLUMNS
)


def drop_cancelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines whose InvoiceNo does not start with upper-case C."""
    return cleaning.drop_cancelled(read_invoice_lines(spark, data_dir))


DROP_CANCELLED_LINES_SQL = f"SELECT {LINE_SELECT} FROM invoice_lines WHERE NOT starts_with(InvoiceNo, 'C')"


def cast_invoice_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-cancelled lines with a numeric InvoiceNo, as bigint; the others are
    written to a quarantine table with their value."""
    from tillroll import workspace
    from tillroll.sources import write_stage

    kept = cleaning.drop_cancelled(read_invoice_lines(spark, data_dir))
    write_stage(
        cleaning.non_numeric_invoices(kept),
        workspace.path(spark, "tables", "invoice_quarantine", table_path(spark, data_dir, "invoice_lines")),
    )
    return cleaning.numeric_invoices(kept)


CAST_INVOICE_NUMBERS_SQL = f"""
SELECT CAST(InvoiceNo AS BIGINT) AS InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM invoice_lines
WHERE NOT starts_with(InvoiceNo, 'C') AND regexp_full_match(InvoiceNo, '[0-9]+') AND TRY_CAST(InvoiceNo AS BIGINT) IS NOT NULL
"""


def total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with Total_amount = UnitPrice x Quantity, exact."""
    return cleaning.add_total(read_invoice_lines(spark, data_dir))


TOTAL_AMOUNT_SQL = f"SELECT {LINE_SELECT}, CAST(UnitPrice * Quantity AS DECIMAL(29,2)) AS Total_amount FROM invoice_lines"
