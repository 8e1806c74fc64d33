"""Stage tables shared between jobs, built on first use.

The analysis is a pipeline: cleaning writes the clean table, the RFM step
writes the customer table, training saves the churn model, and every later
report reads those outputs instead of redoing the work. A job that needs a
stage builds it when it is missing in the session's workspace (see
:mod:`tillroll.workspace`) and otherwise reads the committed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas, workspace
from tillroll.functions import is_cancelled, is_invoice_number, month_text
from tillroll.operators import cleaning, rfm
from tillroll.sources import (
    latest_stage,
    read_clean_lines,
    read_customer_rfm,
    read_invoice_lines,
    read_stage,
    table_path,
    write_stage,
)


def _lines_path(spark: SparkSession, data_dir: str) -> str:
    return table_path(spark, data_dir, "invoice_lines")


def clean_table_path(spark: SparkSession, data_dir: str) -> str:
    return workspace.path(spark, "tables", "clean_lines", _lines_path(spark, data_dir))


def clean_quarantine_path(spark: SparkSession, data_dir: str) -> str:
    return workspace.path(spark, "tables", "clean_quarantine", _lines_path(spark, data_dir))


def clean_report_path(spark: SparkSession, data_dir: str) -> str:
    return workspace.path(spark, "tables", "clean_report", _lines_path(spark, data_dir))


def write_clean_table(clean: DataFrame, path: str, ordered: bool = False) -> str:
    """Write clean lines partitioned by Month (yyyy-MM) as a new version; returns its folder.

    Without care every task writes one small file per month it holds
    (tasks x months files). Partitions ``ordered`` by time hold few months and
    are written as they are. Otherwise a rebalance on Month lets adaptive
    execution cut the output into files of the advisory size, splitting large
    months and merging small ones, so the table has few, evenly sized files.
    """
    monthly = clean.withColumn("Month", month_text("InvoiceDate"))
    # Only adaptive execution splits large months; without it a rebalance
    # would send each month to one task, so keep the tasks' own files then.
    if not ordered and clean.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true":
        monthly = monthly.hint("rebalance", "Month")
    return write_stage(monthly, path, ["Month"])


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored clean table with its explicit schema, Month included."""
    return read_clean_lines(spark, path)


def set_aside(raw: DataFrame, mode=None) -> DataFrame:
    """Distinct complete, non-cancelled lines whose InvoiceNo is not a number.

    Filtering commutes with de-duplication, so these are found with a cheap
    filter on the raw rows before the distinct step, not by a second pass
    over the de-duplicated table.
    """
    filled = cleaning.fill_mode(raw.select(*schemas.LINE_COLUMNS), "Description", mode)
    flagged = cleaning.drop_nulls(filled).where(~is_cancelled("InvoiceNo") & ~is_invoice_number("InvoiceNo"))
    return flagged.dropDuplicates().withColumn("reason", F.lit("InvoiceNo is not a number"))


def raw_profile(raw: DataFrame):
    """One pass over the raw lines giving the row count, the nulls of every
    column and the mode of Description (most rows, ties to the smallest).

    Rows are counted per Description first (merged map-side, one row per
    distinct description moves); the mode is the description with the
    smallest (-count, description).
    """
    cols = schemas.LINE_COLUMNS
    per_description = raw.groupBy("Description").agg(
        F.count("*").alias("__n"), *[F.count_if(F.col(c).isNull()).alias(f"__null_{c}") for c in cols]
    )
    rank = F.when(F.col("Description").isNotNull(), F.struct((-F.col("__n")).alias("n"), F.col("Description")))
    return per_description.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).alias("__rows"),
        *[F.coalesce(F.sum(f"__null_{c}"), F.lit(0)).alias(c) for c in cols],
        F.min_by("Description", rank).alias("__mode"),
    ).first()


def null_report(spark: SparkSession, before, after) -> DataFrame:
    """Rows and nulls per column before and after cleaning (a handful of rows)."""
    rows = []
    for stage, r, cols in (("before", before, schemas.LINE_COLUMNS), ("after", after, schemas.CLEAN_COLUMNS)):
        rows += [(stage, c, int(r[c]), int(r["__rows"])) for c in cols]
    return spark.createDataFrame(rows, "stage string, column string, nulls bigint, rows bigint")


def build_clean_table(spark: SparkSession, data_dir: str, raw: DataFrame | None = None) -> str:
    """Run the cleaning pipeline and write the clean table, the set-aside
    rows and the before/after report. Returns the clean table's path.

    The raw profile (counts and the description mode) is one pass; the clean
    write and the set-aside pass share the mode as a literal. The lines are
    shuffled once, into the order of their time: copies meet and months stay
    together.
    """
    raw = (raw if raw is not None else read_invoice_lines(spark, data_dir)).select(*schemas.LINE_COLUMNS)
    before = raw_profile(raw)
    mode = F.lit(before["__mode"]).cast("string")
    ordered = cleaning.counted_together(raw, before["__rows"])
    path = write_clean_table(cleaning.clean(ordered, mode), clean_table_path(spark, data_dir), ordered=True)
    write_stage(set_aside(raw, mode), clean_quarantine_path(spark, data_dir))
    stored = read_clean_table(spark, path).select(*schemas.CLEAN_COLUMNS)
    after = stored.agg(
        F.count("*").alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in schemas.CLEAN_COLUMNS]
    ).first()
    write_stage(null_report(spark, before, after), clean_report_path(spark, data_dir))
    return path


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean lines of a data folder, from the stage table (built if absent)."""
    path = latest_stage(spark, clean_table_path(spark, data_dir)) or build_clean_table(spark, data_dir)
    return read_clean_table(spark, path).select(*schemas.CLEAN_COLUMNS)


def rfm_table_path(spark: SparkSession, data_dir: str) -> str:
    return workspace.path(spark, "tables", "customer_rfm", _lines_path(spark, data_dir))


def build_rfm_table(spark: SparkSession, data_dir: str) -> str:
    return write_stage(rfm.customer_rfm(clean_lines(spark, data_dir)), rfm_table_path(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer RFM table of a data folder (built if absent)."""
    path = latest_stage(spark, rfm_table_path(spark, data_dir)) or build_rfm_table(spark, data_dir)
    return read_customer_rfm(spark, path)


def scored_rfm_path(spark: SparkSession, data_dir: str) -> str:
    return workspace.path(spark, "tables", "rfm_scores", _lines_path(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with R, F, M and RFM scores (stage table, built if absent)."""
    path = scored_rfm_path(spark, data_dir)
    built = latest_stage(spark, path) or write_stage(rfm.score(customer_rfm(spark, data_dir)), path)
    return read_stage(spark, built, schemas.RFM_SCORES)


def model_path(spark: SparkSession, data_dir: str, kind: str) -> str:
    return workspace.path(spark, "models", f"churn_{kind}", _lines_path(spark, data_dir))
