"""Tables kept current from the feed's deliveries.

The feed is a folder to which files are added. Each job here remembers the files
that it has taken in and reads only new ones. When a file that was taken in has
changed or gone, its tables are built anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas, workspace
from tillroll.operators import cleaning, feed, upkeep
from tillroll.plans import sql
from tillroll.sources import read_invoice_lines, read_table, table_path
from tillroll.sources.parts import PartedTables, input_files
from tillroll.sources.tables import input_format


def take_in(
    spark: SparkSession, data_dir: str, name: str, add: Callable[[PartedTables, DataFrame], None], start: Callable[[PartedTables], None] | None = None, *inputs: str
) -> PartedTables:
    """The tables ``name`` of a feed after ``add`` has worked in its new files; ``start`` fills them first, from other ``inputs``."""
    location = table_path(spark, data_dir, "invoice_feed")
    root = f"{workspace.path(spark, 'deliveries', name, *inputs)}-{workspace.source_key(location)}"
    files = input_files(spark, location)
    tables = PartedTables(spark, root)
    if any(files.get(file) != state for file, state in tables.files.items()):
        tables.parts, tables.files = {}, {}
    if start and not tables.parts:
        start(tables)
    new = {file: state for file, state in files.items() if file not in tables.files}
    if new:
        add(tables, read_table(spark, list(new), schemas.INVOICE_FEED, input_format(spark)))
        tables.commit(new)
    return tables


def ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid record of the feed, typed; invalid ones go to the table ``rejected`` beside them."""

    def add(tables: PartedTables, records: DataFrame) -> None:
        delivery = F.lit(uuid.uuid4().hex)
        tables.replace("rejected", feed.quarantine(records).withColumn("delivery", delivery), "delivery")
        tables.replace("records", feed.valid_lines(records).withColumn("delivery", delivery), "delivery")

    return take_in(spark, data_dir, "feed_records", add).read("records", schemas.FEED_LINES)


def merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest valid record of each line of the feed."""

    def add(tables: PartedTables, records: DataFrame) -> None:
        upkeep.merge_lines(tables, feed.valid_lines(records))

    return take_in(spark, data_dir, "feed_lines", add).read("feed", schemas.FEED_LINES)


def clean_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean lines of the history and the feed together, kept current:
    a new delivery changes only the months that its lines touch."""

    def start(tables: PartedTables) -> None:
        raw = read_invoice_lines(spark, data_dir).select(*schemas.LINE_COLUMNS)
        upkeep.apply_changes(tables, cleaning.counted_together(raw, raw.count()))

    def add(tables: PartedTables, records: DataFrame) -> None:
        upkeep.apply_changes(tables, upkeep.merge_lines(tables, feed.valid_lines(records)))

    tables = take_in(spark, data_dir, "clean_lines", add, start, table_path(spark, data_dir, "invoice_lines"))
    return tables.read("clean", schemas.CLEAN_LINES)


CLEAN_TABLE_REFRESH_SQL = (
    "WITH "
    + sql.FEED_CHECKED_CTES
    + """,
history_and_feed AS (
    SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country FROM invoice_lines
    UNION ALL
    SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country FROM feed_merged
),"""
    + sql.clean_lines_ctes("history_and_feed")
    + " SELECT * FROM clean_lines"
)
