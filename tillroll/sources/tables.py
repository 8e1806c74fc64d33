"""Readers of the input tables, and text exports of them.

A data folder holds one dataset per table, ``<name>.parquet`` by default. With
the session setting ``tillroll.format`` at ``csv`` or ``json`` every job reads
``<name>.csv`` or ``<name>.json`` instead, with the same explicit schemas, so
that an export gives the same typed rows as the table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll import schemas

FORMAT_SETTING = "tillroll.format"

_TIMES = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}
#: Text is kept exactly: blanks are data, a quote within a value is doubled, a backslash is just a backslash.
_CSV = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, **_TIMES}
#: What the CSV reader takes an unquoted empty value for: a text that no table holds, so that quoted empty text isn't missing.
_MISSING = "\x00missing\x00"
#: Rows in one file of an export. A compressed file can't be split, so one task reads a whole file.
EXPORT_FILE_ROWS = 500_000


def input_format(spark: SparkSession) -> str:
    """Format of the input tables in this session: parquet, csv or json."""
    return spark.conf.get(FORMAT_SETTING, "parquet")


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.{input_format(spark)}"


def read_table(spark: SparkSession, path: str | list[str], schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read one table, from its folder or from some of its files, with an explicit schema (never inferred).

    A text file that doesn't fit the schema fails the job. In CSV an empty
    value is missing and a quoted empty one is empty text.
    """
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(*([path] if isinstance(path, str) else path))
    if fmt == "csv":
        return reader.options(multiLine=True, mode="FAILFAST", nullValue=_MISSING, **_CSV).csv(path)
    if fmt == "json":
        return reader.options(mode="FAILFAST", **_TIMES).json(path)
    raise ValueError(f"unsupported format {fmt!r}")


def write_export(df: DataFrame, path: str, fmt: str) -> None:
    """Write a table as ``csv`` (with a header line) or ``json`` (one object per line) that ``read_table`` reads back unchanged.

    The files are compressed with gzip: as plain text they take many times the space of the table.
    """
    if fmt not in ("csv", "json"):
        raise ValueError(f"unsupported format {fmt!r}")
    options = _CSV if fmt == "csv" else _TIMES
    df.write.options(maxRecordsPerFile=EXPORT_FILE_ROWS, compression="gzip", **options).format(fmt).save(path)


def _read_input(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    return read_table(spark, table_path(spark, data_dir, name), schema, input_format(spark))


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_input(spark, data_dir, "invoice_lines", schemas.INVOICE_LINES)


def read_invoice_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_input(spark, data_dir, "invoice_feed", schemas.INVOICE_FEED)


def read_churn_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_input(spark, data_dir, "churn_requests", schemas.CHURN_REQUESTS)


def read_churn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_input(spark, data_dir, "churn_predictions", schemas.CHURN_PREDICTIONS)


def read_clean_lines(spark: SparkSession, path: str) -> DataFrame:
    """A clean table written by the cleaning job (partitioned by Month);
    the Month column is kept, so filters on it prune partitions."""
    return spark.read.schema(schemas.CLEAN_TABLE).parquet(path)


def read_customer_rfm(spark: SparkSession, path: str) -> DataFrame:
    """A customer RFM table written by the RFM job."""
    return spark.read.schema(schemas.CUSTOMER_RFM).parquet(path)
