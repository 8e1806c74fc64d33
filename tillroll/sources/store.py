"""Stage tables and models: outputs one job writes and later jobs read.

Every write makes a new version in a folder of its own, so that results handed
out earlier stay readable. A version counts only once it is whole and listed:
a job that died half way leaves the last good version in place.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def new_version(path: str) -> str:
    """A folder for the next version of the output at ``path``; later ones sort last."""
    return f"{path.rstrip('/')}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def list_version(spark: SparkSession, version: str) -> None:
    """Make a version that has been written the newest one."""
    path = version.rsplit("/", 1)[0]
    spark.range(1).select(F.lit(version)).write.mode("append").text(f"{path}/versions")


def latest_stage(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest version listed, None if there is none."""
    try:
        return spark.read.text(f"{path.rstrip('/')}/versions").agg(F.max("value")).first()[0]
    except AnalysisException:
        return None


def write_stage(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write a new version of the table at ``path``; returns the version's own folder."""
    version = new_version(path)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    list_version(df.sparkSession, version)
    return version


def stage_exists(spark: SparkSession, path: str) -> bool:
    return latest_stage(spark, path) is not None


def read_stage(spark: SparkSession, version: str, schema: StructType) -> DataFrame:
    """Read a version of a stage back with its explicit schema."""
    return spark.read.schema(schema).parquet(version)
