"""Tables that grow by deliveries, kept in parts of which only some change.

Each part of a table lies in a folder of its own. A change writes the parts that
it touches to new folders; ``commit`` then lists the current folders of all
tables in one step, together with the input files taken in. A job that died
before has changed nothing, and results read earlier stay readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.sources.store import latest_stage, write_stage


def input_files(spark: SparkSession, location: str) -> dict[str, str]:
    """Files at a location with their length and modification time, listed without reading them."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(location)
        return {r.path: r.state for r in files.select("path", F.concat_ws(" ", "length", "modificationTime").alias("state")).collect()}
    except AnalysisException:
        return {}


class PartedTables:
    """The tables below ``root``, each in the parts that were committed last."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.parts: dict[str, dict[str, str]] = {}
        self.files: dict[str, str] = {}
        listed = latest_stage(spark, f"{self.root}/current")
        for r in spark.read.parquet(listed).collect() if listed else []:
            if r.table:
                self.parts.setdefault(r.table, {})[r.part] = r.place
            else:
                self.files[r.part] = r.place

    def read(self, table: str, schema: StructType, parts: Collection[str] | None = None) -> DataFrame:
        """The rows of a table, or of those of the given parts that exist."""
        current = self.parts.get(table, {})
        folders = [folder for part, folder in current.items() if parts is None or part in parts]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def replace(self, table: str, rows: DataFrame, part: str, replaced: Collection[str] = (), ordered: bool = False) -> None:
        """Write rows by their text column ``part``; the ``replaced`` parts go, with or without new rows.

        Partitions ``ordered`` by the part hold few parts each and are written as they are.
        """
        folder = f"{self.root}/{table}/{uuid.uuid4().hex}"
        if not ordered and self.spark.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true":
            rows = rows.hint("rebalance", part)  # few files for each part, several tasks for a large one
        rows.write.partitionBy(part).parquet(folder)
        written = self.spark.read.schema(StructType([StructField(part, StringType())])).parquet(folder).distinct().collect()
        kept = {name: place for name, place in self.parts.get(table, {}).items() if name not in replaced}
        self.parts[table] = kept | {r[0]: f"{folder}/{part}={r[0]}" for r in written}

    def commit(self, files: dict[str, str]) -> None:
        """List all current parts, and ``files`` as taken in."""
        self.files = self.files | files
        rows = [(table, part, folder) for table, own in self.parts.items() for part, folder in own.items()]
        rows += [(None, file, state) for file, state in self.files.items()]
        write_stage(self.spark.createDataFrame(rows, "table string, part string, place string").coalesce(1), f"{self.root}/current")
