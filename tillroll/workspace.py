"""Where jobs keep the stage tables, models and stream state they produce.

Jobs write their outputs (the clean table, the RFM table, fitted models,
stream checkpoints) below one root folder. The root is, in order:

1. the session setting ``tillroll.workspace``, when a deployment names one;
2. a ``tillroll`` folder in the session's checkpoint folder
   (``spark.checkpoint.dir``), which on a cluster is shared storage.

Only when neither is set and Spark runs in local mode does the library pick a
fresh local folder; on a cluster it refuses to guess, because a machine-local
folder would not be visible to the executors.

Stage tables are keyed by the input they were built from: its location and
the name, length and modification time of its files. Jobs over different inputs
never read each other's tables, and once an input changes, everything derived
from it is built anew.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROOT_SETTING = "tillroll.workspace"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one only when it is unset locally."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "so stage tables and checkpoints survive lost executors"
            )
        configured = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def kept(df: DataFrame) -> DataFrame:
    """The rows, written once to the checkpoint folder as Parquet and read from there.

    Like a checkpoint, later steps don't compute the rows again; but columns are
    compressed, which takes a fraction of the space.
    """
    folder = f"{checkpoint_dir(df.sparkSession)}/kept-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def root(spark: SparkSession) -> str:
    """Root folder of all outputs of this session's jobs."""
    explicit = spark.conf.get(ROOT_SETTING, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark) + "/tillroll"


def source_key(*paths: str) -> str:
    """Short stable key for a set of input locations."""
    norm = []
    for p in paths:
        norm.append(os.path.abspath(p) if "/" in p and "://" not in p and not p.startswith("file:") else p)
    return hashlib.sha1("\n".join(norm).encode("utf-8")).hexdigest()[:12]


def fingerprint(spark: SparkSession, location: str) -> int:
    """A hash of the files at a location, listed by Spark without reading them; 0 if there are none."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(location)
        return files.agg(F.coalesce(F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.lit(0))).first()[0]
    except AnalysisException:
        return 0


def path(spark: SparkSession, kind: str, name: str, *inputs: str) -> str:
    """Location of an output ``name`` of the given kind, keyed by its inputs."""
    key = source_key(*inputs, *(str(fingerprint(spark, i)) for i in inputs)) if inputs else "shared"
    return f"{root(spark)}/{kind}/{name}-{key}"
