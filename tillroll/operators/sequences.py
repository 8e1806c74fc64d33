"""Order at any scale: the previous row within a key, and ranks over all rows.

A window ``lag`` partitioned by key puts every row of a key into one task,
which fails when one key (a wholesale customer) holds a large share of all
rows. Here the rows are range-partitioned on (key, order) instead, so a big
key is spread over consecutive partitions. Inside a partition the previous
row comes from a window over (partition, key). The first row of a key in a
partition takes the last row of the nearest earlier non-empty partition,
when that row has the same key; those last rows form a table of one row per
partition, bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.workspace import checkpoint_dir, kept


def with_previous(df: DataFrame, key: str, order: list[str], carry: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for every column in ``carry``: its value on the
    previous row of the same key in ``order`` (null on a key's first row)."""
    checkpoint_dir(df.sparkSession)
    # Checkpointed so the partition ids used below refer to the same rows.
    ranged = df.repartitionByRange(key, *order).withColumn("__pid", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("__pid", key).orderBy(*order)
    local = ranged.select(
        "*",
        *[F.lag(c).over(inside).alias(prefix + c) for c in carry],
        (F.row_number().over(inside) == 1).alias("__first"),
    )
    ordering = F.struct(*[F.col(c) for c in (key, *order)])
    last = ranged.groupBy("__pid").agg(F.max_by(F.struct(key, *carry), ordering).alias("__last"))
    earlier = Window.orderBy("__pid")
    # One row per partition: the nearest earlier partition's last row.
    boundary = last.select("__pid", F.lag("__last").over(earlier).alias("__before"))
    joined = local.join(F.broadcast(boundary), "__pid", "left")
    same_key = F.col("__first") & (F.col(f"__before.{key}") == F.col(key))
    out = joined.select(
        *[c for c in df.columns],
        *[
            F.when(same_key, F.col(f"__before.{c}")).otherwise(F.col(prefix + c)).alias(prefix + c)
            for c in carry
        ],
    )
    return out


def numbered(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with a first column that numbers all rows 1..n in ``order``, which must tell any two rows apart.

    Rows are range-partitioned in that order and numbered within each
    partition, after the rows of all partitions before it; no task sees more
    than its own part.
    """
    ranged = kept(df.repartitionByRange(*order).withColumn("__pid", F.spark_partition_id()))
    earlier = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    sizes = ranged.groupBy("__pid").count()
    before = sizes.select("__pid", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__before"))
    inside = F.row_number().over(Window.partitionBy("__pid").orderBy(*order))
    return ranged.join(F.broadcast(before), "__pid").select((F.col("__before") + inside).alias(name), *df.columns)
