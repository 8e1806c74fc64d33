"""Connected components of very large graphs by repeated contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``: the component of each node that has an edge.

    ``edges`` has columns ``a`` and ``b`` of one type; the root is a node of the
    component. Each round hooks every node to its smallest neighbour and
    contracts the edges, which at least halves the nodes left, so that rounds
    grow with the logarithm of a component's diameter at most. Nothing but the
    number of remaining edges reaches the driver. Nodes need no table of their
    own: one without edges has no row in the result.
    """
    checkpoint_dir(edges.sparkSession)
    left = edges.where("a <> b").distinct().checkpoint()
    hooks = []
    while not left.isEmpty():
        ends = left.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        hook = (
            ends.groupBy(F.col("e.a").alias("node"))
            .agg(F.min("e.b").alias("least"))
            .select("node", F.least("node", "least").alias("root"))
            .checkpoint()
        )
        hooks.append(hook)
        for end in ("a", "b"):
            left = left.join(hook.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        left = left.where("a <> b").distinct().checkpoint()
    if not hooks:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).where("false")

    def lifted(upper: DataFrame, lower: DataFrame) -> DataFrame:
        """Roots of ``lower`` replaced by their own roots of the later rounds."""
        above = upper.select(F.col("node").alias("root"), F.col("root").alias("top"))
        return lower.join(above, "root", "left").select("node", F.coalesce("top", "root").alias("root"))

    return reduce(lifted, reversed(hooks))
