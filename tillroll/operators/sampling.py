"""Seeded samples of a table that do not depend on its files or partitions.

Copies of equal rows are numbered, and each copy gets a uniform number from a
seeded hash of its columns and its copy number. The same rows therefore give
the same sample however they are stored, and every copy has the same chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.workspace import kept

COPY = "__copy"
#: Copies of one row numbered by one task; a more frequent row is numbered in blocks by several.
BLOCK = 1_000_000


def with_copy_numbers(df: DataFrame) -> DataFrame:
    """``df`` with the number of each copy among equal rows.

    Equal rows are first counted, very frequent ones where they are read, so that
    a row that makes up much of the table doesn't meet in one task.
    """
    together = cleaning.counted_together(df, df.count(), df.columns)
    groups = together.groupBy(*df.columns).agg(F.sum("copies").alias("__n"))
    few = groups.where(F.col("__n") <= BLOCK).withColumn("__block", F.lit(0).cast("long"))
    many = groups.where(F.col("__n") > BLOCK).select("*", F.explode(F.expr(f"sequence(0L, (__n - 1) div {BLOCK})")).alias("__block"))
    blocks = few.unionByName(many.repartition("__block"))
    copies = F.expr(f"sequence(__block * {BLOCK}, least(__n, (__block + 1) * {BLOCK}) - 1)")
    return blocks.select(*df.columns, F.explode(copies).alias(COPY))


def _uniform(df: DataFrame, seed: int) -> F.Column:
    h = F.xxhash64(F.lit(seed), *df.columns)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))


def bernoulli(numbered: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep every row independently with chance ``fraction``."""
    return numbered.where(_uniform(numbered, seed) < F.lit(fraction)).drop(COPY)


def exactly_n(numbered: DataFrame, n: int, seed: int, total: int | None = None) -> DataFrame:
    """Exactly ``n`` rows without replacement, each row with the same chance.

    The n rows with the smallest numbers are drawn. As these numbers are uniform,
    a threshold somewhat over n in ``total``, the number of rows, nearly always
    holds enough of them, and only those below it are kept and ordered; else it is
    doubled. The whole table is thus numbered once. Fails if n exceeds the rows.
    """
    total = numbered.count() if total is None else total
    if n > total:
        raise ValueError(f"cannot draw {n} rows without replacement from {total}")
    if n == 0:
        return numbered.drop(COPY).limit(0)
    keyed = numbered.withColumn("__u", _uniform(numbered, seed))
    threshold = (n + 10 * n**0.5 + 10) / total
    while True:
        candidates = kept(keyed.where(F.col("__u") < F.lit(threshold)))
        if threshold >= 1 or candidates.count() >= n:
            return candidates.orderBy("__u", *numbered.columns).limit(n).drop("__u", COPY)
        threshold *= 2
