"""Products that a customer has not bought yet and is likely to want."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.operators.sequences import numbered
from tillroll.workspace import kept

#: Tastes that customers and products are described by, and how strongly they are held back from single purchases.
TASTES, RESTRAINT = 16, 0.1
#: Products whose tastes are sent to the executors at once, about 100 bytes each.
PRODUCTS_AT_ONCE = 200_000
#: Scores of customers for products that a task holds at once.
SCORES_AT_ONCE = 4_000_000


def _best_of(customers: DataFrame, items: np.ndarray, tastes: np.ndarray, n: int) -> DataFrame:
    """The ``n`` best of some products for each customer, without those bought."""
    shared = customers.sparkSession.sparkContext.broadcast((items, tastes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, tastes = shared.value
        step = max(1, SCORES_AT_ONCE // len(items))
        for batch in batches:
            for first in range(0, batch.num_rows, step):
                part = batch.slice(first, step)
                scores = np.array(part.column(1).to_pylist(), np.float32) @ tastes.T
                bought = part.column(2)
                owner = np.repeat(np.arange(part.num_rows), bought.value_lengths().to_numpy())
                own = bought.flatten().to_numpy()
                at = np.minimum(np.searchsorted(items, own), len(items) - 1)
                here = items[at] == own
                scores[owner[here], at[here]] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :n]  # of equals the more popular one, which has the lower number
                found = np.take_along_axis(scores, best, 1)
                row, place = np.nonzero(np.isfinite(found))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(items[best[row, place]], pa.int32()), pa.array(found[row, place], pa.float32())], ["CustomerID", "item", "score"]
                )

    return customers.select("CustomerID", "features", "bought").mapInArrow(run, "CustomerID bigint, item int, score float")


def recommendations(lines: DataFrame, n: int = 10) -> DataFrame:
    """``rank`` 1 to ``n`` of the StockCodes to recommend to each customer of ``lines``.

    Purchases are factorised into tastes of customers and of products. Every
    product of the lines is scored for every customer, in blocks of products, and
    only the best ones not bought yet leave a task. A customer gets fewer rows only
    if too few products are left.
    """
    pairs = kept(lines.select("CustomerID", "StockCode").distinct())
    products = kept(numbered(pairs.groupBy("StockCode").agg(F.count("*").alias("customers")), [F.desc("customers"), F.asc("StockCode")], "item").withColumn("item", F.col("item").cast("int")))
    people = numbered(pairs.select("CustomerID").distinct(), [F.asc("CustomerID")], "user").withColumn("user", F.col("user").cast("int"))
    bought = kept(pairs.join(products.select("StockCode", "item"), "StockCode").join(people, "CustomerID").select("CustomerID", "user", "item"))
    count = products.count()
    if not count:
        return pairs.select("CustomerID", F.lit(1).alias("rank"), "StockCode")

    model = ALS(rank=TASTES, regParam=RESTRAINT, implicitPrefs=True, userCol="user", itemCol="item", ratingCol="times", seed=7).fit(bought.withColumn("times", F.lit(1.0)))
    # One number for each product a customer bought: as long as the catalogue at most.
    own = bought.groupBy("user", "CustomerID").agg(F.collect_list("item").alias("bought"))
    customers = kept(own.join(model.userFactors.withColumnRenamed("id", "user"), "user"))
    found = []
    for first in range(1, count + 1, PRODUCTS_AT_ONCE):
        block = model.itemFactors.where(F.col("id").between(first, first + PRODUCTS_AT_ONCE - 1)).orderBy("id").toPandas()
        found.append(_best_of(customers, block["id"].to_numpy(np.int32), np.array(block["features"].tolist(), np.float32), n))
    best = Window.partitionBy("CustomerID").orderBy(F.desc("score"), "item")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.join(products, "item").select("CustomerID", "rank", "StockCode")
