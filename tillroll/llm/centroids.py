"""Clusters of vectors around centroids, found with the threshold algorithm.

The nearest centroid of a vector is found without measuring all of them. For
each dimension the centroids lie in a list sorted by their value there. A search
starts in every list at the vector's own value and walks outward; each centroid
met for the first time is measured exactly. All centroids not met yet are at
least as far away as the frontiers of the lists together, so the search ends as
soon as the squared frontier distances sum up to more than the best exact one.

Vectors and centroids are whole numbers, which makes distances, sums and thus
the clusters exact, however the rows are split among tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import held

#: Whole numbers that stand for 1.0.
SCALE = 256
#: Scaled components must be smaller than this, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: Vectors searched at once.
ROWS = 2048
_BEYOND = np.int64(1 << 28)  # frontier distance of a list that is read to its end


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smaller of equally near ones, and its squared distance."""
    n, k = len(vectors), len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    lists = np.take_along_axis(centroids, order, axis=0)
    dimension = np.arange(centroids.shape[1])
    above = np.stack([np.searchsorted(lists[:, d], vectors[:, d]) for d in dimension], axis=1)
    below = above - 1
    found, best = np.full(n, k), np.full(n, np.iinfo(np.int64).max)
    met = np.zeros((n, k), bool)
    left = np.arange(n)  # vectors whose search goes on

    def frontiers(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distance to the next centroid of each list, downward and upward."""
        down = np.where(below[left] >= 0, own - lists[np.maximum(below[left], 0), dimension], _BEYOND)
        up = np.where(above[left] < k, lists[np.minimum(above[left], k - 1), dimension] - own, _BEYOND)
        return down, up

    down, up = frontiers(vectors)
    while len(left):
        downward = down <= up
        at = order[np.where(downward, below[left], above[left]), dimension]
        new = np.zeros((len(left), k), bool)
        new[np.arange(len(left))[:, None], at] = True
        new &= ~met[left]
        met[left] |= new
        for c in range(k):
            rows = left[new[:, c]]
            if len(rows):
                apart = vectors[rows] - centroids[c]
                distance = np.einsum("ij,ij->i", apart, apart)
                nearer = (distance < best[rows]) | ((distance == best[rows]) & (c < found[rows]))
                best[rows[nearer]], found[rows[nearer]] = distance[nearer], c
        below[left] -= downward
        above[left] += ~downward
        down, up = frontiers(vectors[left])
        threshold = (np.minimum(down, up) ** 2).sum(1)
        on = (threshold <= best[left]) & ~met[left].all(1)
        left, down, up = left[on], down[on], up[on]
    return found, best


def whole_vectors(rows: DataFrame, vector_col: str, size: int, id_col: str) -> DataFrame:
    """Columns ``id`` and ``vector`` (whole numbers) of the usable rows.

    Left out are vectors of another size and those with a null, non-finite or
    too large component.
    """
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE))
    small = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST / SCALE, F.lit(False)))
    usable = rows.where((F.size(vector_col) == size) & small)  # NaN counts as larger than any number
    return usable.select(F.col(id_col).alias("id"), scaled.cast("array<int>").alias("vector"))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size).astype(np.int64)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The componentwise mean, rounded down, of the vectors nearest to each centroid; one without vectors stays."""
    k, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            own = _matrix(batch.column(0), size)
            for first in range(0, len(own), ROWS):
                part = own[first : first + ROWS]
                cluster, _ = nearest(part, centroids)
                np.add.at(sums, cluster, part)
                counts += np.bincount(cluster, minlength=k)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some]), pa.array(list(sums[some]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = vectors.select("vector").mapInArrow(run, "cluster bigint, n bigint, sums array<bigint>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", F.lit(d))) for d in range(size))).alias("sums"))
    moved = centroids.copy()
    for r in totals.collect():  # a row for each centroid
        moved[r.cluster] = np.array(r.sums) // r.n
    return moved


def fit_centroids(vectors: DataFrame, size: int, count: int, rounds: int, order: Column) -> np.ndarray:
    """``count`` centroids that start as the first vectors in ``order`` and move ``rounds`` times.

    ``vectors`` come from ``whole_vectors`` and should be written, since every round
    reads them. Fewer vectors give fewer centroids.
    """
    first = vectors.orderBy(order, "vector").limit(count).select("vector").collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(vectors, centroids)
    return centroids


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id``, ``cluster`` and squared ``distance`` of each vector; no rows without centroids."""
    size = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                cluster, distance = nearest(_matrix(part.column(1), size), centroids)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.where(F.lit(len(centroids) > 0)).select("id", "vector").mapInArrow(run, f"id {kind}, cluster int, distance bigint")


def cluster_vectors(
    rows: DataFrame, order: Column, vector_col: str = "embedding", id_col: str = "vec_id", size: int = 64, count: int = 40, rounds: int = 5
) -> tuple[DataFrame, np.ndarray]:
    """Each usable vector's ``id_col``, ``cluster`` and squared ``distance``, as a written table, and the centroids.

    ``order`` is a column over ``id`` by which the first ``count`` vectors become
    the starting centroids. Unusable vectors (see ``whole_vectors``) have no row;
    repeated rows are all kept and count each time. An empty table gives no rows.
    """
    vectors = held(whole_vectors(rows, vector_col, size, id_col))
    centroids = fit_centroids(vectors, size, count, rounds, order)
    return held(assign(vectors, centroids)).withColumnRenamed("id", id_col), centroids
