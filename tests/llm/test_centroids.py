"""Centroid clusters against measuring every centroid."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import centroids


@pytest.mark.parametrize("count, size, spread", [(1, 3, 5), (5, 2, 3), (40, 64, 150), (40, 64, 2), (7, 5, centroids.LARGEST - 1)])
def test_nearest_equals_measuring_all(count, size, spread):
    random = np.random.default_rng(count + size)
    middles, vectors = random.integers(-spread, spread, (count, size)), random.integers(-spread, spread, (400, size))
    distances = ((vectors[:, None] - middles[None]) ** 2).sum(2)
    found, distance = centroids.nearest(vectors, middles)
    assert (found == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def plain_clusters(vectors: np.ndarray, count: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    middles = vectors[:count].copy()
    for _ in range(rounds):
        nearest = ((vectors[:, None] - middles[None]) ** 2).sum(2).argmin(1)
        middles = np.array([vectors[nearest == c].sum(0) // (nearest == c).sum() if (nearest == c).any() else m for c, m in enumerate(middles)])
    return middles, ((vectors[:, None] - middles[None]) ** 2).sum(2).argmin(1)


def test_clusters_equal_a_plain_version_and_skip_unusable_rows(spark):
    values = np.random.default_rng(2).normal(size=(300, 4)).round(3)
    values[100:200] = values[0]  # a third of all rows is the same
    rows = [(i, v) for i, v in enumerate(values.tolist())]
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 0.0, 0.0]), (903, [float("nan"), 0.0, 0.0, 0.0]), (904, [float("inf"), 0.0, 0.0, 0.0]), (905, [1e9, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").withColumns({"cluster": F.lit("x"), "id": F.lit(1)})
    found, middles = centroids.cluster_vectors(table, F.col("id"), size=4, count=6, rounds=3)
    expected, nearest = plain_clusters(np.floor(values * 256).astype(np.int64), 6, 3)
    assert (middles == expected).all()
    assert {r.vec_id: r.cluster for r in found.collect()} == dict(enumerate(nearest.tolist()))
    assert centroids.cluster_vectors(table.where("false"), F.col("id"), size=4)[0].count() == 0
