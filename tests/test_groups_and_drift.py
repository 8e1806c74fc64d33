"""Customer groups and drift of scoring requests on small rows made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np

from tillroll import schemas
from tillroll.operators import drift, groups


def customers(spark, rows):
    return spark.createDataFrame([(i, r, n, n, float(m)) for i, r, n, m in rows], schemas.CUSTOMER_RFM)


def planted(seed=3):
    """Forty customers around each of four habits, from the highest spenders down."""
    rng = random.Random(seed)
    habits = [(5, 200, 50_000), (10, 20, 2_000), (300, 15, 300), (350, 1, 20)]
    return [(100 * g + i, int(r * rng.uniform(0.9, 1.1)), max(1, int(n * rng.uniform(0.9, 1.1))), m * rng.uniform(0.9, 1.1)) for g, (r, n, m) in enumerate(habits) for i in range(40)]


def test_planted_groups_are_found_and_keep_their_numbers(spark, monkeypatch):
    rows = planted()
    found = {r.CustomerID: r.customer_group for r in groups.customer_groups(customers(spark, rows)).collect()}
    assert found == {i: i // 100 + 1 for i, *_ in rows}
    random.Random(1).shuffle(rows)
    monkeypatch.setattr(groups, "MOST_CELLS", 60)  # coarser cells give the same groups
    again = groups.customer_groups(customers(spark, rows).repartition(5)).collect()
    assert {r.CustomerID: r.customer_group for r in again} == found


def test_few_positions_and_no_customers(spark):
    few = customers(spark, [(1, 5, 1, 10), (2, 5, 1, 10), (3, 5, 1, -4)])
    assert sorted((r.CustomerID, r.customer_group) for r in groups.customer_groups(few).collect()) == [(1, 1), (2, 1), (3, 2)]
    assert groups.customer_groups(few.where("false")).collect() == []


def test_centres_reach_the_least_spread_of_all_divisions():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(9, 3))
    spread = lambda own: sum(((points[own == g] - points[own == g].mean(0)) ** 2).sum() for g in set(own.tolist()))
    least = min(spread(np.array([n // 3**i % 3 for i in range(9)])) for n in range(3**9))
    own, _ = groups.nearest(points, groups.weighted_centres(points, np.ones(9), 3))
    assert spread(own) <= 1.05 * least


def test_drift_counts_missing_and_outside_and_is_zero_for_like_profiles(spark):
    rfm = customers(spark, [(i, i, i, i) for i in range(1, 81)])
    schema = "request_id bigint, Recency double, Frequency double, Monetary double"
    sent = [(i, float(i), 80.0, float("nan") if i == 1 else 1000.0) for i in range(1, 81)]
    found = {r.feature: r for r in drift.request_drift(spark.createDataFrame(sent, schema), rfm).collect()}
    assert (found["Recency"].missing, found["Recency"].outside, found["Recency"].drift) == (0, 0, 0.0)
    assert (found["Monetary"].missing, found["Monetary"].outside) == (1, 79)
    expected = (1 - 0.125) * math.log(1 / 0.125) + 7 * (0.0001 - 0.125) * math.log(0.0001 / 0.125)
    assert math.isclose(found["Frequency"].drift, expected)
    assert all(r.drift is None for r in drift.request_drift(spark.createDataFrame([], schema), rfm).collect())
    assert all(r.drift is None and r.outside == 0 for r in drift.request_drift(spark.createDataFrame(sent, schema), rfm.where("false")).collect())
