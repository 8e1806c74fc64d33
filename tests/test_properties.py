"""Property tests: exact selection equals sorting, on random data with ties,
negatives and nulls, under any partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.operators import order_stats

values = st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=1, max_size=300)


@settings(max_examples=15, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=values, parts=st.integers(1, 9), picks=st.lists(st.floats(0, 1), min_size=1, max_size=4))
def test_selection_equals_sorting(spark, data, parts, picks):
    present = sorted(v for v in data if v is not None)
    if not present:
        return
    ranks = sorted({1 + int(p * (len(present) - 1)) for p in picks})
    df = spark.createDataFrame([(v,) for v in data], "v bigint").repartition(parts)
    got = order_stats.order_statistics(df, "v", ranks)
    assert got == {k: present[k - 1] for k in ranks}


@settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.lists(st.integers(0, 20), min_size=2, max_size=200))
def test_percentiles_equal_linear_interpolation(spark, data):
    import numpy as np

    df = spark.createDataFrame([(float(v),) for v in data], "v double").repartition(3)
    got = order_stats.percentiles(df, "v", [0.25, 0.5, 0.75])
    expected = np.percentile(np.array(data, dtype=float), [25, 50, 75], method="linear")
    assert all(abs(a - b) < 1e-9 for a, b in zip(got, expected))
