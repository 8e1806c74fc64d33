"""How far scoring requests have moved from the customers a model learned from."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators import order_stats

#: Request column and the customer column that it stands for.
FEATURES = {"Recency": "Recency", "Frequency": "frequency_lines", "Monetary": "Monetary"}
BINS = 8
#: Shares below this one count as this one, so that an empty bin doesn't make the drift infinite.
LEAST_SHARE = 0.0001


def _bin_counts(column: str, cuts: list[float]) -> Column:
    """Values in each bin; a bin holds its upper cut, not its lower one."""
    value = F.col(column)
    edges = [None, *cuts, None]
    inside = [(F.lit(True) if low is None else value > low) & (value.isNotNull() if high is None else value <= high) for low, high in zip(edges, edges[1:])]
    return F.array(*(F.count_if(x) for x in inside))


def stability_index(found: list[int], expected: list[int]) -> float | None:
    """Sum over bins of (p - c) ln(p / c) for the shares p and c; null if either side is empty."""
    if not sum(found) or not sum(expected):
        return None
    shares = [(max(f / sum(found), LEAST_SHARE), max(e / sum(expected), LEAST_SHARE)) for f, e in zip(found, expected)]
    return sum((p - c) * math.log(p / c) for p, c in shares)


def request_drift(requests: DataFrame, rfm: DataFrame) -> DataFrame:
    """A row per feature: ``missing`` requests, those ``outside`` the customers' range, and ``drift``.

    Bins are cut at the customers' eighths. Only counts per bin leave the executors.
    """
    customers = rfm.select(*(F.col(c).cast("double").alias(f) for f, c in FEATURES.items()))
    sent = requests.select(*(F.nanvl(F.col(f).cast("double"), F.lit(None)).alias(f) for f in FEATURES))
    ends = customers.agg(F.count("*").alias("n"), *(g(f).alias(f"{f}_{g.__name__}") for f in FEATURES for g in (F.min, F.max))).first()

    probs = [i / BINS for i in range(1, BINS)]
    wanted = [order_stats.percentile_request(f, probs, ends["n"]) for f in FEATURES]
    order_stats.select(customers, wanted)
    cuts = {f: sorted({x for x in order_stats.interpolate(w, probs) if x is not None}) for f, w in zip(FEATURES, wanted)}

    bins = [_bin_counts(f, cuts[f]).alias(f) for f in FEATURES]
    outside = [F.count_if((F.col(f) < ends[f"{f}_min"]) | (F.col(f) > ends[f"{f}_max"])).alias(f"{f}_outside") for f in FEATURES]
    expected = customers.agg(*bins).first()
    found = sent.agg(*bins, *outside, *(F.count_if(F.col(f).isNull()).alias(f"{f}_missing") for f in FEATURES)).first()
    rows = [(f, found[f"{f}_missing"], found[f"{f}_outside"], stability_index(found[f], expected[f])) for f in FEATURES]
    return requests.sparkSession.createDataFrame(rows, "feature string, missing bigint, outside bigint, drift double")
