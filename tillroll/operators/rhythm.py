"""Whether a customer is still active, judged by the customer's own buying rhythm.

While active, a customer buys at random times at a constant rate, and after each
purchase stops for good with a constant chance. Rates follow a gamma distribution
over the customers (shape ``r``, rate ``alpha``), chances a beta distribution
(``a``, ``b``). For a customer with x repeat purchases, the latest after t of T
days, the likelihood is

    G(r+x)/G(r) * alpha^r / (alpha+T)^(r+x) * B(a, b+x+1)/B(a, b) * (1 + e^z)
    z = ln(a / (b+x)) + (r+x) * ln((alpha+T) / (alpha+t))

with G the gamma and B the beta function; the chance of being active is
1 / (1 + e^z). The four parameters maximise the likelihood of all customers. Each
step sums the last factors for many parameter values at once in one pass over the
customers; what depends on x alone needs only the number of customers with each x.
"""

from __future__ import annotations

from itertools import combinations
from math import exp, lgamma, log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import wall_clock_micros
from tillroll.functions.lines import DAY_MICROS
from tillroll.operators.churn import CHURN_DAYS
from tillroll.workspace import checkpoint_dir

#: Logarithms of r, alpha, a and b stay within this range; their differences for slopes and curvatures.
LOWEST, HIGHEST, STEP = -12.0, 14.0, 1e-3
#: Most steps towards the maximum, and the gain per customer below which it is reached.
STEPS, GAIN = 60, 1e-10


def histories(customers: DataFrame, clean: DataFrame) -> DataFrame:
    """``repeats``, ``last_days`` and ``age_days`` of each customer up to one day after the latest purchase of all."""
    spans = clean.groupBy("CustomerID").agg(F.min("InvoiceDate").alias("first"), F.max("InvoiceDate").alias("last"))
    snapshot = spans.agg((F.max(wall_clock_micros("last")) + DAY_MICROS)).scalar()
    first = wall_clock_micros("first")
    return customers.join(spans, "CustomerID").select(
        "CustomerID",
        (F.col("frequency_invoices") - 1).alias("repeats"),
        ((wall_clock_micros("last") - first) / F.lit(DAY_MICROS)).alias("last_days"),
        ((snapshot - first) / F.lit(DAY_MICROS)).alias("age_days"),
    )


def _stopped(r: float, alpha: float, a: float, b: float) -> Column:
    """z: the logarithm of the odds of having stopped."""
    x = F.col("repeats")
    return F.log(F.lit(a) / (b + x)) + (r + x) * F.log((alpha + F.col("age_days")) / (alpha + F.col("last_days")))


def _likelihoods(groups: DataFrame, by_repeats: list[tuple[int, int]], points: np.ndarray) -> np.ndarray:
    """Log-likelihood of all customers at each row of logarithms of the parameters."""
    sums = []
    for i, (r, alpha, a, b) in enumerate(np.exp(points).tolist()):
        z = _stopped(r, alpha, a, b)
        own = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - (r + F.col("repeats")) * F.log1p(F.col("age_days") / alpha)
        sums.append(F.sum(F.col("n") * own).alias(f"p{i}"))
    row = groups.agg(*sums).first()
    beta = lambda a, b: lgamma(a) + lgamma(b) - lgamma(a + b)
    out = []
    for i, (r, alpha, a, b) in enumerate(np.exp(points).tolist()):
        apart = sum(n * (lgamma(r + x) - lgamma(r) - x * log(alpha) + beta(a, b + x + 1) - beta(a, b)) for x, n in by_repeats)
        out.append(row[i] + apart)
    return np.array(out)


def fit_rhythm(histories: DataFrame) -> tuple[float, float, float, float]:
    """r, alpha, a and b of greatest likelihood; customers with equal histories are counted together."""
    checkpoint_dir(histories.sparkSession)
    groups = histories.groupBy("repeats", "last_days", "age_days").agg(F.count("*").alias("n")).checkpoint()
    by_repeats = [tuple(r) for r in groups.groupBy("repeats").agg(F.sum("n")).collect()]  # a row for each number of purchases
    customers = sum(n for _, n in by_repeats)
    at = np.array([0.0, log(max(1.0, groups.agg(F.avg("age_days")).first()[0] or 1.0)), 0.0, 1.0])
    if not customers:
        return tuple(np.exp(at).tolist())
    value = lambda points: _likelihoods(groups, by_repeats, np.clip(points, LOWEST, HIGHEST)) / customers
    unit, pairs = np.eye(4) * STEP, list(combinations(range(4), 2))
    best = value(at[None])[0]
    for _ in range(STEPS):
        around = [at + unit, at - unit, np.array([at + unit[i] + unit[j] for i, j in pairs]), np.array([at - unit[i] - unit[j] for i, j in pairs])]
        up, down, both_up, both_down = np.split(value(np.concatenate(around)), [4, 8, 14])
        slope = (up - down) / (2 * STEP)
        curve = np.diag((up - 2 * best + down) / STEP**2)
        for k, (i, j) in enumerate(pairs):
            curve[i, j] = curve[j, i] = (both_up[k] + both_down[k] + 2 * best - up[i] - up[j] - down[i] - down[j]) / (2 * STEP**2)
        values, vectors = np.linalg.eigh(curve)
        candidates = []
        for damping in 10.0 ** np.arange(-9, 3):  # from a whole Newton step to a short one uphill
            step = vectors @ ((vectors.T @ slope) / (np.abs(values) + damping))
            candidates.append(np.clip(at + step * min(1.0, 2.0 / np.abs(step).max()), LOWEST, HIGHEST))
        found = value(np.array(candidates))
        gain = found.max() - best
        if gain > 0:
            at, best = candidates[int(found.argmax())], found.max()
        if gain < GAIN:
            break
    return tuple(exp(v) for v in at)


def forecast(histories: DataFrame, parameters: tuple[float, float, float, float], days: int = CHURN_DAYS) -> DataFrame:
    """``histories`` with the chances of still being active and of buying within ``days``."""
    r, alpha, a, b = parameters
    active = 1 / (1 + F.exp(_stopped(r, alpha, a, b)))
    none = F.exp(-(r + F.col("repeats")) * F.log1p(days / (alpha + F.col("age_days"))))  # no purchase though active
    return histories.withColumn("active_probability", active).withColumn("return_probability", F.col("active_probability") * (1 - none))
