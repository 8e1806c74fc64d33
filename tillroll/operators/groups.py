"""Customer groups by similar buying behaviour."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Customers are summed up in cells of the finest of these widths, in standard
#: deviations, that gives no more than MOST_CELLS; the first tells all positions apart.
CELL_WIDTHS = (1e-9, 0.01, 0.05, 0.2, 1.0)
MOST_CELLS = 100_000
#: Seeded starts of the search for centres, and steps of each at most.
STARTS, STEPS = 12, 200


def positions(rfm: DataFrame) -> list[Column]:
    """Recency, invoices and Monetary on a logarithmic scale, each with mean 0 and standard deviation 1."""
    axes = [F.log1p("Recency"), F.log1p("frequency_invoices"), F.signum("Monetary") * F.log1p(F.abs("Monetary"))]
    shape = rfm.agg(*(f(axis) for axis in axes for f in (F.avg, F.stddev_pop))).first()
    # A constant column has a spread of rounding errors at most.
    return [(axis - mean) / spread if spread and spread > 1e-9 else F.lit(0.0) for axis, mean, spread in zip(axes, shape[::2], shape[1::2])]


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point and the squared distance to it."""
    apart = ((points[:, None, :] - centres) ** 2).sum(2)
    return apart.argmin(1), apart.min(1)


def weighted_centres(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Centres of ``k`` groups with the least spread found from several seeded starts."""
    draw = np.random.default_rng(7)
    best, least = points[:k], np.inf
    for _ in range(STARTS):
        centres = points[[draw.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < k:  # far points are the likelier next centres
            chance = nearest(points, centres)[1] * weights
            centres = np.vstack([centres, points[draw.choice(len(points), p=chance / chance.sum())]])
        for _ in range(STEPS):
            own, apart = nearest(points, centres)
            size = np.bincount(own, weights, k)
            moved = np.stack([np.bincount(own, weights * axis, k) for axis in points.T], 1) / np.maximum(size, 1)[:, None]
            moved[size == 0] = points[apart.argmax()]
            if np.allclose(moved, centres, atol=1e-9):
                break
            centres = moved
        spread = (nearest(points, centres)[1] * weights).sum()
        if spread < least * (1 - 1e-9):
            best, least = centres, spread
    return best


def customer_groups(rfm: DataFrame, k: int = 4) -> DataFrame:
    """Every customer of an RFM table with ``customer_group``, 1 to ``k``.

    Groups have the least spread around their mean position; number 1 has the
    highest mean Monetary, so that numbers mean the same in every run. The
    centres are fitted on means over small cells of customers, about
    ``MOST_CELLS`` at most however many customers there are. With fewer than ``k``
    different positions there are as many groups as positions.
    """
    axes = positions(rfm)
    placed = rfm.select("CustomerID", "Recency", "frequency_invoices", "Monetary", *(axis.alias(f"axis{i}") for i, axis in enumerate(axes)))
    names = [f"axis{i}" for i in range(len(axes))]

    def cell(width: float) -> Column:
        return F.struct(*(F.round(F.col(a) / width).cast("long").alias(a) for a in names))

    # An estimate up to a tenth off is good enough to choose a width.
    counts = placed.agg(*(F.approx_count_distinct(F.xxhash64(cell(w))) for w in CELL_WIDTHS)).first()
    width = next((w for w, n in zip(CELL_WIDTHS, counts) if n <= MOST_CELLS), CELL_WIDTHS[-1])
    cells = placed.groupBy(cell(width).alias("cell")).agg(F.count("*").alias("n"), *(F.avg(a).alias(a) for a in names)).orderBy("cell").drop("cell").toPandas()
    if cells.empty:
        return placed.drop(*names).withColumn("customer_group", F.lit(None).cast("int"))
    centres = weighted_centres(cells[names].to_numpy(float), cells["n"].to_numpy(float), min(k, len(cells)))

    def distance(centre: np.ndarray) -> Column:
        return sum((F.pow(F.col(a) - float(x), 2) for a, x in zip(names, centre)), F.lit(0.0))

    closest = F.array_min(F.array(*(F.struct(distance(c).alias("apart"), F.lit(i).alias("number")) for i, c in enumerate(centres))))
    grouped = placed.withColumn("found", closest["number"]).drop(*names)
    order = grouped.groupBy("found").agg(F.avg("Monetary").alias("mean"), F.min("CustomerID").alias("least")).orderBy(F.desc("mean"), "least").collect()
    number = F.create_map(*(F.lit(x) for i, r in enumerate(order, 1) for x in (r["found"], i)))
    return grouped.withColumn("customer_group", number[F.col("found")]).drop("found")
