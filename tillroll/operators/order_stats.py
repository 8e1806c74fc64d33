"""Exact order statistics at any scale.

``percentile`` in Spark is exact but merges a map of every distinct value in
one task, which does not survive a column with billions of distinct values.
Here the k-th smallest value is found by distributed selection instead:

1. one aggregation gives the smallest and the largest value;
2. that range is cut into equal cells, as if by the leading bits of the values,
   and one aggregation counts the rows of each cell;
3. the cell that holds the rank is the next range, until it holds one value or
   so few rows that all their values can be counted.

Every pass divides a range by up to ``CELLS``, so that a handful of passes is
enough. A pass returns ``PASS_CELLS`` short rows at most, whatever the number of
rows in the table, and there is no sketch and no shuffle of the column. Requests
for several columns, ranks, row subsets and groups share their passes. Values
keep their type (bigint identifiers are not rounded through double).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells that a range is cut into, and cells of all ranges of a pass; with very many ranges, two each.
CELLS, PASS_CELLS = 4096, 60_000


@dataclass
class Wanted:
    """Ranks (1-based, ascending order) of ``column`` among rows matching ``where``."""

    column: str
    ranks: Sequence[int]
    n: int
    where: Column | None = None
    found: dict = field(default_factory=dict)


@dataclass
class Found:
    value: object
    below: int  # rows of the subset with a smaller value
    ties: int  # rows of the subset with exactly this value


def _cell(value: Column, kind: str, cells: int) -> Column:
    """Number of the cell of ``value`` between the columns ``low`` and ``high``; never smaller for a larger value."""
    low, high = F.col("low"), F.col("high")
    if kind == "double":
        inside, width = value - low, high - low
    elif kind == "bigint":  # differences beyond 64 bits are rounded
        apart = lambda a: F.coalesce(F.try_subtract(a, low).cast("double"), a.cast("double") - low.cast("double"))
        inside, width = apart(value), apart(high)
    else:
        inside, width = (value - low).cast("double"), (high - low).cast("double")
    even = F.least(F.floor(inside / width * cells), F.lit(cells - 1))
    # Without a finite width, the ends and the signs are told apart first.
    rough = F.when(value == low, 0).when(value == high, 3).when(value < 0, 1).otherwise(2)
    return F.when(width < math.inf, even).otherwise(rough)


def _same(low, high) -> bool:
    return low == high or (low != low and high != high)  # not a number equals itself here


def _selected(values: DataFrame, ranks: dict[object, Sequence[int]]) -> dict[tuple, Found]:
    """A :class:`Found` for every group ``g`` and rank of the non-null ``v`` in ``values``."""
    kinds = {f.name: f.dataType.simpleString() for f in values.schema}
    ends = values.groupBy("g").agg(F.min("v").alias("low"), F.max("v").alias("high"), F.count("*").alias("n")).collect()
    found: dict[tuple, Found] = {}
    ranges: list[tuple] = []  # group, smallest and largest value, rows below, rows inside, ranks

    def narrowed(group, low, high, below: int, n: int, own: list[int]) -> None:
        if _same(low, high):
            found.update({(group, k): Found(low, below, n) for k in own})
        elif own:
            ranges.append((group, low, high, below, n, own))

    for r in ends:
        narrowed(r["g"], r["low"], r["high"], 0, r["n"], [k for k in ranks.get(r["g"], ()) if k <= r["n"]])
    while ranges:
        todo, ranges = ranges, []
        cells = max(2, min(CELLS, PASS_CELLS // len(todo)))
        # One row for each range that is still open: bounded by the requests.
        table = values.sparkSession.createDataFrame(
            [(i, r[0], r[1], r[2]) for i, r in enumerate(todo)], f"range int, g {kinds['g']}, low {kinds['v']}, high {kinds['v']}"
        )
        inside = values.join(F.broadcast(table), "g").where(F.col("v").between(F.col("low"), F.col("high")))
        few = sum(r[4] for r in todo) <= PASS_CELLS  # rows left, each value of which can have a cell of its own
        cell = F.col("v") if few else _cell(F.col("v"), kinds["v"], cells)
        counted = inside.groupBy("range", cell.alias("cell")).agg(F.min("v").alias("low"), F.max("v").alias("high"), F.count("*").alias("n"))
        by_range = defaultdict(list)
        for r in counted.collect():
            by_range[r["range"]].append(r)
        for number, (group, _, _, below, _, own) in enumerate(todo):
            for r in sorted(by_range[number], key=lambda r: (r["cell"] != r["cell"], r["cell"])):
                narrowed(group, r["low"], r["high"], below, r["n"], [k for k in own if below < k <= below + r["n"]])
                below += r["n"]
    missing = [(g, k) for g, own in ranks.items() for k in own if (g, k) not in found]
    if missing:
        raise RuntimeError(f"ranks not found: {missing}")
    return found


def select(df: DataFrame, wanted: Sequence[Wanted]) -> list[Wanted]:
    """Fill ``w.found[k]`` with a :class:`Found` for every wanted rank k."""
    by_kind = defaultdict(list)
    for w in wanted:
        bad = [k for k in w.ranks if not 1 <= k <= w.n]
        if bad:
            raise ValueError(f"ranks {bad} of {w.column} outside 1..{w.n}")
        kind = df.schema[w.column].dataType.simpleString()
        if w.ranks:  # small numbers are exact as doubles and share passes
            by_kind["double" if kind in ("tinyint", "smallint", "int", "float") else kind].append(w)
    for kind, own in by_kind.items():
        entries = []
        for i, w in enumerate(own):
            member = F.col(w.column).isNotNull() if w.where is None else F.col(w.column).isNotNull() & w.where
            entries.append(F.when(member, F.struct(F.lit(i).alias("g"), F.col(w.column).cast(kind).alias("v"))))
        values = df.select(F.inline(F.array_compact(F.array(*entries))))
        for (i, k), f in _selected(values, {i: w.ranks for i, w in enumerate(own)}).items():
            whole = "int" in df.schema[own[i].column].dataType.simpleString()
            own[i].found[k] = Found(int(f.value) if whole else f.value, f.below, f.ties)
    return list(wanted)


def order_statistics(df: DataFrame, column: str, ranks: Sequence[int], n: int | None = None) -> dict[int, object]:
    """The k-th smallest non-null value of ``column`` for every 1-based k."""
    if n is None:
        n = df.where(F.col(column).isNotNull()).count()
    w = Wanted(column, sorted({int(k) for k in ranks}), n)
    select(df, [w])
    return {k: f.value for k, f in w.found.items()}


def percentile_positions(n: int, probs: Sequence[float]) -> list[tuple[int, int, float]]:
    """(lower rank, upper rank, fraction) of linear interpolation at 1 + p(n-1)."""
    out = []
    for p in probs:
        pos = 1 + p * (n - 1)
        lo = int(math.floor(pos))
        frac = pos - lo
        hi = min(lo + 1, n) if frac > 0 else lo
        out.append((lo, hi, frac))
    return out


def percentile_request(column: str, probs: Sequence[float], n: int, where: Column | None = None) -> Wanted:
    spots = percentile_positions(n, probs) if n else []
    return Wanted(column, sorted({r for lo, hi, _ in spots for r in (lo, hi)}), n, where)


def interpolate(w: Wanted, probs: Sequence[float]) -> list[float | None]:
    if w.n == 0:
        return [None for _ in probs]
    out = []
    for lo, hi, frac in percentile_positions(w.n, probs):
        a, b = float(w.found[lo].value), float(w.found[hi].value)
        out.append(a + (b - a) * frac if frac > 0 else a)
    return out


def percentiles(df: DataFrame, column: str, probs: Sequence[float], n: int | None = None) -> list[float | None]:
    """Exact percentiles by linear interpolation between order statistics,
    position 1 + p(n - 1) in ascending order, as doubles."""
    if n is None:
        n = df.where(F.col(column).isNotNull()).count()
    w = percentile_request(column, probs, n)
    select(df, [w])
    return interpolate(w, probs)


def rank_cut_points(df: DataFrame, value: str, key: str, cuts: Sequence[int], n: int) -> list[tuple[object, object]]:
    """(value, key) of the rows at the given 1-based ranks of the order
    (value ascending, key ascending), keys being unique.

    Finds the value at each rank with its count of smaller values, then the
    place of the rank among that value's ties, then the key at that place
    among the tied rows: no global sort or row_number, whatever the size of
    a tie.
    """
    vw = Wanted(value, sorted(set(cuts)), n)
    select(df, [vw])
    keyed = []
    for r in cuts:
        f = vw.found[r]
        keyed.append(Wanted(key, [r - f.below], f.ties, F.col(value) == F.lit(f.value)))
    select(df, keyed)
    return [(vw.found[r].value, kw.found[r - vw.found[r].below].value) for r, kw in zip(cuts, keyed)]


def select_by_group(df: DataFrame, group: str, column: str, requests: dict, where: Column | None = None) -> dict[tuple, Found]:
    """Order statistics of ``column`` within every group of ``group``.

    ``requests`` maps a group value to (ranks, n): the 1-based ranks wanted
    and the number of non-null values in that group. All groups share the same
    passes and no group is gathered into a task.
    """
    member = F.col(column).isNotNull() if where is None else F.col(column).isNotNull() & where
    return _selected(df.where(member).select(F.col(group).alias("g"), F.col(column).alias("v")), {g: ranks for g, (ranks, _) in requests.items()})
