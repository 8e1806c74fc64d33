"""Spellings, forecasts, recommendations and warning signs on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import statistics
import unicodedata
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import cleaning, outlook, recommend, spellings, warning_signs


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected_spellings(rows):
    """Every text compared with every other one."""
    plain = lambda t: " ".join(unicodedata.normalize("NFC", t).lower().split())
    digits = lambda t: re.sub("[^0-9]", "", t)
    counts = Counter((code, text) for code, text in rows if text is not None)
    group = {key: key for key in counts}
    for a in counts:
        for b in counts:
            x, y = plain(a[1]), plain(b[1])
            if a[0] == b[0] and digits(x) == digits(y) and edits(x, y) <= min(len(x), len(y)) // 10:
                old, new = group[a], group[b]
                group = {k: new if g == old else g for k, g in group.items()}
    best = {g: min((-counts[k], k[1]) for k in counts if group[k] == g)[1] for g in set(group.values())}
    return {k: (best[group[k]], n) for k, n in counts.items()}


def test_spellings_equal_a_comparison_of_all_texts(spark):
    rng = random.Random(4)
    rows = [("a", None), ("a", ""), ("a", " "), ("a", "Café  MUG"), ("a", "café mug "), ("b", "CAFÉ MUG"), ("b", "cafe mug")]
    rows += [("c", "set of 6 paper cups"), ("c", "set of 4 paper cups"), ("c", "set of 6 papr cups"), ("c", "SET OF 6 PAPER CUPS")] * 2
    for size in (9, 10, 19, 20, 21, 45, 110, 230):
        base = "".join(rng.choice("abc 12") for _ in range(size))
        for _ in range(14):
            text = list(base)
            for _ in range(rng.randint(0, size // 10 + 1)):
                at = rng.randrange(len(text))
                text[at : at + 1] = rng.choice(["", "x", text[at] + "é", "y"])
            rows.append((rng.choice("de"), "".join(text)))
    found = spellings.product_texts(spark.createDataFrame(rows, "StockCode string, Description string")).collect()
    assert {(r.StockCode, r.Description): (r.product_text, r.lines) for r in found} == expected_spellings(rows)
    assert len(found) == len(expected_spellings(rows))


def test_no_descriptions_give_no_spellings(spark):
    assert spellings.product_texts(spark.createDataFrame([("a", None)], "StockCode string, Description string")).collect() == []


def sale(number, when, customer, code="a", price="10.00", invoice=None):
    return (invoice or str(number), code, "mug", 1, when, Decimal(price), customer, "X")


def clean(spark, rows):
    return cleaning.clean(spark.createDataFrame(rows, schemas.INVOICE_LINES))


def test_forecast_rests_on_earlier_months_alone(spark):
    rng = random.Random(2)
    amounts = [rng.randint(90, 110) for _ in range(20)]
    amounts[4], amounts[15] = 0, 5000  # a month without sales, and one far off
    months = [dt.datetime(2023 + m // 12, m % 12 + 1, 31 if m % 12 == 0 else 5) for m in range(20)]
    rows = [sale(m + 1, months[m], 1, price=f"{a}.00") for m, a in enumerate(amounts) if a] + [sale(99, months[18], 2, "late")]
    found = sorted(outlook.product_forecast(clean(spark, rows)).collect(), key=lambda r: (r.StockCode, r.Month))
    series, late = [r for r in found if r.StockCode == "a"], [r for r in found if r.StockCode == "late"]
    assert [r.Month for r in late] == ["2024-07", "2024-08", "2024-09"] and [r.Revenue for r in late] == [10, 0, None]
    assert [r.Revenue for r in series] == [*amounts, None]
    assert [r.forecast for r in series] == [None, *(statistics.median(amounts[max(0, m - 12) : m]) for m in range(1, 21))]
    off = [abs(a - r.forecast) for a, r in zip(amounts[1:], series[1:])]
    usual = lambda m: math.sqrt(statistics.fmean(x * x for x in off[: m - 1]))
    assert [r.is_outlier for r in series] == [m >= 7 and m < 20 and off[m - 1] > 3 * usual(m) for m in range(21)]
    assert series[15].is_outlier and outlook.product_forecast(clean(spark, rows).where("false")).collect() == []


def test_recommendations_stay_in_a_customers_own_group(spark, monkeypatch):
    rng = random.Random(8)
    pairs = {(100 * g + c, f"{g}-{p}") for g in range(4) for c in range(40) for p in rng.sample(range(30), 8)}
    pairs |= {(7000, f"{g}-{p}") for g in range(4) for p in range(30)} - {(7000, "2-3")}  # has bought all but one
    lines = spark.createDataFrame(sorted(pairs), "CustomerID bigint, StockCode string")
    found = recommend.recommendations(lines.unionByName(lines)).collect()
    assert not {(r.CustomerID, r.StockCode) for r in found} & pairs
    assert [(r.rank, r.StockCode) for r in found if r.CustomerID == 7000] == [(1, "2-3")]
    ranks = {}
    for r in found:
        ranks.setdefault(r.CustomerID, []).append(r.rank)
    assert all(sorted(x) == list(range(1, 11)) for c, x in ranks.items() if c != 7000) and len(ranks) == 161
    others = [r for r in found if r.CustomerID != 7000]
    assert sum(r.StockCode.startswith(f"{r.CustomerID // 100}-") for r in others) >= 0.9 * len(others)

    monkeypatch.setattr(recommend, "PRODUCTS_AT_ONCE", 7)  # many blocks give the same products
    monkeypatch.setattr(recommend, "SCORES_AT_ONCE", 50)
    again = recommend.recommendations(lines).collect()
    same = {(r.CustomerID, r.StockCode) for r in again} & {(r.CustomerID, r.StockCode) for r in found}
    assert len(again) == len(found) and len(same) >= 0.99 * len(found)
    assert recommend.recommendations(lines.where("false")).collect() == []


def test_signs_are_measured_before_the_outcome(spark):
    day = lambda n: dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=n)
    rows = [sale(1, day(0), 1), sale(2, day(100), 1, "b"), sale(3, day(300), 1, "c"), sale(4, day(10), 2), sale(5, day(299), 3)]
    rows += [sale(0, day(50), 2, invoice="C7"), sale(0, day(200), 2, invoice="C8")]  # the second one after the cutoff
    raw = spark.createDataFrame(rows, schemas.INVOICE_LINES)
    customers = warning_signs.customer_signs(clean(spark, rows), cleaning.complete_lines(raw))
    got = {r.CustomerID: r.asDict() for r in customers.collect()}
    assert set(got) == {1, 2} and (got[1]["Churned"], got[2]["Churned"]) == (0, 1)
    assert [got[1][s] for s in warning_signs.SIGNS] == [1, 2, 2, 20.0, 2, 100, 1, 0]
    assert [got[2][s] for s in warning_signs.SIGNS] == [91, 1, 1, 10.0, 1, 0, 0, 1]
    ranked = warning_signs.ranked_signs(customers).orderBy("rank").collect()
    assert [r.sign for r in ranked] == sorted(warning_signs.SIGNS) and {r.auc for r in ranked} == {0.0, 1.0}
    alone = warning_signs.ranked_signs(customers.where(F.col("Churned") == 0)).collect()
    assert len(alone) == 8 and all(r.auc is None and r.mean_churned is None and r.mean_active is not None for r in alone)
    assert len(warning_signs.ranked_signs(customers.where("false")).collect()) == 8
