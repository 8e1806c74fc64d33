"""Returns, customers of a period and buying rhythm, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from tillroll import schemas
from tillroll.operators import cleaning, periods, returns, rhythm
from tillroll.plans import sales

T0 = dt.datetime(2024, 1, 25, 12, 0)


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.INVOICE_LINES)


def move(number, hour, customer, code, units, price="1.00"):
    """A sale, or a return if ``units`` is negative."""
    return (f"C{number}" if units < 0 else str(number), code, "mug", units, T0 + dt.timedelta(hours=hour), Decimal(price), customer, "X")


def settled_one_by_one(rows) -> Counter:
    """Units taken back by (customer, product, time, invoice, price), each return served from a list of what is left."""
    taken: Counter = Counter()
    for back in sorted((r for r in rows if r[3] < 0), key=lambda r: r[4]):
        lots = sorted((r[4], int(r[0]), r[5]) for r in rows if r[3] > 0 and (r[6], r[1]) == (back[6], back[1]) and r[4] <= back[4])
        wanted = -back[3]
        for lot in dict.fromkeys(lots):
            key = (back[6], back[1], *lot)
            sold = sum(r[3] for r in rows if r[3] > 0 and (r[6], r[1], r[4], int(r[0]), r[5]) == key)
            own = min(wanted, sold - taken[key])
            taken[key] += own
            wanted -= own
    return +taken


def test_returns_take_back_the_earliest_units(spark):
    rng = random.Random(6)
    # early returns, returns of too many, several at one time, and a customer with most of the lines
    rows = [move(n, rng.randrange(40), 1 if rng.random() < 0.6 else rng.randrange(2, 5), rng.choice("ab"), rng.choice([-7, -3, -1, 1, 2, 5, 9]), rng.choice(["1.00", "2.50"])) for n in range(260)]
    raw = frame(spark, rows + rows[:40])
    complete = cleaning.complete_lines(raw)
    clean = cleaning.clean(raw)
    found = returns.taken_back(clean.where("Quantity > 0"), returns.returned_lines(complete)).collect()
    expected = settled_one_by_one(rows)
    assert {(r.CustomerID, r.StockCode, r.InvoiceDate, r.InvoiceNo, r.UnitPrice): r.returned for r in found} == expected
    months = returns.net_revenue(clean, complete).collect()
    assert sum(r.returned_units for r in months) == sum(expected.values())
    assert sum(r.returned_amount for r in months) == sum(n * key[4] for key, n in expected.items())
    assert all(r.net_revenue == r.Revenue - r.returned_amount for r in months)


def test_customers_of_a_period_count_once(spark):
    rng = random.Random(2)
    rows = [(str(i), "a", "mug", 1, dt.datetime(2023, rng.choice([1, 2, 4, 12]), rng.randint(1, 28)), Decimal(1), rng.randrange(12_000), "X" if rng.random() < 0.95 else "Y") for i in range(25_000)]
    summaries = periods.daily_customers(cleaning.clean(frame(spark, rows))).checkpoint()
    found = {(r.from_month, r.to_month, r.Country): r.customers for r in periods.customers_by_period(summaries).collect()}
    months = sorted({r[4].strftime("%Y-%m") for r in rows})
    inside = lambda r, a, b, country: a <= r[4].strftime("%Y-%m") <= b and country in (None, r[7])
    exact = {(a, b, c): len({r[6] for r in rows if inside(r, a, b, c)}) for a in months for b in months if a <= b for c in (None, "X", "Y")}
    assert found.keys() == {k for k, n in exact.items() if n}
    assert all(abs(found[k] - exact[k]) <= max(1, 0.03 * exact[k]) for k in found)
    first, last = dt.date(2023, 1, 9), dt.date(2023, 4, 3)
    between = {r.Country: r.customers for r in periods.customers_between(summaries, first, last).collect()}
    assert between[None] == pytest.approx(len({r[6] for r in rows if first <= r[4].date() <= last}), rel=0.03)
    assert periods.customers_by_period(summaries.where("false")).count() == 0


def test_rhythm_recovers_the_parameters_of_made_up_customers(spark):
    rng = np.random.default_rng(4)
    r, alpha, a, b = 0.8, 30.0, 1.2, 4.0
    rows, later = [], []
    for i in range(6000):
        rate, stop, age = rng.gamma(r) / alpha, rng.beta(a, b), rng.uniform(200, 700)
        at, bought, latest, active = 0.0, 0, 0.0, rng.random() >= stop
        while active and (at := at + rng.exponential(1 / rate)) <= age:
            bought, latest, active = bought + 1, at, rng.random() >= stop
        rows.append((i, bought, latest, age))
        later.append(bool(active and at <= age + 180))
    table = spark.createDataFrame(rows, "CustomerID bigint, repeats bigint, last_days double, age_days double")
    fitted = rhythm.fit_rhythm(table)
    assert fitted[0] == pytest.approx(r, rel=0.2) and fitted[0] / fitted[1] == pytest.approx(r / alpha, rel=0.15)
    assert fitted[2] / (fitted[2] + fitted[3]) == pytest.approx(a / (a + b), rel=0.15)
    found = {r.CustomerID: r for r in rhythm.forecast(table, fitted).collect()}
    chances = np.array([found[i].return_probability for i in range(len(rows))])
    assert chances.mean() == pytest.approx(np.mean(later), abs=0.02)
    assert all(0 <= r.return_probability <= r.active_probability <= 1 for r in found.values())
    order, by_recency = np.argsort(-chances)[:2000], np.argsort([age - latest for _, _, latest, age in rows])[:2000]
    assert np.mean(np.array(later)[order]) > np.mean(np.array(later)[by_recency])  # tells buyers better than recency alone


def test_stored_summaries_serve_later_calls(spark, odd):
    once = sorted(map(str, sales.customers_in_period(spark, odd).collect()))
    assert once and sorted(map(str, sales.customers_in_period(spark, odd).collect())) == once
