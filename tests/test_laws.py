"""Jobs whose rows cannot be stated in SQL are checked against the laws they
promise: exact sizes, containment, determinism under re-partitioning,
accuracy floors, error bounds of the approximations (against the exact
computation), and model persistence."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.operators import churn as churn_ops
from tillroll.plans import churn, customers, lines, sales, stages
from tillroll.sources import read_churn_requests, read_invoice_lines


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def raw_counts(spark, sf001):
    return multiset(read_invoice_lines(spark, sf001))


def test_sample_exactly_n_contained_and_partition_free(spark, sf001, raw_counts):
    a = multiset(lines.sample_lines(spark, sf001))
    assert sum(a.values()) == 10_000
    assert all(raw_counts[k] >= v for k, v in a.items())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        b = multiset(lines.sample_lines(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert a == b


def test_sample_larger_than_table_fails(spark, sf0001):
    with pytest.raises(ValueError):
        lines.sample_lines(spark, sf0001).collect()


def test_fraction_sample_size_and_containment(spark, sf001, raw_counts):
    got = multiset(lines.sample_fraction_lines(spark, sf001))
    n, f = sum(raw_counts.values()), 0.01
    assert abs(sum(got.values()) - f * n) <= 4 * math.sqrt(f * (1 - f) * n) + 1
    assert all(raw_counts[k] >= v for k, v in got.items())


def test_split_sides_and_fraction(spark, sf001):
    sides = churn.churn_train_test_split(spark, sf001)
    rows = sides.collect()
    assert len(rows) == len({r.CustomerID for r in rows}) == stages.customer_rfm(spark, sf001).count()
    test_share = sum(r.side == "test" for r in rows) / len(rows)
    assert 0.3 < test_share < 0.5


def test_split_fraction_at_a_thousand_customers_or_more(spark):
    df = spark.range(1000, 6000).select(F.col("id").alias("CustomerID"), F.lit(1).alias("Churned"))
    share = churn_ops.split(df).where(F.col("side") == "test").count() / 5000
    assert abs(share - 0.4) <= 0.03


def test_class_weight_laws(spark, sf001):
    w = churn.churn_class_weights(spark, sf001).collect()
    n_train = churn.churn_train_test_split(spark, sf001).where("side = 'train'").count()
    assert sum(r.customers for r in w) == n_train
    for r in w:
        assert r.weight * r.customers == pytest.approx(n_train / 2)


@pytest.mark.parametrize("job", [churn.churn_model_training, churn.churn_random_forest, churn.churn_boosted_trees])
def test_models_are_accurate_and_threshold_at_half(spark, sf001, job):
    rows = job(spark, sf001).collect()
    assert rows
    assert sum(r.actual == r.predicted for r in rows) / len(rows) >= 0.95
    assert all(0.0 <= r.score <= 1.0 and r.predicted == int(r.score > 0.5) for r in rows)


def test_logistic_scores_every_customer(spark, sf001):
    rows = churn.churn_logistic_model(spark, sf001).collect()
    assert len(rows) == stages.customer_rfm(spark, sf001).count()
    test = [r for r in rows if r.side == "test"]
    assert sum(r.actual == r.predicted for r in test) / len(test) >= 0.95


def test_coefficients_and_indicators(spark, sf001):
    coef = {r.feature: r.coefficient for r in churn.churn_coefficients(spark, sf001).collect()}
    assert set(coef) == {"Recency", "Frequency", "Monetary", "intercept"}
    assert coef["Recency"] > 0 and all(math.isfinite(v) for v in coef.values())
    ind = churn.churn_indicators(spark, sf001).collect()
    for model in ("logistic", "forest", "boosted"):
        mine = [r for r in ind if r.model == model]
        assert len(mine) == 3 and all(r.importance >= 0 for r in mine)
        assert next(r for r in mine if r.rank == 1).feature == "Recency"
        if model != "logistic":
            assert sum(r.importance for r in mine) == pytest.approx(1.0)


def test_model_roundtrip_scores_identically(spark, sf001):
    rows = churn.churn_model_roundtrip(spark, sf001).collect()
    assert rows and all(r.score_before == r.score_after and r.predicted_before == r.predicted_after for r in rows)


def test_comparison_matches_each_models_rows(spark, sf001):
    table = {r.model: r for r in churn.churn_model_comparison(spark, sf001).collect()}
    assert set(table) == {"logistic", "forest", "boosted"}
    lr = churn.churn_model_training(spark, sf001).collect()
    assert table["logistic"].test_customers == len(lr)
    assert table["logistic"].accuracy == pytest.approx(sum(r.actual == r.predicted for r in lr) / len(lr))
    assert all(r.accuracy >= 0.95 and 0 <= r.roc_auc <= 1 for r in table.values())


def test_request_scoring_laws(spark, sf001):
    rows = churn.churn_request_scoring(spark, sf001).collect()
    assert len(rows) == read_churn_requests(spark, sf001).count()
    agree = total = 0
    for r in rows:
        if None in (r.Recency, r.Frequency, r.Monetary):
            assert r.churn_probability is None and r.prediction is None and r.label is None
            continue
        assert r.prediction == int(r.churn_probability > 0.5)
        assert r.label == ("Churned" if r.prediction == 1 else "Not Churned")
        if 0 <= r.Frequency <= 100 and 0 <= r.Monetary <= 10_000 and (0 <= r.Recency <= 150 or 210 <= r.Recency <= 365):
            total += 1
            agree += r.prediction == int(r.Recency > 180)
    assert total and agree / total >= 0.9


def test_approx_distinct_within_five_percent(spark, sf001):
    clean = stages.clean_lines(spark, sf001).withColumn("Month", F.date_format("InvoiceDate", "yyyy-MM"))
    exact = {r.Month: r for r in clean.groupBy("Month").agg(
        F.count_distinct("CustomerID").alias("c"), F.count_distinct("InvoiceNo").alias("o")).collect()}
    got = {r.Month: r for r in sales.approx_customers_by_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    for m, r in got.items():
        assert abs(r.customers - exact[m].c) <= 0.05 * exact[m].c
        assert abs(r.orders - exact[m].o) <= 0.05 * exact[m].o


def _within_rank(values, estimate, p, tol):
    ordered = sorted(values)
    n = len(ordered)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == estimate]
    return ranks and any(abs(r - p * n) <= tol * n + 1 for r in ranks)


def test_approx_rfm_quartiles_rank_error(spark, sf001):
    table = stages.customer_rfm(spark, sf001)
    for r in customers.approx_rfm_quartiles(spark, sf001).collect():
        values = [float(x[0]) for x in table.select(r.measure).collect()]
        assert r.q1 <= r.q2 <= r.q3
        for p, q in ((0.25, r.q1), (0.5, r.q2), (0.75, r.q3)):
            assert _within_rank(values, q, p, 0.01)


def test_approx_rfm_scores_close_to_exact(spark, sf001):
    exact = {r.CustomerID: r for r in customers.rfm_scores(spark, sf001).collect()}
    approx = {r.CustomerID: r for r in customers.approx_rfm_scores(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for c, r in approx.items():
        assert r.F_Score == exact[c].F_Score
        assert abs(r.R_Score - exact[c].R_Score) <= 1 and abs(r.M_Score - exact[c].M_Score) <= 1


def test_approx_line_quantiles(spark, sf001):
    clean = stages.clean_lines(spark, sf001)
    for r in sales.approx_line_quantiles(spark, sf001).collect():
        values = [float(x[0]) for x in clean.select(r.column).collect()]
        assert r["count"] == len(values) and r.min == min(values) and r.max == max(values)
        assert r.p25 <= r.p50 <= r.p75
        for p, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _within_rank(values, q, p, 0.001)


def test_approx_top_products_bounds(spark, sf001):
    clean = stages.clean_lines(spark, sf001)
    exact = {r.Description: r["count"] for r in clean.groupBy("Description").count().collect()}
    n = sum(exact.values())
    got = sales.approx_top_products(spark, sf001).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1)) and len(got) == 10
    tenth = sorted(exact.values(), reverse=True)[9]
    listed = {r.Description for r in got}
    for r in got:
        assert abs(r.lines - exact[r.Description]) <= 0.001 * n
        assert exact[r.Description] >= tenth - 0.002 * n
    assert all(d in listed for d, c in exact.items() if c > tenth + 0.002 * n)


def test_roundtrips_do_not_double(spark, sf001):
    a = lines.clean_table_roundtrip(spark, sf001).count()
    b = lines.clean_table_roundtrip(spark, sf001).count()
    assert a == b == stages.clean_lines(spark, sf001).count()
    month = lines.clean_table_roundtrip(spark, sf001).where("Month = '2023-06'")
    assert month.count() == stages.clean_lines(spark, sf001).where(F.date_format("InvoiceDate", "yyyy-MM") == "2023-06").count()


def test_odd_data_runs_every_cleaning_job(spark, odd):
    assert lines.clean_transactions(spark, odd).where(F.col("Description").isNull()).count() == 0
    assert os.path.basename(odd) == "odd"
