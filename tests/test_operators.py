"""Operators on small hand-made frames, including odd rows: nulls, ties,
repeats, prefixes, coinciding cut points, empty classes."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import churn, cleaning, feed, metrics, order_stats, profiling, rfm, sales

T0 = dt.datetime(2024, 1, 1, 12, 0)


def line(inv="100", code="1", desc="a", qty=1, ts=T0, price="1.00", cust=1, country="X"):
    return (inv, code, desc, qty, ts, Decimal(price) if price is not None else None, cust, country)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, schemas.INVOICE_LINES)


def test_mode_fill_ties_go_to_smallest(spark):
    df = lines_df(spark, [line(desc=d, code=str(i)) for i, d in enumerate(["b", "a", "b", "a", None])])
    got = [r.Description for r in cleaning.fill_mode(df).orderBy("StockCode").collect()]
    assert got == ["b", "a", "b", "a", "a"]


def test_mode_fill_with_no_values_keeps_nulls(spark):
    df = lines_df(spark, [line(desc=None), line(desc=None, code="2")])
    assert cleaning.fill_mode(df).where(F.col("Description").isNull()).count() == 2


def test_duplicates_with_nulls_are_equal(spark):
    empty = (None,) * 8
    df = spark.createDataFrame([empty, empty, line()], schemas.INVOICE_LINES)
    assert profiling.duplicate_count(df).first().duplicates == 1
    assert cleaning.drop_duplicates(df).count() == 2


def test_only_upper_case_c_marks_cancellations(spark):
    df = lines_df(spark, [line(inv=i) for i in ["C100", "c100", "100", "A100", " C100"]])
    kept = sorted(r.InvoiceNo for r in cleaning.drop_cancelled(df).collect())
    assert kept == [" C100", "100", "A100", "c100"]
    numeric = [r.InvoiceNo for r in cleaning.numeric_invoices(cleaning.drop_cancelled(df)).collect()]
    assert numeric == [100]
    aside = sorted(r.InvoiceNo for r in cleaning.non_numeric_invoices(cleaning.drop_cancelled(df)).collect())
    assert aside == [" C100", "A100", "c100"]


def test_invoice_numbers_must_fit_64_bits_and_be_ascii_digits(spark):
    df = lines_df(spark, [line(inv=i) for i in ["0042", "99999999999999999999", "١٢٣", "12\n"]])
    assert [r.InvoiceNo for r in cleaning.numeric_invoices(df).collect()] == [42]


def test_clean_keeps_negative_quantities_and_prices(spark):
    df = lines_df(spark, [line(qty=-3, price="-2.50"), line(qty=5, price="0.00", code="2")])
    got = sorted((r.Quantity, r.Total_amount) for r in cleaning.clean(df).collect())
    assert got == [(-3, Decimal("7.50")), (5, Decimal("0.00"))]


def test_recency_counts_whole_elapsed_days(spark):
    rows = [line(cust=1, ts=dt.datetime(2024, 1, 1, 12)), line(cust=2, ts=dt.datetime(2024, 1, 2, 0), code="2")]
    clean = cleaning.clean(lines_df(spark, rows))
    got = {r.CustomerID: r.Recency for r in rfm.customer_rfm(clean).collect()}
    # snapshot = 2024-01-03 00:00; 36 hours is one day, not two calendar days
    assert got == {1: 1, 2: 1}


def test_rfm_ignores_null_customers_and_sums_to_revenue(spark):
    rows = [line(cust=None), line(cust=7, price="2.00", qty=3, code="2"), line(cust=7, code="3", inv="101")]
    df = lines_df(spark, rows)
    got = rfm.customer_rfm(df.withColumn("Total_amount", F.col("UnitPrice") * F.col("Quantity"))).collect()
    assert [(r.CustomerID, r.frequency_lines, r.frequency_invoices, r.Monetary) for r in got] == [(7, 2, 2, 7.0)]


def rfm_frame(spark, recency, freq, monetary):
    rows = [(i + 1, r, f, f, float(m)) for i, (r, f, m) in enumerate(zip(recency, freq, monetary))]
    return spark.createDataFrame(rows, schemas.CUSTOMER_RFM)


def test_value_quartile_scores_share_ties(spark):
    rec = [1, 5, 9, 9, 9, 20, 40, 100]
    df = rfm_frame(spark, rec, [1] * 8, range(1, 9))
    edges = rfm.value_cut_points(df, "Recency", 8)
    assert edges == [1.0, 8.0, 9.0, 25.0, 100.0]
    got = [r.R_Score for r in rfm.score(df).orderBy("CustomerID").collect()]
    assert got == [4, 4, 3, 3, 3, 2, 1, 1]


def test_rank_quartile_scores_split_ties_by_customer(spark):
    df = rfm_frame(spark, range(1, 9), [1, 1, 1, 1, 1, 2, 3, 9], range(1, 9))
    got = [r.F_Score for r in rfm.score(df).orderBy("CustomerID").collect()]
    assert got == [1, 1, 2, 2, 3, 3, 4, 4]


def test_rank_scores_match_a_global_row_number(spark):
    rnd = random.Random(7)
    n = 203
    freq = [rnd.choice([1, 1, 1, 2, 3, 5, 8]) for _ in range(n)]
    df = rfm_frame(spark, [rnd.randint(1, 400) for _ in range(n)], freq, [rnd.random() for _ in range(n)])
    order = sorted(range(n), key=lambda i: (freq[i], i + 1))
    rank = {order[k] + 1: k + 1 for k in range(n)}
    expected = {c: next(q for q in (1, 2, 3, 4) if r <= 1 + q * (n - 1) / 4) for c, r in rank.items()}
    got = {r.CustomerID: r.F_Score for r in rfm.score(df.repartition(5)).collect()}
    assert got == expected


def test_coinciding_edges_fail_or_merge(spark):
    df = rfm_frame(spark, [1, 1, 1, 1, 1, 2, 3, 9], [1] * 8, range(1, 9))
    with pytest.raises(rfm.EdgesNotUnique):
        rfm.score(df)
    merged = rfm.score(df, on_ties="merge").orderBy("CustomerID").collect()
    assert [r.R_Score for r in merged] == [4, 4, 4, 4, 4, 2, 1, 1]


def test_histogram_last_bin_holds_the_maximum(spark):
    df = spark.createDataFrame([(float(x),) for x in range(11)], "Recency double")
    got = [r.customers for r in churn.recency_histogram(df, bins=5).collect()]
    assert got == [2, 2, 2, 2, 3]


def test_histogram_of_one_value_spans_one_unit(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "Recency double")
    got = churn.recency_histogram(df, bins=30).collect()
    assert got[0].low == 4.5 and got[-1].high == 5.5 and sum(r.customers for r in got) == 2


def test_report_without_predicted_positives(spark):
    df = spark.createDataFrame([(1, 0), (0, 0), (1, 0)], "actual int, predicted int")
    rep = {r.label: r for r in metrics.class_report(df, None).collect()}
    assert rep["1"].precision == 0.0 and rep["1"].recall == 0.0 and rep["1"].f1 == 0.0
    assert rep["accuracy"].f1 == pytest.approx(1 / 3) and rep["accuracy"].support == 3
    assert rep["0"].precision == pytest.approx(1 / 3)


def test_confusion_has_all_four_cells(spark):
    df = spark.createDataFrame([("m", 1, 1)], "model string, actual int, predicted int")
    got = {(r.actual, r.predicted): r.n for r in metrics.confusion(df).collect()}
    assert got == {(0, 0): 0, (0, 1): 0, (1, 0): 0, (1, 1): 1}


def brute_auc(rows):
    pos = [s for a, s in rows if a == 1]
    neg = [s for a, s in rows if a == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p, q in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_roc_auc_counts_ties_as_half_across_partitions(spark):
    rnd = random.Random(3)
    rows = [("m" + str(i % 2), rnd.randint(0, 1), round(rnd.random(), 1)) for i in range(400)]
    df = spark.createDataFrame(rows, "model string, actual int, score double").repartition(7)
    got = {r.model: r.roc_auc for r in metrics.roc_auc(df).collect()}
    for m in ("m0", "m1"):
        assert got[m] == pytest.approx(brute_auc([(a, s) for mm, a, s in rows if mm == m]))


def test_roc_auc_is_null_without_a_class(spark):
    df = spark.createDataFrame([("m", 1, 0.5), ("m", 1, 0.7)], "model string, actual int, score double")
    assert metrics.roc_auc(df).first().roc_auc is None


def test_order_statistics_match_sorting(spark):
    rnd = random.Random(11)
    values = [rnd.choice([1, 2, 2, 3, 10, 10, 10, 42]) * 1.0 for _ in range(500)] + [rnd.random() for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(9)
    ranks = [1, 2, 100, 400, 401, 799, 800]
    got = order_stats.order_statistics(df, "v", ranks)
    ordered = sorted(values)
    assert got == {k: ordered[k - 1] for k in ranks}


def test_percentiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 5, 9, 9, 9, 20, 40, 100]], "v double")
    assert order_stats.percentiles(df, "v", [0.25, 0.5, 0.75]) == [8.0, 9.0, 25.0]


# Feed field texts below are made up for the test, several deliberately malformed.
@pytest.mark.parametrize(
    "field,text,ok",
    [
        ("Quantity", " 12 ", True), ("Quantity", "12x", False), ("Quantity", "N/A", False), ("Quantity", "", False),
        ("Quantity", "-4", True), ("Quantity", "99999999999", False), ("UnitPrice", "2.5", True),
        ("UnitPrice", "2,50", False), ("UnitPrice", "2.555", False), ("UnitPrice", " 2.50", False),
        ("UnitPrice", "-0.01", True), ("InvoiceDate", "2024-02-30 09:15:00", False),
        ("InvoiceDate", "2024-02-29 09:15:00", True), ("InvoiceDate", "2024-1-01 10:00:00", False),
        ("InvoiceDate", "31/13/2024 10:00", False), ("InvoiceDate", "2024-01-01 24:00:00", False),
        ("CustomerID", "123.0", True), ("CustomerID", "123.00", False), ("CustomerID", "", True),
        ("CustomerID", "  ", True), ("CustomerID", "12a", False), ("InvoiceNo", "", False),
    ],
)
def test_feed_field_rules(spark, field, text, ok):
    base = {"line_id": "1/1", "batch_id": 1, "arrived_at": T0, "InvoiceNo": "1", "StockCode": "S", "Description": "d",
            "Quantity": "1", "InvoiceDate": "2024-01-01 10:00:00", "UnitPrice": "1.00", "CustomerID": "5", "Country": "X"}
    base[field] = text
    df = spark.createDataFrame([tuple(base[f.name] for f in schemas.INVOICE_FEED.fields)], schemas.INVOICE_FEED)
    reason = feed.with_reason(df).first().reason
    assert (reason is None) == ok
    if not ok:
        assert reason == field


def test_feed_typing_blanks_and_suffixes(spark):
    # made-up record with a blank description, padded quantity and ".0" customer
    row = ("1/1", 1, T0, "1", "S", "  ", " 7 ", "2024-01-01 10:00:00", "2.5", "42.0", "X")
    got = feed.valid_lines(spark.createDataFrame([row], schemas.INVOICE_FEED)).first()
    assert got.Description is None and got.Quantity == 7 and got.UnitPrice == Decimal("2.50") and got.CustomerID == 42


def test_merge_is_idempotent_and_grouping_free(spark):
    def rec(line_id, batch, hour, qty):
        return (line_id, batch, dt.datetime(2024, 1, 1, hour), "1", "S", "d", qty, T0, Decimal("1.00"), 5, "X")

    b1 = spark.createDataFrame([rec("a", 1, 1, 1), rec("b", 1, 1, 2)], schemas.FEED_LINES)
    b2 = spark.createDataFrame([rec("a", 2, 5, 9), rec("b", 2, 6, 2)], schemas.FEED_LINES)
    one_by_one = feed.latest_per_line(feed.latest_per_line(b1).unionByName(b2))
    at_once = feed.latest_per_line(b1.unionByName(b2))
    again = feed.latest_per_line(one_by_one.unionByName(b2))
    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(one_by_one) == key(at_once) == key(again)
    assert {r.line_id: r.Quantity for r in at_once.collect()} == {"a": 9, "b": 2}


def test_top_products_break_ties_by_code_point(spark):
    units = spark.createDataFrame([("b", 5), ("a", 5), ("É", 5), ("Z", 9)], "Description string, Quantity bigint")
    got = [(r.rank, r.Description) for r in sales.top_products(units, 3).collect()]
    assert got == [(1, "Z"), (2, "a"), (3, "b")]


def test_kpis_of_no_lines_are_zero(spark):
    empty = spark.createDataFrame([], schemas.CLEAN_LINES)
    r = sales.kpis(empty).first()
    assert (r.total_revenue, r.customers, r.orders) == (Decimal("0.00"), 0, 0)


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(5000).select(F.col("id").alias("CustomerID"), F.lit(0).alias("Churned"))
    a = {r.CustomerID: r.side for r in churn.split(df.repartition(1)).collect()}
    b = {r.CustomerID: r.side for r in churn.split(df.repartition(13)).collect()}
    assert a == b
    share = sum(1 for s in a.values() if s == "test") / len(a)
    assert abs(share - 0.4) < 0.03


def test_wall_clock_arithmetic_ignores_the_session_time_zone(spark):
    from tillroll.functions import elapsed_days, wall_clock_micros

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql(
            "select timestamp_ntz'2024-03-09 12:00:00' a, timestamp_ntz'2024-03-10 12:00:00' b, "
            "timestamp_ntz'2024-03-10 02:30:00.123456' c"
        )
        r = df.select(elapsed_days("a", "b").alias("d"), wall_clock_micros("c").alias("w")).first()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    # 02:30 on that day does not exist in New York; the wall clock still reads it
    assert r.d == 1 and r.w == int((dt.datetime(2024, 3, 10, 2, 30) - dt.datetime(1970, 1, 1)).total_seconds()) * 10**6 + 123456


@pytest.mark.parametrize("kind", ["double", "bigint", "decimal(20,2)"])
def test_selection_in_ranges_of_any_width(spark, monkeypatch, kind):
    monkeypatch.setattr(order_stats, "PASS_CELLS", 150)
    rnd = random.Random(3)
    if kind == "double":
        values = [rnd.choice([-1, 1]) * 10.0 ** rnd.randint(-9, 9) for _ in range(200)] + [0.0, 1e308, -1e308, float("inf"), float("-inf")]
    elif kind == "bigint":
        values = [rnd.randint(-(2**63), 2**63 - 1) for _ in range(100)] + [2**63 - 1 - i for i in range(50)] + [-(2**63), 0, 0]
    else:
        values = [Decimal(rnd.randint(-(10**6), 10**18)) / 100 for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    assert order_stats.order_statistics(df, "v", [1, 60, 150, len(values)]) == {k: sorted(values)[k - 1] for k in (1, 60, 150, len(values))}


def test_selection_fetches_no_more_from_a_larger_table(spark, monkeypatch):
    fetched = []
    frame = type(spark.range(1))
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda self: fetched.append(len(out := collect(self))) or out)
    for rows in (200_000, 2_000_000):
        df = spark.range(rows).select((F.pmod(F.xxhash64("id"), F.lit(rows)) / 7).alias("v"))
        order_stats.percentiles(df, "v", [0.25, 0.5, 0.75], rows)
        assert max(fetched) <= order_stats.PASS_CELLS and len(fetched) <= 5
        fetched.clear()


def test_previous_row_across_partitions_matches_brute_force(spark):
    from tillroll.operators.sequences import with_previous

    rnd = random.Random(9)
    # one key holds most rows, so it spans many range partitions
    rows = [(0 if rnd.random() < 0.7 else rnd.randint(1, 30), rnd.randint(0, 10_000)) for _ in range(3000)]
    rows = list({(k, t) for k, t in rows})
    df = spark.createDataFrame(rows, "k int, t int").repartition(5)
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    try:
        got = {(r.k, r.t): r.prev_t for r in with_previous(df, "k", ["t"], ["t"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = {}
    for k in {k for k, _ in rows}:
        ts = sorted(t for kk, t in rows if kk == k)
        expected.update({(k, t): (ts[i - 1] if i else None) for i, t in enumerate(ts)})
    assert got == expected


def test_sample_gives_every_copy_the_same_chance(spark, scratch):
    from tillroll.operators import sampling
    from tillroll.sources import read_table

    # two copies of one made-up line and one other line
    rows = [line(inv="1"), line(inv="1"), line(inv="2")]
    path = f"{scratch}/lines.parquet"
    lines_df(spark, rows).coalesce(1).write.parquet(path)
    identified = sampling.with_copy_numbers(read_table(spark, path, schemas.INVOICE_LINES))
    draws = [sampling.exactly_n(identified, 1, seed).first().InvoiceNo for seed in range(90)]
    share = draws.count("1") / len(draws)
    assert abs(share - 2 / 3) < 0.17
    both = sampling.exactly_n(identified, 3, 7).collect()
    assert sorted(r.InvoiceNo for r in both) == ["1", "1", "2"]
    with pytest.raises(ValueError):
        sampling.exactly_n(identified, 4, 7)


def test_samples_do_not_depend_on_the_files(spark, sf001, monkeypatch):
    from tillroll.operators import sampling
    from tillroll.sources import read_invoice_lines

    lines = read_invoice_lines(spark, sf001)
    whole, dealt = sampling.with_copy_numbers(lines), sampling.with_copy_numbers(lines.repartition(5))
    for draw in (lambda df: sampling.exactly_n(df, 500, 3), lambda df: sampling.bernoulli(df, 0.1, 3)):
        first = sorted(map(str, draw(whole).collect()))
        assert first == sorted(map(str, draw(dealt).collect()))
        monkeypatch.setattr(sampling, "BLOCK", 1)  # copies numbered one by one
        assert first == sorted(map(str, draw(sampling.with_copy_numbers(lines)).collect()))
        monkeypatch.undo()


def test_quality_report_takes_long_invoice_numbers_for_numbers(spark):
    from tillroll.operators.profiling import quality_counts

    # made-up lines: 25 digits, a letter, a cancellation and a repeat
    rows = [line(inv="1" * 25), line(inv="A1"), line(inv="C7"), line(inv="C7")]
    report = quality_counts(lines_df(spark, rows)).first()
    assert (report.rows, report.non_numeric_invoice, report.cancelled, report.duplicates) == (4, 1, 2, 1)


def test_grouped_selection_matches_sorting_per_group(spark):
    rnd = random.Random(21)
    # group 0 is large, the others small; values repeat
    rows = [(0 if rnd.random() < 0.6 else rnd.randint(1, 6), rnd.randint(-20, 40)) for _ in range(2500)]
    df = spark.createDataFrame(rows, "g int, v int").repartition(6)
    by_group = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    requests = {g: (sorted({1, len(vs), (len(vs) + 1) // 2, max(1, len(vs) // 4)}), len(vs)) for g, vs in by_group.items()}
    found = order_stats.select_by_group(df, "g", "v", requests)
    for g, (ranks, _) in requests.items():
        ordered = sorted(by_group[g])
        for k in ranks:
            f = found[(g, k)]
            assert f.value == ordered[k - 1]
            assert f.below == sum(1 for x in ordered if x < f.value)
            assert f.ties == ordered.count(f.value)


def test_frequent_rows_are_merged_where_they_are_read_and_none_is_lost(spark):
    from pyspark.sql import functions as F

    rows = spark.range(6000).select(F.when(F.col("id") < 2000, 0).otherwise(F.col("id")).alias("a"), F.when(F.col("id") % 2 == 0, "x").alias("b"))
    found = cleaning.counted_together(rows, 6000, ["a"], frequent=500)
    assert found.where("a = 0").count() == 2
    expected = rows.groupBy("a", "b").count()
    assert found.groupBy("a", "b").agg(F.sum("copies")).exceptAll(expected).isEmpty() and found.agg(F.sum("copies")).first()[0] == 6000
