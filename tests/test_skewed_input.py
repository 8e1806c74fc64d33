"""Jobs on a small table the test builds, shaped like the hard cases at scale:
one customer holds a third of all lines, one row is repeated a third of the
time, and odd rows (nulls, lower-case and adjustment invoices, negative
quantities, zero prices) are mixed in. Results must equal the SQL statements
of the same jobs."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows, duck
from tillroll import schemas
from tillroll.plans import customers, lines, sales

JOBS = {
    "clean_transactions": (lines.clean_transactions, lines.CLEAN_TRANSACTIONS_SQL),
    "row_counts_by_stage": (lines.row_counts_by_stage, lines.ROW_COUNTS_BY_STAGE_SQL),
    "line_quality_report": (lines.line_quality_report, lines.LINE_QUALITY_REPORT_SQL),
    "describe_numeric": (lines.describe_numeric, lines.DESCRIBE_NUMERIC_SQL),
    "revenue_kpis": (sales.revenue_kpis, sales.REVENUE_KPIS_SQL),
    "customers_by_country": (sales.customers_by_country, sales.CUSTOMERS_BY_COUNTRY_SQL),
    "customer_rfm": (customers.customer_rfm, customers.CUSTOMER_RFM_SQL),
    "rfm_scores": (customers.rfm_scores, customers.RFM_SCORES_SQL),
    "monthly_cohort_retention": (customers.monthly_cohort_retention, customers.MONTHLY_COHORT_RETENTION_SQL),
    "repeat_purchase_intervals": (customers.repeat_purchase_intervals, customers.REPEAT_PURCHASE_INTERVALS_SQL),
}


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    # Made-up invoice lines for the test.
    rnd = random.Random(5)
    start = dt.datetime(2023, 1, 2, 9, 0)
    rows = []
    hot = ("5000", "11111", "HOT ITEM", 1, start, Decimal("1.00"), 999, "Home")
    for i in range(3000):
        kind = i % 9
        if kind < 3:
            rows.append(hot)  # the same row, again and again
        elif kind < 6:
            ts = start + dt.timedelta(days=rnd.randint(0, 700), minutes=rnd.randint(0, 600))
            rows.append((str(6000 + i), str(20000 + i % 40), f"ITEM {i % 40}", rnd.randint(-3, 50), ts,
                         Decimal(rnd.randint(0, 900)) / 100, 777, "Home"))  # one very large customer
        else:
            ts = start + dt.timedelta(days=rnd.randint(0, 700), hours=rnd.randint(0, 47))
            inv = rnd.choice([str(7000 + i), str(7000 + i), "C" + str(7000 + i), "c" + str(7000 + i), "A" + str(i)])
            desc = None if i % 31 == 0 else rnd.choice(["mug", "Mug", "mug ", "MUG ÉCRU"])
            cust = None if i % 17 == 0 else 100 + i % 90
            rows.append((inv, str(30000 + i % 25), desc, rnd.randint(-5, 20), ts, Decimal(rnd.randint(0, 500)) / 100,
                         cust, rnd.choice(["Home", "Abroad"])))
    folder = str(tmp_path_factory.mktemp("skewed"))
    spark.createDataFrame(rows, schemas.INVOICE_LINES).repartition(4).write.parquet(
        os.path.join(folder, "invoice_lines.parquet")
    )
    return folder


@pytest.mark.parametrize("name", sorted(JOBS))
def test_skewed_input_matches_sql(spark, skewed_dir, name):
    job, sql = JOBS[name]
    df = job(spark, skewed_dir)
    cols, expected = duck(skewed_dir, sql, tables=["invoice_lines"])
    assert_same_rows([tuple(r) for r in df.collect()], df.columns, expected, cols, name=name)


def test_csv_export_reads_the_same(spark, skewed_dir, tmp_path):
    from tillroll.sources import read_invoice_lines, read_table

    parquet = read_invoice_lines(spark, skewed_dir)
    out = str(tmp_path / "invoice_lines.csv")
    (
        parquet.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(out)
    )
    csv = read_table(spark, out, schemas.INVOICE_LINES, "csv")
    assert sorted(map(tuple, csv.collect()), key=repr) == sorted(map(tuple, parquet.collect()), key=repr)
