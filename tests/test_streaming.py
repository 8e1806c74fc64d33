"""Streaming jobs on a tiny feed the test lands itself, batch by batch.

All records below are made up for the test; some are deliberately malformed.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

import pytest

from tillroll import schemas
from tillroll.streaming import ingest, io, monitoring, upsert


def record(line_id, batch, hour, qty="1", price="2.00", inv="100", cust="7", date="2024-01-05 10:00:00"):
    arrived = dt.datetime(2024, 1, 5, 0, 0) + dt.timedelta(hours=hour)
    return (line_id, batch, arrived, inv, "S1", "mug", qty, date, price, cust, "X")


BATCHES = [
    # batch 1: two lines, one of them also repeated exactly
    [record("100/1", 1, 11), record("100/1", 1, 11), record("100/2", 1, 11, qty="3")],
    # batch 2: a replay of 100/1, a malformed price, a cancellation
    [record("100/1", 2, 17), record("101/1", 2, 17, price="2,50", inv="101"), record("C102/1", 2, 17, inv="C102")],
    # batch 3: a correction of 100/2 (quantity 3 -> 5) and a line in February
    [record("100/2", 3, 60, qty="5"), record("103/1", 3, 60, inv="103", date="2024-02-01 09:00:00", price="1.50")],
]


def land(spark, folder, batch_rows, order):
    """Write one batch as one Parquet file with a file time in batch order."""
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    spark.createDataFrame(batch_rows, schemas.INVOICE_FEED).coalesce(1).write.mode("append").parquet(folder)
    t = time.time() - 86400 + order
    for f in set(os.listdir(folder)) - before:
        if f.endswith(".parquet"):
            os.utime(os.path.join(folder, f), (t, t))


@pytest.fixture()
def landing(spark, scratch):
    folder = os.path.join(scratch, "landing")
    for i, rows in enumerate(BATCHES):
        land(spark, folder, rows, i)
    return folder


def test_revenue_moves_with_corrections(spark, landing, scratch):
    log, chk = os.path.join(scratch, "rev"), os.path.join(scratch, "chk")

    def revenue():
        io.run([upsert.start_line_upsert(io.feed_stream(spark, landing, 1), log, chk)])
        return {r.Month: r.Revenue for r in upsert.revenue_by(upsert.current_lines(spark, log), "Month").collect()}

    # 100/1: 2.00; 100/2 corrected to 5 x 2.00 = 10.00 (not 6.00 + 10.00); 103/1: 1.50 in February
    expected = {"2024-01": Decimal("12.00"), "2024-02": Decimal("1.50")}
    assert revenue() == expected
    upsert.compact(spark, log)
    assert revenue() == expected
    # after a restart: an older record of a compacted line changes nothing, a newer one does
    land(spark, landing, [record("100/2", 3, 50, qty="9"), record("100/1", 5, 99, qty="2")], 10)
    assert revenue() == {"2024-01": Decimal("14.00"), "2024-02": Decimal("1.50")}


def test_watermark_drops_only_what_is_too_late(spark, scratch):
    folder, log, chk = (os.path.join(scratch, x) for x in ("landing", "log", "chk"))
    march = "2024-03-20 10:00:00"
    for i, rows in enumerate([
        [record("1", 1, 11), record("2", 1, 11)],
        [record("1", 2, 12), record("2", 2, 12, qty="4")],  # a replay and a correction
        [record("3", 3, 1900, date=march)],
        [record("4", 4, 1901, date="2024-03-18 09:00:00")],  # late, but within a week
        [record("5", 5, 1902)],  # a sale in January that arrives in March
        [record("3", 6, 1903, date=march, qty="2")],  # corrects the last day, which is still open
    ]):
        land(spark, folder, rows, i)
    io.run([upsert.start_line_upsert(io.feed_stream(spark, folder, 1), log, chk, "7 days")])
    got = {r.Month: r.Revenue for r in upsert.revenue_by(upsert.current_lines(spark, log), "Month").collect()}
    assert got == {"2024-01": Decimal("10.00"), "2024-03": Decimal("6.00")}


def test_ingest_writes_each_record_once_and_restarts(spark, landing, scratch):
    lines, quarantine, chk = (os.path.join(scratch, x) for x in ("lines", "q", "chk"))
    io.run(ingest.start_feed_ingest(io.feed_stream(spark, landing, 2), lines, quarantine, chk))
    first = sorted((r.line_id, r.batch_id, r.Quantity) for r in ingest.ingested_lines(spark, lines).collect())
    assert first == [("100/1", 1, 1), ("100/2", 1, 3), ("100/2", 3, 5), ("103/1", 3, 1), ("C102/1", 2, 1)]
    bad = [(r.line_id, r.reason, r.value) for r in ingest.quarantined(spark, quarantine).collect()]
    assert bad == [("101/1", "UnitPrice", "2,50")]
    # a later delivery: one replay and one new line; restart from the checkpoint
    land(spark, landing, [record("100/2", 4, 90, qty="5"), record("104/1", 4, 90, inv="104")], 10)
    io.run(ingest.start_feed_ingest(io.feed_stream(spark, landing, 2), lines, quarantine, chk))
    after = sorted((r.line_id, r.batch_id, r.Quantity) for r in ingest.ingested_lines(spark, lines).collect())
    assert after == sorted(first + [("104/1", 4, 1)])
    assert ingest.quarantined(spark, quarantine).count() == 1


def test_upsert_views(spark, landing, scratch):
    log, chk = os.path.join(scratch, "log"), os.path.join(scratch, "chk")
    io.run([upsert.start_line_upsert(io.feed_stream(spark, landing, 1), log, chk)])
    current = upsert.current_lines(spark, log)
    assert {r.line_id: r.Quantity for r in current.collect()} == {"100/1": 1, "100/2": 5, "C102/1": 1, "103/1": 1}
    k = upsert.kpis(current).first()
    assert (k.total_revenue, k.customers, k.orders, k.lines) == (Decimal("13.50"), 1, 2, 3)
    rfm = upsert.customer_rfm(current).first()
    assert (rfm.CustomerID, rfm.frequency_lines, rfm.frequency_invoices, rfm.Recency) == (7, 3, 2, 1)


def test_batch_quality_rows(spark, landing, scratch):
    out, chk = os.path.join(scratch, "q"), os.path.join(scratch, "chk")
    io.run([monitoring.start_batch_quality(io.feed_stream(spark, landing, 1), out, chk)])
    got = {r.batch_id: (r.records, r.invalid, r.late) for r in monitoring.batch_quality(spark, out).collect()}
    # batch 3 arrives 60 hours after the 5 January sale: late
    assert got == {1: (3, 0, 0), 2: (3, 1, 0), 3: (2, 0, 1)}
