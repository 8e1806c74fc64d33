"""Monitoring of deliveries whose files arrive apart, on records made up for the test."""

from __future__ import annotations

import datetime as dt

from tillroll import schemas
from tillroll.operators import feed
from tillroll.sources import read_invoice_feed
from tillroll.streaming import io, monitoring


def test_a_batch_in_two_files_and_micro_batches_has_one_row(spark, scratch):
    at = dt.datetime(2024, 1, 2, 12, 0)
    record = lambda line, units, days: (f"5/{line}", 7, at + dt.timedelta(days=days), "5", "1", "mug", units, "2024-01-02 10:00:00", "1.00", "1", "X")
    landing = f"{scratch}/invoice_feed.parquet"
    for part in ([record(1, "1", 0), record(2, "x", 0)], [record(3, "1", 3)]):
        spark.createDataFrame(part, schemas.INVOICE_FEED).coalesce(1).write.mode("append").parquet(landing)
        io.run([monitoring.start_batch_quality(io.feed_stream(spark, landing), f"{scratch}/out", f"{scratch}/checkpoint")])
    found = monitoring.batch_quality(spark, f"{scratch}/out").collect()
    assert found == feed.arrival_lag(read_invoice_feed(spark, scratch)).collect() and found[0].records == 3
