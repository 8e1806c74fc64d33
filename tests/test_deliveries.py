"""Tables kept current by deliveries equal tables built from everything at once, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import cleaning, feed
from tillroll.plans import deliveries
from tillroll.plans.feed import feed_ingest, feed_upsert_lines
from tillroll.sources import read_invoice_feed, read_invoice_lines
from tillroll.sources.parts import PartedTables

T0 = dt.datetime(2024, 1, 30, 12, 0)


def sold(number, code="1", text="mug", units=1, day=0, price="1.00", customer=1):
    return (str(number), code, text, units, T0 + dt.timedelta(days=day), Decimal(price), customer, "X")


def delivered(line, batch, number, text="mug", units="1", day=0, customer="1"):
    at = T0 + dt.timedelta(days=day)
    return (f"{number}/{line}", batch, at + dt.timedelta(hours=batch), str(number), "1", text, units, at.strftime("%Y-%m-%d %H:%M:%S"), "1.00", customer, "X")


@pytest.fixture()
def folder(spark, scratch):
    lines = [sold(5), sold(5), sold(6, text=None), sold(7, text="cup", day=40), sold("A7"), sold("C5", units=-1), sold(8, customer=None)]
    spark.createDataFrame(lines, schemas.INVOICE_LINES).write.parquet(f"{scratch}/invoice_lines.parquet")
    deliver(spark, scratch, [delivered(1, 1, 5), delivered(1, 1, 9), delivered(2, 1, 9), delivered(3, 1, 9, units="x")])
    return scratch


def deliver(spark, folder, rows):
    spark.createDataFrame(rows, schemas.INVOICE_FEED).coalesce(1).write.mode("append").parquet(f"{folder}/invoice_feed.parquet")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def built_at_once(spark, folder):
    latest = feed.latest_per_line(feed.valid_lines(read_invoice_feed(spark, folder)))
    return cleaning.clean(read_invoice_lines(spark, folder).unionByName(feed.as_invoice_lines(latest)))


def test_clean_table_follows_each_delivery(spark, folder, monkeypatch):
    read = []
    real = deliveries.read_table
    monkeypatch.setattr(deliveries, "read_table", lambda s, files, *rest: read.append(len(files)) or real(s, files, *rest))
    first = deliveries.clean_table_refresh(spark, folder)
    before = rows(first)
    assert before == rows(built_at_once(spark, folder))
    later = [
        [delivered(2, 5, 9, units="4")],  # one of two equal lines is corrected: both are there again
        [delivered(n, 6, 12, text="cup", day=40) for n in range(9)],  # the most frequent description changes
        [delivered(2, 5, 9, units="4"), delivered(2, 2, 9, units="3")],  # delivered again, and an older record late
        [delivered(1, 9, 13, day=70, customer=""), delivered(1, 9, 5, day=70)],  # a line moves to another month
    ]
    for batch in later:
        deliver(spark, folder, batch)
        assert rows(deliveries.clean_table_refresh(spark, folder)) == rows(built_at_once(spark, folder))
        assert rows(feed_upsert_lines(spark, folder)) == rows(feed.latest_per_line(feed.valid_lines(read_invoice_feed(spark, folder))))
    assert rows(first) == before  # earlier results stay readable
    assert all(n == 1 for n in read[:1]) and max(read) <= 2  # new files alone; the merged feed began with two
    read.clear()
    deliveries.clean_table_refresh(spark, folder)
    assert not read


def test_only_touched_parts_are_written(spark, folder, monkeypatch):
    seen = []
    commit = PartedTables.commit
    monkeypatch.setattr(PartedTables, "commit", lambda self, files: seen.append({name: dict(own) for name, own in self.parts.items()}) or commit(self, files))
    deliveries.clean_table_refresh(spark, folder)
    deliver(spark, folder, [delivered(7, 8, 90, day=41)])
    deliveries.clean_table_refresh(spark, folder)
    before, after = seen
    for table in ("lines", "clean"):
        assert set(after[table]) == {"2024-01", "2024-03"}
        assert {part for part, place in after[table].items() if before[table].get(part) != place} == {"2024-03"}
    assert before["set_aside"] == after["set_aside"] and before["feed"]["1-9"] == after["feed"]["1-9"]


def test_ingest_appends_new_files_and_starts_anew_when_one_is_replaced(spark, folder):
    expected = lambda: rows(feed.valid_lines(read_invoice_feed(spark, folder)))
    assert rows(feed_ingest(spark, folder)) == expected()
    deliver(spark, folder, [delivered(1, 3, 20), delivered(1, 3, 20)])
    assert rows(feed_ingest(spark, folder)) == expected() and len(expected()) == 5
    spark.createDataFrame([delivered(1, 1, 30)], schemas.INVOICE_FEED).write.mode("overwrite").parquet(f"{folder}/invoice_feed.parquet")
    assert rows(feed_ingest(spark, folder)) == expected() and len(expected()) == 1
