"""Operators over the text feed: validate, type, quarantine, collapse
replays, measure lateness and merge corrections.

Everything is row-local except the replay collapse and the merge, which
group by line (or record content): a per-key reduction with partial
aggregation, no window over whole groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import feed_rules, wall_clock_micros
from tillroll.schemas import FEED_LINE_COLUMNS, FEED_TEXT_COLUMNS, LINE_COLUMNS


def with_reason(feed: DataFrame) -> DataFrame:
    return feed.withColumn("reason", feed_rules.first_failure())


def valid_lines(feed: DataFrame) -> DataFrame:
    """Valid records, typed as invoice lines, with line_id, batch_id, arrived_at."""
    return with_reason(feed).where(F.col("reason").isNull()).select(
        "line_id", "batch_id", "arrived_at", *feed_rules.typed_columns()
    )


def quarantine(feed: DataFrame) -> DataFrame:
    """Invalid records: line_id, batch_id, arrived_at, reason and the text."""
    flagged = with_reason(feed).where(F.col("reason").isNotNull())
    value = F.coalesce(
        *[F.when(F.col("reason") == c, F.col(c)) for c in feed_rules.CHECK_ORDER]
    )
    return flagged.select("line_id", "batch_id", "arrived_at", "reason", value.alias("value"))


def parse_dates(feed: DataFrame) -> DataFrame:
    return feed.select(
        "line_id", "batch_id", F.col("InvoiceDate").alias("date_text"), feed_rules.parse_date("InvoiceDate").alias("InvoiceDate")
    )


def replay_summary(feed: DataFrame) -> DataFrame:
    """One row per distinct delivered content (line_id + eight text fields)."""
    keys = ["line_id", *FEED_TEXT_COLUMNS]
    return feed.groupBy(*keys).agg(
        F.count("*").alias("deliveries"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.count_distinct("batch_id").alias("batches"),
    )


def arrival_lag(feed: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per batch: records, invalid, late valid records, largest delay (s)."""
    flagged = with_reason(feed).withColumn("sale_time", feed_rules.parse_date("InvoiceDate"))
    valid = F.col("reason").isNull()
    lag = F.when(valid, wall_clock_micros("arrived_at") - wall_clock_micros("sale_time"))
    return (
        flagged.withColumn("lag_us", lag)
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(~valid).alias("invalid"),
            F.count_if(valid & (F.col("lag_us") > late_after_hours * 3600 * 1_000_000)).alias("late"),
            F.max("lag_us").alias("max_lag_us"),
        )
        .select(
            "batch_id",
            "records",
            "invalid",
            "late",
            ((F.col("max_lag_us") - F.pmod("max_lag_us", F.lit(1_000_000))) / 1_000_000).cast("bigint").alias("max_lag_seconds"),
        )
    )


def latest_per_line(lines: DataFrame) -> DataFrame:
    """One row per line_id: its record with the latest arrival.

    A per-key max_by, merged map-side; records tied on (line_id, arrived_at)
    are identical, so the choice among them does not matter. The result is
    the same whatever grouping of batches it runs over, and running it again
    on its own output changes nothing.
    """
    rest = [c for c in FEED_LINE_COLUMNS if c != "line_id"]
    latest = lines.groupBy("line_id").agg(
        F.max_by(F.struct(*rest), F.struct("arrived_at", "batch_id")).alias("r")
    )
    return latest.select("line_id", *[F.col(f"r.{c}").alias(c) for c in rest])


def as_invoice_lines(lines: DataFrame) -> DataFrame:
    return lines.select(*LINE_COLUMNS)
