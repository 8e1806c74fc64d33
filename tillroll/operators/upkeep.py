"""Tables kept up to date from signed changes.

A correction of a feed line takes back the line's earlier values and adds the
new ones. ``merge_lines`` finds these changes, reading only the parts of the merged
feed that a delivery touches. ``apply_changes`` carries them over to a store that
counts the copies of every distinct line by month. The clean table follows for
the months that changed, and for those with filled descriptions when the most
frequent description becomes another one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillroll import schemas
from tillroll.functions import is_cancelled, is_invoice_number, month_text
from tillroll.operators import cleaning
from tillroll.schemas import FEED_LINE_COLUMNS, LINE_COLUMNS
from tillroll.sources.parts import PartedTables
from tillroll.workspace import kept

COUNTED_LINES = StructType([*schemas.INVOICE_LINES.fields, StructField("copies", LongType())])
DESCRIPTIONS = StructType([StructField("Description", StringType()), StructField("copies", LongType())])


def number_range(line_id: str = "line_id") -> F.Column:
    """Length and first digits of the invoice number in a line's key.

    Numbers follow the order of entry, so that a delivery and its corrections
    touch few ranges, and there are a few thousand of them at most.
    """
    digits = F.regexp_extract(F.substring_index(line_id, "/", 1), "([0-9]+)", 1)
    return F.concat_ws("-", F.char_length(digits), F.left(digits, F.lit(3)))


def merge_lines(tables: PartedTables, delivery: DataFrame) -> DataFrame:
    """Merge typed feed lines into the table ``feed``, whose latest record of each line counts.

    Returns the changes to the invoice lines: their columns and ``copies``, 1 for new
    values and -1 for those that they replace. Merging lines again changes nothing.
    """
    delivery = kept(delivery.withColumn("range", number_range()))
    touched = [r[0] for r in delivery.select("range").distinct().collect()]
    current = tables.read("feed", schemas.FEED_LINES, touched)
    rest, values = [c for c in FEED_LINE_COLUMNS if c != "line_id"], F.struct(*LINE_COLUMNS)
    both = current.withColumn("before", values).unionByName(delivery.drop("range").withColumn("before", F.lit(None)))
    merged = kept(both.groupBy("line_id").agg(F.max_by(F.struct(*rest), F.struct("arrived_at", "batch_id")).alias("r"), F.first("before", ignorenulls=True).alias("before")))
    tables.replace("feed", merged.select("line_id", "r.*").withColumn("range", number_range()), "range", touched)
    after = F.struct(*(F.col(f"r.{c}").alias(c) for c in LINE_COLUMNS))
    moved = merged.select(after.alias("after"), "before").where("before is null or not before <=> after")
    added = moved.select("after.*", F.lit(1).cast("long").alias("copies"))
    return added.unionByName(moved.where("before is not null").select("before.*", F.lit(-1).cast("long").alias("copies")))


def _summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("copies").alias("copies")).where("copies <> 0")


def _most_frequent(descriptions: DataFrame) -> str | None:
    top = descriptions.where("Description is not null").orderBy(F.desc("copies"), "Description").first()
    return top[0] if top else None


def apply_changes(tables: PartedTables, changes: DataFrame) -> None:
    """Bring the tables ``lines``, ``descriptions``, ``clean`` and ``set_aside`` up to date with changed copies of invoice lines."""
    changes = kept(_summed(changes, LINE_COLUMNS))
    month = month_text("InvoiceDate")
    months = {r[0] for r in changes.select(month).distinct().collect() if r[0]}

    known = tables.read("descriptions", DESCRIPTIONS)
    descriptions = kept(_summed(known.unionByName(changes.select("Description", "copies")), ["Description"]))
    before, mode = _most_frequent(known), _most_frequent(descriptions)
    tables.replace("descriptions", descriptions.withColumn("all", F.lit("1")), "all", ["1"])

    both = tables.read("lines", COUNTED_LINES, months).unionByName(changes)
    lines = _summed(cleaning.in_order(both, both.count()), LINE_COLUMNS).where("InvoiceDate is not null")
    tables.replace("lines", lines.withColumn("Month", month), "Month", months, ordered=True)
    if before != mode:  # filled descriptions follow, in whatever month
        filled = tables.read("lines", COUNTED_LINES).where("Description is null").select(month).distinct()
        months |= {r[0] for r in filled.collect()}

    rows, fill = tables.read("lines", COUNTED_LINES, months).select(*LINE_COLUMNS), F.lit(mode).cast("string")
    clean = cleaning.clean(cleaning.in_order(rows, rows.count()), fill)
    tables.replace("clean", clean.withColumn("Month", month), "Month", months, ordered=True)
    kept_aside = cleaning.drop_nulls(cleaning.fill_mode(rows, "Description", fill)).where(~is_cancelled("InvoiceNo") & ~is_invoice_number("InvoiceNo"))
    tables.replace("set_aside", kept_aside.dropDuplicates().withColumn("Month", month), "Month", months)
