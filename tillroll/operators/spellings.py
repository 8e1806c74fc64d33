"""Different spellings of one product's description, brought under one text."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.operators.graphs import components
from tillroll.workspace import checkpoint_dir

#: Characters of the shorter text for each edit that two spellings may be apart.
CHARS_PER_EDIT = 10


@F.pandas_udf(StringType())
def plain_text(texts: pd.Series) -> pd.Series:
    """Composed Unicode form in lower case, with single blanks inside and none around."""
    composed = lambda text: unicodedata.normalize("NFC", text)
    return texts.map(lambda t: " ".join(composed(composed(t).lower()).split()), na_action="ignore")


def _edits(length: Column) -> Column:
    return F.floor(length / CHARS_PER_EDIT).cast("int")


def _width(edits: Column) -> Column:
    """Length of each of ``edits`` + 1 separate pieces that fit into every text allowed that many edits."""
    return F.floor(CHARS_PER_EDIT * edits / (edits + 1)).cast("int")


def similar_texts(texts: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of (StockCode, plain) structs whose texts are spellings of one product.

    ``texts`` has each StockCode and plain text once. An edit changes one of a
    text's separate pieces at most, so of one piece more than there are edits one
    is found unchanged in the other text, moved by no more than the edits. Only
    texts that share such a piece are compared, and no pair is missed.
    """
    sized = texts.select("StockCode", "plain", F.regexp_replace("plain", "[^0-9]", "").alias("digits"), F.length("plain").alias("size"))
    edits = _edits(F.col("size"))
    shorter = sized.where(edits > 0).select("*", edits.alias("edits")).withColumn("width", _width(F.col("edits")))
    pieces = shorter.select("*", F.explode(F.sequence(F.lit(0), F.col("edits"))).alias("i")).select(
        "StockCode", "digits", "edits", "plain", "size", (F.col("i") * F.col("width")).alias("at"), F.expr("substring(plain, i * width + 1, width)").alias("piece")
    )
    # The shorter text has no more edits than the longer one, and lacks at most that many characters.
    fewest = F.greatest(F.lit(1), _edits(F.col("size") - edits))
    longer = sized.where(edits > 0).select("*", F.explode(F.sequence(fewest, edits)).alias("edits")).withColumn("width", _width(F.col("edits")))
    places = longer.select("*", F.explode(F.sequence(F.lit(0), F.col("size") - F.col("width"))).alias("other_at"))
    # Pieces start at multiples of their width, and move by no more than the edits.
    near = F.least(F.col("other_at") % F.col("width"), F.col("width") - F.col("other_at") % F.col("width")) <= F.col("edits")
    found = places.where(near).select(
        "StockCode", "digits", "edits", F.col("plain").alias("other"), F.col("size").alias("other_size"), "other_at", F.expr("substring(plain, other_at + 1, width)").alias("piece")
    )
    in_reach = (F.col("size") <= F.col("other_size")) & (F.col("other_size") - F.col("size") <= F.col("edits")) & (F.abs(F.col("at") - F.col("other_at")) <= F.col("edits"))
    pairs = pieces.join(found, ["StockCode", "digits", "edits", "piece"]).where(in_reach & (F.col("plain") != F.col("other"))).select("StockCode", "plain", "other", "edits").distinct()
    node = lambda text: F.struct("StockCode", F.col(text).alias("plain"))
    return pairs.where(F.expr("levenshtein(plain, other, edits) >= 0")).select(node("plain").alias("a"), node("other").alias("b"))


def product_texts(lines: DataFrame) -> DataFrame:
    """Each StockCode and Description of ``lines`` with ``product_text`` and the number of ``lines``.

    ``product_text`` is the most frequent of all spellings of the product, ties
    going to the smallest. Texts are spellings of one product if, apart from case
    and white space, they have the same digits and at most one edit for each
    ``CHARS_PER_EDIT`` characters between them, or are linked through such texts.
    Lines without a Description are left out.
    """
    checkpoint_dir(lines.sparkSession)
    counted = lines.where(F.col("Description").isNotNull()).groupBy("StockCode", "Description").agg(F.count("*").alias("lines"))
    counted = counted.withColumn("plain", plain_text("Description")).checkpoint()
    linked = components(similar_texts(counted.select("StockCode", "plain").distinct()))
    roots = linked.select("node.StockCode", "node.plain", F.col("root.plain").alias("root"))
    grouped = counted.join(roots, ["StockCode", "plain"], "left").withColumn("root", F.coalesce("root", "plain"))
    chosen = grouped.groupBy("StockCode", "root").agg(F.min_by("Description", F.struct(-F.col("lines"), "Description")).alias("product_text"))
    return grouped.join(chosen, ["StockCode", "root"]).select("StockCode", "Description", "product_text", "lines")
