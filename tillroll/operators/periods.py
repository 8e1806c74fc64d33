"""Distinct customers of any period, from a small summary of each day.

A summary (a HyperLogLog sketch) of a country and day can be merged with others
without counting a customer twice. The lines are read once, to build the
summaries; afterwards any range of days is answered from these.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cohorts import month_index, month_label

#: 2**15 registers: a standard error of 0.6 %; sketches of few customers are small and almost exact.
REGISTER_BITS = 15


def daily_customers(clean: DataFrame) -> DataFrame:
    """``Country``, ``day`` and the ``customers`` summary of each."""
    return clean.groupBy("Country", F.to_date("InvoiceDate").alias("day")).agg(F.hll_sketch_agg("CustomerID", REGISTER_BITS).alias("customers"))


def _with_total(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Summaries merged by ``keys`` for each country and, with a null Country, for all."""
    by_country = summaries.groupBy(*keys, "Country").agg(F.hll_union_agg("customers").alias("customers"))
    total = by_country.groupBy(*keys).agg(F.hll_union_agg("customers").alias("customers")).withColumn("Country", F.lit(None).cast("string"))
    return by_country.unionByName(total)


def customers_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated distinct ``customers`` by country, and for all with a null Country, from one day to another."""
    found = _with_total(summaries.where(F.col("day").between(F.lit(first), F.lit(last))), [])
    return found.where("customers is not null").select("Country", F.hll_sketch_estimate("customers").alias("customers"))


def customers_by_period(summaries: DataFrame) -> DataFrame:
    """Estimated distinct customers of every span of months, for each country and for all."""
    months = _with_total(summaries.withColumn("m", month_index("day")), ["m"])
    present = F.sort_array(F.collect_set("m"))
    months = months.withColumn("present", summaries.select(month_index("day").alias("m")).agg(present).scalar())  # a number for each month of history
    spans = months.withColumn("from_m", F.explode(F.filter("present", lambda m: m <= F.col("m")))).withColumn("to_m", F.explode(F.filter("present", lambda m: m >= F.col("m"))))
    merged = spans.groupBy("from_m", "to_m", "Country").agg(F.hll_union_agg("customers").alias("customers"))
    return merged.select(month_label(F.col("from_m")).alias("from_month"), month_label(F.col("to_m")).alias("to_month"), "Country", F.hll_sketch_estimate("customers").alias("customers"))
