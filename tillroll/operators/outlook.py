"""Monthly revenue of each product against what earlier months let expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions import month_text

#: Months before the forecast one that it rests on, at most.
MONTHS = 12
#: A month is an outlier if it is off by more than so many times the usual error of at least so many months.
TIMES_USUAL, LEAST_MONTHS = 3, 6


def _median(values: Column) -> Column:
    """Of an array of numbers without nulls; null if it is empty."""
    ordered, n = F.array_sort(values), F.size(values)
    middle = lambda i: F.get(ordered, F.floor(i).cast("int"))
    return (middle((n - 1) / 2) + middle(n / 2)) / 2


def product_forecast(clean: DataFrame) -> DataFrame:
    """A row for each product and month, from its first month to the coming one.

    ``forecast`` is the median of the product's months before, a year's at most:
    one large order doesn't shift it, as it would shift a mean. Months without
    sales count as 0. The coming month has no Revenue yet. Lines become one row
    for each product and month before anything is put in order, so the largest
    ordered group has as many rows as there are months.
    """
    month = F.trunc("InvoiceDate", "month")
    sold = clean.groupBy("StockCode", month.alias("start")).agg(F.sum("Total_amount").cast("decimal(38,2)").alias("Revenue"))
    coming = F.add_months(F.lit(clean.agg(F.max(month)).first()[0]).cast("date"), 1)
    months = sold.groupBy("StockCode").agg(F.min("start").alias("first")).select("StockCode", F.explode(F.sequence("first", coming, F.expr("INTERVAL 1 MONTH"))).alias("start"))
    revenue = F.when(F.col("start") < coming, F.coalesce("Revenue", F.lit(0).cast("decimal(38,2)")))
    series = months.join(sold, ["StockCode", "start"], "left").withColumn("Revenue", revenue)

    order = Window.partitionBy("StockCode").orderBy("start")
    recent = F.collect_list(F.col("Revenue").cast("double")).over(order.rowsBetween(-MONTHS, -1))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    error = F.col("Revenue").cast("double") - F.col("forecast")
    judged = series.withColumn("forecast", _median(recent)).withColumn("error", error)
    usual = F.sqrt(F.avg(F.pow("error", F.lit(2))).over(before))
    outlier = (F.count("error").over(before) >= LEAST_MONTHS) & (F.abs("error") > TIMES_USUAL * usual)
    return judged.select("StockCode", month_text("start").alias("Month"), "Revenue", "forecast", F.coalesce(outlier, F.lit(False)).alias("is_outlier"))
