"""Returned goods matched to the sales they take back.

A return takes back units of the same customer and product, the earliest sold
first, but only units sold by then. So what is taken back in the end are always
the first units that were sold, and one number for each customer and product
says how many. It follows from running sums of units sold and returned: a return
counts for less than its units only where the returns so far exceed the sales.

Sums are taken for each customer, product and time first, so that a window holds
a row for each time at which a customer bought or returned a product, however
many lines there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions import is_cancelled, money, month_text
from tillroll.operators.sales import revenue_by_month

PRODUCT = ["CustomerID", "StockCode"]


def returned_lines(complete: DataFrame) -> DataFrame:
    """Cancelled lines that give units back, from complete, distinct raw lines."""
    return complete.where(is_cancelled("InvoiceNo") & (F.col("Quantity") < 0))


def taken_back_by_time(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """``taken``: units of each customer, product and InvoiceDate that returns take back; only where there are any."""
    sold = sales.select(*PRODUCT, "InvoiceDate", F.col("Quantity").cast("bigint").alias("sold"), F.lit(0).cast("bigint").alias("back"))
    back = returns.select(*PRODUCT, "InvoiceDate", F.lit(0).cast("bigint").alias("sold"), (-F.col("Quantity").cast("bigint")).alias("back"))
    moves = sold.unionByName(back).groupBy(*PRODUCT, "InvoiceDate").agg(F.sum("sold").alias("sold"), F.sum("back").alias("back"))
    own = Window.partitionBy(*PRODUCT)
    upto = own.orderBy("InvoiceDate").rowsBetween(Window.unboundedPreceding, 0)
    sums = moves.withColumns({"sold_upto": F.sum("sold").over(upto), "back_upto": F.sum("back").over(upto)})
    settled = F.sum("back").over(own) + F.least(F.lit(0), F.min(F.col("sold_upto") - F.col("back_upto")).over(own))
    first_units = settled - (F.col("sold_upto") - F.col("sold"))
    return sums.select(*PRODUCT, "InvoiceDate", F.least("sold", first_units).alias("taken")).where(F.col("taken") > 0)


def taken_back(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """``returned`` units for each customer, product, InvoiceDate, InvoiceNo and UnitPrice with any, in this order."""
    place = [*PRODUCT, "InvoiceDate"]
    lots = sales.groupBy(*place, "InvoiceNo", "UnitPrice").agg(F.sum("Quantity").alias("sold"))
    before = Window.partitionBy(*place).orderBy("InvoiceNo", "UnitPrice").rowsBetween(Window.unboundedPreceding, -1)
    lots = lots.join(taken_back_by_time(sales, returns), place).withColumn("earlier", F.coalesce(F.sum("sold").over(before), F.lit(0)))
    return lots.select(*place, "InvoiceNo", "UnitPrice", F.least("sold", F.col("taken") - F.col("earlier")).alias("returned")).where(F.col("returned") > 0)


def net_revenue(clean: DataFrame, complete: DataFrame) -> DataFrame:
    """Revenue by month, the units and value taken back from that month's sales, and what is left."""
    returned = taken_back(clean.where(F.col("Quantity") > 0), returned_lines(complete)).groupBy(month_text("InvoiceDate").alias("Month"))
    returned = returned.agg(F.sum("returned").alias("returned_units"), money(F.sum(F.col("UnitPrice") * F.col("returned"))).alias("returned_amount"))
    none = F.lit(0)
    months = revenue_by_month(clean).join(returned, "Month", "left").withColumns(
        {"returned_units": F.coalesce("returned_units", none), "returned_amount": money(F.coalesce("returned_amount", none))}
    )
    return months.withColumn("net_revenue", money(F.col("Revenue") - F.col("returned_amount"))).orderBy("Month")
