"""Revenue and product jobs over the clean lines: headline figures, hourly
and monthly trends, products, customers and countries, exact and
approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import workspace
from tillroll.operators import approx, baskets, cleaning, lifetime, outlook, periods, recommend, returns, sales, spellings
from tillroll.plans import sql, stages
from tillroll.sources import latest_stage, read_invoice_lines, table_path, write_stage


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of clean records and of distinct customers."""
    return sales.overview(stages.clean_lines(spark, data_dir))


DATASET_OVERVIEW_SQL = sql.with_clean(
    "SELECT count(*) AS records, count(DISTINCT CustomerID) AS customers FROM clean_lines"
)


def revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue (exact), distinct customers and distinct orders."""
    return sales.kpis(stages.clean_lines(spark, data_dir))


REVENUE_KPIS_SQL = sql.with_clean(
    """SELECT CAST(coalesce(sum(Total_amount), 0) AS DECIMAL(38,2)) AS total_revenue,
       count(DISTINCT CustomerID) AS customers, count(DISTINCT InvoiceNo) AS orders FROM clean_lines"""
)


def revenue_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per hour of day present, over all days."""
    return sales.revenue_by_hour(stages.clean_lines(spark, data_dir))


REVENUE_BY_HOUR_SQL = sql.with_clean(
    """SELECT CAST(hour(InvoiceDate) AS INTEGER) AS Hour, CAST(sum(Total_amount) AS DECIMAL(38,2)) AS Revenue
       FROM clean_lines GROUP BY 1 ORDER BY 1"""
)


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar month present (yyyy-MM)."""
    return sales.revenue_by_month(stages.clean_lines(spark, data_dir))


REVENUE_BY_MONTH_SQL = sql.with_clean(
    """SELECT strftime(InvoiceDate, '%Y-%m') AS Month, CAST(sum(Total_amount) AS DECIMAL(38,2)) AS Revenue
       FROM clean_lines GROUP BY 1 ORDER BY 1"""
)


def units_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per exact product description."""
    return sales.units_by_product(stages.clean_lines(spark, data_dir))


UNITS_BY_PRODUCT_SQL = sql.with_clean(
    "SELECT Description, CAST(sum(Quantity) AS BIGINT) AS Quantity FROM clean_lines GROUP BY 1"
)


def spend_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spending per customer, exact."""
    return sales.spend_by_customer(stages.clean_lines(spark, data_dir))


SPEND_BY_CUSTOMER_SQL = sql.with_clean(
    "SELECT CustomerID, CAST(sum(Total_amount) AS DECIMAL(38,2)) AS Total_amount FROM clean_lines GROUP BY 1"
)


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers and clean lines per country."""
    return sales.customers_by_country(stages.clean_lines(spark, data_dir))


CUSTOMERS_BY_COUNTRY_SQL = sql.with_clean(
    "SELECT Country, count(DISTINCT CustomerID) AS customers, count(*) AS lines FROM clean_lines GROUP BY 1"
)


def top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n best-selling descriptions by units."""
    return sales.top_products(sales.units_by_product(stages.clean_lines(spark, data_dir)), n)


TOP_PRODUCTS_SQL = sql.with_clean(
    """SELECT CAST(row_number() OVER (ORDER BY Quantity DESC, Description) AS INTEGER) AS rank, Description, Quantity
       FROM (SELECT Description, CAST(sum(Quantity) AS BIGINT) AS Quantity FROM clean_lines GROUP BY 1)
       ORDER BY Quantity DESC, Description LIMIT 10"""
)


def top_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n customers with the highest spending."""
    return sales.top_customers(sales.spend_by_customer(stages.clean_lines(spark, data_dir)), n)


TOP_CUSTOMERS_SQL = sql.with_clean(
    """SELECT CAST(row_number() OVER (ORDER BY Total_amount DESC, CustomerID) AS INTEGER) AS rank, CustomerID, Total_amount
       FROM (SELECT CustomerID, CAST(sum(Total_amount) AS DECIMAL(38,2)) AS Total_amount FROM clean_lines GROUP BY 1)
       ORDER BY Total_amount DESC, CustomerID LIMIT 10"""
)


def country_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, customers and orders per (country, month)."""
    return sales.country_revenue_by_month(stages.clean_lines(spark, data_dir))


COUNTRY_REVENUE_BY_MONTH_SQL = sql.with_clean(
    """SELECT Country, strftime(InvoiceDate, '%Y-%m') AS Month, CAST(sum(Total_amount) AS DECIMAL(38,2)) AS Revenue,
       count(DISTINCT CustomerID) AS customers, count(DISTINCT InvoiceNo) AS orders
       FROM clean_lines GROUP BY 1, 2"""
)


def top_products_by_month(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n best sellers by units in each month."""
    return sales.top_products_by_month(stages.clean_lines(spark, data_dir), n)


TOP_PRODUCTS_BY_MONTH_SQL = sql.with_clean(
    """SELECT Month, CAST(rank AS INTEGER) AS rank, Description, Quantity FROM (
         SELECT Month, Description, Quantity,
                row_number() OVER (PARTITION BY Month ORDER BY Quantity DESC, Description) AS rank
         FROM (SELECT strftime(InvoiceDate, '%Y-%m') AS Month, Description, CAST(sum(Quantity) AS BIGINT) AS Quantity
               FROM clean_lines GROUP BY 1, 2))
       WHERE rank <= 3"""
)


def cancellation_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled share of invoices per month and value of cancelled lines,
    from the raw lines with exact repeats kept once."""
    return sales.cancellation_rate_by_month(cleaning.drop_duplicates(read_invoice_lines(spark, data_dir)))


CANCELLATION_RATE_BY_MONTH_SQL = """
WITH d AS (SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country FROM invoice_lines),
m AS (SELECT strftime(InvoiceDate, '%Y-%m') AS Month, InvoiceNo, starts_with(InvoiceNo, 'C') AS c,
             CASE WHEN starts_with(InvoiceNo, 'C') THEN UnitPrice * Quantity END AS amount FROM d)
SELECT Month, count(DISTINCT CASE WHEN NOT c THEN InvoiceNo END) AS invoices,
       count(DISTINCT CASE WHEN c THEN InvoiceNo END) AS cancelled,
       CAST(count(DISTINCT CASE WHEN c THEN InvoiceNo END) AS DOUBLE) / count(DISTINCT InvoiceNo) AS cancel_rate,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS cancelled_amount
FROM m GROUP BY Month
"""


def approx_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers and orders per month (HyperLogLog++)."""
    return approx.customers_by_month(stages.clean_lines(spark, data_dir))


def approx_line_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count/min/max and estimated quartiles of Quantity, UnitPrice and
    line amount over all clean lines."""
    return approx.line_quantiles(stages.clean_lines(spark, data_dir), ["Quantity", "UnitPrice", "Total_amount"])


def approx_top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Estimated n most frequent descriptions by clean lines, one pass,
    bounded memory per task."""
    return approx.top_values(stages.clean_lines(spark, data_dir), "Description", n)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products found together on at least one invoice in a hundred,
    with support, confidence and lift, for bundles and recommendations."""
    return baskets.bought_together(stages.clean_lines(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = sql.with_clean(
    """, baskets AS (SELECT DISTINCT InvoiceNo, StockCode FROM clean_lines),
       total AS (SELECT count(DISTINCT InvoiceNo) AS n FROM baskets),
       products AS (SELECT StockCode, count(*) AS held_by FROM baskets GROUP BY 1),
       pairs AS (SELECT a.StockCode AS stock_code, b.StockCode AS other_code, count(*) AS baskets
                 FROM baskets a JOIN baskets b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode <> b.StockCode GROUP BY 1, 2)
       SELECT stock_code, other_code, baskets, baskets / n AS support, baskets / p.held_by AS confidence,
              baskets / p.held_by / (o.held_by / n) AS lift
       FROM pairs, total, products p, products o
       WHERE p.StockCode = stock_code AND o.StockCode = other_code AND 100 * baskets >= n"""
)


def net_revenue_after_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue net of returns: each cancelled line reduces the months in
    which the goods it gives back were sold, the earliest sold first."""
    complete = cleaning.complete_lines(read_invoice_lines(spark, data_dir))
    return returns.net_revenue(stages.clean_lines(spark, data_dir), complete)


NET_REVENUE_AFTER_RETURNS_SQL = sql.with_clean(
    """, moves AS (
        SELECT CustomerID, StockCode, InvoiceDate, Quantity AS sold, 0 AS back FROM clean_lines WHERE Quantity > 0
        UNION ALL
        SELECT CustomerID, StockCode, InvoiceDate, 0, -Quantity FROM complete_lines WHERE starts_with(InvoiceNo, 'C') AND Quantity < 0),
    balance AS (
        SELECT CustomerID, StockCode, sum(sold) OVER upto AS sold_upto, sum(back) OVER upto AS back_upto
        FROM moves WINDOW upto AS (PARTITION BY CustomerID, StockCode ORDER BY InvoiceDate)),
    settled AS (SELECT CustomerID, StockCode, max(back_upto) + least(0, min(sold_upto - back_upto)) AS units FROM balance GROUP BY ALL),
    lots AS (
        SELECT *, coalesce(sum(Quantity) OVER (PARTITION BY CustomerID, StockCode
                  ORDER BY InvoiceDate, InvoiceNo, UnitPrice, Quantity, Description, Country
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
        FROM clean_lines WHERE Quantity > 0),
    taken AS (SELECT InvoiceDate, UnitPrice, greatest(0, least(Quantity, units - earlier)) AS returned
              FROM lots JOIN settled USING (CustomerID, StockCode)),
    by_month AS (SELECT strftime(InvoiceDate, '%Y-%m') AS Month, sum(returned) AS units, sum(returned * UnitPrice) AS amount FROM taken GROUP BY 1),
    revenue AS (SELECT strftime(InvoiceDate, '%Y-%m') AS Month, sum(Total_amount) AS Revenue FROM clean_lines GROUP BY 1)
    SELECT Month, CAST(Revenue AS DECIMAL(38,2)) AS Revenue, CAST(coalesce(units, 0) AS BIGINT) AS returned_units,
           CAST(coalesce(amount, 0) AS DECIMAL(38,2)) AS returned_amount, CAST(Revenue - coalesce(amount, 0) AS DECIMAL(38,2)) AS net_revenue
    FROM revenue LEFT JOIN by_month USING (Month)"""
)


def customers_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers of every span of months, by country and overall,
    estimated from stored summaries of each country and day."""
    path = workspace.path(spark, "tables", "daily_customers", table_path(spark, data_dir, "invoice_lines"))
    built = latest_stage(spark, path) or write_stage(periods.daily_customers(stages.clean_lines(spark, data_dir)), path)
    return periods.customers_by_period(spark.read.parquet(built))


def product_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every description of a product with the most frequent spelling of it, so
    that sales can be counted as one product. Cancelled lines count too."""
    return spellings.product_texts(cleaning.drop_duplicates(read_invoice_lines(spark, data_dir)))


def product_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue of each product beside the revenue expected from earlier
    months, the coming month included; months far off are marked."""
    return outlook.product_forecast(stages.clean_lines(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products that each customer has not bought yet, best first.

    Basis "all" learns from all lines; basis "past" only from those up to 180
    days before the latest one, so that it can be held against what followed.
    """
    clean = stages.clean_lines(spark, data_dir)
    past = clean.where(F.col("InvoiceDate") <= lifetime.cutoff_time(clean))
    found = [recommend.recommendations(lines).select(F.lit(basis).alias("basis"), "*") for basis, lines in (("all", clean), ("past", past))]
    return found[0].unionByName(found[1])
