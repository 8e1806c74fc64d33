"""Customer jobs: the RFM table, its scores, summaries and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import approx, cohorts, drift, groups, migration, rfm
from tillroll.plans import sql, stages
from tillroll.sources import read_churn_requests, read_stage


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer with Recency, line and invoice frequency and
    Monetary; written as the table the churn model reads (no index column)."""
    path = stages.build_rfm_table(spark, data_dir)
    return read_stage(spark, path, schemas.CUSTOMER_RFM)


CUSTOMER_RFM_SQL = sql.with_rfm("SELECT * FROM customer_rfm")


def rfm_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the RFM table (replacing it) and read it back with its schema."""
    path = stages.build_rfm_table(spark, data_dir)
    return read_stage(spark, path, schemas.CUSTOMER_RFM)


RFM_TABLE_ROUNDTRIP_SQL = CUSTOMER_RFM_SQL


def rfm_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchor time for Recency: latest clean invoice plus 24 hours."""
    return rfm.snapshot_of(stages.clean_lines(spark, data_dir))


RFM_SNAPSHOT_SQL = sql.with_clean("SELECT max(InvoiceDate) + INTERVAL 1 DAY AS snapshot FROM clean_lines")


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """R, F, M quartile scores and their sum per customer."""
    return rfm.score(stages.customer_rfm(spark, data_dir))


RFM_SCORES_SQL = sql.with_scores("SELECT * FROM scored_rfm")


def top_rfm_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n customers with the highest RFM score, ties by CustomerID."""
    return rfm.top_by_score(stages.rfm_scores(spark, data_dir), n)


TOP_RFM_CUSTOMERS_SQL = sql.with_scores(
    """SELECT CAST(row_number() OVER (ORDER BY RFM_Score DESC, CustomerID) AS INTEGER) AS rank, *
       FROM scored_rfm ORDER BY RFM_Score DESC, CustomerID LIMIT 10"""
)


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and mean Recency, Frequency (invoices), Monetary."""
    return rfm.summary(stages.customer_rfm(spark, data_dir))


RFM_SUMMARY_SQL = sql.with_rfm(
    """SELECT count(*) AS customers, avg(Recency) AS avg_recency, avg(frequency_invoices) AS avg_frequency,
       avg(Monetary) AS avg_monetary FROM customer_rfm"""
)


def rfm_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers at each RFM score 3..12, zeros included."""
    return rfm.score_histogram(stages.rfm_scores(spark, data_dir))


RFM_SCORE_HISTOGRAM_SQL = sql.with_scores(
    """SELECT CAST(s AS INTEGER) AS RFM_Score, CAST(count(CustomerID) AS BIGINT) AS customers
       FROM range(3, 13) t(s) LEFT JOIN scored_rfm ON RFM_Score = s GROUP BY s ORDER BY s"""
)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments by RFM score with size and mean Recency, Frequency, Monetary."""
    return rfm.segments(stages.rfm_scores(spark, data_dir))


RFM_SEGMENTS_SQL = sql.with_scores(
    """SELECT RFM_Score, count(*) AS customers, avg(Recency) AS avg_recency,
       avg(frequency_invoices) AS avg_frequency, avg(Monetary) AS avg_monetary FROM scored_rfm GROUP BY 1"""
)


def segment_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate (Recency > 180) per RFM score segment."""
    return rfm.segment_churn_risk(stages.rfm_scores(spark, data_dir))


SEGMENT_CHURN_RISK_SQL = sql.with_scores(
    """SELECT RFM_Score, count(*) AS customers, count(*) FILTER (WHERE Recency > 180) AS churned,
       CAST(count(*) FILTER (WHERE Recency > 180) AS DOUBLE) / count(*) AS churn_rate FROM scored_rfm GROUP BY 1"""
)


def approx_rfm_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated quartile cut points of Recency and Monetary."""
    return approx.quartiles(stages.customer_rfm(spark, data_dir), ["Recency", "Monetary"])


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores with estimated R and M cut points; F exact."""
    table = stages.customer_rfm(spark, data_dir)
    cuts = {r["measure"]: r for r in approx.quartiles(table, ["Recency", "Monetary"]).collect()}
    mm = table.agg(
        F.min("Recency").cast("double").alias("rlo"), F.max("Recency").cast("double").alias("rhi"),
        F.min("Monetary").alias("mlo"), F.max("Monetary").alias("mhi"),
    ).first()
    r = cuts["Recency"]
    m = cuts["Monetary"]
    edges = (
        [mm["rlo"], r["q1"], r["q2"], r["q3"], mm["rhi"]],
        [mm["mlo"], m["q1"], m["q2"], m["q3"], mm["mhi"]],
    )
    return rfm.score(table, on_ties="merge", cut_points=edges)


def repeat_purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days customers wait between consecutive invoices: for every
    gap in whole days, the number of such gaps and of customers showing it.
    The evidence for choosing a churn period."""
    return cohorts.purchase_intervals(stages.clean_lines(spark, data_dir))


REPEAT_PURCHASE_INTERVALS_SQL = sql.with_clean(
    """, invoices AS (SELECT DISTINCT CustomerID, InvoiceNo, InvoiceDate FROM clean_lines),
       paired AS (SELECT CustomerID, InvoiceDate,
                         lag(InvoiceDate) OVER (PARTITION BY CustomerID ORDER BY InvoiceDate, InvoiceNo) AS prev
                  FROM invoices)
       SELECT CAST(date_sub('day', prev, InvoiceDate) AS INTEGER) AS interval_days, count(*) AS intervals,
              count(DISTINCT CustomerID) AS customers
       FROM paired WHERE prev IS NOT NULL GROUP BY 1 ORDER BY 1"""
)


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by month of first purchase, and how many of each cohort buy
    again 1, 2, ... months later (with the retained share)."""
    return cohorts.retention(stages.clean_lines(spark, data_dir))


MONTHLY_COHORT_RETENTION_SQL = sql.with_clean(
    """, active AS (
         SELECT DISTINCT CustomerID, CAST(year(InvoiceDate) * 12 + month(InvoiceDate) - 1 AS INTEGER) AS m FROM clean_lines),
       firsts AS (SELECT CustomerID, min(m) AS cohort FROM active GROUP BY CustomerID),
       counts AS (SELECT cohort, a.m - cohort AS month_offset, count(*) AS customers
                  FROM active a JOIN firsts USING (CustomerID) GROUP BY cohort, a.m - cohort)
       SELECT printf('%04d-%02d', CAST(floor(cohort / 12) AS INTEGER), CAST(cohort % 12 + 1 AS INTEGER)) AS cohort_month,
              CAST(month_offset AS INTEGER) AS month_offset, customers,
              max(customers) FILTER (WHERE month_offset = 0) OVER (PARTITION BY cohort) AS cohort_customers,
              customers / max(customers) FILTER (WHERE month_offset = 0) OVER (PARTITION BY cohort) AS retention
       FROM counts"""
)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How customers move between RFM score segments from one month-end
    snapshot to the next: for each pair of consecutive months and each
    (score before, score after), the number of customers."""
    return migration.segment_migration(stages.clean_lines(spark, data_dir))


SEGMENT_MIGRATION_SQL = sql.with_clean(
    """, lines AS (SELECT *, CAST(year(InvoiceDate) * 12 + month(InvoiceDate) - 1 AS INTEGER) AS m FROM clean_lines),
       invoice_first AS (SELECT CustomerID, InvoiceNo, min(m) AS m FROM lines GROUP BY 1, 2),
       new_invoices AS (SELECT CustomerID, m, count(*) AS new_invoices FROM invoice_first GROUP BY 1, 2),
       per_month AS (SELECT CustomerID, m, max(InvoiceDate) AS last_in_month, sum(Total_amount) AS spent
                     FROM lines GROUP BY 1, 2),
       spans AS (SELECT CustomerID, min(m) AS first_m FROM per_month GROUP BY 1),
       month_grid AS (SELECT CustomerID, unnest(range(first_m, (SELECT max(m) FROM lines) + 1)) AS m FROM spans),
       filled AS (SELECT g.CustomerID, g.m, p.last_in_month, p.spent, n.new_invoices
                  FROM month_grid g LEFT JOIN per_month p USING (CustomerID, m)
                  LEFT JOIN new_invoices n USING (CustomerID, m)),
       snaps AS (
         SELECT CustomerID, m,
                CAST(date_sub('day', max(last_in_month) OVER w,
                     make_timestamp(CAST(floor((m + 1) / 12) AS BIGINT), CAST((m + 1) % 12 + 1 AS BIGINT), 1, 0, 0, 0))
                     AS INTEGER) AS Recency,
                coalesce(sum(new_invoices) OVER w, 0) AS frequency_invoices,
                CAST(coalesce(sum(spent) OVER w, 0) AS DOUBLE) AS Monetary
         FROM filled
         WINDOW w AS (PARTITION BY CustomerID ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
       cuts AS (
         SELECT m, quantile_cont(Recency, 0.25) AS r1, quantile_cont(Recency, 0.5) AS r2, quantile_cont(Recency, 0.75) AS r3,
                quantile_cont(Monetary, 0.25) AS m1, quantile_cont(Monetary, 0.5) AS m2, quantile_cont(Monetary, 0.75) AS m3,
                count(*) AS n
         FROM snaps GROUP BY m),
       ranked AS (SELECT *, row_number() OVER (PARTITION BY m ORDER BY frequency_invoices, CustomerID) AS f_rank FROM snaps),
       scored AS (
         SELECT r.CustomerID, r.m,
                CAST((CASE WHEN Recency <= r1 THEN 4 WHEN Recency <= r2 THEN 3 WHEN Recency <= r3 THEN 2 ELSE 1 END)
                   + (CASE WHEN f_rank <= 1 + (n - 1) / 4.0 THEN 1 WHEN f_rank <= 1 + 2 * (n - 1) / 4.0 THEN 2
                           WHEN f_rank <= 1 + 3 * (n - 1) / 4.0 THEN 3 ELSE 4 END)
                   + (CASE WHEN Monetary <= m1 THEN 1 WHEN Monetary <= m2 THEN 2 WHEN Monetary <= m3 THEN 3 ELSE 4 END)
                   AS INTEGER) AS RFM_Score
         FROM ranked r JOIN cuts c USING (m)),
       moved AS (SELECT a.m AS from_m, a.RFM_Score AS from_score, b.RFM_Score AS to_score
                 FROM scored a JOIN scored b ON a.CustomerID = b.CustomerID AND b.m = a.m + 1)
       SELECT printf('%04d-%02d', CAST(floor(from_m / 12) AS INTEGER), CAST(from_m % 12 + 1 AS INTEGER)) AS from_month,
              printf('%04d-%02d', CAST(floor((from_m + 1) / 12) AS INTEGER), CAST((from_m + 1) % 12 + 1 AS INTEGER)) AS to_month,
              from_score, to_score, count(*) AS customers
       FROM moved GROUP BY from_m, from_score, to_score"""
)


def customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in four groups of similar buying behaviour, the group of the highest spenders first."""
    return groups.customer_groups(stages.customer_rfm(spark, data_dir))


def churn_request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the profiles sent in for churn scoring differ from the customers of the RFM table."""
    return drift.request_drift(read_churn_requests(spark, data_dir), stages.customer_rfm(spark, data_dir))


CHURN_REQUEST_DRIFT_SQL = sql.with_rfm(
    """, customers AS (
         SELECT unnest([{'feature': 'Recency', 'v': Recency::DOUBLE}, {'feature': 'Frequency', 'v': frequency_lines::DOUBLE},
                        {'feature': 'Monetary', 'v': Monetary::DOUBLE}], recursive := true) FROM customer_rfm),
       sent AS (
         SELECT unnest([{'feature': 'Recency', 'v': Recency}, {'feature': 'Frequency', 'v': Frequency},
                        {'feature': 'Monetary', 'v': Monetary}], recursive := true) FROM churn_requests),
       cuts AS (
         SELECT feature, min(v) AS low, max(v) AS high,
                list_distinct(quantile_cont(v, [0.125, 0.25, 0.375, 0.5, 0.625, 0.75, 0.875])) AS edges
         FROM customers GROUP BY feature),
       valid AS (SELECT * FROM sent WHERE v IS NOT NULL AND NOT isnan(v)),
       binned AS (
         SELECT 'p' AS side, feature, len(list_filter(edges, lambda e: v > e)) AS bin FROM valid JOIN cuts USING (feature)
         UNION ALL SELECT 'c', feature, len(list_filter(edges, lambda e: v > e)) FROM customers JOIN cuts USING (feature)),
       bins AS (SELECT feature, unnest(range(len(edges) + 1)) AS bin FROM cuts),
       shares AS (
         SELECT feature, bin,
                greatest(0.0001, count(*) FILTER (side = 'p') / sum(count(*) FILTER (side = 'p')) OVER (PARTITION BY feature)) AS p,
                greatest(0.0001, count(*) FILTER (side = 'c') / sum(count(*) FILTER (side = 'c')) OVER (PARTITION BY feature)) AS c
         FROM bins LEFT JOIN binned USING (feature, bin) GROUP BY feature, bin)
       SELECT feature, (SELECT count(*) FROM sent s WHERE s.feature = cuts.feature AND (v IS NULL OR isnan(v))) AS missing,
              (SELECT count(*) FROM valid s WHERE s.feature = cuts.feature AND (v < low OR v > high)) AS outside,
              (SELECT sum((p - c) * ln(p / c)) FROM shares s WHERE s.feature = cuts.feature) AS drift
       FROM cuts"""
)
