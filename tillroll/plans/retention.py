"""Retention jobs: who will stop buying, what customers are worth, and whom to
make an offer first."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import workspace
from tillroll.operators import churn, cleaning, lifetime, metrics, rhythm, warning_signs
from tillroll.operators.sequences import numbered
from tillroll.plans import sql, stages
from tillroll.plans.churn import save_model, weighted_train
from tillroll.sources import latest_stage, read_invoice_lines, table_path, write_stage


def churn_forecast_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn who will buy nothing in the coming 180 days from purchases before
    them, save the model and write its evaluation on the test customers.

    Unlike the model of ``churn_model_training`` this one never sees its label:
    features end at a cutoff and the label is what happened after it.
    """
    key = table_path(spark, data_dir, "invoice_lines")
    table = lifetime.before_cutoff(stages.clean_lines(spark, data_dir))
    customers = spark.read.parquet(write_stage(churn.split(table), workspace.path(spark, "tables", "churn_forecast_customers", key)))
    train, total = weighted_train(customers)
    model = churn.fit(train, "logistic", total)
    save_model(spark, model, stages.model_path(spark, data_dir, "forecast"))
    scored = churn.score(model, customers).select(
        "CustomerID", "side", "Recency", "Frequency", "Monetary", F.col("Churned").alias("actual"), "predicted", "score"
    )
    scored = spark.read.parquet(write_stage(scored, workspace.path(spark, "tables", "churn_forecast", key)))
    test = scored.where(F.col("side") == "test")
    report_dir = workspace.path(spark, "reports", "churn_forecast", key)
    for name in ("confusion", "class_report", "accuracy", "roc_auc"):
        write_stage(getattr(metrics, name)(test, None), f"{report_dir}/{name}")
    return scored


def _forecast_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    path = stages.model_path(spark, data_dir, "forecast")
    if latest_stage(spark, path) is None:
        churn_forecast_training(spark, data_dir)
    return PipelineModel.load(latest_stage(spark, path))


def _projected(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetime.projected_spend(stages.customer_rfm(spark, data_dir), stages.clean_lines(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers ranked by the spend projected for the next 180 days, from
    their mean invoice value and expected days between purchases."""
    return numbered(_projected(spark, data_dir), [F.desc_nulls_last("projected_spend"), F.asc("CustomerID")])


CUSTOMER_LIFETIME_VALUE_SQL = sql.with_rfm(
    """, spans AS (SELECT CustomerID, CAST(date_sub('day', min(InvoiceDate), max(InvoiceDate)) AS INTEGER) AS active_days
                   FROM clean_lines GROUP BY 1),
       base AS (SELECT * FROM customer_rfm JOIN spans USING (CustomerID)),
       common AS (SELECT coalesce(avg(active_days / (frequency_invoices - 1)) FILTER (WHERE frequency_invoices >= 2), 180) AS m
                  FROM base),
       cycles AS (SELECT CustomerID, Recency, frequency_invoices, Monetary, active_days,
                         greatest((active_days + m) / frequency_invoices, CAST(Recency - 1 AS DOUBLE)) AS cycle_days
                  FROM base, common),
       spend AS (SELECT *, CASE WHEN cycle_days <> 0 THEN Monetary / frequency_invoices * 180 / cycle_days END AS projected_spend
                 FROM cycles)
       SELECT row_number() OVER (ORDER BY projected_spend DESC NULLS LAST, CustomerID) AS rank, * FROM spend"""
)


def retention_offer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customers ranked by the spend likely to be lost: the saved forecast
    model's churn probability times the projected spend."""
    today = _projected(spark, data_dir).select("CustomerID", "projected_spend").join(
        stages.customer_rfm(spark, data_dir).withColumnRenamed("frequency_lines", "Frequency"), "CustomerID"
    )
    scored = churn.score(_forecast_model(spark, data_dir), today).select(
        "CustomerID", "Recency", "Frequency", "Monetary", F.col("score").alias("churn_probability"), "projected_spend",
        (F.col("score") * F.col("projected_spend")).alias("expected_loss"),
    )
    return numbered(scored, [F.desc_nulls_last("expected_loss"), F.asc("CustomerID")])


def customer_return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's chance of still being active and of buying again within
    the churn period, judged by the customer's own buying rhythm."""
    path = workspace.path(spark, "tables", "customer_histories", table_path(spark, data_dir, "invoice_lines"))
    customers = spark.read.parquet(write_stage(rhythm.histories(stages.customer_rfm(spark, data_dir), stages.clean_lines(spark, data_dir)), path))
    return rhythm.forecast(customers, rhythm.fit_rhythm(customers))


def churn_warning_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buying patterns ranked by how well each tells customers who bought nothing
    in the last 180 days from the others, measured before that time."""
    complete = cleaning.complete_lines(read_invoice_lines(spark, data_dir))
    return warning_signs.ranked_signs(warning_signs.customer_signs(stages.clean_lines(spark, data_dir), complete))


CHURN_WARNING_SIGNS_SQL = sql.with_clean(
    """, cut AS (SELECT max(InvoiceDate) - INTERVAL 180 DAY AS t FROM clean_lines),
       history AS (SELECT clean_lines.*, t FROM clean_lines, cut WHERE InvoiceDate <= t),
       cancelled AS (SELECT CustomerID, count(DISTINCT InvoiceNo) AS n FROM complete_lines, cut
                     WHERE starts_with(InvoiceNo, 'C') AND InvoiceDate <= t GROUP BY 1),
       customers AS (
        SELECT CustomerID, CustomerID NOT IN (SELECT CustomerID FROM clean_lines, cut WHERE InvoiceDate > t) AS churned,
               date_sub('day', max(InvoiceDate), (SELECT max(InvoiceDate) + INTERVAL 1 DAY FROM history))::DOUBLE AS Recency,
               count(*)::DOUBLE AS frequency_lines, count(DISTINCT InvoiceNo)::DOUBLE AS frequency_invoices,
               sum(Total_amount)::DOUBLE AS Monetary, count(DISTINCT StockCode)::DOUBLE AS products,
               date_sub('day', min(InvoiceDate), max(InvoiceDate))::DOUBLE AS active_days,
               (count(DISTINCT InvoiceNo) FILTER (WHERE InvoiceDate > t - INTERVAL 90 DAY))::DOUBLE AS recent_invoices,
               coalesce(any_value(n), 0)::DOUBLE AS cancellations
        FROM history LEFT JOIN cancelled USING (CustomerID) GROUP BY 1),
       signs AS (UNPIVOT customers ON COLUMNS(* EXCLUDE (CustomerID, churned)) INTO NAME sign VALUE v),
       placed AS (SELECT *, rank() OVER (PARTITION BY sign ORDER BY v) + (count(*) OVER (PARTITION BY sign, v) - 1) / 2 AS place FROM signs),
       sides AS (SELECT sign, avg(v) FILTER (WHERE churned) AS mean_churned, avg(v) FILTER (WHERE NOT churned) AS mean_active,
                        sum(place) FILTER (WHERE churned) AS places, count(*) FILTER (WHERE churned) AS p, count(*) FILTER (WHERE NOT churned) AS q
                 FROM placed GROUP BY 1),
       judged AS (SELECT *, places - p * (p + 1) / 2 AS wins FROM sides)
       SELECT CAST(row_number() OVER (ORDER BY abs(wins - p * q / 2) DESC NULLS LAST, sign) AS INTEGER) AS rank, sign,
              mean_churned, mean_active, CASE WHEN p * q > 0 THEN wins / (p * q) END AS auc
       FROM judged"""
)
