"""Evaluation of logged churn predictions, per model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import metrics
from tillroll.plans import sql, stages
from tillroll.sources import read_churn_predictions


def prediction_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every (actual, predicted) pair per model, zeros included."""
    return metrics.confusion(read_churn_predictions(spark, data_dir), "model")


PREDICTION_CONFUSION_MATRIX_SQL = """
SELECT m.model, a.actual, p.predicted,
       CAST(count(c.model) AS BIGINT) AS n
FROM (SELECT DISTINCT model FROM churn_predictions) m
CROSS JOIN (VALUES (0), (1)) a(actual) CROSS JOIN (VALUES (0), (1)) p(predicted)
LEFT JOIN churn_predictions c ON c.model = m.model AND c.actual = a.actual AND c.predicted = p.predicted
GROUP BY 1, 2, 3
"""


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and accuracy in percent per model."""
    return metrics.accuracy(read_churn_predictions(spark, data_dir), "model")


PREDICTION_ACCURACY_SQL = """
SELECT model, count(*) AS "rows", 100.0 * count(*) FILTER (WHERE actual = predicted) / count(*) AS accuracy
FROM churn_predictions GROUP BY model
"""


def prediction_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and
    weighted averages, per model."""
    return metrics.class_report(read_churn_predictions(spark, data_dir), "model")


PREDICTION_CLASS_REPORT_SQL = """
WITH c AS (
  SELECT model,
         count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp,
         count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn,
         count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn,
         count(*) AS n
  FROM churn_predictions GROUP BY model),
r AS (
  SELECT model, n, tp + fn AS s1, tn + fp AS s0,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
         (tp + tn) / n AS acc
  FROM c),
f AS (
  SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
            CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0
  FROM r)
SELECT model, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT model, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT model, 'accuracy', NULL, NULL, acc, n FROM f
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT model, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n FROM f
"""


def prediction_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC of logged scores per model, ties counting one half."""
    return metrics.roc_auc(read_churn_predictions(spark, data_dir), "model")


PREDICTION_ROC_AUC_SQL = """
WITH s AS (
  SELECT model, score, count(*) FILTER (WHERE actual = 1) AS pos, count(*) FILTER (WHERE actual = 0) AS neg
  FROM churn_predictions GROUP BY model, score),
c AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM s)
SELECT model, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM c GROUP BY model
"""


def segment_predicted_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and observed churn per model and RFM score segment, joining
    logged predictions to the customers' RFM scores."""
    preds = read_churn_predictions(spark, data_dir)
    scores = stages.rfm_scores(spark, data_dir).select("CustomerID", "RFM_Score")
    joined = preds.join(scores, "CustomerID")
    return joined.groupBy("model", "RFM_Score").agg(
        F.count("*").alias("customers"),
        F.avg("predicted").cast("double").alias("predicted_rate"),
        F.avg("actual").cast("double").alias("actual_rate"),
        F.avg("score").cast("double").alias("mean_score"),
    )


SEGMENT_PREDICTED_RISK_SQL = sql.with_scores(
    """SELECT p.model, s.RFM_Score, count(*) AS customers, avg(p.predicted) AS predicted_rate,
       avg(p.actual) AS actual_rate, avg(p.score) AS mean_score
       FROM churn_predictions p JOIN scored_rfm s USING (CustomerID) GROUP BY 1, 2"""
)
