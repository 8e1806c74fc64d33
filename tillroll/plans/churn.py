"""Churn jobs: labels, split, class weights, model fitting, evaluation,
persistence and scoring of requests.

Models are fitted on the train side of a seeded hash split of the customer
RFM table, with balanced class weights, and saved as Spark ML pipelines in
the workspace; scoring jobs load the saved pipeline rather than refit it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import workspace
from tillroll.operators import churn, metrics
from tillroll.plans import sql, stages
from tillroll.sources import latest_stage, list_version, new_version, read_churn_requests, table_path, write_stage

MODEL_KINDS = ["logistic", "forest", "boosted"]
PREDICTIONS_SCHEMA = "CustomerID bigint, actual int, predicted int, score double"


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.label(stages.customer_rfm(spark, data_dir))


def _with_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.split(_labelled(spark, data_dir))


def weighted_train(sided: DataFrame) -> tuple[DataFrame, float]:
    """Train rows with balanced class weights, and the weights' sum."""
    train = sided.where(F.col("side") == "train")
    weights = churn.class_weights(train).collect()  # one row per class
    total = float(sum(r["weight"] * r["customers"] for r in weights))
    return churn.with_weights(train, weights), total


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model as the newest version at ``path``."""
    version = new_version(path)
    model.save(version)
    list_version(spark, version)


def fitted_model(spark: SparkSession, data_dir: str, kind: str, refit: bool = False) -> PipelineModel:
    """The saved churn model of this kind; fitted and saved when absent."""
    path = stages.model_path(spark, data_dir, kind)
    if not refit and (version := latest_stage(spark, path)):
        return PipelineModel.load(version)
    train, total = weighted_train(_with_sides(spark, data_dir))
    model = churn.fit(train, kind, total)
    save_model(spark, model, path)
    return model


def test_scores(spark: SparkSession, data_dir: str, model: PipelineModel) -> DataFrame:
    test = _with_sides(spark, data_dir).where(F.col("side") == "test")
    return churn.score(model, test).select(
        "CustomerID", F.col("Churned").alias("actual"), "predicted", "score"
    )


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer labelled churned (Recency > 180) or active."""
    return _labelled(spark, data_dir)


CHURN_LABELS_SQL = sql.with_rfm(
    """SELECT CustomerID, Recency, frequency_lines AS Frequency, Monetary,
       CAST(Recency > 180 AS INTEGER) AS Churned,
       CASE WHEN Recency > 180 THEN 'Churned' ELSE 'Not Churned' END AS status FROM customer_rfm"""
)


def recency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer Recency in 30 equal-width bins, empty bins included."""
    return churn.recency_histogram(stages.customer_rfm(spark, data_dir))


RECENCY_HISTOGRAM_SQL = sql.with_rfm(
    """, bounds AS (
         SELECT CASE WHEN min(Recency) = max(Recency) THEN min(Recency) - 0.5 ELSE CAST(min(Recency) AS DOUBLE) END AS lo,
                CASE WHEN min(Recency) = max(Recency) THEN max(Recency) + 0.5 ELSE CAST(max(Recency) AS DOUBLE) END AS hi
         FROM customer_rfm),
       bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 30) AS low,
                       CASE WHEN i = 29 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 30) END AS high
                FROM range(0, 30) t(i), bounds)
       SELECT bin, low, high, CAST(count(r.CustomerID) AS BIGINT) AS customers
       FROM bins LEFT JOIN customer_rfm r
         ON r.Recency >= low AND (r.Recency < high OR (bin = 29 AND r.Recency <= high))
       GROUP BY bin, low, high ORDER BY bin"""
)


def churn_period_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned share of customers under churn periods from 60 to 365 days."""
    return churn.period_sensitivity(stages.customer_rfm(spark, data_dir))


CHURN_PERIOD_SENSITIVITY_SQL = sql.with_rfm(
    """SELECT CAST(p AS INTEGER) AS period_days, count(r.CustomerID) AS customers,
       CAST(count(r.CustomerID) FILTER (WHERE r.Recency > p) AS BIGINT) AS churned,
       CAST(count(r.CustomerID) FILTER (WHERE r.Recency > p) AS DOUBLE) / count(r.CustomerID) AS churn_share
       FROM (VALUES (60), (90), (120), (150), (180), (270), (365)) t(p), customer_rfm r GROUP BY p ORDER BY p"""
)


def churn_class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of churned and active customers."""
    return churn.class_share(_labelled(spark, data_dir))


CHURN_CLASS_SHARE_SQL = sql.with_rfm(
    """SELECT CAST(Recency > 180 AS INTEGER) AS Churned, count(*) AS customers,
       count(*) / sum(count(*)) OVER () AS share FROM customer_rfm GROUP BY 1"""
)


def churn_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churned customers and churn rate per country."""
    return churn.churn_rate_by_country(stages.clean_lines(spark, data_dir), _labelled(spark, data_dir))


CHURN_RATE_BY_COUNTRY_SQL = sql.with_rfm(
    """SELECT p.Country, count(*) AS customers, CAST(sum(CAST(r.Recency > 180 AS INTEGER)) AS BIGINT) AS churned,
       CAST(sum(CAST(r.Recency > 180 AS INTEGER)) AS DOUBLE) / count(*) AS churn_rate
       FROM (SELECT DISTINCT Country, CustomerID FROM clean_lines) p JOIN customer_rfm r USING (CustomerID)
       GROUP BY p.Country"""
)


def churn_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled customer on the train or test side (seeded, 60/40)."""
    return _with_sides(spark, data_dir).select("CustomerID", "Churned", "side")


def churn_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights from train-side class counts."""
    train = _with_sides(spark, data_dir).where(F.col("side") == "train")
    return churn.class_weights(train)


def churn_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or load) the balanced L2 logistic regression; score every customer."""
    model = fitted_model(spark, data_dir, "logistic")
    scored = churn.score(model, _with_sides(spark, data_dir))
    return scored.select("CustomerID", "side", F.col("Churned").alias("actual"), "predicted", "score")


def churn_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, split, fit the balanced logistic regression on the train side,
    save it, and evaluate it on the test customers.

    Writes the model, the side of every customer, and the test confusion
    matrix, classification report and accuracy; returns the test predictions.
    """
    model = fitted_model(spark, data_dir, "logistic", refit=True)
    key = table_path(spark, data_dir, "invoice_lines")
    write_stage(churn_train_test_split(spark, data_dir), workspace.path(spark, "tables", "churn_sides", key))
    # Score the test side once; the reports read the written predictions.
    predictions_path = write_stage(test_scores(spark, data_dir, model), workspace.path(spark, "tables", "churn_test_predictions", key))
    scored = spark.read.schema(PREDICTIONS_SCHEMA).parquet(predictions_path)
    report_dir = workspace.path(spark, "reports", "churn_logistic", key)
    write_stage(metrics.confusion(scored, None), report_dir + "/confusion")
    write_stage(metrics.class_report(scored, None), report_dir + "/class_report")
    write_stage(metrics.accuracy(scored, None), report_dir + "/accuracy")
    return scored


def churn_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a seeded, class-weighted random forest on train; score test."""
    return test_scores(spark, data_dir, fitted_model(spark, data_dir, "forest", refit=True))


def churn_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit seeded, class-weighted gradient-boosted trees on train; score test."""
    return test_scores(spark, data_dir, fitted_model(spark, data_dir, "boosted", refit=True))


def churn_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression coefficients by feature, plus the intercept."""
    model = fitted_model(spark, data_dir, "logistic")
    return spark.createDataFrame(churn.coefficients(model), "feature string, coefficient double")


def churn_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by importance for each model: |coef| x train std for
    the logistic regression, the ensembles' own importances for trees."""
    train = _with_sides(spark, data_dir).where(F.col("side") == "train")
    std_row = train.agg(*[F.stddev_samp(c).alias(c) for c in churn.FEATURES]).first()
    std = {c: std_row[c] or 0.0 for c in churn.FEATURES}
    rows = []
    for kind in MODEL_KINDS:
        model = fitted_model(spark, data_dir, kind)
        ranked = sorted(churn.importances(model, kind, std), key=lambda t: -t[1])
        rows += [(kind, f, float(v), i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def churn_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the logistic model (overwriting), load it back, and score the
    test customers with both: scores and predictions must be identical."""
    model = fitted_model(spark, data_dir, "logistic")
    path = workspace.path(spark, "models", "churn_logistic_roundtrip", table_path(spark, data_dir, "invoice_lines"))
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    before = test_scores(spark, data_dir, model).select(
        "CustomerID", F.col("score").alias("score_before"), F.col("predicted").alias("predicted_before")
    )
    after = test_scores(spark, data_dir, loaded).select(
        "CustomerID", F.col("score").alias("score_after"), F.col("predicted").alias("predicted_after")
    )
    return before.join(after, "CustomerID").select(
        "CustomerID", "score_before", "score_after", "predicted_before", "predicted_after"
    )


def churn_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and ROC-AUC of the three models on the
    same test customers; the table is also written to the workspace."""
    parts = [
        test_scores(spark, data_dir, fitted_model(spark, data_dir, kind)).withColumn("model", F.lit(kind))
        for kind in MODEL_KINDS
    ]
    scored = parts[0].unionByName(parts[1]).unionByName(parts[2])
    table = metrics.comparison(scored, "model")
    path = workspace.path(spark, "reports", "churn_model_comparison", table_path(spark, data_dir, "invoice_lines"))
    return spark.read.parquet(write_stage(table, path))


def churn_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score submitted (Recency, Frequency, Monetary) profiles with the saved
    logistic model and label each Churned or Not Churned."""
    model = fitted_model(spark, data_dir, "logistic")
    return churn.score_requests(model, read_churn_requests(spark, data_dir))
