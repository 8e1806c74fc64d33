"""Churn labels, train/test split, class weights and Spark ML models.

The label is ``Recency > days`` while Recency is also a model feature: the
label leaks into the features, so models score almost perfectly. The rule is
kept on purpose, as the churn definition all churn reports share; the models
are a baseline for the modelling workflow, not evidence of predictive power.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

FEATURES = ["Recency", "Frequency", "Monetary"]
CHURN_DAYS = 180
TEST_FRACTION = 0.4
SEED = 43
#: Inverse L2 strength of the logistic regression (larger = weaker penalty).
C = 100.0


def label(rfm: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Churned = 1 when Recency > days (equal to days is active)."""
    churned = (F.col("Recency") > days).cast("int")
    return rfm.select(
        "CustomerID",
        "Recency",
        F.col("frequency_lines").alias("Frequency"),
        "Monetary",
        churned.alias("Churned"),
        F.when(churned == 1, "Churned").otherwise("Not Churned").alias("status"),
    )


def recency_histogram(rfm: DataFrame, bins: int = 30, column: str = "Recency") -> DataFrame:
    """Equal-width histogram between min and max, left edges inside each bin,
    the last bin also holding the max; every bin present, empty ones at 0.

    Bin indices follow the usual floor((x - lo) / w) rule, corrected against
    the edges themselves so that floating rounding never moves a value
    across an edge.
    """
    spark = rfm.sparkSession
    mm = rfm.agg(F.min(column).cast("double").alias("lo"), F.max(column).cast("double").alias("hi")).first()
    lo, hi = mm["lo"], mm["hi"]
    if lo is None:
        lo, hi = 0.0, 1.0
    elif lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    step = (hi - lo) / bins
    edges = [lo + i * step for i in range(bins)] + [hi]
    x = F.col(column).cast("double")
    idx = F.least(F.floor((x - F.lit(lo)) * F.lit(bins / (hi - lo))), F.lit(bins - 1)).cast("int")
    edge_arr = F.array(*[F.lit(e) for e in edges])
    idx = F.when(x < F.element_at(edge_arr, idx + 1), idx - 1).otherwise(idx)
    idx = F.when((x >= F.element_at(edge_arr, idx + 2)) & (idx != bins - 1), idx + 1).otherwise(idx)
    binned = rfm.where(F.col(column).isNotNull()).select(idx.alias("bin"))
    wide = binned.agg(*[F.count_if(F.col("bin") == i).alias(str(i)) for i in range(bins)])
    counts = wide.unpivot([], [str(i) for i in range(bins)], "bin", "customers")
    edge_rows = spark.createDataFrame(
        [(i, edges[i], edges[i + 1]) for i in range(bins)], "bin int, low double, high double"
    )
    # edge_rows has exactly `bins` rows: a bounded broadcast.
    return (
        counts.select(F.col("bin").cast("int"), F.col("customers").cast("bigint"))
        .join(F.broadcast(edge_rows), "bin")
        .select("bin", "low", "high", "customers")
        .orderBy("bin")
    )


#: Churn periods compared by :func:`period_sensitivity`, in days.
PERIODS = [60, 90, 120, 150, 180, 270, 365]


def period_sensitivity(rfm: DataFrame, periods: list[int] = PERIODS) -> DataFrame:
    """Churned customers and share for several churn periods, in one pass.

    The churn label is "no purchase in the last X days"; this shows how the
    churned share moves with X, the choice the recency histogram informs.
    """
    wide = rfm.agg(F.count("*").alias("customers"), *[F.count_if(F.col("Recency") > p).alias(str(p)) for p in periods])
    stacked = wide.unpivot(["customers"], [str(p) for p in periods], "period_days", "churned")
    return stacked.select(
        F.col("period_days").cast("int"),
        "customers",
        F.col("churned").cast("bigint"),
        F.when(F.col("customers") > 0, F.col("churned") / F.col("customers")).cast("double").alias("churn_share"),
    ).orderBy("period_days")


def class_share(labels: DataFrame) -> DataFrame:
    counts = labels.groupBy("Churned").agg(F.count("*").alias("customers"))
    # At most two rows: the unpartitioned window is bounded.
    total = F.sum("customers").over(Window.partitionBy())
    return counts.select(
        "Churned", "customers", (F.col("customers") / total).cast("double").alias("share")
    ).orderBy(F.desc("customers"), "Churned")


def churn_rate_by_country(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Customers and churned customers per country; a customer counts in
    every country where it bought, with the label from all its lines."""
    pairs = clean.select("Country", "CustomerID").distinct()
    joined = pairs.join(labels.select("CustomerID", "Churned"), "CustomerID")
    return (
        joined.groupBy("Country")
        .agg(F.count("*").alias("customers"), F.sum("Churned").cast("bigint").alias("churned"))
        .withColumn("churn_rate", (F.col("churned") / F.col("customers")).cast("double"))
    )


def unit_hash(seed: int, *cols: str) -> F.Column:
    """Deterministic uniform number in [0, 1) from a seed and row values."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))


def split(labels: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED, key: str = "CustomerID") -> DataFrame:
    """Add ``side`` = train/test from a seeded hash of the key.

    Stateless and per row: the same seed gives the same sides under any
    partitioning, with no shuffle, and the side does not look at the label.
    """
    return labels.withColumn(
        "side", F.when(unit_hash(seed, key) < F.lit(test_fraction), "test").otherwise("train")
    )


def class_weights(train: DataFrame, label_col: str = "Churned") -> DataFrame:
    """Balanced weights n / (2 * n_class) from train-side class counts."""
    counts = train.groupBy(label_col).agg(F.count("*").alias("customers"))
    # One row per class: the unpartitioned window is bounded.
    n = F.sum("customers").over(Window.partitionBy())
    return counts.select(
        label_col, "customers", (n / (F.lit(2.0) * F.col("customers"))).cast("double").alias("weight")
    ).orderBy(label_col)


def with_weights(df: DataFrame, weights: list, label_col: str = "Churned") -> DataFrame:
    """Attach the per-class weight as a literal expression (no join)."""
    expr = F.lit(None).cast("double")
    for row in weights:
        expr = F.when(F.col(label_col) == row[label_col], F.lit(float(row["weight"]))).otherwise(expr)
    return df.withColumn("weight", expr)


def _assembler(handle_invalid: str = "error") -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid=handle_invalid)


def logistic(n_train_weight: float, c: float = C) -> LogisticRegression:
    """L2 logistic regression matching the objective 1/2 |w|^2 + C * sum(w_i loss_i).

    Spark minimises sum(w_i loss_i) / sum(w_i) + regParam/2 |w|^2, so
    regParam = 1 / (C * sum(w_i)). Coefficients are penalised on the raw
    feature scale (standardization off), the intercept is free.
    """
    return LogisticRegression(
        featuresCol="features",
        labelCol="Churned",
        weightCol="weight",
        regParam=1.0 / (c * n_train_weight),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=1000,
        tol=1e-6,
    )


def random_forest(seed: int = SEED) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features", labelCol="Churned", weightCol="weight", numTrees=50, maxDepth=6, seed=seed
    )


def boosted_trees(seed: int = SEED) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="features", labelCol="Churned", weightCol="weight", maxIter=40, maxDepth=3, seed=seed
    )


def fit(train_weighted: DataFrame, kind: str = "logistic", total_weight: float | None = None) -> PipelineModel:
    """Fit features + classifier on the weighted train rows.

    ``total_weight`` is the sum of the weights when known (for balanced
    weights it is the number of train rows)."""
    if kind == "logistic":
        if total_weight is None:
            total_weight = train_weighted.agg(F.sum("weight")).first()[0]
        clf = logistic(float(total_weight))
    elif kind == "forest":
        clf = random_forest()
    elif kind == "boosted":
        clf = boosted_trees()
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    return Pipeline(stages=[_assembler(), clf]).fit(train_weighted)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``score`` (churn probability) and ``predicted`` (score > 0.5)."""
    scored = model.transform(df)
    p1 = vector_to_array("probability").getItem(1)
    keep = [c for c in df.columns]
    return scored.select(*keep, p1.alias("score")).withColumn(
        "predicted", (F.col("score") > 0.5).cast("int")
    )


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Score (Recency, Frequency, Monetary) profiles as given, never clipped.

    A profile with a null feature gets null probability, prediction and label.
    """
    assembler_free = PipelineModel(stages=[_assembler("keep"), model.stages[-1]])
    scored = assembler_free.transform(requests)
    any_null = F.lit(False)
    for c in FEATURES:
        any_null = any_null | F.col(c).isNull()
    p1 = F.when(any_null, F.lit(None).cast("double")).otherwise(vector_to_array("probability").getItem(1))
    out = scored.select("request_id", *FEATURES, p1.alias("churn_probability"))
    pred = F.when(F.col("churn_probability").isNull(), F.lit(None).cast("int")).otherwise(
        (F.col("churn_probability") > 0.5).cast("int")
    )
    out = out.withColumn("prediction", pred)
    return out.withColumn(
        "label",
        F.when(F.col("prediction") == 1, "Churned").when(F.col("prediction") == 0, "Not Churned"),
    )


def coefficients(model: PipelineModel) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    return [(f, float(v)) for f, v in zip(FEATURES, lr.coefficients.toArray())] + [
        ("intercept", float(lr.intercept))
    ]


def importances(model: PipelineModel, kind: str, feature_std: dict[str, float] | None = None) -> list[tuple[str, float]]:
    """Feature importance: |coefficient| x train std for logistic regression,
    the ensemble's own normalised importances for trees."""
    stage = model.stages[-1]
    if kind == "logistic":
        coefs = stage.coefficients.toArray()
        return [(f, abs(float(c)) * float(feature_std[f])) for f, c in zip(FEATURES, coefs)]
    imp = stage.featureImportances.toArray()
    return [(f, float(v)) for f, v in zip(FEATURES, imp)]
