"""Other kinds of model beside the logistic one, trained and measured on the same loans."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanframe import schema as S
from loanframe.operators import evaluation, models
from loanframe.operators.training import fit_logistic
from loanframe.plans.jobs import prepared

SEED = 42


def tree_families() -> dict[str, Estimator]:
    """Family -> untrained classifier; both look at all predictors, since few of them tell much."""
    settings = {"featuresCol": "features", "labelCol": "label", "seed": SEED}
    return {"random_forest": RandomForestClassifier(numTrees=20, maxDepth=8, featureSubsetStrategy="0.7", **settings),
            "gradient_boosting": GBTClassifier(maxIter=20, maxDepth=4, **settings)}


def compare_model_families(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of logistic regression, a random forest and boosted trees on the same test loans.

    All are trained on all training loans; the test loans influence them only
    through the category codes. Trees split on binned predictors whose
    statistics Spark sums over all tasks, so no family gathers the loans.
    """
    rows, _ = prepared(spark, folder)
    vectors = VectorAssembler(inputCols=S.PREDICTORS, outputCol="features").transform(rows)
    train, test = vectors.where(~F.col("is_test")), vectors.where(F.col("is_test"))
    n_train = train.count()
    margin = models.margin_expression(fit_logistic(train, rows=n_train))
    predicted = [test.select(F.lit("logistic").alias("family"), "label", (margin > 0).cast("int").alias("prediction"))]
    for family, classifier in tree_families().items():
        scored = classifier.fit(train).transform(test)
        predicted.append(scored.select(F.lit(family).alias("family"), "label", F.col("prediction").cast("int").alias("prediction")))
    every = predicted[0].unionByName(predicted[1]).unionByName(predicted[2])
    return evaluation.metric_report(every, ["family"]).select(
        "family", F.lit(n_train).cast("long").alias("n_train"), F.col("rows").alias("n_test"), *evaluation.METRICS)
