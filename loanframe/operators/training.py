"""Fitting the L2-penalised logistic default model with Spark ML.

The objective is 0.5 * ||w||^2 + sum over training rows of the log loss, on
unscaled predictors, with an unpenalised intercept. Spark ML minimises
mean log loss + regParam / 2 * ||w||^2, so regParam = 1 / n gives the same
minimiser; ``standardization=False`` keeps the penalty on the original scale
(Spark still conditions the optimisation internally). Gradients are
aggregated across executors (``treeAggregate``); only the 18 coefficients
reach the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from loanframe import schema as S
from loanframe.operators.models import Model

# Iteration ceiling far above what convergence needs; the stop is the tolerance.
MAX_ITER = 10_000
TOLERANCE = 1e-12


def fit_logistic(train: DataFrame, predictors: list[str] | tuple = tuple(S.PREDICTORS),
                 label: str = "label", run_id: str = "",
                 max_iter: int = MAX_ITER, tol: float = TOLERANCE,
                 rows: int | None = None) -> Model:
    """Fit on ``train`` (numeric predictors, 0/1 label) and return the coefficients.

    ``rows`` may pass the known number of training rows (else it is counted).
    """
    predictors = list(predictors)
    n = train.count() if rows is None else rows
    if n == 0:
        raise ValueError("no training rows")
    assembled = VectorAssembler(inputCols=predictors, outputCol="__features",
                                handleInvalid="error").transform(
        train.select(*predictors, train[label].cast("double").alias("__label")))
    lr = LogisticRegression(featuresCol="__features", labelCol="__label",
                            regParam=1.0 / n, elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial",
                            aggregationDepth=2)
    fitted = lr.fit(assembled)
    return Model(run_id, tuple(predictors), tuple(float(w) for w in fitted.coefficients),
                 float(fitted.intercept))


def coefficient_rows(model: Model) -> list[tuple[int, str, float]]:
    """(position, term, weight): 0 for the intercept, then predictors in order."""
    return [(0, "intercept", model.intercept)] + [
        (i + 1, p, w) for i, (p, w) in enumerate(zip(model.predictors, model.weights))]
