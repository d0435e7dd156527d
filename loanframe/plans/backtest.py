"""Out-of-time tests: how well a model trained on the past would have predicted the next year."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanframe import schema as S
from loanframe.functions.metrics import sigmoid
from loanframe.functions.parsing import month_index
from loanframe.operators import cleaning, encoding, evaluation
from loanframe.operators.training import fit_logistic
from loanframe.plans.loans import fitted_dictionary, raw_loans

# What is known when a loan is issued: every predictor but the net return.
KNOWN_AT_ISSUE = [p for p in S.PREDICTORS if p != "net"]


def trainable_years(counts: list[tuple[int, int, int]]) -> dict[int, int]:
    """Year -> loans of all earlier years, for years whose earlier ones hold good and bad loans.

    ``counts`` lists (year, loans, bad loans), each year once.
    """
    years, loans, bad = {}, 0, 0
    for year, n, n_bad in sorted(counts):
        if 0 < bad < loans:
            years[year] = loans
        loans, bad = loans + n, bad + n_bad
    return years


def backtest_by_year(spark: SparkSession, folder: str, parallelism: int = 4) -> DataFrame:
    """Per issue year: the default model of all earlier years, measured on the year's loans.

    Closed loans with a readable issue month count. Each model is fitted like
    the production one, but without the net return, which nobody knows when a
    loan is issued. ``parallelism`` fits run side by side, since the early years
    leave most of a cluster idle. All years are then scored in one pass, each
    loan with the model of its year. ``auc`` is null for a year of one class.
    """
    clean = cleaning.clean_loans(raw_loans(spark, folder))
    dictionary, n = fitted_dictionary(clean, S.CODED_PREDICTORS)
    year = F.floor((month_index("issue_d") - 1) / 12).cast("int")
    feats = (encoding.select_features(clean.withColumn("test_year", year), dictionary, dictionary_rows=n, keep=["test_year"])
             .where(F.col("test_year").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK))
    counts = feats.groupBy("test_year").agg(F.count(F.lit(1)), F.sum("label")).collect()
    trained = trainable_years([tuple(row) for row in counts])

    def fit(test_year: int):
        train = feats.where(F.col("test_year") < test_year)
        return fit_logistic(train, KNOWN_AT_ISSUE, rows=trained[test_year], tol=1e-9)

    with ThreadPool(parallelism) as pool:
        fitted = pool.map(inheritable_thread_target(spark)(fit), trained)
    schema = "test_year int, n_train long, intercept double, " + ", ".join(f"w_{p} double" for p in KNOWN_AT_ISSUE)
    models = spark.createDataFrame([(y, trained[y], m.intercept, *m.weights) for y, m in zip(trained, fitted)], schema)
    margin = sum((F.col(f"w_{p}") * F.col(p) for p in KNOWN_AT_ISSUE), F.col("intercept"))
    scored = feats.join(F.broadcast(models), "test_year").select("test_year", "n_train", "label", margin.alias("margin"))
    means = scored.groupBy("test_year", "n_train").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg("label").alias("bad_rate"), F.avg(sigmoid("margin")).alias("mean_probability"))
    return means.join(evaluation.auc_exact(scored, keys=["test_year"]).select("test_year", "auc"), "test_year").select(
        "test_year", "n_train", "n_test", "bad_rate", "mean_probability", "auc")
