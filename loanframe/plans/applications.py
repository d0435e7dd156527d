"""Scoring with a model name's production version: applications and the loan book.

The production model of a name is its highest version in stage Production;
its coefficients and own dictionary are used, never a dictionary refitted on
the scored rows.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanframe import schema as S
from loanframe.functions.timeutil import utc_date
from loanframe.functions.metrics import sigmoid
from loanframe.operators import cleaning, models
from loanframe.operators.models import Model, ModelNotFound, valid_artifacts
from loanframe.operators.registry import latest_version
from loanframe.operators.encoding import encode
from loanframe.plans.defaults import DEFAULT_NAME_SQL, PROD_CTE, VALID_CTE
from loanframe.plans.loans import _clean_select, raw_loans
from loanframe.plans.measures import _scores_cte, test_rows
from loanframe.plans.portfolio import applications
from loanframe.session import new_work_dir
from loanframe.sources.store import ModelStore


def production_model(spark: SparkSession, folder: str, model_name: str | None = None,
                     store_root: str | None = None) -> tuple[int, Model]:
    """(version, model) of a name's production version, in one small query.

    The model carries the chosen name as ``registered_name``. With a store,
    versions and models written there count along with the delivered ones.

    Without a name, the first name (byte order) whose production version has a
    valid saved model is used. Fails when the name has no Production version
    or its run has no valid saved model.
    """
    store = ModelStore(spark, store_root, seed=folder)
    versions, artifacts = store.versions(), store.artifacts()
    prod = latest_version(versions)
    valid = valid_artifacts(artifacts).select("run_id", "predictors", "weights", "intercept")
    if model_name is None:
        rows = prod.join(valid, "run_id").orderBy("name").limit(1).collect()
        if not rows:
            raise ModelNotFound("no model name has a usable Production version")
    else:
        rows = (prod.where(F.col("name") == F.lit(model_name))
                .join(valid, "run_id", "left").limit(1).collect())
        if not rows:
            raise ModelNotFound(f"model {model_name!r} has no Production version")
        if rows[0]["weights"] is None:
            raise ModelNotFound(f"the Production version of {model_name!r} has no valid saved model")
    model = dataclasses.replace(Model.from_row(rows[0]), registered_name=rows[0]["name"])
    return int(rows[0]["version"]), model


def clean_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Every application row cleaned like the loan book, without the status filter."""
    return cleaning.clean(applications(spark, folder), key="app_id", closed_only=False,
                          extra=["applied_at", "received_at", "channel"])


def first_deliveries(apps: DataFrame) -> DataFrame:
    """Each app_id once: its earliest-received row."""
    cols = [c for c in apps.columns if c != "app_id"]
    return (apps.groupBy("app_id")
            .agg(F.min_by(F.struct(*cols), "received_at").alias("r"))
            .select("app_id", "r.*"))


def _score_or_empty(spark, folder, model_name, store_root, rows_fn, keep, schema: T.StructType):
    try:
        version, model = production_model(spark, folder, model_name, store_root)
    except ModelNotFound:
        return None, None, spark.createDataFrame([], schema)
    scored = models.score(rows_fn(), model, saved_codes(spark, folder, store_root), keep)
    return version, model, scored


_SCORED_APPS = T.StructType([
    T.StructField("app_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("version", T.LongType()), T.StructField("run_id", T.StringType()),
    T.StructField("margin", T.DoubleType()), T.StructField("prediction", T.IntegerType())])


def saved_codes(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Dictionaries of the delivered models and of those in the store."""
    return ModelStore(spark, store_root, seed=folder).dictionaries()


def score_applications(spark: SparkSession, folder: str, model_name: str | None = None,
                       store_root: str | None = None) -> DataFrame:
    """Every application row scored by the production model (fails without one)."""
    version, model = production_model(spark, folder, model_name, store_root)
    scored = models.score(clean_applications(spark, folder), model,
                          saved_codes(spark, folder, store_root), ["app_id", "received_at"])
    return scored.select("app_id", "received_at", F.lit(version).cast("long").alias("version"),
                         F.lit(model.run_id).alias("run_id"), "margin", "prediction")


def write_predictions(scored: DataFrame, output: str, model_name: str) -> None:
    """Write predictions partitioned by model name and version; a rerun replaces its partition."""
    (scored.withColumn("model_name", F.lit(model_name)).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("model_name", "version").parquet(output))


def scoring_job(spark: SparkSession, folder: str, model_name: str | None = None,
                output: str | None = None, store_root: str | None = None) -> DataFrame:
    """Score all applications with the production model, write them, return the written rows."""
    version, model = production_model(spark, folder, model_name, store_root)
    name = model_name or model.registered_name
    scored = models.score(clean_applications(spark, folder), model,
                          saved_codes(spark, folder, store_root), ["app_id", "received_at"])
    scored = scored.select("app_id", "received_at", F.lit(version).cast("long").alias("version"),
                           F.lit(model.run_id).alias("run_id"), "margin", "prediction")
    out = output or new_work_dir(spark, "predictions")
    write_predictions(scored, out, name)
    written = spark.read.parquet(out).where(
        (F.col("model_name") == F.lit(name)) & (F.col("version") == F.lit(version)))
    return written.select("app_id", "received_at", F.col("version").cast("long"), "run_id",
                          "margin", "prediction")


_APP_ROWS = f"""apps_clean AS ({_clean_select('loan_applications', with_status=False, key='app_id',
                                            extra=', received_at, applied_at, channel')}),
arows AS (SELECT row_number() OVER () AS rid, app_id AS id, 0 AS label, * EXCLUDE (app_id) FROM apps_clean),
{VALID_CTE}, {PROD_CTE},
prodrun AS (SELECT name, version, run_id FROM prod WHERE name = {DEFAULT_NAME_SQL}),
{_scores_cte('arows', 'SELECT run_id FROM prodrun')}"""

SCORING_JOB_SQL = f"""WITH {_APP_ROWS}
SELECT a.id AS app_id, timezone('UTC', a.received_at) AS received_at, p.version, s.run_id, s.margin,
       CAST(s.margin > 0 AS INTEGER) AS prediction
FROM scores s JOIN arows a ON a.rid = s.rid JOIN prodrun p ON p.run_id = s.run_id"""


def score_loan_book(spark: SparkSession, folder: str, model_name: str | None = None,
                    output: str | None = None, store_root: str | None = None) -> DataFrame:
    """Every raw loan row, whatever its status, scored by the production model and written."""
    try:
        version, model = production_model(spark, folder, model_name, store_root)
    except ModelNotFound:
        schema = "id bigint, loan_status string, version bigint, run_id string, margin double, prediction int"
        return spark.createDataFrame([], schema)
    rows = cleaning.clean(raw_loans(spark, folder), closed_only=False, extra=["loan_status"])
    scored = models.score(rows, model, saved_codes(spark, folder, store_root),
                          ["id", "loan_status"])
    out = output or new_work_dir(spark, "scored-book")
    (scored.select("id", "loan_status", F.lit(version).cast("long").alias("version"),
                   F.lit(model.run_id).alias("run_id"), "margin", "prediction")
     .write.mode("overwrite").parquet(out))
    return spark.read.parquet(out)


SCORE_LOAN_BOOK_SQL = f"""WITH book AS ({_clean_select('raw_loans', with_status=False, extra=', loan_status')}),
brows AS (SELECT row_number() OVER () AS rid, 0 AS label, * FROM book),
{VALID_CTE}, {PROD_CTE},
prodrun AS (SELECT name, version, run_id FROM prod WHERE name = {DEFAULT_NAME_SQL}),
{_scores_cte('brows', 'SELECT run_id FROM prodrun')}
SELECT b.id, b.loan_status, p.version, s.run_id, s.margin, CAST(s.margin > 0 AS INTEGER) AS prediction
FROM scores s JOIN brows b ON b.rid = s.rid JOIN prodrun p ON p.run_id = s.run_id"""


def top_risky_applications(spark: SparkSession, folder: str, model_name: str | None = None,
                           top: int = 100, store_root: str | None = None) -> DataFrame:
    """The ``top`` distinct applications with the highest production-model margin."""
    schema = T.StructType([T.StructField("rank", T.IntegerType()),
                           T.StructField("app_id", T.LongType()),
                           T.StructField("margin", T.DoubleType())])
    _, _, scored = _score_or_empty(
        spark, folder, model_name, store_root, lambda: first_deliveries(clean_applications(spark, folder)),
        ["app_id"], schema)
    if "rank" in scored.columns:
        return scored
    best = scored.orderBy(F.col("margin").desc(), F.col("app_id").asc()).limit(top)
    order = Window.orderBy(F.col("margin").desc(), F.col("app_id").asc())
    return best.select(F.row_number().over(order).cast("int").alias("rank"), "app_id", "margin")


_FIRST_APPS = f"""first_apps AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY received_at) AS k
                   FROM loan_applications) WHERE k = 1),
apps_clean AS ({_clean_select('first_apps', with_status=False, key='app_id', extra=', received_at, applied_at, channel')}),
arows AS (SELECT row_number() OVER () AS rid, app_id AS id, 0 AS label, * EXCLUDE (app_id) FROM apps_clean),
{VALID_CTE}, {PROD_CTE},
prodrun AS (SELECT name, version, run_id FROM prod WHERE name = {DEFAULT_NAME_SQL}),
{_scores_cte('arows', 'SELECT run_id FROM prodrun')}"""

TOP_RISKY_APPLICATIONS_SQL = f"""WITH {_FIRST_APPS}
SELECT CAST(row_number() OVER (ORDER BY margin DESC, id) AS INTEGER) AS rank, id AS app_id, margin
FROM scores ORDER BY margin DESC, id LIMIT 100"""


def application_score_monitor(spark: SparkSession, folder: str,
                              model_name: str | None = None,
                              store_root: str | None = None) -> DataFrame:
    """Per (application day, channel): applications, predicted bad and mean default probability."""
    schema = ("applied_date date, channel string, applications bigint, predicted_bad bigint, "
              "mean_probability double")
    try:
        version, model = production_model(spark, folder, model_name, store_root)
    except ModelNotFound:
        return spark.createDataFrame([], schema)
    rows = first_deliveries(clean_applications(spark, folder))
    scored = models.score(rows, model, saved_codes(spark, folder, store_root),
                          ["app_id", "applied_at", "channel"])
    return (scored.groupBy(utc_date("applied_at").alias("applied_date"), "channel")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count_if(F.col("prediction") == 1).alias("predicted_bad"),
                 F.avg(sigmoid("margin")).alias("mean_probability")))


APPLICATION_SCORE_MONITOR_SQL = f"""WITH {_FIRST_APPS}
SELECT CAST(timezone('UTC', a.applied_at) AS DATE) AS applied_date, a.channel, count(*) AS applications,
       count(*) FILTER (WHERE s.margin > 0) AS predicted_bad, avg(1 / (1 + exp(-s.margin))) AS mean_probability
FROM scores s JOIN arows a ON a.rid = s.rid GROUP BY 1, 2"""


def score_drift_by_day(spark: SparkSession, folder: str, model_name: str | None = None,
                       store_root: str | None = None) -> DataFrame:
    """Population stability of each day's application scores against the test loans' scores.

    Scores fall into ten probability bands; a share below 0.0001 counts as
    0.0001. ``psi`` is null without test loans; without a production model
    there are no rows.
    """
    try:
        _, model = production_model(spark, folder, model_name, store_root)
    except ModelNotFound:
        return spark.createDataFrame([], "applied_date date, applications bigint, psi double")
    codes = saved_codes(spark, folder, store_root)
    band = F.least(F.floor(sigmoid("margin") * 10), F.lit(9)).cast("int")
    expected = models.score(test_rows(spark, folder), model, codes, ["label"])
    counts = {r["band"]: r["count"] for r in expected.groupBy(band.alias("band")).count().collect()}
    loans = sum(counts.values())
    scored = models.score(first_deliveries(clean_applications(spark, folder)), model, codes, ["applied_at"])
    per_day = scored.groupBy(utc_date("applied_at").alias("applied_date")).agg(
        F.count(F.lit(1)).alias("applications"), *[F.count_if(band == k).alias(f"band{k}") for k in range(10)])
    psi = F.lit(None).cast("double")
    if loans:
        least = 0.0001
        parts = [(F.greatest(F.col(f"band{k}") / F.col("applications"), F.lit(least)), F.lit(max(counts.get(k, 0) / loans, least)))
                 for k in range(10)]
        psi = sum(((day - known) * F.ln(day / known) for day, known in parts), F.lit(0.0))
    return per_day.select("applied_date", "applications", psi.alias("psi"))


def dictionary_coverage(spark: SparkSession, folder: str, model_name: str | None = None,
                        store_root: str | None = None) -> DataFrame:
    """Per coded column: application rows, nulls and values unseen by the production dictionary."""
    schema = "column_name string, rows bigint, null_values bigint, unseen_values bigint"
    try:
        _, model = production_model(spark, folder, model_name, store_root)
    except ModelNotFound:
        return spark.createDataFrame([], schema)
    rows = clean_applications(spark, folder).select(
        *S.CODED_PREDICTORS, *[F.col(c).alias(f"__raw_{c}") for c in S.CODED_PREDICTORS])
    dictionary = (saved_codes(spark, folder, store_root)
                  .where(F.col("run_id") == F.lit(model.run_id))
                  .select("column_name", "value", "code").dropDuplicates(["column_name", "value"]))
    coded = encode(rows, dictionary, S.CODED_PREDICTORS)
    agg = coded.agg(F.count(F.lit(1)).alias("rows"), *[
        e for c in S.CODED_PREDICTORS for e in (
            F.count_if(F.col(f"__raw_{c}").isNull()).alias(f"n_{c}"),
            F.count_if(F.col(f"__raw_{c}").isNotNull() & (F.col(c) == -1)).alias(f"u_{c}"))])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("rows").alias("rows"),
                 F.col(f"n_{c}").alias("null_values"), F.col(f"u_{c}").alias("unseen_values"))
        for c in S.CODED_PREDICTORS])).alias("r")).select("r.*")


DICTIONARY_COVERAGE_SQL = f"""WITH apps_clean AS ({_clean_select('loan_applications', with_status=False, key='app_id')}),
{VALID_CTE}, {PROD_CTE},
prodrun AS (SELECT run_id FROM prod WHERE name = {DEFAULT_NAME_SQL}),
known AS (SELECT DISTINCT column_name, value FROM category_codes WHERE run_id = (SELECT run_id FROM prodrun))
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_values, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT value FROM known WHERE column_name = '{c}')) "
    f"AS unseen_values FROM apps_clean" for c in S.CODED_PREDICTORS)


def expected_loss_by_grade(spark: SparkSession, folder: str,
                           model_name: str | None = None,
                           store_root: str | None = None) -> DataFrame:
    """Per grade of the open book: loans, remaining principal and probability-weighted loss.

    Open loans are those whose stored status is one of ``schema.OPEN_STATUSES``. A
    loan delivered more than once counts once, with its highest payments so far.
    Remaining principal is the amount lent minus payments so far, floored at 0
    (missing payments count as 0). Each loan's default probability is
    1 / (1 + exp(-margin)) under the production model; expected_loss sums
    probability times remaining principal.
    """
    schema = ("grade string, open_loans bigint, remaining_principal double, "
              "expected_loss double, mean_probability double")
    try:
        _, model = production_model(spark, folder, model_name, store_root)
    except ModelNotFound:
        return spark.createDataFrame([], schema)
    book = raw_loans(spark, folder).where(F.col("loan_status").isin(S.OPEN_STATUSES))
    rest = [c for c in S.USED_COLUMNS if c not in ("id", "total_pymnt")]
    book = (book.groupBy("id").agg(F.max(F.struct("total_pymnt", *rest)).alias("r"))
            .select("id", "r.*"))
    rows = cleaning.clean(book, closed_only=False)
    scored = models.score(rows, model, saved_codes(spark, folder, store_root),
                          ["id", "grade", "loan_amnt", "total_pymnt"])
    remaining = F.greatest(F.col("loan_amnt") - F.coalesce("total_pymnt", F.lit(0.0)), F.lit(0.0))
    q = sigmoid("margin")
    return (scored.groupBy("grade")
            .agg(F.count(F.lit(1)).alias("open_loans"),
                 F.sum(remaining).alias("remaining_principal"),
                 F.sum(q * remaining).alias("expected_loss"),
                 F.avg(q).alias("mean_probability")))


_OPEN_LOANS = ("(SELECT * FROM raw_loans WHERE loan_status IN (" + ", ".join(f"'{s}'" for s in S.OPEN_STATUSES)
               + ") QUALIFY row_number() OVER (PARTITION BY id ORDER BY " + ", ".join(
                   f"{c} DESC NULLS LAST" for c in ["total_pymnt", *(c for c in S.USED_COLUMNS if c not in ("id", "total_pymnt"))])
               + ") = 1)")

EXPECTED_LOSS_BY_GRADE_SQL = f"""WITH open_ AS ({_clean_select(_OPEN_LOANS, with_status=False)}),
brows AS (SELECT row_number() OVER () AS rid, 0 AS label, * FROM open_),
{VALID_CTE}, {PROD_CTE},
prodrun AS (SELECT name, version, run_id FROM prod WHERE name = {DEFAULT_NAME_SQL}),
{_scores_cte('brows', 'SELECT run_id FROM prodrun')}
SELECT b.grade, count(*) AS open_loans,
       sum(greatest(b.loan_amnt - coalesce(b.total_pymnt, 0.0), 0.0)) AS remaining_principal,
       sum(1 / (1 + exp(-s.margin)) * greatest(b.loan_amnt - coalesce(b.total_pymnt, 0.0), 0.0)) AS expected_loss,
       avg(1 / (1 + exp(-s.margin))) AS mean_probability
FROM scores s JOIN brows b ON b.rid = s.rid GROUP BY b.grade"""
