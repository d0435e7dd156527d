"""Scoring saved models on the loan book and measuring them on the test loans.

Single-model queries build the model's margin as a Spark expression (its 18
coefficients come to the driver, like any fitted Spark ML model) and look
codes up in the model's own dictionary with size-checked broadcast joins.
Queries over many models use the one-pass scorer of
:func:`loanframe.operators.models.confusion_by_model`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanframe import schema as S
from loanframe.operators import cleaning, evaluation, models, splitting
from loanframe.operators.encoding import label_column
from loanframe.operators.models import Model, confusion_by_model, load_model, valid_artifacts
from loanframe.operators.registry import is_candidate, latest_version
from loanframe.plans.defaults import (DEFAULT_EXPERIMENT_SQL, DEFAULT_RUN_SQL, PROD_CTE,
                                      VALID_CTE, default_experiment)
from loanframe.plans.loans import CLEAN_CTE, GATE_SAMPLE_ROWS, _clean_select, _zero_sql, raw_loans
from loanframe.sources.store import ModelStore
from loanframe.sources.tables import read_table

# ---------------------------------------------------------------------------
# SQL: margins of selected models over selected rows
# ---------------------------------------------------------------------------


def _weight_sql(p: str) -> str:
    return (f"coalesce(list_sum(list_filter(weights, lambda w, i: predictors[i] = '{p}')), 0.0) "
            f"AS w_{p}")


def _scores_cte(rows: str, chosen: str) -> str:
    """CTEs ``mw`` (weights per model) and ``scores`` (rid, id, run_id, label, grade, margin)."""
    weights = ", ".join(_weight_sql(p) for p in S.PREDICTORS)
    joins = "\n".join(
        f"  LEFT JOIN codes k_{c} ON k_{c}.run_id = mw.run_id AND k_{c}.column_name = '{c}' "
        f"AND k_{c}.value = r.{c}" for c in S.CODED_PREDICTORS)
    terms = " + ".join(
        [f"w_{c} * coalesce(k_{c}.code, -1)" for c in S.CODED_PREDICTORS]
        + [f"w_{c} * ({_zero_sql('r.' + c)})" for c in S.NUMERIC_PREDICTORS])
    return f"""codes AS (SELECT DISTINCT run_id, column_name, value, code FROM category_codes),
mw AS (SELECT run_id, intercept, {weights} FROM valid WHERE run_id IN ({chosen})),
scores AS (
  SELECT r.rid, r.id, mw.run_id, r.label, r.grade, mw.intercept + {terms} AS margin
  FROM {rows} r CROSS JOIN mw
{joins})"""


# Clean rows with a row number, a 0/1 label and the test flag, CTE ``rows_``.
_ROWS_CTE = f"""{CLEAN_CTE},
rows_ AS (SELECT row_number() OVER () AS rid, *, CAST(bad_loan = 'true' AS INTEGER) AS label,
          md5('42:' || CAST(id AS VARCHAR)) < '4ccccccd' AS is_test FROM clean),
test_ AS (SELECT * FROM rows_ WHERE is_test)"""

_METRICS_SELECT = """count(*) AS rows,
  count(*) FILTER (WHERE margin > 0 AND label = 1) AS tp,
  count(*) FILTER (WHERE margin > 0 AND label = 0) AS fp,
  count(*) FILTER (WHERE margin <= 0 AND label = 0) AS tn,
  count(*) FILTER (WHERE margin <= 0 AND label = 1) AS fn"""


def _metric_formulas(src: str, keys: str) -> str:
    return f"""SELECT {keys} rows, tp, fp, tn, fn,
  CASE WHEN rows > 0 THEN (tp + tn) / rows END AS acc,
  CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS roc,
  CASE WHEN rows > 0 THEN (fp + fn) / rows END AS mse,
  CASE WHEN rows > 0 THEN (fp + fn) / rows END AS mae,
  CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN 1 - (fp + fn) * rows / ((tp + fn) * (tn + fp)) END AS r2
FROM {src}"""


_ONE_MODEL = f"{_ROWS_CTE}, {VALID_CTE}, {_scores_cte('test_', DEFAULT_RUN_SQL)}"

# ---------------------------------------------------------------------------
# Shared steps
# ---------------------------------------------------------------------------


def _model(spark: SparkSession, folder: str, run_id: str | None):
    """The requested (or default) saved model and the dictionary table; one small query."""
    artifacts = read_table(spark, folder, "model_artifacts")
    if run_id:
        model = load_model(artifacts, run_id)
    else:
        rows = (valid_artifacts(artifacts).orderBy(F.col("saved_at").desc(), F.col("run_id"))
                .limit(1).collect())
        if not rows:
            raise models.ModelNotFound("no valid saved model")
        model = Model.from_row(rows[0])
    return model, read_table(spark, folder, "category_codes")


def labelled(clean: DataFrame) -> DataFrame:
    """Clean rows with the 0/1 label."""
    return clean.withColumn("label", label_column())


def test_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean closed loans marked as test rows by the hash split, with the label."""
    clean = cleaning.clean_loans(raw_loans(spark, folder))
    return labelled(clean.where(splitting.is_test()))


def scored_test_rows(spark: SparkSession, folder: str, run_id: str | None = None,
                     keep=("label",)) -> tuple[Model, DataFrame]:
    model, codes = _model(spark, folder, run_id)
    return model, models.score(test_rows(spark, folder), model, codes, ["id", *keep])


# ---------------------------------------------------------------------------
# Queries
# ---------------------------------------------------------------------------


def predict(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """id, margin and 0/1 prediction of one saved model for every clean closed loan."""
    model, codes = _model(spark, folder, run_id)
    clean = cleaning.clean_loans(raw_loans(spark, folder))
    return models.score(clean, model, codes, ["id"])


PREDICT_SQL = f"""WITH {CLEAN_CTE},
rows_ AS (SELECT row_number() OVER () AS rid, *, 0 AS label FROM clean), {VALID_CTE},
{_scores_cte('rows_', DEFAULT_RUN_SQL)}
SELECT id, margin, CAST(margin > 0 AS INTEGER) AS prediction FROM scores"""


def metric_report(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Confusion counts and acc, roc, mse, mae, r2 of one saved model on the test loans."""
    model, scored = scored_test_rows(spark, folder, run_id)
    return (evaluation.metric_report(scored)
            .select(F.lit(model.run_id).alias("run_id"), "*"))


METRIC_REPORT_SQL = f"""WITH {_ONE_MODEL},
counts AS (SELECT {DEFAULT_RUN_SQL} AS run_id, {_METRICS_SELECT} FROM scores)
{_metric_formulas('counts', 'run_id,')}"""


def _one_metric(name: str):
    def query(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
        return metric_report(spark, folder, run_id).select("run_id", name)
    query.__name__ = f"metric_{name}"
    query.__doc__ = f"run_id and {name} of one saved model on the test loans."
    return query


metric_accuracy = _one_metric("acc")
metric_roc_auc = _one_metric("roc")
metric_mse = _one_metric("mse")
metric_mae = _one_metric("mae")
metric_r2 = _one_metric("r2")


def _one_metric_sql(name: str) -> str:
    return f"SELECT run_id, {name} FROM ({METRIC_REPORT_SQL}) m"


METRIC_ACCURACY_SQL = _one_metric_sql("acc")
METRIC_ROC_AUC_SQL = _one_metric_sql("roc")
METRIC_MSE_SQL = _one_metric_sql("mse")
METRIC_MAE_SQL = _one_metric_sql("mae")
METRIC_R2_SQL = _one_metric_sql("r2")


def metrics_by_segment(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """A saved model's metrics per stored grade on the test loans."""
    _, scored = scored_test_rows(spark, folder, run_id, keep=("label", "grade"))
    return evaluation.metric_report(scored, ["grade"]).drop("tp", "fp", "tn", "fn")


METRICS_BY_SEGMENT_SQL = f"""WITH {_ONE_MODEL},
counts AS (SELECT grade, {_METRICS_SELECT} FROM scores GROUP BY grade)
SELECT grade, rows, acc, roc, mse, mae, r2 FROM ({_metric_formulas('counts', 'grade,')}) m"""


def auc_from_scores(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Exact margin-based ROC AUC of a saved model on the test loans."""
    model, scored = scored_test_rows(spark, folder, run_id)
    return evaluation.auc_exact(scored).select(F.lit(model.run_id).alias("run_id"), "*")


AUC_FROM_SCORES_SQL = f"""WITH {_ONE_MODEL},
g AS (SELECT margin, sum(label) AS pos, sum(1 - label) AS neg FROM scores GROUP BY margin),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY margin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT {DEFAULT_RUN_SQL} AS run_id, CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives,
       CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM c"""


def approx_auc_from_scores(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Approximate margin-based ROC AUC in one pass with a bounded number of margin bins."""
    model, scored = scored_test_rows(spark, folder, run_id)
    return evaluation.auc_approx(scored).select(F.lit(model.run_id).alias("run_id"), "*")


def calibration_deciles(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Mean predicted default probability vs observed bad rate in ten probability bands."""
    _, scored = scored_test_rows(spark, folder, run_id)
    return evaluation.calibration_bands(scored)


CALIBRATION_DECILES_SQL = f"""WITH {_ONE_MODEL},
q AS (SELECT 1 / (1 + exp(-margin)) AS q, label FROM scores)
SELECT CAST(least(floor(10 * q), 9) AS INTEGER) AS band, count(*) AS rows,
       avg(q) AS mean_probability, avg(label) AS bad_rate
FROM q GROUP BY 1"""


def approval_strategy(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Bad-loan rate and money made or lost at every approval rate, the safest test loans first.

    The model judges the loans as on the day of the decision, with a net return of 0.
    """
    model, codes = _model(spark, folder, run_id)
    loans = test_rows(spark, folder).withColumn("known_net", F.col("net")).withColumn("net", F.lit(0.0))
    scored = models.score(loans, model, codes, ["id", "label", "known_net"])
    return evaluation.approval_curve(scored.withColumnRenamed("known_net", "net"))


APPROVAL_STRATEGY_SQL = f"""WITH {_ROWS_CTE}, {VALID_CTE},
early AS (SELECT * REPLACE (0.0 AS net) FROM test_), {_scores_cte('early', DEFAULT_RUN_SQL)},
ordered AS (SELECT s.margin, t.label, coalesce(t.net, 0) AS net, row_number() OVER (ORDER BY s.margin, t.id) AS place, count(*) OVER () AS n
            FROM scores s JOIN test_ t ON t.rid = s.rid)
SELECT CAST(p AS INTEGER) AS approval_pct, count(*) AS approved, max(margin) AS cutoff, avg(label) AS bad_rate, sum(net) AS total_net
FROM range(1, 101) r(p) JOIN ordered ON place <= (p * n + 99) // 100 GROUP BY p"""


# ---------------------------------------------------------------------------
# Many models
# ---------------------------------------------------------------------------


def roc_of_models(spark: SparkSession, folder: str, run_ids: DataFrame) -> DataFrame:
    """run_id, rows, confusion counts and metrics of the valid models among ``run_ids``."""
    artifacts = valid_artifacts(read_table(spark, folder, "model_artifacts")).join(
        run_ids, "run_id", "left_semi")
    counts = confusion_by_model(test_rows(spark, folder), artifacts,
                                read_table(spark, folder, "category_codes"))
    return evaluation.with_metrics(counts, ["run_id"])


def evaluate_models(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed roc of every candidate and every production model on the same test loans."""
    runs = read_table(spark, folder, "model_runs")
    cand = runs.where(is_candidate()).select("run_id", F.lit(True).alias("is_candidate"))
    prod = (latest_version(read_table(spark, folder, "model_versions"))
            .select("run_id", F.lit(True).alias("is_production")).distinct())
    chosen = (cand.join(prod, "run_id", "full_outer")
              .select("run_id", F.coalesce("is_candidate", F.lit(False)).alias("is_candidate"),
                      F.coalesce("is_production", F.lit(False)).alias("is_production")))
    measured = roc_of_models(spark, folder, chosen.select("run_id"))
    return chosen.join(measured.select("run_id", "roc"), "run_id").select(
        "run_id", "is_candidate", "is_production", "roc")


_EVAL_CHOSEN = f"""{PROD_CTE},
chosen AS (SELECT run_id, bool_or(c) AS is_candidate, bool_or(p) AS is_production FROM (
  SELECT run_id, true AS c, false AS p FROM model_runs WHERE tags['candidate'] = 'true'
  UNION ALL SELECT run_id, false, true FROM prod) GROUP BY run_id)"""

EVALUATE_MODELS_SQL = f"""WITH {_ROWS_CTE}, {VALID_CTE}, {_EVAL_CHOSEN},
{_scores_cte('test_', 'SELECT run_id FROM chosen')},
counts AS (SELECT run_id, {_METRICS_SELECT} FROM scores GROUP BY run_id),
m AS ({_metric_formulas('counts', 'run_id,')})
SELECT c.run_id, c.is_candidate, c.is_production, m.roc FROM chosen c JOIN m ON m.run_id = c.run_id"""


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid saved model with a run, ranked by recomputed roc within its experiment."""
    runs = read_table(spark, folder, "model_runs").select("run_id", "experiment_id")
    measured = roc_of_models(spark, folder, runs.select("run_id"))
    order = Window.partitionBy("experiment_id").orderBy(
        F.col("roc").desc_nulls_last(), F.col("run_id"))
    return (measured.join(runs, "run_id")
            .select("experiment_id", "run_id", "acc", "roc",
                    F.row_number().over(order).cast("int").alias("rank")))


MODEL_LEADERBOARD_SQL = f"""WITH {_ROWS_CTE}, {VALID_CTE},
{_scores_cte('test_', 'SELECT run_id FROM model_runs')},
counts AS (SELECT run_id, {_METRICS_SELECT} FROM scores GROUP BY run_id),
m AS ({_metric_formulas('counts', 'run_id,')})
SELECT r.experiment_id, m.run_id, m.acc, m.roc,
       CAST(row_number() OVER (PARTITION BY r.experiment_id ORDER BY m.roc DESC NULLS LAST, m.run_id) AS INTEGER) AS rank
FROM m JOIN model_runs r ON r.run_id = m.run_id"""


def run_metric_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Logged metrics of every finished run against those recomputed on the current test loans.

    One row per run and metric; ``recomputed`` is null for runs without a
    valid saved model, ``difference`` when either value is missing or NaN.
    """
    runs = read_table(spark, folder, "model_runs").where(F.col("status") == "FINISHED")
    measured = roc_of_models(spark, folder, runs.select("run_id"))
    pairs = F.explode(F.array(*[F.struct(
        F.lit(m).alias("metric"), F.try_element_at(F.col("metrics"), F.lit(m)).alias("logged"),
        F.col(m).alias("recomputed")) for m in evaluation.METRICS])).alias("p")
    rows = runs.select("experiment_id", "run_id", "metrics").join(measured, "run_id", "left")
    return rows.select("experiment_id", "run_id", pairs).select(
        "experiment_id", "run_id", "p.*",
        F.when(~F.isnan("p.logged") & ~F.isnan("p.recomputed"), F.col("p.logged") - F.col("p.recomputed"))
        .alias("difference"))


RUN_METRIC_CONSISTENCY_SQL = f"""WITH {_ROWS_CTE}, {VALID_CTE},
{_scores_cte('test_', "SELECT run_id FROM model_runs WHERE status = 'FINISHED'")},
counts AS (SELECT run_id, {_METRICS_SELECT} FROM scores GROUP BY run_id),
m AS ({_metric_formulas('counts', 'run_id,')})
""" + " UNION ALL ".join(
    f"SELECT r.experiment_id, r.run_id, '{k}' AS metric, r.metrics['{k}'] AS logged, m.{k} AS recomputed, "
    f"CASE WHEN NOT isnan(r.metrics['{k}']) AND NOT isnan(m.{k}) THEN r.metrics['{k}'] - m.{k} END AS difference "
    f"FROM model_runs r LEFT JOIN m ON m.run_id = r.run_id WHERE r.status = 'FINISHED'" for k in evaluation.METRICS)


def quality_gate(spark: SparkSession, folder: str, experiment_id: str | None = None,
                 store_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Does the experiment's latest model reach roc > 0.8 on the fixed 1,333-row sample?

    The sample is the 1,333 lowest-id raw rows, cleaned, without the test rows.
    With a store, models trained into it count too; ``run_id`` names one run to
    test instead of the latest.
    """
    e = experiment_id or default_experiment(spark, folder)
    store = ModelStore(spark, store_root, seed=folder)
    runs = store.runs().where(F.col("experiment_id") == F.lit(e))
    if run_id:
        runs = runs.where(F.col("run_id") == F.lit(run_id))
    artifacts = valid_artifacts(store.artifacts())
    latest = (runs.select("run_id", "start_time").join(artifacts, "run_id")
              .orderBy(F.col("start_time").desc(), F.col("run_id")).limit(1).collect())
    if not latest:
        raise models.ModelNotFound(f"experiment {e!r} has no run with a valid saved model")
    model = Model.from_row(latest[0])
    run_id = model.run_id
    sample = cleaning.clean_loans(raw_loans(spark, folder), GATE_SAMPLE_ROWS)
    sample = labelled(sample.where(~splitting.is_test()))
    scored = models.score(sample, model, store.dictionaries(), ["id", "label"])
    report = evaluation.metric_report(scored)
    threshold = 0.8
    return report.select(
        F.lit(e).alias("experiment_id"), F.lit(run_id).alias("run_id"),
        F.col("rows").alias("sample_rows"), "roc", F.lit(threshold).alias("threshold"),
        F.coalesce(F.col("roc") > threshold, F.lit(False)).alias("passed"))


QUALITY_GATE_SQL = f"""WITH lowest AS (SELECT * FROM raw_loans ORDER BY id LIMIT {GATE_SAMPLE_ROWS}),
clean AS ({_clean_select('lowest')}),
rows_ AS (SELECT row_number() OVER () AS rid, *, CAST(bad_loan = 'true' AS INTEGER) AS label
          FROM clean WHERE NOT (md5('42:' || CAST(id AS VARCHAR)) < '4ccccccd')),
{VALID_CTE},
gate_run AS (SELECT r.run_id FROM model_runs r JOIN valid v USING (run_id)
             WHERE r.experiment_id = {DEFAULT_EXPERIMENT_SQL}
             ORDER BY r.start_time DESC, r.run_id LIMIT 1),
{_scores_cte('rows_', 'SELECT run_id FROM gate_run')},
counts AS (SELECT {_METRICS_SELECT} FROM scores),
m AS ({_metric_formulas('counts', '')})
SELECT {DEFAULT_EXPERIMENT_SQL} AS experiment_id, (SELECT run_id FROM gate_run) AS run_id,
       rows AS sample_rows, roc, 0.8 AS threshold, coalesce(roc > 0.8, false) AS passed FROM m"""
