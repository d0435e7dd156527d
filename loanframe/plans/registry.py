"""Queries over the model store: runs, candidates, versions and promotion decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanframe.operators import registry
from loanframe.plans.defaults import DEFAULT_EXPERIMENT_SQL, VALID_CTE, default_experiment
from loanframe.sources.tables import read_table

_RUN_METRICS = ", ".join(f"metrics['{m}'] AS {m}" for m in registry.METRIC_NAMES)


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def scan_runs(spark: SparkSession, folder: str, experiment_id: str | None = None) -> DataFrame:
    """One experiment's runs, flat: candidate tag and the five logged metrics as columns.

    The experiment filter reaches the Parquet scan (and prunes partitions of a
    runs table written by experiment).
    """
    e = experiment_id or default_experiment(spark, folder)
    runs = _t(spark, folder, "model_runs").where(F.col("experiment_id") == F.lit(e))
    return registry.flat_runs(runs)


SCAN_RUNS_SQL = f"""WITH {VALID_CTE}
SELECT run_id, run_name, status, timezone('UTC', start_time) AS start_time,
       timezone('UTC', end_time) AS end_time, tags['candidate'] AS candidate, {_RUN_METRICS}
FROM model_runs WHERE experiment_id = {DEFAULT_EXPERIMENT_SQL}"""


def filter_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose candidate tag is exactly 'true'."""
    return registry.candidates(_t(spark, folder, "model_runs"))


FILTER_CANDIDATES_SQL = ("SELECT run_id, experiment_id FROM model_runs "
                         "WHERE tags['candidate'] = 'true'")


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per experiment, the candidate with the highest logged roc (ties: lowest run_id)."""
    return registry.best_model(_t(spark, folder, "model_runs"))


_BEST_CTE = """best AS (
  SELECT e.experiment_id, r.run_id, r.roc FROM (SELECT DISTINCT experiment_id FROM model_runs) e
  LEFT JOIN (SELECT experiment_id, run_id, roc, row_number() OVER (PARTITION BY experiment_id ORDER BY roc DESC, run_id) AS rn
             FROM (SELECT experiment_id, run_id, metrics['roc'] AS roc FROM model_runs
                   WHERE tags['candidate'] = 'true' AND metrics['roc'] IS NOT NULL AND NOT isnan(metrics['roc'])) c) r
  ON r.experiment_id = e.experiment_id AND r.rn = 1)"""

BEST_MODEL_SQL = f"WITH {_BEST_CTE} SELECT * FROM best"


def latest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per experiment, the most recently started run (ties: lowest run_id)."""
    return registry.latest_run(_t(spark, folder, "model_runs"))


LATEST_RUN_SQL = """SELECT experiment_id, run_id, timezone('UTC', start_time) AS start_time FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, run_id) AS rn
  FROM model_runs) WHERE rn = 1"""


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Per model name, the highest version in stage Production."""
    return registry.latest_version(_t(spark, folder, "model_versions"))


LATEST_VERSION_SQL = ("SELECT name, max(version) AS version, arg_max(run_id, version) AS run_id "
                      "FROM model_versions WHERE stage = 'Production' GROUP BY name")

_DECISION_CTE = f"""{_BEST_CTE},
prod AS ({LATEST_VERSION_SQL}),
decision AS (
  SELECT x.experiment_id, x.model_name, b.run_id AS candidate_run_id, b.roc AS candidate_roc,
         p.run_id AS production_run_id,
         coalesce(CASE WHEN isnan(r.metrics['roc']) THEN NULL ELSE r.metrics['roc'] END, -1.0) AS production_roc
  FROM experiments x LEFT JOIN best b ON b.experiment_id = x.experiment_id
  LEFT JOIN prod p ON p.name = x.model_name
  LEFT JOIN model_runs r ON r.run_id = p.run_id)"""


def promotion_decision(spark: SparkSession, folder: str) -> DataFrame:
    """Per experiment: does the best logged candidate replace the production model?"""
    return registry.promotion_decision(_t(spark, folder, "experiments"),
                                       _t(spark, folder, "model_runs"),
                                       _t(spark, folder, "model_versions"))


PROMOTION_DECISION_SQL = f"""WITH {_DECISION_CTE}
SELECT *, candidate_run_id IS NOT NULL AND candidate_roc >= production_roc
          AND candidate_run_id IS DISTINCT FROM production_run_id AS promote
FROM decision"""


def promote_version(spark: SparkSession, folder: str) -> DataFrame:
    """The registry after applying the promotion decisions."""
    return registry.promote_version(_t(spark, folder, "experiments"),
                                    _t(spark, folder, "model_runs"),
                                    _t(spark, folder, "model_versions"))


PROMOTE_VERSION_SQL = f"""WITH {_DECISION_CTE},
wins AS (SELECT * FROM decision WHERE candidate_run_id IS NOT NULL AND candidate_roc >= production_roc
         AND candidate_run_id IS DISTINCT FROM production_run_id)
SELECT DISTINCT name, version, run_id, stage FROM model_versions
UNION ALL
SELECT w.model_name, CAST(coalesce((SELECT max(version) FROM model_versions v WHERE v.name = w.model_name), 0)
       + row_number() OVER (PARTITION BY w.model_name ORDER BY w.experiment_id) AS BIGINT),
       w.candidate_run_id, 'Production'
FROM wins w"""


def clear_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's candidate tag after evaluation ('true' becomes 'false')."""
    return registry.clear_candidates(_t(spark, folder, "model_runs"))


CLEAR_CANDIDATES_SQL = ("SELECT run_id, CASE WHEN tags['candidate'] = 'true' THEN 'false' "
                        "ELSE tags['candidate'] END AS candidate FROM model_runs")


def experiment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per experiment: runs by status, pending candidates, last start, best finished roc."""
    return registry.experiment_summary(_t(spark, folder, "experiments"),
                                       _t(spark, folder, "model_runs"))


EXPERIMENT_SUMMARY_SQL = """SELECT x.experiment_id, x.model_name, count(r.run_id) AS runs,
  count(*) FILTER (WHERE r.status = 'FINISHED') AS finished,
  count(*) FILTER (WHERE r.status IN ('FAILED', 'KILLED')) AS failed,
  count(*) FILTER (WHERE r.tags['candidate'] = 'true') AS candidates,
  timezone('UTC', max(r.start_time)) AS last_start,
  max(CASE WHEN r.status = 'FINISHED' AND NOT isnan(r.metrics['roc']) THEN r.metrics['roc'] END) AS best_roc
FROM experiments x LEFT JOIN model_runs r ON r.experiment_id = x.experiment_id
GROUP BY x.experiment_id, x.model_name"""


def registry_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Registry versions whose run or saved model is missing or unusable."""
    return registry.registry_consistency(_t(spark, folder, "model_versions"),
                                         _t(spark, folder, "model_runs"),
                                         _t(spark, folder, "model_artifacts"))


REGISTRY_CONSISTENCY_SQL = """SELECT * FROM (
  SELECT v.name, v.version, v.run_id, v.stage,
    CASE WHEN v.run_id NOT IN (SELECT run_id FROM model_runs) THEN 'missing_run'
         WHEN v.run_id NOT IN (SELECT run_id FROM model_artifacts) THEN 'missing_artifact'
         WHEN (SELECT len(a.weights) <> len(a.predictors) FROM model_artifacts a WHERE a.run_id = v.run_id)
         THEN 'invalid_artifact' END AS problem
  FROM (SELECT DISTINCT name, version, run_id, stage FROM model_versions) v) WHERE problem IS NOT NULL"""


_CODED = "['term', 'home_ownership', 'purpose', 'addr_state', 'verification_status', 'application_type']"
_KNOWN = ("['term', 'home_ownership', 'purpose', 'addr_state', 'verification_status', "
          "'application_type', 'loan_amnt', 'emp_length', 'annual_inc', 'dti', 'delinq_2yrs', "
          "'revol_util', 'total_acc', 'credit_length_in_years', 'int_rate', 'net', 'issue_year']")

ARTIFACT_VALIDATION_SQL = f"""
SELECT run_id, 'length_mismatch' AS problem FROM model_artifacts WHERE len(weights) <> len(predictors)
UNION ALL SELECT run_id, 'unknown_predictor' FROM model_artifacts
  WHERE len(list_filter(predictors, lambda p: NOT list_contains({_KNOWN}, p))) > 0
UNION ALL SELECT run_id, 'repeated_predictor' FROM model_artifacts
  WHERE len(list_distinct(predictors)) < len(predictors)
UNION ALL SELECT DISTINCT a.run_id, 'missing_dictionary' FROM
  (SELECT run_id, unnest(predictors) AS column_name FROM model_artifacts) a
  WHERE list_contains({_CODED}, a.column_name)
    AND NOT EXISTS (SELECT 1 FROM category_codes c WHERE c.run_id = a.run_id AND c.column_name = a.column_name)"""
