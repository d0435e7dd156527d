"""How queries choose their run, model name or experiment when none is given.

- run: the most recently saved valid model (latest ``saved_at``, ties to the
  lowest run_id);
- model name: the first name, in byte order, whose current production
  version has a valid saved model;
- experiment: the first experiment id, in byte order, with a run that has a
  valid saved model.

A valid model has as many weights as predictors and only known predictor
names. Each choice brings one value to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanframe import schema as S
from loanframe.operators.models import valid_artifacts
from loanframe.sources.tables import read_table

_NAMES = ", ".join(f"'{p}'" for p in S.PREDICTORS)

# Valid saved models as a CTE named ``valid``.
VALID_CTE = (f"valid AS (SELECT * FROM model_artifacts WHERE len(weights) = len(predictors) "
             f"AND len(list_filter(predictors, lambda p: NOT list_contains([{_NAMES}], p))) = 0)")

# Current production version per name as a CTE named ``prod``.
PROD_CTE = ("prod AS (SELECT name, max(version) AS version, arg_max(run_id, version) AS run_id "
            "FROM model_versions WHERE stage = 'Production' GROUP BY name)")

# The default run, model name and experiment as scalar subqueries.
DEFAULT_RUN_SQL = "(SELECT run_id FROM valid ORDER BY saved_at DESC, run_id LIMIT 1)"
DEFAULT_NAME_SQL = "(SELECT min(name) FROM prod WHERE run_id IN (SELECT run_id FROM valid))"
DEFAULT_EXPERIMENT_SQL = ("(SELECT min(experiment_id) FROM experiments WHERE experiment_id IN "
                          "(SELECT r.experiment_id FROM model_runs r JOIN valid v USING (run_id)))")


def _first(df: DataFrame):
    rows = df.limit(1).collect()
    return rows[0][0] if rows else None


def default_experiment(spark: SparkSession, folder: str) -> str | None:
    runs = read_table(spark, folder, "model_runs")
    valid = valid_artifacts(read_table(spark, folder, "model_artifacts")).select("run_id")
    with_models = runs.join(valid, "run_id", "left_semi").select("experiment_id")
    exps = read_table(spark, folder, "experiments").join(with_models, "experiment_id", "left_semi")
    return _first(exps.agg(F.min("experiment_id")))
