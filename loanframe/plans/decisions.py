"""What models decided, would decide and why: decisions on applications, explained and replayed.

Every application counts once, by its first delivery. Models are scored with
their own dictionaries, as in :mod:`loanframe.plans.applications`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanframe import schema as S
from loanframe.operators import cleaning, models, registry
from loanframe.operators.models import ModelNotFound
from loanframe.plans.applications import _FIRST_APPS, clean_applications, first_deliveries, production_model, saved_codes
from loanframe.plans.defaults import DEFAULT_NAME_SQL, PROD_CTE, VALID_CTE
from loanframe.plans.loans import CLEAN_CTE, _clean_select, _zero_sql, raw_loans
from loanframe.plans.measures import _scores_cte
from loanframe.sources.store import ModelStore


def replay_decisions(spark: SparkSession, folder: str, model_name: str | None = None,
                     store_root: str | None = None) -> DataFrame:
    """The decision each application got on arrival, by the version of a model name then in production.

    One row per app_id with the version and run in force at received_at and
    the margin and prediction of that run's own model. Without a version in
    force all four are null; with one whose saved model can't be used only the
    last two are, and no older version steps in. Versions registered later
    change nothing.
    """
    store = ModelStore(spark, store_root, seed=folder)
    if model_name is None:
        try:
            model_name = production_model(spark, folder, None, store_root)[1].registered_name
        except ModelNotFound:
            model_name = ""  # no name has a usable version: every decision is null
    apps = first_deliveries(clean_applications(spark, folder))
    history = registry.production_history(store.versions(), model_name)
    decided = registry.in_force(apps, history, "received_at")
    artifacts = store.artifacts().join(history.select("run_id"), "run_id", "left_semi")
    return models.score_by_run(decided, artifacts, store.dictionaries(), ["app_id", "received_at", "version", "run_id"])


_APPS_CTE = f"""first_apps AS (SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY received_at) = 1),
apps_clean AS ({_clean_select('first_apps', with_status=False, key='app_id', extra=', received_at')}),
arows AS (SELECT row_number() OVER () AS rid, app_id AS id, 0 AS label, * EXCLUDE (app_id) FROM apps_clean)"""

REPLAY_DECISIONS_SQL = f"""WITH {_APPS_CTE}, {VALID_CTE}, {PROD_CTE},
named AS (SELECT * FROM model_versions WHERE name = {DEFAULT_NAME_SQL} AND stage = 'Production'),
{_scores_cte('arows', 'SELECT run_id FROM named')},
decided AS (SELECT a.rid, a.id, a.received_at, max(n.version) AS version, arg_max(n.run_id, n.version) AS run_id
            FROM arows a LEFT JOIN named n ON n.created_at <= a.received_at GROUP BY ALL)
SELECT d.id AS app_id, timezone('UTC', d.received_at) AS received_at, d.version, d.run_id, s.margin,
       CAST(s.margin > 0 AS INTEGER) AS prediction
FROM decided d LEFT JOIN scores s ON s.rid = d.rid AND s.run_id = d.run_id"""


def rejection_reasons(spark: SparkSession, folder: str, model_name: str | None = None,
                      store_root: str | None = None, reasons: int = 4) -> DataFrame:
    """For each application predicted bad, the predictors that raised its risk most.

    Applications are compared with all closed loans, as
    :func:`~loanframe.operators.models.risk_reasons` describes. Without a
    production model there are no rows.
    """
    try:
        _, model = production_model(spark, folder, model_name, store_root)
    except ModelNotFound:
        return spark.createDataFrame([], "app_id long, rank int, predictor string, contribution double")
    codes = saved_codes(spark, folder, store_root)
    loans = cleaning.clean_loans(raw_loans(spark, folder))
    return models.risk_reasons(first_deliveries(clean_applications(spark, folder)), loans, model, codes, "app_id", reasons)


def _feature_sql(p: str, code: str) -> str:
    return f"coalesce({code}.code, -1)" if p in S.CODED_PREDICTORS else _zero_sql(f"r.{p}")


def _features_cte(name: str, rows: str, keep: str) -> str:
    """The predictors of ``rows`` valued with the dictionary of the default production run."""
    joins = " ".join(f"LEFT JOIN codes k_{c} ON k_{c}.run_id = p.run_id AND k_{c}.column_name = '{c}' AND k_{c}.value = r.{c}"
                     for c in S.CODED_PREDICTORS)
    return (f"{name} AS (SELECT {keep}, " + ", ".join(f"{_feature_sql(p, f'k_{p}')} AS {p}" for p in S.PREDICTORS)
            + f" FROM {rows} r CROSS JOIN prodrun p {joins})")


REJECTION_REASONS_SQL = f"""WITH {CLEAN_CTE}, {_FIRST_APPS},
{_features_cte('loan_features', 'clean', 'r.id')},
{_features_cte('app_features', 'arows', 'r.id')},
parts AS ({' UNION ALL '.join(
    f"SELECT a.id, '{p}' AS predictor, mw.w_{p} * (a.{p} - (SELECT avg({p}) FROM loan_features)) AS contribution "
    f"FROM app_features a CROSS JOIN mw" for p in S.PREDICTORS if p != 'net')})
SELECT p.id AS app_id, CAST(row_number() OVER (PARTITION BY p.id ORDER BY contribution DESC, predictor) AS INTEGER) AS rank,
       predictor, contribution
FROM parts p JOIN scores s ON s.id = p.id WHERE s.margin > 0 AND contribution > 0
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY contribution DESC, predictor) <= 4"""


def promotion_impact(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """For how many applications each candidate run would reverse the production run's verdict.

    Each run tagged as a candidate is compared with the production run of its
    experiment's model name. ``newly_bad`` counts applications that only the
    candidate predicts bad, ``newly_good`` those that only production does.
    Candidates without a production run, and pairs in which either saved model
    can't be used, give no row.
    """
    store = ModelStore(spark, store_root, seed=folder)
    production = registry.latest_version(store.versions()).select(F.col("name").alias("model_name"), F.col("run_id").alias("old_run_id"))
    pairs = (registry.candidates(store.runs())
             .join(store.experiments().select("experiment_id", "model_name"), "experiment_id")
             .join(production, "model_name").select("run_id", "model_name", "old_run_id"))
    counts = models.reversed_verdicts(first_deliveries(clean_applications(spark, folder)),
                                      pairs.select("run_id", "old_run_id").distinct(), store.artifacts(), store.dictionaries())
    return pairs.join(counts, ["run_id", "old_run_id"]).select(
        "run_id", "model_name", F.col("old_run_id").alias("production_run_id"), F.col("rows").alias("applications"), "newly_bad", "newly_good")


PROMOTION_IMPACT_SQL = f"""WITH {_APPS_CTE}, {VALID_CTE}, {PROD_CTE},
pairs AS (SELECT r.run_id, x.model_name, p.run_id AS production_run_id
          FROM model_runs r JOIN experiments x USING (experiment_id) JOIN prod p ON p.name = x.model_name
          WHERE r.tags['candidate'] = 'true' AND r.run_id IN (SELECT run_id FROM valid) AND p.run_id IN (SELECT run_id FROM valid)),
{_scores_cte('arows', 'SELECT run_id FROM pairs UNION SELECT production_run_id FROM pairs')}
SELECT p.run_id, p.model_name, p.production_run_id, count(a.rid) AS applications,
       count(*) FILTER (WHERE a.margin > 0 AND b.margin <= 0) AS newly_bad,
       count(*) FILTER (WHERE a.margin <= 0 AND b.margin > 0) AS newly_good
FROM pairs p LEFT JOIN scores a ON a.run_id = p.run_id LEFT JOIN scores b ON b.run_id = p.production_run_id AND b.rid = a.rid
GROUP BY ALL"""
