"""Batch jobs of the default-model workflow and the queries that exercise them.

- cleaning: raw book -> clean closed-loan table;
- training: prepare features, fit, measure on the test loans, save the model
  with its dictionary, then record a candidate run;
- evaluation: recompute every candidate's and production model's roc on the
  same test loans, promote the best candidate when it is at least as good,
  clear the candidate tags;
- persisting models and recording runs in the model store.

Jobs write into a :class:`~loanframe.sources.store.ModelStore` layered over
the delivered model tables, so the delivered tables are never modified.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanframe import schema as S
from loanframe.operators import cleaning, encoding, evaluation, models, registry, splitting
from loanframe.operators.models import Model, confusion_by_model, valid_artifacts
from loanframe.operators.sizing import materialize
from loanframe.operators.training import coefficient_rows, fit_logistic as fit_model
from loanframe.plans.applications import scoring_job
from loanframe.plans.defaults import DEFAULT_EXPERIMENT_SQL, PROD_CTE, VALID_CTE, default_experiment
from loanframe.plans.loans import fitted_dictionary, raw_loans
from loanframe.plans.measures import (_METRICS_SELECT, _ROWS_CTE, _metric_formulas, _scores_cte,
                                      test_rows)
from loanframe.session import new_work_dir
from loanframe.sources.store import ModelStore, revision_now
from loanframe.sources.tables import read_raw_loans, read_table


def clean_loans_job(spark: SparkSession, input_path: str, output_path: str,
                    limit: int | None = None) -> None:
    """Read the raw book at ``input_path`` with its declared schema, write the clean table."""
    clean = cleaning.clean_loans(read_raw_loans(spark, input_path), limit)
    clean.write.mode("overwrite").parquet(output_path)


# ---------------------------------------------------------------------------
# Training
# ---------------------------------------------------------------------------


def prepared(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(features with label and is_test, dictionary of the coded predictors).

    The features are persisted (memory, spilling to disk): fitting reads them
    once per iteration. A lost executor's blocks are recomputed from the
    short scan-and-project lineage.
    """
    from pyspark import StorageLevel

    clean = cleaning.clean_loans(raw_loans(spark, folder))
    dictionary, n = fitted_dictionary(clean, S.CODED_PREDICTORS)
    dictionary = materialize(dictionary)  # the saved codes are those the model learns from
    feats = encoding.select_features(clean, dictionary, dictionary_rows=n)
    return splitting.with_test_flag(feats).persist(StorageLevel.MEMORY_AND_DISK), dictionary


def _fit(train: DataFrame, run_id: str = "", rows: int | None = None) -> Model:
    return fit_model(train.select(*S.PREDICTORS, "label"), run_id=run_id, rows=rows)


def fit_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients (position, term, weight) of the model fitted on the training loans."""
    feats, _ = prepared(spark, folder)
    model = _fit(feats.where(~F.col("is_test")))
    feats.unpersist()
    return spark.createDataFrame(coefficient_rows(model), "position int, term string, weight double")


def _test_metrics(test: DataFrame, model: Model) -> DataFrame:
    margin = models.margin_expression(model)
    scored = test.select("label", (margin > 0).cast("int").alias("prediction"))
    return evaluation.metric_report(scored)


def _experiment(store: ModelStore, experiment_id: str | None, model_name: str | None) -> str | None:
    """The experiment to train in, checked against the registry name it feeds."""
    if model_name is None:
        return experiment_id
    feeds = store.experiments().select("experiment_id", "model_name")
    if experiment_id is None:
        first = feeds.where(F.col("model_name") == model_name).agg(F.min("experiment_id")).first()[0]
        if first is None:
            raise ValueError(f"no experiment feeds model {model_name!r}")
        return first
    for row in feeds.where(F.col("experiment_id") == experiment_id).collect():
        if row["model_name"] != model_name:
            raise ValueError(f"experiment {experiment_id} feeds {row['model_name']!r}, not {model_name!r}")
    return experiment_id


def training_job(spark: SparkSession, folder: str, experiment_id: str | None = None,
                 model_name: str | None = None, store_root: str | None = None,
                 run_id: str | None = None) -> DataFrame:
    """Train, measure, save the model with its dictionary, then record a candidate run.

    ``model_name`` is the registry name the run competes for: without an
    experiment it picks the first one that feeds the name, and with one that
    feeds another name the job fails. The run keeps it as a tag.

    Returns one row: run_id, n_train, n_test, acc, roc, mse, mae, r2. The run
    row is appended last, in one commit, so a job stopped earlier leaves no
    run (at most an unreferenced saved model).
    """
    store = ModelStore(spark, store_root or new_work_dir(spark, "store"), seed=folder)
    e = _experiment(store, experiment_id, model_name) or default_experiment(spark, folder)
    run = run_id or uuid.uuid4().hex
    started = F.lit(datetime.now(timezone.utc))

    feats, dictionary = prepared(spark, folder)
    train = feats.where(~F.col("is_test"))
    test = feats.where(F.col("is_test"))
    sizes = {r["is_test"]: r["count"] for r in feats.groupBy("is_test").count().collect()}
    n_train, n_test = sizes.get(False, 0), sizes.get(True, 0)
    model = _fit(train, run, n_train)
    report = _test_metrics(test, model).collect()[0]
    feats.unpersist()

    rev = revision_now()
    artifact = spark.createDataFrame(
        [(run, list(model.predictors), list(model.weights), model.intercept)],
        "run_id string, predictors array<string>, weights array<double>, intercept double",
    ).withColumn("saved_at", F.current_timestamp())
    codes = dictionary.select(F.lit(run).alias("run_id"), "column_name", "value", "code")
    store.save_models(artifact, codes, rev)

    metrics = {k: report[k] for k in evaluation.METRICS}
    run_row = spark.createDataFrame(
        [(run, e, "Training", "FINISHED", store.model_location(run),
          {"candidate": "true", "source": "job"} | ({"model_name": model_name} if model_name else {}),
          {k: (float(v) if v is not None else None) for k, v in metrics.items()})],
        "run_id string, experiment_id string, run_name string, status string, "
        "artifact_uri string, tags map<string,string>, metrics map<string,double>",
    ).withColumn("start_time", started).withColumn("end_time", F.current_timestamp())
    store.append("runs", run_row, rev)

    return spark.createDataFrame(
        [(run, n_train, n_test, *[metrics[k] for k in evaluation.METRICS])],
        "run_id string, n_train bigint, n_test bigint, acc double, roc double, mse double, "
        "mae double, r2 double")


# ---------------------------------------------------------------------------
# Evaluation and promotion
# ---------------------------------------------------------------------------


def valid_candidates(store: ModelStore) -> DataFrame:
    """Candidate runs whose saved model can be scored."""
    valid_ids = valid_artifacts(store.artifacts()).select("run_id")
    return store.runs().where(registry.is_candidate()).join(valid_ids, "run_id", "left_semi")


def evaluation_decisions(store: ModelStore, test: DataFrame,
                         candidates: DataFrame | None = None) -> DataFrame:
    """Per experiment: best of ``candidates`` (default: all valid ones) vs production, scored on ``test``."""
    versions = store.versions()
    artifacts, codes = store.artifacts(), store.dictionaries()
    experiments = store.experiments()
    if candidates is None:
        candidates = valid_candidates(store)
    cands = candidates.select("run_id", "experiment_id")
    prod = (experiments.select("experiment_id", "model_name")
            .join(registry.latest_version(versions)
                  .select(F.col("name").alias("model_name"),
                          F.col("run_id").alias("production_run_id")), "model_name"))
    chosen = (cands.select("run_id")
              .unionByName(prod.select(F.col("production_run_id").alias("run_id")))
              .distinct())
    scored_ids = artifacts.join(chosen, "run_id", "left_semi")
    counts = confusion_by_model(test, scored_ids, codes)
    roc = evaluation.with_metrics(counts, ["run_id"]).select("run_id", "roc")

    cand_roc = cands.join(roc, "run_id", "left")
    best = registry.best_by_score(cand_roc, "experiment_id", F.col("roc"), F.lit(True))
    n_cands = cands.groupBy("experiment_id").agg(F.count(F.lit(1)).alias("n_candidates"))
    prod_roc = prod.join(roc.select(F.col("run_id").alias("production_run_id"),
                                    F.col("roc").alias("prod_roc")),
                         "production_run_id", "left")
    out = (experiments.select("experiment_id", "model_name")
           .join(n_cands, "experiment_id", "left")
           .join(best.select("experiment_id", F.col("run_id").alias("best_run_id"),
                             F.col("score").alias("candidate_roc")), "experiment_id", "left")
           .join(prod_roc.select("experiment_id", "production_run_id", "prod_roc"),
                 "experiment_id", "left"))
    served = store.served_candidates().select(
        F.col("name").alias("model_name"), F.col("run_id").alias("best_run_id"), F.lit(True).alias("served"))
    out = out.join(served, ["model_name", "best_run_id"], "left")
    production_roc = F.coalesce(F.col("prod_roc"), F.lit(-1.0))
    promoted = (F.col("best_run_id").isNotNull() & (F.col("candidate_roc") >= production_roc)
                & ~F.col("best_run_id").eqNullSafe(F.col("production_run_id")) & F.col("served").isNull())
    decided = out.select(
        "experiment_id", "model_name",
        F.coalesce("n_candidates", F.lit(0)).cast("long").alias("n_candidates"),
        "best_run_id", "candidate_roc", "production_run_id",
        production_roc.alias("production_roc"), promoted.alias("promoted"))
    nxt = registry.next_versions(versions).withColumnRenamed("name", "model_name")
    order = Window.partitionBy("model_name").orderBy("experiment_id")
    rank = F.sum(F.col("promoted").cast("int")).over(
        order.rowsBetween(Window.unboundedPreceding, 0))
    return (decided.join(nxt, "model_name", "left")
            .withColumn("new_version", F.when(
                F.col("promoted"), F.coalesce("next_version", F.lit(1)) + rank - 1).cast("long"))
            .select("experiment_id", "model_name", "n_candidates", "best_run_id",
                    "candidate_roc", "production_run_id", "production_roc", "promoted",
                    "new_version"))


def evaluation_job(spark: SparkSession, folder: str, store_root: str | None = None,
                   experiment_id: str | None = None) -> DataFrame:
    """Evaluate all experiments or one, register promotions, clear the evaluated runs' tags; return decisions.

    Every promotion in the result is in the registry, also of a run that had an
    older version. A job stopped between its writes can be run again: winners it
    had registered are not promoted twice (see
    :meth:`~loanframe.sources.store.ModelStore.served_candidates`).
    """
    store = ModelStore(spark, store_root or new_work_dir(spark, "store"), seed=folder)
    candidates = valid_candidates(store)
    if experiment_id:
        candidates = candidates.where(F.col("experiment_id") == F.lit(experiment_id))
    candidates = materialize(candidates)
    decisions = materialize(evaluation_decisions(store, test_rows(spark, folder), candidates))
    rev = revision_now()
    added = decisions.where(F.col("promoted")).select(
        F.col("model_name").alias("name"), F.col("new_version").alias("version"),
        F.col("best_run_id").alias("run_id"), F.lit(registry.PRODUCTION).alias("stage"),
        F.current_timestamp().alias("created_at"),
        F.lit("promoted by evaluation").alias("description"))
    store.append("versions", added, rev)
    store.append("runs", candidates.withColumn("tags", registry.cleared_tags()), rev)
    return decisions


EVALUATION_JOB_SQL = f"""WITH {_ROWS_CTE}, {VALID_CTE}, {PROD_CTE},
cands AS (SELECT r.run_id, r.experiment_id FROM model_runs r JOIN valid v USING (run_id)
          WHERE r.tags['candidate'] = 'true'),
eprod AS (SELECT x.experiment_id, x.model_name, p.run_id AS production_run_id
          FROM experiments x JOIN prod p ON p.name = x.model_name),
chosen AS (SELECT run_id FROM cands UNION SELECT production_run_id FROM eprod),
{_scores_cte('test_', 'SELECT run_id FROM chosen')},
counts AS (SELECT run_id, {_METRICS_SELECT} FROM scores GROUP BY run_id),
m AS ({_metric_formulas('counts', 'run_id,')}),
cr AS (SELECT c.experiment_id, c.run_id, m.roc FROM cands c LEFT JOIN m USING (run_id)),
best AS (SELECT experiment_id, run_id, roc FROM (
           SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY roc DESC, run_id) AS rn
           FROM cr WHERE roc IS NOT NULL) WHERE rn = 1),
d AS (SELECT x.experiment_id, x.model_name,
        (SELECT count(*) FROM cands c WHERE c.experiment_id = x.experiment_id) AS n_candidates,
        b.run_id AS best_run_id, b.roc AS candidate_roc, e.production_run_id,
        coalesce((SELECT roc FROM m WHERE m.run_id = e.production_run_id), -1.0) AS production_roc
      FROM experiments x LEFT JOIN best b ON b.experiment_id = x.experiment_id
      LEFT JOIN eprod e ON e.experiment_id = x.experiment_id),
dd AS (SELECT *, best_run_id IS NOT NULL AND candidate_roc >= production_roc
                 AND best_run_id IS DISTINCT FROM production_run_id AS promoted FROM d)
SELECT experiment_id, model_name, n_candidates, best_run_id, candidate_roc, production_run_id,
       production_roc, promoted,
       CASE WHEN promoted THEN CAST(coalesce((SELECT max(version) FROM model_versions v WHERE v.name = dd.model_name), 0)
            + sum(CAST(promoted AS INTEGER)) OVER (PARTITION BY model_name ORDER BY experiment_id
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) END AS new_version
FROM dd"""


def train_evaluate_promote(spark: SparkSession, folder: str, experiment_id: str | None = None,
                           store_root: str | None = None) -> DataFrame:
    """Train a candidate, evaluate it against production and promote it if it is at least as good.

    Returns the evaluation row of the trained experiment with the new run id.
    """
    e = experiment_id or default_experiment(spark, folder)
    root = store_root or new_work_dir(spark, "store")
    trained = training_job(spark, folder, e, store_root=root).collect()[0]
    decisions = evaluation_job(spark, folder, store_root=root)
    return (decisions.where(F.col("experiment_id") == F.lit(e))
            .select(F.lit(trained["run_id"]).alias("trained_run_id"), "*",
                    F.lit(trained["roc"]).alias("trained_test_roc")))


def release_id(spark: SparkSession, folder: str, experiment_id: str) -> str:
    """A run id that stays the same for one experiment until a loan is added or changes its outcome."""
    loans = raw_loans(spark, folder)
    state = loans.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "loan_status", "total_pymnt").cast("decimal(38,0)"))).first()
    return uuid.uuid5(uuid.NAMESPACE_OID, f"{experiment_id}:{state[0]}:{state[1]}").hex


def release_and_score(spark: SparkSession, folder: str, experiment_id: str | None = None,
                      store_root: str | None = None, output: str | None = None,
                      run_id: str | None = None) -> DataFrame:
    """Train a candidate, gate it, promote the experiment's best one if due, score all applications.

    Fails before any promotion when the new run misses the quality gate. The
    scores come from the version then in production, read back from the store.
    Without a ``run_id`` the run is named after the experiment and the state of
    the loan book, so a stopped release that is repeated replaces its run
    instead of registering a second one.
    """
    e = experiment_id or default_experiment(spark, folder)
    root = store_root or new_work_dir(spark, "store")
    run = run_id or release_id(spark, folder, e)
    training_job(spark, folder, e, store_root=root, run_id=run)
    quality_gate_job(spark, folder, e, root, run)
    evaluation_job(spark, folder, root, e)
    name = ModelStore(spark, root, seed=folder).experiments().where(F.col("experiment_id") == F.lit(e)).first()["model_name"]
    return scoring_job(spark, folder, name, output, root)


def promotion_job(spark: SparkSession, folder: str, store_root: str) -> DataFrame:
    """Register the winners by logged roc in the store; return the registry.

    A candidate tag is good for one promotion, so running the job again adds
    nothing; a run tagged anew can be promoted again.
    """
    store = ModelStore(spark, store_root, seed=folder)
    versions = store.versions()
    decisions = registry.promotion_decision(store.experiments(), store.runs(), versions)
    served = store.served_candidates().toDF("model_name", "candidate_run_id")
    decisions = decisions.join(served, ["model_name", "candidate_run_id"], "left_anti")
    added = (registry.new_versions(decisions, versions)
             .withColumn("created_at", F.current_timestamp())
             .withColumn("description", F.lit("promoted by logged roc")))
    store.append("versions", materialize(added))
    return store.versions().select("name", "version", "run_id", "stage")


# ---------------------------------------------------------------------------
# Model store
# ---------------------------------------------------------------------------


def persist_model(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Save every model with matching lengths and its dictionary; reload their coefficients."""
    artifacts = read_table(spark, folder, "model_artifacts")
    codes = read_table(spark, folder, "category_codes")
    savable = valid_artifacts(artifacts, require_known_names=False)
    store = ModelStore(spark, store_root or new_work_dir(spark, "store"))
    store.save_models(savable, codes.join(savable.select("run_id"), "run_id", "left_semi"))
    loaded = store.artifacts()
    return coefficient_table(loaded)


def coefficient_table(artifacts: DataFrame) -> DataFrame:
    """run_id, position (0 = intercept), term, weight for every stored model."""
    inter = artifacts.select("run_id", F.lit(0).alias("position"),
                             F.lit("intercept").alias("term"), F.col("intercept").alias("weight"))
    weights = artifacts.select("run_id", F.posexplode(F.arrays_zip("predictors", "weights"))
                               .alias("i", "pw")).select(
        "run_id", (F.col("i") + 1).cast("int").alias("position"),
        F.col("pw.predictors").alias("term"), F.col("pw.weights").alias("weight"))
    return inter.unionByName(weights)


PERSIST_MODEL_SQL = """SELECT run_id, 0 AS position, 'intercept' AS term, intercept AS weight
FROM model_artifacts WHERE len(weights) = len(predictors)
UNION ALL
SELECT run_id, CAST(generate_subscripts(predictors, 1) AS INTEGER) AS position,
       unnest(predictors) AS term, unnest(weights) AS weight
FROM model_artifacts WHERE len(weights) = len(predictors)"""


def record_runs(spark: SparkSession, folder: str, experiment_id: str | None = None,
                store_root: str | None = None) -> DataFrame:
    """Record a candidate run with recomputed test metrics for each valid model of an experiment.

    The rows are written into the store's runs table (partitioned by
    experiment, metrics as a map, candidate in the tag map) and read back
    from the experiment's partition.
    """
    e = experiment_id or default_experiment(spark, folder)
    store = ModelStore(spark, store_root or new_work_dir(spark, "store"))
    runs = read_table(spark, folder, "model_runs").where(F.col("experiment_id") == F.lit(e))
    artifacts = valid_artifacts(read_table(spark, folder, "model_artifacts")).join(
        runs.select("run_id"), "run_id", "left_semi")
    counts = confusion_by_model(test_rows(spark, folder), artifacts,
                                read_table(spark, folder, "category_codes"))
    measured = evaluation.with_metrics(counts, ["run_id"])
    rows = runs.join(measured, "run_id").select(
        "run_id", "experiment_id", F.lit("Training").alias("run_name"), "status", "start_time",
        "end_time", "artifact_uri",
        F.map_concat(F.map_filter(F.coalesce("tags", F.create_map().cast("map<string,string>")),
                                  lambda k, v: k != "candidate"),
                     F.create_map(F.lit("candidate"), F.lit("true"))).alias("tags"),
        F.create_map(*[x for m in evaluation.METRICS for x in (F.lit(m), F.col(m))]).alias("metrics"))
    store.append("runs", rows)
    written = store.runs().where(F.col("experiment_id") == F.lit(e))
    return written.select("run_id", "experiment_id", "run_name",
                          registry.tag("candidate").alias("candidate"),
                          *[registry.metric(m).alias(m) for m in evaluation.METRICS])


RECORD_RUNS_SQL = f"""WITH {_ROWS_CTE}, {VALID_CTE},
er AS (SELECT run_id FROM model_runs WHERE experiment_id = {DEFAULT_EXPERIMENT_SQL}),
{_scores_cte('test_', 'SELECT run_id FROM er')},
counts AS (SELECT run_id, {_METRICS_SELECT} FROM scores GROUP BY run_id),
m AS ({_metric_formulas('counts', 'run_id,')})
SELECT run_id, {DEFAULT_EXPERIMENT_SQL} AS experiment_id, 'Training' AS run_name, 'true' AS candidate,
       acc, roc, mse, mae, r2 FROM m"""


# ---------------------------------------------------------------------------
# Jobs that write tables
# ---------------------------------------------------------------------------


def encoded_loans_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write the all-numeric loan table to ``output/loans`` and its dictionary to ``output/dictionary``."""
    clean = cleaning.clean_loans(read_raw_loans(spark, input_path))
    coded = [c for c in S.TEXT_COLUMNS if c != "bad_loan"]
    dictionary = encoding.fit_categories(clean, coded)
    dictionary.write.mode("overwrite").parquet(f"{output_path}/dictionary")
    stored = spark.read.parquet(f"{output_path}/dictionary")
    encoding.encoded_loans(clean, stored).write.mode("overwrite").parquet(f"{output_path}/loans")


def prepare_datasets_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write model-ready rows with their test flag to ``output/prepared`` and the dictionary beside them."""
    clean = cleaning.clean_loans(read_raw_loans(spark, input_path))
    encoding.fit_categories(clean, S.CODED_PREDICTORS).write.mode("overwrite").parquet(
        f"{output_path}/dictionary")
    stored = spark.read.parquet(f"{output_path}/dictionary")
    prepared_rows = splitting.with_test_flag(encoding.select_features(clean, stored))
    prepared_rows.write.mode("overwrite").parquet(f"{output_path}/prepared")


def dedupe_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write each loan's row once to ``output/loans`` and copies per id to ``output/copies``."""
    from loanframe.operators import quality

    raw = read_raw_loans(spark, input_path)
    quality.dedupe(raw).write.mode("overwrite").parquet(f"{output_path}/loans")
    quality.copies_per_key(raw).write.mode("overwrite").parquet(f"{output_path}/copies")


def validate_loans_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Quarantine failing raw rows with their failed checks; pass the others on unchanged.

    ``output/quarantine`` holds every failing row with a ``failed_checks``
    array; ``output/passed`` the rows that pass every check, as stored. One
    scan computes both (the checked rows are materialized once).
    """
    from loanframe.operators import quality

    raw = read_raw_loans(spark, input_path)
    checked = materialize(quality.with_failures(raw, quality.raw_loan_checks()))
    checked.where(F.size("failed_checks") > 0).write.mode("overwrite").parquet(
        f"{output_path}/quarantine")
    checked.where(F.size("failed_checks") == 0).drop("failed_checks").write.mode(
        "overwrite").parquet(f"{output_path}/passed")


def validate_applications_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write failing application rows with their failed checks to ``output``; rows are still scored."""
    from loanframe.operators import quality
    from loanframe.sources.tables import read_applications

    apps = read_applications(spark, input_path)
    (quality.with_failures(apps, quality.application_checks())
     .where(F.size("failed_checks") > 0).write.mode("overwrite").parquet(output_path))


class QualityGateFailed(AssertionError):
    """The latest model does not reach the required ROC AUC on the fixed sample."""


def quality_gate_job(spark: SparkSession, folder: str, experiment_id: str | None = None,
                     store_root: str | None = None, run_id: str | None = None) -> dict:
    """Run the quality gate and raise when it fails (for use as a build step)."""
    from loanframe.plans.measures import quality_gate

    row = quality_gate(spark, folder, experiment_id, store_root, run_id).collect()[0].asDict()
    if not row["passed"]:
        raise QualityGateFailed(f"roc {row['roc']} is not above {row['threshold']}: {row}")
    return row
