"""Train -> evaluate -> promote -> score in a store built in a temporary folder."""

import math
import os

import pytest
from pyspark.sql import functions as F

from loanframe.operators import models
from loanframe.operators.models import ModelNotFound
from loanframe.plans import applications, jobs, measures
from loanframe.sources.store import ModelStore


def test_training_evaluation_and_rerun(spark, small, tmp_path):
    root = str(tmp_path / "store")
    exp = "31000000000017"
    trained = jobs.training_job(spark, small, exp, store_root=root).collect()[0]
    assert trained.mse == pytest.approx(1 - trained.acc)
    assert trained.mae == pytest.approx(trained.mse)
    assert 0 <= trained.roc <= 1 and trained.roc > 0.8
    store = ModelStore(spark, root, seed=small)
    run = store.runs().where(F.col("run_id") == trained.run_id).collect()[0]
    assert run.tags["candidate"] == "true" and run.run_name == "Training"
    assert store.artifacts().where(F.col("run_id") == trained.run_id).count() == 1
    assert store.dictionaries().where(F.col("run_id") == trained.run_id).count() > 0

    first = {r.experiment_id: r for r in jobs.evaluation_job(spark, small, root).collect()}
    versions_after_first = store.versions().count()
    assert store.runs().where(F.col("tags")["candidate"] == "true").count() == 0
    second = {r.experiment_id: r for r in jobs.evaluation_job(spark, small, root).collect()}
    assert store.versions().count() == versions_after_first
    assert not any(r.promoted for r in second.values())
    promoted = [r for r in first.values() if r.promoted]
    for r in promoted:
        v = store.versions().where((F.col("name") == r.model_name)
                                   & (F.col("version") == r.new_version)).collect()
        assert len(v) == 1 and v[0].run_id == r.best_run_id and v[0].stage == "Production"


def test_scoring_rerun_replaces_predictions(spark, small, tmp_path):
    out = str(tmp_path / "predictions")
    a = applications.scoring_job(spark, small, output=out).count()
    b = applications.scoring_job(spark, small, output=out).count()
    assert a == b == spark.read.parquet(out).count()


def test_scoring_fails_without_production_model(spark, small):
    with pytest.raises(ModelNotFound):
        applications.score_applications(spark, small, "no-such-model")
    assert applications.top_risky_applications(spark, small, "no-such-model").count() == 0


def test_released_model_is_gated_promoted_and_scores(spark, small, tmp_path):
    root, e = str(tmp_path / "store"), "31000000000017"
    scored = jobs.release_and_score(spark, small, e, root, str(tmp_path / "scores"), "new-run")
    store = ModelStore(spark, root, seed=small)
    name = store.experiments().where(F.col("experiment_id") == e).first()["model_name"]
    version, model = applications.production_model(spark, small, name, root)
    assert {tuple(r) for r in scored.select("version", "run_id").distinct().collect()} == {(version, model.run_id)}
    assert jobs.quality_gate_job(spark, small, e, root, "new-run")["run_id"] == "new-run"
    # a model that calls every loan good misses the gate; a promoted one scores
    store.append("artifacts", store.artifacts().where("run_id = 'new-run'").withColumn("intercept", F.lit(-1e9)))
    with pytest.raises(jobs.QualityGateFailed):
        jobs.quality_gate_job(spark, small, e, root, "new-run")
    store.append("versions", spark.createDataFrame([(name, version + 1, "new-run", "Production")], "name string, version long, run_id string, stage string")
                 .withColumn("created_at", F.current_timestamp()).withColumn("description", F.lit(None).cast("string")))
    again = applications.scoring_job(spark, small, name, str(tmp_path / "scores"), root)
    assert {tuple(r) for r in again.select("run_id", "prediction").distinct().collect()} == {("new-run", 0)}


def test_promotion_writes_each_winner_once(spark, small, tmp_path):
    root = str(tmp_path / "store")
    first, second = ({tuple(r) for r in jobs.promotion_job(spark, small, root).collect()} for _ in range(2))
    assert first == second


def test_a_run_with_an_older_version_is_promoted_again_but_only_once(spark, small, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    version, model = applications.production_model(spark, small)
    name, store = model.registered_name, ModelStore(spark, root, seed=small)
    experiment = store.experiments().where(F.col("model_name") == name).first()["experiment_id"]
    # a model that calls every loan good takes over; the former one competes again
    store.append("artifacts", store.artifacts().where(F.col("run_id") == model.run_id)
                 .withColumn("run_id", F.lit("worse")).withColumn("intercept", F.lit(-1e9)))
    store.append("versions", store.versions().where((F.col("name") == name) & (F.col("version") == version)).limit(1)
                 .withColumn("version", F.lit(version + 100)).withColumn("run_id", F.lit("worse")))
    store.append("runs", store.runs().where(F.col("run_id") == model.run_id).withColumn("experiment_id", F.lit(experiment))
                 .withColumn("tags", F.create_map(F.lit("candidate"), F.lit("true"))))

    def registered():
        return sorted((r.version, r.run_id) for r in store.versions().where(F.col("name") == name).collect() if r.version > version + 99)

    append = ModelStore.append
    with monkeypatch.context() as stopped:
        stopped.setattr(ModelStore, "append", lambda self, table, *rest: None if table == "runs" else append(self, table, *rest))
        first = jobs.evaluation_job(spark, small, root, experiment).where("promoted").collect()
    assert [(r.experiment_id, r.new_version) for r in first] == [(experiment, version + 101)]
    assert registered() == [(version + 100, "worse"), (version + 101, first[0].best_run_id)]
    # the job stopped before it cleared the tags, and another model went into production since
    store.append("versions", store.versions().where((F.col("name") == name) & (F.col("version") == version + 100))
                 .withColumn("version", F.lit(version + 102)))
    assert jobs.evaluation_job(spark, small, root, experiment).where("promoted").count() == 0
    assert len(registered()) == 3


def test_a_release_is_named_after_its_experiment_and_loans(spark, small, medium):
    names = [jobs.release_id(spark, folder, e) for folder, e in ((small, "1"), (small, "1"), (small, "2"), (medium, "1"))]
    assert names[0] == names[1] and len(set(names)) == 3


def test_experiment_filter_reaches_the_partitions(spark, small, tmp_path):
    store = ModelStore(spark, str(tmp_path / "store"))
    store.append("runs", ModelStore(spark, seed=small).runs())
    plan = store.runs().where("experiment_id = '007'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(experiment_id" in plan


def test_models_stay_without_test_loans(spark, small):
    store = ModelStore(spark, seed=small)
    counts = models.confusion_by_model(measures.test_rows(spark, small).limit(0), store.artifacts().limit(3), store.dictionaries())
    assert all(r["tp"] + r["fp"] + r["tn"] + r["fn"] == 0 for r in counts.collect()) and counts.count() > 0


def test_recording_runs_twice_replaces_rows(spark, small, tmp_path):
    root = str(tmp_path / "store")
    first = jobs.record_runs(spark, small, store_root=root).collect()
    second = jobs.record_runs(spark, small, store_root=root).collect()
    assert sorted(r.run_id for r in first) == sorted(r.run_id for r in second)
    store = ModelStore(spark, root)
    assert store.runs().count() == len(first)
    assert all(r.candidate == "true" and r.run_name == "Training" for r in second)
    assert all(r.mse == pytest.approx(1 - r.acc) for r in second if r.acc is not None)
    # the runs table is partitioned by experiment
    assert any(name.startswith("experiment_id=") for name in os.listdir(os.path.join(root, "runs")))


def test_validation_job_splits_rows_into_quarantine_and_passed(spark, small, tmp_path):
    from loanframe.sources.tables import table_path
    out = str(tmp_path / "checked")
    jobs.validate_loans_job(spark, table_path(small, "raw_loans"), out)
    quarantined = spark.read.parquet(f"{out}/quarantine")
    passed = spark.read.parquet(f"{out}/passed")
    total = spark.read.parquet(table_path(small, "raw_loans")).count()
    assert quarantined.count() + passed.count() == total
    assert quarantined.where(F.size("failed_checks") == 0).count() == 0
    assert quarantined.where(F.exists("failed_checks", lambda x: x.isNull())).count() == 0
    assert "failed_checks" not in passed.columns


def test_command_line_jobs_write_their_tables(spark, small, tmp_path):
    from loanframe.__main__ import main
    from loanframe.sources.tables import table_path
    raw = table_path(small, "raw_loans")
    main(["clean", "--input", raw, "--output", str(tmp_path / "clean")])
    main(["prepare", "--input", raw, "--output", str(tmp_path / "prepared")])
    main(["dedupe", "--input", raw, "--output", str(tmp_path / "dedupe")])
    clean = spark.read.parquet(str(tmp_path / "clean"))
    prepared = spark.read.parquet(str(tmp_path / "prepared" / "prepared"))
    assert clean.count() == prepared.count()
    assert spark.read.parquet(str(tmp_path / "prepared" / "dictionary")).count() > 0
    deduped = spark.read.parquet(str(tmp_path / "dedupe" / "loans"))
    assert deduped.count() == deduped.select("id").distinct().count()


def test_training_record_keeps_experiment_and_times(spark, small, tmp_path):
    jobs.training_job(spark, small, experiment_id="007", store_root=str(tmp_path / "store"), run_id="r1").collect()
    run = ModelStore(spark, str(tmp_path / "store")).runs().where("run_id = 'r1'").first()
    assert run["experiment_id"] == "007"
    assert run["start_time"] < run["end_time"]


def test_saving_a_run_again_replaces_its_whole_dictionary(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "store"))
    for revision, values in enumerate((["A", "B"], ["C"]), 1):
        rows = [("r", "grade", value, code) for code, value in enumerate(values)]
        store.append("dictionaries", spark.createDataFrame(
            rows, "run_id string, column_name string, value string, code int"), revision)
    assert [(r["value"], r["code"]) for r in store.dictionaries().collect()] == [("C", 0)]


def test_drift_compares_daily_scores_with_test_loans(spark, small):
    _, model = applications.production_model(spark, small)
    band = F.least(F.floor(10 / (1 + F.exp(-F.col("margin")))), F.lit(9))
    loans = models.score(measures.test_rows(spark, small), model, applications.saved_codes(spark, small), ["label"])
    known = [r["b"] for r in loans.select(band.alias("b")).collect()]
    apps = {}
    scored = applications.score_applications(spark, small).withColumn("b", band).join(
        applications.clean_applications(spark, small).select("app_id", "received_at", F.date_format("applied_at", "yyyy-MM-dd").alias("day")), ["app_id", "received_at"])
    for r in scored.orderBy(F.desc("received_at")).collect():
        apps[r["app_id"]] = (r["day"], r["b"])
    found = {str(r["applied_date"]): r for r in applications.score_drift_by_day(spark, small).collect()}
    assert found.keys() == {day for day, _ in apps.values()}
    for day, row in found.items():
        bands = [b for d, b in apps.values() if d == day]
        shares = [[max(x.count(k) / len(x), 0.0001) for k in range(10)] for x in (bands, known)]
        assert row["applications"] == len(bands)
        assert row["psi"] == pytest.approx(sum((a - e) * math.log(a / e) for a, e in zip(*shares)))


def test_a_dictionary_saved_again_replaces_the_delivered_one_without_sorting_it(spark, small, tmp_path, capsys):
    delivered = ModelStore(spark, seed=small).dictionaries()
    run_id = delivered.agg(F.min("run_id")).first()[0]
    store = ModelStore(spark, str(tmp_path / "store"), seed=small)
    for value in ("a", "b"):
        store.append("dictionaries", spark.createDataFrame([(run_id, "term", value, 0)], "run_id string, column_name string, value string, code int"))
    current = store.dictionaries()
    assert [r["value"] for r in current.where(F.col("run_id") == run_id).collect()] == ["b"]
    assert current.count() == delivered.where(F.col("run_id") != run_id).count() + 1
    current.explain()
    assert "Window" not in capsys.readouterr().out
