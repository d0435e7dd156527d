"""Fitting against a NumPy Newton solver; single-model and many-model scoring agree."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanframe import schema as S
from loanframe.operators import evaluation, models
from loanframe.operators.training import fit_logistic
from loanframe.plans import jobs, measures
from loanframe.sources.tables import read_table


def _newton(X, y):
    A = np.hstack([np.ones((len(X), 1)), X])
    w = np.zeros(A.shape[1])
    pen = np.ones(A.shape[1])
    pen[0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-(A @ w)))
        g = A.T @ (p - y) + pen * w
        H = (A * (p * (1 - p))[:, None]).T @ A + np.diag(pen)
        step = np.linalg.solve(H, g)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w, A


def _objective(w, A, y):
    z = A @ w
    return 0.5 * np.sum(w[1:] ** 2) + np.sum(np.logaddexp(0, z) - y * z)


def test_fit_reaches_the_penalised_optimum(spark, small):
    feats, _ = jobs.prepared(spark, small)
    train = feats.where(~F.col("is_test"))
    pdf = train.select(*S.PREDICTORS, "label").toPandas()
    X, y = pdf[S.PREDICTORS].to_numpy(float), pdf["label"].to_numpy(float)
    w, A = _newton(X, y)
    model = fit_logistic(train)
    got = np.array([model.intercept, *model.weights])
    assert _objective(got, A, y) - _objective(w, A, y) < 1e-6 * max(1.0, _objective(w, A, y))


def test_one_binary_feature_gives_the_log_odds_of_its_groups(spark):
    # made-up rows: 100,000 of them, so the penalty hardly pulls the weight
    rows = spark.range(100_000).selectExpr("cast(id % 2 as double) as dti", "cast(id % 20 < if(id % 2 = 0, 6, 12) as int) as label")
    share = {r.dti: r.share for r in rows.groupBy("dti").agg(F.avg("label").alias("share")).collect()}
    odds = {k: np.log(p / (1 - p)) for k, p in share.items()}
    model = fit_logistic(rows, ["dti"])
    assert model.intercept == pytest.approx(odds[0.0], abs=1e-3)
    assert model.weights[0] == pytest.approx(odds[1.0] - odds[0.0], abs=1e-3)


def test_many_model_scorer_agrees_with_single_model_scoring(spark, small):
    test = measures.test_rows(spark, small)
    artifacts = models.valid_artifacts(read_table(spark, small, "model_artifacts"))
    codes = read_table(spark, small, "category_codes")
    many = {r.run_id: r for r in evaluation.with_metrics(
        models.confusion_by_model(test, artifacts, codes, models_per_pass=3), ["run_id"]).collect()}
    some = [r.run_id for r in artifacts.orderBy("run_id").limit(4).collect()]
    for run_id in some:
        model = models.load_model(artifacts, run_id)
        one = evaluation.metric_report(models.score(test, model, codes, ["id", "label"])).collect()[0]
        assert (one.tp, one.fp, one.tn, one.fn) == (many[run_id].tp, many[run_id].fp,
                                                   many[run_id].tn, many[run_id].fn)


def test_grouped_many_model_counts_add_up(spark, small):
    test = measures.test_rows(spark, small)
    artifacts = models.valid_artifacts(read_table(spark, small, "model_artifacts"))
    codes = read_table(spark, small, "category_codes")
    by_grade = models.confusion_by_model(test, artifacts, codes, group_cols=["grade"])
    total = models.confusion_by_model(test, artifacts, codes)
    a = {r.run_id: r for r in by_grade.groupBy("run_id").agg(
        *[F.sum(c).alias(c) for c in ("tp", "fp", "tn", "fn")]).collect()}
    for r in total.collect():
        assert (a[r.run_id].tp, a[r.run_id].fn) == (r.tp, r.fn)


def test_counted_rows_equal_those_with_a_margin_above_zero():
    # made-up loans and models; margins of the last ones are 0, tiny, infinite or undefined
    rng = np.random.default_rng(7)
    rows = pd.DataFrame({c: rng.choice(["a", "b", "c", None], 700) for c in S.CODED_PREDICTORS}
                        | {c: rng.choice([0.0, 1.0, 3.0, 1e7, np.nan], 700) for c in S.NUMERIC_PREDICTORS})
    weights = [*rng.normal(size=(40, 17)), *rng.integers(-1, 2, (40, 17)), *(np.full(17, w) for w in (0.0, 1e-60, 1e-9, 1e300, np.inf, np.nan))]
    saved = [models.Model(str(j), tuple(S.PREDICTORS), tuple(map(float, w)), 0.0) for j, w in enumerate(weights)]
    entries = pd.DataFrame([(j, c, v, int(rng.integers(5))) for j in range(len(saved)) for c in S.CODED_PREDICTORS for v in "ab"],
                           columns=["model", "column_name", "value", "code"])
    tables = models._model_tables(saved, entries)
    assert (models._predicted_bad(tables, rows) == (models._margins(tables, rows) > 0).sum(axis=0)).all()


def test_counting_keeps_values_beyond_single_precision():
    # made-up loans and model: incomes too large and a weight too small for single precision
    rows = pd.DataFrame({c: ["a"] * 5 for c in S.CODED_PREDICTORS} | {c: [0.0] * 5 for c in S.NUMERIC_PREDICTORS}
                        | {"annual_inc": [1e45, -1e45, 2e45, 3e45, 0.0]})
    tables = models._model_tables([models.Model("1", ("annual_inc",), (1e-46,), -0.15)],
                                  pd.DataFrame(columns=["model", "column_name", "value", "code"]))
    assert models._predicted_bad(tables, rows).tolist() == [2]


def test_saved_models_are_computed_before_one_task_hands_them_over(spark, small, monkeypatch):
    kept = []
    monkeypatch.setattr(models, "materialize", lambda df, plain=models.materialize: kept.append(df.columns) or plain(df))
    models.confusion_by_model(measures.test_rows(spark, small), read_table(spark, small, "model_artifacts"), read_table(spark, small, "category_codes"))
    assert any("weights" in columns for columns in kept)


def test_persisted_models_score_like_the_stored_ones(spark, small, tmp_path):
    root = str(tmp_path / "store")
    reloaded = jobs.persist_model(spark, small, store_root=root)
    from loanframe.sources.store import ModelStore
    store = ModelStore(spark, root)
    original = read_table(spark, small, "model_artifacts")
    run_id = models.valid_artifacts(original).orderBy("run_id").first().run_id
    test = measures.test_rows(spark, small)
    a = models.score(test, models.load_model(original, run_id),
                     read_table(spark, small, "category_codes"), ["id"]).orderBy("id").collect()
    loaded = store.load_model_rows(location=store.model_location(run_id))
    b = models.score(test, models.Model.from_row(loaded.first()), store.dictionaries(),
                     ["id"]).orderBy("id").collect()
    assert [r.prediction for r in a] == [r.prediction for r in b]
    assert reloaded.where(F.col("run_id") == run_id).count() == len(
        models.load_model(original, run_id).weights) + 1
