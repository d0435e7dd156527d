"""Decisions of saved models on small tables with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanframe.operators import models, registry

ROW = {"term": None, "home_ownership": "OWN", "purpose": None, "addr_state": "CA", "verification_status": None, "application_type": None,
       "loan_amnt": 0.0, "emp_length": 0.0, "annual_inc": 0.0, "dti": 0.0, "delinq_2yrs": 0.0, "revol_util": 0.0, "total_acc": 0.0,
       "credit_length_in_years": 0.0, "int_rate": 0.0, "net": 0.0, "issue_year": 0.0}
SCHEMA = ", ".join(f"{name} {'string' if isinstance(value, str) or value is None else 'double'}" for name, value in ROW.items())


@pytest.fixture(scope="module")
def saved(spark):
    """Three models, one with a weight missing, and dictionaries of the first two."""
    artifacts = spark.createDataFrame([
        ("a", ["dti", "addr_state"], [1.0, 10.0], -5.0), ("b", ["dti", "dti", "addr_state"], [1.0, 1.0, -1.0], -5.0), ("c", ["dti"], [], 0.0)],
        "run_id string, predictors array<string>, weights array<double>, intercept double")
    codes = spark.createDataFrame([("a", "addr_state", "CA", 0), ("a", "addr_state", "NY", 1), ("b", "addr_state", "NY", 0)],
                                  "run_id string, column_name string, value string, code int")
    return artifacts, codes


@pytest.fixture(scope="module")
def rows(spark):
    data = [(1, "a", 6.0, "CA"), (2, "b", 6.0, "CA"), (3, "a", 6.0, None), (4, "c", 6.0, "CA"), (5, None, 6.0, "CA"), (6, "b", 2.0, "NY"), (7, "a", None, "NY")]
    return spark.createDataFrame([(k, run, *({**ROW, "dti": dti, "addr_state": state}.values())) for k, run, dti, state in data], f"id long, run_id string, {SCHEMA}")


def test_each_row_is_scored_by_its_own_model(rows, saved):
    found = {r.id: (r.margin, r.prediction) for r in models.score_by_run(rows, *saved, ["id"]).collect()}
    assert found == {1: (1.0, 1), 2: (8.0, 1), 3: (-9.0, 0), 4: (None, None), 5: (None, None), 6: (-1.0, 0), 7: (5.0, 1)}


@pytest.mark.parametrize("entries,per_pass", [(1_000_000, 2000), (1_000_000, 2), (0, 2)])
def test_reversed_verdicts_count_each_direction(spark, rows, saved, monkeypatch, entries, per_pass):
    monkeypatch.setattr(models, "ENTRIES_PER_PASS", entries)
    # margins under a: 1, 1, -9, 1, 1, 7, 5 and under b: 8, 8, 8, 8, 8, -1, -5
    pairs = spark.createDataFrame([("a", "b"), ("b", "a"), ("a", "a"), ("c", "a")], "run_id string, old_run_id string")
    found = {(r.run_id, r.old_run_id): tuple(r)[2:] for r in models.reversed_verdicts(rows, pairs, *saved, models_per_pass=per_pass).collect()}
    assert found == {("a", "b"): (7, 2, 1), ("b", "a"): (7, 1, 2), ("a", "a"): (7, 0, 0)}
    empty = models.reversed_verdicts(rows.limit(0), pairs, *saved).collect()
    assert {tuple(r)[2:] for r in empty} == {(0, 0, 0)} and len(empty) == 3


def test_large_dictionaries_give_the_same_counts(spark, rows, saved, monkeypatch):
    labelled = rows.withColumn("label", F.lit(1))
    held = {tuple(r) for r in models.confusion_by_model(labelled, *saved).collect()}
    monkeypatch.setattr(models, "ENTRIES_PER_PASS", 0)
    assert {tuple(r) for r in models.confusion_by_model(labelled, *saved).collect()} == held == {("a", 6, 0, 0, 1), ("b", 5, 0, 0, 2)}


def test_the_version_in_force_never_falls(spark):
    def at(day):
        return dt.datetime(2019, 1, day)

    versions = spark.createDataFrame([
        ("m", 1, "r1", "Production", at(2)), ("m", 3, "r3", "Production", at(4)), ("m", 2, "r2", "Production", at(6)),  # late: 3 is in force
        ("m", 4, "r4", "Staging", at(7)), ("m", 5, "r5", "Production", at(8)), ("n", 9, "r9", "Production", at(1))],
        "name string, version long, run_id string, stage string, created_at timestamp")
    apps = spark.createDataFrame([(day, at(day)) for day in range(1, 11)] + [(11, None)], "app_id long, received_at timestamp")
    found = {r.app_id: (r.version, r.run_id) for r in registry.in_force(apps, registry.production_history(versions, "m"), "received_at").collect()}
    none, first, third, fifth = (None, None), (1, "r1"), (3, "r3"), (5, "r5")
    assert found == {1: none, 2: first, 3: first, 4: third, 5: third, 6: third, 7: third, 8: fifth, 9: fifth, 10: fifth, 11: none}
    unknown = registry.in_force(apps, registry.production_history(versions, "x"), "received_at")
    assert {(r.version, r.run_id) for r in unknown.collect()} == {none}


def test_reasons_are_the_highest_contributions_above_the_mean(rows, saved):
    codes = saved[1]
    model = models.Model("a", ("dti", "addr_state", "net", "dti", "int_rate"), (1.0, 3.0, 50.0, 1.0, 0.0), 0.0)
    usual = rows.where("id in (2, 7)")  # dti 6 and none, so 3 on average; codes 0 and 1
    found = {(r.id, r.rank): (r.predictor, r.contribution) for r in models.risk_reasons(rows, usual, model, codes, "id").collect()}
    # margins: 12, 12, 9, 12, 12, 7 and 3; predictors at or below the mean are no reasons
    assert found == {**{(k, 1): ("dti", 6.0) for k in (1, 2, 3, 4, 5)}, (6, 1): ("addr_state", 1.5), (7, 1): ("addr_state", 1.5)}
    assert models.risk_reasons(rows, usual.limit(0), model, codes, "id", top=1).where("id = 6").first().contribution == 4.0
