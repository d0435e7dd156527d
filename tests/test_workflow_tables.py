"""Workflow queries over small delivered tables, with every value worked out by hand."""

import datetime as dt
import hashlib

import pytest

from loanframe import schema as S
from loanframe.plans import loans, registry
from loanframe.sources.tables import SchemaMismatch

LOANS = [
    dict(id=1, loan_status="Fully Paid", int_rate="10.5%", revol_util=None, issue_d="Dec-2011", earliest_cr_line="Jan-2001", emp_length="10+ years",
         verification_status="Source Verified", total_pymnt=120.0, loan_amnt=100.0, grade="B", annual_inc=50.0, dti=float("nan"), addr_state="NY",
         term=" 36 months", home_ownership="RENT", purpose="car", application_type="INDIVIDUAL", delinq_2yrs=None, total_acc=4.0),
    dict(id=3, loan_status="Default", int_rate="7%", revol_util="50%", issue_d="Jan-2012", earliest_cr_line="Feb-2010", emp_length="n/a",
         verification_status=None, total_pymnt=None, loan_amnt=30.0, grade="A", annual_inc=10.0, dti=2.0, addr_state="CA",
         term=" 60 months", home_ownership="OWN", purpose="car", application_type="JOINT", delinq_2yrs=1.0, total_acc=1.0),
    dict(id=5, loan_status="Current", loan_amnt=1.0, grade="C")]
FEATURES = {
    1: [0, 1, 0, 1, 0, 0, 100.0, 10.0, 50.0, 0.0, 0.0, 0.0, 4.0, 10.0, 10.5, 20.0, 2011.0, 0],
    3: [1, 0, 0, 0, -1, 1, 30.0, 0.0, 10.0, 2.0, 1.0, 50.0, 1.0, 2.0, 7.0, 0.0, 2012.0, 1]}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [tuple(row.get(f.name) for f in S.RAW_LOANS_SCHEMA.fields) for row in LOANS]
    spark.createDataFrame(rows, S.RAW_LOANS_SCHEMA).write.parquet(f"{root}/raw_loans.parquet")
    early, late = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    runs = [("r2", "e1", "Training", "FINISHED", late, late, "x", {"candidate": "true"}, {"roc": 0.9, "acc": 0.8}),
            ("r1", "e1", None, "FAILED", late, None, "x", {}, None),
            ("r3", "e1", "Training", "FINISHED", early, late, "x", {}, {"roc": 0.99}),
            ("r4", "e2", "Training", "RUNNING", early, None, "x", {"candidate": "TRUE"}, {})]
    spark.createDataFrame(runs, S.RUNS_SCHEMA).write.parquet(f"{root}/model_runs.parquet")
    artifacts = [("r2", late, ["dti"], [1.0], 0.0), ("r4", late, ["dti"], [1.0], 0.0)]
    spark.createDataFrame(artifacts, S.ARTIFACTS_SCHEMA).write.parquet(f"{root}/model_artifacts.parquet")
    experiments = [(e, e, "m", "dev", "active", early) for e in ("e1", "e2")]
    spark.createDataFrame(experiments, S.EXPERIMENTS_SCHEMA).write.parquet(f"{root}/experiments.parquet")
    return root


def test_selected_columns_are_as_stored(spark, folder):
    found = {r.id: r for r in loans.select_columns(spark, folder).collect()}
    assert loans.select_columns(spark, folder).columns == ["id", *S.USED_COLUMNS]
    assert (found[1].int_rate, found[1].term, found[3].total_pymnt, found[5].loan_status) == ("10.5%", " 36 months", None, "Current")


def test_features_are_coded_parsed_and_filled(spark, folder):
    frame = loans.select_features(spark, folder)
    assert frame.columns == ["id", *S.PREDICTORS, "label"]
    assert {r.id: list(r)[1:] for r in frame.collect()} == FEATURES


def test_prepared_rows_carry_a_test_flag_that_depends_on_the_id_only(spark, folder):
    flags = {k: hashlib.md5(f"42:{k}".encode()).hexdigest() < "4ccccccd" for k in FEATURES}
    found = {r.id: r.asDict() for r in loans.prepare_datasets(spark, folder).collect()}
    assert {k: [row[c] for c in [*S.PREDICTORS, "label"]] for k, row in found.items()} == FEATURES
    assert {k: row["is_test"] for k, row in found.items()} == flags


def test_encoded_loans_are_numbers_only(spark, folder):
    first, second = (r.asDict() for r in loans.encoded_loans(spark, folder).orderBy("loan_amnt", ascending=False).collect())
    names = ["loan_status", "bad_loan", "issue_d", "earliest_cr_line", "grade", "verification_status", "net", "revol_util", "dti"]
    assert [first[c] for c in names] == [1, 0, 0, 1, 1, 0, 20.0, 0.0, 0.0]
    assert [second[c] for c in names] == [0, 1, 1, 0, 0, -1, 0.0, 50.0, 2.0]


def test_runs_of_one_experiment_are_flat(spark, folder):
    found = {r.run_id: r for r in registry.scan_runs(spark, folder).collect()}
    assert set(found) == {"r1", "r2", "r3"}
    assert (found["r2"].candidate, found["r2"].roc, found["r2"].acc, found["r2"].mse) == ("true", 0.9, 0.8, None)
    assert (found["r1"].candidate, found["r1"].roc, found["r1"].status) == (None, None, "FAILED")


def test_latest_run_is_the_last_started_whatever_its_score(spark, folder):
    assert {r.experiment_id: r.run_id for r in registry.latest_run(spark, folder).collect()} == {"e1": "r1", "e2": "r4"}


def test_reading_a_book_without_a_declared_column_fails(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/raw_loans.parquet").drop("dti").write.parquet(str(tmp_path / "raw_loans.parquet"))
    with pytest.raises(SchemaMismatch, match="'dti' is missing"):
        loans.scan_raw_loans(spark, str(tmp_path))
