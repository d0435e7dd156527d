"""Scores of saved models against a scorer written in plain Python, row by row."""

import math
import re
from collections import defaultdict

import pytest

from loanframe import schema as S
from loanframe.plans import applications, jobs, measures
from loanframe.plans.loans import raw_loans
from loanframe.sources.store import ModelStore
from loanframe.sources.tables import read_table


def _number(text):
    text = None if text is None else text.strip(" ")
    return float(text) if text is not None and re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", text) else None


def _features(row):
    """The 17 predictors of a stored loan, text as text."""
    year, first = (_number(row[c][4:8]) if row[c] else None for c in ("issue_d", "earliest_cr_line"))
    tenure = row["emp_length"] or ""
    status = row["verification_status"]
    paid, lent = row["total_pymnt"], row["loan_amnt"]
    years = 0.0 if tenure == "< 1 year" else 10.0 if tenure == "10+ years" else float(tenure[0]) if re.fullmatch("[1-9] years?", tenure) else None
    return {**{c: row[c] for c in ("term", "home_ownership", "purpose", "addr_state", "application_type", "loan_amnt", "annual_inc", "dti", "delinq_2yrs", "total_acc")},
            "verification_status": None if status is None else status.replace("Source Verified", "Verified").strip(" "),
            "emp_length": years, "revol_util": _number((row["revol_util"] or "").replace("%", "")), "int_rate": _number((row["int_rate"] or "").replace("%", "")),
            "credit_length_in_years": None if year is None or first is None else year - first, "issue_year": year,
            "net": None if paid is None else round(paid - lent, 2)}


def _margin(row, model, codes):
    features, total = _features(row), model.intercept
    for name, weight in zip(model.predictors, model.weights):
        value = features[name]
        if name in S.CODED_PREDICTORS:
            value = codes.get((name, value), -1)
        total += weight * (0.0 if value is None or math.isnan(value) else value)
    return total


@pytest.fixture(scope="module")
def production(spark, small):
    _, model = applications.production_model(spark, small)
    codes = {(r.column_name, r.value): r.code for r in read_table(spark, small, "category_codes").where(f"run_id = '{model.run_id}'").collect()}
    return model, codes


@pytest.fixture(scope="module")
def book(spark, small):
    return raw_loans(spark, small).collect()


def test_the_whole_book_is_scored(spark, small, book, production):
    expected = sorted((r.id, r.loan_status or "", round(_margin(r, *production), 6)) for r in book)
    found = applications.score_loan_book(spark, small).collect()
    assert [x[:2] for x in expected] == sorted((r.id, r.loan_status or "") for r in found)
    margins = sorted((r.id, r.loan_status or "", r.margin) for r in found)
    assert all(a[2] == pytest.approx(b[2], abs=1e-5) for a, b in zip(expected, margins))
    assert all(r.prediction == (r.margin > 0) for r in found)


def test_expected_loss_sums_open_loans_once(spark, small, book, production):
    grades, seen = defaultdict(lambda: [0, 0.0, 0.0]), set()
    for r in book:
        if r.loan_status in S.OPEN_STATUSES and r.id not in seen:
            seen.add(r.id)
            left = max(r.loan_amnt - (r.total_pymnt or 0.0), 0.0)
            chance = 1 / (1 + math.exp(-_margin(r, *production)))
            grades[r.grade] = [a + b for a, b in zip(grades[r.grade], (1, left, chance * left))]
    found = {r.grade: [r.open_loans, r.remaining_principal, r.expected_loss] for r in applications.expected_loss_by_grade(spark, small).collect()}
    assert found == {grade: pytest.approx(sums) for grade, sums in grades.items()}


def test_logged_metrics_are_compared_with_those_of_the_current_loans(spark, small):
    tested = [r.asDict() for r in measures.test_rows(spark, small).select("id", "label").collect()]
    loans = {r.id: r for r in raw_loans(spark, small).collect()}
    found = defaultdict(dict)
    for r in measures.run_metric_consistency(spark, small).collect():
        found[r.run_id][r.metric] = r
    run = next(run_id for run_id in sorted(found) if found[run_id]["acc"].recomputed is not None)
    artifact = ModelStore(spark, seed=small).artifacts().where(f"run_id = '{run}'").first()
    codes = {(r.column_name, r.value): r.code for r in read_table(spark, small, "category_codes").where(f"run_id = '{run}'").collect()}
    right = sum((_margin(loans[t["id"]], artifact, codes) > 0) == t["label"] for t in tested) / len(tested)
    assert found[run]["acc"].recomputed == pytest.approx(right) and found[run]["mse"].recomputed == pytest.approx(1 - right)
    logged = found[run]["acc"]
    assert logged.difference == pytest.approx(logged.logged - logged.recomputed)


def test_retraining_reports_the_promotion_it_makes(spark, small, tmp_path):
    root = str(tmp_path / "store")
    row = jobs.train_evaluate_promote(spark, small, "31000000000017", root).first()
    store = ModelStore(spark, root, seed=small)
    assert store.runs().where(f"run_id = '{row.trained_run_id}'").first().metrics["roc"] == pytest.approx(row.trained_test_roc)
    versions = {(r.version, r.run_id) for r in store.versions().where(f"name = '{row.model_name}'").collect()}
    assert row.promoted and row.candidate_roc >= row.trained_test_roc and (row.new_version, row.best_run_id) in versions
