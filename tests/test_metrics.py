"""Metric formulas, exact margin AUC against brute force, approximate AUC bound."""

import itertools
import math
import random

import pytest

from loanframe.operators import evaluation


def test_metric_report_example(spark):
    # tp 3, fn 1, fp 2, tn 4
    rows = [(1, 1)] * 3 + [(1, 0)] * 1 + [(0, 1)] * 2 + [(0, 0)] * 4
    df = spark.createDataFrame(rows, "label int, prediction int")
    r = evaluation.metric_report(df).collect()[0]
    assert (r.tp, r.fp, r.tn, r.fn, r.rows) == (3, 2, 4, 1, 10)
    assert r.acc == pytest.approx(0.7)
    assert r.roc == pytest.approx(0.708333, abs=1e-6)
    assert r.mse == pytest.approx(0.3) and r.mae == pytest.approx(0.3)
    assert r.r2 == pytest.approx(-0.25)


def test_metrics_null_rules(spark):
    one_class = spark.createDataFrame([(1, 1), (1, 0)], "label int, prediction int")
    r = evaluation.metric_report(one_class).collect()[0]
    assert r.roc is None and r.r2 is None and r.acc == 0.5
    empty = spark.createDataFrame([], "label int, prediction int")
    r = evaluation.metric_report(empty).collect()[0]
    assert r.rows == 0 and r.acc is None and r.roc is None and r.mse is None


def _brute_auc(rows):
    pos = [m for m, y in rows if y == 1]
    neg = [m for m, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_auc_matches_brute_force_with_ties(spark, seed):
    rng = random.Random(seed)
    rows = [(float(rng.choice(range(-20, 20))) / 4, rng.random() < 0.3) for _ in range(400)]
    rows = [(m, int(y)) for m, y in rows]
    df = spark.createDataFrame(rows, "margin double, label int").repartition(5)
    got = evaluation.auc_exact(df, buckets=4).collect()[0]
    assert got.positives == sum(y for _, y in rows)
    assert got.auc == pytest.approx(_brute_auc(rows), abs=1e-12)


def test_auc_is_invariant_under_increasing_maps(spark):
    rng = random.Random(9)
    rows = [(rng.gauss(0, 2), int(rng.random() < 0.4)) for _ in range(300)]
    df = spark.createDataFrame(rows, "margin double, label int")
    a = evaluation.auc_exact(df).collect()[0].auc
    b = evaluation.auc_exact(df.selectExpr("1 / (1 + exp(-margin)) AS margin", "label")).collect()[0].auc
    assert a == pytest.approx(b, abs=1e-12)


def test_approximate_auc_within_bound(spark):
    rng = random.Random(4)
    rows = [(rng.gauss(0.5 * y, 1.0), y) for y in (int(rng.random() < 0.3) for _ in range(3000))]
    df = spark.createDataFrame(rows, "margin double, label int")
    exact = evaluation.auc_exact(df).collect()[0].auc
    approx = evaluation.auc_approx(df).collect()[0].auc
    assert abs(exact - approx) <= 0.005


def test_auc_null_without_both_classes(spark):
    df = spark.createDataFrame([(0.1, 1), (0.2, 1)], "margin double, label int")
    r = evaluation.auc_exact(df).collect()[0]
    assert (r.positives, r.negatives, r.auc) == (2, 0, None)


def test_calibration_bands(spark):
    df = spark.createDataFrame([(100.0, 1), (-100.0, 0), (0.0, 1)], "margin double, label int")
    got = {r.band: r.rows for r in evaluation.calibration_bands(df).collect()}
    assert got == {9: 1, 0: 1, 5: 1}


def test_auc_per_group_counts_pairs_within_the_group(spark):
    rows = [("a", 0.1, 0), ("a", 0.3, 1), ("a", 0.3, 0), ("b", 0.9, 0), ("b", 0.2, 1), ("c", 1.0, 1)]
    df = spark.createDataFrame(rows, "grade string, margin double, label int")
    found = {r.grade: r.auc for r in evaluation.auc_exact(df, buckets=3, keys=["grade"]).collect()}
    assert found == {"a": 0.75, "b": 0.0, "c": None}


def test_approval_takes_the_safest_loans_first(spark):
    rows = [(4, 3.0, 1, -50.0), (1, 1.0, 0, 10.0), (3, 2.0, 1, None), (2, 1.0, 0, 5.0)]
    df = spark.createDataFrame(rows, "id long, margin double, label int, net double")
    found = {r.approval_pct: tuple(r)[1:] for r in evaluation.approval_curve(df).collect()}
    assert len(found) == 100
    assert found[1] == found[25] == (1, 1.0, 0.0, 10.0) and found[26] == found[50] == (2, 1.0, 0.0, 15.0)
    assert found[51] == (3, 2.0, pytest.approx(1 / 3), 15.0) and found[100] == (4, 3.0, 0.5, -35.0)
    assert evaluation.approval_curve(df.limit(0)).count() == 0


def test_information_value_of_texts_and_numbers(spark):
    # ten equal shares of the numbers 0 to 19; the missing one is a bin of its own
    rows = [("x" if k < 10 else "y", float(k), int(k >= 10)) for k in range(20)] + [(None, float("nan"), 0)]
    df = spark.createDataFrame(rows, "word string, number double, label int")
    found = {r.predictor: r for r in evaluation.information_values(df, ["word"], ["number"]).collect()}

    def iv(bins):
        return sum((max(g / 11, 1e-4) - max(b / 10, 1e-4)) * math.log(max(g / 11, 1e-4) / max(b / 10, 1e-4)) for g, b in bins)

    assert (found["word"].bins, found["word"].iv) == (3, pytest.approx(iv([(10, 0), (0, 10), (1, 0)])))
    assert (found["number"].bins, found["number"].iv) == (11, pytest.approx(iv([(2, 0)] * 5 + [(0, 2)] * 5 + [(1, 0)])))
    assert {r.iv for r in evaluation.information_values(df.where("label = 0"), ["word"], ["number"]).collect()} == {None}
