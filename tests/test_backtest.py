"""The yearly backtest against models fitted with NumPy and measured pair by pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanframe.functions.parsing import month_index
from loanframe.operators import encoding
from loanframe.plans import backtest, loans
from tests.test_models import _newton


def test_years_need_good_and_bad_loans_before_them():
    counts = [(2012, 7, 7), (2010, 5, 0), (2011, 3, 3), (2013, 1, 0)]
    assert backtest.trainable_years(counts) == {2012: 8, 2013: 15}
    assert backtest.trainable_years([(2010, 5, 0), (2011, 5, 0)]) == {}


def test_each_year_is_predicted_from_the_years_before(spark, medium):
    clean = loans.clean_loans(spark, medium)
    feats = encoding.select_features(clean, encoding.fit_categories(clean), keep=["issue_d"])
    rows = feats.where(month_index("issue_d").isNotNull()).withColumn("year", F.substring("issue_d", 5, 4).cast("int")).toPandas()
    found = {r.test_year: r for r in backtest.backtest_by_year(spark, medium).collect()}
    assert set(found) == set(sorted(rows["year"].unique())[1:])
    for year, got in found.items():
        train, test = rows[rows["year"] < year], rows[rows["year"] == year]
        w, _ = _newton(train[backtest.KNOWN_AT_ISSUE].to_numpy(float), train["label"].to_numpy(float))
        margins = w[0] + test[backtest.KNOWN_AT_ISSUE].to_numpy(float) @ w[1:]
        bad, good = margins[test["label"] == 1], margins[test["label"] == 0]
        wins = np.mean((bad[:, None] > good) + 0.5 * (bad[:, None] == good))
        assert (got.n_train, got.n_test) == (len(train), len(test))
        assert got.bad_rate == pytest.approx(test["label"].mean())
        assert got.mean_probability == pytest.approx(np.mean(1 / (1 + np.exp(-margins))), rel=0.005)
        assert got.auc == pytest.approx(wins, rel=0.005)
