"""Tree families learn the loans at least roughly and see the same rows as the logistic model."""

import pytest

from loanframe.plans import families


def test_families_are_measured_on_the_same_loans(spark, medium):
    found = {r.family: r for r in families.compare_model_families(spark, medium).collect()}
    assert set(found) == {"logistic", "random_forest", "gradient_boosting"}
    assert len({(r.n_train, r.n_test) for r in found.values()}) == 1
    for r in found.values():
        assert r.roc > 0.8 and r.mse == r.mae == pytest.approx(1 - r.acc)
