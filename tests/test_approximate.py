"""Approximate queries stay within their stated bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from loanframe.operators import cleaning, evaluation
from loanframe.plans import loans, measures, portfolio


def test_distinct_borrowers_within_bound(spark, medium):
    approx = {r.addr_state: r.borrowers
              for r in portfolio.approx_distinct_borrowers(spark, medium).collect()}
    exact = {r.addr_state: r.n for r in loans.raw_loans(spark, medium).groupBy("addr_state")
             .agg(F.countDistinct("member_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for state, n in exact.items():
        assert abs(approx[state] - n) <= (2 if n < 40 else 0.05 * n), (state, n, approx[state])


def test_rate_quantiles_rank_within_one_percent(spark, medium):
    clean = cleaning.clean_loans(loans.raw_loans(spark, medium))
    got = {r.grade: r for r in portfolio.approx_rate_quantiles(spark, medium).collect()}
    rates = {}
    for r in clean.where(F.col("int_rate").isNotNull()).select("grade", "int_rate").collect():
        rates.setdefault(r.grade, []).append(r.int_rate)
    assert got.keys() == rates.keys()
    for grade, values in rates.items():
        values.sort()
        n = len(values)
        assert got[grade].n == n
        for pct, value in ((10, got[grade].p10), (50, got[grade].p50), (90, got[grade].p90)):
            target = math.ceil(pct / 100 * n)
            lo = sum(v < value for v in values) + 1
            hi = sum(v <= value for v in values)
            assert value in values
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (grade, pct, value)


def test_approximate_auc_close_to_exact_on_loans(spark, medium):
    exact = measures.auc_from_scores(spark, medium).collect()[0]
    approx = measures.approx_auc_from_scores(spark, medium).collect()[0]
    assert (exact.positives, exact.negatives) == (approx.positives, approx.negatives)
    assert abs(exact.auc - approx.auc) <= 0.005


def test_approximate_auc_of_shifted_margins(spark):
    for shift in (0, 1000, -1e6):
        scored = spark.range(20_000).select(
            (F.rand(3) < 0.1).cast("int").alias("label"), F.randn(5).alias("m")).select(
            "label", (F.col("m") + F.col("label") + shift).alias("margin"))
        exact, near = (f(scored).first()["auc"] for f in (evaluation.auc_exact, evaluation.auc_approx))
        assert abs(exact - near) < 0.005
