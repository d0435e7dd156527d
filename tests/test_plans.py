"""Physical plans: pushed filters, pruned columns, broadcast lookups, no Python in the hot path."""

from loanframe.plans import loans, measures


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_and_projection_reach_the_scan(spark, small):
    plan = _plan(loans.filter_closed_loans(spark, small))
    assert "PushedFilters: [In(loan_status" in plan
    assert "ReadSchema: struct<id:bigint,loan_status:string>" in plan


def test_clean_loans_is_one_narrow_stage(spark, small):
    plan = _plan(loans.clean_loans_query(spark, small))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dictionary_lookups_need_no_shuffle(spark, small):
    # small columns are inlined map lookups, larger ones broadcast hash joins
    for query in (loans.encode_categories, loans.encoded_loans):
        plan = _plan(query(spark, small))
        assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
        assert "Exchange hashpartitioning" not in plan


def test_single_model_scoring_has_no_python(spark, small):
    plan = _plan(measures.predict(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
