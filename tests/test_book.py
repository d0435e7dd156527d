"""Loan book queries on small books with results worked out by hand."""

import datetime as dt

from loanframe import schema as S
from loanframe.operators import book


def loans(spark, rows):
    """Raw loans from dicts; columns not given are null."""
    return spark.createDataFrame([tuple(row.get(f.name) for f in S.RAW_LOANS_SCHEMA.fields) for row in rows], S.RAW_LOANS_SCHEMA)


def test_applicants_get_their_own_loans_once(spark):
    raw = loans(spark, [
        dict(id=1, member_id=7, loan_status="Charged Off", loan_amnt=100.0, total_pymnt=10.0),
        dict(id=1, member_id=7, loan_status="Charged Off", loan_amnt=100.0, total_pymnt=10.0),  # delivered twice
        dict(id=2, member_id=7, loan_status="Current", loan_amnt=100.0, total_pymnt=30.0),
        dict(id=3, member_id=7, loan_status="In Grace Period", loan_amnt=50.0, total_pymnt=60.0),  # paid more than lent
        dict(id=4, member_id=7, loan_status="Current", loan_amnt=20.0, total_pymnt=float("nan")),
        dict(id=5, member_id=7, loan_status="current", loan_amnt=1000.0),  # not a known status
        dict(id=6, member_id=None, loan_status="Current", loan_amnt=1000.0)])
    apps = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, None)], "app_id long, member_id long")
    found = {r.app_id: tuple(r)[1:] for r in book.applicant_history(apps, raw).collect()}
    assert found == {1: (7, 5, 1, 3, 90.0), 2: (7, 5, 1, 3, 90.0), 3: (8, 0, 0, 0, 0.0), 4: (None, 0, 0, 0, 0.0)}


def test_months_without_events_carry_the_open_loans_on(spark):
    raw = loans(spark, [
        dict(id=1, issue_d="Nov-2011", last_pymnt_d="Feb-2012", loan_status="Fully Paid", loan_amnt=10.0),
        dict(id=1, issue_d="Nov-2011", last_pymnt_d="Feb-2012", loan_status="Fully Paid", loan_amnt=10.0),
        dict(id=2, issue_d="Dec-2011", last_pymnt_d="Dec-2011", loan_status="Default", loan_amnt=5.0),
        dict(id=3, issue_d="Feb-2012", last_pymnt_d=None, loan_status="Current", loan_amnt=7.0),
        dict(id=4, issue_d="Feb-2012", last_pymnt_d="Jan-2012", loan_status="Default", loan_amnt=1.0),  # ends before it begins
        dict(id=5, issue_d="Feb-2012", last_pymnt_d=None, loan_status="Charged Off", loan_amnt=1.0),  # no month of its end
        dict(id=6, issue_d="Feb-12", last_pymnt_d=None, loan_status="Current", loan_amnt=1.0),
        dict(id=7, issue_d="Jan-2001", last_pymnt_d=None, loan_status="Issued", loan_amnt=1.0)])
    found = [tuple(r) for r in book.open_by_month(raw).orderBy("month").collect()]
    assert found == [(dt.date(2011, 11, 1), 1, 0, 1, 10.0), (dt.date(2011, 12, 1), 1, 1, 1, 10.0),
                     (dt.date(2012, 1, 1), 0, 0, 1, 10.0), (dt.date(2012, 2, 1), 1, 1, 1, 7.0)]
    assert book.open_by_month(raw.limit(0)).count() == 0


def test_instalments_fall_due_until_the_term_ends(spark):
    raw = loans(spark, [
        dict(id=1, issue_d="Nov-2011", term=" 3 months", loan_status="Current", installment=10.0),  # due until February
        dict(id=2, issue_d="Dec-2011", term="4 months", loan_status="In Grace Period", installment=5.0),  # until April
        dict(id=2, issue_d="Dec-2011", term="4 months", loan_status="In Grace Period", installment=5.0),
        dict(id=3, issue_d="Jan-2011", term="2 months", loan_status="Current", installment=99.0),  # past its term
        dict(id=4, issue_d="Dec-2011", term=None, loan_status="Current", installment=99.0),
        dict(id=5, issue_d="Dec-2010", last_pymnt_d="Jan-2012", term="36 months", loan_status="Fully Paid", installment=99.0)])  # the last month
    found = [tuple(r) for r in book.payments_due(raw).orderBy("month").collect()]
    assert found == [(dt.date(2012, 2, 1), 2, 15.0), (dt.date(2012, 3, 1), 1, 5.0), (dt.date(2012, 4, 1), 1, 5.0)]
    assert book.payments_due(raw.limit(0)).count() == 0


def test_cube_tells_missing_values_from_totals(spark):
    raw = loans(spark, [
        dict(id=1, member_id=7, issue_d="Nov-2011", grade="A", addr_state="CA", loan_amnt=10.0, loan_status="Default"),
        dict(id=2, member_id=7, issue_d=None, grade="A", addr_state="ca", loan_amnt=20.0, loan_status="Fully Paid"),
        dict(id=2, member_id=7, issue_d=None, grade="A", addr_state="ca", loan_amnt=20.0, loan_status="Fully Paid"),
        dict(id=3, member_id=None, issue_d="Nov-2011", grade="A", addr_state="CA", loan_amnt=40.0, loan_status="Current")])
    found = {tuple(r)[:6]: tuple(r)[6:] for r in book.portfolio_totals(raw).collect()}
    assert found[True, True, True, None, None, None] == (3, 1, 70.0, 2, 0.5)
    assert found[False, True, True, None, None, None] == (1, 1, 20.0, 1, 0.0)
    assert found[False, False, False, 2011.0, "A", "CA"] == (2, 1, 50.0, 1, 1.0)
    assert sum(v[0] for k, v in found.items() if k[:3] == (True, True, False)) == 3
    assert len(found) == 2 * (1 + 1 + 1) + 2 + 1 + 1 + 2 + 2


def test_changes_between_deliveries(spark):
    def at(minute):
        return dt.datetime(2019, 1, 1, 0, minute)

    rows = [(1, at(5), "b", 1.0, None), (1, at(1), "a", 1.0, None), (1, at(9), "a", None, None), (1, at(9), "a", None, None),
            (2, at(1), "a", 1.0, None), (2, at(2), "a", 1.0, None), (3, at(1), "a", 1.0, None)]
    frame = spark.createDataFrame(rows, "app_id long, received_at timestamp, grade string, dti double, channel string")
    found = {(r.app_id, r.received_at, r.column_name): (r.previous_received_at, r.old_value, r.new_value) for r in book.redelivered_changes(frame).collect()}
    assert found == {(1, at(5), "grade"): (at(1), "a", "b"), (1, at(9), "grade"): (at(5), "b", "a"), (1, at(9), "dti"): (at(5), "1.0", None)}


def test_borrowers_count_once_in_every_total_without_copying_loans_per_level(spark):
    totals = book.portfolio_totals(loans(spark, [
        dict(id=1, member_id=7, issue_d="Jan-2015", grade="A", addr_state="CA", loan_amnt=10.0, loan_status="Default"),
        dict(id=2, member_id=7, issue_d="Feb-2015", grade="A", addr_state="NY", loan_amnt=20.0, loan_status="Fully Paid"),
        dict(id=3, member_id=7, issue_d="Jan-2016", grade=None, addr_state="CA", loan_amnt=30.0, loan_status="Current"),
        dict(id=4, issue_d="Jan-2016", grade="A", addr_state="CA", loan_amnt=40.0, loan_status="Current"),
        dict(id=5, member_id=8, issue_d="Jan-2016", grade="A", addr_state="CA", loan_amnt=50.0, loan_status="Current")]))
    found = {tuple("all" if r[f"all_{many}"] else r[one] for many, one in (("years", "issue_year"), ("grades", "grade"), ("states", "addr_state"))):
             (r.loans, r.borrowers, r.total_loan_amnt, r.bad_rate) for r in totals.collect()}
    assert found["all", "all", "all"] == (5, 2, 150.0, 0.5)
    assert found[2015.0, "all", "all"] == (2, 1, 30.0, 0.5)
    assert found["all", None, "all"] == (1, 1, 30.0, None)
    assert found["all", "A", "CA"] == (3, 2, 100.0, 1.0)
    assert found[2016.0, "A", "CA"] == (2, 1, 90.0, None)
    expanded = [line for line in totals._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert expanded and not any("member_id" in line for line in expanded)
