"""Loan book streams over a few files written one after another."""

import datetime as dt

from loanframe import schema as S
from loanframe.streaming import book


def _deliver(spark, folder, rows):
    """One file of deliveries: (id, delivery, status, paid)."""
    columns = [f.name for f in book.DELIVERIES_SCHEMA.fields]
    data = [dict(id=i, delivery=d, loan_status=status, loan_amnt=100.0, total_pymnt=paid) for i, d, status, paid in rows]
    spark.createDataFrame([tuple(row.get(c) for c in columns) for row in data], book.DELIVERIES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_newer_deliveries_replace_rows_in_any_order(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / name) for name in ("source", "table", "checkpoint"))

    def run():
        book.stream_current_loans(spark, source, table, checkpoint, buckets=2, files_per_batch=1)
        return {r.id: (r.loan_status, r.net) for r in book.current_loans(spark, table).collect()}

    _deliver(spark, source, [(1, 1, "Current", 0.0), (2, 2, "Fully Paid", 110.0), (3, 1, "Current", 0.0)])
    assert run() == {1: ("Current", -100.0), 2: ("Fully Paid", 10.0), 3: ("Current", -100.0)}
    _deliver(spark, source, [(1, 2, "Default", None), (2, 1, "Current", 0.0), (1, 2, "Default", None)])
    _deliver(spark, source, [(4, 1, "Current", 0.0)])
    after = {1: ("Default", None), 2: ("Fully Paid", 10.0), 3: ("Current", -100.0), 4: ("Current", -100.0)}
    assert run() == after and run() == after
    assert book.current_loans(spark, table).count() == 4


def test_applications_meet_the_loans_that_follow(spark, tmp_path):
    apps, loans, output, checkpoint = (str(tmp_path / name) for name in ("apps", "loans", "output", "checkpoint"))
    names = [f.name for f in S.APPLICATIONS_SCHEMA.fields]

    def run(new_apps, new_loans):
        rows = [tuple({"app_id": a, "member_id": m, "received_at": at}.get(name) for name in names) for a, m, at in new_apps]
        spark.createDataFrame(rows, S.APPLICATIONS_SCHEMA).write.mode("append").parquet(apps)
        spark.createDataFrame(new_loans, book.ISSUED_SCHEMA).write.mode("append").parquet(loans)
        book.stream_matched_loans(spark, apps, loans, output, checkpoint)

    day = dt.datetime
    run([(1, 7, day(2019, 1, 31, 23)), (2, 8, day(2019, 2, 1)), (3, None, day(2019, 2, 2))], [(10, 7, day(2018, 12, 1)), (11, 7, day(2019, 1, 1))])
    run([(1, 7, day(2019, 2, 3))], [(12, 7, day(2019, 3, 1)), (13, 7, day(2019, 4, 1)), (14, 8, day(2019, 5, 1))])
    for _ in range(2):  # later rows close the months
        run([(None, None, day(2021, 1, 1))], [(None, -1, day(2021, 1, 1))])
    found = {(r.app_id, r.loan_id): r.issue_month for r in book.matched_loans(spark, output).collect()}
    assert found == {(1, 11): dt.date(2019, 1, 1), (1, 12): dt.date(2019, 3, 1), (2, None): None, (3, None): None}


def test_closed_months_are_reported_at_once_and_forgotten(spark, tmp_path):
    # made-up rows: borrower 7 takes a loan, 8 doesn't; the last rows close their months
    apps, loans, output, checkpoint = (str(tmp_path / name) for name in ("apps", "loans", "output", "checkpoint"))
    names = [f.name for f in S.APPLICATIONS_SCHEMA.fields]
    day = dt.datetime
    for new_apps, new_loans in (([(1, 7, day(2019, 1, 5)), (2, 8, day(2019, 1, 6))], [(10, 7, day(2019, 2, 1)), (11, None, day(2019, 2, 1))]),
                                ([(3, 9, day(2021, 1, 1))], [(12, 9, day(2021, 1, 1))])):
        rows = [tuple({"app_id": a, "member_id": m, "received_at": at}.get(name) for name in names) for a, m, at in new_apps]
        spark.createDataFrame(rows, S.APPLICATIONS_SCHEMA).write.mode("append").parquet(apps)
        spark.createDataFrame(new_loans, book.ISSUED_SCHEMA).write.mode("append").parquet(loans)
        book.stream_matched_loans(spark, apps, loans, output, checkpoint)
    written = sorted((r.app_id, r.loan_id or 0) for r in spark.read.parquet(output).collect())
    assert written == [(1, 10), (2, 0), (3, 12)]
    last = spark.read.parquet(f"{checkpoint}/open-rows").where("batch_id = 1")
    assert sorted(r.id for r in last.collect()) == [3, 12]
