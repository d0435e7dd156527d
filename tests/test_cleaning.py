"""Parsing and cleaning rules on small rows built here, odd values included."""

import math

from pyspark.sql import functions as F

from loanframe import schema as S
from loanframe.functions import parsing as P
from loanframe.operators import cleaning, encoding


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_parse_percent(spark):
    got = _one_col(spark, [" 13.49%", "7", "150.5%", "", None, "12.5%%", "abc%", "1d"],
                   P.parse_percent)
    assert got == [13.49, 7.0, 150.5, None, None, 12.5, None, None]


def test_extract_year(spark):
    got = _one_col(spark, ["Dec-2011", "Dec-11", "2011-12-01", "Dec", None, "Jan-1985"],
                   P.extract_year)
    assert got == [2011.0, 11.0, None, None, None, 1985.0]


def test_parse_emp_length(spark):
    got = _one_col(spark, ["< 1 year", "1 year", "2 years", "9 years", "10+ years", "n/a",
                           None, "5+ years", " 3 years"], P.parse_emp_length)
    assert got == [0.0, 1.0, 2.0, 9.0, 10.0, None, None, None, None]


def test_merge_category(spark):
    got = _one_col(spark, [" Source Verified ", "Not Verified", None, "source verified",
                           "Verified"], P.merge_category)
    assert got == ["Verified", "Not Verified", None, "source verified", "Verified"]


def test_net_return_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(5861.071, 5000.0), (999.875, 1000.0), (None, 1000.0)],
                               "t double, a double")
    got = [r[0] for r in df.select(P.net_return("t", "a")).collect()]
    assert got == [861.07, -0.13, None]


def _raw(spark, rows):
    """Raw loan rows with the declared schema; unspecified columns are null."""
    names = [f.name for f in S.RAW_LOANS_SCHEMA.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, S.RAW_LOANS_SCHEMA)


def test_status_filter_and_label(spark):
    # made-up loans covering exact, re-cased, padded and missing statuses
    raw = _raw(spark, [
        {"id": 1, "loan_status": "Fully Paid"}, {"id": 2, "loan_status": "Default"},
        {"id": 3, "loan_status": "Charged Off"}, {"id": 4, "loan_status": "fully paid"},
        {"id": 5, "loan_status": None}, {"id": 6, "loan_status": "Fully Paid "},
        {"id": 6, "loan_status": "Fully Paid "}, {"id": 7, "loan_status": "Charged Off"},
        {"id": 7, "loan_status": "Charged Off"}])
    got = sorted((r.id, r.bad_loan) for r in cleaning.clean_loans(raw).collect())
    assert got == [(1, "false"), (2, "true"), (3, "true"), (7, "true"), (7, "true")]


def test_clean_columns_and_credit_length(spark):
    raw = _raw(spark, [{"id": 1, "loan_status": "Fully Paid", "issue_d": "Dec-2000",
                        "earliest_cr_line": "Jan-2003", "total_pymnt": 10.0, "loan_amnt": 5.0},
                       {"id": 2, "loan_status": "Default", "issue_d": "Dec-2011",
                        "earliest_cr_line": None}])
    clean = cleaning.clean_loans(raw)
    assert clean.columns == S.CLEAN_COLUMNS
    got = {r.id: (r.credit_length_in_years, r.net) for r in clean.collect()}
    assert got == {1: (-3.0, 5.0), 2: (None, None)}


def test_limit_counts_copies_and_applies_before_filter(spark):
    raw = _raw(spark, [{"id": i, "loan_status": "Current" if i == 2 else "Fully Paid"}
                       for i in [5, 1, 2, 2, 9, 3]])
    assert cleaning.clean_loans(raw, None).count() == 4
    assert cleaning.clean_loans(raw, 0).count() == 4
    assert sorted(r.id for r in cleaning.clean_loans(raw, 3).collect()) == [1]


def test_dictionary_codes_are_byte_ordered_and_dense(spark):
    df = spark.createDataFrame([("b",), ("B",), (None,), ("a",), ("",), ("b",), ("é",)],
                               "term string")
    dictionary = encoding.fit_categories(df, ["term"])
    codes = {r.value: r.code for r in dictionary.collect()}
    assert codes == {"": 0, "B": 1, "a": 2, "b": 3, "é": 4}
    coded = encoding.encode(df, dictionary, ["term"])
    assert [r.term for r in coded.collect()] == [3, 1, -1, 2, 0, 3, 4]


def test_fill_missing_turns_null_and_nan_into_zero(spark):
    df = spark.createDataFrame([(1.5,), (None,), (float("nan"),)], "x double")
    got = [r.x for r in encoding.fill_missing(df, ["x"]).collect()]
    assert got == [1.5, 0.0, 0.0]
    assert not any(math.isnan(v) for v in got)


def test_utc_buckets_ignore_the_session_time_zone(spark):
    import datetime as dt

    from loanframe.functions.timeutil import utc_date, utc_hour
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.sql("SELECT TIMESTAMP '2019-01-01 23:45:00 UTC' AS t")
        r = df.select(utc_date("t").alias("d"), F.unix_micros(utc_hour("t")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.d == dt.date(2019, 1, 1)
    assert r.h == int(dt.datetime(2019, 1, 1, 23, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_repeated_dictionary_entries_give_one_code_on_every_path(spark, monkeypatch):
    from loanframe.operators import encoding

    codes = spark.createDataFrame([("grade", "A", 1), ("grade", "A", 0), ("grade", "B", 2)],
                                  "column_name string, value string, code int")
    rows = spark.createDataFrame([(1, "A"), (2, "B"), (3, None), (4, "Z")], "id int, grade string")
    for limit, inline in ((50_000, 64), (50_000, 0), (0, 64)):
        monkeypatch.setattr(encoding, "COLLECT_MAX_ENTRIES", limit)
        monkeypatch.setattr(encoding, "INLINE_MAX_PER_COLUMN", inline)
        got = sorted((r["id"], r["grade"]) for r in encoding.encode(rows, codes, ["grade"]).collect())
        assert got == [(1, 0), (2, 2), (3, -1), (4, -1)]
