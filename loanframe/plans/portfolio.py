"""Portfolio and data-quality queries over the loan book and the application feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanframe import schema as S
from loanframe.functions.timeutil import utc_date
from loanframe.operators import cleaning, portfolio, quality
from loanframe.plans.loans import CLEAN_CTE, _clean_select, _percent_sql, _EMP_SQL, raw_loans
from loanframe.sources.tables import read_applications, table_path


def applications(spark: SparkSession, folder: str) -> DataFrame:
    """The application feed of ``folder`` with the declared schema."""
    return read_applications(spark, table_path(folder, "loan_applications"))


def vintage_default_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Bad-loan rate and total net return of closed loans per (issue_year, grade)."""
    return portfolio.vintage_default_rates(cleaning.clean_loans(raw_loans(spark, folder)))


VINTAGE_DEFAULT_RATES_SQL = f"""WITH {CLEAN_CTE}
SELECT issue_year, grade, count(*) AS loans, count(*) FILTER (WHERE bad_loan = 'true') AS bad_loans,
       count(*) FILTER (WHERE bad_loan = 'true') / count(*) AS bad_rate, sum(net) AS total_net
FROM clean GROUP BY issue_year, grade"""


def default_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Bad-loan rate of closed loans per stored borrower state."""
    return portfolio.default_rate_by_state(cleaning.clean_loans(raw_loans(spark, folder)))


DEFAULT_RATE_BY_STATE_SQL = f"""WITH {CLEAN_CTE}
SELECT addr_state, count(*) AS loans, count(*) FILTER (WHERE bad_loan = 'true') AS bad_loans,
       count(*) FILTER (WHERE bad_loan = 'true') / count(*) AS bad_rate
FROM clean GROUP BY addr_state"""


def net_return_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Money lent and net return of closed loans per grade."""
    return portfolio.net_return_by_grade(cleaning.clean_loans(raw_loans(spark, folder)))


NET_RETURN_BY_GRADE_SQL = f"""WITH {CLEAN_CTE}
SELECT grade, count(*) AS loans, sum(loan_amnt) AS total_loan_amnt, sum(net) AS total_net,
       avg(net) AS avg_net
FROM clean GROUP BY grade"""


def repeat_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers with two or more distinct closed loans."""
    clean = cleaning.clean(raw_loans(spark, folder), extra=["member_id"])
    return portfolio.repeat_borrowers(clean)


REPEAT_BORROWERS_SQL = f"""WITH clean AS ({_clean_select('raw_loans', extra=', member_id')}),
loans AS (SELECT member_id, id, max(CAST(bad_loan = 'true' AS INTEGER)) AS bad, any_value(net) AS net
          FROM clean WHERE member_id IS NOT NULL GROUP BY member_id, id)
SELECT member_id, count(*) AS loans, CAST(sum(bad) AS BIGINT) AS bad_loans, sum(net) AS total_net
FROM loans GROUP BY member_id HAVING count(*) >= 2"""


def approx_distinct_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct borrowers per stored state (HyperLogLog++, 1% standard error)."""
    return portfolio.approx_distinct_borrowers(raw_loans(spark, folder))


def approx_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th, 90th percentile interest rate of closed loans per grade."""
    return portfolio.approx_rate_quantiles(cleaning.clean_loans(raw_loans(spark, folder)))


def population_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Population stability index, closed loans vs incoming applications, per attribute."""
    reference = cleaning.clean_loans(raw_loans(spark, folder))
    return portfolio.population_stability(reference, applications(spark, folder))


_PSI_FEATURES = ["grade", "term", "purpose", "home_ownership"]

POPULATION_STABILITY_SQL = f"""WITH {CLEAN_CTE},
ref AS (""" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {f} AS value, count(*) AS n, sum(count(*)) OVER () AS total "
    f"FROM clean GROUP BY {f}" for f in _PSI_FEATURES) + """),
cur AS (""" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {f} AS value, count(*) AS n, sum(count(*)) OVER () AS total "
    f"FROM loan_applications GROUP BY {f}" for f in _PSI_FEATURES) + """),
both_ AS (SELECT coalesce(r.feature, c.feature) AS feature, r.n / r.total AS rs, c.n / c.total AS cs
          FROM ref r FULL OUTER JOIN cur c ON r.feature = c.feature AND r.value IS NOT DISTINCT FROM c.value)
SELECT feature, count(*) AS "values",
       coalesce(sum(CASE WHEN rs > 0 AND cs > 0 THEN (cs - rs) * ln(cs / rs) END), 0.0) AS psi
FROM both_ GROUP BY feature"""


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, missing values and distinct values of every raw loan column."""
    return quality.column_profile(raw_loans(spark, folder))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(*) AS rows, count(*) - count(\"{f.name}\") AS nulls, "
    f"count(DISTINCT \"{f.name}\") AS distinct_values FROM raw_loans"
    for f in S.RAW_LOANS_SCHEMA.fields)


def dedupe_raw_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Copies per loan id (the deduplicated book is written by the data-quality job)."""
    return quality.copies_per_key(raw_loans(spark, folder))


DEDUPE_RAW_LOANS_SQL = "SELECT id, count(*) AS copies FROM raw_loans GROUP BY id"


def validate_raw_loans(spark: SparkSession, folder: str) -> DataFrame:
    """One row per raw loan row and failed format check."""
    return quality.quarantine(raw_loans(spark, folder), quality.raw_loan_checks(), ["id"])


_MONTH_RE = "(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}"


def _month_index_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{_MONTH_RE}') THEN "
            f"CAST(substring({col}, 5, 4) AS INTEGER) * 12 + "
            f"(position(substring({col}, 1, 3) IN 'JanFebMarAprMayJunJulAugSepOctNovDec') + 2) / 3 END")


_KNOWN = ", ".join(f"'{s}'" for s in S.KNOWN_STATUSES)

VALIDATE_RAW_LOANS_SQL = f"""
SELECT id, 'loan_status' AS "check" FROM raw_loans WHERE loan_status IS NULL OR loan_status NOT IN ({_KNOWN})
UNION ALL SELECT id, 'int_rate' FROM raw_loans WHERE ({_percent_sql('int_rate')}) IS NULL
UNION ALL SELECT id, 'revol_util' FROM raw_loans WHERE ({_percent_sql('revol_util')}) IS NULL
UNION ALL SELECT id, 'issue_d' FROM raw_loans WHERE ({_month_index_sql('issue_d')}) IS NULL
UNION ALL SELECT id, 'earliest_cr_line' FROM raw_loans WHERE ({_month_index_sql('earliest_cr_line')}) IS NULL
   OR coalesce(({_month_index_sql('earliest_cr_line')}) > ({_month_index_sql('issue_d')}), false)
UNION ALL SELECT id, 'emp_length' FROM raw_loans WHERE ({_EMP_SQL}) IS NULL AND emp_length IS DISTINCT FROM 'n/a'"""


def late_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Per application day: applications, late arrivals and redeliveries."""
    apps = applications(spark, folder)
    per_app = apps.groupBy("app_id").agg(
        F.min("applied_at").alias("applied_at"), F.min("received_at").alias("first_received"),
        F.count(F.lit(1)).alias("rows"))
    late = F.col("first_received") > F.col("applied_at") + F.expr("INTERVAL 1 HOUR")
    return (per_app.groupBy(utc_date("applied_at").alias("applied_date"))
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count_if(late).alias("late"),
                 F.count_if(F.col("rows") > 1).alias("redelivered")))


LATE_APPLICATIONS_SQL = """WITH a AS (
  SELECT app_id, min(timezone('UTC', applied_at)) AS applied_at,
         min(timezone('UTC', received_at)) AS first_received, count(*) AS n
  FROM loan_applications GROUP BY app_id)
SELECT CAST(applied_at AS DATE) AS applied_date, count(*) AS applications,
       count(*) FILTER (WHERE first_received > applied_at + INTERVAL 1 HOUR) AS late,
       count(*) FILTER (WHERE n > 1) AS redelivered
FROM a GROUP BY 1"""


def validate_applications(spark: SparkSession, folder: str) -> DataFrame:
    """One row per application row and failed ingestion check."""
    return quality.quarantine(applications(spark, folder), quality.application_checks(),
                              ["app_id", "received_at"])


VALIDATE_APPLICATIONS_SQL = f"""
SELECT app_id, timezone('UTC', received_at) AS received_at, "check" FROM (
SELECT app_id, received_at, 'int_rate' AS "check" FROM loan_applications WHERE ({_percent_sql('int_rate')}) IS NULL
UNION ALL SELECT app_id, received_at, 'revol_util' FROM loan_applications WHERE ({_percent_sql('revol_util')}) IS NULL
UNION ALL SELECT app_id, received_at, 'earliest_cr_line' FROM loan_applications WHERE ({_month_index_sql('earliest_cr_line')}) IS NULL
UNION ALL SELECT app_id, received_at, 'annual_inc' FROM loan_applications WHERE annual_inc IS NULL OR NOT annual_inc > 0
UNION ALL SELECT app_id, received_at, 'dti' FROM loan_applications WHERE dti IS NULL OR dti < 0 OR dti > 100
UNION ALL SELECT app_id, received_at, 'received_at' FROM loan_applications WHERE received_at < applied_at) q"""
