"""Queries over the loan book as a whole and over repeated deliveries of applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanframe import schema as S
from loanframe.operators import book, cleaning, evaluation
from loanframe.plans.applications import first_deliveries
from loanframe.plans.loans import CLEAN_CTE, _year_sql, raw_loans
from loanframe.plans.measures import labelled
from loanframe.plans.portfolio import _month_index_sql, applications

_OPEN, _CLOSED = (", ".join(f"'{s}'" for s in statuses) for statuses in (S.OPEN_STATUSES, S.CLOSED_STATUSES))
_LOANS_CTE = "loans AS (SELECT * FROM raw_loans QUALIFY row_number() OVER (PARTITION BY id) = 1)"


def applicant_loan_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per application: the borrower's loans so far, how many went bad, and what is still to be repaid."""
    apps = first_deliveries(applications(spark, folder).select("app_id", "member_id", "received_at"))
    return book.applicant_history(apps, raw_loans(spark, folder))


APPLICANT_LOAN_HISTORY_SQL = f"""WITH {_LOANS_CTE},
apps AS (SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY received_at) = 1)
SELECT a.app_id, a.member_id, count(l.id) AS loans, count(*) FILTER (WHERE l.loan_status IN ('Charged Off', 'Default')) AS bad_loans,
       count(*) FILTER (WHERE l.loan_status IN ({_OPEN})) AS open_loans,
       coalesce(sum(greatest(l.loan_amnt - CASE WHEN l.total_pymnt IS NULL OR isnan(l.total_pymnt) THEN 0 ELSE l.total_pymnt END, 0))
                FILTER (WHERE l.loan_status IN ({_OPEN})), 0) AS outstanding
FROM apps a LEFT JOIN loans l ON l.member_id = a.member_id GROUP BY a.app_id, a.member_id"""


def open_loans_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Loans issued, ended and still open in each month since the first loan."""
    return book.open_by_month(raw_loans(spark, folder))


OPEN_LOANS_BY_MONTH_SQL = f"""WITH {_LOANS_CTE},
spans AS (SELECT loan_amnt, CAST({_month_index_sql('issue_d')} AS BIGINT) AS b, CASE WHEN loan_status IN ({_CLOSED}) THEN CAST({_month_index_sql('last_pymnt_d')} AS BIGINT)
                 ELSE 1000000 END AS e FROM loans WHERE loan_status IN ({_OPEN}, {_CLOSED})),
known AS (SELECT * FROM spans WHERE b IS NOT NULL AND e >= b),
months AS (SELECT unnest(range(min(b), greatest(max(b), max(e) FILTER (WHERE e < 1000000)) + 1)) AS m FROM known)
SELECT make_date(CAST((m - 1) // 12 AS BIGINT), CAST((m - 1) % 12 + 1 AS BIGINT), 1) AS month, count(*) FILTER (WHERE b = m) AS issued,
       count(*) FILTER (WHERE e = m) AS ended, count(*) FILTER (WHERE b <= m AND e > m) AS open_loans,
       coalesce(sum(loan_amnt) FILTER (WHERE b <= m AND e > m), 0) AS open_amount
FROM months LEFT JOIN known ON b <= m GROUP BY m"""


def payment_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Instalments that open loans still owe under their contracts, per future month."""
    return book.payments_due(raw_loans(spark, folder))


PAYMENT_FORECAST_SQL = f"""WITH {_LOANS_CTE},
months AS (SELECT CAST({_month_index_sql('issue_d')} AS BIGINT) AS b, CAST({_month_index_sql('last_pymnt_d')} AS BIGINT) AS e,
                  CAST(regexp_extract(term, '[0-9]+') AS BIGINT) AS n, installment, loan_status FROM loans),
due AS (SELECT unnest(range(b + 1, b + n + 1)) AS m, installment FROM months WHERE loan_status IN ({_OPEN}) AND b IS NOT NULL AND n IS NOT NULL)
SELECT make_date((m - 1) // 12, (m - 1) % 12 + 1, 1) AS month, count(*) AS loans, sum(installment) AS scheduled
FROM due WHERE m > (SELECT max(greatest(b, e)) FROM months) GROUP BY m"""


def predictor_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Information value of each predictor on the closed loans, to see which separate good from bad ones."""
    return evaluation.information_values(labelled(cleaning.clean_loans(raw_loans(spark, folder))), S.CODED_PREDICTORS, S.NUMERIC_PREDICTORS)


def _bins_sql(p: str) -> str:
    """(predictor, bin, label) of every clean loan."""
    if p in S.CODED_PREDICTORS:
        return f"SELECT '{p}' AS predictor, {p} AS bin, bad_loan FROM clean"
    value = f"CASE WHEN NOT isnan({p}) THEN {p} END"
    return (f"SELECT '{p}', CASE WHEN {value} IS NOT NULL THEN CAST(10 * (rank() OVER (ORDER BY {value} NULLS LAST) - 1) "
            f"// count({value}) OVER () AS VARCHAR) END, bad_loan FROM clean")


PREDICTOR_STRENGTH_SQL = f"""WITH {CLEAN_CTE}, binned AS ({' UNION ALL '.join(_bins_sql(p) for p in S.PREDICTORS)}),
shares AS (SELECT predictor, greatest(count(*) FILTER (WHERE bad_loan = 'false') / (SELECT count(*) FROM clean WHERE bad_loan = 'false'), 0.0001) AS g,
                  greatest(count(*) FILTER (WHERE bad_loan = 'true') / (SELECT count(*) FROM clean WHERE bad_loan = 'true'), 0.0001) AS b
           FROM binned GROUP BY predictor, bin)
SELECT predictor, count(*) AS bins, sum((g - b) * ln(g / b)) AS iv FROM shares GROUP BY predictor"""


def portfolio_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Loan book totals by issue year, grade and state, with every subtotal and the grand total."""
    return book.portfolio_totals(raw_loans(spark, folder))


PORTFOLIO_CUBE_SQL = f"""WITH {_LOANS_CTE}, yearly AS (SELECT *, {_year_sql('issue_d')} AS issue_year FROM loans)
SELECT grouping(issue_year) = 1 AS all_years, grouping(grade) = 1 AS all_grades, grouping(addr_state) = 1 AS all_states,
       issue_year, grade, addr_state, count(*) AS loans, count(DISTINCT member_id) AS borrowers, sum(loan_amnt) AS total_loan_amnt,
       count(*) FILTER (WHERE loan_status IN ({_CLOSED})) AS closed_loans,
       count(*) FILTER (WHERE loan_status IN ('Charged Off', 'Default')) / nullif(count(*) FILTER (WHERE loan_status IN ({_CLOSED})), 0) AS bad_rate
FROM yearly GROUP BY CUBE (issue_year, grade, addr_state) HAVING count(*) > 0"""


def redelivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of an application changed from one delivery to the next."""
    return book.redelivered_changes(applications(spark, folder))


_APP_COLUMNS = [f.name for f in S.APPLICATIONS_SCHEMA.fields if f.name not in ("app_id", "received_at")]


def _utc_sql(column: str, value: str) -> str:
    return f"timezone('UTC', {value})" if column == "applied_at" else value


REDELIVERY_CHANGES_SQL = f"""WITH single AS (SELECT * FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY app_id, received_at ORDER BY {', '.join(f'{c} NULLS FIRST' for c in _APP_COLUMNS)}) = 1),
""" + ", ".join(f"p_{c} AS (SELECT app_id, received_at, lag(received_at) OVER w AS previous, lag({c}) OVER w AS o, {c} AS n "
                f"FROM single WINDOW w AS (PARTITION BY app_id ORDER BY received_at))" for c in _APP_COLUMNS) + " " + " UNION ALL ".join(
    f"SELECT app_id, timezone('UTC', received_at) AS received_at, timezone('UTC', previous) AS previous_received_at, '{c}' AS column_name, "
    f"CAST({_utc_sql(c, 'o')} AS VARCHAR) AS old_value, CAST({_utc_sql(c, 'n')} AS VARCHAR) AS new_value FROM p_{c} WHERE previous IS NOT NULL AND o IS DISTINCT FROM n"
    for c in _APP_COLUMNS)
