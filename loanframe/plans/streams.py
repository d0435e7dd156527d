"""Queries that run the streaming jobs over the delivered files and read their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanframe.plans.applications import production_model, saved_codes
from loanframe.plans.defaults import DEFAULT_NAME_SQL, PROD_CTE, VALID_CTE
from loanframe.plans.loans import _clean_select
from loanframe.plans.measures import _scores_cte
from loanframe.session import new_work_dir
from loanframe.sources.tables import table_files
from loanframe.streaming import jobs


def _dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    work = new_work_dir(spark, label)
    return f"{work}/output", f"{work}/checkpoint"


def stream_clean_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the loan book as a file stream; return the clean table it maintains."""
    output, checkpoint = _dirs(spark, "stream-clean")
    jobs.stream_clean_loans(spark, table_files(folder, "raw_loans"), output, checkpoint, pattern="*")
    return spark.read.parquet(output).select(*jobs.STREAM_CLEAN_COLUMNS)


STREAM_CLEAN_LOANS_SQL = f"""SELECT {', '.join(jobs.STREAM_CLEAN_COLUMNS)}
FROM ({_clean_select('raw_loans')}) c"""


def stream_score_applications(spark: SparkSession, folder: str,
                              model_name: str | None = None,
                              store_root: str | None = None) -> DataFrame:
    """Score the application feed as a stream, once per app_id; return the scores."""
    version, model = production_model(spark, folder, model_name, store_root)
    output, checkpoint = _dirs(spark, "stream-score")
    jobs.stream_score_applications(spark, table_files(folder, "loan_applications"), output, checkpoint, model, version,
                                   saved_codes(spark, folder, store_root), pattern="*")
    return spark.read.parquet(output).select(
        "app_id", "first_received_at", "version", "run_id", "margin", "prediction")


STREAM_SCORE_APPLICATIONS_SQL = f"""WITH first_apps AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY received_at) AS k
                 FROM loan_applications) WHERE k = 1),
apps_clean AS ({_clean_select('first_apps', with_status=False, key='app_id', extra=', received_at')}),
arows AS (SELECT row_number() OVER () AS rid, app_id AS id, 0 AS label, * EXCLUDE (app_id) FROM apps_clean),
{VALID_CTE}, {PROD_CTE},
prodrun AS (SELECT name, version, run_id FROM prod WHERE name = {DEFAULT_NAME_SQL}),
{_scores_cte('arows', 'SELECT run_id FROM prodrun')}
SELECT a.id AS app_id, timezone('UTC', a.received_at) AS first_received_at, p.version, s.run_id, s.margin,
       CAST(s.margin > 0 AS INTEGER) AS prediction
FROM scores s JOIN arows a ON a.rid = s.rid JOIN prodrun p ON p.run_id = s.run_id"""


def stream_hourly_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly applications per state from the application stream, all hours closed at the end."""
    output, checkpoint = _dirs(spark, "stream-hourly")
    jobs.stream_hourly_applications(spark, table_files(folder, "loan_applications"), output, checkpoint, pattern="*")
    return jobs.close_hours(spark, output, checkpoint)


STREAM_HOURLY_APPLICATIONS_SQL = """WITH firsts AS (
  SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY received_at) = 1)
SELECT date_trunc('hour', timezone('UTC', applied_at)) AS hour, addr_state, count(*) AS applications,
       sum(loan_amnt) AS total_amount
FROM firsts WHERE received_at <= applied_at + INTERVAL 4 DAY GROUP BY 1, 2"""
