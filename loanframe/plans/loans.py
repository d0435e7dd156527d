"""Queries over the loan book: reading, cleaning, encoding and splitting.

Each query function takes ``(spark, folder)``, where ``folder`` holds the
delivered tables, and returns a DataFrame. The ``*_SQL`` constants state the
same results in plain SQL over the tables as views (used as independent
checks of the Spark plans).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanframe import schema as S
from loanframe.operators import cleaning, encoding, splitting
from loanframe.sources.tables import read_raw_loans, table_path

# Row count of the repeatable sample the quality gate uses.
GATE_SAMPLE_ROWS = 1333

# ---------------------------------------------------------------------------
# SQL building blocks
# ---------------------------------------------------------------------------

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _number_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({expr}), '{_DECIMAL}') "
            f"THEN CAST(trim({expr}) AS DOUBLE) END")


def _percent_sql(col: str) -> str:
    return _number_sql(f"replace({col}, '%', '')")


def _year_sql(col: str) -> str:
    return _number_sql(f"substring({col}, 5, 4)")


_EMP_SQL = ("CASE WHEN emp_length = '< 1 year' THEN 0.0 "
            "WHEN emp_length = '10+ years' THEN 10.0 "
            "WHEN regexp_full_match(emp_length, '[1-9] years?') "
            "THEN CAST(substring(emp_length, 1, 1) AS DOUBLE) END")


def _clean_select(source: str, with_status: bool = True, key: str = "id",
                  extra: str = "") -> str:
    status = ("loan_status, CASE WHEN loan_status = 'Fully Paid' THEN 'false' "
              "ELSE 'true' END AS bad_loan," if with_status else "")
    where = ("WHERE loan_status IN ('Fully Paid', 'Charged Off', 'Default')"
             if with_status else "")
    return f"""SELECT {key}, {status}
  {_percent_sql('int_rate')} AS int_rate, {_percent_sql('revol_util')} AS revol_util,
  issue_d, earliest_cr_line,
  {_year_sql('issue_d')} AS issue_year, {_year_sql('earliest_cr_line')} AS earliest_year,
  {_year_sql('issue_d')} - {_year_sql('earliest_cr_line')} AS credit_length_in_years,
  {_EMP_SQL} AS emp_length,
  trim(replace(verification_status, 'Source Verified', 'Verified')) AS verification_status,
  total_pymnt, loan_amnt, round(total_pymnt - loan_amnt, 2) AS net, grade, annual_inc, dti,
  addr_state, term, home_ownership, purpose, application_type, delinq_2yrs, total_acc{extra}
FROM {source} {where}"""


# Clean closed loans as a CTE named ``clean``.
CLEAN_CTE = f"clean AS ({_clean_select('raw_loans')})"

# Dictionary over the six coded predictors of the clean loans, CTE ``dict``.
DICT_CTE = """dict AS (
  SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT column_name, value FROM (
    SELECT 'term' AS column_name, term AS value FROM clean UNION ALL
    SELECT 'home_ownership', home_ownership FROM clean UNION ALL
    SELECT 'purpose', purpose FROM clean UNION ALL
    SELECT 'addr_state', addr_state FROM clean UNION ALL
    SELECT 'verification_status', verification_status FROM clean UNION ALL
    SELECT 'application_type', application_type FROM clean) s WHERE value IS NOT NULL) d)"""


def _code_sql(col: str, dict_name: str = "dict") -> str:
    return (f"CAST(coalesce((SELECT code FROM {dict_name} d WHERE d.column_name = '{col}' "
            f"AND d.value = c.{col}), -1) AS INTEGER)")


def _zero_sql(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR isnan({col}) THEN 0.0 ELSE {col} END"


# The model-ready features of every clean row, CTE ``features``.
FEATURES_CTE = "features AS (SELECT id, " + ", ".join(
    [f"{_code_sql(c)} AS {c}" for c in S.CODED_PREDICTORS]
    + [f"{_zero_sql('c.' + c)} AS {c}" for c in S.NUMERIC_PREDICTORS]
    + ["CAST(bad_loan = 'true' AS INTEGER) AS label",
       "md5('42:' || CAST(id AS VARCHAR)) < '4ccccccd' AS is_test"]) + " FROM clean c)"


# ---------------------------------------------------------------------------
# Queries
# ---------------------------------------------------------------------------

def raw_loans(spark: SparkSession, folder: str) -> DataFrame:
    """The raw loan book of ``folder`` with the declared schema."""
    return read_raw_loans(spark, table_path(folder, "raw_loans"))


def clean_loans(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    """Closed loans with label and parsed fields (25 columns)."""
    return cleaning.clean_loans(raw_loans(spark, folder), limit)


def scan_raw_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row of the raw loan book, 29 declared columns, values as stored."""
    return raw_loans(spark, folder)


SCAN_RAW_LOANS_SQL = "SELECT * FROM raw_loans"


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The loan id and the 19 raw columns the workflow uses."""
    return cleaning.select_used(raw_loans(spark, folder))


SELECT_COLUMNS_SQL = "SELECT id, " + ", ".join(S.USED_COLUMNS) + " FROM raw_loans"


def filter_closed_loans(spark: SparkSession, folder: str) -> DataFrame:
    """id and loan_status of loans whose outcome is final."""
    return cleaning.filter_closed(raw_loans(spark, folder)).select("id", "loan_status")


FILTER_CLOSED_LOANS_SQL = ("SELECT id, loan_status FROM raw_loans "
                           "WHERE loan_status IN ('Fully Paid', 'Charged Off', 'Default')")


def derive_label(spark: SparkSession, folder: str) -> DataFrame:
    """id, loan_status and the text label bad_loan of each closed loan."""
    return clean_loans(spark, folder).select("id", "loan_status", "bad_loan")


DERIVE_LABEL_SQL = f"WITH {CLEAN_CTE} SELECT id, loan_status, bad_loan FROM clean"


def parse_percent(spark: SparkSession, folder: str) -> DataFrame:
    """id, int_rate and revol_util parsed from percentage text, for every raw row."""
    from loanframe.functions import parsing as P
    return raw_loans(spark, folder).select(
        "id", P.parse_percent("int_rate").alias("int_rate"),
        P.parse_percent("revol_util").alias("revol_util"))


PARSE_PERCENT_SQL = (f"SELECT id, {_percent_sql('int_rate')} AS int_rate, "
                     f"{_percent_sql('revol_util')} AS revol_util FROM raw_loans")


def extract_year(spark: SparkSession, folder: str) -> DataFrame:
    """id, issue_year and earliest_year read from the month texts of every raw row."""
    from loanframe.functions import parsing as P
    return raw_loans(spark, folder).select(
        "id", P.extract_year("issue_d").alias("issue_year"),
        P.extract_year("earliest_cr_line").alias("earliest_year"))


EXTRACT_YEAR_SQL = (f"SELECT id, {_year_sql('issue_d')} AS issue_year, "
                    f"{_year_sql('earliest_cr_line')} AS earliest_year FROM raw_loans")


def credit_length(spark: SparkSession, folder: str) -> DataFrame:
    """id and years from first credit line to issue, for every raw row."""
    from loanframe.functions import parsing as P
    return raw_loans(spark, folder).select(
        "id", (P.extract_year("issue_d") - P.extract_year("earliest_cr_line"))
        .alias("credit_length_in_years"))


CREDIT_LENGTH_SQL = (f"SELECT id, {_year_sql('issue_d')} - {_year_sql('earliest_cr_line')} "
                     "AS credit_length_in_years FROM raw_loans")


def parse_emp_length(spark: SparkSession, folder: str) -> DataFrame:
    """id and employment length in years, for every raw row."""
    from loanframe.functions import parsing as P
    return raw_loans(spark, folder).select(
        "id", P.parse_emp_length("emp_length").alias("emp_length"))


PARSE_EMP_LENGTH_SQL = f"SELECT id, {_EMP_SQL} AS emp_length FROM raw_loans"


def merge_category(spark: SparkSession, folder: str) -> DataFrame:
    """id and verification_status with the two verified statuses merged."""
    from loanframe.functions import parsing as P
    return raw_loans(spark, folder).select(
        "id", P.merge_category("verification_status").alias("verification_status"))


MERGE_CATEGORY_SQL = ("SELECT id, trim(replace(verification_status, 'Source Verified', "
                      "'Verified')) AS verification_status FROM raw_loans")


def net_return(spark: SparkSession, folder: str) -> DataFrame:
    """id and net = total payments minus amount lent, in cents."""
    from loanframe.functions import parsing as P
    return raw_loans(spark, folder).select(
        "id", P.net_return("total_pymnt", "loan_amnt").alias("net"))


NET_RETURN_SQL = "SELECT id, round(total_pymnt - loan_amnt, 2) AS net FROM raw_loans"


def limit_rows(spark: SparkSession, folder: str, limit: int | None = GATE_SAMPLE_ROWS) -> DataFrame:
    """Clean rows (id, loan_status, bad_loan) of the ``limit`` lowest-id raw rows."""
    return clean_loans(spark, folder, limit).select("id", "loan_status", "bad_loan")


LIMIT_ROWS_SQL = f"""WITH lowest AS (SELECT * FROM raw_loans ORDER BY id LIMIT {GATE_SAMPLE_ROWS}),
clean AS ({_clean_select('lowest')})
SELECT id, loan_status, bad_loan FROM clean"""


def clean_loans_query(spark: SparkSession, folder: str) -> DataFrame:
    """The clean closed-loan table (every closed raw row, copies included)."""
    return clean_loans(spark, folder)


CLEAN_LOANS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """id and the eleven numeric predictors of each clean row with gaps as zero."""
    clean = clean_loans(spark, folder).select("id", *S.NUMERIC_PREDICTORS)
    return encoding.fill_missing(clean, S.NUMERIC_PREDICTORS)


FILL_MISSING_SQL = f"WITH {CLEAN_CTE} SELECT id, " + ", ".join(
    f"{_zero_sql(c)} AS {c}" for c in S.NUMERIC_PREDICTORS) + " FROM clean"


def fit_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The category dictionary of the eleven text columns of the clean loans."""
    return encoding.fit_categories(clean_loans(spark, folder))


FIT_CATEGORIES_SQL = f"""WITH {CLEAN_CTE}
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT column_name, value FROM (
""" + " UNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM clean" for c in S.TEXT_COLUMNS) + \
    ") s WHERE value IS NOT NULL) d"


def fitted_dictionary(clean: DataFrame, columns) -> tuple[DataFrame, int | None]:
    """The dictionary of ``columns`` fitted on ``clean`` (row count not yet known).

    Coding collects it once when it is small (the usual case: category
    values, not rows) and materializes it before joining when it is not.
    """
    return encoding.fit_categories(clean, columns), None


def encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """id and the six coded predictors of each clean row (-1 for null)."""
    clean = clean_loans(spark, folder)
    dictionary, n = fitted_dictionary(clean, S.CODED_PREDICTORS)
    return encoding.encode(clean.select("id", *S.CODED_PREDICTORS), dictionary,
                           S.CODED_PREDICTORS, n)


ENCODE_CATEGORIES_SQL = f"WITH {CLEAN_CTE}, {DICT_CTE} SELECT id, " + ", ".join(
    f"{_code_sql(c)} AS {c}" for c in S.CODED_PREDICTORS) + " FROM clean c"


def encoded_loans(spark: SparkSession, folder: str) -> DataFrame:
    """All-numeric clean loans: eleven coded text columns, 0/1 label, zero-filled numbers."""
    clean = clean_loans(spark, folder)
    coded = [c for c in S.TEXT_COLUMNS if c != "bad_loan"]
    dictionary, n = fitted_dictionary(clean, coded)
    return encoding.encoded_loans(clean, dictionary, n)


_ALL_DICT_CTE = """alldict AS (
  SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT column_name, value FROM (
""" + " UNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM clean" for c in S.TEXT_COLUMNS
    if c != "bad_loan") + ") s WHERE value IS NOT NULL) d)"

ENCODED_LOANS_SQL = f"WITH {CLEAN_CTE}, {_ALL_DICT_CTE} SELECT id, " + ", ".join(
    (f"{_code_sql(c, 'alldict')} AS {c}" if c in S.TEXT_COLUMNS and c != "bad_loan"
     else "CAST(bad_loan = 'true' AS INTEGER) AS bad_loan" if c == "bad_loan"
     else f"{_zero_sql('c.' + c)} AS {c}")
    for c in S.CLEAN_COLUMNS if c != "id") + " FROM clean c"


def features(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    """id, 17 predictors and label of every clean row (dictionary fitted on all of them)."""
    clean = clean_loans(spark, folder)
    dictionary, n = fitted_dictionary(clean, S.CODED_PREDICTORS)
    return encoding.select_features(clean, dictionary, dictionary_rows=n, keep=keep)


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """id, the 17 predictors in order and the 0/1 label of every clean row."""
    return features(spark, folder)


SELECT_FEATURES_SQL = (f"WITH {CLEAN_CTE}, {DICT_CTE}, {FEATURES_CTE} SELECT id, "
                       + ", ".join(S.PREDICTORS) + ", label FROM features")


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """id and is_test of every clean row from the salted id hash."""
    return clean_loans(spark, folder).select("id", splitting.is_test().alias("is_test"))


SPLIT_TRAIN_TEST_SQL = (f"WITH {CLEAN_CTE} SELECT id, md5('42:' || CAST(id AS VARCHAR)) "
                        "< '4ccccccd' AS is_test FROM clean")


def split_exact(spark: SparkSession, folder: str) -> DataFrame:
    """id and is_test with exactly ceil(0.3 n) test rows, in hash order."""
    return splitting.split_exact(clean_loans(spark, folder).select("id"))


SPLIT_EXACT_SQL = f"""WITH {CLEAN_CTE},
ordered AS (SELECT id, row_number() OVER (ORDER BY md5('42:' || CAST(id AS VARCHAR)), id) AS pos,
            count(*) OVER () AS n FROM clean)
SELECT id, pos <= CAST(ceil(0.3 * n - 1e-9) AS BIGINT) AS is_test FROM ordered"""


def prepare_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Model-ready rows: id, 17 predictors, label and the repeatable test flag."""
    return splitting.with_test_flag(features(spark, folder))


PREPARE_DATASETS_SQL = f"WITH {CLEAN_CTE}, {DICT_CTE}, {FEATURES_CTE} SELECT * FROM features"
