"""Declared schemas and the fixed column lists of the loan workflow."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw loan book as delivered, in stored column order.
RAW_LOANS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("loan_amnt", T.DoubleType()),
    T.StructField("funded_amnt", T.DoubleType()),
    T.StructField("term", T.StringType()),
    T.StructField("int_rate", T.StringType()),
    T.StructField("installment", T.DoubleType()),
    T.StructField("grade", T.StringType()),
    T.StructField("sub_grade", T.StringType()),
    T.StructField("emp_title", T.StringType()),
    T.StructField("emp_length", T.StringType()),
    T.StructField("home_ownership", T.StringType()),
    T.StructField("annual_inc", T.DoubleType()),
    T.StructField("verification_status", T.StringType()),
    T.StructField("issue_d", T.StringType()),
    T.StructField("loan_status", T.StringType()),
    T.StructField("purpose", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("desc", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("addr_state", T.StringType()),
    T.StructField("dti", T.DoubleType()),
    T.StructField("delinq_2yrs", T.DoubleType()),
    T.StructField("earliest_cr_line", T.StringType()),
    T.StructField("revol_util", T.StringType()),
    T.StructField("total_acc", T.DoubleType()),
    T.StructField("total_pymnt", T.DoubleType()),
    T.StructField("last_pymnt_d", T.StringType()),
    T.StructField("application_type", T.StringType()),
])

# Incoming loan applications, in stored column order.
APPLICATIONS_SCHEMA = T.StructType([
    T.StructField("app_id", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("applied_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("loan_amnt", T.DoubleType()),
    T.StructField("term", T.StringType()),
    T.StructField("int_rate", T.StringType()),
    T.StructField("grade", T.StringType()),
    T.StructField("emp_title", T.StringType()),
    T.StructField("emp_length", T.StringType()),
    T.StructField("home_ownership", T.StringType()),
    T.StructField("annual_inc", T.DoubleType()),
    T.StructField("verification_status", T.StringType()),
    T.StructField("issue_d", T.StringType()),
    T.StructField("purpose", T.StringType()),
    T.StructField("addr_state", T.StringType()),
    T.StructField("dti", T.DoubleType()),
    T.StructField("delinq_2yrs", T.DoubleType()),
    T.StructField("earliest_cr_line", T.StringType()),
    T.StructField("revol_util", T.StringType()),
    T.StructField("total_acc", T.DoubleType()),
    T.StructField("total_pymnt", T.DoubleType()),
    T.StructField("application_type", T.StringType()),
])

EXPERIMENTS_SCHEMA = T.StructType([
    T.StructField("experiment_id", T.StringType()),
    T.StructField("experiment_name", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("env", T.StringType()),
    T.StructField("lifecycle_stage", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("experiment_id", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("artifact_uri", T.StringType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
])

ARTIFACTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("predictors", T.ArrayType(T.StringType())),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
])

CODES_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("code", T.IntegerType()),
])

VERSIONS_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("description", T.StringType()),
])

# The 19 raw columns the model workflow reads, after the loan id.
USED_COLUMNS = [
    "loan_status", "int_rate", "revol_util", "issue_d", "earliest_cr_line", "emp_length",
    "verification_status", "total_pymnt", "loan_amnt", "grade", "annual_inc", "dti",
    "addr_state", "term", "home_ownership", "purpose", "application_type", "delinq_2yrs",
    "total_acc",
]

# Loan outcomes that are final: the rows a default model can learn from.
CLOSED_STATUSES = ["Fully Paid", "Charged Off", "Default"]
GOOD_STATUS = "Fully Paid"

# Statuses of loans still being repaid.
OPEN_STATUSES = ["Current", "In Grace Period", "Late (16-30 days)", "Late (31-120 days)"]

# Every status the loan book is expected to carry.
KNOWN_STATUSES = [
    *CLOSED_STATUSES, *OPEN_STATUSES,
    "Policy Exception: Fully Paid", "Policy Exception: Charged Off",
]

# The 17 model predictors in their fixed order.
PREDICTORS = [
    "term", "home_ownership", "purpose", "addr_state", "verification_status",
    "application_type", "loan_amnt", "emp_length", "annual_inc", "dti", "delinq_2yrs",
    "revol_util", "total_acc", "credit_length_in_years", "int_rate", "net", "issue_year",
]

# Predictors that are text and enter a model as dictionary codes.
CODED_PREDICTORS = PREDICTORS[:6]

# Numeric predictors, taken as they are after zero-filling.
NUMERIC_PREDICTORS = PREDICTORS[6:]

# Text columns of the clean loans that the dictionary numbers.
TEXT_COLUMNS = [
    "loan_status", "issue_d", "earliest_cr_line", "verification_status", "grade",
    "addr_state", "term", "home_ownership", "purpose", "application_type", "bad_loan",
]

# Columns of the clean loan table, in order.
CLEAN_COLUMNS = [
    "id", "loan_status", "bad_loan", "int_rate", "revol_util", "issue_d", "earliest_cr_line",
    "issue_year", "earliest_year", "credit_length_in_years", "emp_length",
    "verification_status", "total_pymnt", "loan_amnt", "net", "grade", "annual_inc", "dti",
    "addr_state", "term", "home_ownership", "purpose", "application_type", "delinq_2yrs",
    "total_acc",
]

# Numeric columns of the clean loan table (everything but id and the text columns).
CLEAN_NUMERIC_COLUMNS = [c for c in CLEAN_COLUMNS if c != "id" and c not in TEXT_COLUMNS]

# Salt and cut of the repeatable split: a row is a test row when
# md5('42:' || id) sorts below ceil(0.3 * 2^32) written as 8 hex digits.
SPLIT_SALT = "42"
SPLIT_CUT = "4ccccccd"
TEST_SHARE = 0.3
