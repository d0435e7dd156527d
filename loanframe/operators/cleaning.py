"""Cleaning the raw loan book into model-ready closed loans.

Cleaning is one filter and one projection: no shuffle, the status filter is
pushed into the Parquet scan and only the 20 used columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanframe import schema as S
from loanframe.functions import parsing as P


def select_used(raw: DataFrame, key: str = "id") -> DataFrame:
    """The row key and the 19 raw columns the workflow uses, values untouched."""
    return raw.select(key, *S.USED_COLUMNS)


def filter_closed(df: DataFrame, status: str = "loan_status") -> DataFrame:
    """Rows whose status is exactly a final outcome; case and spaces count, null drops."""
    return df.where(F.col(status).isin(S.CLOSED_STATUSES))


def limit_lowest_ids(raw: DataFrame, limit: int | None, key: str = "id") -> DataFrame:
    """The ``limit`` rows with the lowest keys; ``None`` or 0 keeps every row.

    A top-k by key (each task keeps its k lowest, one task merges them), so the
    subset repeats whatever the file layout.
    """
    if not limit:
        return raw
    return raw.orderBy(F.col(key).asc()).limit(int(limit))


def derived_columns(with_status: bool = True) -> dict:
    """Clean column name -> expression over the raw columns."""
    issue_year = P.extract_year("issue_d")
    earliest_year = P.extract_year("earliest_cr_line")
    cols = {
        "int_rate": P.parse_percent("int_rate"),
        "revol_util": P.parse_percent("revol_util"),
        "issue_year": issue_year,
        "earliest_year": earliest_year,
        "credit_length_in_years": issue_year - earliest_year,
        "emp_length": P.parse_emp_length("emp_length"),
        "verification_status": P.merge_category("verification_status"),
        "net": P.net_return("total_pymnt", "loan_amnt"),
    }
    if with_status:
        cols["bad_loan"] = P.bad_loan_text("loan_status")
    return cols


def clean(df: DataFrame, key: str = "id", closed_only: bool = True,
          extra: list[str] | tuple = ()) -> DataFrame:
    """Clean loans: optional status filter, label and parsed fields in one projection.

    With ``closed_only`` the result has the 25 clean-loan columns. Without it
    (scoring rows of unknown outcome) ``loan_status`` and ``bad_loan`` are left
    out. ``extra`` names further raw columns to carry along (e.g. timestamps).
    """
    if closed_only:
        df = filter_closed(df)
    derived = derived_columns(with_status=closed_only)
    out = []
    for name in S.CLEAN_COLUMNS:
        if name == "id":
            out.append(F.col(key).alias(key))
        elif name in ("loan_status", "bad_loan") and not closed_only:
            continue
        elif name in derived:
            out.append(derived[name].alias(name))
        else:
            out.append(F.col(name))
    out.extend(F.col(c) for c in extra)
    return df.select(*out)


def clean_loans(raw: DataFrame, limit: int | None = None) -> DataFrame:
    """The clean closed-loan table from the raw book, optionally on the lowest-id subset."""
    return clean(limit_lowest_ids(raw, limit))
