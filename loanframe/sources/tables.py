"""Reading the delivered tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loanframe import schema as S

_DECLARED = {
    "raw_loans": S.RAW_LOANS_SCHEMA,
    "loan_applications": S.APPLICATIONS_SCHEMA,
    "experiments": S.EXPERIMENTS_SCHEMA,
    "model_runs": S.RUNS_SCHEMA,
    "model_artifacts": S.ARTIFACTS_SCHEMA,
    "category_codes": S.CODES_SCHEMA,
    "model_versions": S.VERSIONS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lies in a folder of delivered tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_files(folder: str, name: str) -> str:
    """Table ``name`` as a source of a file stream, be it one file or a folder of files.

    A stream takes a plain path for a folder; braces around the name make it a
    pattern, which fits a single file too.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


class SchemaMismatch(ValueError):
    """A delivered table lacks a declared column or stores it with another type."""


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Fail when a declared column is missing or typed differently in the files."""
    stored = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{what}: column {field.name!r} is missing")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{what}: column {field.name!r} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")


def read_declared(spark: SparkSession, path: str, declared: T.StructType, what: str) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema.

    The schema is applied rather than inferred, so the scan reads only the
    declared columns; the stored schema is checked first, on every read, so
    that a missing column fails loudly instead of reading as nulls.
    """
    check_schema(spark.read.parquet(path).schema, declared, what)
    return spark.read.schema(declared).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one delivered table from ``folder`` with its declared schema."""
    return read_declared(spark, table_path(folder, name), _DECLARED[name], name)


def read_raw_loans(spark: SparkSession, path: str) -> DataFrame:
    """The raw loan book at ``path`` (a Parquet file or folder), 29 declared columns."""
    return read_declared(spark, path, S.RAW_LOANS_SCHEMA, "raw_loans")


def read_applications(spark: SparkSession, path: str) -> DataFrame:
    """Incoming loan applications at ``path``, declared columns."""
    return read_declared(spark, path, S.APPLICATIONS_SCHEMA, "loan_applications")
