"""Streams that keep the loan book current and follow applications to their loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanframe import schema as S
from loanframe.functions.parsing import net_return
from loanframe.streaming.jobs import _run_batches, read_stream

# A delivered loan and the number of its delivery; higher numbers are newer.
DELIVERIES_SCHEMA = T.StructType([*S.RAW_LOANS_SCHEMA.fields, T.StructField("delivery", T.IntegerType())])
_CURRENT_COLUMNS = ["loan_status", "loan_amnt", "total_pymnt", "last_pymnt_d"]
_TABLE_SCHEMA = ("id long, delivery int, loan_status string, loan_amnt double, total_pymnt double, last_pymnt_d string, "
                 "batch_id long, bucket int")


def _newest(rows: DataFrame) -> DataFrame:
    """Each loan's highest-numbered delivery; nulls in it replace older values."""
    return (rows.groupBy("id", "bucket").agg(F.max(F.struct("delivery", *_CURRENT_COLUMNS)).alias("row"))
            .select("id", "bucket", "row.*"))


def _valid_rows(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """Rows of the newest version of every bucket, of micro-batches below ``before`` if given."""
    rows = spark.read.schema(_TABLE_SCHEMA).parquet(table)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    # one row per bucket
    newest = rows.groupBy("bucket").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(F.broadcast(newest), ["bucket", "batch_id"], "left_semi").drop("batch_id")


def stream_current_loans(spark: SparkSession, source: str, table: str, checkpoint: str, buckets: int = 64,
                         pattern: str = "*.parquet", once: bool = True, files_per_batch: int | None = None):
    """Keep one row per loan in ``table`` as loans are delivered again and again.

    Loans are dealt into ``buckets`` by a hash of their id. A micro-batch writes
    a new version of the buckets it touches, merged from the previous version
    and the new deliveries, below its own ``batch_id``; the others stay as they
    are. Repeating a micro-batch after a failure replaces its own files and
    reads earlier versions only, and an older or repeated delivery loses to the
    row it meets, so stops and the order of arrival change nothing. Read the
    table with :func:`current_loans`; versions it no longer reads may be deleted.
    """
    deliveries = read_stream(spark, source, pattern, DELIVERIES_SCHEMA, "loan deliveries", files_per_batch)
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")
    root = table.rstrip("/")

    def write_batch(frame: DataFrame, batch_id: int) -> None:
        session = frame.sparkSession
        rows = _newest(frame.withColumn("bucket", bucket))
        if batch_id > 0:
            touched = frame.select(bucket.alias("bucket")).distinct()
            before = _valid_rows(session, root, batch_id).join(F.broadcast(touched), "bucket", "left_semi")
            rows = _newest(rows.unionByName(before))
        # one task per bucket and so one file
        rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{root}/batch_id={batch_id}")

    return _run_batches(deliveries.select("id", "delivery", *_CURRENT_COLUMNS), write_batch, checkpoint, "current_loans", once)


def current_loans(spark: SparkSession, table: str) -> DataFrame:
    """The loan table of :func:`stream_current_loans`: one row per id with its net return so far."""
    return _valid_rows(spark, table).select("id", *_CURRENT_COLUMNS, net_return("total_pymnt", "loan_amnt").alias("net"))


# ---------------------------------------------------------------------------
# Applications and the loans that follow
# ---------------------------------------------------------------------------

ISSUED_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("member_id", T.LongType()),
                              T.StructField("issue_month", T.TimestampType())])
# Months after the one of the application in which a loan still counts as its result.
MONTHS_AFTER = 2
_OPEN_SCHEMA = "is_loan boolean, id long, member_id long, at timestamp, month int"


def stream_matched_loans(spark: SparkSession, applications: str, loans: str, output: str, checkpoint: str,
                         once: bool = True, files_per_batch: int | None = None):
    """Append every application with each loan its borrower took out in the same month or the two after.

    ``loans`` holds (id, member_id, issue_month), the first moment of a UTC
    month. Both feeds arrive in order of their times, but either may run ahead:
    time moves with the slower one (loans without member_id don't move it). A loan or application is forgotten once
    nothing can match it any more; an application without a match is written
    then, with a null loan. What can still match lies in one table per
    micro-batch below ``checkpoint``, built from the previous one, so a repeated
    micro-batch replaces its own tables. Read the result with :func:`matched_loans`.
    """
    received = read_stream(spark, applications, "*.parquet", S.APPLICATIONS_SCHEMA, "loan_applications", files_per_batch)
    issued = read_stream(spark, loans, "*.parquet", ISSUED_SCHEMA, "issued loans", files_per_batch)
    arrived = (received.select(F.lit(False).alias("is_loan"), F.col("app_id").alias("id"), "member_id", F.col("received_at").alias("at"))
               .unionByName(issued.where(F.col("member_id").isNotNull())
                            .select(F.lit(True).alias("is_loan"), "id", "member_id", F.col("issue_month").alias("at")))
               .withColumn("month", F.year("at") * 12 + F.month("at")))
    is_loan, month = F.col("is_loan"), F.col("month")
    states = f"{checkpoint.rstrip('/')}/open-rows"

    def write_batch(frame: DataFrame, batch_id: int) -> None:
        rows = frame.withColumn("new", F.lit(True))
        if batch_id > 0:
            before = frame.sparkSession.read.schema(_OPEN_SCHEMA).parquet(f"{states}/batch_id={batch_id - 1}")
            rows = rows.unionByName(before.withColumn("new", F.lit(False)))
        first_app, last_app, last_loan = rows.agg(F.min(F.when(~is_loan, month)), F.max(F.when(~is_loan, month)), F.max(F.when(is_loan, month))).first()
        # rows of the latest months stay open, so the next micro-batch finds the time in them
        closed = F.lit(False) if last_app is None or last_loan is None else month + MONTHS_AFTER < min(last_app, last_loan)
        apps = rows.where(~is_loan).select(F.col("id").alias("app_id"), "member_id", F.col("at").alias("received_at"), "month", "new")
        book = rows.where(is_loan & (month >= F.lit(first_app))).select(
            F.col("id").alias("loan_id"), F.col("member_id").alias("borrower"), F.col("at").alias("issue_month"),
            F.col("month").alias("issued"), F.col("new").alias("new_loan"))
        matching = (F.col("member_id") == F.col("borrower")) & (F.col("issued") - month).between(0, MONTHS_AFTER)
        pairs = apps.join(book, matching, "left").where(F.when(F.col("issued").isNull(), closed).otherwise(F.col("new") | F.col("new_loan")))
        pairs.select("app_id", "member_id", "received_at", "loan_id", "issue_month").write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")
        rows.where(~closed).drop("new").write.mode("overwrite").parquet(f"{states}/batch_id={batch_id}")

    return _run_batches(arrived, write_batch, checkpoint, "matched_loans", once)


def matched_loans(spark: SparkSession, output: str) -> DataFrame:
    """app_id, received_at, loan_id and issue_month of every match, each application by its first delivery.

    An application delivered again is matched again by the stream; only the
    matches of its earliest row count here.
    """
    pairs = spark.read.parquet(output)
    first = pairs.groupBy("app_id").agg(F.min(F.struct("received_at", "member_id")).alias("first"))
    kept = pairs.join(first, "app_id").where(
        (F.col("received_at") == F.col("first.received_at")) & F.col("member_id").eqNullSafe(F.col("first.member_id")))
    return kept.select("app_id", "received_at", "loan_id", F.col("issue_month").cast("date").alias("issue_month")).distinct()
