"""Streaming jobs over files that land in a folder.

Each job reads its source with the declared schema (the file source tracks
which files were processed), keeps its progress and state in a checkpoint
folder, and writes to a Parquet file sink, whose commit log makes every
micro-batch land exactly once, also across restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanframe import schema as S
from loanframe.functions.timeutil import utc_hour
from loanframe.operators import cleaning, models
from loanframe.operators.models import Model
from loanframe.sources.tables import check_schema

# Columns of the incrementally maintained clean loan table.
STREAM_CLEAN_COLUMNS = [
    "id", "loan_status", "bad_loan", "int_rate", "revol_util", "issue_year", "earliest_year",
    "credit_length_in_years", "emp_length", "verification_status", "net", "grade",
    "addr_state", "term", "home_ownership", "purpose", "application_type",
]


def read_stream(spark: SparkSession, folder: str, pattern: str, schema: T.StructType,
                what: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of Parquet files matching ``pattern`` in ``folder``, declared schema.

    Files already in the folder are checked against the declared schema first,
    so a missing column fails at start rather than reading as nulls.
    """
    try:
        existing = spark.read.option("pathGlobFilter", pattern).parquet(folder)
        check_schema(existing.schema, schema, what)
    except Exception as err:
        if "UNABLE_TO_INFER_SCHEMA" not in str(err) and "PATH_NOT_FOUND" not in str(err):
            raise
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(frame: DataFrame, output: str, checkpoint: str, name: str, once: bool = True):
    writer = (frame.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint)
              .queryName(name))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def _run_batches(frame: DataFrame, write_batch, checkpoint: str, name: str, once: bool):
    """Hand the keys each micro-batch touched to ``write_batch``; keyed state lives in RocksDB."""
    frame.sparkSession.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    writer = (frame.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def stream_clean_loans(spark: SparkSession, source: str, output: str, checkpoint: str,
                       pattern: str = "*.parquet", once: bool = True,
                       files_per_batch: int | None = None):
    """Clean loan files as they land and append the clean rows to ``output``."""
    raw = read_stream(spark, source, pattern, S.RAW_LOANS_SCHEMA, "raw_loans", files_per_batch)
    clean = cleaning.clean(raw).select(*STREAM_CLEAN_COLUMNS)
    return _run(clean, output, checkpoint, "clean_loans", once=once)


# Application columns the scorer needs, kept per application in the dedup state.
_SCORING_COLUMNS = ["received_at", "int_rate", "revol_util", "issue_d", "earliest_cr_line",
                    "emp_length", "verification_status", "total_pymnt", "loan_amnt", "grade",
                    "annual_inc", "dti", "addr_state", "term", "home_ownership", "purpose",
                    "application_type", "delinq_2yrs", "total_acc"]


def new_applications(apps: DataFrame, columns: list[str] = _SCORING_COLUMNS) -> DataFrame:
    """Applications seen for the first time in the current micro-batch, earliest copy each.

    A streaming aggregation keyed by app_id keeps, in the checkpointed state
    store, the earliest-received copy of every application and the trigger
    times of the first and last micro-batch that delivered it. In update mode
    a micro-batch emits the keys it touched; keys whose first and last
    micro-batch are the current one are new, while redeliveries of ids
    already seen (however late) are filtered out. Everything runs in the JVM.
    """
    batch = F.current_timestamp()
    return (apps.withColumn("__batch", batch)
            .groupBy("app_id")
            .agg(F.min_by(F.struct(*columns), "received_at").alias("r"),
                 F.min("__batch").alias("__first"), F.max("__batch").alias("__last"))
            .where(F.col("__first") == F.col("__last"))
            .select("app_id", "r.*"))


def stream_score_applications(spark: SparkSession, source: str, output: str, checkpoint: str,
                              model: Model, version: int, codes: DataFrame,
                              pattern: str = "*.parquet", once: bool = True,
                              files_per_batch: int | None = None):
    """Score each application once, with a model fixed when the stream starts.

    Each micro-batch's scores are written to ``output/batch_id=<n>`` with
    overwrite, so a micro-batch replayed after a failure replaces its own
    files: the table holds every application exactly once.
    """
    apps = read_stream(spark, source, pattern, S.APPLICATIONS_SCHEMA, "loan_applications",
                       files_per_batch)
    rows = cleaning.clean(new_applications(apps), key="app_id", closed_only=False,
                          extra=["received_at"])
    scored = models.score(rows, model, codes, ["app_id", "received_at"])
    out = scored.select("app_id", F.col("received_at").alias("first_received_at"),
                        F.lit(version).cast("long").alias("version"),
                        F.lit(model.run_id).alias("run_id"), "margin", "prediction")
    root = output.rstrip("/")

    def write_batch(frame: DataFrame, batch_id: int) -> None:
        frame.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    return _run_batches(out, write_batch, checkpoint, "score_applications", once)


# Applications received more than this after their application time are left out.
LATE_LIMIT = "4 days"
_HOUR_COLUMNS = ["hour", "addr_state", "applications", "total_amount"]
_HOUR_STATE = ("hour timestamp, addr_state string, applications bigint, total_amount double, "
               "received_at timestamp")


def _finished() -> Column:
    """Can the hour no longer change, given the latest arrival seen (column clock)?"""
    return F.col("hour") + F.expr(f"INTERVAL 1 HOUR + INTERVAL {LATE_LIMIT}") <= F.col("clock")


def _with_clock(state: DataFrame) -> DataFrame:
    """The rows of one state table with its latest arrival, one value, beside each."""
    return state.crossJoin(F.broadcast(state.agg(F.max("received_at").alias("clock"))))


def stream_hourly_applications(spark: SparkSession, source: str, output: str, checkpoint: str,
                               pattern: str = "*.parquet", once: bool = True,
                               files_per_batch: int | None = None):
    """Append each finished (hour, state) count of the application stream to ``output``.

    The feed arrives in received_at order. Each app_id counts once, by its
    first row, and only if that row is on time; seen ids are kept for good in
    the state store. Counts of open hours live in one small table per
    micro-batch below ``checkpoint``, built from the previous one, so a
    repeated micro-batch replaces its own tables. Time moves with arrivals
    (received_at), so an application dated in the future closes no hour. A row
    without hour stands for late applications and keeps the latest arrival.
    """
    apps = read_stream(spark, source, pattern, S.APPLICATIONS_SCHEMA, "loan_applications",
                       files_per_batch)
    firsts = new_applications(apps, ["received_at", "applied_at", "addr_state", "loan_amnt"])
    on_time = F.col("received_at") <= F.col("applied_at") + F.expr(f"INTERVAL {LATE_LIMIT}")
    states = f"{checkpoint.rstrip('/')}/open-hours"

    def write_batch(frame: DataFrame, batch_id: int) -> None:
        session = frame.sparkSession
        rows = frame.select(
            F.when(on_time, utc_hour("applied_at")).alias("hour"),
            F.when(on_time, F.col("addr_state")).alias("addr_state"),
            F.lit(1).cast("long").alias("applications"), F.col("loan_amnt").alias("total_amount"),
            "received_at")
        if batch_id > 0:
            before = _with_clock(session.read.schema(_HOUR_STATE).parquet(f"{states}/batch_id={batch_id - 1}"))
            rows = rows.unionByName(before.where(F.col("hour").isNull() | ~F.coalesce(_finished(), F.lit(False)))
                                    .withColumn("received_at", F.col("clock")).drop("clock"))
        marker = session.createDataFrame([(None, None, 0, None, None)], _HOUR_STATE)
        (rows.unionByName(marker).groupBy("hour", "addr_state")
         .agg(F.sum("applications").alias("applications"), F.sum("total_amount").alias("total_amount"),
              F.max("received_at").alias("received_at"))
         .write.mode("overwrite").parquet(f"{states}/batch_id={batch_id}"))
        state = _with_clock(session.read.schema(_HOUR_STATE).parquet(f"{states}/batch_id={batch_id}"))
        state.where(_finished()).select(*_HOUR_COLUMNS).write.mode("overwrite").parquet(
            f"{output.rstrip('/')}/batch_id={batch_id}")

    return _run_batches(firsts, write_batch, checkpoint, "hourly_applications", once)


def close_hours(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """Final hourly table of an exhausted source: finished hours plus those still open."""
    states = spark.read.schema(f"{_HOUR_STATE}, batch_id int").parquet(f"{checkpoint.rstrip('/')}/open-hours")
    last = states.agg(F.max("batch_id")).first()[0]
    still_open = _with_clock(states.where(F.col("batch_id") == last)).where(
        F.col("hour").isNotNull() & ~F.coalesce(_finished(), F.lit(False)))
    finished = spark.read.schema(f"{_HOUR_STATE}, batch_id int").parquet(output)
    # files that arrive out of order can finish an hour twice
    return (finished.select(*_HOUR_COLUMNS).unionByName(still_open.select(*_HOUR_COLUMNS)).groupBy("hour", "addr_state")
            .agg(F.sum("applications").alias("applications"), F.sum("total_amount").alias("total_amount")))
