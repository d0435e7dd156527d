"""Streams over files landing in a folder: restarts lose nothing and add nothing."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from loanframe.operators import cleaning
from loanframe.plans import streams
from loanframe.plans.applications import production_model
from loanframe.plans.loans import raw_loans
from loanframe.plans.portfolio import applications
from loanframe.sources.tables import read_table
from loanframe.streaming import jobs


def _land(df, folder, parts, order=None):
    """Write ``df`` as ``parts`` files into ``folder`` (test input built from the tables).

    With ``order``, the files land one after another in that column's order
    (later file times for later rows), as an arriving feed would.
    """
    if order is None:
        df.repartition(parts).write.mode("overwrite").parquet(folder)
        return
    os.makedirs(folder, exist_ok=True)
    ranked = df.withColumn("__slice", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        staging = f"{folder}-staging-{i}"
        ranked.where(F.col("__slice") == i).drop("__slice").coalesce(1).write.parquet(staging)
        for name in sorted(os.listdir(staging)):
            if name.startswith("part-"):
                target = os.path.join(folder, f"part-{i:04d}.parquet")
                os.rename(os.path.join(staging, name), target)
                os.utime(target, (1_600_000_000 + i, 1_600_000_000 + i))


def test_clean_stream_resumes_without_loss_or_duplicates(spark, small, tmp_path):
    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    raw = raw_loans(spark, small)
    _land(raw, src, 4)
    jobs.stream_clean_loans(spark, src, out, ckpt, pattern="part-*", files_per_batch=1)
    first = spark.read.parquet(out).count()
    # a second run on the same checkpoint finds nothing new
    jobs.stream_clean_loans(spark, src, out, ckpt, pattern="part-*", files_per_batch=1)
    assert spark.read.parquet(out).count() == first == cleaning.clean_loans(raw).count()
    # new files landing later are picked up exactly once
    extra = str(tmp_path / "src2")
    _land(raw.limit(100), extra, 1)
    for f in os.listdir(extra):
        if f.startswith("part-"):
            os.rename(os.path.join(extra, f), os.path.join(src, "part-late-" + f[5:]))
    jobs.stream_clean_loans(spark, src, out, ckpt, pattern="part-*", files_per_batch=1)
    assert spark.read.parquet(out).count() == first + cleaning.clean_loans(raw.limit(100)).count()


def test_score_stream_drops_redeliveries_across_batches(spark, small, tmp_path):
    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    apps = applications(spark, small)
    _land(apps, src, 3, order="received_at")
    version, model = production_model(spark, small)
    codes = read_table(spark, small, "category_codes")
    jobs.stream_score_applications(spark, src, out, ckpt, model, version, codes,
                                   pattern="part-*", files_per_batch=1)
    jobs.stream_score_applications(spark, src, out, ckpt, model, version, codes,
                                   pattern="part-*", files_per_batch=1)
    scored = spark.read.parquet(out)
    assert scored.count() == apps.select("app_id").distinct().count()
    firsts = apps.groupBy("app_id").agg(F.min("received_at").alias("t"))
    assert scored.join(firsts, (scored.app_id == firsts.app_id)
                       & (scored.first_received_at == firsts.t)).count() == scored.count()


def test_hourly_stream_counts_each_application_once(spark, small, tmp_path):
    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    template = applications(spark, small).limit(1).drop("app_id", "applied_at", "received_at", "addr_state", "loan_amnt")
    # Applications made up for the test: (id, applied, received, state, amount).
    rows = [(1, "2019-01-01 10:05", "2019-01-01 10:06", "CA", 10.0), (2, "2030-01-01 00:00", "2019-01-01 10:07", "CA", 5.0),
            (3, "2019-01-01 10:59", "2019-01-01 11:00", "CA", 20.0), (4, "2019-01-01 00:00", "2019-01-09 00:00", "CA", 1.0),
            (1, "2019-01-08 10:05", "2019-01-09 10:06", "NY", 10.0), (5, "2019-01-09 12:00", "2019-01-09 12:01", None, 7.0)]
    made = spark.createDataFrame(rows, "app_id long, applied string, received string, addr_state string, loan_amnt double").select(
        "app_id", F.to_timestamp("applied").alias("applied_at"), F.to_timestamp("received").alias("received_at"), "addr_state", "loan_amnt")
    apps = made.crossJoin(template).select(applications(spark, small).columns)
    _land(apps, src, 3, order="received_at")
    for _ in range(2):  # the second run finds nothing new
        jobs.stream_hourly_applications(spark, src, out, ckpt, pattern="part-*", files_per_batch=1)
    assert spark.read.parquet(out).count() == 1  # only the first hour can no longer change
    found = jobs.close_hours(spark, out, ckpt).select(F.date_format("hour", "yyyy-MM-dd HH"), "addr_state", "applications", "total_amount")
    assert {tuple(r) for r in found.collect()} == {
        ("2019-01-01 10", "CA", 2, 30.0), ("2030-01-01 00", "CA", 1, 5.0), ("2019-01-09 12", None, 1, 7.0)}


def _in_parts(spark, small, folder, names):
    """The named tables again, each as a folder of several files."""
    for name in names:
        read_table(spark, small, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _same_rows(found, expected):
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected).isEmpty()


def test_clean_stream_reads_a_table_of_several_files(spark, small, tmp_path):
    parts = _in_parts(spark, small, tmp_path, ["raw_loans"])
    _same_rows(streams.stream_clean_loans(spark, parts), streams.stream_clean_loans(spark, small))


def test_hourly_stream_reads_a_table_of_several_files(spark, small, tmp_path):
    parts = _in_parts(spark, small, tmp_path, ["loan_applications"])
    _same_rows(streams.stream_hourly_applications(spark, parts), streams.stream_hourly_applications(spark, small))


def test_score_stream_reads_a_table_of_several_files(spark, small, tmp_path):
    parts = _in_parts(spark, small, tmp_path, ["loan_applications", "model_artifacts", "model_versions", "category_codes"])
    _same_rows(streams.stream_score_applications(spark, parts), streams.stream_score_applications(spark, small))
