"""Mix document sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window as W, functions as F

from loanframe.llm.scratch import materialize

WORDS = r"[^\x20\x09-\x0D]+"


def running_total(frame: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Add the running sum of `value` in the total order of `order`, from per-range sums and sums within ranges."""
    placed = materialize(frame.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sums = placed.groupBy("_range").agg(F.sum(value).alias("_sum"))
    offsets = sums.select("_range", (F.sum("_sum").over(W.orderBy("_range")) - F.col("_sum")).alias("_before"))
    inside = F.sum(value).over(W.partitionBy("_range").orderBy(*order).rowsBetween(W.unboundedPreceding, 0))
    return placed.withColumn("_inside", inside).join(F.broadcast(offsets), "_range").withColumn(
        name, F.col("_inside") + F.col("_before")).drop("_range", "_inside", "_before")


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every document.

    Sources by name, null last, get `weights` in turn. Each copy of a shuffled
    document gets a finish time, the words of its source so far divided by the
    weight; the copies with the earliest times are taken until `share` of all
    words is reached. A source gives each document at most `repeats` times.
    Null and empty texts have size 0 and give nothing; an empty table gives no rows.
    """
    sized = materialize(documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = running_total(sources.withColumn("_last", F.col("source").isNull().cast("int")).withColumn("_one", F.lit(1)), ["_last", "source"], "_one", "rank")
    turn = ((F.col("rank") - 1) % len(weights)).cast("int")
    sources = materialize(sources.select("source", "source_size", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double").alias("weight")))
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, -1.0
    while level > before:
        before = level
        full = F.col("source_size") * repeats <= F.col("weight") * level
        spent, open_weight = sources.agg(F.sum(F.when(full, F.col("source_size") * repeats).otherwise(0)), F.sum(F.when(~full, F.col("weight")))).first()
        level = max(level, (budget - spent) / open_weight) if open_weight else level
    sources = sources.withColumn("target", F.least(F.col("source_size") * float(repeats), F.col("weight") * level))
    shuffled = running_total(sized.withColumn("_place", F.xxhash64("doc_id", F.lit("mix"))), ["source", "_place", "doc_id"], "size", "_run")
    starts = shuffled.groupBy("source").agg(F.min(F.col("_run") - F.col("size")).alias("_start"))
    sources = sources.join(starts, sources["source"].eqNullSafe(starts["source"])).select(sources["*"], "_start")
    queued = shuffled.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).select(
        "doc_id", "size", "source_size", "target", "weight", (F.col("_run") - F.col("_start")).alias("_run"))
    copies = queued.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))).withColumn(
        "finish", (F.col("_run") + F.col("copy") * F.col("source_size")) / F.col("weight"))
    taken = running_total(copies, ["finish", "doc_id", "copy"], "size", "_total")
    return taken.groupBy("doc_id").agg(F.first("size").alias("size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"),
                                       F.sum(F.when(F.col("_total") <= budget, F.col("size")).otherwise(0)).alias("taken"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the weighted mix of all sources takes."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
