"""Prepare a training corpus: drop toxic and near-duplicate documents, cut leaks and secrets, mix the sources."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, functions as F

from loanframe.llm.contamination import cut_contamination
from loanframe.llm.mixing import mix_sources
from loanframe.llm.scratch import materialize
from loanframe.llm.secrets import redact_secrets
from loanframe.llm.simhash import simhash_groups
from loanframe.llm.toxicity import learned_toxicity


def by_row(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """Let a stage that joins on doc_id treat each row as a document of its own, also where doc_id is null or repeated."""
    @wraps(stage)
    def run_keyed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
            return stage(spark, docs, sf_dir)
        # Keys follow doc_id, so the smallest id still comes first; rows without one come last.
        ordered = docs.withColumn("_given_id", F.col("doc_id")).orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
        keyed = materialize(ordered.withColumn("doc_id", F.monotonically_increasing_id()))
        return stage(spark, keyed, sf_dir).withColumn("doc_id", F.col("_given_id")).drop("_given_id")

    return run_keyed


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents scored below 0.3, as null and empty texts are; without labels all stay."""
    return learned_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), "_score").filter("_score < 0.3").drop("_score")


@by_row
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group; texts without words are one group."""
    return docs.join(simhash_groups(docs).filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; null and empty texts stay as they are."""
    return cut_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


@by_row
def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark; null and empty texts stay as they are."""
    return redact_secrets(docs)


@by_row
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the mix takes, with their words (size) and how many of them it takes, repeats counted (taken).

    Null and empty texts have no words and go. Columns named size or taken are replaced.
    """
    return docs.drop("size", "taken").join(mix_sources(docs).filter("taken > 0").select("doc_id", "size", "taken"), "doc_id")


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("benchmark", cut_benchmark), ("secrets", hide_secrets), ("mixing", mix)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each stored before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
