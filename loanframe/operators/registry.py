"""Operators over the model store: runs, candidates, registry versions, promotion.

Each operator handles every experiment or model name in one pass: per-group
choices are single aggregations with ``min_by`` over an ordering struct
(partially aggregated before the shuffle, so a busy experiment never lands
whole in one task), and decisions are joins between those small results.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRODUCTION = "Production"
METRIC_NAMES = ["acc", "roc", "mse", "mae", "r2"]


def tag(name: str, tags: str = "tags") -> Column:
    """Value of tag ``name``; null when the key is absent."""
    return F.try_element_at(F.col(tags), F.lit(name))


def metric(name: str, metrics: str = "metrics") -> Column:
    """Logged metric ``name``; null when absent (NaN stays NaN)."""
    return F.try_element_at(F.col(metrics), F.lit(name))


def usable_score(c: Column) -> Column:
    """The score when present and not NaN, else null."""
    return F.when(c.isNotNull() & ~F.isnan(c), c)


def is_candidate(tags: str = "tags") -> Column:
    """The candidate tag is exactly 'true'."""
    return F.coalesce(tag("candidate", tags) == "true", F.lit(False))


def flat_runs(runs: DataFrame) -> DataFrame:
    """Runs with the candidate tag and the five logged metrics as columns."""
    return runs.select(
        "run_id", "run_name", "status", "start_time", "end_time",
        tag("candidate").alias("candidate"),
        *[metric(m).alias(m) for m in METRIC_NAMES])


def candidates(runs: DataFrame) -> DataFrame:
    """run_id, experiment_id of runs awaiting evaluation."""
    return runs.where(is_candidate()).select("run_id", "experiment_id")


def best_by_score(df: DataFrame, group: str, score: Column, eligible: Column,
                  key: str = "run_id") -> DataFrame:
    """Per ``group``: the eligible row with the highest score, ties to the lowest key.

    Groups without an eligible row keep a row with null key and score.
    """
    s = F.when(eligible, usable_score(score))
    order = F.when(s.isNotNull(), F.struct((-s).alias("neg"), F.col(key).alias("k")))
    return df.groupBy(group).agg(
        F.min_by(F.col(key), order).alias(key),
        F.max(s).alias("score"))


def best_model(runs: DataFrame) -> DataFrame:
    """experiment_id, run_id, roc of each experiment's best logged candidate."""
    best = best_by_score(runs, "experiment_id", metric("roc"), is_candidate())
    return best.select("experiment_id", "run_id", F.col("score").alias("roc"))


def latest_run(runs: DataFrame) -> DataFrame:
    """experiment_id, run_id, start_time of each experiment's latest run (ties: lowest run_id)."""
    order = F.struct((-F.unix_micros("start_time")).alias("t"), F.col("run_id").alias("k"))
    return runs.groupBy("experiment_id").agg(
        F.min_by("run_id", order).alias("run_id"),
        F.max("start_time").alias("start_time"))


def latest_version(versions: DataFrame) -> DataFrame:
    """name, version, run_id of each name's highest version in stage Production."""
    return (versions.where(F.col("stage") == PRODUCTION)
            .groupBy("name")
            .agg(F.max("version").alias("version"),
                 F.max_by("run_id", "version").alias("run_id")))


def production_history(versions: DataFrame, name: str) -> DataFrame:
    """since, version, run_id: from when on each version of ``name`` was its highest one in Production.

    A version registered after a higher one never comes into force; of those
    registered at one moment only the highest does.
    """
    started = (versions.where((F.col("name") == F.lit(name)) & (F.col("stage") == PRODUCTION))
               .groupBy(F.col("created_at").alias("since"))
               .agg(F.max("version").alias("version"), F.max_by("run_id", "version").alias("run_id")))
    before = Window.orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    return (started.withColumn("__before", F.max("version").over(before))
            .where(F.col("__before").isNull() | (F.col("version") > F.col("__before"))).drop("__before"))


def in_force(rows: DataFrame, history: DataFrame, at: str) -> DataFrame:
    """``rows`` with the version and run_id in force at the time in column ``at``; null before the first.

    An as-of join without a sort or shuffle of ``rows``: the moments of one
    name's promotions, which come to the driver, cut time into intervals, each
    row finds its interval by binary search and the interval gives the version.
    """
    promotions = history.orderBy("since").select(F.unix_micros("since").alias("since"), "version", "run_id").collect()
    # microseconds since the epoch are exact as doubles until the year 2255
    moment = rows.withColumn("__at", F.unix_micros(at).cast("double"))
    splits = [-math.inf, *[float(p["since"]) for p in promotions], math.inf]
    if len(splits) == 2:
        return rows.select("*", F.lit(None).cast("long").alias("version"), F.lit(None).cast("string").alias("run_id"))
    placed = Bucketizer(splits=splits, inputCol="__at", outputCol="__interval", handleInvalid="keep").transform(moment)
    intervals = rows.sparkSession.createDataFrame(
        [(float(k), p["version"], p["run_id"]) for k, p in enumerate(promotions, 1)], "__interval double, version long, run_id string")
    # a null time lands in the extra interval after the last one, which has no version
    return placed.join(F.broadcast(intervals), "__interval", "left").drop("__at", "__interval")


def next_versions(versions: DataFrame) -> DataFrame:
    """name, next_version: one more than each name's highest version."""
    return versions.groupBy("name").agg((F.max("version") + 1).alias("next_version"))


def promotion_decision(experiments: DataFrame, runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Per experiment: best logged candidate vs the production model's logged roc.

    A tie promotes; no production (or no usable logged roc for it) counts as
    -1; the production run itself is never promoted again.
    """
    best = best_model(runs).select(
        "experiment_id", F.col("run_id").alias("candidate_run_id"),
        F.col("roc").alias("candidate_roc"))
    prod = latest_version(versions).select(
        F.col("name").alias("model_name"), F.col("run_id").alias("production_run_id"))
    logged = runs.select(F.col("run_id").alias("production_run_id"),
                         usable_score(metric("roc")).alias("logged_roc"))
    out = (experiments.select("experiment_id", "model_name")
           .join(best, "experiment_id", "left")
           .join(prod, "model_name", "left")
           .join(logged, "production_run_id", "left"))
    production_roc = F.coalesce(F.col("logged_roc"), F.lit(-1.0))
    promote = (F.col("candidate_run_id").isNotNull()
               & (F.col("candidate_roc") >= production_roc)
               & ~F.col("candidate_run_id").eqNullSafe(F.col("production_run_id")))
    return out.select("experiment_id", "model_name", "candidate_run_id", "candidate_roc",
                      "production_run_id", production_roc.alias("production_roc"),
                      promote.alias("promote"))


def new_versions(decisions: DataFrame, versions: DataFrame,
                 run_col: str = "candidate_run_id", flag: str = "promote") -> DataFrame:
    """Registry rows to add: name, version (next for the name), run_id, stage Production.

    Two promotions for one name in the same decision table get consecutive
    versions in experiment_id order.
    """
    wins = decisions.where(F.col(flag)).select(
        F.col("model_name").alias("name"), F.col(run_col).alias("run_id"), "experiment_id")
    order = Window.partitionBy("name").orderBy("experiment_id")
    return (wins.join(next_versions(versions), "name", "left")
            .select("name",
                    (F.coalesce("next_version", F.lit(1)) + F.row_number().over(order) - 1)
                    .cast("long").alias("version"),
                    "run_id", F.lit(PRODUCTION).alias("stage")))


def promote_version(experiments: DataFrame, runs: DataFrame, versions: DataFrame) -> DataFrame:
    """The registry after promotion: every version unchanged plus one row per winner."""
    decisions = promotion_decision(experiments, runs, versions)
    kept = versions.select("name", "version", "run_id", "stage").dropDuplicates(["name", "version"])
    return kept.unionByName(new_versions(decisions, versions))


def cleared_tags(tags: str = "tags") -> Column:
    """The tag map with candidate 'true' turned into 'false'; other entries unchanged."""
    return F.transform_values(
        F.col(tags), lambda k, v: F.when((k == "candidate") & (v == "true"), F.lit("false"))
        .otherwise(v))


def clear_candidates(runs: DataFrame) -> DataFrame:
    """run_id and the new candidate tag after evaluation."""
    return runs.select("run_id",
                       F.try_element_at(cleared_tags(), F.lit("candidate")).alias("candidate"))


def experiment_summary(experiments: DataFrame, runs: DataFrame) -> DataFrame:
    """Per experiment: run counts by status, pending candidates, last start, best finished roc."""
    finished = F.col("status") == "FINISHED"
    per = runs.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(finished).alias("finished"),
        F.count_if(F.col("status").isin("FAILED", "KILLED")).alias("failed"),
        F.count_if(is_candidate()).alias("candidates"),
        F.max("start_time").alias("last_start"),
        F.max(F.when(finished, usable_score(metric("roc")))).alias("best_roc"))
    out = experiments.select("experiment_id", "model_name").join(per, "experiment_id", "left")
    return out.select("experiment_id", "model_name",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("runs", "finished", "failed", "candidates")],
                      "last_start", "best_roc")


def registry_consistency(versions: DataFrame, runs: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Versions whose run is missing, or whose saved model is missing or has mismatched lengths."""
    known_runs = runs.select("run_id", F.lit(True).alias("__run")).distinct()
    arts = artifacts.select("run_id", F.lit(True).alias("__art"),
                            (F.size("weights") != F.size("predictors")).alias("__bad"))
    v = (versions.select("name", "version", "run_id", "stage").dropDuplicates(["name", "version"])
         .join(known_runs, "run_id", "left").join(arts, "run_id", "left"))
    problem = (F.when(F.col("__run").isNull(), F.lit("missing_run"))
               .when(F.col("__art").isNull(), F.lit("missing_artifact"))
               .when(F.col("__bad"), F.lit("invalid_artifact")))
    return (v.select("name", "version", "run_id", "stage", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))
