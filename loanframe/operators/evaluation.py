"""Measuring a model's predictions and margins on labelled loans.

Hard-label metrics are one partial aggregation of confusion counts. The
margin-based ROC AUC is the Mann-Whitney statistic, computed with bounded
state: rows are grouped by margin, and running counts of good rows are taken
over sorted ranges of margins.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanframe.functions.metrics import confusion_sums, metric_columns, sigmoid
from loanframe.operators.ranking import sum_below

METRICS = ["acc", "roc", "mse", "mae", "r2"]


def with_metrics(counts: DataFrame, keys: list[str] | tuple = ()) -> DataFrame:
    """Counts table (keys, tp, fp, tn, fn) -> keys, rows, tp, fp, tn, fn and the five metrics."""
    m = metric_columns()
    return counts.select(*keys, m["rows"].alias("rows"), "tp", "fp", "tn", "fn",
                         *[m[k].alias(k) for k in METRICS])


def confusion(scored: DataFrame, keys: list[str] | tuple = (),
              label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tp, fp, tn, fn per group of ``keys`` (one row overall when no keys)."""
    if keys:
        return scored.groupBy(*keys).agg(*confusion_sums(label, prediction))
    return scored.agg(*confusion_sums(label, prediction))


def metric_report(scored: DataFrame, keys: list[str] | tuple = ()) -> DataFrame:
    """rows, confusion counts and acc, roc, mse, mae, r2 per group of ``keys``."""
    return with_metrics(confusion(scored, keys), keys)


def auc_exact(scored: DataFrame, margin: str = "margin", label: str = "label",
              buckets: int | None = None, keys: list[str] | tuple = ()) -> DataFrame:
    """positives, negatives and the exact margin-based ROC AUC (ties count one half), per group of ``keys``.

    auc = sum over bad rows of (good rows with lower margin + half the good
    rows with an equal margin) / (positives * negatives). Keys must not be null.
    """
    keys = list(keys)
    by_margin = (scored.groupBy(*keys, F.col(margin).alias("m"))
                 .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")))
    ranked = sum_below(by_margin, ["m"], "neg", "below", keys, buckets)
    agg = ranked.groupBy(*keys).agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("pos") * (F.col("below") + F.col("neg") / 2.0)).alias("wins"))
    return agg.select(
        *keys, F.coalesce("positives", F.lit(0)).alias("positives"),
        F.coalesce("negatives", F.lit(0)).alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("wins") / (F.col("positives").cast("double") * F.col("negatives")))
        .alias("auc"))


def auc_approx(scored: DataFrame, margin: str = "margin", label: str = "label",
               bins: int = 1000) -> DataFrame:
    """positives, negatives and an approximate margin-based AUC in two scans.

    The first scan sketches the margin quantiles of each label, the second
    counts rows per bin between them; rows sharing a bin count as ties. A bin
    holds about 1/``bins`` of either label besides rows tied on one margin, so
    the error stays near that share wherever the margins lie.
    """
    points = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    sketches = (scored.where(F.col(label).isin(0, 1)).groupBy(label)
                .agg(F.percentile_approx(margin, points, F.lit(10 * bins)).alias("cuts")).collect())
    cuts = sorted({c for r in sketches for c in r["cuts"] or [] if math.isfinite(c)})
    binned = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol=margin, outputCol="bin",
                        handleInvalid="keep").transform(scored.select(margin, label))
    bins = (binned.groupBy("bin")
            .agg(F.count_if(F.col(label) == 1).alias("pos"),
                 F.count_if(F.col(label) == 0).alias("neg")))
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bins.withColumn("below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    agg = ranked.agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("pos") * (F.col("below") + F.col("neg") / 2.0)).alias("wins"))
    return agg.select(
        F.coalesce("positives", F.lit(0)).alias("positives"),
        F.coalesce("negatives", F.lit(0)).alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("wins") / (F.col("positives").cast("double") * F.col("negatives")))
        .alias("auc"))


def calibration_bands(scored: DataFrame, margin: str = "margin", label: str = "label",
                      bands: int = 10) -> DataFrame:
    """Per probability band floor(10 q) (10 counted as 9): rows, mean q, observed bad rate."""
    q = sigmoid(margin)
    band = F.least(F.floor(q * bands), F.lit(bands - 1)).cast("int")
    return (scored.select(band.alias("band"), q.alias("q"), F.col(label).alias("y"))
            .groupBy("band")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg("q").alias("mean_probability"),
                 F.avg("y").alias("bad_rate")))


def approval_curve(scored: DataFrame, key: str = "id") -> DataFrame:
    """What approving the safest p percent of the rows gives, for p from 1 to 100.

    ``scored`` holds margin, label, net and ``key``. The ceil(p n / 100) rows of
    the lowest margins are approved, ties by key. Each row counts at the lowest
    percentage that approves it; sums over those up to 100 counts give the curve.
    Output: approval_pct, approved, cutoff (highest margin approved), bad_rate
    and total_net (null as 0); no rows without input.
    """
    placed = sum_below(scored.withColumn("__one", F.lit(1)), ["margin", key], "__one", "before")
    rows = placed.count()
    if not rows:
        return scored.sparkSession.createDataFrame([], "approval_pct int, approved long, cutoff double, bad_rate double, total_net double")
    first = F.expr(f"cast(before * 100 div {rows} + 1 as int)")
    steps = placed.groupBy(first.alias("approval_pct")).agg(
        F.count(F.lit(1)).alias("n"), F.max("margin").alias("margin"), F.sum("label").alias("bad"), F.sum(F.coalesce("net", F.lit(0.0))).alias("net"))
    so_far = Window.orderBy("approval_pct").rowsBetween(Window.unboundedPreceding, 0)
    every = scored.sparkSession.range(1, 101).select(F.col("id").cast("int").alias("approval_pct")).join(steps, "approval_pct", "left")
    return every.select("approval_pct", F.sum("n").over(so_far).alias("approved"), F.max("margin").over(so_far).alias("cutoff"),
                        (F.sum("bad").over(so_far) / F.sum("n").over(so_far)).alias("bad_rate"), F.sum("net").over(so_far).alias("total_net"))


def information_values(clean: DataFrame, text: list[str], numbers: list[str], bins: int = 10) -> DataFrame:
    """predictor, bins, iv: how well each column alone separates good from bad loans.

    ``clean`` holds the columns and a 0/1 ``label``. Each text is a bin; numbers
    fall into up to ``bins`` bins by the share of lower values, so equal values
    share one; missing values are a bin of their own. With a bin's shares g of
    all good and b of all bad rows, at least 0.0001 each, iv sums (g - b) ln(g / b)
    over the bins; null when a class is absent.
    """
    pairs = [F.struct(F.lit(c).alias("predictor"), F.col(c).alias("word"), F.lit(None).cast("double").alias("number")) for c in text] + [
        F.struct(F.lit(c).alias("predictor"), F.lit(None).cast("string").alias("word"), F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("number")) for c in numbers]
    values = (clean.select("label", F.explode(F.array(*pairs)).alias("v")).groupBy("v.predictor", "v.word", "v.number")
              .agg(F.count_if(F.col("label") == 0).alias("good"), F.count_if(F.col("label") == 1).alias("bad"))
              .withColumn("present", F.when(F.col("number").isNotNull(), F.col("good") + F.col("bad")).otherwise(0)))
    placed = sum_below(values, ["number", "word"], "present", "lower", ["predictor"])
    whole = placed.groupBy("predictor").agg(*[F.sum(c).alias(f"all_{c}") for c in ("good", "bad", "present")])
    place = F.when(F.col("number").isNotNull(), F.expr(f"lower * {bins} div all_present"))
    binned = (placed.join(F.broadcast(whole), "predictor").groupBy("predictor", "word", place.alias("place"), "all_good", "all_bad")
              .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")))
    g, b = (F.greatest(F.try_divide(c, f"all_{c}"), F.lit(0.0001)) for c in ("good", "bad"))
    both = (F.col("all_good") > 0) & (F.col("all_bad") > 0)
    return binned.groupBy("predictor").agg(F.count(F.lit(1)).alias("bins"), F.sum(F.when(both, (g - b) * F.ln(g / b))).alias("iv"))
