"""Portfolio views of the clean loan book: vintages, states, grades, borrowers, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _bad():
    return F.col("bad_loan") == "true"


def vintage_default_rates(clean: DataFrame) -> DataFrame:
    """Per (issue_year, grade): loans, bad loans, bad rate and total net return."""
    return (clean.groupBy("issue_year", "grade")
            .agg(F.count(F.lit(1)).alias("loans"), F.count_if(_bad()).alias("bad_loans"),
                 F.sum("net").alias("total_net"))
            .select("issue_year", "grade", "loans", "bad_loans",
                    (F.col("bad_loans") / F.col("loans")).alias("bad_rate"), "total_net"))


def default_rate_by_state(clean: DataFrame) -> DataFrame:
    """Per stored addr_state: loans, bad loans and bad rate."""
    return (clean.groupBy("addr_state")
            .agg(F.count(F.lit(1)).alias("loans"), F.count_if(_bad()).alias("bad_loans"))
            .withColumn("bad_rate", F.col("bad_loans") / F.col("loans")))


def net_return_by_grade(clean: DataFrame) -> DataFrame:
    """Per stored grade: loans, amount lent, total and mean net return."""
    return (clean.groupBy("grade")
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.sum("loan_amnt").alias("total_loan_amnt"),
                 F.sum("net").alias("total_net"), F.avg("net").alias("avg_net")))


def repeat_borrowers(clean: DataFrame, member: str = "member_id", key: str = "id") -> DataFrame:
    """Borrowers with two or more distinct closed loans: loans, bad loans, total net.

    Both aggregations are partially aggregated before their shuffles: copies
    of a loan collapse within each task before rows move by (borrower, loan),
    and each task sums its loans per borrower before rows move by borrower, so
    neither a heavily copied loan nor a borrower with very many loans is
    gathered whole into one task.
    """
    loans = (clean.where(F.col(member).isNotNull())
             .groupBy(member, key)
             .agg(F.max(_bad().cast("int")).alias("bad"), F.first("net").alias("net")))
    return (loans.groupBy(member)
            .agg(F.count(F.lit(1)).alias("loans"), F.sum("bad").cast("long").alias("bad_loans"),
                 F.sum("net").alias("total_net"))
            .where(F.col("loans") >= 2))


def approx_distinct_borrowers(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per stored addr_state: HyperLogLog++ estimate of distinct non-null member ids."""
    return raw.groupBy("addr_state").agg(
        F.approx_count_distinct("member_id", rsd).alias("borrowers"))


def approx_rate_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per grade: number of parsed rates and approximate 10th, 50th, 90th percentiles."""
    q = F.percentile_approx("int_rate", [0.1, 0.5, 0.9], accuracy)
    return (clean.where(F.col("int_rate").isNotNull())
            .groupBy("grade").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("grade", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def _value_counts(df: DataFrame, features: list[str]) -> DataFrame:
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
        for f in features])).alias("kv")).select("kv.*")
    return stacked.groupBy("feature", "value").count()


def population_stability(reference: DataFrame, current: DataFrame,
                         features: list[str] | tuple = ("grade", "term", "purpose",
                                                       "home_ownership")) -> DataFrame:
    """Per feature: number of values seen and the population stability index.

    Shares are value rows over population rows (null is a value of its own);
    psi sums (current - reference) * ln(current / reference) over values present
    in both populations.
    """
    features = list(features)
    ref = _value_counts(reference, features).withColumnRenamed("count", "ref_n")
    cur = _value_counts(current, features).withColumnRenamed("count", "cur_n")
    ref_total = ref.groupBy("feature").agg(F.sum("ref_n").alias("ref_total"))
    cur_total = cur.groupBy("feature").agg(F.sum("cur_n").alias("cur_total"))
    joined = ref.join(cur, (ref["feature"] == cur["feature"])
                      & ref["value"].eqNullSafe(cur["value"]), "full_outer").select(
        F.coalesce(ref["feature"], cur["feature"]).alias("feature"), "ref_n", "cur_n")
    shares = (joined.join(ref_total, "feature", "left").join(cur_total, "feature", "left")
              .select("feature", (F.col("ref_n") / F.col("ref_total")).alias("r"),
                      (F.col("cur_n") / F.col("cur_total")).alias("c")))
    term = F.when((F.col("r") > 0) & (F.col("c") > 0),
                  (F.col("c") - F.col("r")) * F.log(F.col("c") / F.col("r")))
    return shares.groupBy("feature").agg(
        F.count(F.lit(1)).alias("values"),
        F.coalesce(F.sum(term), F.lit(0.0)).alias("psi"))
