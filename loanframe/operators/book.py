"""The loan book as a whole: who owes what, how large the book is over time, and its totals.

Every loan counts once, whatever its status: repeated deliveries of a loan are
copies, of which any one stands.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanframe import schema as S
from loanframe.functions.parsing import extract_year, month_index, month_start, zero_fill
from loanframe.operators.sizing import materialize


def distinct_loans(raw: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of every loan id, once; only these columns are read and shuffled."""
    return raw.select("id", *columns).dropDuplicates(["id"])


def loans_by_member(raw: DataFrame) -> DataFrame:
    """Per borrower: loans, bad loans, open loans and what the open ones still owe.

    An open loan owes its amount minus the payments so far, at least 0; missing
    payments count as 0. Loans without member_id belong to nobody.
    """
    loans = distinct_loans(raw.where(F.col("member_id").isNotNull()), ["member_id", "loan_status", "loan_amnt", "total_pymnt"])
    open_ = F.coalesce(F.col("loan_status").isin(S.OPEN_STATUSES), F.lit(False))
    bad = F.coalesce(F.col("loan_status").isin([s for s in S.CLOSED_STATUSES if s != S.GOOD_STATUS]), F.lit(False))
    owed = F.greatest(F.col("loan_amnt") - zero_fill("total_pymnt"), F.lit(0.0))
    return loans.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(bad).alias("bad_loans"), F.count_if(open_).alias("open_loans"),
        F.sum(F.when(open_, owed).otherwise(0.0)).alias("outstanding"))


def applicant_history(apps: DataFrame, raw: DataFrame) -> DataFrame:
    """The loans of each applicant; ``apps`` holds app_id and member_id, each application once.

    Loans are summed per borrower before the join, so a borrower with very many
    loans is one row there. Applications without member_id match nothing; a
    second join key spreads them over all tasks.
    """
    history = loans_by_member(raw).withColumn("__spread", F.lit(0).cast("long"))
    spread = F.when(F.col("member_id").isNull(), F.col("app_id")).otherwise(0)
    joined = apps.select("app_id", "member_id", spread.alias("__spread")).join(history, ["member_id", "__spread"], "left")
    return joined.select("app_id", "member_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("loans", "bad_loans", "open_loans")],
                         F.coalesce("outstanding", F.lit(0.0)).alias("outstanding"))


def open_by_month(raw: DataFrame) -> DataFrame:
    """month, issued, ended, open_loans and open_amount for every month from the first to the last event.

    A loan opens in its issue month and, once closed, ends in the month of its
    last payment. Loans of other statuses are left out, as are those without a
    readable month they need or that end before they begin. Each loan gives one
    or two changes of the book, summed per month; loans are never repeated for
    the months they are open. The running sum goes over one row per month.
    """
    loans = distinct_loans(raw, ["issue_d", "last_pymnt_d", "loan_status", "loan_amnt"])
    closed = F.col("loan_status").isin(S.CLOSED_STATUSES)
    spans = loans.where(F.col("loan_status").isin([*S.CLOSED_STATUSES, *S.OPEN_STATUSES])).select(
        month_index("issue_d").alias("begin"), F.when(closed, month_index("last_pymnt_d")).alias("end"), closed.alias("closed"), "loan_amnt")
    known = spans.where(F.col("begin").isNotNull() & (~F.col("closed") | (F.col("end") >= F.col("begin"))))
    changes = known.select("loan_amnt", F.explode(F.array_compact(F.array(
        F.struct(F.col("begin").alias("month"), F.lit(1).alias("sign")),
        F.when(F.col("closed"), F.struct(F.col("end").alias("month"), F.lit(-1).alias("sign")))))).alias("change"))
    monthly = changes.groupBy("change.month").agg(
        F.count_if(F.col("change.sign") == 1).alias("issued"), F.count_if(F.col("change.sign") == -1).alias("ended"),
        F.sum(F.col("change.sign") * F.col("loan_amnt")).alias("amount"))
    months = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("month"))
    filled = months.join(monthly, "month", "left").fillna(0)
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = filled.withColumn("open_loans", F.sum(F.col("issued") - F.col("ended")).over(so_far)).withColumn("so_far", F.sum("amount").over(so_far))
    return running.select(month_start("month").alias("month"), "issued", "ended", "open_loans",
                          F.when(F.col("open_loans") > 0, F.col("so_far")).otherwise(0.0).alias("open_amount"))


def payments_due(raw: DataFrame) -> DataFrame:
    """month, loans and scheduled: instalments that open loans owe in each month after the book's last one.

    The last month is the latest in which any loan was issued or paid. An
    instalment falls due in every month of a loan's term after its issue month,
    so each loan drops out once and the sums run backwards over the months in
    which loans end. Open loans without a readable issue month or term are left out.
    """
    last = raw.agg(F.max(F.greatest(month_index("issue_d"), month_index("last_pymnt_d")))).first()[0]
    loans = distinct_loans(raw.where(F.col("loan_status").isin(S.OPEN_STATUSES)), ["issue_d", "term", "installment"])
    term = F.regexp_extract("term", "[0-9]+", 0).try_cast("int")
    ends = (loans.select((month_index("issue_d") + term).alias("end"), "installment").where(F.col("end") > F.lit(last))
            .groupBy("end").agg(F.count(F.lit(1)).alias("n"), F.sum("installment").alias("sum")))
    months = ends.agg(F.max("end").alias("to")).where("to is not null").select(F.explode(F.sequence(F.lit(last) + 1, "to")).alias("end"))
    later = Window.orderBy(F.col("end").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return months.join(ends, "end", "left").select(month_start("end").alias("month"), F.sum("n").over(later).alias("loans"),
                                                   F.sum("sum").over(later).alias("scheduled"))


def portfolio_totals(raw: DataFrame) -> DataFrame:
    """Totals by issue year, grade and state, for every combination of the three and of fewer of them.

    ``all_years``, ``all_grades`` and ``all_states`` mark the columns a row sums
    over; a null beside a false mark is a missing value, which is a group of its own.
    Loans are first summed per borrower and combination. Each borrower then gives
    one row per group they belong to, and tasks only keep sums per group.
    """
    columns, marks = ["issue_year", "grade", "addr_state"], ["all_years", "all_grades", "all_states"]
    loans = distinct_loans(raw, ["member_id", "issue_d", "grade", "addr_state", "loan_amnt", "loan_status"]).withColumn("issue_year", extract_year("issue_d"))
    closed = F.col("loan_status").isin(S.CLOSED_STATUSES)
    sums = ["loans", "total_loan_amnt", "closed_loans", "bad"]
    held = materialize(loans.groupBy("member_id", *columns).agg(
        F.count(F.lit(1)).alias("loans"), F.sum("loan_amnt").alias("total_loan_amnt"), F.count_if(closed).alias("closed_loans"),
        F.count_if(closed & (F.col("loan_status") != S.GOOD_STATUS)).alias("bad")))
    totals = held.groupBy(*columns).agg(*[F.sum(c).alias(c) for c in sums]).cube(*columns).agg(
        *[(F.grouping(c) == 1).alias(mark) for c, mark in zip(columns, marks)], *[F.sum(c).alias(c) for c in sums])

    def groups(summed: tuple) -> Column:
        """The groups that a borrower's loans fall into when the marked columns are summed over."""
        return F.array_distinct(F.transform("own", lambda x: F.struct(
            *[F.lit(s).alias(mark) for s, mark in zip(summed, marks)],
            *[F.when(F.lit(not s), x[c]).alias(c) for s, c in zip(summed, columns)])))

    members = held.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(F.collect_list(F.struct(*columns)).alias("own"))
    borrowers = (members.select(F.explode(F.concat(*[groups(summed) for summed in product((False, True), repeat=3)])).alias("group"))
                 .groupBy("group").agg(F.count(F.lit(1)).alias("borrowers")).select("group.*", "borrowers"))
    return (totals.where("loans > 0").unionByName(borrowers, allowMissingColumns=True).groupBy(*marks, *columns)
            .agg(*[F.sum(c).alias(c) for c in (*sums, "borrowers")])
            .select(*marks, *columns, "loans", F.coalesce("borrowers", F.lit(0)).alias("borrowers"), "total_loan_amnt",
                    "closed_loans", F.try_divide("bad", "closed_loans").alias("bad_rate")))


def redelivered_changes(deliveries: DataFrame, key: str = "app_id", at: str = "received_at") -> DataFrame:
    """Every column value that differs from the delivery received just before, one row each, values as text.

    Rows with one ``key`` and time are one delivery, for which the least row
    stands. A value that changes and changes back gives two rows; null equals
    null only.
    """
    columns = [c for c in deliveries.columns if c not in (key, at)]
    single = deliveries.groupBy(key, at).agg(F.min(F.struct(*columns)).alias("new"))
    order = Window.partitionBy(key).orderBy(at)
    pairs = (single.withColumn("previous", F.lag(F.struct(F.col(at).alias("at"), F.col("new").alias("row"))).over(order))
             .where(F.col("previous").isNotNull() & ~F.col("new").eqNullSafe(F.col("previous.row"))))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"previous.row.{c}")),
               F.struct(F.lit(c).alias("column_name"), F.col(f"previous.row.{c}").cast("string").alias("old_value"),
                        F.col(f"new.{c}").cast("string").alias("new_value"))) for c in columns]))
    return pairs.select(key, at, F.col("previous.at").alias(f"previous_{at}"), F.explode(differing).alias("change")).select(
        key, at, f"previous_{at}", "change.*")
