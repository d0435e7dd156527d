"""Repeatable train/test splits keyed on the loan id.

The hash split is a row-level expression: no shuffle, no dependence on
partitioning, and adding rows never moves an existing id. The exact split
orders rows by the same hash and cuts at ceil(0.3 n) without a global sort.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanframe.schema import SPLIT_CUT, SPLIT_SALT, TEST_SHARE

# Hash prefix length (hex digits) used to find the bucket that holds the cut:
# at most 16**4 = 65,536 bucket counts, whatever the number of rows.
_PREFIX_DIGITS = 4


def split_hash(key: str = "id", salt: str = SPLIT_SALT) -> Column:
    """MD5 of '<salt>:<key in decimal>' as 32 lower-case hex digits."""
    return F.md5(F.concat(F.lit(f"{salt}:"), F.col(key).cast("string")))


def is_test(key: str = "id", salt: str = SPLIT_SALT, cut: str = SPLIT_CUT) -> Column:
    """True for test rows: the split hash sorts below the cut."""
    return split_hash(key, salt) < F.lit(cut)


def with_test_flag(df: DataFrame, key: str = "id") -> DataFrame:
    """``df`` with a boolean ``is_test`` column from the hash split."""
    return df.withColumn("is_test", is_test(key))


def exact_test_count(n: int, share: float = TEST_SHARE) -> int:
    """ceil(share * n) computed without floating-point surprises for share 0.3."""
    if share == TEST_SHARE:
        return (3 * n + 9) // 10
    return math.ceil(share * n)


def split_exact(df: DataFrame, key: str = "id", share: float = TEST_SHARE) -> DataFrame:
    """``df`` with ``is_test`` true on exactly ceil(share * n) rows.

    Rows are ordered by (split hash, key). Instead of sorting all rows the cut
    is located in three small steps:

    1. count rows per 4-hex-digit hash prefix (at most 65,536 groups) and find
       the prefix whose running count crosses the cut;
    2. inside that prefix only, count rows per (hash, key) and find the key at
       the cut and how many of its copies still belong to the test side;
    3. if the cut falls between copies of that key, take the copies with the
       lowest row positions (``monotonically_increasing_id`` of the scan),
       located with per-partition counts, so a key with many copies is never
       gathered into one task.

    The rows are then flagged with row-level comparisons. The input must be
    deterministic (a file scan and narrow transformations), since it is read
    more than once.
    """
    spark = df.sparkSession
    h = split_hash(key)
    rows = df.select(F.col(key).alias("__k"), h.alias("__h"),
                     F.monotonically_increasing_id().alias("__pos"))
    prefix = F.substring("__h", 1, _PREFIX_DIGITS)

    counts = rows.groupBy(prefix.alias("__p")).count().collect()
    n = sum(r["count"] for r in counts)
    k = exact_test_count(n, share)
    flagged = df.withColumn("__h", h).withColumn("__pos", F.monotonically_increasing_id())
    if k <= 0:
        return flagged.select(*df.columns, F.lit(False).alias("is_test"))
    if k >= n:
        return flagged.select(*df.columns, F.lit(True).alias("is_test"))

    before = 0
    cut_prefix = None
    for r in sorted(counts, key=lambda r: r["__p"]):
        if before + r["count"] >= k:
            cut_prefix = r["__p"]
            break
        before += r["count"]
    need = k - before

    in_prefix = (rows.where(prefix == cut_prefix)
                 .groupBy("__h", "__k").count())
    order = Window.orderBy("__h", "__k").rowsBetween(Window.unboundedPreceding, -1)
    located = (in_prefix
               .withColumn("__before", F.coalesce(F.sum("count").over(order), F.lit(0)))
               .where((F.col("__before") < need) & (F.col("__before") + F.col("count") >= need))
               .collect())[0]
    cut_hash, cut_key = located["__h"], located["__k"]
    copies_in = need - located["__before"]

    position_cut = None
    if copies_in < located["count"]:
        hot = rows.where((F.col("__h") == cut_hash) & (F.col("__k") == cut_key))
        per_part = (hot.groupBy(F.shiftright("__pos", 33).alias("__part"))
                    .count().orderBy("__part").collect())
        taken = 0
        for r in per_part:
            if taken + r["count"] >= copies_in:
                local = copies_in - taken
                position_cut = (hot.where(F.shiftright("__pos", 33) == r["__part"])
                                .select("__pos").orderBy("__pos").limit(local)
                                .agg(F.max("__pos")).collect()[0][0])
                break
            taken += r["count"]

    before_cut = (F.col("__h") < F.lit(cut_hash)) | (
        (F.col("__h") == F.lit(cut_hash)) & (F.col(key) < F.lit(cut_key)))
    at_cut = (F.col("__h") == F.lit(cut_hash)) & (F.col(key) == F.lit(cut_key))
    if position_cut is None:
        test = before_cut | at_cut
    else:
        test = before_cut | (at_cut & (F.col("__pos") <= F.lit(position_cut)))
    return flagged.select(*df.columns, test.alias("is_test"))
