"""Audit how text filters act together: what each removes at every place of every order."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType

from loanframe.llm.scratch import materialize

#: The filters in bit order. A document fails A with under 200 words, B if under half of its words are distinct,
#: C with over 2% capital letters, D with one of the symbols #$%&*| and E if an earlier document has the same text.
FILTERS = "ABCDE"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"

#: One row for each way to start an order and each set of failed filters (mask), reached by adding an unused letter
#: to a shorter start. `earlier` says that a filter before the last one removed the documents of the mask.
STEPS_SQL = """
WITH RECURSIVE steps AS (
  SELECT '' AS prefix, 0 AS applied, 0 AS bit, mask, false AS earlier FROM (SELECT DISTINCT mask FROM {cells})
  UNION ALL
  SELECT concat(prefix, substr(:filters, place, 1)), applied | shiftleft(1, place - 1), shiftleft(1, place - 1),
         mask, (mask & applied) > 0
  FROM steps LATERAL VIEW explode(filter(sequence(1, length(:filters)), p -> (applied & shiftleft(1, p - 1)) = 0)) AS place
)
SELECT prefix, mask, NOT earlier AND (mask & bit) = 0 AS kept, NOT earlier AND (mask & bit) > 0 AS removed,
       earlier AND (mask & bit) > 0 AS redundant, mask = bit AS unique_fail
FROM steps WHERE bit > 0
"""


@F.pandas_udf(IntegerType())
def _text_faults(texts: pd.Series) -> pd.Series:
    """Bits of the filters A to D that each text fails."""
    def bits(text: str) -> int:
        raw = text.encode()
        words = raw.split()
        capitals = len(raw) - len(raw.translate(None, CAPITALS))
        return ((len(words) < 200) + 2 * (100 * len(set(words)) < 50 * len(words))
                + 4 * (100 * capitals > 2 * len(text)) + 8 * (len(raw) > len(raw.translate(None, SYMBOLS))))

    return texts.map(bits)


def failed_filters(documents: DataFrame) -> DataFrame:
    """(doc_id, part, mask): source and failed filters of every document, as bits in the order of `FILTERS`.

    A null text counts as empty, a null source as the empty string. Of equal
    texts, those with the smallest doc_id pass E, so repeated rows of one
    document share its verdict; rows without doc_id come after all others.
    """
    text = F.coalesce("text", F.lit(""))
    read = materialize(documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                                        _text_faults(text).alias("faults"), F.sha2(text, 256).alias("digest")))
    first = read.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.lit(0).alias("copy"))
    # The join key holds the id, so that a text repeated everywhere is spread over all tasks.
    same = (read["digest"] == first["digest"]) & read["doc_id"].eqNullSafe(first["first_id"])
    return read.join(first, same, "left").select("doc_id", "part", (F.col("faults") + 16 * F.coalesce("copy", F.lit(1))).alias("mask"))


def filter_interactions(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Counts of every part at every step of every order in which the filters can be applied.

    `cells` holds (part, mask, documents, good, toxic): how many documents of a
    part fail exactly the filters of a mask. The result has one row for each
    part, filter_order and step. kept, removed, redundant and unique_fails count
    documents that pass all filters so far, go at this step, fail its filter but
    went earlier, and fail no other filter; good_lost and toxic_lost count the
    removed ones by label. shapley sums what the step's filter removes over all
    orders. No cells give no rows.

    The recursion runs over masks, at most 2^n of them, so its size doesn't
    depend on the number of documents or parts.
    """
    steps = materialize(cells.sparkSession.sql(STEPS_SQL, args={"filters": filters}, cells=cells))
    orders = steps.filter(F.length("prefix") == len(filters)).select(F.col("prefix").alias("filter_order")).distinct().select(
        "filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))

    def documents(column: str, condition: str):
        return F.sum(F.when(F.col(condition), F.col(column)).otherwise(0)).alias(f"{column}_{condition}")

    counts = cells.join(steps, "mask").groupBy("part", "prefix").agg(
        *[documents("documents", name) for name in ("kept", "removed", "redundant", "unique_fail")],
        documents("good", "removed"), documents("toxic", "removed"))
    placed = counts.join(orders.withColumn("prefix", F.expr("left(filter_order, step)")), "prefix")
    # Every order applies a filter once, so the sum over a filter's rows is the sum over all orders.
    shares = placed.groupBy("part", F.right("prefix", F.lit(1)).alias("filter")).agg(F.sum("documents_removed").alias("shapley"))
    return placed.withColumn("filter", F.right("prefix", F.lit(1))).join(shares, ["part", "filter"]).select(
        "part", "filter_order", "step", F.col("documents_kept").alias("kept"), F.col("documents_removed").alias("removed"),
        F.col("documents_redundant").alias("redundant"), F.col("documents_unique_fail").alias("unique_fails"),
        F.col("good_removed").alias("good_lost"), F.col("toxic_removed").alias("toxic_lost"), "shapley")


def filter_cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, documents, good, toxic) for `filter_interactions`; a document labelled repeatedly is good or toxic if any label says so."""
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return failed_filters(documents).join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("documents"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What the five text filters remove from each source, in every order."""
    cells = materialize(filter_cells(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")))
    return filter_interactions(cells)
