"""Running sums over whole tables without gathering a table in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanframe.operators.sizing import materialize


def sum_below(frame: DataFrame, order: list[str], value: str, name: str, keys: list[str] | tuple = (),
              ranges: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before each one in ``order``, per group of ``keys``.

    Rows are dealt into sorted ranges, which are stored so that both steps see
    the same ones; sums run within each range and start from the totals of the
    lower ranges, at most one row per range and group. Keys must not be null.
    """
    keys = list(keys)
    ranges = ranges or max(1, int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = materialize(frame.repartitionByRange(ranges, *keys, *order).withColumn("__range", F.spark_partition_id()))
    lower = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(*keys, "__range").agg(F.sum(value).alias("__sum"))
              .select(*keys, "__range", F.coalesce(F.sum("__sum").over(lower), F.lit(0)).alias("__start")))
    within = Window.partitionBy(*keys, "__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(starts), [*keys, "__range"])
            .withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)) + F.col("__start")).drop("__range", "__start"))
