"""Category dictionaries, ordinal coding and zero-filling.

A dictionary is a table ``(column_name, value, code)``. Fitting is a
distinct over the unpivoted text columns (partially aggregated before the
shuffle, so its cost is the number of distinct values, not rows) and a rank
within each column. Coding is a left join per column against the dictionary,
broadcast when its size is checked to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanframe import schema as S
from loanframe.functions.parsing import zero_fill
from loanframe.operators.sizing import bounded_broadcast, materialize, table_bytes

UNSEEN_CODE = -1


def fit_categories(df: DataFrame, columns: list[str] | tuple = tuple(S.TEXT_COLUMNS)) -> DataFrame:
    """Number each column's distinct non-null values 0, 1, 2, ... in byte order.

    Values compare as written (case, spaces and Unicode count); Spark's
    default string ordering is the UTF-8 byte order.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("kv")).select("kv.column_name", "kv.value")
    distinct = stacked.where(F.col("value").isNotNull()).distinct()
    order = Window.partitionBy("column_name").orderBy(F.col("value").asc())
    return distinct.select(
        "column_name", "value",
        (F.row_number().over(order) - 1).cast("int").alias("code"))


# A dictionary of at most this many entries (over the coded columns) is
# brought to the driver once, like a fitted StringIndexerModel's labels.
COLLECT_MAX_ENTRIES = 50_000

# Columns with at most this many values are looked up in an inlined map
# literal (a short scan inside generated code); larger columns use a
# broadcast hash join against their slice of the dictionary.
INLINE_MAX_PER_COLUMN = 64


def _collected(dictionary: DataFrame, columns) -> dict | None:
    """column -> {value: code} when the dictionary is small enough to collect, else None."""
    rows = (dictionary.where(F.col("column_name").isin(list(columns)))
            .select("column_name", "value", "code").limit(COLLECT_MAX_ENTRIES + 1).collect())
    if len(rows) > COLLECT_MAX_ENTRIES:
        return None
    maps: dict = {c: {} for c in columns}
    for r in rows:
        if r["value"] is not None:
            codes = maps[r["column_name"]]
            codes[r["value"]] = min(int(r["code"]), codes.get(r["value"], int(r["code"])))
    return maps


def code_lookup(values: dict, column: str):
    """The code of ``column``'s value in an inlined map; -1 when null or unseen."""
    if not values:
        return F.lit(UNSEEN_CODE)
    keys = list(values)
    lookup = F.map_from_arrays(F.array(*[F.lit(k) for k in keys]),
                               F.array(*[F.lit(values[k]) for k in keys]))
    return F.coalesce(F.try_element_at(lookup, F.col(column)), F.lit(UNSEEN_CODE))


def _join_codes(df: DataFrame, side: DataFrame, column: str) -> DataFrame:
    side = side.select(F.col("value").alias(f"__value_{column}"),
                       F.col("code").alias(f"__code_{column}"))
    return df.join(side, df[column] == side[f"__value_{column}"], "left")


def encode(df: DataFrame, dictionary: DataFrame, columns: list[str] | tuple,
           dictionary_rows: int | None = None) -> DataFrame:
    """Replace each of ``columns`` by its dictionary code; null and unseen values get -1.

    ``dictionary`` holds ``(column_name, value, code)`` rows; of repeated
    entries the smallest code counts. When it has at most ``COLLECT_MAX_ENTRIES`` entries for
    these columns it is collected once: small columns become inlined map
    literals and larger ones are broadcast (their size is then known). A
    dictionary beyond that bound is joined per column, broadcast only when its
    counted size allows, otherwise with a shuffle join.
    """
    columns = list(columns)
    if not columns:
        return df
    maps = None
    if dictionary_rows is None or dictionary_rows <= COLLECT_MAX_ENTRIES:
        maps = _collected(dictionary, columns)
    out = df
    joined = []
    if maps is not None:
        spark = df.sparkSession
        for c in columns:
            if len(maps[c]) > INLINE_MAX_PER_COLUMN:
                side = spark.createDataFrame(list(maps[c].items()), "value string, code int")
                out = _join_codes(out, F.broadcast(side), c)
                joined.append(c)
    else:
        # too large to bring to the driver: compute it once, then join
        dictionary = materialize(dictionary.groupBy("column_name", "value").agg(F.min("code").alias("code")))
        size = table_bytes(dictionary)
        for c in columns:
            side = dictionary.where(F.col("column_name") == c).select("value", "code")
            out = _join_codes(out, bounded_broadcast(side, size), c)
            joined.append(c)

    def coded(c):
        if c in joined:
            return F.coalesce(F.col(f"__code_{c}"), F.lit(UNSEEN_CODE)).cast("int").alias(c)
        return code_lookup(maps[c], c).cast("int").alias(c)

    return out.select(*[coded(c) if c in columns else F.col(c) for c in df.columns])


def fill_missing(df: DataFrame, columns: list[str] | tuple) -> DataFrame:
    """Null and NaN become 0 in ``columns``; other columns pass unchanged."""
    cols = set(columns)
    return df.select(*[zero_fill(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def label_column(bad_loan: str = "bad_loan"):
    """1 for a bad loan ('true'), 0 for a good one ('false')."""
    return (F.col(bad_loan) == "true").cast("int")


def encoded_loans(clean: DataFrame, dictionary: DataFrame,
                  dictionary_rows: int | None = None) -> DataFrame:
    """All-numeric clean loans: text codes, bad_loan as 0/1, numeric gaps as 0."""
    coded = [c for c in S.TEXT_COLUMNS if c != "bad_loan"]
    out = encode(clean, dictionary, coded, dictionary_rows)
    out = out.withColumn("bad_loan", label_column())
    return fill_missing(out, S.CLEAN_NUMERIC_COLUMNS)


def select_features(clean: DataFrame, dictionary: DataFrame, key: str = "id",
                    dictionary_rows: int | None = None,
                    keep: list[str] | tuple = ()) -> DataFrame:
    """The key, the 17 predictors in order (codes, zero-filled numbers) and the 0/1 label."""
    base = clean.select(key, *S.PREDICTORS, label_column().alias("label"), *keep)
    out = encode(base, dictionary, S.CODED_PREDICTORS, dictionary_rows)
    return fill_missing(out, S.NUMERIC_PREDICTORS)
