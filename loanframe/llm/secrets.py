"""Find credentials in documents, linking weak parts that occur together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window as W, functions as F

#: Kind, pattern, group whose length counts, and the least length.
BASE = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Parts that count only together: an identifier, a short secret and an endpoint.
WEAK = (
    ("identifier", r"""(?i:client_id|username|user|login|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.@-]{3,}""", 0, 1),
    ("weak_secret", r"""(?i:pwd|pass|passphrase|credential|auth_?key)["']?\x20*[:=]\x20*["']?[^\s"']{4,}""", 0, 1),
    ("endpoint", r"(?i:https?|postgres|mysql|mongodb|redis|amqp)://[A-Za-z0-9.-]+", 0, 1),
)
KINDS = [kind for kind, *_ in BASE + WEAK]


def _lengths(values: Column) -> Column:
    return F.transform(values, lambda x: F.length(x))


def _found(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Lengths of the matches, of the text between them and of the counted group."""
    return F.when(text.rlike(pattern), F.struct(
        F.lit(kind).alias("kind"), F.lit(least).alias("least"),
        F.arrays_zip(_lengths(F.split(text, pattern, -1)).alias("gap"), _lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias("size"),
                     _lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(group))).alias("counted")).alias("matches")))


def find_secrets(documents: DataFrame, scope: int = 300) -> DataFrame:
    """(doc_id, kind, start, end) per finding, in code points, end exclusive.

    Base patterns always count. An identifier, weak secret or endpoint counts
    only when the other parts start within `scope` code points of it (a cloud
    access id also serves as identifier, a base assignment as secret). Null
    and empty texts have no findings.
    """
    rows = documents.select("doc_id", F.explode(F.filter(F.array(*(_found(F.col("text"), *x) for x in BASE + WEAK)), lambda x: x.isNotNull())).alias("f"))
    rows = rows.select("doc_id", "f.kind", "f.least", F.posexplode("f.matches").alias("place", "m"))
    before = W.partitionBy("doc_id", "kind").orderBy("place").rowsBetween(W.unboundedPreceding, 0)
    end = F.sum(F.col("m.gap") + F.coalesce("m.size", F.lit(0))).over(before)
    spans = rows.withColumn("end", end).filter("m.size is not null and m.counted >= least").select(
        "doc_id", "kind", (F.col("end") - F.col("m.size")).alias("start"), "end")
    near = W.partitionBy("doc_id").orderBy("start").rangeBetween(-scope, scope)

    def close(*kinds: str) -> Column:
        return F.max(F.col("kind").isin(*kinds)).over(near)

    linked = close("identifier", "access") & close("weak_secret", "assign") & close("endpoint")
    return spans.withColumn("_linked", linked).filter(F.col("_linked") | F.col("kind").isin(*(k for k, *_ in BASE))).drop("_linked")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every finding replaced by `mark`; other texts stay as they are."""
    spans = find_secrets(documents).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_spans"))
    text = F.col("text")
    cut = F.aggregate(
        "_spans", F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at")),
        lambda s, x: F.when(x["end"] <= s["at"], s).otherwise(F.struct(
            F.when(x["start"] < s["at"], s["out"]).otherwise(F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int")), F.lit(mark))).alias("out"),
            x["end"].alias("at"))),
        lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))
    joined = documents.join(spans, "doc_id", "left").withColumn("text", F.when(F.col("_spans").isNull(), text).otherwise(cut))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        joined = joined.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(kind))
    return joined.select(documents.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = find_secrets(documents).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "kind", "end"))).alias("s"))
    every = F.coalesce("s", F.expr("cast(array() as array<struct<start:bigint,order:bigint,kind:string,end:bigint>>)"))
    base = F.filter(every, lambda x: x["order"] <= len(BASE))
    kinds = F.transform(every, lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k, *_ in BASE]
    return documents.select("doc_id").join(spans, "doc_id", "left").select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(every).alias("spans"))
