"""Judge web addresses by a list of allowed and blocked hosts and paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Rules for hosts and all their subdomains, for paths that start as given.
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _part(url: str, group: int) -> Column:
    """Host (1) or path (2) of an address; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def address_bits(blocks: int) -> tuple[Column, Column]:
    """(block, mask) of a canonical address (rule_host, rule_path): four bits of one 64-bit block."""
    bits = F.xxhash64("rule_path", "rule_host")
    ones = [F.call_function("shiftleft", F.lit(1).cast("long"), (F.shiftrightunsigned(bits, 6 * k) % 64).cast("int")) for k in range(4)]
    return F.pmod(F.xxhash64("rule_host", "rule_path"), F.lit(blocks)), ones[0].bitwiseOR(ones[1]).bitwiseOR(ones[2]).bitwiseOR(ones[3])


def blocked_bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """(block, bits) of the addresses (rule_host, rule_path) of a list: at most `blocks` rows, however long it is."""
    block, mask = address_bits(blocks)
    return listed.select(block.alias("block"), mask.alias("mask")).groupBy("block").agg(F.bit_or("mask").alias("bits"))


def judge_urls(pages: DataFrame, rules: DataFrame, blocks: int = 1 << 20) -> DataFrame:
    """Add host, path, rule and verdict to pages with a `url`; columns of these names are replaced.

    `rules` holds (host, path, verdict). A rule fits its host and all subdomains
    if the path starts with the rule's; the longest one that fits decides (ties:
    the longer host). Addresses that no rule fits, also null and malformed ones,
    have a null rule and are allowed. A rule given twice counts once, with the
    lesser verdict.

    Each different address is cut into the host endings and path beginnings that
    a rule could have. A Bloom filter of 64-bit blocks drops nearly all that
    aren't listed before the exact join, which removes the false hits. The
    filter is broadcast: 16 bytes for each of its `blocks`, whatever the length
    of the list. A list of over four million rules wants more of them.
    """
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    split = pages.drop("host", "path", "rule", "verdict").withColumn("host", F.translate(_part("url", 1), letters, letters.lower())).withColumn("path", _part("url", 2))
    listed = rules.groupBy(F.col("host").alias("rule_host"), F.col("path").alias("rule_path")).agg(F.min("verdict").alias("verdict"))
    labels = F.size(F.split("rule_host", "[.]"))
    shapes = listed.agg(F.collect_set(F.struct(labels.alias("labels"), F.length("rule_path").alias("length")))).scalar()
    parts = F.split("host", "[.]")
    block, mask = address_bits(blocks)
    shaped = split.select("host", "path").distinct().select("host", "path", F.explode(shapes).alias("shape")).filter(
        (F.size(parts) >= F.col("shape.labels")) & (F.length("path") >= F.col("shape.length")))
    candidates = shaped.select(
        "host", "path", F.array_join(F.slice(parts, -F.col("shape.labels"), F.col("shape.labels")), ".").alias("rule_host"),
        F.substring("path", F.lit(1), F.col("shape.length")).alias("rule_path"))
    possible = candidates.withColumn("block", block).withColumn("mask", mask).join(
        F.broadcast(blocked_bloom_filter(listed, blocks)), "block").filter(F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask"))
    rule = F.concat("rule_host", "rule_path")
    found = possible.join(listed, ["rule_host", "rule_path"]).groupBy("host", "path").agg(
        F.max(F.struct(F.length(rule).alias("length"), F.length("rule_host").alias("host_length"), rule.alias("rule"), "verdict")).alias("best"))
    return split.join(found, ["host", "path"], "left").select(
        *[split[name] for name in split.columns], F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
