"""Verdicts on web addresses against checking every rule."""

from urllib.parse import quote

from loanframe.llm.url_rules import RULES, address_bits, blocked_bloom_filter, judge_urls

PAGES = "page_id long, url string, verdict string"
SCHEMA = "host string, path string, verdict string"


def _verdict(host, path, rules):
    fitting = [(len(h + p), len(h), h + p, verdict) for h, p, verdict in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return max(fitting, default=(0, 0, None, "allow"))[2:]


def test_longest_fitting_rule_decides(spark):
    hosts = ["example.com", "www.example.com", "WWW.Example.com", "badexample.com", "a.b.net", "net", "example.org", ""]
    paths = ["", "/", "/en/", "/en", "/es/7", "/fr/a/b", "/EN/"]
    rows = [(k, f"https://{host}{path}{end}", "old") for k, (host, path, end) in enumerate(
        (host, path, end) for host in hosts for path in paths for end in ("", "?q=://x/es/", "#top"))]
    rules = RULES + [("b.net", "/", "allow"), ("example.org", "/e", "block")]
    found = judge_urls(spark.createDataFrame(rows, PAGES), spark.createDataFrame(rules, SCHEMA), blocks=4).collect()
    assert len(found) == len(rows)
    for row in found:
        place = row["page_id"] // 3
        assert (row["host"], row["path"]) == (hosts[place // len(paths)].lower(), paths[place % len(paths)])
        assert (row["rule"], row["verdict"]) == _verdict(row["host"], row["path"], rules)


def test_odd_addresses_are_allowed_and_repeated_rows_stay(spark):
    rows = [(1, None, None), (1, None, None), (None, "", None), (2, "no address", None), (3, "http://" + "a." * 3_000 + "net/es/", None),
            (3, "x\n://net/es/" + quote("ü" * 1_000), None)]
    found = judge_urls(spark.createDataFrame(rows, PAGES), spark.createDataFrame(RULES, SCHEMA)).collect()
    assert sorted((row["page_id"] or 0, row["verdict"]) for row in found) == [
        (0, "allow"), (1, "allow"), (1, "allow"), (2, "allow"), (3, "block"), (3, "block")]


def test_without_rules_everything_is_allowed(spark):
    pages = spark.createDataFrame([(1, "http://net/es/", None)], PAGES)
    assert [row["verdict"] for row in judge_urls(pages, spark.createDataFrame([], SCHEMA)).collect()] == ["allow"]
    assert judge_urls(pages.limit(0), spark.createDataFrame(RULES, SCHEMA)).count() == 0


def test_bloom_filter_drops_most_unlisted_addresses(spark):
    def addresses(first):
        return spark.range(first, first + 2_000).selectExpr("concat('h', id) as rule_host", "'/' as rule_path")

    bits = {row["block"]: row["bits"] for row in blocked_bloom_filter(addresses(0), 512).collect()}
    assert len(bits) <= 512

    def passed(first):
        single = spark.createDataFrame(list(bits.items()), "block long, listed long")
        block, mask = address_bits(512)
        return addresses(first).select(block.alias("block"), mask.alias("mask")).join(single, "block").filter("(listed & mask) = mask").count()

    assert passed(0) == 2_000
    assert passed(10_000) < 200
