"""URL rules against a plain loop over rules."""

import re
from bisect import bisect_right
from collections import Counter

from pyspark.sql import functions as F

from ratinglab.llm.urls import judge_urls, range_bounds

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/", "block")]
# Made-up addresses, some malformed on purpose.
URLS = [
    "http://example.com/en/1", "https://WWW.Example.com/en/x?q=1", "http://a.www.example.com/en/", "http://myexample.com/en/",
    "http://example.com", "http://example.com?x=/en/", "http://net/a", "http://a.net/es/#b", "http://net.org/a", "://com/a",
    "no scheme", "", None, "http://a..com/b", "http://com/\n/x", "x://y://com/en/", "http://example.com/en/1",
]


def expected(url):
    host = path = ""
    if url and "://" in url:
        found = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1])
        host, path = found[1].lower(), found[2]
    fitting = [
        (len(rule), rule, verdict)
        for rule, verdict in RULES
        for name, start in [rule.split("/", 1)]
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start)
    ]
    best = max(fitting, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_longest_fitting_rule_decides(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    for rows_per_range in (3, 200_000):
        found = judge_urls(pages, rules, rows_per_range=rows_per_range).collect()
        assert {r["page_id"]: tuple(r)[1:] for r in found} == {i: expected(u) for i, u in enumerate(URLS)}


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string")).count() == 0


def test_busy_host_is_spread_evenly(spark):
    host = F.when(F.col("id") % 5 > 0, "com.busy.").otherwise(F.concat(F.lit("org.h"), F.col("id"), F.lit(".")))
    rows = spark.range(20_000).withColumn("path", F.lit("/a"))
    rows = rows.withColumn("key", F.concat(host, F.lit("\0"), F.hex(F.xxhash64(F.col("id").cast("string"), "path"))))
    bounds = range_bounds(rows, 1000)
    sizes = Counter(bisect_right(bounds, r["key"]) for r in rows.select("key").collect())
    assert len(sizes) == len(bounds) + 1 > 20
    assert max(sizes.values()) <= 2 * 20_000 / len(sizes)
