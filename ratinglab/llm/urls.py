"""URL rules by host and path prefix, matched with a sorted sweep.

A host is written with its labels reversed and a closing dot
(``www.example.com`` becomes ``com.example.www.``).  A rule for a host then
covers one interval of the sort order: its host and all subdomains.  Hosts and
rules are merged in that order and swept once; a stack holds the rules whose
interval is still open, which are always nested.  The innermost fitting rule
decides.

The order is cut into ranges at the keys of a sample of bounded size.  Equal
hosts are told apart by a hash of the row, so a host with a large share of all
rows is spread over several ranges.  A rule is sent to each range that its interval
touches.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The driver gets about this many keys, however many pages there are.
SAMPLE_ROWS = 100_000
SAMPLE_PER_RANGE = 20
_LAST = "\U0010ffff"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.concat_ws(".", F.reverse(F.split(host, r"\."))), F.lit("."))


def range_bounds(rows: DataFrame, rows_per_range: int) -> list[str]:
    """Keys that cut ``rows`` (id, path, key) into ranges of nearly equal size, whatever share one host has."""
    n_rows = rows.count()
    # Several ranges for each task, as some tasks are dealt more of them than others.
    ranges = min(n_rows // rows_per_range + 8 * rows.sparkSession.sparkContext.defaultParallelism, SAMPLE_ROWS // SAMPLE_PER_RANGE)
    # Drawn by a hash of its own: the one in the key sorts the rows of a host, and would draw only the first of them.
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col("id").cast("string"), "path"), F.lit(1 << 31))
    sample = rows.filter(draw < F.lit(SAMPLE_ROWS / max(n_rows, 1) * (1 << 31))).select("key").collect()
    ordered = sorted(r["key"] for r in sample)
    step = max(len(ordered) // ranges, 1)
    return sorted(set(ordered[step::step]))


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
    rows_per_range: int = 200_000,
) -> DataFrame:
    """One row per page: id, host, path, the deciding rule and its verdict.

    ``rules`` has ``rule`` (``host/path``, such as ``example.com/en/``) and
    ``verdict``.  A rule fits its host and all subdomains when the path starts
    with the rule's; of several the longest wins.  Pages that no rule fits,
    among them null and malformed URLs, get a null rule and ``default``.
    Repeated rows stay; other columns are not read.
    """
    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    rows = rows.withColumn(
        "key", F.concat(host_key("host"), F.lit("\0"), F.hex(F.xxhash64(F.col("id").cast("string"), "path")))
    )
    bounds = range_bounds(rows, rows_per_range)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: bisect_right(bounds, k))

    @F.pandas_udf("array<int>")
    def ranges_of(prefixes: pd.Series) -> pd.Series:
        return prefixes.map(lambda p: list(range(bisect_right(bounds, p), bisect_right(bounds, p + _LAST) + 1)))

    host = F.substring_index("rule", "/", 1)
    opened = rules.filter(F.col("rule").isNotNull()).select(
        host_key(F.lower(host)).alias("key"),
        F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)").alias("path"),
        "rule",
        "verdict",
    )
    opened = opened.withColumn("range", F.explode(ranges_of("key")))
    merged = rows.withColumn("range", range_of("key")).unionByName(opened, allowMissingColumns=True)
    swept = merged.repartition("range").sortWithinPartitions("range", "key", F.col("rule").isNull())

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stack: list[tuple[str, str, str, str]] = []
        current = None
        for batch in batches:
            found: list[tuple[str | None, str]] = []
            is_page = batch["rule"].isna()
            for part, key, path, rule, verdict, page in zip(
                batch["range"], batch["key"], batch["path"], batch["rule"], batch["verdict"], is_page
            ):
                if part != current:
                    current, stack = part, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if not page:
                    stack.append((key, path, rule, verdict))
                    continue
                fitting = [s for s in stack if path.startswith(s[1])]
                best = max(fitting, key=lambda s: (len(s[2]), s[2], s[3]), default=None)
                found.append((best[2], best[3]) if best else (None, default))
            if found:
                out = batch.loc[is_page, ["id", "host", "path"]]
                yield out.assign(rule=[f[0] for f in found], verdict=[f[1] for f in found])

    id_type = rows.schema["id"].dataType.simpleString()
    judged = swept.mapInPandas(sweep, f"id {id_type}, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("id", id_col)
