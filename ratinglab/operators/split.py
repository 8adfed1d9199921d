"""Seeded, stratified hold-out splits with cold-start repair and pruning.

A hold-out takes, in every rating stratum of ``n`` rows, the first
``ceil(p * n)`` rows ordered by ``md5(seed ':' row_key)`` and then
``row_key``.  The order depends only on the row, never on partitioning, so
the split is the same on any cluster and on any re-run.

Scale: a window partitioned by stratum would put a whole stratum (a third of
all rows, or more) into one task.  Instead the quota-th row of each stratum is
found by selection: count rows per (stratum, hash prefix), locate the prefix
bucket holding the boundary, count that bucket by longer prefixes while it is
large, and rank just the rows that remain.  A prefix has few values, so the
counts are combined before the shuffle however many rows there are.  The
result is a per-stratum threshold (at most one row per stratum), and every row
is flagged by comparing against it, with no shuffle of the rows themselves.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.functions.columns import md5_order_key

# Hex digits of an md5 hash.
HASH_DIGITS = 32


@dataclass(frozen=True)
class Threshold:
    stratum: int
    order_hash: str
    row_key: str


def strata_breaks(df: DataFrame, label: str = "rating") -> list[float]:
    """Distinct values among the minimum, the three quartiles and the maximum.

    ``percentile`` is exact with linear interpolation; its buffer is a map of
    distinct label values to counts, so it stays small for a rating label.
    """
    row = df.agg(
        F.min(label).alias("lo"),
        F.percentile(F.col(label), F.array(*[F.lit(q) for q in (0.25, 0.5, 0.75)])).alias("q"),
        F.max(label).alias("hi"),
    ).first()
    if row["lo"] is None:
        return []
    return sorted({float(row["lo"]), *[float(v) for v in row["q"]], float(row["hi"])})


def stratum_of(label: Column, breaks: list[float]) -> Column:
    """1-based stratum: the first interval (b[i-1], b[i]] holding the label.

    The first stratum also holds the minimum.  With a single break (all
    labels equal) there is one stratum.
    """
    if len(breaks) <= 1:
        return F.lit(1)
    expr = None
    for i, upper in enumerate(breaks[1:], start=1):
        cond = label <= F.lit(upper)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(breaks) - 1))


@dataclass(frozen=True)
class Bucket:
    """Rows of a stratum that share a hash prefix; the ``need``-th of the ``n`` is the last held-out row."""

    prefix: str
    need: int
    n: int


def _boundary(sizes: dict[str, int], need: int) -> Bucket:
    for prefix in sorted(sizes):
        if need <= sizes[prefix]:
            return Bucket(prefix, need, sizes[prefix])
        need -= sizes[prefix]
    raise ValueError("the held-out fraction must be at most 1")


def _rows_of(buckets: dict[int, Bucket]) -> Column:
    return reduce(
        or_, [(F.col("stratum") == F.lit(s)) & F.col("order_hash").startswith(b.prefix) for s, b in buckets.items()]
    )


def stratum_thresholds(
    keyed: DataFrame, fraction: float, digits: int = 3, most_ranked: int = 100_000
) -> list[Threshold]:
    """Per stratum, the (hash, row_key) of the last held-out row.

    ``keyed`` has columns stratum, order_hash and row_key.  Strata whose quota
    is zero get no threshold.  Each pass counts at most ``16 ** digits``
    buckets per stratum; buckets of over ``most_ranked`` rows are cut again by
    the next digits.
    """
    boundary: dict[int, Bucket] = {}
    rows, length = keyed, digits
    while True:
        bucket = F.substring("order_hash", 1, length).alias("bucket")
        sizes: dict[int, dict[str, int]] = {}
        for r in rows.groupBy("stratum", bucket).agg(F.count("*").alias("n")).collect():
            sizes.setdefault(r["stratum"], {})[r["bucket"]] = r["n"]
        for stratum, counts in sizes.items():
            # The fraction is taken as written: 0.1 is a decimal tenth.
            quota = ceil(Fraction(str(fraction)) * sum(counts.values()))
            need = boundary[stratum].need if stratum in boundary else quota
            if need > 0:
                boundary[stratum] = _boundary(counts, need)
        large = {s: b for s, b in boundary.items() if b.n > most_ranked}
        if not large or length >= HASH_DIGITS:
            break
        rows, length = keyed.filter(_rows_of(large)), length + digits
    if not boundary:
        return []
    place = F.row_number().over(Window.partitionBy("stratum").orderBy("order_hash", "row_key"))
    last = reduce(or_, [(F.col("stratum") == F.lit(s)) & (F.col("place") == F.lit(b.need)) for s, b in boundary.items()])
    ranked = keyed.filter(_rows_of(boundary)).select("stratum", "order_hash", "row_key", place.alias("place"))
    return [Threshold(r["stratum"], r["order_hash"], r["row_key"]) for r in ranked.filter(last).collect()]


def held_out_flag(thresholds: list[Threshold]) -> Column:
    """True for rows at or before their stratum's threshold in (hash, row_key) order."""
    expr = None
    h, k = F.col("order_hash"), F.col("row_key")
    for t in thresholds:
        within = (h < F.lit(t.order_hash)) | ((h == F.lit(t.order_hash)) & (k <= F.lit(t.row_key)))
        cond = F.col("stratum") == F.lit(t.stratum)
        expr = F.when(cond, within) if expr is None else expr.when(cond, within)
    return F.lit(False) if expr is None else expr.otherwise(F.lit(False))


def stratified_holdout(
    df: DataFrame,
    seed: str,
    fraction: float = 0.1,
    key: str = "row_key",
    label: str = "rating",
    digits: int = 3,
    most_ranked: int = 100_000,
) -> DataFrame:
    """Add ``stratum`` (int) and ``held_out`` (bool) to every row of ``df``.

    ``key`` must be unique and is the tie-breaker after the hash.  Runs small
    jobs (quartiles, bucket counts, boundary ranks) and returns a lazy plan
    that only adds two columns to ``df``.  ``digits`` and ``most_ranked`` set
    how the boundary is searched, never what is held out.
    """
    breaks = strata_breaks(df, label)
    keyed = df.withColumn("stratum", stratum_of(F.col(label), breaks)).withColumn(
        "order_hash", md5_order_key(seed, key)
    )
    if key != "row_key":
        keyed = keyed.withColumn("row_key", F.col(key))
    thresholds = stratum_thresholds(
        keyed.select("stratum", "order_hash", "row_key"), fraction, digits, most_ranked
    )
    out = keyed.withColumn("held_out", held_out_flag(thresholds)).drop("order_hash")
    if key != "row_key":
        out = out.drop("row_key")
    return out


def present_keys(rows: DataFrame, keys=("user_id", "movie_id")) -> DataFrame:
    """Distinct (key name, value) pairs of ``rows`` for several key columns in one pass.

    Each row emits one pair per key; the distinct is a partial aggregate, so
    only distinct pairs are shuffled, and the rows are scanned once however
    many keys are checked.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(k).alias("key"), F.col(k).cast("long").alias("value")) for k in keys])
    )
    return rows.select(pairs.alias("p")).select("p.key", "p.value").filter(F.col("value").isNotNull()).distinct()


def mark_seen(
    rows: DataFrame,
    known: DataFrame,
    keys=("user_id", "movie_id"),
    flag: str = "seen",
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``flag``: true when every key of the row occurs in ``known``.

    With ``materialize`` (write and read back), the distinct key table is
    built in one scan of ``known`` and shared by the per-key joins; without
    it, the optimizer pushes each key's filter below the distinct and scans
    ``known`` once per key.
    """
    seen = present_keys(known, keys)
    if materialize is not None:
        seen = materialize(seen)
    out = rows
    parts = []
    for k in keys:
        f = f"_{k}_seen"
        table = seen.filter(F.col("key") == F.lit(k)).select(F.col("value").alias(k), F.lit(True).alias(f))
        out = out.join(table, on=k, how="left")
        parts.append(F.coalesce(F.col(f), F.lit(False)))
    cond = parts[0]
    for p in parts[1:]:
        cond = cond & p
    return out.withColumn(flag, cond).drop(*[f"_{k}_seen" for k in keys])
