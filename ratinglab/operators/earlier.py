"""Counts, means and ages over the earlier rows of the same key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Keys with more rows than this are cut into spans of time.
LARGE = 100_000


def add_earlier(
    rows: DataFrame,
    keys: list[str],
    time: str,
    value: str,
    span: int,
    name: str,
    finer: tuple[str, str] | None = None,
    large: int = LARGE,
) -> DataFrame:
    """Add ``{name}_n``, ``{name}_mean`` and ``{name}_age`` from rows of equal ``keys`` and a smaller ``time``.

    The age is ``time`` minus the smallest ``time`` of the key.  Rows of one
    time never count for each other.  Without earlier rows the count is 0 and
    the mean null.  Keys must not be null.  ``finer`` is a column, never null,
    and a name: the count and the mean are added under that name too, over the
    rows that also have an equal value in that column.

    The rows move once.  Keys of over ``large`` rows are cut into spans of
    length ``span``, which may lie in different tasks; the sums of their earlier
    spans come from one small row per key and span.
    """
    cell = [*keys, "_span"]
    column, finer_name = finer or (None, None)
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_size"), F.min(time).alias("_first"))
    big = F.broadcast(sizes.filter(F.col("_size") > large).drop("_size"))
    number = F.floor(F.col(time) / span)

    cut = rows.join(big, keys).withColumn("_span", number).withColumn("_part", F.col(column) if column else F.lit(""))
    sums = cut.groupBy(*cell, "_part").agg(F.count("*").alias("n"), F.sum(value).alias("total"))
    before_part = Window.partitionBy(*keys, "_part").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.struct(F.sum("n").over(before_part).alias("n"), F.sum("total").over(before_part).alias("total"))
    spans = sums.withColumn("earlier", earlier).groupBy(*cell).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("_part", "earlier"))).alias("_parts"),
    )
    before = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(*cell, F.sum("n").over(before).alias("_n"), F.sum("total").over(before).alias("_total"), "_parts")

    def mean_of(n: str, total: str) -> Column:
        return F.when(F.col(n) > 0, F.try_divide(total, n))

    def sums_within(df: DataFrame, by: list[str], n: str, total: str) -> DataFrame:
        within = Window.partitionBy(*by).orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
        return df.withColumns({n: F.count("*").over(within), total: F.sum(value).over(within)})

    def added(x: str, y: Column, zero: object) -> Column:
        return F.coalesce(F.col(x), F.lit(zero)) + F.coalesce(y, F.lit(zero))

    timed = rows.join(big, keys, "left").withColumn("_span", F.when(F.col("_first").isNull(), 0).otherwise(number))
    timed = sums_within(timed, cell, "_n_within", "_total_within")
    timed = timed.withColumn("_first", F.coalesce("_first", F.min(time).over(Window.partitionBy(*cell))))
    if column:
        timed = sums_within(timed, [*cell, column], "_n_part", "_total_part")
    joined = timed.join(carried, cell, "left").withColumns(
        {"_n_all": added("_n_within", F.col("_n"), 0), "_total_all": added("_total_within", F.col("_total"), 0.0)}
    )
    out = [
        F.col("_n_all").alias(f"{name}_n"), mean_of("_n_all", "_total_all").alias(f"{name}_mean"),
        (F.col(time) - F.col("_first")).alias(f"{name}_age"),
    ]
    if column:
        part = F.try_element_at("_parts", F.col(column))
        joined = joined.withColumns(
            {"_n_finer": added("_n_part", part["n"], 0), "_total_finer": added("_total_part", part["total"], 0.0)}
        )
        out += [F.col("_n_finer").alias(f"{finer_name}_n"), mean_of("_n_finer", "_total_finer").alias(f"{finer_name}_mean")]
    return joined.select(*rows.columns, *out)
