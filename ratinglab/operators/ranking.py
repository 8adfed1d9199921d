"""Ranks and medians over per-key aggregates.

A global rank is usually an unpartitioned window, which sends every row to
one task.  The functions here avoid that:

* :func:`global_rank` sorts with Spark's range-partitioned ``orderBy`` (every
  task sorts one range), numbers rows within each sorted partition, writes
  that, and adds each partition's offset from a table with one row per
  partition.
* :func:`rank_by_count` splits the order into cells of (count value, key
  range).  A cell's offset is that of its count value plus the cells before it
  in the same value, and rows are numbered only within their cell.  One task
  sees a row per different count; there are at most about the square root of
  twice the rows that were counted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id puts the partition index in the upper 31 bits.
_ROW_BITS = 33


def global_rank(
    df: DataFrame, order: list[Column], materialize: Callable[[DataFrame], DataFrame], name: str = "rank"
) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` (distinct ranks).

    ``order`` must be a total order (end it with a unique key).
    ``materialize`` writes a DataFrame and returns a read of it; the numbered
    rows are written once so the ids and the per-partition counts come from
    the same execution.
    """
    numbered = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_id"),
    )
    numbered = materialize(numbered)
    within = F.col("_id") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    sizes = numbered.groupBy("_part").agg(F.count("*").alias("_size"))
    # One row per partition of the sort: a tiny window.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + within + F.lit(1)).cast("long"))
        .drop("_part", "_id", "_offset")
    )


def rank_by_count(df: DataFrame, key: str, metric: str = "n", key_bits: int = 20) -> DataFrame:
    """Add ``rank``: 1 for the largest ``metric``, ties by ``key`` ascending.

    ``key`` is an integral column; cells hold at most ``2**key_bits``
    consecutive key values of one metric value.
    """
    cell = F.shiftright(F.col(key), key_bits)
    keyed = df.withColumn("_cell", cell)
    sizes = keyed.groupBy(metric, "_cell").agg(F.count("*").alias("_size"))
    before = Window.orderBy(F.desc(metric)).rowsBetween(Window.unboundedPreceding, -1)
    values = sizes.groupBy(metric).agg(F.sum("_size").alias("_all")).select(
        metric, F.coalesce(F.sum("_all").over(before), F.lit(0)).alias("_before")
    )
    cells = Window.partitionBy(metric).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.join(values, metric).select(
        metric, "_cell", (F.col("_before") + F.coalesce(F.sum("_size").over(cells), F.lit(0))).alias("_offset")
    )
    within = Window.partitionBy(metric, "_cell").orderBy(key)
    return (
        keyed.join(offsets, [metric, "_cell"], "inner")
        .withColumn("rank", (F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_cell", "_offset")
    )


def exact_median(df: DataFrame, column: str) -> float | None:
    """Exact median (mean of the two middle values for an even count).

    ``median`` keeps a map of distinct values to counts, which stays small for
    counts per key.
    """
    row = df.agg(F.median(column).alias("m")).first()
    return None if row is None or row["m"] is None else float(row["m"])
