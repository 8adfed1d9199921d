"""Equal-width histograms with fixed bin count, as plotting tools draw them.

With ``a`` and ``b`` the smallest and largest value and ``k`` bins, the width
is ``w = (b - a) / (k - 1)`` (0.1 when ``a == b``) and the origin is
``o = w/2 + floor((a - w/2) / w) * w``.  Bin ``i`` covers
``(o + (i-1) w, o + i w]``; bin 1 also takes values at or below its lower edge.
Only the minimum and maximum are collected; values are binned and counted in
a partial aggregate, and the ``k``-row bin frame is joined to the counts so
empty bins are kept.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

HISTOGRAM_SCHEMA = StructType(
    [
        StructField("bin", IntegerType()),
        StructField("lower", DoubleType()),
        StructField("upper", DoubleType()),
        StructField("n", LongType()),
    ]
)


def bin_layout(lo: float, hi: float, bins: int) -> tuple[float, float]:
    """Width and origin of the bins for values from ``lo`` to ``hi``."""
    w = (hi - lo) / (bins - 1) if hi > lo else 0.1
    o = w / 2 + math.floor((lo - w / 2) / w) * w
    return w, o


def histogram(values: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """``bins`` rows (bin, lower, upper, n) over the non-null values of ``column``.

    No rows when there are no values.
    """
    spark = values.sparkSession
    x = values.select(F.col(column).cast("double").alias("x")).filter(F.col("x").isNotNull())
    stats = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    if stats is None or stats["lo"] is None:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    w, o = bin_layout(float(stats["lo"]), float(stats["hi"]), bins)
    # Rounding the bin position to 9 decimals keeps a value that sits on an
    # edge (up to floating error) in the bin the edge closes.
    pos = F.ceil(F.round((F.col("x") - F.lit(o)) / F.lit(w), 9))
    counts = x.select(F.least(F.lit(bins), F.greatest(F.lit(1), pos)).cast("int").alias("bin")).groupBy("bin").count()
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    frame = frame.select(
        "bin",
        (F.lit(o) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
        (F.lit(o) + F.col("bin") * F.lit(w)).alias("upper"),
    )
    return frame.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("n")
    )
