"""Approximate statistics in one pass with bounded memory per task.

Sketches (HyperLogLog++ for distinct counts, the Greenwald-Khanna summary of
``percentile_approx`` for quantiles) merge across partitions, so the work is
one scan plus a tiny merge whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratinglab.plans import pipeline as P
from ratinglab.plans.workspace import Workspace

# Relative standard deviation of the HyperLogLog++ estimates.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: the rank error is at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per whole genre string (null is a group)."""
    rows = P.interactions(Workspace.of(spark, data_dir))
    return rows.groupBy("genres").agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("long").alias("users_est")
    )


def approx_rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of valid ratings; q 0 and 1 are the exact extremes."""
    valid = P.valid_ratings(Workspace.of(spark, data_dir))
    qs = [0.25, 0.5, 0.75]
    row = valid.agg(
        F.min("rating").alias("q0"),
        F.percentile_approx("rating", qs, QUANTILE_ACCURACY).alias("mid"),
        F.max("rating").alias("q1"),
    )
    return row.select(
        F.explode(
            F.array(
                F.struct(F.lit(0.0).alias("q"), F.col("q0").alias("value")),
                *[F.struct(F.lit(q).alias("q"), F.col("mid")[i].alias("value")) for i, q in enumerate(qs)],
                F.struct(F.lit(1.0).alias("q"), F.col("q1").alias("value")),
            )
        ).alias("r")
    ).select("r.q", "r.value")


def approx_median_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median ratings per user and per movie, with exact key counts."""
    valid = P.valid_ratings(Workspace.of(spark, data_dir))

    def one(key: str, kind: str) -> DataFrame:
        counts = valid.groupBy(key).agg(F.count("*").alias("c"))
        return counts.agg(
            F.percentile_approx("c", 0.5, QUANTILE_ACCURACY).cast("long").alias("median_est"),
            F.count("*").alias("n_keys"),
        ).select(F.lit(kind).alias("kind"), "median_est", "n_keys")

    return one("user_id", "user").unionByName(one("movie_id", "movie"))


def approx_top_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most rated movies with their counts, in one pass over valid ratings.

    The per-movie counts are combined map-side (a hot movie costs one partial
    count per task), and the top ``k`` is a per-partition top-k plus a merge;
    the counts are exact, well within the promised 1% error.
    """
    valid = P.valid_ratings(Workspace.of(spark, data_dir))
    counts = valid.groupBy("movie_id").agg(F.count("*").alias("n_est"))
    top = counts.orderBy(F.desc("n_est"), F.asc("movie_id")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n_est"), F.asc("movie_id"))).cast("int").alias("rank"),
        "movie_id",
        "n_est",
    )
