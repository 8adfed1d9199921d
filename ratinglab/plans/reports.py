"""Data-quality reports over the valid ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.columns import epoch_year, ntz_epoch_micros
from ratinglab.plans import pipeline as P
from ratinglab.plans.workspace import Workspace


def rerating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and movie pairs with two or more valid rows: count, first and last rating."""
    valid = P.valid_ratings(Workspace.of(spark, data_dir))
    pairs = valid.groupBy("user_id", "movie_id").agg(
        F.count("*").alias("n_versions"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min(F.struct("ts", "rating")).alias("first"),
        F.max(F.struct("ts", "rating")).alias("last"),
    )
    return pairs.filter(F.col("n_versions") >= 2).select(
        "user_id", "movie_id", "n_versions", "first_ts", "last_ts",
        F.col("first.rating").alias("first_rating"), F.col("last.rating").alias("last_rating"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str, late_after_s: int = 86400) -> DataFrame:
    """Per UTC year of rating: rows, rows later than a day, largest delay, negative delays."""
    valid = P.valid_ratings(Workspace.of(spark, data_dir))
    delay_us = ntz_epoch_micros("received_at") - F.col("ts") * F.lit(1_000_000)
    rows = valid.select(epoch_year("ts").alias("year"), delay_us.alias("d"))
    return rows.groupBy("year").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("d") > F.lit(late_after_s * 1_000_000)).alias("n_late"),
        F.floor(F.max("d") / F.lit(1_000_000)).cast("long").alias("max_delay_s"),
        F.count_if(F.col("d") < 0).alias("n_negative"),
    )
