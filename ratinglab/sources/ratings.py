"""Validation of the rating log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.columns import TS_END, TS_MIN, is_on_grid

RATING_KEY = ["user_id", "movie_id", "rating", "ts"]


def rejection_reason() -> F.Column:
    """First failing check of a rating row, or null when the row is valid."""
    rating, ts = F.col("rating"), F.col("ts")
    return (
        F.when(F.col("movie_id").isNull(), F.lit("null_movie"))
        .when(rating.isNull() | F.isnan(rating), F.lit("null_rating"))
        .when(~is_on_grid(rating), F.lit("bad_rating"))
        .when(ts.isNull(), F.lit("null_ts"))
        .when((ts < F.lit(TS_MIN)) | (ts >= F.lit(TS_END)), F.lit("bad_ts"))
    )


def validate_rating_rows(ratings: DataFrame) -> DataFrame:
    """Collapse repeated deliveries and mark each distinct rating valid or not.

    Grouping treats nulls (and NaN) as equal to themselves, so every copy of a
    delivered row lands in one group; the earliest ``received_at`` is kept.
    Few rows are copies.  So rows are dealt by key first: grouping them where
    they are read would hold nearly all rows of a file in memory, or spill them.
    They are dealt by user, so a hot movie does not skew it, and later stages
    find a user's ratings together: sums per user are complete before they move.
    """
    reason = rejection_reason()
    return (
        ratings.repartition("user_id")
        .groupBy(*RATING_KEY)
        .agg(F.min("received_at").alias("received_at"))
        .withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .select(*RATING_KEY, "received_at", "valid", "reason")
    )
