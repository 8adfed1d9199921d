"""Training features of ratings that never look into the future."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.operators.earlier import add_earlier
from ratinglab.plans import pipeline as P
from ratinglab.plans.duckdb_sql import with_split
from ratinglab.plans.workspace import Workspace

DAY = 86400

RATING_HISTORY_FEATURES_SQL = with_split(
    """SELECT row_key, count(*) OVER u AS user_n, avg(rating) OVER u AS user_mean,
       count(*) OVER m AS movie_n, avg(rating) OVER m AS movie_mean,
       count(*) OVER g AS user_genre_n, avg(rating) OVER g AS user_genre_mean,
       ts - min(ts) OVER (PARTITION BY user_id) AS user_age_s, ts - min(ts) OVER (PARTITION BY movie_id) AS movie_age_s
FROM interactions
WINDOW u AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       m AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       g AS (PARTITION BY user_id, genres ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
)


def rating_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with the number, mean and age of the earlier ratings of its user, its movie, and its user in its genre."""
    ws = Workspace.of(spark, data_dir)
    # A missing genre string is a genre of its own, apart from the empty one.
    genre = F.coalesce(F.concat(F.lit("="), "genres"), F.lit(""))
    rows = P.interactions(ws).select("user_id", "movie_id", "rating", "ts", genre.alias("genre"))
    rows = add_earlier(rows, ["movie_id"], "ts", "rating", DAY, "movie")
    rows = add_earlier(rows, ["user_id"], "ts", "rating", 30 * DAY, "user", finer=("genre", "user_genre"))
    return rows.select(
        P.row_key().alias("row_key"), "user_n", "user_mean", "movie_n", "movie_mean", "user_genre_n", "user_genre_mean",
        F.col("user_age").alias("user_age_s"), F.col("movie_age").alias("movie_age_s"),
    )
