"""Ratings with the catalogue as it was when they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.columns import TS_END, ntz_epoch_micros
from ratinglab.operators.as_of import join_as_of
from ratinglab.plans import pipeline as P
from ratinglab.plans.duckdb_sql import INGEST_CATALOG_UPDATES_SQL, with_split
from ratinglab.plans.ingest import ingest_catalog_updates
from ratinglab.plans.workspace import Workspace

SECOND = 1_000_000
SPAN = 30 * 86400 * SECOND

INTERACTIONS_AS_OF_TIME_SQL = with_split(
    ", u AS (SELECT *, epoch_us(received_at) AS at FROM (" + INGEST_CATALOG_UPDATES_SQL + """) WHERE status = 'ok'),
newest AS (
  SELECT i.row_key, arg_max(u.seq, (u.at, u.seq)) AS seq
  FROM interactions i JOIN u ON u.movie_id = i.movie_id AND u.at < i.ts * 1000000 GROUP BY i.row_key
)
SELECT i.row_key, i.user_id, i.movie_id, i.rating, i.ts,
       CASE WHEN n.seq IS NULL THEN i.title ELSE u.title END AS title,
       CASE WHEN n.seq IS NULL THEN i.genres ELSE u.genres END AS genres, n.seq AS update_seq
FROM interactions i LEFT JOIN newest n ON n.row_key = i.row_key LEFT JOIN u ON u.seq = n.seq"""
)


def interactions_as_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid rating with the title and genres that were current when it was made.

    ``update_seq`` names the catalogue update that they come from; it is null
    where the movie had none yet and the row shows the catalogue's own entry.
    """
    ws = Workspace.of(spark, data_dir)
    updates = ingest_catalog_updates(spark, data_dir).filter("status = 'ok'").select(
        "movie_id", F.col("seq").alias("update_seq"), F.col("title").alias("new_title"),
        F.col("genres").alias("new_genres"), ntz_epoch_micros("received_at").alias("received"),
    )
    joined = join_as_of(
        P.interactions(ws), updates, "movie_id", F.col("ts") * SECOND, F.col("received"), ["update_seq"], TS_END * SECOND, SPAN
    )
    updated = F.col("update_seq").isNotNull()
    return joined.select(
        "row_key", "user_id", "movie_id", "rating", "ts",
        F.when(updated, F.col("new_title")).otherwise(F.col("title")).alias("title"),
        F.when(updated, F.col("new_genres")).otherwise(F.col("genres")).alias("genres"),
        "update_seq",
    )
