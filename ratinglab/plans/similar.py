"""Similar movies from all valid ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratinglab.operators.similarity import most_similar, movie_similarities
from ratinglab.plans import pipeline as P
from ratinglab.plans.workspace import Workspace

SIMILAR_MOVIES_SQL = """
WITH v AS (
  SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating FROM ratings
  WHERE movie_id IS NOT NULL AND ts >= 788918400 AND ts < 1293840000
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
  GROUP BY user_id, movie_id
),
d AS (SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS d FROM v),
p AS (
  SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_common,
         sum(a.d * b.d) AS ab, sum(a.d * a.d) AS aa, sum(b.d * b.d) AS bb
  FROM d a JOIN d b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2
),
s AS (SELECT *, n_common / (n_common + 5.0) * ab / sqrt(aa * bb) AS similarity FROM p WHERE aa > 0 AND bb > 0)
SELECT movie_id, CAST(row_number() OVER (
         PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, n_common DESC, similar_id) AS INTEGER) AS rank,
       similar_id, similarity, n_common
FROM s WHERE round(similarity, 9) > 0 QUALIFY rank <= 10
"""


def similar_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every movie the ``k`` movies that the same users rate most alike."""
    ws = Workspace.of(spark, data_dir)
    pairs = ws.table("movie_similarities", lambda: movie_similarities(P.valid_ratings(ws)))
    return most_similar(pairs, k)
