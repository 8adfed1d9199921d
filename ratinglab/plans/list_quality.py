"""How well recommendation lists find the movies that users turn out to like."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratinglab.operators.ranking import global_rank
from ratinglab.plans import pipeline as P
from ratinglab.plans.duckdb_sql import with_models
from ratinglab.plans.scoring import recommend_top_movies_per_user
from ratinglab.plans.workspace import Workspace

LISTS = ("model", "popular")
LENGTH = 10

RECOMMENDATION_QUALITY_REPORT_SQL = with_models(
    """, cand AS (
  SELECT ue.user_id, c.movie_id, me.n, round(mu.mu + me.mL + ue.uL + coalesce(ge.g, 0), 9) AS score
  FROM ue CROSS JOIN mu CROSS JOIN movies c JOIN me ON me.movie_id = c.movie_id
  LEFT JOIN ge ON ge.genres IS NOT DISTINCT FROM c.genres
  WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = ue.user_id AND t.movie_id = c.movie_id)
),
lists AS (
  SELECT 'model' AS list, user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank FROM cand
  UNION ALL
  SELECT 'popular', user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, movie_id) FROM cand
),
relevant AS (SELECT DISTINCT user_id, movie_id FROM cand JOIN test USING (user_id, movie_id) WHERE test.rating >= 4),
reachable AS (
  SELECT user_id, count(*) AS n_relevant,
         list_sum(list_transform(range(1, least(10, count(*)) + 1), lambda r: 1 / log2(r + 1))) AS ideal
  FROM relevant GROUP BY user_id
),
per_user AS (
  SELECT l.list, l.user_id, count(*) AS hits, sum(1 / log2(l.rank + 1)) AS gain
  FROM lists l JOIN relevant r ON r.user_id = l.user_id AND r.movie_id = l.movie_id WHERE l.rank <= 10 GROUP BY ALL
)
SELECT k.list, count(b.user_id) AS n_users, CAST(coalesce(sum(n_relevant), 0) AS BIGINT) AS n_relevant,
       CAST(coalesce(sum(hits), 0) AS BIGINT) AS n_hits,
       count(hits) / nullif(count(b.user_id), 0) AS hit_rate, sum(coalesce(gain, 0) / ideal) / nullif(count(b.user_id), 0) AS ndcg
FROM (VALUES ('model'), ('popular')) k(list) LEFT JOIN reachable b ON TRUE
LEFT JOIN per_user p ON p.list = k.list AND p.user_id = b.user_id GROUP BY k.list"""
)


def ranks_among_unrated(wanted: DataFrame, rated: DataFrame, ranking: DataFrame) -> DataFrame:
    """``rank`` of each user and movie of ``wanted`` among the movies of ``ranking`` that the user hasn't rated.

    ``ranking`` has movie_id and its position ``pos``.  A movie moves up by the
    rated movies ahead of it, so nobody's list has to be written out.  ``wanted``
    and ``rated`` have distinct rows and none in common.
    """
    both = wanted.withColumn("seen", F.lit(0)).unionByName(rated.withColumn("seen", F.lit(1))).join(ranking, "movie_id")
    ahead = F.sum("seen").over(Window.partitionBy("user_id").orderBy("pos"))
    return both.withColumn("rank", F.col("pos") - ahead).filter("seen = 0").select("user_id", "movie_id", "rank")


def recommendation_quality_report(spark: SparkSession, data_dir: str, min_rating: float = 4.0) -> DataFrame:
    """Hit rate and ranking quality of the model's lists and of the most rated movies, against the test ratings.

    A movie is relevant if the user rates it ``min_rating`` or more in test and
    could have been recommended.  ``ndcg`` discounts hits by their rank and
    compares them with a list that has all relevant movies first.
    """
    ws = Workspace.of(spark, data_dir)
    counted = P.movies(ws).select("movie_id").join(P.movie_table(ws).select("movie_id", "n"), "movie_id")
    ranking = global_rank(
        counted, [F.desc("n"), F.asc("movie_id")], lambda df: ws.table("popularity_ranking", lambda: df), name="pos"
    ).select("movie_id", "pos")
    train = P.train_rows(ws).select("user_id", "movie_id").distinct()
    liked = P.split_rows(ws, "test").filter(F.col("rating") >= min_rating).select("user_id", "movie_id").distinct()
    possible = liked.join(train, ["user_id", "movie_id"], "left_anti").join(ranking, "movie_id", "left_semi")
    relevant = ws.table(f"relevant_movies_{min_rating}", lambda: possible.select("user_id", "movie_id"))

    rated = train.join(relevant.select("user_id").distinct(), "user_id", "left_semi")
    popular = ranks_among_unrated(relevant, rated, ranking).filter(F.col("rank") <= LENGTH)
    model = recommend_top_movies_per_user(spark, data_dir, LENGTH).join(relevant, ["user_id", "movie_id"])
    hits = model.select("user_id", "rank", F.lit("model").alias("list")).unionByName(
        popular.select("user_id", F.col("rank").cast("int").alias("rank"), F.lit("popular").alias("list"))
    )
    gain = F.lit(1.0) / F.log2(F.col("rank") + F.lit(1))
    found = hits.groupBy("user_id").agg(
        *[F.count_if(F.col("list") == name).alias(f"{name}_hits") for name in LISTS],
        *[F.sum(F.when(F.col("list") == name, gain)).alias(f"{name}_gain") for name in LISTS],
    )
    # The gain of a list that starts with 1, 2, ... relevant movies.
    ideals = [sum(1 / math.log2(r + 1) for r in range(1, n + 1)) for n in range(1, LENGTH + 1)]
    ideal = F.element_at(F.array(*map(F.lit, ideals)), F.least(F.col("n_relevant"), F.lit(LENGTH)).cast("int"))
    users = relevant.groupBy("user_id").agg(F.count("*").alias("n_relevant")).join(found, "user_id", "left")
    rows = [
        F.struct(
            F.lit(name).alias("list"),
            F.count("*").alias("n_users"),
            F.coalesce(F.sum("n_relevant"), F.lit(0)).alias("n_relevant"),
            F.coalesce(F.sum(f"{name}_hits"), F.lit(0)).alias("n_hits"),
            F.avg(F.when(F.col(f"{name}_hits") > 0, 1.0).otherwise(0.0)).alias("hit_rate"),
            F.avg(F.coalesce(F.col(f"{name}_gain"), F.lit(0.0)) / ideal).alias("ndcg"),
        )
        for name in LISTS
    ]
    return users.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
