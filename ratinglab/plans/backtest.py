"""How well the bias model predicts the future: one fit per year, on all earlier ratings.

A rating trains the models of all later years, but moves only once.  Users are
dealt into groups; each task gets all ratings of its users and the yearly totals
of every movie.  With them it fits the movie and user effects of every year.
Only the genre effects need all users, so tasks return sums by year and genre.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratinglab.plans import pipeline as P
from ratinglab.plans.workspace import Workspace

PENALTY = 5.0
# Ratings of a group of users, about, and the fewest groups.  Every group gets all movies' totals.
GROUP_ROWS, MIN_GROUPS = 1 << 22, 16

_TOTALS = pa.schema(
    [("year", pa.int32()), ("genres", pa.string())]
    + [(c, pa.int64()) for c in ("past_n", "n", "n_known")]
    + [(c, pa.float64()) for c in ("past_left", "mean", "spread", "mean_known", "spread_known", "squares")]
)


def _by_genre(genre: np.ndarray, error: np.ndarray, n_genres: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per genre the number of errors, their mean and the sum of squares around it."""
    n = np.bincount(genre, minlength=n_genres)
    mean = np.bincount(genre, error, n_genres) / np.maximum(n, 1)
    return n, mean, np.bincount(genre, (error - mean[genre]) ** 2, n_genres)


def _fit_years(
    years: list[int], means: list[float], penalty: float
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For tasks with all movies' yearly totals (``n`` is set) and all ratings of some users."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        rows = pa.Table.from_batches(parts)
        single = pc.is_null(rows["n"])
        totals, ratings = rows.filter(pc.invert(single)), rows.filter(single)
        if not len(ratings):
            return

        def ids(table: pa.Table, name: str) -> np.ndarray:
            return pc.fill_null(table[name], np.iinfo(np.int64).min).to_numpy()

        movies, place = np.unique(ids(totals, "movie_id"), return_inverse=True)
        cell = place * len(years) + np.searchsorted(years, totals["year"].to_numpy())
        n_movie, sum_movie = (
            np.bincount(cell, totals[c].to_numpy(), len(movies) * len(years)).reshape(-1, len(years)).cumsum(axis=1)
            for c in ("n", "rating")
        )
        genres = ratings["genres"].combine_chunks().dictionary_encode(null_encoding="encode")
        names, genre = genres.dictionary.to_pylist(), genres.indices.to_numpy()
        users, user = np.unique(ids(ratings, "user_id"), return_inverse=True)
        movie, year = np.searchsorted(movies, ids(ratings, "movie_id")), np.searchsorted(years, ratings["year"].to_numpy())
        rating = ratings["rating"].to_numpy()
        # In one order whatever arrives first, so that sums repeat to the last digit.
        order = np.lexsort((rating, movie, user, year))
        user, movie, year, rating, genre = (x[order] for x in (user, movie, year, rating, genre))
        for i in range(1, len(years)):
            begin, end = np.searchsorted(year, [i, i + 1])
            past, new = slice(0, begin), slice(begin, end)
            n, left = n_movie[:, i - 1], sum_movie[:, i - 1] - n_movie[:, i - 1] * means[i]
            m0, m_l = left / np.maximum(n, 1), left / np.maximum(n + penalty, 1)
            over = rating[past] - means[i]
            n_user = np.bincount(user[past], minlength=len(users))
            plain = over - m0[movie[past]]
            u0 = np.bincount(user[past], plain, len(users)) / np.maximum(n_user, 1)
            u_l = np.bincount(user[past], over - m_l[movie[past]], len(users)) / np.maximum(n_user + penalty, 1)
            past_n = np.bincount(genre[past], minlength=len(names))
            past_left = np.bincount(genre[past], plain - u0[user[past]], len(names))
            over = rating[new] - means[i]
            # Effects without past ratings are 0.
            error = over - m_l[movie[new]] - u_l[user[new]]
            known = (n[movie[new]] > 0) & (n_user[user[new]] > 0)
            n_new, mean, spread = _by_genre(genre[new], error, len(names))
            n_known, mean_known, spread_known = _by_genre(genre[new][known], error[known], len(names))
            found = {
                "year": np.full(len(names), years[i]), "genres": names, "past_n": past_n, "past_left": past_left,
                "n": n_new, "mean": mean, "spread": spread,
                "n_known": n_known, "mean_known": mean_known, "spread_known": spread_known,
                "squares": np.bincount(genre[new], over**2, len(names)),
            }
            yield pa.RecordBatch.from_pandas(pd.DataFrame(found), schema=_TOTALS, preserve_index=False)

    return run


def backtest(interactions: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Per year but the first: the error of the movie, user and genre model of all earlier ratings.

    ``interactions`` has user_id, movie_id, rating, year and genres.  A term
    that the past lacks counts as 0.  ``n_cold`` ratings have a new user or
    movie; ``rmse_known`` leaves them out, ``rmse_mean`` predicts the past mean.
    """
    # One row per year.
    per_year = interactions.groupBy("year").agg(F.count("*").alias("n"), F.sum("rating").alias("total")).collect()
    per_year = sorted((r["year"], r["n"], r["total"]) for r in per_year)
    years = [year for year, _, _ in per_year]
    # Of the ratings before each year.
    counts = [sum(n for _, n, _ in per_year[:i]) for i in range(len(years))]
    means = [sum(total for _, _, total in per_year[:i]) / max(n, 1) for i, n in enumerate(counts)]
    past = interactions.sparkSession.createDataFrame(list(zip(years, counts)), "year int, n_past long")

    groups = max(MIN_GROUPS, -(-sum(n for _, n, _ in per_year) // GROUP_ROWS))
    totals = interactions.groupBy("movie_id", "year").agg(F.count("*").alias("n"), F.sum("rating").alias("rating"))
    totals = totals.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    ratings = interactions.select(
        "user_id", "movie_id", "rating", "year", "genres", F.pmod(F.xxhash64("user_id"), F.lit(groups)).cast("int").alias("group")
    )
    dealt = ratings.unionByName(totals, allowMissingColumns=True).repartitionById(groups, "group").drop("group")
    sums = dealt.mapInArrow(
        _fit_years(years, means, penalty),
        "year int, genres string, past_n long, n long, n_known long, past_left double, "
        "mean double, spread double, mean_known double, spread_known double, squares double",
    )

    same = Window.partitionBy("year", "genres")
    effect = F.coalesce(F.try_divide(F.sum("past_left").over(same), F.sum("past_n").over(same)), F.lit(0.0))

    def squares(suffix: str = "") -> Column:
        return F.sum(F.col(f"spread{suffix}") + F.col(f"n{suffix}") * F.pow(F.col(f"mean{suffix}") - F.col("g"), 2))

    found = sums.withColumn("g", effect).groupBy("year").agg(
        F.sum("n").alias("n"), (F.sum("n") - F.sum("n_known")).alias("n_cold"),
        F.sqrt(squares() / F.sum("n")).alias("rmse"),
        F.sqrt(F.try_divide(squares("_known"), F.sum("n_known"))).alias("rmse_known"),
        F.sqrt(F.sum("squares") / F.sum("n")).alias("rmse_mean"),
    )
    return found.join(F.broadcast(past), "year").select("year", "n_past", "n", "n_cold", "rmse", "rmse_known", "rmse_mean")


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each year's ratings under a model of all earlier ones."""
    ws = Workspace.of(spark, data_dir)
    return ws.table("backtest", lambda: backtest(P.interactions(ws)))
