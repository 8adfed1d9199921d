"""Hidden taste factors of users and movies, learnt from what a bias model leaves.

Factors are fitted one after another, each on what the earlier ones leave.  With
the movies' side fixed, the best value of a user is a ratio of two sums over the
user's ratings, and the other way round; a few alternations settle both.  So a
step is one join and one aggregate with partial sums, whatever the number of
factors, and no user or movie has to fit into a task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _first_values(factor: int) -> Column:
    """A repeatable value between -1 and 1 for each movie."""
    return F.pmod(F.xxhash64("movie_id", F.lit(factor)), F.lit(2001)) / 1000.0 - 1.0


def _best_values(rows: DataFrame, fixed: DataFrame, by: str, of: str, penalty: float) -> DataFrame:
    """The value of each key in ``of``, given those of ``by`` in ``fixed``; the penalty draws it towards 0."""
    known = rows.join(fixed, by)
    value = F.sum(F.col("left") * F.col("value")) / (F.sum(F.col("value") * F.col("value")) + F.lit(float(penalty)))
    return known.groupBy(of).agg(value.alias("value"))


def fit_factors(
    rows: DataFrame,
    k: int,
    penalty: float,
    sweeps: int,
    store: Callable[[str, DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Vectors of ``k`` numbers for every user and every movie of ``rows`` (user_id, movie_id, left).

    ``left`` is what a rating exceeds its prediction by.  ``store`` writes a
    named table and reads it back.  Returns ``user_id`` or ``movie_id`` and
    ``factors``, best fitted first.
    """
    sides: dict[str, list[DataFrame]] = {"user_id": [], "movie_id": []}
    rows = rows.select("user_id", "movie_id", "left")
    for factor in range(k):
        # Stored, so that Spark knows its size and need not move the rows to join a small table.
        movies = store(f"first_{factor}", rows.select("movie_id").distinct().withColumn("value", _first_values(factor)))
        for sweep in range(sweeps):
            users = store(f"users_{factor}_{sweep}", _best_values(rows, movies, "movie_id", "user_id", penalty))
            movies = store(f"movies_{factor}_{sweep}", _best_values(rows, users, "user_id", "movie_id", penalty))
        sides["user_id"].append(users)
        sides["movie_id"].append(movies)
        if factor + 1 < k:
            both = rows.join(users.withColumnRenamed("value", "p"), "user_id").join(movies.withColumnRenamed("value", "q"), "movie_id")
            left = F.col("left") - F.col("p") * F.col("q")
            rows = store(f"rows_{factor}", both.select("user_id", "movie_id", left.alias("left")))

    def vectors(key: str) -> DataFrame:
        table = sides[key][0].select(key, F.array("value").alias("factors"))
        for more in sides[key][1:]:
            table = table.join(more, key).select(key, F.concat("factors", F.array("value")).alias("factors"))
        return table

    return vectors("user_id"), vectors("movie_id")


def inner_product(a: str, b: str) -> Column:
    """Sum of the products of two vectors; 0 if one is missing."""
    products = F.zip_with(a, b, lambda x, y: x * y)
    return F.coalesce(F.aggregate(products, F.lit(0.0), lambda total, x: total + x), F.lit(0.0))
