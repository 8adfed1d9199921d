"""Additive bias models: fit them on any rating rows, predict any others.

Rows have ``user_id``, ``movie_id``, ``rating``, ``year`` and ``genres``.
Movie and user effects come plain and shrunk; genre and year effects are fitted
on what the plain ones leave.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.operators.effects import group_mean_effect, lookup, mean_rating, movie_effects, user_effects


@dataclass(frozen=True)
class BiasModel:
    """A mean and a table per kind of effect; ``genre_penalty`` is used by ``RM+U+RG`` only."""

    mu: float
    genre_penalty: float
    movies: DataFrame
    users: DataFrame
    genres: DataFrame
    years: DataFrame

    def with_terms(self, rows: DataFrame) -> DataFrame:
        """Add m0, mL, u0, uL, g, n_g and t; a key that the model has not seen gives null."""
        rows = lookup(rows, self.movies.select("movie_id", "m0", "mL"), "movie_id")
        rows = lookup(rows, self.users.select("user_id", "u0", "uL"), "user_id")
        g = self.genres.select("genres", F.col("effect").alias("g"), F.col("n").alias("n_g"))
        return lookup(
            lookup(rows, g, "genres", null_safe=True), self.years.select("year", F.col("effect").alias("t")), "year"
        )

    def predictions(self) -> dict[str, Column]:
        """The prediction of each variant by its label, over rows with terms."""
        mu = F.lit(self.mu).cast("double")
        plain = mu + F.col("m0")
        shrunk = mu + F.col("mL") + F.col("uL")
        return {
            "Mean": mu,
            "M": plain,
            "M+U": plain + F.col("u0"),
            "RM+U": shrunk,
            "RM+U+G": shrunk + F.col("g"),
            "RM+U+RG": shrunk + F.col("g") / (F.col("n_g") + F.lit(self.genre_penalty)),
            "RM+U+G+T": shrunk + F.col("g") + F.col("t"),
        }

    def transform(self, rows: DataFrame, variant: str = "RM+U+G+T") -> DataFrame:
        """``rows`` with the ``prediction`` of one variant; null where a term is missing."""
        return self.with_terms(rows).select(*rows.columns, self.predictions()[variant].alias("prediction"))


def fit(
    train: DataFrame,
    penalty: float,
    genre_penalty: float = 0.0,
    store: Callable[[str, DataFrame], DataFrame] = lambda name, table: table,
) -> BiasModel:
    """Fit all effects on ``train``.

    ``store`` may write a named table and read it back, so that later effects
    don't compute the earlier ones again.
    """
    mu, _ = mean_rating(train)
    movies = store("movies", movie_effects(train, mu, penalty))
    users = store("users", user_effects(train, movies, mu, penalty))
    rows = lookup(train.select("user_id", "movie_id", "rating", "year", "genres"), movies.select("movie_id", "m0"), "movie_id")
    rows = store("rows", lookup(rows, users.select("user_id", "u0"), "user_id"))
    left = F.col("rating") - F.lit(mu) - F.col("m0") - F.col("u0")
    genres = store("genres", group_mean_effect(rows, "genres", left))
    with_genre = lookup(rows, genres.select("genres", F.col("effect").alias("g")), "genres", null_safe=True)
    years = store("years", group_mean_effect(with_genre, "year", left - F.col("g")))
    return BiasModel(mu, genre_penalty, movies, users, genres, years)
