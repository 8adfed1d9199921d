"""Ratings predicted with hidden taste factors on top of the bias model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.operators.effects import lookup
from ratinglab.operators.latent_factors import fit_factors, inner_product
from ratinglab.plans import pipeline as P
from ratinglab.plans.workspace import Workspace

FACTORS, PENALTY, SWEEPS = 3, 50.0, 3


def latent_vectors(
    ws: Workspace, k: int = FACTORS, penalty: float = PENALTY, sweeps: int = SWEEPS
) -> tuple[DataFrame, DataFrame]:
    """The stored vectors of users and movies, fitted on train."""
    name = f"latent_{k}_{penalty}_{sweeps}"
    left = P.shrunk_residual(P.mu(ws)).alias("left")

    def build() -> tuple[DataFrame, DataFrame]:
        rows = P.train_terms(ws).select("user_id", "movie_id", left)
        users, movies = fit_factors(rows, k, penalty, sweeps, lambda step, table: ws.table(f"{name}_{step}", lambda: table))
        return ws.table(f"{name}_user_vectors", lambda: users), ws.table(f"{name}_movie_vectors", lambda: movies)

    return ws.value(name, build)


def model_latent_factors(
    spark: SparkSession, data_dir: str, k: int = FACTORS, penalty: float = PENALTY, out_dir: str | None = None
) -> DataFrame:
    """Predict every test rating as the shrunk movie and user model plus the product of two taste vectors.

    The vectors have ``k`` numbers each; they are stored in the workspace and,
    with ``out_dir``, written to ``out_dir/users`` and ``out_dir/movies``.
    """
    ws = Workspace.of(spark, data_dir)
    users, movies = latent_vectors(ws, k, penalty)
    if out_dir:
        users.write.mode("errorifexists").parquet(f"{out_dir}/users")
        movies.write.mode("errorifexists").parquet(f"{out_dir}/movies")
    rows = P.with_base_terms(ws, P.split_rows(ws, "test").select("row_key", "user_id", "movie_id", "rating"))
    rows = lookup(rows, users.withColumnRenamed("factors", "user_factors"), "user_id")
    rows = lookup(rows, movies.withColumnRenamed("factors", "movie_factors"), "movie_id")
    baseline = F.lit(P.mu(ws)) + F.col("mL") + F.col("uL")
    return rows.select(
        "row_key", "rating", baseline.alias("baseline"),
        (baseline + inner_product("user_factors", "movie_factors")).alias("prediction"),
    )
