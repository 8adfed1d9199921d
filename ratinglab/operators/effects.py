"""Additive bias effects and their tuning.

A model predicts ``mu + sum of effects``; each effect is a per-key table
fitted on the residual that earlier effects leave.  Plain effects are means
of the residual; shrunk effects divide the residual sum by ``n + lambda``.

Every effect table is one ``groupBy`` with partial aggregation, so a hot key
(one movie with a third of all ratings) is combined map-side before the
shuffle.  Effect lookups are left joins on the key; Spark broadcasts a table
only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
and otherwise falls back to a shuffled join, where adaptive execution splits
skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The penalty grid of the tuning sweeps: 0 to 10 in steps of 0.5.
LAMBDA_GRID = [i / 2 for i in range(21)]


def mean_rating(train: DataFrame) -> tuple[float, int]:
    """Mean rating and row count of the training rows (a one-row aggregate)."""
    row = train.agg(F.avg("rating").alias("mu"), F.count("*").alias("n")).first()
    return (None if row["mu"] is None else float(row["mu"])), int(row["n"])


def lookup(rows: DataFrame, table: DataFrame, key: str, null_safe: bool = False) -> DataFrame:
    """Left-join ``table`` to ``rows`` on ``key``; ``null_safe`` matches null to null."""
    if not null_safe:
        return rows.join(table, on=key, how="left")
    t = table.withColumnRenamed(key, "_lookup_key")
    return rows.join(t, rows[key].eqNullSafe(t["_lookup_key"]), "left").drop("_lookup_key")


def movie_effects(train: DataFrame, mu: float, lam: float) -> DataFrame:
    """Per movie: n, plain effect m0 = mean(r - mu), shrunk mL = sum(r - mu) / (n + lam)."""
    resid = F.col("rating") - F.lit(mu)
    return train.groupBy("movie_id").agg(
        F.count("*").alias("n"),
        F.avg(resid).alias("m0"),
        (F.sum(resid) / (F.count("*") + F.lit(float(lam)))).alias("mL"),
    )


def user_effects(train: DataFrame, movies: DataFrame, mu: float, lam: float) -> DataFrame:
    """Per user: n, u0 = mean(r - mu - m0), uL = sum(r - mu - mL) / (n + lam)."""
    joined = lookup(train.select("user_id", "movie_id", "rating"), movies.select("movie_id", "m0", "mL"), "movie_id")
    return joined.groupBy("user_id").agg(
        F.count("*").alias("n"),
        F.avg(F.col("rating") - F.lit(mu) - F.col("m0")).alias("u0"),
        (F.sum(F.col("rating") - F.lit(mu) - F.col("mL")) / (F.count("*") + F.lit(float(lam)))).alias("uL"),
    )


def group_mean_effect(rows: DataFrame, key: str, residual: Column) -> DataFrame:
    """Per value of ``key`` (null is its own group): n and the mean residual."""
    return rows.groupBy(key).agg(F.count("*").alias("n"), F.avg(residual).alias("effect"))


def group_shrunk_effect(rows: DataFrame, key: str, residual: Column, lam: float) -> DataFrame:
    """Per value of ``key``: n and sum(residual) / (n + lam)."""
    return rows.groupBy(key).agg(
        F.count("*").alias("n"),
        (F.sum(residual) / (F.count("*") + F.lit(float(lam)))).alias("effect"),
    )


def _curve(row, grid: Sequence[float]) -> list[tuple[float, float | None, int]]:
    out = []
    n = int(row["n"])
    n_null = int(row["n_null"])
    for i, lam in enumerate(grid):
        sse = row[f"sse_{i}"]
        rmse = None if (n_null > 0 or n == 0 or sse is None) else (float(sse) / n) ** 0.5
        out.append((float(lam), rmse, n_null))
    return out


def best_of(curve: Sequence[tuple[float, float | None, int]]) -> float | None:
    """Smallest non-null RMSE, the smallest penalty on ties; None if all are null."""
    scored = [(rmse, lam) for lam, rmse, _ in curve if rmse is not None]
    return min(scored)[1] if scored else None


def sweep_shared_lambda(
    train: DataFrame,
    test: DataFrame,
    mu: float,
    grid: Sequence[float] = LAMBDA_GRID,
    materialize: Callable[[DataFrame], DataFrame] = lambda table: table,
) -> list[tuple[float, float | None, int]]:
    """Test RMSE of ``mu + mL + uL`` for every penalty of ``grid`` in one plan.

    A movie's residual sum and count do not depend on the penalty, so they are
    aggregated once; all user effects come from one ``groupBy`` with a column
    per penalty, and all test errors from one more aggregate.  The number of
    scans does not grow with the grid.  Returns (lambda, rmse, n_null) rows.

    With ``materialize`` (write and read back), Spark knows how small the sums
    per movie are before it joins them, and leaves the training rows in place.
    """
    stats = materialize(
        train.groupBy("movie_id").agg(F.count("*").alias("n_m"), F.sum(F.col("rating") - F.lit(mu)).alias("s_m"))
    )

    def m_l(lam: float) -> Column:
        return F.col("s_m") / (F.col("n_m") + F.lit(float(lam)))

    tm = train.select("user_id", "movie_id", "rating").join(stats, "movie_id", "left")
    users = tm.groupBy("user_id").agg(
        F.count("*").alias("n_u"),
        *[F.sum(F.col("rating") - F.lit(mu) - m_l(lam)).alias(f"su_{i}") for i, lam in enumerate(grid)],
    )
    scored = lookup(lookup(test.select("user_id", "movie_id", "rating"), stats, "movie_id"), users, "user_id")
    preds = [
        F.lit(mu) + m_l(lam) + F.col(f"su_{i}") / (F.col("n_u") + F.lit(float(lam)))
        for i, lam in enumerate(grid)
    ]
    row = scored.agg(
        F.count("*").alias("n"),
        F.count_if(F.col("n_m").isNull() | F.col("n_u").isNull()).alias("n_null"),
        *[F.sum(F.pow(F.col("rating") - p, 2)).alias(f"sse_{i}") for i, p in enumerate(preds)],
    ).first()
    return _curve(row, grid)


def sweep_genre_lambda(
    scored: DataFrame, grid: Sequence[float] = LAMBDA_GRID
) -> list[tuple[float, float | None, int]]:
    """Test RMSE of ``base + g / (n_g + lambda2)`` for every value of ``grid``.

    ``scored`` holds the test rows with ``rating``, ``base`` (mu + mL + uL),
    ``g`` (the mean genre residual) and ``n_g`` (the genre's train rows).  The
    mean is divided by ``n + lambda2`` as the tuned model is defined.
    """
    preds = [F.col("base") + F.col("g") / (F.col("n_g") + F.lit(float(lam))) for lam in grid]
    row = scored.agg(
        F.count("*").alias("n"),
        F.count_if(F.col("base").isNull() | F.col("g").isNull()).alias("n_null"),
        *[F.sum(F.pow(F.col("rating") - p, 2)).alias(f"sse_{i}") for i, p in enumerate(preds)],
    ).first()
    return _curve(row, grid)
