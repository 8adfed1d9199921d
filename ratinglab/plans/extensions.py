"""Further effects on top of the shrunk movie and user model.

All are fitted on the residual ``e = rating - mu - mL - uL`` of the train
rows and added to ``mu + mL + uL`` on test: a per-single-genre effect, a
release-age effect, a popularity-bucket effect, and a joint penalised
least-squares fit of the mean, movie and user biases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.operators.effects import group_shrunk_effect, lookup
from ratinglab.operators.metrics import rmse_aggs, rmse_summary
from ratinglab.plans import pipeline as P
from ratinglab.plans.workspace import Workspace


def _test_terms(ws: Workspace) -> DataFrame:
    rows = P.split_rows(ws, "test").select("row_key", "user_id", "movie_id", "rating", "year", "genres")
    return P.with_base_terms(ws, rows)


def _single_genres(genres: F.Column) -> F.Column:
    """Distinct non-empty parts of a genre string split on a literal '|'."""
    return F.array_distinct(F.filter(F.split(genres, r"\|", -1), lambda s: s != F.lit("")))


def single_genre_terms(ws: Workspace) -> DataFrame:
    """Per genre string: the mean of its single genres' shrunk effects (0 if none).

    Residual sums are first aggregated per genre string, so only the distinct
    genre strings (a catalogue-sized set) are exploded into single genres.
    """
    lam = P.best_lambda(ws)
    e = P.shrunk_residual(P.mu(ws))
    per_string = P.train_terms(ws).groupBy("genres").agg(F.sum(e).alias("s"), F.count("*").alias("c"))
    exploded = per_string.select("s", "c", F.explode(_single_genres(F.col("genres"))).alias("genre"))
    single = exploded.groupBy("genre").agg((F.sum("s") / (F.sum("c") + F.lit(lam))).alias("eS"))
    strings = P.split_table(ws).select("genres").distinct()
    per_row = strings.select("genres", F.explode_outer(_single_genres(F.col("genres"))).alias("genre"))
    return (
        per_row.join(single, "genre", "left")
        .groupBy("genres")
        .agg(F.coalesce(F.avg("eS"), F.lit(0.0)).alias("term"))
    )


def model_single_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrunk movie and user effects plus the mean of single-genre effects."""
    ws = Workspace.of(spark, data_dir)
    terms = ws.table("single_genre_terms", lambda: single_genre_terms(ws))
    rows = lookup(_test_terms(ws), terms, "genres", null_safe=True).withColumn(
        "prediction", F.lit(P.mu(ws)) + F.col("mL") + F.col("uL") + F.coalesce(F.col("term"), F.lit(0.0))
    )
    return rmse_summary(rows)


def release_years(catalogue: DataFrame) -> DataFrame:
    """movie_id and the release year from a trailing '(dddd)' of the trimmed title."""
    year = F.regexp_extract(F.trim(F.col("title")), r"\((\d{4})\)\z", 1)
    return catalogue.select("movie_id", F.when(year != F.lit(""), year.cast("int")).alias("release_year"))


def model_release_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrunk movie and user effects plus a shrunk effect of years since release."""
    ws = Workspace.of(spark, data_dir)
    lam, mu = P.best_lambda(ws), P.mu(ws)
    released = release_years(P.movies(ws))

    def aged(rows: DataFrame) -> DataFrame:
        return lookup(rows, released, "movie_id").withColumn("age", F.col("year") - F.col("release_year"))

    train = aged(P.train_terms(ws)).filter(F.col("age").isNotNull())
    effect = group_shrunk_effect(train, "age", P.shrunk_residual(mu), lam).select("age", F.col("effect").alias("a"))
    rows = lookup(aged(_test_terms(ws)), effect, "age").withColumn(
        "prediction", F.lit(mu) + F.col("mL") + F.col("uL") + F.coalesce(F.col("a"), F.lit(0.0))
    )
    return rmse_summary(rows)


def model_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrunk movie and user effects plus a shrunk effect per floor(log2(movie count))."""
    ws = Workspace.of(spark, data_dir)
    lam, mu = P.best_lambda(ws), P.mu(ws)
    buckets = P.movie_table(ws).select("movie_id", F.floor(F.log2("n")).cast("int").alias("bucket"))
    train = lookup(P.train_terms(ws), buckets, "movie_id")
    effect = group_shrunk_effect(train, "bucket", P.shrunk_residual(mu), lam)
    rows = lookup(lookup(_test_terms(ws), buckets, "movie_id"), effect.select("bucket", F.col("effect").alias("p")), "bucket")
    rows = rows.withColumn(
        "prediction", F.lit(mu) + F.col("mL") + F.col("uL") + F.coalesce(F.col("p"), F.lit(0.0))
    )
    score = rows.agg(*rmse_aggs()).select(
        F.lit("score").alias("kind"), F.lit(None).cast("int").alias("bucket"), "n",
        F.lit(None).cast("double").alias("effect"), "rmse", "n_null",
    )
    table = effect.select(
        F.lit("bucket").alias("kind"), "bucket", "n", "effect",
        F.lit(None).cast("double").alias("rmse"), F.lit(None).cast("long").alias("n_null"),
    )
    return table.unionByName(score)


def _bias_block(ws: Workspace, train: DataFrame, key: str, other: DataFrame, other_key: str, lam: float, name: str):
    """Exact minimiser over (mu, b[key]) with the other block's biases fixed.

    With ``y = rating - b_other``, ``S`` and ``n`` the per-key sum and count of
    ``y``: ``mu = sum(S / (n + lam)) / sum(n / (n + lam))`` and
    ``b = (S - n * mu) / (n + lam)``.  Solving the unpenalised mean together
    with each block removes the slow mode of plain alternation.  The per-key
    sums are written once; the mean and the biases come from that key-sized
    table, not from the rating rows.
    """
    y = F.col("rating") - F.coalesce(F.col("_b_other"), F.lit(0.0))
    stats = ws.table(
        name,
        lambda: lookup(train, other.select(other_key, F.col("b").alias("_b_other")), other_key)
        .groupBy(key)
        .agg(F.sum(y).alias("s"), F.count("*").alias("n")),
    )
    w = F.lit(1.0) / (F.col("n") + F.lit(lam))
    row = stats.agg(F.sum(F.col("s") * w).alias("a"), F.sum(F.col("n") * w).alias("c")).first()
    mu = float(row["a"]) / float(row["c"])
    return mu, stats.select(key, ((F.col("s") - F.col("n") * F.lit(mu)) / (F.col("n") + F.lit(lam))).alias("b"))


def _max_change(old: DataFrame, new: DataFrame, key: str) -> F.Column:
    diff = old.withColumnRenamed("b", "_old").join(new, key, "full_outer")
    return diff.select(F.abs(F.coalesce(F.col("b"), F.lit(0.0)) - F.coalesce(F.col("_old"), F.lit(0.0))).alias("d"))


def fit_bias_regression(
    ws: Workspace, lam: float = 5.0, tol: float = 1e-9, max_iter: int = 100
) -> tuple[float, DataFrame, DataFrame, int]:
    """Minimise sum (r - mu - b_m - b_u)^2 + lam * (sum b_m^2 + sum b_u^2) by block descent.

    Each sweep solves exactly for (mu, movie biases) given the user biases,
    then for (mu, user biases) given the movie biases.  The objective is
    strictly convex, so the sweeps converge to its unique minimiser; they stop
    when no value moves by more than ``tol``.  Every sweep writes its per-key
    sums, so the plan of each step stays one join and one aggregate deep.
    Returns (mu, movie biases, user biases, sweeps run).
    """
    train = P.train_rows(ws).select("user_id", "movie_id", "rating")
    users = train.select("user_id").distinct().withColumn("b", F.lit(0.0))
    movies = train.select("movie_id").distinct().withColumn("b", F.lit(0.0))
    mu = 0.0
    for it in range(1, max_iter + 1):
        _, new_movies = _bias_block(ws, train, "movie_id", users, "user_id", lam, f"regression_{lam}_movies_{it}")
        new_mu, new_users = _bias_block(ws, train, "user_id", new_movies, "movie_id", lam, f"regression_{lam}_users_{it}")
        moved = _max_change(users, new_users, "user_id").unionByName(_max_change(movies, new_movies, "movie_id"))
        change = max(abs(new_mu - mu), float(moved.agg(F.max("d")).first()[0] or 0.0))
        mu, users, movies = new_mu, new_users, new_movies
        if change < tol:
            return mu, movies, users, it
    raise RuntimeError(f"the regression has not converged after {max_iter} sweeps: the last one moved a value by {change}")


def fit_bias_regression_iterative(spark: SparkSession, data_dir: str, lam: float = 5.0) -> DataFrame:
    """Jointly fitted mean, movie and user biases (penalty ``lam``) and their test RMSE."""
    ws = Workspace.of(spark, data_dir)
    mu, movies, users, _ = ws.value(f"regression_{lam}", lambda: fit_bias_regression(ws, lam))
    test = P.split_rows(ws, "test").select("user_id", "movie_id", "rating")
    rows = lookup(lookup(test, movies.withColumnRenamed("b", "bm"), "movie_id"), users.withColumnRenamed("b", "bu"), "user_id")
    rows = rows.withColumn("prediction", F.lit(mu) + F.col("bm") + F.col("bu"))
    score = rmse_summary(rows).select(
        F.lit("score").alias("kind"), F.lit(None).cast("long").alias("id"), F.col("rmse").alias("effect")
    )
    mean = score.sparkSession.createDataFrame([("mean", None, mu)], "kind string, id long, effect double")
    return (
        mean.unionByName(movies.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), F.col("b").alias("effect")))
        .unionByName(users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), F.col("b").alias("effect")))
        .unionByName(score)
    )
