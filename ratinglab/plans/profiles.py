"""Profiles of the training data: the tables behind the exploratory figures.

Each function takes ``(spark, data_dir)`` and returns a DataFrame computed
over the train rows of the three-way split (or over all valid ratings where
noted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratinglab.operators.histogram import histogram
from ratinglab.operators.ranking import exact_median, rank_by_count
from ratinglab.operators.sampling import sample_keys
from ratinglab.plans import pipeline as P
from ratinglab.plans.workspace import Workspace

SAMPLE_SEED = "1"


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.train_rows(Workspace.of(spark, data_dir))


def _tie_value(c: str) -> F.Column:
    """Value used for ordering: means equal to 9 decimals tie."""
    return F.round(F.col(c), 9)


# ------------------------------------------------------------ distributions


def global_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean training rating and the number of training rows."""
    return _train(spark, data_dir).agg(F.avg("rating").alias("mean_rating"), F.count("*").alias("n"))


def profile_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per rating value, with the overall mean on every row."""
    ws = Workspace.of(spark, data_dir)
    return (
        P.train_rows(ws).groupBy("rating").agg(F.count("*").alias("n"))
        .withColumn("mean_rating", F.lit(P.mu(ws)).cast("double"))
    )


def mean_of_user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of per-user means against the row-weighted mean."""
    train = _train(spark, data_dir)
    per_user = train.groupBy("user_id").agg(F.avg("rating").alias("m"), F.count("*").alias("c"))
    return per_user.agg(
        F.avg("m").alias("user_mean"),
        (F.sum(F.col("m") * F.col("c")) / F.sum("c")).alias("row_mean"),
        F.count("*").alias("n_users"),
    )


def _per_key_counts(train: DataFrame, key: str) -> DataFrame:
    return train.groupBy(key).agg(F.count("*").alias("n"))


def median_ratings_per_user_and_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median number of training rows per user and per movie."""
    train = _train(spark, data_dir)
    u = _per_key_counts(train, "user_id").agg(F.median("n").alias("median_per_user"))
    m = _per_key_counts(train, "movie_id").agg(F.median("n").alias("median_per_movie"))
    return u.crossJoin(m)


def _activity(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    counts = _per_key_counts(_train(spark, data_dir), key)
    median = exact_median(counts, "n")
    return rank_by_count(counts, key, "n").select(
        key,
        "n",
        F.log10("n").alias("log10_n"),
        "rank",
        F.lit(median).cast("double").alias("median_n"),
    )


def profile_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users ranked by training rows, with log count and the median count."""
    return _activity(spark, data_dir, "user_id")


def profile_movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies ranked by training rows, with log count and the median count."""
    return _activity(spark, data_dir, "movie_id")


# ------------------------------------------------------------ genres


def _genre_stats(train: DataFrame) -> DataFrame:
    return train.groupBy("genres").agg(F.avg("rating").alias("avg"), F.count("*").alias("n"))


def profile_genre_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole genre strings ranked by mean training rating (over ratings).

    The window runs over one row per genre string, a catalogue-sized table.
    """
    stats = _genre_stats(_train(spark, data_dir))
    order = Window.orderBy(F.desc(_tie_value("avg")), F.asc_nulls_last("genres"))
    return stats.withColumn("rank", F.row_number().over(order).cast("long"))


def _top(df: DataFrame, order: list, k: int, label: str) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.select(
        F.lit(label).alias("which"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *df.columns,
    )


def profile_genre_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most and the ten least rated whole genre strings."""
    counts = _train(spark, data_dir).groupBy("genres").agg(F.count("*").alias("n"))
    most = _top(counts, [F.desc("n"), F.asc_nulls_last("genres")], 10, "most")
    least = _top(counts, [F.asc("n"), F.asc_nulls_last("genres")], 10, "least")
    return most.unionByName(least).select("which", "rank", "genres", "n")


def genre_means_table_size_filter(spark: SparkSession, data_dir: str, min_rows: int = 100) -> DataFrame:
    """Genre means kept whole when there are at least ``min_rows`` genre strings, else none."""
    stats = _genre_stats(_train(spark, data_dir))
    return (
        stats.withColumn("_groups", F.count("*").over(Window.partitionBy()))
        .filter(F.col("_groups") >= F.lit(min_rows))
        .select("genres", "avg", "n")
    )


def genre_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalogue movie and distinct single genre (split on a literal '|')."""
    movies = P.movies(Workspace.of(spark, data_dir))
    parts = F.array_distinct(F.filter(F.split(F.col("genres"), r"\|", -1), lambda s: s != F.lit("")))
    return movies.select("movie_id", F.explode(parts).alias("genre"))


# ------------------------------------------------------------ histograms


def profile_user_mean_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Histogram of each user's mean training rating."""
    means = _train(spark, data_dir).groupBy("user_id").agg(F.avg("rating").alias("x"))
    return histogram(means, "x", bins)


def profile_active_user_histogram(spark: SparkSession, data_dir: str, min_count: int = 100, bins: int = 30) -> DataFrame:
    """Histogram of mean ratings of users with at least ``min_count`` training rows."""
    means = (
        _train(spark, data_dir).groupBy("user_id")
        .agg(F.avg("rating").alias("x"), F.count("*").alias("n"))
        .filter(F.col("n") >= F.lit(min_count))
    )
    return histogram(means, "x", bins)


def profile_genre_mean_histogram(spark: SparkSession, data_dir: str, min_count: int = 100, bins: int = 30) -> DataFrame:
    """Histogram of mean ratings of genre strings with at least ``min_count`` training rows."""
    stats = _genre_stats(_train(spark, data_dir)).filter(F.col("n") >= F.lit(min_count))
    return histogram(stats, "avg", bins)


def profile_year_mean_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Histogram of mean training rating per UTC calendar year of rating."""
    means = _train(spark, data_dir).groupBy("year").agg(F.avg("rating").alias("x"))
    return histogram(means, "x", bins)


def profile_movie_effect_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Histogram of the plain movie effects m0."""
    ws = Workspace.of(spark, data_dir)
    return histogram(P.movie_table(ws), "m0", bins)


# ------------------------------------------------------------ whole data set


def profile_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, users, movies, distinct pairs, matrix density, mean and uncatalogued rows.

    Each distinct count is its own aggregate (no multi-distinct expansion of
    the rows); the one-row results are joined.
    """
    ws = Workspace.of(spark, data_dir)
    valid = P.valid_ratings(ws)
    base = valid.agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    users = valid.select("user_id").distinct().agg(F.count("*").alias("n_users"))
    movies = valid.select("movie_id").distinct().agg(F.count("*").alias("n_movies"))
    pairs = valid.select("user_id", "movie_id").distinct().agg(F.count("*").alias("n_pairs"))
    uncat = valid.join(P.movies(ws).select("movie_id"), "movie_id", "left_anti").agg(
        F.count("*").alias("n_uncatalogued")
    )
    out = base.crossJoin(users).crossJoin(movies).crossJoin(pairs).crossJoin(uncat)
    return out.select(
        "n_ratings",
        "n_users",
        "n_movies",
        "n_pairs",
        F.try_divide(F.col("n_pairs").cast("double"), F.col("n_users").cast("double") * F.col("n_movies")).alias("density"),
        "mean_rating",
        "n_uncatalogued",
    )


def profile_whole_vs_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of whole-star and half-star valid ratings; both kinds always appear."""
    valid = P.valid_ratings(Workspace.of(spark, data_dir))
    whole = F.col("rating") == F.floor("rating")
    row = valid.agg(F.count_if(whole).alias("whole"), F.count_if(~whole).alias("half"), F.count("*").alias("all"))
    kinds = row.select(F.expr("stack(2, 'whole', whole, 'half', half) AS (kind, n)"), "all")
    return kinds.select("kind", "n", F.try_divide(F.col("n").cast("double"), F.col("all")).alias("share"))


# ------------------------------------------------------------ movies and users


def profile_best_worst_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best and worst movies by mean training rating, with counts and titles."""
    ws = Workspace.of(spark, data_dir)
    stats = P.train_rows(ws).groupBy("movie_id").agg(F.avg("rating").alias("avg"), F.count("*").alias("n"))
    best = _top(stats, [F.desc(_tie_value("avg")), F.desc("n"), F.asc("movie_id")], k, "best")
    worst = _top(stats, [F.asc(_tie_value("avg")), F.desc("n"), F.asc("movie_id")], k, "worst")
    titles = P.movies(ws).select("movie_id", "title")
    return best.unionByName(worst).join(titles, "movie_id", "left").select(
        "which", "rank", "movie_id", "title", "avg", "n"
    )


def profile_constant_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose training ratings all have one value."""
    per_user = _train(spark, data_dir).groupBy("user_id").agg(
        F.min("rating").alias("lo"), F.max("rating").alias("hi"), F.count("*").alias("n")
    )
    return per_user.filter(F.col("lo") == F.col("hi")).select("user_id", F.col("lo").alias("rating"), "n")


def _sampled_pairs(spark: SparkSession, data_dir: str, n_users: int, n_movies: int, seed: str) -> DataFrame:
    train = _train(spark, data_dir)
    users = sample_keys(train, "user_id", n_users, seed)
    # The sample has at most n_users rows, so broadcasting it is bounded.
    rated = train.join(F.broadcast(users), "user_id", "left_semi")
    movies = sample_keys(rated, "movie_id", n_movies, seed)
    return rated.join(F.broadcast(movies), "movie_id", "left_semi")


def profile_incidence_sample(
    spark: SparkSession, data_dir: str, n_users: int = 100, n_movies: int = 100, seed: str = SAMPLE_SEED
) -> DataFrame:
    """Who rated what, for sampled users and movies, as (user, movie, rows) pairs."""
    pairs = _sampled_pairs(spark, data_dir, n_users, n_movies, seed)
    return pairs.groupBy("user_id", "movie_id").agg(F.count("*").alias("n"))


def user_movie_pivot_sample(
    spark: SparkSession, data_dir: str, n_users: int = 100, n_movies: int = 100, seed: str = SAMPLE_SEED
) -> DataFrame:
    """Wide table: one row per sampled user, one column per sampled movie (mean rating; missing if unrated).

    The pivot values are the sampled movie ids, passed explicitly so Spark does
    not run a job to find them and the width is bounded by ``n_movies``.
    """
    pairs = _sampled_pairs(spark, data_dir, n_users, n_movies, seed)
    ids = sorted(r["movie_id"] for r in pairs.select("movie_id").distinct().collect())
    users = sample_keys(_train(spark, data_dir), "user_id", n_users, seed)
    # Sampled users who rated none of the sampled movies keep a row of missing values.
    return users.join(pairs.groupBy("user_id").pivot("movie_id", ids).agg(F.avg("rating")), "user_id", "left")
