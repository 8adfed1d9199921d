"""The final model: store it, score requests with it, recommend and diagnose.

The final model is ``mu + mL(movie) + uL(user) + g(genre string) + t(year)``
fitted on the train rows (see :mod:`ratinglab.plans.pipeline`).  A model
folder holds one Parquet table per effect and a one-row parameter table, so
scoring jobs and streams reuse it without refitting.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratinglab.operators.effects import lookup
from ratinglab.operators.metrics import rmse_aggs
from ratinglab.operators.ranking import global_rank
from ratinglab.plans import pipeline as P
from ratinglab.plans.models import validation_predictions
from ratinglab.plans.workspace import Workspace
from ratinglab.sources.tables import read_table


@dataclass(frozen=True)
class FinalModel:
    """Effect tables of the final model, typed by key."""

    mu: float
    lam: float
    movie: DataFrame  # movie_id, n, effect
    user: DataFrame  # user_id, n, effect
    genre: DataFrame  # genres, n, effect
    year: DataFrame  # year, n, effect


def _fit(ws: Workspace) -> FinalModel:
    return FinalModel(
        mu=P.mu(ws),
        lam=P.best_lambda(ws),
        movie=P.movie_table(ws).select("movie_id", "n", F.col("mL").alias("effect")),
        user=P.user_table(ws).select("user_id", "n", F.col("uL").alias("effect")),
        genre=P.genre_table(ws).select("genres", "n", "effect"),
        year=P.year_table(ws).select("year", "n", "effect"),
    )


def save_model(model: FinalModel, n_train: int, model_dir: str) -> None:
    """Write the effect tables and the parameters (mu, lambda, train rows)."""
    spark = model.movie.sparkSession
    for name in ("movie", "user", "genre", "year"):
        getattr(model, name).write.mode("errorifexists").parquet(f"{model_dir}/{name}")
    spark.createDataFrame(
        [(model.mu, model.lam, n_train)], "mu double, lambda double, n_train long"
    ).write.mode("errorifexists").parquet(f"{model_dir}/params")


def load_model(spark: SparkSession, model_dir: str) -> FinalModel:
    """Read a model folder written by :func:`save_model`."""
    params = spark.read.parquet(f"{model_dir}/params").first()
    tables = {name: spark.read.parquet(f"{model_dir}/{name}") for name in ("movie", "user", "genre", "year")}
    return FinalModel(mu=float(params["mu"]), lam=float(params["lambda"]), **tables)


def model_folder(ws: Workspace) -> str:
    """The workspace's stored final model, written on first use."""

    def write() -> str:
        path = ws.path(f"final_model-{uuid.uuid4().hex[:8]}")
        save_model(_fit(ws), int(P.train_rows(ws).count()), path)
        return path

    return ws.value("final_model_dir", write)


def fit_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the final model; return its effects as one long table."""
    ws = Workspace.of(spark, data_dir)
    m = load_model(spark, model_folder(ws))
    n_train = spark.read.parquet(f"{model_folder(ws)}/params").select("n_train")
    mean = n_train.select(
        F.lit("mean").alias("kind"), F.lit(None).cast("string").alias("effect_key"),
        F.col("n_train").alias("n"), F.lit(m.mu).cast("double").alias("effect"),
    )
    parts = [
        mean,
        m.movie.select(F.lit("movie").alias("kind"), F.col("movie_id").cast("string").alias("effect_key"), "n", "effect"),
        m.user.select(F.lit("user").alias("kind"), F.col("user_id").cast("string").alias("effect_key"), "n", "effect"),
        m.genre.select(F.lit("genre").alias("kind"), F.col("genres").alias("effect_key"), "n", "effect"),
        m.year.select(F.lit("year").alias("kind"), F.col("year").cast("string").alias("effect_key"), "n", "effect"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_requests(requests: DataFrame, catalogue: DataFrame, model: FinalModel) -> DataFrame:
    """Predict a rating per request; missing terms count 0 and mark the request cold.

    The genre term uses the genre string of the requested movie in the
    catalogue (null when absent, which is its own group); the year term uses
    the UTC year of ``requested_at``.  Works on batch and streaming requests.
    """
    rows = requests.select("request_id", "user_id", "movie_id", F.year("requested_at").alias("year"))
    rows = lookup(rows, catalogue.select("movie_id", "genres"), "movie_id")
    rows = lookup(rows, model.movie.select("movie_id", F.col("effect").alias("m")), "movie_id")
    rows = lookup(rows, model.user.select("user_id", F.col("effect").alias("u")), "user_id")
    rows = lookup(rows, model.genre.select("genres", F.col("effect").alias("g")), "genres", null_safe=True)
    rows = lookup(rows, model.year.select("year", F.col("effect").alias("t")), "year")
    terms = [F.coalesce(F.col(c), F.lit(0.0)) for c in ("m", "u", "g", "t")]
    prediction = F.lit(model.mu) + terms[0] + terms[1] + terms[2] + terms[3]
    return rows.select(
        "request_id",
        "user_id",
        "movie_id",
        prediction.alias("prediction"),
        (F.col("m").isNull() | F.col("u").isNull()).alias("cold"),
    )


def final_model_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict every score request with the stored final model."""
    ws = Workspace.of(spark, data_dir)
    model = load_model(spark, model_folder(ws))
    requests = read_table(spark, data_dir, "score_requests")
    table = ws.table("request_predictions", lambda: score_requests(requests, P.movies(ws), model))
    if out_dir:
        table.write.mode("errorifexists").parquet(out_dir)
    return table


def last_candidates(reach: DataFrame, ranking: DataFrame, mu: float) -> DataFrame:
    """Add ``end``, the last rank that can be in the list of a user with effect ``u`` whose list is full by rank ``p``.

    That is ``p``, unless rounded scores put the movies around it in another order than ``ranking``.
    """
    steps = ranking.groupBy("step").agg(F.max("pos").alias("last"), F.min("c").alias("low"), F.max("c").alias("high"))
    below = steps.select((F.col("step") + F.lit(1)).alias("step"), F.col("last").alias("last_below"), F.col("high").alias("below"))
    above = steps.select((F.col("step") - F.lit(1)).alias("step"), F.col("low").alias("above"))
    ends = (
        ranking.select(F.col("pos").alias("p"), "step").join(steps, "step").join(below, "step", "left").join(above, "step", "left")
        .select("p", "low", "high", "below", "above", F.greatest("last", "last_below").alias("tie_end"))
    )
    low, high, below, above = (F.round(F.lit(mu) + F.col("u") + F.col(c), 9) for c in ("low", "high", "below", "above"))
    mixed = (low != high) | F.coalesce(low == below, F.lit(False)) | F.coalesce(high == above, F.lit(False))
    return reach.join(ends, "p").withColumn("end", F.when(mixed, F.col("tie_end")).otherwise(F.col("p")))


def recommend_top_movies(
    train: DataFrame,
    catalogue: DataFrame,
    model: FinalModel,
    materialize: Callable[[DataFrame], DataFrame],
    k: int = 10,
) -> DataFrame:
    """Top ``k`` unrated catalogue movies per training user, by mu + mL + uL + g.

    The movie part ``c = mL + g`` does not depend on the user, so movies are
    ranked once by ``c`` with a distributed sort (``materialize`` writes the
    numbered rows; see :func:`global_rank`).  A user's top ``k`` unrated movies lie within the
    first ``p`` of that ranking, where ``p = k + #{i : x_i - i < k}`` over the
    ranks ``x_1 < x_2 < ...`` of the movies the user rated.  Each user then
    expands only ``p`` candidate ranks (about ``k`` plus the rated movies
    ranked above them), never the full users x movies product.

    Scores are compared by nine decimals, then by movie.  The ranking puts
    movies in steps of ``c``, by id within a step, so it has the order of the
    scores wherever all movies of a step score the same and those of the next
    steps don't.  Only where the last rank's step is not like that for a user,
    all of it and of the step below are candidates too.
    """
    movies = lookup(
        lookup(catalogue.select("movie_id", "genres"), model.movie.select("movie_id", F.col("effect").alias("m")), "movie_id"),
        model.genre.select("genres", F.col("effect").alias("g")),
        "genres",
        null_safe=True,
    ).filter(F.col("m").isNotNull())
    movies = movies.withColumn("c", F.col("m") + F.coalesce(F.col("g"), F.lit(0.0)))
    movies = movies.withColumn("step", F.floor(F.col("c") * F.lit(1e8)))
    ranking = global_rank(
        movies.select("movie_id", "c", "step"), [F.desc("step"), F.asc("movie_id")], materialize, name="pos"
    ).select("pos", "movie_id", "c", "step")
    n_ranked = ranking.count()
    rated = train.select("user_id", "movie_id").distinct().join(ranking.select("movie_id", "pos"), "movie_id")
    ahead = rated.withColumn("i", F.row_number().over(Window.partitionBy("user_id").orderBy("pos"))).groupBy(
        "user_id"
    ).agg(F.count_if(F.col("pos") - F.col("i") < F.lit(k)).alias("skip"))
    users = model.user.select("user_id", F.col("effect").alias("u"))
    reach = lookup(users, ahead, "user_id").select(
        "user_id", "u", F.least(F.lit(n_ranked), F.lit(k) + F.coalesce(F.col("skip"), F.lit(0))).alias("p")
    )
    reach = last_candidates(reach.filter(F.col("p") > 0), ranking, model.mu)
    candidates = (
        reach.select("user_id", "u", F.explode(F.sequence(F.lit(1), F.col("end").cast("int"))).alias("pos"))
        .join(ranking.drop("step"), "pos")
        .join(rated.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
        .withColumn("score", F.lit(model.mu) + F.col("u") + F.col("c"))
    )
    order = Window.partitionBy("user_id").orderBy(F.desc(F.round("score", 9)), F.asc("movie_id"))
    return (
        candidates.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= F.lit(k))
        .select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "score")
    )


def recommend_top_movies_per_user(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten highest-scoring unrated catalogue movies for every training user."""
    ws = Workspace.of(spark, data_dir)
    model = load_model(spark, model_folder(ws))
    return ws.table(
        f"recommendations_{k}",
        lambda: recommend_top_movies(
            P.train_rows(ws), P.movies(ws), model, lambda df: ws.table(f"movie_ranking_{k}", lambda: df), k
        ),
    )


def rmse_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the final model by floor(log2(training rows of the user))."""
    ws = Workspace.of(spark, data_dir)
    counts = P.user_table(ws).select("user_id", F.col("n").alias("n_user"))
    rows = lookup(validation_predictions(ws), counts, "user_id").withColumn(
        "bucket", F.floor(F.log2("n_user")).cast("int")
    )
    return rows.groupBy("bucket").agg(*rmse_aggs()).select(
        "bucket", F.col("n").alias("n_rows"), "rmse", "n_null"
    )


def rmse_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the final model per whole genre string."""
    ws = Workspace.of(spark, data_dir)
    return validation_predictions(ws).groupBy("genres").agg(*rmse_aggs()).select(
        "genres", F.col("n").alias("n_rows"), "rmse", "n_null"
    )


def rmse_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the final model per UTC year of rating.

    Shows whether error drifts over time and whether years without a fitted
    year effect (null predictions) occur in validation.
    """
    ws = Workspace.of(spark, data_dir)
    return validation_predictions(ws).groupBy("year").agg(*rmse_aggs()).select(
        "year", F.col("n").alias("n_rows"), "rmse", "n_null"
    )
