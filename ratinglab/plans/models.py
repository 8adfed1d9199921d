"""Model jobs: fit additive bias models on train, tune penalties, score splits.

Each public function takes ``(spark, data_dir)`` (plus optional parameters),
reads the tables under ``data_dir`` and returns a DataFrame.  Shared stages
are built once per input folder by :mod:`ratinglab.plans.pipeline`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ratinglab.functions.columns import round_half_even
from ratinglab.operators.bias_model import BiasModel, fit
from ratinglab.operators.effects import best_of, lookup
from ratinglab.operators.metrics import rmse_summary
from ratinglab.plans import pipeline as P
from ratinglab.plans.workspace import Workspace

SCORE_SCHEMA = StructType(
    [StructField("rmse", DoubleType()), StructField("n", LongType()), StructField("n_null", LongType())]
)


def _ws(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace.of(spark, data_dir)


def _score(rows: DataFrame) -> DataFrame:
    return rmse_summary(rows, "rating", "prediction")


def _score_values(rows: DataFrame) -> tuple[float | None, int, int]:
    r = _score(rows).first()
    return r["rmse"], int(r["n"]), int(r["n_null"])


# ------------------------------------------------------------ simple models


def model_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline 'Mean': every test row is predicted as the training mean."""
    ws = _ws(spark, data_dir)
    mu = P.mu(ws)
    test = P.split_rows(ws, "test").withColumn("prediction", F.lit(mu).cast("double"))
    return _score(test).select(F.lit(mu).cast("double").alias("mu"), "rmse", "n", "n_null")


def movie_effects(spark: SparkSession, data_dir: str, lam: float | None = None) -> DataFrame:
    """Per movie in train: n, plain effect m0 and shrunk effect mL."""
    ws = _ws(spark, data_dir)
    return P.movie_table(ws, lam).select("movie_id", "n", "m0", "mL")


def user_effects(spark: SparkSession, data_dir: str, lam: float | None = None) -> DataFrame:
    """Per user in train: n, plain u0 and shrunk uL after the matching movie effects."""
    ws = _ws(spark, data_dir)
    return P.user_table(ws, lam).select("user_id", "n", "u0", "uL")


def _test_with_terms(ws: Workspace) -> DataFrame:
    return P.with_base_terms(ws, P.split_rows(ws, "test").select("row_key", "user_id", "movie_id", "rating", "year", "genres"))


def model_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """'M': mu plus the plain movie effect."""
    ws = _ws(spark, data_dir)
    rows = _test_with_terms(ws).withColumn("prediction", F.lit(P.mu(ws)) + F.col("m0"))
    return _score(rows)


def model_movie_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """'M+U': mu plus plain movie and user effects."""
    ws = _ws(spark, data_dir)
    rows = _test_with_terms(ws).withColumn("prediction", F.lit(P.mu(ws)) + F.col("m0") + F.col("u0"))
    return _score(rows)


# ------------------------------------------------------------ tuning


def _curve_frame(spark: SparkSession, curve, name: str) -> DataFrame:
    best = best_of(curve)
    schema = StructType(
        [StructField(name, DoubleType()), StructField("rmse", DoubleType()), StructField("best", BooleanType())]
    )
    return spark.createDataFrame([(lam, rmse, lam == best) for lam, rmse, _ in curve], schema)


def tune_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of mu + mL + uL for each shared penalty 0, 0.5, ..., 10."""
    ws = _ws(spark, data_dir)
    return ws.table("lambda_curve", lambda: _curve_frame(spark, P.lambda_curve(ws), "lambda"))


def regularized_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrunk movie and user effect tables at the tuned penalty, in one long table."""
    ws = _ws(spark, data_dir)
    m = P.movie_table(ws).select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), "n", F.col("mL").alias("effect"))
    u = P.user_table(ws).select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "n", F.col("uL").alias("effect"))
    return m.unionByName(u)


def model_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """'RM+U': mu + mL + uL at the tuned penalty."""
    ws = _ws(spark, data_dir)
    rows = _test_with_terms(ws).withColumn("prediction", F.lit(P.mu(ws)) + F.col("mL") + F.col("uL"))
    return _score(rows).select(F.lit(P.best_lambda(ws)).cast("double").alias("lambda"), "rmse", "n", "n_null")


def _genre_prediction_rows(ws: Workspace) -> DataFrame:
    g = P.genre_table(ws).select("genres", F.col("effect").alias("g"), F.col("n").alias("n_g"))
    return lookup(_test_with_terms(ws), g, "genres", null_safe=True)


def model_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """'RM+U+G': adds the whole-genre-string effect fitted on the plain residual."""
    ws = _ws(spark, data_dir)
    rows = _genre_prediction_rows(ws).withColumn(
        "prediction", F.lit(P.mu(ws)) + F.col("mL") + F.col("uL") + F.col("g")
    )
    score = _score(rows).select(
        F.lit("score").alias("kind"),
        F.lit(None).cast("string").alias("genres"),
        "n",
        F.lit(None).cast("double").alias("effect"),
        "rmse",
    )
    effects = P.genre_table(ws).select(
        F.lit("genre").alias("kind"), "genres", "n", "effect", F.lit(None).cast("double").alias("rmse")
    )
    return effects.unionByName(score)


def tune_genre_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE with the genre effect divided by n + lambda2, for lambda2 in 0..10."""
    ws = _ws(spark, data_dir)
    return ws.table("genre_lambda_curve", lambda: _curve_frame(spark, P.genre_lambda_curve(ws), "lambda2"))


def model_regularized_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """'RM+U+RG': mu + mL + uL + g / (n + lambda2) at the best lambda2."""
    ws = _ws(spark, data_dir)
    lam2 = P.best_genre_lambda(ws)
    rows = _genre_prediction_rows(ws).withColumn(
        "prediction",
        F.lit(P.mu(ws)) + F.col("mL") + F.col("uL") + F.col("g") / (F.col("n_g") + F.lit(lam2)),
    )
    return _score(rows).select(
        F.lit(P.best_lambda(ws)).cast("double").alias("lambda"),
        F.lit(lam2).cast("double").alias("lambda2"),
        "rmse",
        "n",
        "n_null",
    )


def model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """'RM+U+G+T': adds genre and rating-year effects fitted on the plain residual."""
    ws = _ws(spark, data_dir)
    rows = P.final_predictions(ws, P.split_rows(ws, "test").select("row_key", "user_id", "movie_id", "rating", "year", "genres"))
    score = _score(rows).select(
        F.lit("score").alias("kind"),
        F.lit(None).cast("int").alias("year"),
        "n",
        F.lit(None).cast("double").alias("effect"),
        "rmse",
        "n_null",
    )
    effects = P.year_table(ws).select(
        F.lit("year").alias("kind"),
        "year",
        "n",
        "effect",
        F.lit(None).cast("double").alias("rmse"),
        F.lit(None).cast("long").alias("n_null"),
    )
    return effects.unionByName(score)


def model_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """One prediction of the movie, user, genre and year model per test row."""
    ws = _ws(spark, data_dir)
    rows = P.final_predictions(ws, P.split_rows(ws, "test").select("row_key", "user_id", "movie_id", "rating", "year", "genres"))
    return rows.select("row_key", "rating", "prediction")


def validation_predictions(ws: Workspace) -> DataFrame:
    return P.final_predictions(
        ws, P.split_rows(ws, "validation").select("row_key", "user_id", "movie_id", "rating", "year", "genres")
    )


def model_final_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Final': the movie, user, genre and year model scored once on validation."""
    ws = _ws(spark, data_dir)
    return _score(validation_predictions(ws))


# ------------------------------------------------------------ report


def _rmse_by_variant(model: BiasModel, rows: DataFrame) -> dict[str, float | None]:
    """RMSE of every variant of ``model``, all from one pass; None where a prediction is missing."""
    predictions = model.predictions()
    scores = model.with_terms(rows.select("user_id", "movie_id", "rating", "year", "genres")).agg(
        *[
            F.when(F.count_if(p.isNull()) == 0, F.sqrt(F.avg(F.pow(F.col("rating") - p, 2)))).alias(f"rmse_{i}")
            for i, p in enumerate(predictions.values())
        ]
    )
    return dict(zip(predictions, scores.first()))


def model_comparison_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Eight labelled RMSE rows: seven models on test, the final model on validation.

    All seven test scores come from one pass over the test rows with every
    term joined once; the final model is scored in one pass over validation.
    Writes the results table to ``out_dir`` when given.
    """
    ws = _ws(spark, data_dir)

    def build() -> DataFrame:
        scores = _rmse_by_variant(P.train_model(ws), P.split_rows(ws, "test"))
        final = model_final_validation(spark, data_dir).first()["rmse"]
        values = [(step, method, "test", rmse) for step, (method, rmse) in enumerate(scores.items(), start=1)]
        values.append((8, "Final", "validation", final))
        schema = StructType(
            [
                StructField("step", IntegerType()),
                StructField("method", StringType()),
                StructField("scored_split", StringType()),
                StructField("rmse", DoubleType()),
            ]
        )
        return spark.createDataFrame(values, schema).withColumn("rmse_rounded", round_half_even("rmse", 4))

    table = ws.table("model_comparison", build)
    if out_dir:
        table.write.mode("errorifexists").parquet(out_dir)
    return table


def model_comparison_development_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What a larger training set gains: validation RMSE of each model fitted on train and on all development rows.

    Both fits use the tuned penalties.  Writes the results table to
    ``out_dir`` when given.
    """
    ws = _ws(spark, data_dir)

    def build() -> DataFrame:
        developed = fit(
            P.development_rows(ws),
            P.best_lambda(ws),
            P.best_genre_lambda(ws),
            store=lambda name, table: ws.table(f"development_{name}", lambda: table),
        )
        validation = P.split_rows(ws, "validation")
        n = validation.count()
        small, large = (_rmse_by_variant(model, validation) for model in (P.train_model(ws), developed))
        return spark.createDataFrame(
            [(step, method, n, small[method], large[method]) for step, method in enumerate(small, start=1)],
            "step int, method string, n long, rmse_train double, rmse_development double",
        )

    table = ws.table("model_comparison_development", build)
    if out_dir:
        table.write.mode("errorifexists").parquet(out_dir)
    return table
