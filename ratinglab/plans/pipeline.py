"""The shared stages: clean ratings, interactions, split and fitted effects.

Every function takes a :class:`Workspace` and returns a DataFrame read from
a materialised table (or a small Python value such as the mean rating).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.columns import epoch_year
from ratinglab.operators.bias_model import BiasModel
from ratinglab.operators.effects import (
    LAMBDA_GRID,
    best_of,
    group_mean_effect,
    lookup,
    mean_rating,
    movie_effects,
    sweep_genre_lambda,
    sweep_shared_lambda,
    user_effects,
)
from ratinglab.operators.split import mark_seen, stratified_holdout
from ratinglab.plans.workspace import Workspace
from ratinglab.sources.ratings import validate_rating_rows
from ratinglab.sources.tables import read_table

SPLIT_SEEDS = ("1", "2")
HOLDOUT_FRACTION = 0.1


# ---------------------------------------------------------------- ratings


def validated(ws: Workspace) -> DataFrame:
    """Distinct rating rows with ``valid`` and ``reason`` (see validate_rating_rows)."""
    return ws.table(
        "validated",
        lambda: validate_rating_rows(read_table(ws.spark, ws.data_dir, "ratings")),
        partition_by=["valid"],
    )


def valid_ratings(ws: Workspace) -> DataFrame:
    return validated(ws).filter(F.col("valid")).select("user_id", "movie_id", "rating", "ts", "received_at")


def movies(ws: Workspace) -> DataFrame:
    return read_table(ws.spark, ws.data_dir, "movies")


def row_key() -> F.Column:
    """``user:movie:2*rating:ts`` as plain decimal integers; unique per valid rating."""
    return F.concat_ws(
        ":",
        F.col("user_id").cast("string"),
        F.col("movie_id").cast("string"),
        (F.col("rating") * 2).cast("long").cast("string"),
        F.col("ts").cast("string"),
    )


def build_interactions_frame(valid: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Valid ratings with title and genres (null when uncatalogued), row key and UTC year."""
    return (
        valid.join(catalogue.select("movie_id", "title", "genres"), on="movie_id", how="left")
        .select(
            row_key().alias("row_key"),
            "user_id",
            "movie_id",
            "rating",
            "ts",
            epoch_year("ts").alias("year"),
            "title",
            "genres",
        )
    )


def with_row_key(rows: DataFrame) -> DataFrame:
    """Rows of a stored stage with their key and year, which cost more to store than to compute."""
    return rows.withColumns({"row_key": row_key(), "year": epoch_year("ts")})


def interactions(ws: Workspace) -> DataFrame:
    built = lambda: build_interactions_frame(valid_ratings(ws), movies(ws)).drop("row_key", "year")
    columns = ["row_key", "user_id", "movie_id", "rating", "ts", "year", "title", "genres"]
    return with_row_key(ws.table("interactions", built)).select(*columns)


# ---------------------------------------------------------------- split


def _first_split(ws: Workspace) -> DataFrame:
    """Outer hold-out with cold-start repair: adds stratum_1, held_1 and eligible_1."""

    def build() -> DataFrame:
        rows = interactions(ws).select("row_key", "user_id", "movie_id", "rating", "ts", "genres")
        s1 = stratified_holdout(rows, SPLIT_SEEDS[0], HOLDOUT_FRACTION).withColumnRenamed(
            "held_out", "held_1"
        ).withColumnRenamed("stratum", "stratum_1").drop("row_key")
        rest = s1.filter(~F.col("held_1"))
        held = mark_seen(
            s1.filter(F.col("held_1")), rest, flag="eligible_1",
            materialize=lambda keys: ws.table("split_outer_keys", lambda: keys),
        )
        return rest.withColumn("eligible_1", F.lit(False)).unionByName(held)

    return with_row_key(ws.table("split_outer", build))


def split_table(ws: Workspace) -> DataFrame:
    """Every interaction with its ``split``: train, test, validation or dropped.

    Also carries the stage flags: held_1 (outer hold-out), moved_back (held_1
    rows returned to development), held_2 (inner hold-out) and stratum_1.
    Only the hold-outs (about a fifth of the rows) are shuffled for the
    cold-start checks; the training rows pass straight through.
    """

    def build() -> DataFrame:
        outer = _first_split(ws)
        development = outer.filter(~F.col("eligible_1"))
        s2 = stratified_holdout(development, SPLIT_SEEDS[1], HOLDOUT_FRACTION).withColumnRenamed(
            "held_out", "held_2"
        ).drop("stratum")
        train = s2.filter(~F.col("held_2"))
        candidates = s2.filter(F.col("held_2")).unionByName(
            outer.filter(F.col("eligible_1")).withColumn("held_2", F.lit(False))
        ).drop("row_key", "year")
        checked = mark_seen(
            candidates, train, flag="seen",
            materialize=lambda keys: ws.table("split_train_keys", lambda: keys),
        )
        side = (
            F.when(F.col("held_2") & F.col("seen"), F.lit("test"))
            .when(F.col("eligible_1") & F.col("seen"), F.lit("validation"))
            .otherwise(F.lit("dropped"))
        )
        cols = ["user_id", "movie_id", "rating", "ts", "genres", "stratum_1", "held_1"]
        flags = [(F.col("held_1") & ~F.col("eligible_1")).alias("moved_back"), "held_2"]
        return train.select(*cols, *flags, F.lit("train").alias("split")).unionByName(
            checked.select(*cols, *flags, side.alias("split"))
        )

    return with_row_key(ws.table("split", build, partition_by=["split"]))


def split_rows(ws: Workspace, name: str) -> DataFrame:
    """Rows of one side of the split; the filter prunes the partition folder."""
    return split_table(ws).filter(F.col("split") == F.lit(name))


def train_rows(ws: Workspace) -> DataFrame:
    return split_rows(ws, "train")


# ---------------------------------------------------------------- effects


def mu(ws: Workspace) -> float:
    return ws.value("mu", lambda: mean_rating(train_rows(ws))[0])


def lambda_curve(ws: Workspace) -> list[tuple[float, float | None, int]]:
    return ws.value(
        "lambda_curve",
        lambda: sweep_shared_lambda(
            train_rows(ws), split_rows(ws, "test"), mu(ws), LAMBDA_GRID, lambda stats: ws.table("movie_sums", lambda: stats)
        ),
    )


def _scored(best: float | None) -> float:
    if best is None:
        raise ValueError("no penalty can be chosen: the test split has no row to score")
    return best


def best_lambda(ws: Workspace) -> float:
    return _scored(best_of(lambda_curve(ws)))


def movie_table(ws: Workspace, lam: float | None = None) -> DataFrame:
    """movie_id, n, m0, mL at ``lam`` (default: the tuned penalty)."""
    lam = best_lambda(ws) if lam is None else float(lam)
    return ws.table(f"movie_effects_{lam}", lambda: movie_effects(train_rows(ws), mu(ws), lam))


def user_table(ws: Workspace, lam: float | None = None) -> DataFrame:
    """user_id, n, u0, uL at ``lam`` (default: the tuned penalty)."""
    lam = best_lambda(ws) if lam is None else float(lam)
    return ws.table(
        f"user_effects_{lam}", lambda: user_effects(train_rows(ws), movie_table(ws, lam), mu(ws), lam)
    )


def with_base_terms(ws: Workspace, rows: DataFrame) -> DataFrame:
    """Add m0, mL (by movie) and u0, uL (by user) at the tuned penalty."""
    m = movie_table(ws).select("movie_id", "m0", "mL")
    u = user_table(ws).select("user_id", "u0", "uL")
    return lookup(lookup(rows, m, "movie_id"), u, "user_id")


def train_terms(ws: Workspace) -> DataFrame:
    """Training rows with their movie and user terms, written once for every later effect."""
    return ws.table(
        "train_terms",
        lambda: with_base_terms(
            ws, train_rows(ws).select("user_id", "movie_id", "rating", "year", "genres")
        ),
    )


def plain_residual(mu_value: float) -> F.Column:
    """Residual after the plain movie and user effects (genre and year are fitted on it)."""
    return F.col("rating") - F.lit(mu_value) - F.col("m0") - F.col("u0")


def shrunk_residual(mu_value: float) -> F.Column:
    """Residual after the shrunk movie and user effects."""
    return F.col("rating") - F.lit(mu_value) - F.col("mL") - F.col("uL")


def genre_table(ws: Workspace) -> DataFrame:
    """genres (null is a group), n, effect g = mean(r - mu - m0 - u0)."""
    return ws.table(
        "genre_effects", lambda: group_mean_effect(train_terms(ws), "genres", plain_residual(mu(ws)))
    )


def year_table(ws: Workspace) -> DataFrame:
    """year, n, effect t = mean(r - mu - m0 - u0 - g)."""

    def build() -> DataFrame:
        g = genre_table(ws).select("genres", F.col("effect").alias("g"))
        rows = lookup(train_terms(ws), g, "genres", null_safe=True)
        return group_mean_effect(rows, "year", plain_residual(mu(ws)) - F.col("g"))

    return ws.table("year_effects", build)


def final_predictions(ws: Workspace, rows: DataFrame) -> DataFrame:
    """Add ``prediction = mu + mL + uL + g + t``; a missing term gives null."""
    g = genre_table(ws).select("genres", F.col("effect").alias("g"))
    t = year_table(ws).select("year", F.col("effect").alias("t"))
    out = lookup(lookup(with_base_terms(ws, rows), g, "genres", null_safe=True), t, "year")
    return out.withColumn(
        "prediction", F.lit(mu(ws)) + F.col("mL") + F.col("uL") + F.col("g") + F.col("t")
    )


def genre_lambda_curve(ws: Workspace) -> list[tuple[float, float | None, int]]:
    def compute():
        g = genre_table(ws).select("genres", F.col("effect").alias("g"), F.col("n").alias("n_g"))
        test = with_base_terms(ws, split_rows(ws, "test").select("user_id", "movie_id", "rating", "genres"))
        scored = lookup(test, g, "genres", null_safe=True).withColumn(
            "base", F.lit(mu(ws)) + F.col("mL") + F.col("uL")
        )
        return sweep_genre_lambda(scored, LAMBDA_GRID)

    return ws.value("genre_lambda_curve", compute)


def best_genre_lambda(ws: Workspace) -> float:
    return _scored(best_of(genre_lambda_curve(ws)))


def train_model(ws: Workspace) -> BiasModel:
    """All effects fitted on train, at the tuned penalties."""
    return BiasModel(mu(ws), best_genre_lambda(ws), movie_table(ws), user_table(ws), genre_table(ws), year_table(ws))


def development_rows(ws: Workspace) -> DataFrame:
    """What the outer hold-out leaves: train, test and the rows that the inner hold-out dropped."""
    side = F.col("split")
    return split_table(ws).filter(side.isin("train", "test") | ((side == F.lit("dropped")) & F.col("held_2")))
