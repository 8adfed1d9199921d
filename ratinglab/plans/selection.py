"""Which effects a bias model should have: score every choice, keep the best one."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ratinglab.operators.additive_model import AdditiveModel, Choice, all_choices, fit_choices
from ratinglab.plans import pipeline as P
from ratinglab.plans.workspace import Workspace

EFFECT_KEYS = {"movie": "movie_id", "user": "user_id", "genre": "genres", "year": "year"}


def best_choice(scores: dict[Choice, float | None]) -> Choice | None:
    """The smallest error to nine decimals, then fewer effects, then their names; None without any score."""
    scored = [(round(rmse, 9), len(choice), "+".join(choice), choice) for choice, rmse in scores.items() if rmse is not None]
    return min(scored)[-1] if scored else None


def save_additive_model(model: AdditiveModel, spark: SparkSession, model_dir: str) -> None:
    """Write the mean with the order of the effects, and a table per effect."""
    for key, table in model.tables.items():
        table.write.mode("errorifexists").parquet(f"{model_dir}/{key}")
    params = spark.createDataFrame([(model.mu, list(model.tables))], "mu double, effect_keys array<string>")
    params.write.mode("errorifexists").parquet(f"{model_dir}/params")


def load_additive_model(spark: SparkSession, model_dir: str) -> AdditiveModel:
    """Read a folder written by :func:`save_additive_model`."""
    mu, keys = spark.read.parquet(f"{model_dir}/params").select("mu", "effect_keys").first()
    return AdditiveModel(mu, {key: spark.read.parquet(f"{model_dir}/{key}") for key in keys})


def effect_selection_report(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Test RMSE of all 16 choices of movie, user, genre and year effects; ``best`` marks the one that is stored.

    All effects are fitted on train at the tuned penalty.  The best model goes
    to ``model_dir`` (default: the workspace, see :func:`best_model`).
    """
    ws = Workspace.of(spark, data_dir)
    table = ws.table("effect_selection", lambda: _build_report(ws))
    if model_dir:
        save_additive_model(best_model(spark, data_dir), spark, model_dir)
    return table


def _build_report(ws: Workspace) -> DataFrame:
    fitted = fit_choices(
        P.train_rows(ws), EFFECT_KEYS, P.best_lambda(ws), store=lambda name, table: ws.table(f"choices_{name}", lambda: table)
    )
    scores = fitted.rmse(P.split_rows(ws, "test"), all_choices(EFFECT_KEYS))
    best = best_choice(scores)
    if best is not None:
        folder = ws.path(f"best_effects-{uuid.uuid4().hex[:8]}")
        save_additive_model(fitted.model(best), ws.spark, folder)
        ws.value("best_effects_dir", lambda: folder)
    rows = [("+".join(choice) or "mean", rmse, choice == best) for choice, rmse in scores.items()]
    return ws.spark.createDataFrame(rows, "effects string, rmse double, best boolean")


def best_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """The best choice of effects, ready to ``transform`` rows with their keys."""
    ws = Workspace.of(spark, data_dir)
    effect_selection_report(spark, data_dir)

    def missing() -> str:
        raise ValueError("no choice of effects can be scored: the test split has no row to score")

    return load_additive_model(spark, ws.value("best_effects_dir", missing))
