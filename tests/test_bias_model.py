"""Fitting and predicting on the caller's own rows, and the fit on all development rows."""

from __future__ import annotations

import numpy as np
import pytest

from ratinglab.operators.bias_model import fit
from ratinglab.plans import export, models

SCHEMA = "user_id long, movie_id long, rating double, year int, genres string"
TRAIN = [
    (1, 10, 5.0, 1999, "Drama"),
    (1, 20, 3.0, 1999, None),
    (2, 10, 4.0, 2000, "Drama"),
    (2, 20, 2.0, 2000, None),
]


def test_transform_adds_the_chosen_prediction(spark):
    model = fit(spark.createDataFrame(TRAIN, SCHEMA), penalty=2.0)
    rows = spark.createDataFrame([(1, 10, 5.0, 1999, "Drama"), (9, 10, 5.0, 1999, "Drama")], SCHEMA)
    # mean 3.5, movie 10: +1 plain and +0.5 shrunk, user 1: +0.5 plain and (1 + 0) / 4 shrunk
    for variant, expected in [("Mean", 3.5), ("M", 4.5), ("M+U", 5.0), ("RM+U", 4.25), ("RM+U+G+T", 4.25)]:
        found = {r["user_id"]: r["prediction"] for r in model.transform(rows, variant).collect()}
        assert found[1] == pytest.approx(expected)
        assert (found[9] is None) == (variant not in ("Mean", "M"))
    assert model.transform(rows).columns == [*rows.columns, "prediction"]


def _by_hand(train, rows, penalty, genre_penalty):
    """RMSE of the seven models with pandas; NaN where a term is missing."""
    train, rows = train.copy(), rows.copy()
    mu = train["rating"].mean()

    def add(key, name, residual, shrink=None):
        groups = residual.groupby(train[key])
        table = groups.mean() if shrink is None else groups.sum() / (groups.count() + shrink)
        for frame in (train, rows):
            frame[name] = frame[key].map(table)

    add("movie_id", "m0", train["rating"] - mu)
    add("movie_id", "mL", train["rating"] - mu, penalty)
    add("user_id", "u0", train["rating"] - mu - train["m0"])
    add("user_id", "uL", train["rating"] - mu - train["mL"], penalty)
    add("genres", "g", train["rating"] - mu - train["m0"] - train["u0"])
    add("year", "t", train["rating"] - mu - train["m0"] - train["u0"] - train["g"])
    n_g = rows["genres"].map(train["genres"].value_counts())
    shrunk = mu + rows["mL"] + rows["uL"]
    found = [
        mu + 0 * rows["rating"], mu + rows["m0"], mu + rows["m0"] + rows["u0"], shrunk, shrunk + rows["g"],
        shrunk + rows["g"] / (n_g + genre_penalty), shrunk + rows["g"] + rows["t"],
    ]
    return [float(np.sqrt(((rows["rating"] - p) ** 2).mean(skipna=False))) for p in found]


def test_development_fit_equals_pandas(spark, sf001):
    got = models.model_comparison_development_fit(spark, sf001).orderBy("step").toPandas()
    columns = ["row_key", "user_id", "movie_id", "rating", "year", "genres"]
    known = models.P.split_table(models.Workspace.of(spark, sf001)).select(*columns, "split", "held_2").toPandas()
    known["genres"] = known["genres"].fillna("(none)")
    validation = known[known["split"] == "validation"]
    inner = known["split"].isin(["train", "test"]) | ((known["split"] == "dropped") & known["held_2"])
    best = [
        f.filter("best").first()[0] for f in (models.tune_lambda(spark, sf001), models.tune_genre_lambda(spark, sf001))
    ]
    for column, train in [("rmse_train", known[known["split"] == "train"]), ("rmse_development", known[inner])]:
        expected = _by_hand(train, validation, *best)
        assert got[column].to_numpy(dtype=float) == pytest.approx(np.array(expected), abs=1e-9, nan_ok=True)
    assert set(got["n"]) == {len(validation)}
    assert got["rmse_train"].iloc[6] == pytest.approx(models.model_final_validation(spark, sf001).first()["rmse"])


def test_exported_figures_read_back(spark, sf001, scratch_dir):
    listing = {r["profile"]: r for r in export.export_profile_tables(spark, sf001, f"{scratch_dir}/figures").collect()}
    assert listing["lambda_curve"]["n_rows"] == listing["genre_lambda_curve"]["n_rows"] == 21
    stored = spark.read.parquet(listing["model_comparison"]["path"])
    assert sorted(stored.collect()) == sorted(models.model_comparison_report(spark, sf001).collect())
