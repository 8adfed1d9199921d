"""Exact effect values on eight hand-made training rows."""

from __future__ import annotations

from fractions import Fraction as Fr

import pytest
from pyspark.sql import functions as F

from ratinglab.operators.effects import (
    best_of,
    group_mean_effect,
    lookup,
    mean_rating,
    movie_effects,
    sweep_shared_lambda,
    user_effects,
)
from ratinglab.operators.metrics import rmse_summary

TRAIN = [
    (1, 10, 5.0, 1999, "Drama"),
    (1, 20, 3.0, 1999, "Comedy|Drama"),
    (1, 30, 4.0, 2000, "Drama"),
    (2, 10, 4.0, 2000, "Drama"),
    (2, 20, 2.0, 2000, "Comedy|Drama"),
    (3, 10, 4.5, 1999, "Drama"),
    (3, 30, 2.5, 2000, "Drama"),
    (4, 20, 3.0, 1999, "Comedy|Drama"),
]
TEST = [(2, 30, 3.0, 2000, "Drama"), (3, 20, 2.5, 1999, "Comedy|Drama"), (4, 10, 4.0, 2000, "Drama")]
SCHEMA = "user_id long, movie_id long, rating double, year int, genres string"


def close(a, b):
    return a == pytest.approx(float(b), abs=1e-12)


@pytest.fixture()
def frames(spark):
    return spark.createDataFrame(TRAIN, SCHEMA), spark.createDataFrame(TEST, SCHEMA)


def test_effects_match_fractions(frames):
    train, _ = frames
    mu, n = mean_rating(train)
    assert close(mu, Fr(7, 2)) and n == 8
    m = {r["movie_id"]: r for r in movie_effects(train, mu, 2.0).collect()}
    for k, m0, ml in [(10, Fr(1), Fr(3, 5)), (20, Fr(-5, 6), Fr(-1, 2)), (30, Fr(-1, 4), Fr(-1, 8))]:
        assert close(m[k]["m0"], m0) and close(m[k]["mL"], ml)
    u = {r["user_id"]: r for r in user_effects(train, movie_effects(train, mu, 2.0), mu, 2.0).collect()}
    expected = [(1, Fr(19, 36), Fr(61, 200)), (2, Fr(-7, 12), Fr(-11, 40)), (3, Fr(-3, 8), Fr(-19, 160)), (4, Fr(1, 3), Fr(0))]
    for k, u0, ul in expected:
        assert close(u[k]["u0"], u0) and close(u[k]["uL"], ul)


def test_genre_and_year_effects_use_plain_residual(frames):
    train, _ = frames
    mu, _ = mean_rating(train)
    movies = movie_effects(train, mu, 2.0)
    users = user_effects(train, movies, mu, 2.0)
    rows = lookup(lookup(train, movies, "movie_id"), users.drop("n"), "user_id")
    resid = F.col("rating") - F.lit(mu) - F.col("m0") - F.col("u0")
    g = {r["genres"]: r["effect"] for r in group_mean_effect(rows.drop("n"), "genres", resid).collect()}
    assert close(g["Drama"], Fr(1, 18)) and close(g["Comedy|Drama"], Fr(-5, 54))
    gt = group_mean_effect(rows.drop("n"), "genres", resid).select("genres", F.col("effect").alias("g"))
    with_g = lookup(rows.drop("n"), gt, "genres", null_safe=True)
    t = {r["year"]: r["effect"] for r in group_mean_effect(with_g, "year", resid - F.col("g")).collect()}
    assert close(t[1999], Fr(49, 864)) and close(t[2000], Fr(-49, 864))


def test_sweep_picks_fixture_lambda(frames):
    train, test = frames
    mu, _ = mean_rating(train)
    curve = sweep_shared_lambda(train, test, mu)
    assert len(curve) == 21 and best_of(curve) == 1.5
    assert dict((lam, r) for lam, r, _ in curve)[1.5] == pytest.approx(0.203430, abs=1e-6)


def test_sweep_equals_separate_fits(frames):
    train, test = frames
    mu, _ = mean_rating(train)
    curve = dict((lam, r) for lam, r, _ in sweep_shared_lambda(train, test, mu))
    for lam in (0.0, 2.0, 7.5):
        movies = movie_effects(train, mu, lam)
        users = user_effects(train, movies, mu, lam)
        rows = lookup(lookup(test, movies.drop("n"), "movie_id"), users.drop("n"), "user_id")
        rows = rows.withColumn("prediction", F.lit(mu) + F.col("mL") + F.col("uL"))
        assert rmse_summary(rows).first()["rmse"] == pytest.approx(curve[lam], abs=1e-12)


def test_rmse_is_null_with_a_missing_prediction(spark):
    df = spark.createDataFrame([(4.0, 3.5), (3.0, None)], "rating double, prediction double")
    row = rmse_summary(df).first()
    assert row["rmse"] is None and row["n_null"] == 1 and row["n"] == 2


def test_best_skips_null_scores():
    assert best_of([(2.0, 1.0, 0), (1.0, 1.0, 0), (0.0, None, 1)]) == 1.0
    assert best_of([(0.0, None, 1)]) is None
