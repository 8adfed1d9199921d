"""Jobs without a DuckDB statement: checked by brute force, exact solves and bounds."""

from __future__ import annotations

import numpy as np
import pytest

from ratinglab.plans import approx, extensions, profiles, scoring, splits
from ratinglab.plans import pipeline as P
from ratinglab.plans.compare import duckdb_views
from ratinglab.plans.duckdb_sql import with_models
from ratinglab.plans.workspace import Workspace


def test_sample_users_draws_distinct_training_users(spark, sf001):
    got = splits.sample_users(spark, sf001).toPandas()
    train_users = set(P.train_rows(Workspace.of(spark, sf001)).select("user_id").distinct().toPandas().user_id)
    assert len(got) == min(100, len(train_users)) and got.user_id.is_unique
    assert set(got.user_id) <= train_users
    other = splits.sample_users(spark, sf001, seed="2").toPandas()
    assert set(other.user_id) != set(got.user_id)


def test_incidence_sample_has_every_pair(spark, sf001):
    pairs = profiles.profile_incidence_sample(spark, sf001).toPandas()
    users = set(splits.sample_users(spark, sf001).toPandas().user_id)
    assert set(pairs.user_id) <= users and pairs.movie_id.nunique() <= 100
    train = P.train_rows(Workspace.of(spark, sf001)).select("user_id", "movie_id").toPandas()
    sub = train[train.user_id.isin(users) & train.movie_id.isin(set(pairs.movie_id))]
    exp = sub.groupby(["user_id", "movie_id"]).size().rename("n").reset_index()
    merged = exp.merge(pairs, on=["user_id", "movie_id"], how="outer", suffixes=("_e", "_g"))
    assert (merged.n_e == merged.n_g).all()


def test_pivot_matches_long_form(spark, sf001):
    wide = profiles.user_movie_pivot_sample(spark, sf001).toPandas().set_index("user_id")
    assert wide.shape[1] <= 100
    long = profiles.profile_incidence_sample(spark, sf001).toPandas()
    assert wide.notna().sum().sum() == len(long)


RECOMMEND_SQL = with_models(
    """, cand AS (
  SELECT ue.user_id, m.movie_id,
         (SELECT mu FROM mu) + me.mL + ue.uL + coalesce(ge.g, 0) AS score
  FROM ue CROSS JOIN movies m JOIN me ON me.movie_id = m.movie_id
  LEFT JOIN ge ON ge.genres IS NOT DISTINCT FROM m.genres
  WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = ue.user_id AND t.movie_id = m.movie_id)
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS rank FROM cand
) WHERE rank <= 10"""
)


def test_recommendations_equal_brute_force(spark, sf001):
    from ratinglab.plans.compare import frame_differences

    exp = duckdb_views(sf001).execute(RECOMMEND_SQL).df()
    got = scoring.recommend_top_movies_per_user(spark, sf001).toPandas()
    assert frame_differences(got, exp) == []


def test_regression_reaches_exact_minimiser(spark, sf001):
    out = extensions.fit_bias_regression_iterative(spark, sf001).toPandas()
    train = P.train_rows(Workspace.of(spark, sf001)).select("user_id", "movie_id", "rating").toPandas()
    mi = {m: i for i, m in enumerate(sorted(train.movie_id.unique()))}
    ui = {u: i for i, u in enumerate(sorted(train.user_id.unique()))}
    n, M, U = len(train), len(mi), len(ui)
    X = np.zeros((n, 1 + M + U))
    X[:, 0] = 1
    X[np.arange(n), 1 + train.movie_id.map(mi).values] = 1
    X[np.arange(n), 1 + M + train.user_id.map(ui).values] = 1
    x = np.linalg.solve(X.T @ X + np.diag([0.0] + [5.0] * (M + U)), X.T @ train.rating.values)
    exact = {("mean", None): x[0]}
    exact.update({("movie", m): x[1 + i] for m, i in mi.items()})
    exact.update({("user", u): x[1 + M + i] for u, i in ui.items()})
    for r in out.itertuples():
        if r.kind != "score":
            key = (r.kind, None if r.kind == "mean" else int(r.id))
            assert abs(exact[key] - r.effect) < 1e-6
    assert (out.kind == "score").sum() == 1


def test_approximations_within_bounds(spark, sf001):
    con = duckdb_views(sf001)
    valid = "(SELECT * FROM (SELECT user_id, movie_id, rating, ts FROM ratings GROUP BY ALL) WHERE movie_id IS NOT NULL AND rating IN (0.5,1,1.5,2,2.5,3,3.5,4,4.5,5) AND ts >= 788918400 AND ts < 1293840000)"
    q = approx.approx_rating_quartiles(spark, sf001).toPandas().set_index("q").value
    vals = np.sort(con.execute(f"SELECT rating FROM {valid}").df().rating.values)
    assert q[0.0] == vals[0] and q[1.0] == vals[-1]
    for p in (0.25, 0.5, 0.75):
        lo, hi = np.searchsorted(vals, q[p], "left"), np.searchsorted(vals, q[p], "right")
        target = p * len(vals)
        assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals)
    med = approx.approx_median_activity(spark, sf001).toPandas().set_index("kind")
    for kind, key in (("user", "user_id"), ("movie", "movie_id")):
        counts = np.sort(con.execute(f"SELECT count(*) AS c FROM {valid} GROUP BY {key}").df().c.values)
        assert med.loc[kind, "n_keys"] == len(counts)
        lo = np.searchsorted(counts, med.loc[kind, "median_est"], "left")
        hi = np.searchsorted(counts, med.loc[kind, "median_est"], "right")
        assert lo - 0.01 * len(counts) <= len(counts) / 2 <= hi + 0.01 * len(counts)
    est = approx.approx_distinct_users_per_genre(spark, sf001).toPandas()
    exact = con.execute(
        f"SELECT m.genres, count(DISTINCT v.user_id) AS c FROM {valid} v LEFT JOIN movies m USING (movie_id) GROUP BY 1"
    ).df()
    both = exact.merge(est, on="genres", how="outer")
    assert len(both) == len(exact) == len(est)
    tol = np.where(both.c < 40, 2, 0.05 * both.c)
    assert (abs(both.users_est - both.c) <= tol).all()


def test_report_rows_equal_model_jobs(spark, sf001):
    from pyspark.sql import functions as F

    from ratinglab.plans import models

    report = {r["method"]: r["rmse"] for r in models.model_comparison_report(spark, sf001).collect()}
    singles = {
        "Mean": models.model_mean(spark, sf001),
        "M": models.model_movie(spark, sf001),
        "M+U": models.model_movie_user(spark, sf001),
        "RM+U": models.model_regularized(spark, sf001),
        "RM+U+G": models.model_genre(spark, sf001).filter(F.col("kind") == "score"),
        "RM+U+RG": models.model_regularized_genre(spark, sf001),
        "RM+U+G+T": models.model_year(spark, sf001).filter(F.col("kind") == "score"),
        "Final": models.model_final_validation(spark, sf001),
    }
    for method, df in singles.items():
        assert report[method] == pytest.approx(df.first()["rmse"], abs=1e-12), method
