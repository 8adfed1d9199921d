"""Yearly fits against one plain refit per year in pandas."""

from __future__ import annotations

import numpy as np
import pytest

from ratinglab.plans import backtest
from ratinglab.plans import pipeline as P
from ratinglab.plans.workspace import Workspace


def refit_each_year(rows, penalty=5.0):
    rows = rows.assign(genres=rows.genres.fillna("(none)"))
    found = {}
    for year in sorted(rows.year.unique())[1:]:
        past, new = rows[rows.year < year], rows[rows.year == year]
        mu = past.rating.mean()
        by_movie = (past.rating - mu).groupby(past.movie_id)
        m0, m_l = by_movie.mean(), by_movie.sum() / (by_movie.count() + penalty)
        by_user = (past.rating - mu - past.movie_id.map(m0)).groupby(past.user_id)
        shrunk = (past.rating - mu - past.movie_id.map(m_l)).groupby(past.user_id)
        u0, u_l = by_user.mean(), shrunk.sum() / (shrunk.count() + penalty)
        g = (past.rating - mu - past.movie_id.map(m0) - past.user_id.map(u0)).groupby(past.genres).mean()
        terms = [new.movie_id.map(m_l), new.user_id.map(u_l), new.genres.map(g)]
        error = new.rating - mu - sum(t.fillna(0) for t in terms)
        known = terms[0].notna() & terms[1].notna()
        rmse = lambda e: float(np.sqrt((e**2).mean())) if len(e) else None
        found[year] = (len(past), len(new), int((~known).sum()), rmse(error), rmse(error[known]), rmse(new.rating - mu))
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_equals_refits(spark, request, folder):
    data = request.getfixturevalue(folder)
    expected = refit_each_year(P.interactions(Workspace.of(spark, data)).toPandas())
    got = {r.year: tuple(r)[1:] for r in backtest.backtest_by_year(spark, data).collect()}
    assert got.keys() == expected.keys()
    for year, values in expected.items():
        assert got[year] == pytest.approx(values, abs=1e-9), year


def test_later_ratings_change_nothing(spark):
    rows = [(u, m, float(1 + (u * m + y) % 5), 2000 + y, "g" if m % 2 else None) for u in range(6) for m in range(5) for y in range(3)]
    schema = "user_id long, movie_id long, rating double, year int, genres string"
    full = {r.year: r for r in backtest.backtest(spark.createDataFrame(rows, schema)).collect()}
    early = [r for r in rows if r[3] < 2002]
    cut = {r.year: r for r in backtest.backtest(spark.createDataFrame(early, schema)).collect()}
    assert set(full) == {2001, 2002} and set(cut) == {2001} and cut[2001] == full[2001]


def test_one_year_has_nothing_to_learn_from(spark):
    schema = "user_id long, movie_id long, rating double, year int, genres string"
    assert backtest.backtest(spark.createDataFrame([(1, 1, 3.0, 2000, "g")], schema)).collect() == []
    assert backtest.backtest(spark.createDataFrame([], schema)).collect() == []


def test_ratings_move_once_for_all_years(spark, monkeypatch):
    rows = [(u, m, float(1 + (u * m + y) % 5), 2000 + y, "g" if m % 2 else None) for u in range(9) for m in range(5) for y in range(4)]
    table = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, year int, genres string")
    found = backtest.backtest(table)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Generate explode" not in plan.split("MapInArrow")[0]
    whole = {r.year: tuple(r) for r in found.collect()}
    monkeypatch.setattr(backtest, "MIN_GROUPS", 1)
    monkeypatch.setattr(backtest, "GROUP_ROWS", 50)
    for r in backtest.backtest(table).collect():
        assert tuple(r) == pytest.approx(whole[r.year], abs=1e-12)
