"""Choices of effects against plain fits, one at a time, in pandas."""

from __future__ import annotations

from itertools import combinations

import pytest

from ratinglab.operators.additive_model import fit_choices
from ratinglab.plans import models, selection
from ratinglab.plans import pipeline as P
from ratinglab.plans.workspace import Workspace

KEYS = selection.EFFECT_KEYS


def plain_rmse(train, test, choice, penalty):
    """Fit the effects one after another on one residual column."""
    left, prediction = train.rating - train.rating.mean(), test.rating * 0 + train.rating.mean()
    for name in choice:
        own, other = (rows[KEYS[name]].fillna("(none)") for rows in (train, test))
        groups = left.groupby(own)
        effect = groups.sum() / (groups.count() + penalty)
        left = left - own.map(effect)
        prediction = prediction + other.map(effect)
    return None if prediction.isna().any() or not len(test) else float(((test.rating - prediction) ** 2).mean() ** 0.5)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_all_choices_equal_plain_fits(spark, request, folder):
    data = request.getfixturevalue(folder)
    ws = Workspace.of(spark, data)
    train, test = (P.split_rows(ws, side).toPandas() for side in ("train", "test"))
    report = {r.effects: r for r in selection.effect_selection_report(spark, data).collect()}
    choices = [c for k in range(5) for c in combinations(KEYS, k)]
    assert set(report) == {"+".join(c) or "mean" for c in choices}
    for choice in choices:
        expected = plain_rmse(train, test, choice, P.best_lambda(ws))
        assert report["+".join(choice) or "mean"].rmse == (None if expected is None else pytest.approx(expected, abs=1e-9))
    assert report["movie+user"].rmse == pytest.approx(models.model_regularized(spark, data).first()["rmse"], abs=1e-12)
    best = [r for r in report.values() if r.best]
    assert len(best) == 1 and best[0].rmse == min(r.rmse for r in report.values() if r.rmse is not None)


def test_stored_model_predicts_as_reported(spark, sf001, scratch_dir):
    report = selection.effect_selection_report(spark, sf001, model_dir=f"{scratch_dir}/model")
    stored = selection.load_additive_model(spark, f"{scratch_dir}/model")
    scored = stored.transform(P.split_rows(Workspace.of(spark, sf001), "test"))
    rmse = models._score(scored).first()["rmse"]
    assert rmse == pytest.approx(report.filter("best").first()["rmse"], abs=1e-12)


def test_ties_go_to_fewer_effects_then_names():
    scores = {("a", "b"): 0.5, ("b",): 0.5 + 1e-12, ("a",): None, ("c",): 0.5, (): 0.9}
    assert selection.best_choice(scores) == ("b",)
    assert selection.best_choice({(): None}) is None


def test_one_choice_fits_only_its_effects(spark):
    rows = spark.createDataFrame([(1, 1, 4.0), (1, 2, 2.0), (2, 1, 5.0), (None, 2, 1.0)], "movie_id long, user_id long, rating double")
    fitted = fit_choices(rows, {"movie": "movie_id", "user": "user_id"}, 1.0, choices=[("user",)])
    assert list(fitted.tables) == ["user"]
    got = {r.user_id: r.effect for r in fitted.model(("user",)).tables["user_id"].collect()}
    assert got == {1: pytest.approx(3 / 3), 2: pytest.approx(-3 / 3)}
    # An unknown user has no prediction.
    strangers = spark.createDataFrame([(9, 1.0)], "user_id long, rating double")
    assert fitted.model(("user",)).transform(strangers).first().prediction is None
