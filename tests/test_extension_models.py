"""Single-genre and release-age effects recomputed row by row in plain Python."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from ratinglab.plans import extensions
from ratinglab.plans import pipeline as P
from ratinglab.plans.workspace import Workspace


def effects_by(rows, keys_of, left, penalty):
    sums = defaultdict(lambda: [0.0, 0])
    for row in rows:
        for key in keys_of(row):
            sums[key][0] += left(row)
            sums[key][1] += 1
    return {key: total / (n + penalty) for key, (total, n) in sums.items()}


def genres_of(row):
    return {g for g in (row.genres or "").split("|") if g}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_models_equal_plain_sums(spark, request, folder):
    data = request.getfixturevalue(folder)
    ws = Workspace.of(spark, data)
    mu, penalty = P.mu(ws), P.best_lambda(ws)
    train, test = P.train_terms(ws).collect(), P.with_base_terms(ws, P.split_rows(ws, "test")).collect()
    base = lambda r: mu + r.mL + r.uL
    left = lambda r: r.rating - base(r)
    titles = {r.movie_id: r.title for r in P.movies(ws).collect()}

    def age_of(row):
        found = re.search(r"\(([0-9]{4})\)$", (titles.get(row.movie_id) or "").strip(" "))
        return [row.year - int(found[1])] if found else []

    def rmse(term):
        return (sum((r.rating - base(r) - term(r)) ** 2 for r in test) / len(test)) ** 0.5

    single = effects_by(train, genres_of, left, penalty)
    mean_of = lambda r: sum(known) / len(known) if (known := [single[g] for g in genres_of(r) if g in single]) else 0.0
    got = extensions.model_single_genre(spark, data).first()
    assert got.rmse == pytest.approx(rmse(mean_of), abs=1e-9) and got.n == len(test)

    ages = effects_by(train, age_of, left, penalty)
    age_effect = lambda r: sum(ages.get(a, 0.0) for a in age_of(r))
    got = extensions.model_release_age(spark, data).first()
    assert got.rmse == pytest.approx(rmse(age_effect), abs=1e-9) and got.n == len(test)
    assert len(single) > 3 and len(ages) > 3
