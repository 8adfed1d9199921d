"""Taste factors find planted tastes and don't harm where there are none."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratinglab.operators.latent_factors import fit_factors, inner_product
from ratinglab.plans.latent import latent_vectors, model_latent_factors
from ratinglab.plans.workspace import Workspace


def stored_in(spark, folder):
    def store(name, table):
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    return store


def test_finds_planted_tastes(spark, scratch_dir):
    rng = np.random.default_rng(1)
    p, q = rng.standard_normal((80, 2)), rng.standard_normal((60, 2))
    pairs = [(u, m) for u in range(80) for m in range(60)]
    rng.shuffle(pairs)
    rows = [(int(u), int(m), float(p[u] @ q[m])) for u, m in pairs]
    schema = "user_id long, movie_id long, left double"
    users, movies = fit_factors(spark.createDataFrame(rows[:3000], schema), 2, 0.1, 6, stored_in(spark, scratch_dir))
    hidden = spark.createDataFrame(rows[3000:], schema)
    both = hidden.join(users, "user_id").withColumnRenamed("factors", "a").join(movies, "movie_id").withColumnRenamed("factors", "b")
    error, before = both.agg(F.avg(F.pow(F.col("left") - inner_product("a", "b"), 2)), F.avg(F.pow("left", F.lit(2)))).first()
    assert error < 0.15 * before


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_predictions_stay_near_the_baseline(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = model_latent_factors(spark, data).toPandas()
    assert got.row_key.is_unique and got.prediction.notna().all()
    rmse = lambda c: float(((got.rating - got[c]) ** 2).mean() ** 0.5)
    assert rmse("prediction") <= 1.02 * rmse("baseline")
    assert (got.prediction != got.baseline).mean() > 0.5
    users, movies = latent_vectors(Workspace.of(spark, data))
    assert {len(r.factors) for r in users.collect() + movies.collect()} == {3}


def test_joined_values_are_stored(spark, scratch_dir):
    # A table of unknown size would make Spark move all rows to join it.
    stored, store = [], stored_in(spark, scratch_dir)
    rows = spark.createDataFrame([(1, 1, 0.5), (2, 1, -0.5)], "user_id long, movie_id long, left double")
    fit_factors(rows, 2, 1.0, 1, lambda name, table: (stored.append(name), store(name, table))[1])
    assert stored[0] == "first_0" and "first_1" in stored
