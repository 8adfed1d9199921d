"""Histogram, rank, sampling, merge and regression operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from ratinglab.functions.columns import epoch_year, round_half_even
from ratinglab.operators.histogram import histogram
from ratinglab.operators.ranking import exact_median, rank_by_count
from ratinglab.operators.sampling import sample_keys
from ratinglab.plans.ingest import merge_catalog, upsert_movie_catalog
from ratinglab.streaming.current_ratings import CurrentRatings


def test_histogram_example(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 1.0, 1.5, 2.0, 4.0)], "x double")
    rows = histogram(df, "x", 5).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [1, 2, 1, 0, 1]
    assert rows[0]["lower"] == -0.5 and rows[0]["upper"] == 0.5


def test_histogram_equal_values_and_empty(spark):
    rows = histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x").collect()
    assert len(rows) == 30 and sum(r["n"] for r in rows) == 2
    assert histogram(spark.createDataFrame([], "x double"), "x").count() == 0


def test_rank_by_count_equals_global_window(spark):
    data = [(int(k), int(n)) for k, n in zip(np.random.default_rng(3).permutation(5000), np.random.default_rng(4).integers(1, 20, 5000))]
    df = spark.createDataFrame(data, "key long, n long")
    got = {r["key"]: r["rank"] for r in rank_by_count(df, "key", "n", key_bits=6).collect()}
    w = Window.orderBy(F.desc("n"), "key")
    exp = {r["key"]: r["rank"] for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == exp


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "n long")
    assert exact_median(df, "n") == 2.5


def test_sample_keys_is_seeded_and_partition_free(spark):
    df = spark.createDataFrame([(i % 500,) for i in range(3000)], "user_id long")
    a = {r[0] for r in sample_keys(df.repartition(1), "user_id", 100, "1").collect()}
    b = {r[0] for r in sample_keys(df.repartition(9), "user_id", 100, "1").collect()}
    c = {r[0] for r in sample_keys(df, "user_id", 100, "2").collect()}
    assert a == b and len(a) == 100 and a != c
    assert sample_keys(df.limit(10), "user_id", 100, "1").count() == 10


def test_epoch_year_ignores_session_zone(spark):
    df = spark.createDataFrame([(946684799,), (946684800,)], "ts long")
    assert [r[0] for r in df.select(epoch_year("ts")).collect()] == [1999, 2000]


def test_round_half_even(spark):
    df = spark.createDataFrame([(2.5,), (0.00005,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 0)).collect()][0] == 2.0


def test_merge_catalog_is_order_free(spark):
    movies = spark.createDataFrame([(1, "A ", None), (2, "B", "Drama")], "movie_id long, title string, genres string")
    ups = spark.createDataFrame([(5, 2, "B2", ""), (3, 2, "B1", "X"), (4, 9, "New", "Y")], "seq long, movie_id long, title string, genres string")
    a = sorted(merge_catalog(movies, ups).collect())
    b = sorted(merge_catalog(movies, ups.unionByName(ups).orderBy(F.rand(1))).collect())
    assert a == b
    assert [tuple(r) for r in a] == [(1, "A ", None, None), (2, "B2", "", 5), (9, "New", "Y", 4)]
    # One update after another, the newest first.
    for seq in (5, 3, 4, 5):
        movies = merge_catalog(movies, ups.filter(F.col("seq") == seq))
    assert sorted(movies.collect()) == a


def test_catalog_is_merged_into_the_same_table_again(spark, odd, scratch_dir):
    first = upsert_movie_catalog(spark, odd, table_dir=scratch_dir + "/t").collect()
    assert sorted(upsert_movie_catalog(spark, odd, table_dir=scratch_dir + "/t").collect()) == sorted(first)


def test_latest_ratings_counts_versions_once(spark, scratch_dir):
    rows = [(1, 1, 3.0, 10), (1, 1, 4.0, 20), (1, 1, 2.0, 20), (1, 1, 4.0, 20), (2, 1, 5.0, 5)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
    current = CurrentRatings(spark, scratch_dir)
    current.merge(df.unionByName(df))
    out = {(r["user_id"], r["movie_id"]): r for r in current.read().collect()}
    assert (out[(1, 1)]["rating"], out[(1, 1)]["ts"], out[(1, 1)]["first_ts"], out[(1, 1)]["n_versions"]) == (4.0, 20, 10, 3)
    assert out[(2, 1)]["n_versions"] == 1


def test_global_rank_equals_window(spark, scratch_dir):
    import os

    rng = np.random.default_rng(7)
    data = [(int(i), float(v)) for i, v in zip(range(20000), rng.integers(0, 50, 20000) / 4)]
    df = spark.createDataFrame(data, "key long, value double").repartition(7)
    counter = iter(range(100))

    def materialize(frame):
        path = os.path.join(scratch_dir, f"t{next(counter)}")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    from ratinglab.operators.ranking import global_rank

    got = {r["key"]: r["rank"] for r in global_rank(df, [F.desc("value"), F.asc("key")], materialize).collect()}
    w = Window.orderBy(F.desc("value"), "key")
    exp = {r["key"]: r["rank"] for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == exp
