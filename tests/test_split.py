"""Stratified hold-out, cold-start repair and pruning on small made-up rows."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from ratinglab.functions.columns import md5_order_key
from ratinglab.operators.split import mark_seen, strata_breaks, stratified_holdout


def _rows(spark, ratings):
    data = [(f"k{i:03d}", i % 7, i % 5, float(r)) for i, r in enumerate(ratings)]
    return spark.createDataFrame(data, "row_key string, user_id long, movie_id long, rating double")


def test_breaks_and_strata_sizes(spark):
    df = _rows(spark, [1, 2, 3, 3, 3, 4, 4, 4, 4, 5])
    assert strata_breaks(df) == [1.0, 3.0, 3.5, 4.0, 5.0]
    out = stratified_holdout(df, "1", 0.1)
    sizes = {r["stratum"]: r["count"] for r in out.groupBy("stratum").count().collect()}
    assert sizes == {1: 5, 3: 4, 4: 1}
    assert out.filter("held_out").count() == 3


def test_ties_leave_fewer_strata(spark):
    df = _rows(spark, [1, 4, 4, 4, 4, 4, 4, 5])
    assert strata_breaks(df) == [1.0, 4.0, 5.0]
    out = stratified_holdout(df, "1", 0.1)
    sizes = {r["stratum"]: r["count"] for r in out.groupBy("stratum").count().collect()}
    assert sizes == {1: 7, 2: 1}
    assert out.filter("held_out").count() == 2


def test_single_value_is_one_stratum(spark):
    out = stratified_holdout(_rows(spark, [3] * 25), "1", 0.1)
    assert {r["stratum"] for r in out.collect()} == {1}
    assert out.filter("held_out").count() == 3


def _plain_window(df, seed, fraction):
    """The definition: rank every row inside its whole stratum."""
    order = Window.partitionBy("stratum").orderBy(md5_order_key(seed, "row_key"), "row_key")
    per = Window.partitionBy("stratum")
    ranked = df.withColumn("rn", F.row_number().over(order)).withColumn("cnt", F.count("*").over(per))
    return {r["row_key"] for r in ranked.collect() if r["rn"] <= math.ceil(r["cnt"] * fraction - 1e-12)}


def test_selection_equals_plain_window_for_any_prefix(spark):
    ratings = [(i * 7919) % 10 / 2 + 0.5 for i in range(3000)]
    df = _rows(spark, ratings)
    # The last two narrow the boundary down in several passes.
    for digits, most_ranked in ((1, 10_000), (2, 10_000), (6, 10_000), (1, 5), (1, 1)):
        out = stratified_holdout(df, "7", 0.1, digits=digits, most_ranked=most_ranked)
        held = {r["row_key"] for r in out.filter("held_out").collect()}
        assert held == _plain_window(out, "7", 0.1)


def test_split_does_not_depend_on_partitioning(spark):
    df = _rows(spark, [(i * 31) % 10 / 2 + 0.5 for i in range(2000)])
    a = {r["row_key"] for r in stratified_holdout(df.repartition(1), "1").filter("held_out").collect()}
    b = {r["row_key"] for r in stratified_holdout(df.repartition(13), "1").filter("held_out").collect()}
    assert a == b
    c = {r["row_key"] for r in stratified_holdout(df, "2").filter("held_out").collect()}
    assert a != c


def test_repair_and_prune_examples(spark):
    schema = "row_key string, user_id long, movie_id long"
    train = spark.createDataFrame([("a", 1, 10), ("b", 2, 20)], schema)
    held = spark.createDataFrame([("c", 1, 20), ("d", 3, 10), ("e", 1, 30), ("f", 3, 30)], schema)
    marked = mark_seen(held, train, flag="seen")
    kept = sorted((r["user_id"], r["movie_id"]) for r in marked.filter("seen").collect())
    assert kept == [(1, 20)]
    # repair: unseen rows go back to training, so no row is lost
    repaired_train = train.unionByName(marked.filter(~F.col("seen")).drop("seen"))
    assert repaired_train.count() == 5
    # prune: unseen rows are dropped and training is unchanged
    assert train.count() == 2 and marked.filter(~F.col("seen")).count() == 3
