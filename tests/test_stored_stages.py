"""What the shared stages store and how ratings are dealt before they are grouped."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratinglab.plans import pipeline as P
from ratinglab.plans.workspace import Workspace
from ratinglab.sources.ratings import validate_rating_rows
from ratinglab.sources.tables import RATINGS_SCHEMA

KEY = {"row_key", "year"}


def test_split_stages_store_no_derived_columns(spark, odd):
    ws = Workspace.of(spark, odd)
    assert KEY <= set(P.split_table(ws).columns) and KEY <= set(P.interactions(ws).columns)
    for stage in ("interactions", "split_outer", "split"):
        assert not KEY & set(spark.read.parquet(ws._tables[stage][0]).columns)


def test_training_terms_store_no_row_key(spark, odd):
    assert "row_key" not in P.train_terms(Workspace.of(spark, odd)).columns


def test_ratings_are_dealt_by_key_before_they_are_grouped(spark):
    rows = [(1, 1, 4.0, 1_000_000_000, None)] * 3 + [(1, None, 4.0, 1_000_000_000, None)]
    checked = validate_rating_rows(spark.createDataFrame(rows, RATINGS_SCHEMA))
    plan = checked._jdf.queryExecution().executedPlan().toString()
    # A plan lists its first step last.
    assert plan.rindex("Aggregate") < plan.rindex("Exchange")
    assert sorted(r["valid"] for r in checked.collect()) == [False, True]


def test_ratings_of_a_user_are_stored_together(spark):
    rows = [(user, movie, 4.0, 1_000_000_000, None) for user in range(20) for movie in range(9)]
    checked = validate_rating_rows(spark.createDataFrame(rows, RATINGS_SCHEMA).repartition(7))
    places = checked.select("user_id", F.spark_partition_id().alias("place")).distinct()
    assert places.count() == 20


def test_sums_per_movie_are_stored_before_they_are_joined(spark, odd):
    ws = Workspace.of(spark, odd)
    P.lambda_curve(ws)
    assert "movie_sums" in ws._tables
