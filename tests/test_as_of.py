"""Joins by time against a search through all versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ratinglab.operators.as_of import join_as_of
from ratinglab.plans.compare import duckdb_views, frame_differences
from ratinglab.plans.history import INTERACTIONS_AS_OF_TIME_SQL, interactions_as_of_time


@pytest.mark.parametrize("span", [1, 7, 1000])
def test_equals_search_through_versions(spark, span):
    draw = random.Random(span)
    rows = [(i, draw.randrange(4), draw.randrange(100)) for i in range(300)] + [(300, None, 5)]
    versions = [(draw.randrange(3), draw.randrange(100), i) for i in range(60)]
    got = join_as_of(
        spark.createDataFrame(rows, "row int, key int, at long"), spark.createDataFrame(versions, "key int, since long, no int"),
        "key", F.col("at"), F.col("since"), ["no"], 100, span,
    )
    expected = []
    for row, key, at in rows:
        older = [(since, no) for k, since, no in versions if k == key and since < at]
        expected.append((row, key, at, *(max(older) if older else (None, None))))
    assert sorted(map(tuple, got.collect())) == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_interactions_equal_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    expected = duckdb_views(data).execute(INTERACTIONS_AS_OF_TIME_SQL).df()
    assert expected.update_seq.notna().any()
    assert frame_differences(interactions_as_of_time(spark, data).toPandas(), expected) == []
