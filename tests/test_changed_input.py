"""Stored stages follow their input, and can be removed."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ratinglab.plans import splits
from ratinglab.plans.workspace import Workspace
from ratinglab.sources.lines import parse_rating_lines

SCHEMA = "user_id long, movie_id long, rating double, ts long, received_at timestamp_ntz"


def _rating(user_id: int) -> tuple:
    return user_id, 1, 4.0, 1_100_000_000, dt.datetime(2005, 1, 1)


def test_added_ratings_are_seen(spark, scratch_dir):
    ratings = f"{scratch_dir}/ratings.parquet"
    spark.createDataFrame([_rating(1), _rating(2)], SCHEMA).write.parquet(ratings)
    assert splits.validate_ratings(spark, scratch_dir).count() == 2
    spark.createDataFrame([_rating(3)], SCHEMA).write.mode("append").parquet(ratings)
    assert splits.validate_ratings(spark, scratch_dir).count() == 3

    ws = Workspace.of(spark, scratch_dir)
    stored = [path.removeprefix("file:") for path, _ in ws._tables.values()]
    assert stored and all(map(os.path.isdir, stored))
    ws.discard()
    assert not any(map(os.path.isdir, stored))
    assert splits.validate_ratings(spark, scratch_dir).count() == 3


@pytest.mark.parametrize("line", ["7\r::10::4.5::94668", "7::10::4.5\n::94668", "7::10\n::4.5::94668"])
def test_line_breaks_inside_fields_are_bad(spark, line):
    lines = spark.createDataFrame([("made_up.dat", 1, line)], "file_name string, line_no long, line string")
    assert parse_rating_lines(lines).first()["status"] == "bad"
