"""Merged current ratings: any order, any cut into batches, again and again."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ratinglab.plans.ingest import upsert_ratings_latest
from ratinglab.sources.lines import parse_rating_lines
from ratinglab.sources.tables import read_table
from ratinglab.streaming.current_ratings import CurrentRatings
from ratinglab.streaming.jobs import read_stream, stream_rating_drops_latest


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_order_and_repeats_of_merges_do_not_matter(spark, scratch_dir):
    merges = [
        [(1, 5, 4.0, 100), (1, 5, 4.0, 100), (2, 5, 1.0, 50)],
        [(1, 5, 2.0, 300), (1, 5, 3.0, 300)],
        [(1, 5, 5.0, 200), (3, 9, 0.5, 0)],
    ]
    for name, order in {"forward": [0, 1, 2], "back": [2, 1, 0], "repeated": [1, 0, 1, 2, 0]}.items():
        current = CurrentRatings(spark, f"{scratch_dir}/{name}", n_parts=3)
        for i in order:
            current.merge(spark.createDataFrame(merges[i], "user_id long, movie_id long, rating double, ts long"))
        assert rows_of(current.read()) == [(1, 5, 3.0, 300, 100, 4), (2, 5, 1.0, 50, 50, 1), (3, 9, 0.5, 0, 0, 1)]


def test_merge_rewrites_only_touched_parts(spark, scratch_dir):
    current = CurrentRatings(spark, scratch_dir, n_parts=16)
    schema = "user_id long, movie_id long, rating double, ts long"
    current.merge(spark.createDataFrame([(u, 1, 3.0, 1) for u in range(100)], schema))
    before = current.table.parts()
    current.merge(spark.createDataFrame([(7, 2, 3.0, 1)], schema))
    after = current.table.parts()
    assert len(before) == 16 and sum(before[p] != after[p] for p in before) == 1
    assert len(current.table.unused()) == 1
    assert current.read().count() == 101


def test_stream_equals_batch_for_any_files_and_restarts(spark, sf001, scratch_dir):
    lines = read_table(spark, sf001, "rating_lines")
    staged = os.path.join(scratch_dir, "staged")
    # Rows of every drop file are spread over deliveries that arrive in no order.
    lines.repartition(3, F.xxhash64("line")).write.parquet(staged)
    source = os.path.join(scratch_dir, "src", "rating_lines.parquet")
    os.makedirs(source)
    files = sorted((f for f in os.listdir(staged) if f.endswith(".parquet")), reverse=True)
    current = None
    for i, name in enumerate([*files, files[0]]):
        os.link(os.path.join(staged, name), os.path.join(source, f"{i}-{name}"))
        # A new object each time: all progress is in the table's folder.
        current = CurrentRatings(spark, os.path.join(scratch_dir, "table"))
        if i == 1:
            current.merge(read_history(spark, sf001))
        current.follow_drops(read_stream(spark, os.path.join(scratch_dir, "src"), "rating_lines"))
    expected = upsert_ratings_latest(spark, sf001)
    assert current.read().exceptAll(expected).isEmpty() and expected.exceptAll(current.read()).isEmpty()
    bad = parse_rating_lines(lines).filter("status = 'bad'").dropDuplicates(["file_name", "line_no"])
    assert current.quarantine().count() == bad.count() > 0


def read_history(spark, data_dir):
    from ratinglab.plans import pipeline as P
    from ratinglab.plans.workspace import Workspace

    return P.valid_ratings(Workspace.of(spark, data_dir))


def test_second_run_into_the_same_table(spark, odd, scratch_dir):
    first = rows_of(upsert_ratings_latest(spark, odd, table_dir=f"{scratch_dir}/a"))
    assert rows_of(upsert_ratings_latest(spark, odd, table_dir=f"{scratch_dir}/a")) == first
    assert rows_of(stream_rating_drops_latest(spark, odd, table_dir=f"{scratch_dir}/a")) == first
    assert rows_of(stream_rating_drops_latest(spark, odd)) == first
