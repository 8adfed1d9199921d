"""Streams survive a restart and end with the batch result."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from ratinglab.sources.tables import read_table
from ratinglab.plans import pipeline as P
from ratinglab.plans.scoring import final_model_scoring, model_folder
from ratinglab.plans.workspace import Workspace
from ratinglab.streaming.jobs import read_stream, run_request_stream
from ratinglab.streaming.logs import DropLines, RatingLog, arrived_late
from ratinglab.sources.ratings import validate_rating_rows


def _split_into_files(spark, data_dir, name, folder, parts=3):
    """Copy ratings into ``parts`` files by ranges of ``received_at``, in arrival order."""
    df = read_table(spark, data_dir, name)
    lo, hi = df.agg(F.min("received_at"), F.max("received_at")).first()
    step = (hi - lo) / parts
    edges = [lo + step * i for i in range(1, parts)]
    part = F.lit(0)
    for e in edges:
        part = part + F.when(F.col("received_at") > F.lit(e), 1).otherwise(0)
    df = df.withColumn("_part", part)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part{i}")
        df.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1, 2]])
def test_rating_stream_restarts(spark, sf001, scratch_dir, order):
    """Deliveries in and out of order, one of them twice, end with the batch result."""
    staged = _split_into_files(spark, sf001, "ratings", os.path.join(scratch_dir, "staged"))
    source = os.path.join(scratch_dir, "src", "ratings.parquet")
    os.makedirs(source)
    for i, k in enumerate(order):
        # Deliver one more file, then run the stream from its saved progress.
        for f in os.listdir(staged[k]):
            if f.endswith(".parquet"):
                os.link(os.path.join(staged[k], f), os.path.join(source, f"r{i}-{f}"))
        log = RatingLog(spark, os.path.join(scratch_dir, "out"))
        log.follow(read_stream(spark, os.path.join(scratch_dir, "src"), "ratings"))
    exp = validate_rating_rows(read_table(spark, sf001, "ratings"))
    key = ["user_id", "movie_id", "rating", "ts", "received_at"]
    got = log.distinct_ratings()
    assert got.count() == exp.count()
    assert got.select(*key).exceptAll(exp.select(*key)).count() == 0
    valid = exp.filter("valid")
    exp_stats = valid.groupBy("movie_id").agg(
        F.count("*").alias("n"), F.max("ts").alias("last_ts"), F.max("received_at").alias("last_received_at")
    )
    stats = log.movie_stats()
    assert stats.select("movie_id", "n", "last_ts", "last_received_at").exceptAll(exp_stats).count() == 0
    assert stats.count() == exp_stats.count()
    late = valid.filter(arrived_late())
    assert log.late_arrivals().exceptAll(late.select(*key)).count() == 0
    totals = log.daily_counts().agg(F.sum("n_on_time"), F.sum("n_late"), F.count_distinct("day"), F.count("*")).first()
    assert totals[1] == late.count() == log.late_arrivals().count()
    assert totals[0] + totals[1] == valid.count() and totals[2] == totals[3]


def test_drop_stream_counts_each_line_once(spark, sf001, scratch_dir):
    lines = read_table(spark, sf001, "rating_lines")
    staged = os.path.join(scratch_dir, "staged")
    lines.coalesce(1).write.parquet(staged)
    source = os.path.join(scratch_dir, "src", "rating_lines.parquet")
    os.makedirs(source)
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    for delivery in ("a", "b"):
        # The same drop delivered again after a restart.
        os.link(os.path.join(staged, part), os.path.join(source, f"{delivery}-{part}"))
        stored = DropLines(spark, os.path.join(scratch_dir, "drops"))
        stored.follow(read_stream(spark, os.path.join(scratch_dir, "src"), "rating_lines"))
    out = stored.ratings().select("file_name", "line_no").unionByName(stored.quarantine().select("file_name", "line_no"))
    assert out.count() == lines.select("file_name", "line_no").distinct().count()
    assert out.distinct().count() == out.count()


def test_request_stream_answers_each_request_once(spark, sf001, scratch_dir):
    requests = read_table(spark, sf001, "score_requests")
    staged = os.path.join(scratch_dir, "staged")
    requests.repartition(2, "request_id").write.parquet(staged)
    source = os.path.join(scratch_dir, "src", "score_requests.parquet")
    os.makedirs(source)
    root = os.path.join(scratch_dir, "requests")
    ws = Workspace.of(spark, sf001)
    parts = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    for i, f in enumerate(parts + parts[:1]):
        # Each run picks up new files from its saved progress; the last run sees nothing new.
        target = os.path.join(source, f"{i}-{f}") if i < len(parts) else None
        if target:
            os.link(os.path.join(staged, f), target)
        run_request_stream(spark, read_stream(spark, os.path.join(scratch_dir, "src"), "score_requests"),
                           P.movies(ws), model_folder(ws), root)
    got = spark.read.parquet(os.path.join(root, "predictions"))
    exp = final_model_scoring(spark, sf001)
    assert got.count() == exp.count() == requests.count()
    assert got.select(*exp.columns).exceptAll(exp).count() == 0


def test_rating_log_stores_each_rating_once(spark, scratch_dir):
    early, late = datetime.datetime(2001, 9, 9), datetime.datetime(2001, 10, 9)
    rows = [(1, 1, 4.0, 1_000_000_000, late), (1, 2, 4.0, 1_000_000_000, early), (1, 2, 4.0, 1_000_000_000, late)]
    log = RatingLog(spark, scratch_dir)
    log.merge(spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long, received_at timestamp_ntz"))
    assert [r.movie_id for r in log.late_arrivals().collect()] == [1]
    assert log.distinct_ratings().count() == 2
    assert sorted(os.listdir(scratch_dir)) == ["daily", "distinct", "movies"]
