"""Plan shape: everything stays in the JVM, and split scans prune partitions."""

from __future__ import annotations

import contextlib
import io

import pytest

from ratinglab.plans.catalog import JOBS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
STREAMS = {"stream_ingest_rating_drops", "stream_movie_running_stats", "stream_daily_rating_counts",
           "stream_dedupe_ratings", "stream_rating_drops_latest", "stream_score_requests", "export_profile_tables"}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(set(JOBS) - STREAMS))
def test_no_python_evaluation(spark, sf001, name):
    text = plan_text(JOBS[name](spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("name,side", [("model_predict", "test"), ("global_mean_rating", "train"), ("model_final_validation", "validation")])
def test_split_scans_prune_to_one_side(spark, sf001, name, side):
    text = plan_text(JOBS[name](spark, sf001))
    assert f"(split#" in text and f"= {side})" in text and "PartitionFilters" in text
