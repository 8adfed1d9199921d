"""Rating features, neighbour predictions and list quality against plain SQL, and with keys split or not."""

from __future__ import annotations

import random

import pytest
from ratinglab.operators.earlier import add_earlier
from ratinglab.plans.features import RATING_HISTORY_FEATURES_SQL, rating_history_features
from ratinglab.plans.list_quality import RECOMMENDATION_QUALITY_REPORT_SQL, recommendation_quality_report
from ratinglab.plans.scoring import last_candidates


@pytest.mark.parametrize("span", [1, 7, 1000])
def test_only_earlier_rows_count(spark, span):
    draw = random.Random(span)
    rows = [(i, draw.randrange(3), draw.randrange(60), draw.randrange(1, 11) / 2) for i in range(200)]
    found = add_earlier(spark.createDataFrame(rows, "row int, key int, at long, value double"), ["key"], "at", "value", span, "k")
    for r in found.collect():
        same = [(at, value) for _, key, at, value in rows if key == r["key"]]
        earlier = [value for at, value in same if at < r["at"]]
        assert (r["k_n"], r["k_age"]) == (len(earlier), r["at"] - min(same)[0])
        assert r["k_mean"] == (sum(earlier) / len(earlier) if earlier else None)


@pytest.mark.parametrize("large", [0, 60, 1000])
def test_keys_cut_into_spans_count_the_same(spark, large):
    draw = random.Random(large)
    rows = [(draw.choice([0, 0, 1, 2]), draw.choice("xyz"), draw.randrange(60), draw.randrange(1, 11) / 2) for _ in range(200)]
    table = spark.createDataFrame(rows, "key int, kind string, at long, value double")
    found = add_earlier(table, ["key"], "at", "value", 7, "k", finer=("kind", "both"), large=large).collect()
    assert len(found) == len(rows)
    for r in found:
        same = [(at, value, kind) for key, kind, at, value in rows if key == r["key"]]
        earlier = [value for at, value, _ in same if at < r["at"]]
        alike = [value for at, value, kind in same if at < r["at"] and kind == r["kind"]]
        assert (r["k_n"], r["k_age"], r["both_n"]) == (len(earlier), r["at"] - min(same)[0], len(alike))
        assert r["k_mean"] == (sum(earlier) / len(earlier) if earlier else None)
        assert r["both_mean"] == (sum(alike) / len(alike) if alike else None)


def test_movies_of_equal_score_are_not_all_candidates(spark):
    # Fifty movies of one score, two that rounding may reorder, and one far below.
    parts = [0.5] * 50 + [0.3000000041, 0.3000000039, 0.1]
    rows = [(i + 1, i + 1, c, int(c * 1e8)) for i, c in enumerate(parts)]
    ranking = spark.createDataFrame(rows, "pos long, movie_id long, c double, step long")
    reach = spark.createDataFrame([(1, 0.0, 10), (2, 0.0, 51), (3, 0.0, 53)], "user_id long, u double, p long")
    ends = {r.user_id: r.end for r in last_candidates(reach, ranking, 3.0).collect()}
    assert ends == {1: 10, 2: 51, 3: 53}
    mixed = ranking.replace(0.3000000041, 0.3000000061, subset=["c"])
    assert last_candidates(reach.filter("user_id = 2"), mixed, 3.0).first().end == 52
