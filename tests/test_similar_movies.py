"""Similar movies against a join of all pairs, with users split or not."""

from __future__ import annotations

import pytest
from ratinglab.plans import pipeline as P
from ratinglab.plans.compare import duckdb_views, frame_differences
from ratinglab.plans.similar import SIMILAR_MOVIES_SQL, similar_movies
from ratinglab.plans.workspace import Workspace


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_equals_join_of_all_pairs(spark, request, folder):
    data = request.getfixturevalue(folder)
    expected = duckdb_views(data).execute(SIMILAR_MOVIES_SQL).df()
    assert frame_differences(similar_movies(spark, data).toPandas(), expected) == []
