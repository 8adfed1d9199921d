"""Every job with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from ratinglab.plans.catalog import JOBS
from ratinglab.plans.compare import duckdb_views, frame_differences
from ratinglab.plans.duckdb_sql import ORACLE_SQL

NAMES = sorted(ORACLE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_sf001(spark, sf001, name):
    exp = duckdb_views(sf001).execute(ORACLE_SQL[name]).df()
    got = JOBS[name](spark, sf001).toPandas()
    assert frame_differences(got, exp) == []


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd_rows(spark, odd, name):
    exp = duckdb_views(odd).execute(ORACLE_SQL[name]).df()
    got = JOBS[name](spark, odd).toPandas()
    assert frame_differences(got, exp) == []
