"""Readers for the rating service's tables and raw text feeds."""

from ratinglab.sources.tables import (
    CATALOG_UPDATES_SCHEMA,
    MOVIES_SCHEMA,
    RATING_LINES_SCHEMA,
    RATINGS_SCHEMA,
    SCORE_REQUESTS_SCHEMA,
    read_table,
    table_path,
)
from ratinglab.sources.lines import parse_catalog_lines, parse_rating_lines
from ratinglab.sources.ratings import validate_rating_rows
from ratinglab.sources.text import read_movie_text, read_rating_text

__all__ = [
    "CATALOG_UPDATES_SCHEMA",
    "MOVIES_SCHEMA",
    "RATING_LINES_SCHEMA",
    "RATINGS_SCHEMA",
    "SCORE_REQUESTS_SCHEMA",
    "parse_catalog_lines",
    "parse_rating_lines",
    "read_movie_text",
    "read_rating_text",
    "read_table",
    "table_path",
    "validate_rating_rows",
]
