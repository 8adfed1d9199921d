"""Parsers for raw '::'-delimited text feeds.

Both parsers are pure column expressions over ``split``, so a line never
leaves the JVM and a malformed line becomes a flagged row, not a task failure
(ANSI casts are replaced by ``try_cast`` and digit checks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.columns import digits_to_long, is_on_grid, trim_chars


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``userId::movieId::rating::timestamp`` lines into typed ratings.

    Every input row gives one output row with ``status`` 'ok' or 'bad'.  The
    reason of a bad line is the first of 'blank', 'header', 'fields' (not four
    fields) and 'value'.  ``file_name``, ``line_no`` and ``line`` are copied.
    """
    cleaned = F.regexp_replace(
        F.regexp_replace(F.col("line"), "^\\uFEFF", ""), "\r+$", ""
    )
    parts = F.split(cleaned, "::", -1)
    field = [trim_chars(F.get(parts, i), " \t") for i in range(4)]
    n_fields = F.size(parts)

    user_id = digits_to_long(field[0], minimum=1)
    movie_id = digits_to_long(field[1], minimum=1)
    rating_text_ok = field[2].rlike(r"^[0-9]+(\.[0-9]+)?\z")
    rating_value = F.when(rating_text_ok, field[2].try_cast("double"))
    rating = F.when(is_on_grid(rating_value), rating_value)
    ts = digits_to_long(field[3])

    values_ok = (
        user_id.isNotNull()
        & movie_id.isNotNull()
        & rating.isNotNull()
        & ts.isNotNull()
    )
    blank = (n_fields == 1) & (field[0] == F.lit(""))
    header = F.lower(field[0]) == F.lit("userid")
    reason = (
        F.when(blank, F.lit("blank"))
        .when(header, F.lit("header"))
        .when(n_fields != 4, F.lit("fields"))
        .when(~values_ok, F.lit("value"))
    )
    parsed = lines.select(
        "file_name",
        "line_no",
        "line",
        reason.alias("reason"),
        user_id.alias("user_id"),
        movie_id.alias("movie_id"),
        rating.alias("rating"),
        ts.alias("ts"),
    )
    ok = F.col("reason").isNull()
    return parsed.select(
        "file_name",
        "line_no",
        "line",
        F.when(ok, F.lit("ok")).otherwise(F.lit("bad")).alias("status"),
        "reason",
        *[F.when(ok, F.col(c)).alias(c) for c in ("user_id", "movie_id", "rating", "ts")],
    )


def parse_catalog_lines(updates: DataFrame) -> DataFrame:
    """Parse ``movieId::title::genres`` update lines with the three-field rule.

    The line is cut at the first two '::'; the genres field keeps any later
    '::' text.  Quotes, commas and single colons are ordinary characters.
    Fields are trimmed of spaces only; missing fields are ''.  A line is 'ok'
    when the id is a positive digit string that fits a long and the title is
    not empty.
    """
    cleaned = F.regexp_replace(F.col("line"), "\r+$", "")
    parts = F.split(cleaned, "::", 3)
    field = [F.trim(F.coalesce(F.get(parts, i), F.lit(""))) for i in range(3)]
    movie_id = digits_to_long(field[0], minimum=1)
    ok = movie_id.isNotNull() & (field[1] != F.lit(""))
    return updates.select(
        "seq",
        "received_at",
        F.when(ok, F.lit("ok")).otherwise(F.lit("bad")).alias("status"),
        F.when(ok, movie_id).alias("movie_id"),
        F.when(ok, field[1]).alias("title"),
        F.when(ok, field[2]).alias("genres"),
    )
