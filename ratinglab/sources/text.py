"""Readers for '::'-delimited text exports (``ratings.dat``, ``movies.dat``).

Lines are read with ``spark.read.text`` (one row per line, files split across
tasks; LF, CR or CR LF ends a line) and parsed by column expressions, so a
malformed line becomes a flagged row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.columns import digits_to_long
from ratinglab.sources.lines import parse_rating_lines


def read_rating_text(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``userId::movieId::rating::timestamp`` lines: status, reason and typed values."""
    lines = spark.read.text(path).select(
        F.input_file_name().alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line"),
    )
    return parse_rating_lines(lines).drop("line_no")


def read_movie_text(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``movieId::title::genres`` lines: ``movie_id``, ``title``, ``genres`` and the ``line``.

    A line is cut at its first two '::', so genres may hold more of them.
    Title and genres stay as they are, with blanks at their ends; quotes and
    commas are ordinary characters.  A line without title or with an id that
    isn't a positive whole number has a null ``movie_id``.
    """
    parts = F.split("value", "::", 3)
    movie_id = F.when(F.size(parts) > 1, digits_to_long(F.get(parts, 0), minimum=1))
    return spark.read.text(path).select(
        movie_id.alias("movie_id"),
        F.get(parts, 1).alias("title"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("genres"),
        F.col("value").alias("line"),
    )
