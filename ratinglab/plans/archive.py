"""Load an archive of '::'-delimited text files into one joined ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.sources.text import read_movie_text, read_rating_text

COLUMNS = "user_id long, movie_id long, rating double, ts long, title string, genres string"


def load_text_archive(spark: SparkSession, ratings_path: str, movies_path: str, out_dir: str) -> DataFrame:
    """Join ``ratings_path`` (files of ratings) with ``movies_path`` (a catalogue) and write the table to ``out_dir``.

    Returns one row per good rating line, repeats included; title and genres
    are null when the catalogue lacks the movie.  The files are read once:
    ``out_dir/status=ok`` is the joined table, ``out_dir/status=bad`` the
    quarantine with each bad line, its file and the reason.
    """
    catalogue = read_movie_text(spark, movies_path).filter("movie_id is not null").select("movie_id", "title", "genres")
    bad = F.col("status") == "bad"
    rows = read_rating_text(spark, ratings_path).join(catalogue, "movie_id", "left").select(
        "user_id", "movie_id", "rating", "ts", "title", "genres", "reason",
        F.when(bad, F.col("file_name")).alias("file_name"), F.when(bad, F.col("line")).alias("line"), "status",
    )
    rows.write.partitionBy("status").parquet(out_dir)
    return read_archive_table(spark, out_dir)


def read_archive_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The joined ratings of an archive that was loaded to ``out_dir``."""
    return spark.read.schema(f"{COLUMNS}, status string").parquet(out_dir).filter("status = 'ok'").drop("status")


def read_archive_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The bad rating lines of an archive that was loaded to ``out_dir``."""
    schema = "file_name string, line string, reason string, status string"
    return spark.read.schema(schema).parquet(out_dir).filter("status = 'bad'").drop("status")
