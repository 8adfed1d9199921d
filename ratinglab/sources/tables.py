"""Explicit schemas and readers for the input tables.

Reading with a fixed schema avoids schema inference jobs, keeps types stable
when a folder holds files from several writers, and lets the Parquet reader
prune columns and push filters down to row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RATINGS_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("rating", DoubleType()),
        StructField("ts", LongType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

RATING_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

MOVIES_SCHEMA = StructType(
    [
        StructField("movie_id", LongType()),
        StructField("title", StringType()),
        StructField("genres", StringType()),
    ]
)

CATALOG_UPDATES_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("line", StringType()),
    ]
)

SCORE_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("requested_at", TimestampNTZType()),
    ]
)

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "rating_lines": RATING_LINES_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "catalog_updates": CATALOG_UPDATES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the service's tables with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
