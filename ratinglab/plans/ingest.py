"""Ingest jobs: raw rating drops, catalogue updates and the upserted tables.

Every job reads with explicit schemas, turns bad lines into flagged rows
(never task failures) and writes ok rows and quarantined lines separately.
Outputs go to ``out_dir`` when given, else to the workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.plans import pipeline as P
from ratinglab.plans.workspace import Workspace
from ratinglab.sources.lines import parse_catalog_lines, parse_rating_lines
from ratinglab.sources.tables import read_table
from ratinglab.streaming.current_ratings import CurrentRatings
from ratinglab.streaming.tables import PartTable


def _out(ws: Workspace, out_dir: str | None, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else ws.path(name)


def parsed_rating_lines(ws: Workspace) -> DataFrame:
    """All lines with their status, stored as ``status=ok`` (typed ratings) and ``status=bad`` (the quarantine)."""
    lines = read_table(ws.spark, ws.data_dir, "rating_lines")
    columns = parse_rating_lines(lines).columns
    return ws.table("rating_lines_parsed", lambda: parse_rating_lines(lines), partition_by=["status"]).select(*columns)


def ingest_rating_drops(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every raw rating line with status, reason and parsed values.

    Writes the ok lines as typed ratings and the bad lines with their reason
    to a quarantine table.
    """
    ws = Workspace.of(spark, data_dir)
    parsed = parsed_rating_lines(ws)
    if out_dir:
        parsed.filter(F.col("status") == "ok").select(
            "file_name", "line_no", "user_id", "movie_id", "rating", "ts"
        ).write.mode("errorifexists").parquet(_out(ws, out_dir, "ratings"))
        parsed.filter(F.col("status") == "bad").select(
            "file_name", "line_no", "line", "reason"
        ).write.mode("errorifexists").parquet(_out(ws, out_dir, "quarantine"))
    return parsed


def ingest_catalog_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every catalogue update line split into id, title and genres, flagged ok or bad."""
    ws = Workspace.of(spark, data_dir)
    lines = read_table(spark, data_dir, "catalog_updates")
    columns = parse_catalog_lines(lines).columns
    # Stored as status=ok (the updates) and status=bad (the quarantine).
    parsed = ws.table("catalog_updates_parsed", lambda: parse_catalog_lines(lines), partition_by=["status"]).select(*columns)
    if out_dir:
        parsed.filter(F.col("status") == "ok").write.mode("errorifexists").parquet(_out(ws, out_dir, "updates"))
        parsed.filter(F.col("status") == "bad").write.mode("errorifexists").parquet(_out(ws, out_dir, "quarantine"))
    return parsed


def merge_catalog(catalogue: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply parsed updates: the largest ``seq`` per movie replaces title and genres.

    Movies without an update keep their row as stored; unknown movies are
    added.  ``catalogue`` may have the ``last_seq`` of earlier merges, which
    older updates don't replace.  So the result depends only on the set of
    updates, and re-applying or reordering them gives the same table.
    """
    stored = catalogue if "last_seq" in catalogue.columns else catalogue.withColumn("last_seq", F.lit(None).cast("long"))
    latest = updates.groupBy("movie_id").agg(
        F.max_by(F.struct("title", "genres"), "seq").alias("u"), F.max("seq").alias("seq")
    )
    newer = F.col("seq").isNotNull() & (F.col("last_seq").isNull() | (F.col("seq") >= F.col("last_seq")))
    return stored.join(latest, "movie_id", "full_outer").select(
        "movie_id",
        F.when(newer, F.col("u.title")).otherwise(F.col("title")).alias("title"),
        F.when(newer, F.col("u.genres")).otherwise(F.col("genres")).alias("genres"),
        F.greatest("last_seq", "seq").alias("last_seq"),
    )


def upsert_movie_catalog(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The catalogue with the newest update per movie applied, in place of the old one.

    The table at ``table_dir`` (default: the workspace) starts as ``movies``;
    later runs merge into what is stored.
    """
    ws = Workspace.of(spark, data_dir)

    def merged(root: str) -> PartTable:
        table = PartTable(spark, root, "movie_id long, title string, genres string, last_seq long")
        old = table.read().drop("part") if table.exists() else P.movies(ws)
        updates = ingest_catalog_updates(spark, data_dir).filter(F.col("status") == "ok")
        table.replace(merge_catalog(old, updates).withColumn("part", F.lit("all")), ["all"])
        return table

    table = merged(table_dir) if table_dir else ws.value("movies_merged", lambda: merged(ws.path("movies_merged")))
    return table.read().drop("part")


def upsert_ratings_latest(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Current rating of each user for each movie from the log plus ingested drops.

    Both are merged into the table at ``table_dir`` (default: the workspace),
    which may exist already; merging the same ratings again changes nothing.
    """
    ws = Workspace.of(spark, data_dir)

    def merged(root: str) -> CurrentRatings:
        current = CurrentRatings(spark, root)
        if not current.table.exists():
            current.merge(P.valid_ratings(ws))
        current.merge(parsed_rating_lines(ws).filter("status = 'ok'"))
        return current

    if table_dir:
        return merged(table_dir).read()
    return ws.value("ratings_latest", lambda: merged(ws.path("ratings_latest"))).read()
