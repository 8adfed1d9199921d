"""Structured Streaming jobs over the rating log, drop files and score requests.

All streams keep their progress in a checkpoint folder, so stopping and
restarting (or running ``availableNow`` repeatedly as new files land) neither
loses nor repeats input.

Streams over ratings and drop files keep no state of their own: each batch is
merged into stored tables, part by part (see :mod:`ratinglab.streaming.tables`),
so their memory doesn't grow with what they have seen.  Scoring of requests is
stateless and written by Spark's file sink, which is exactly-once on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratinglab.plans import pipeline as P
from ratinglab.plans.scoring import load_model, model_folder, score_requests
from ratinglab.plans.workspace import Workspace
from ratinglab.sources.tables import SCHEMAS, table_path
from ratinglab.streaming.current_ratings import CurrentRatings
from ratinglab.streaming.logs import DropLines, RatingLog


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_stream(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name``: a folder of Parquet files, or one file picked by name."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])


# ------------------------------------------------------------ rating log


def _rating_log(spark: SparkSession, data_dir: str) -> RatingLog:
    ws = Workspace.of(spark, data_dir)

    def run() -> RatingLog:
        log = RatingLog(spark, ws.path("rating_log"))
        log.follow(read_stream(spark, data_dir, "ratings"))
        return log

    return ws.value("rating_log", run)


def stream_dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct rating once, with its earliest arrival, from the streamed log."""
    return _rating_log(spark, data_dir).distinct_ratings()


def stream_movie_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count, mean, last ts and last arrival per movie over distinct valid ratings."""
    return _rating_log(spark, data_dir).movie_stats()


def stream_daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event day: ratings on time and ratings more than three days late."""
    return _rating_log(spark, data_dir).daily_counts()


# ------------------------------------------------------------ drop files


def stream_ingest_rating_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ok drop lines ingested from the stream, each (file_name, line_no) once."""
    ws = Workspace.of(spark, data_dir)

    def run() -> DropLines:
        lines = DropLines(spark, ws.path("drop_lines"))
        lines.follow(read_stream(spark, data_dir, "rating_lines"))
        return lines

    return ws.value("drop_lines", run).ratings()


def stream_rating_drops_latest(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Current rating of each user for each movie while drop files stream into the history.

    The table at ``table_dir`` (default: the workspace) starts with the valid
    ratings of the log.  A later run picks up new drop files.
    """
    ws = Workspace.of(spark, data_dir)

    def followed(root: str) -> CurrentRatings:
        current = CurrentRatings(spark, root)
        if not current.table.exists():
            current.merge(P.valid_ratings(ws))
        current.follow_drops(read_stream(spark, data_dir, "rating_lines"))
        return current

    if table_dir:
        return followed(table_dir).read()
    return ws.value("drops_latest", lambda: followed(ws.path("drops_latest"))).read()


# ------------------------------------------------------------ score requests


def run_request_stream(spark: SparkSession, source: DataFrame, catalogue: DataFrame, model_dir: str, out_root: str) -> None:
    """Score streamed requests with a stored model; stream-static joins, exactly-once sink."""
    model = load_model(spark, model_dir)
    query = (
        score_requests(source, catalogue, model)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out_root}/checkpoint")
        .option("path", f"{out_root}/predictions")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for streamed score requests, each answered once."""
    ws = Workspace.of(spark, data_dir)

    def run() -> str:
        root = ws.path("request_stream")
        run_request_stream(spark, read_stream(spark, data_dir, "score_requests"), P.movies(ws), model_folder(ws), root)
        return root

    root = ws.value("request_stream", run)
    schema = "request_id long, user_id long, movie_id long, prediction double, cold boolean"
    return spark.read.schema(schema).parquet(f"{root}/predictions")
