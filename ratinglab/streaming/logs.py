"""Stored logs that streams of ratings and drop lines are merged into.

A batch touches few parts: ratings lie by the month of their event, drop lines
by a hash of their file.  What is derived from a part is written anew with it,
so the tables don't depend on the order of arrival, and a batch that runs again
after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.columns import TS_END, TS_MIN, epoch_day
from ratinglab.sources.lines import parse_rating_lines
from ratinglab.sources.ratings import RATING_KEY, rejection_reason
from ratinglab.streaming.tables import PartTable

RATINGS = "user_id long, movie_id long, rating double, ts long, received_at timestamp_ntz"
MOVIE_STATS = "movie_id long, n long, rating_sum double, last_ts long, last_received_at timestamp_ntz"
DAILY = "day date, n_on_time long, n_late long"
LINES = (
    "file_name string, line_no long, line string, status string, reason string, "
    "user_id long, movie_id long, rating double, ts long"
)
LATE_DAYS = 3
MONTH = 30 * 86400


def _follow(source: DataFrame, merge, checkpoint: str) -> None:
    """Merge all waiting input of a stream, from where the last run ended."""
    query = (
        source.writeStream.foreachBatch(lambda batch, _: merge(batch))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def arrived_late(days: int = LATE_DAYS) -> Column:
    """True when a rating arrives more than ``days`` days after its UTC event day ended."""
    return F.col("received_at") > F.date_add(epoch_day("ts"), days + 1).cast("timestamp_ntz")


class RatingLog:
    """Distinct ratings with their earliest arrival, and from these counts per day and figures per movie."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._distinct = PartTable(spark, f"{self.root}/distinct", RATINGS)
        self._daily = PartTable(spark, f"{self.root}/daily", DAILY)
        self._movies = PartTable(spark, f"{self.root}/movies", MOVIE_STATS)

    def follow(self, ratings: DataFrame) -> None:
        _follow(ratings, self.merge, f"{self.root}/checkpoint")

    def merge(self, ratings: DataFrame) -> None:
        """Add delivered ratings, in any order and repeated or not."""
        ts = F.col("ts")
        month = F.when((ts >= TS_MIN) & (ts < TS_END), F.floor(ts / MONTH).cast("string")).otherwise(F.lit("other"))
        touched = self._distinct.merge(
            ratings.select(*RATING_KEY, "received_at", month.alias("part")),
            # Few ratings are repeated: dealt by key first, they aren't grouped twice.
            lambda rows: rows.repartition(*RATING_KEY).groupBy("part", *RATING_KEY).agg(F.min("received_at").alias("received_at")),
        )
        if not touched:
            return
        valid = self._distinct.read(touched).filter(rejection_reason().isNull())
        self._daily.replace(
            valid.groupBy("part", epoch_day("ts").alias("day")).agg(
                F.count_if(~arrived_late()).alias("n_on_time"), F.count_if(arrived_late()).alias("n_late")
            ),
            touched,
        )
        self._movies.replace(
            valid.groupBy("part", "movie_id").agg(
                F.count("*").alias("n"), F.sum("rating").alias("rating_sum"),
                F.max("ts").alias("last_ts"), F.max("received_at").alias("last_received_at"),
            ),
            touched,
        )

    def distinct_ratings(self) -> DataFrame:
        return self._distinct.read().select(*RATING_KEY, "received_at")

    def late_arrivals(self) -> DataFrame:
        """The valid ones among the distinct ratings that arrived late."""
        return self.distinct_ratings().filter(rejection_reason().isNull() & arrived_late())

    def daily_counts(self) -> DataFrame:
        """A month has whole days, so each day lies in one part."""
        return self._daily.read().select("day", "n_on_time", "n_late")

    def movie_stats(self) -> DataFrame:
        return self._movies.read().groupBy("movie_id").agg(
            F.sum("n").alias("n"), (F.sum("rating_sum") / F.sum("n")).alias("mean_rating"),
            F.max("last_ts").alias("last_ts"), F.max("last_received_at").alias("last_received_at"),
        )


class DropLines:
    """Parsed drop lines, each (file_name, line_no) once, however often its file is delivered."""

    def __init__(self, spark: SparkSession, root: str, n_parts: int = 32):
        self.root, self.n_parts = root.rstrip("/"), n_parts
        self._lines = PartTable(spark, f"{self.root}/lines", LINES)

    def follow(self, lines: DataFrame) -> None:
        _follow(lines, self.merge, f"{self.root}/checkpoint")

    def merge(self, lines: DataFrame) -> None:
        part = F.pmod(F.xxhash64("file_name"), F.lit(self.n_parts)).cast("string").alias("part")
        keys = ["part", "file_name", "line_no"]
        self._lines.merge(
            parse_rating_lines(lines).select("*", part), lambda rows: rows.dropDuplicates(keys)
        )

    def ratings(self) -> DataFrame:
        """The typed ratings of the good lines."""
        ok = self._lines.read().filter("status = 'ok'")
        return ok.select("file_name", "line_no", "user_id", "movie_id", "rating", "ts")

    def quarantine(self) -> DataFrame:
        """The bad lines with their reason."""
        return self._lines.read().filter("status = 'bad'").select("file_name", "line_no", "line", "reason")
