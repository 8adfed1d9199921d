"""The current rating of each user for each movie, kept up to date by merges.

A row holds all versions of one pair of user and movie, so that merging the
same rating again changes nothing and an old rating that arrives late never
replaces a newer one.  Rows lie in parts by a hash of the user; a merge reads
and writes only the parts of the users that it brings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.sources.lines import parse_rating_lines
from ratinglab.streaming.tables import PartTable

SCHEMA = "user_id long, movie_id long, versions array<struct<ts: long, rating: double>>"
BAD_LINES = "file_name string, line_no long, line string, reason string"


class CurrentRatings:
    """A current-ratings table and the quarantine of its drop files under ``root``.

    ``n_parts`` must stay the same for a table.  More parts make small merges
    cheaper; a part should fit comfortably into one task.
    """

    def __init__(self, spark: SparkSession, root: str, n_parts: int = 32):
        self.root, self.n_parts = root.rstrip("/"), n_parts
        self.table = PartTable(spark, f"{self.root}/ratings", SCHEMA)
        self.bad_lines = PartTable(spark, f"{self.root}/quarantine", BAD_LINES)

    def merge(self, ratings: DataFrame) -> None:
        """Add ``ratings`` (user_id, movie_id, rating, ts) to the table."""
        part = F.pmod(F.xxhash64("user_id"), F.lit(self.n_parts)).cast("string")
        keys = ["part", "user_id", "movie_id"]
        versions = F.array(F.struct("ts", "rating")).alias("versions")
        all_versions = F.array_distinct(F.flatten(F.collect_set("versions"))).alias("versions")
        self.table.merge(
            ratings.select(part.alias("part"), "user_id", "movie_id", versions), lambda rows: rows.groupBy(*keys).agg(all_versions)
        )

    def read(self) -> DataFrame:
        """``user_id``, ``movie_id``, newest ``rating`` and its ``ts``, ``first_ts`` and ``n_versions``.

        The newest ts wins, then the larger rating.
        """
        last, first = F.array_max("versions"), F.array_min("versions")
        return self.table.read().select(
            "user_id", "movie_id", last["rating"].alias("rating"), last["ts"].alias("ts"), first["ts"].alias("first_ts"),
            F.size("versions").cast("long").alias("n_versions"),
        )

    def quarantine(self) -> DataFrame:
        """Bad lines with their reason, each once, also if its file was delivered again."""
        return self.bad_lines.read().drop("part").dropDuplicates(["file_name", "line_no"])

    def follow_drops(self, lines: DataFrame) -> None:
        """Merge all waiting drop lines of the stream ``lines``; progress is kept under the table's root.

        A batch that runs again after a failure merges the same rows again,
        which changes nothing.
        """

        def merge_batch(batch: DataFrame, batch_id: int) -> None:
            parsed = parse_rating_lines(batch).persist()
            self.merge(parsed.filter("status = 'ok'").select("user_id", "movie_id", "rating", "ts"))
            bad = parsed.filter("status = 'bad'").select("file_name", "line_no", "line", "reason")
            self.bad_lines.replace(bad.withColumn("part", F.lit(str(batch_id))), [str(batch_id)])
            parsed.unpersist()

        query = (
            lines.writeStream.foreachBatch(merge_batch)
            .option("checkpointLocation", f"{self.root}/checkpoint").trigger(availableNow=True).start()
        )
        query.awaitTermination()
