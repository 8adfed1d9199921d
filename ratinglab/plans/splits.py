"""Data preparation jobs: clean ratings, interactions and the three-way split.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; the
optional ``out_dir`` writes the job's tables there as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.operators.sampling import sample_keys
from ratinglab.operators.split import stratified_holdout
from ratinglab.plans import pipeline as P
from ratinglab.plans.workspace import Workspace

SAMPLE_SEED = "1"


def _write(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.mode("errorifexists").parquet(path)


def validate_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct rating rows marked valid, or invalid with the first failing check.

    The workspace table is partitioned by ``valid``: the ``valid=true`` folder
    is the clean ratings table and ``valid=false`` the quarantine.  With
    ``out_dir``, both are also written to ``out_dir/clean`` and
    ``out_dir/quarantine``.
    """
    ws = Workspace.of(spark, data_dir)
    table = P.validated(ws)
    if out_dir:
        _write(table.filter(F.col("valid")).drop("valid", "reason"), f"{out_dir}/clean")
        _write(table.filter(~F.col("valid")).drop("valid"), f"{out_dir}/quarantine")
    return table.select("user_id", "movie_id", "rating", "ts", "received_at", "valid", "reason")


def build_interactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid ratings joined to the catalogue, with row key and UTC rating year."""
    ws = Workspace.of(spark, data_dir)
    table = P.interactions(ws)
    _write(table, out_dir)
    return table


def three_way_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every interaction labelled train, test, validation or dropped.

    With ``out_dir`` the split is written partitioned by ``split``, so each
    side is its own folder and the dropped rows stay identifiable.
    """
    ws = Workspace.of(spark, data_dir)
    table = P.split_table(ws)
    if out_dir:
        table.write.mode("errorifexists").partitionBy("split").parquet(out_dir)
    return table.select("row_key", "user_id", "movie_id", "split")


def split_stratified(spark: SparkSession, data_dir: str, seed: str = "1", fraction: float = 0.1) -> DataFrame:
    """The seeded stratified hold-out alone: row_key, stratum and held_out."""
    ws = Workspace.of(spark, data_dir)
    if seed == P.SPLIT_SEEDS[0] and fraction == P.HOLDOUT_FRACTION:
        return P.split_table(ws).select(
            "row_key", F.col("stratum_1").alias("stratum"), F.col("held_1").alias("held_out")
        )
    rows = P.interactions(ws).select("row_key", "rating")
    return stratified_holdout(rows, seed, fraction).select("row_key", "stratum", "held_out")


def split_cold_start_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer hold-out after repair: 'validation' if user and movie occur in the rest, else 'development'."""
    ws = Workspace.of(spark, data_dir)
    t = P.split_table(ws)
    side = F.when(F.col("held_1") & ~F.col("moved_back"), F.lit("validation")).otherwise(F.lit("development"))
    return t.select("row_key", side.alias("side"))


def split_cold_start_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner hold-out of the development rows: train, test, or dropped when cold."""
    ws = Workspace.of(spark, data_dir)
    t = P.split_table(ws)
    development = ~F.col("held_1") | F.col("moved_back")
    side = F.when(~F.col("held_2"), F.lit("train")).otherwise(F.col("split"))
    return t.filter(development).select("row_key", side.alias("side"))


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each stage of the three-way split."""
    ws = Workspace.of(spark, data_dir)
    t = P.split_table(ws)
    development = ~F.col("held_1") | F.col("moved_back")
    eligible = F.col("held_1") & ~F.col("moved_back")
    split = F.col("split")
    counts = {
        "all": F.lit(True),
        "holdout_1": F.col("held_1"),
        "moved_back": F.col("moved_back"),
        "development": development,
        "holdout_2": F.col("held_2"),
        "train": split == "train",
        "test": split == "test",
        "test_dropped": F.col("held_2") & (split == "dropped"),
        "validation": split == "validation",
        "validation_dropped": eligible & (split == "dropped"),
    }
    row = t.agg(*[F.count_if(c).alias(k) for k, c in counts.items()])
    stack = ", ".join(f"'{k}', `{k}`" for k in counts)
    return row.select(F.expr(f"stack({len(counts)}, {stack}) AS (stage, n)"))


def sample_users(spark: SparkSession, data_dir: str, k: int = 100, seed: str = SAMPLE_SEED) -> DataFrame:
    """A seeded sample of ``k`` distinct training users."""
    ws = Workspace.of(spark, data_dir)
    return sample_keys(P.train_rows(ws), "user_id", k, seed)
