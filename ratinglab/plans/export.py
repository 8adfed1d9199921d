"""Write the table behind each figure (profiles, tuning curves, model comparison), one dataset per figure."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ratinglab.plans import models
from ratinglab.plans import profiles as R
from ratinglab.plans.workspace import Workspace

# Profile name -> job; each becomes a Parquet dataset under the output folder.
FIGURE_TABLES = {
    "rating_distribution": R.profile_rating_distribution,
    "user_mean_histogram": R.profile_user_mean_histogram,
    "user_activity": R.profile_user_activity,
    "movie_popularity": R.profile_movie_popularity,
    "genre_ranking": R.profile_genre_ranking,
    "genre_extremes": R.profile_genre_extremes,
    "incidence_sample": R.profile_incidence_sample,
    "movie_effect_histogram": R.profile_movie_effect_histogram,
    "active_user_histogram": R.profile_active_user_histogram,
    "genre_mean_histogram": R.profile_genre_mean_histogram,
    "year_mean_histogram": R.profile_year_mean_histogram,
    "lambda_curve": models.tune_lambda,
    "genre_lambda_curve": models.tune_genre_lambda,
    "model_comparison": models.model_comparison_report,
}


def export_profile_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every figure table under ``out_dir`` and list (profile, path, n_rows)."""
    ws = Workspace.of(spark, data_dir)

    def write(root: str) -> list[tuple[str, str, int]]:
        listing = []
        for name, job in FIGURE_TABLES.items():
            path = f"{root}/{name}"
            job(spark, data_dir).write.mode("errorifexists").parquet(path)
            listing.append((name, path, spark.read.parquet(path).count()))
        return listing

    if out_dir:
        listing = write(out_dir.rstrip("/"))
    else:
        listing = ws.value("profiles_export", lambda: write(ws.path(f"profiles-{uuid.uuid4().hex[:8]}")))
    return spark.createDataFrame(listing, "profile string, path string, n_rows long")
