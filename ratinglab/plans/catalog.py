"""Every job of the library by name, each a callable of ``(spark, data_dir)``."""

from __future__ import annotations

from ratinglab.plans import (
    approx,
    backtest,
    export,
    extensions,
    features,
    history,
    ingest,
    latent,
    list_quality,
    models,
    neighbours,
    profiles,
    reports,
    scoring,
    selection,
    similar,
    splits,
)
from ratinglab.streaming import jobs as streams

JOBS = {
    "ingest_rating_drops": ingest.ingest_rating_drops,
    "stream_ingest_rating_drops": streams.stream_ingest_rating_drops,
    "ingest_catalog_updates": ingest.ingest_catalog_updates,
    "upsert_movie_catalog": ingest.upsert_movie_catalog,
    "upsert_ratings_latest": ingest.upsert_ratings_latest,
    "validate_ratings": splits.validate_ratings,
    "build_interactions": splits.build_interactions,
    "three_way_split": splits.three_way_split,
    "split_stratified": splits.split_stratified,
    "split_cold_start_repair": splits.split_cold_start_repair,
    "split_cold_start_prune": splits.split_cold_start_prune,
    "cold_start_report": splits.cold_start_report,
    "sample_users": splits.sample_users,
    "model_comparison_report": models.model_comparison_report,
    "model_comparison_development_fit": models.model_comparison_development_fit,
    "model_mean": models.model_mean,
    "movie_effects": models.movie_effects,
    "user_effects": models.user_effects,
    "model_movie": models.model_movie,
    "model_movie_user": models.model_movie_user,
    "tune_lambda": models.tune_lambda,
    "regularized_effects": models.regularized_effects,
    "model_regularized": models.model_regularized,
    "model_genre": models.model_genre,
    "tune_genre_lambda": models.tune_genre_lambda,
    "model_regularized_genre": models.model_regularized_genre,
    "model_year": models.model_year,
    "model_predict": models.model_predict,
    "model_final_validation": models.model_final_validation,
    "fit_final_model": scoring.fit_final_model,
    "final_model_scoring": scoring.final_model_scoring,
    "recommend_top_movies_per_user": scoring.recommend_top_movies_per_user,
    "rmse_by_user_activity": scoring.rmse_by_user_activity,
    "rmse_by_genre": scoring.rmse_by_genre,
    "rmse_by_year": scoring.rmse_by_year,
    "model_single_genre": extensions.model_single_genre,
    "model_release_age": extensions.model_release_age,
    "model_popularity": extensions.model_popularity,
    "fit_bias_regression_iterative": extensions.fit_bias_regression_iterative,
    "profile_rating_distribution": profiles.profile_rating_distribution,
    "profile_user_mean_histogram": profiles.profile_user_mean_histogram,
    "profile_user_activity": profiles.profile_user_activity,
    "profile_movie_popularity": profiles.profile_movie_popularity,
    "profile_genre_ranking": profiles.profile_genre_ranking,
    "profile_genre_extremes": profiles.profile_genre_extremes,
    "profile_incidence_sample": profiles.profile_incidence_sample,
    "profile_movie_effect_histogram": profiles.profile_movie_effect_histogram,
    "profile_active_user_histogram": profiles.profile_active_user_histogram,
    "profile_genre_mean_histogram": profiles.profile_genre_mean_histogram,
    "profile_year_mean_histogram": profiles.profile_year_mean_histogram,
    "profile_dataset_summary": profiles.profile_dataset_summary,
    "profile_whole_vs_half": profiles.profile_whole_vs_half,
    "profile_best_worst_movies": profiles.profile_best_worst_movies,
    "profile_constant_raters": profiles.profile_constant_raters,
    "genre_multi_hot": profiles.genre_multi_hot,
    "global_mean_rating": profiles.global_mean_rating,
    "mean_of_user_means": profiles.mean_of_user_means,
    "median_ratings_per_user_and_movie": profiles.median_ratings_per_user_and_movie,
    "user_movie_pivot_sample": profiles.user_movie_pivot_sample,
    "genre_means_table_size_filter": profiles.genre_means_table_size_filter,
    "rerating_summary": reports.rerating_summary,
    "late_arrival_report": reports.late_arrival_report,
    "export_profile_tables": export.export_profile_tables,
    "stream_movie_running_stats": streams.stream_movie_running_stats,
    "stream_daily_rating_counts": streams.stream_daily_rating_counts,
    "stream_dedupe_ratings": streams.stream_dedupe_ratings,
    "stream_score_requests": streams.stream_score_requests,
    "stream_rating_drops_latest": streams.stream_rating_drops_latest,
    "effect_selection_report": selection.effect_selection_report,
    "backtest_by_year": backtest.backtest_by_year,
    "similar_movies": similar.similar_movies,
    "model_latent_factors": latent.model_latent_factors,
    "interactions_as_of_time": history.interactions_as_of_time,
    "rating_history_features": features.rating_history_features,
    "model_neighbours": neighbours.model_neighbours,
    "recommendation_quality_report": list_quality.recommendation_quality_report,
    "approx_distinct_users_per_genre": approx.approx_distinct_users_per_genre,
    "approx_rating_quartiles": approx.approx_rating_quartiles,
    "approx_median_activity": approx.approx_median_activity,
    "approx_top_movies": approx.approx_top_movies,
}
