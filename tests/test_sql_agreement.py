"""Tests that every query with a SQL equivalent matches the result of its reference SQL in DuckDB."""

import pytest

from reelmill.plans import (
    clustering,
    clustering_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    ingestion,
    ingestion_sql,
    preparation,
    preparation_sql,
    rankings,
    rankings_sql,
    recommendations,
    recommendations_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    ingestion.audit_rating_files: ingestion_sql.AUDIT_RATING_FILES,
    ingestion.ingest_ratings: ingestion_sql.INGEST_RATINGS,
    ingestion.ingest_movies: ingestion_sql.INGEST_MOVIES,
    ingestion.ingest_points: ingestion_sql.INGEST_POINTS,
    ingestion.ingest_measures: ingestion_sql.INGEST_MEASURES,
    ingestion.ingest_categories: ingestion_sql.INGEST_CATEGORIES,
    ingestion.merge_rating_delivery: ingestion_sql.MERGE_RATING_DELIVERY,
    ingestion.upsert_catalogue: ingestion_sql.UPSERT_CATALOGUE,
    recommendations.liked_movies: recommendations_sql.LIKED_MOVIES,
    recommendations.rating_delivery_job: recommendations_sql.CURRENT_MOVIE_FIGURES,
    recommendations.user_baskets: recommendations_sql.USER_BASKETS,
    recommendations.co_like_counts: recommendations_sql.CO_LIKE_COUNTS,
    recommendations.best_partners: recommendations_sql.BEST_PARTNERS,
    recommendations.top_partners: recommendations_sql.TOP_PARTNERS,
    recommendations.user_recommendations: recommendations_sql.USER_RECOMMENDATIONS,
    recommendations.recommendation_hit_rate: recommendations_sql.RECOMMENDATION_HIT_RATE,
    recommendations.approx_frequent_pairs: recommendations_sql.FREQUENT_PAIRS,
    recommendations.recommend_movies_job: recommendations_sql.DELIVERY_PARTNERS,
    recommendations.refresh_co_like_counts: recommendations_sql.REFRESH_CO_LIKE_COUNTS,
    rankings.movie_scores: rankings_sql.MOVIE_SCORES,
    rankings.top_titles: rankings_sql.HISTORY_CHARTS,
    rankings.ranked_titles: rankings_sql.RANKED_TITLES,
    rankings.top_movies_per_genre: rankings_sql.TOP_MOVIES_PER_GENRE,
    rankings.average_rating_job: rankings_sql.DELIVERY_MEANS,
    rankings.best_movies_job: rankings_sql.DELIVERY_CHARTS,
    rankings.refresh_movie_scores: rankings_sql.REFRESH_MOVIE_SCORES,
    preparation.drop_incomplete: preparation_sql.DROP_INCOMPLETE,
    preparation.labelled_examples: preparation_sql.LABELLED_EXAMPLES,
    preparation.category_index: preparation_sql.CATEGORY_INDEX,
    preparation.encode_categories: preparation_sql.ENCODE_CATEGORIES,
    preparation.scale_features: preparation_sql.SCALE_FEATURES,
    preparation.sigma_bounds: preparation_sql.SIGMA_BOUNDS,
    preparation.flag_outliers: preparation_sql.FLAG_OUTLIERS,
    preparation.remove_outliers: preparation_sql.REMOVE_OUTLIERS,
    preparation.class_outliers: preparation_sql.CLASS_OUTLIERS,
    exploration.preview_ratings: exploration_sql.PREVIEW_RATINGS,
    exploration.class_distribution: exploration_sql.CLASS_DISTRIBUTION,
    exploration.feature_correlations: exploration_sql.FEATURE_CORRELATIONS,
    exploration.pair_histograms: exploration_sql.PAIR_HISTOGRAMS,
    exploration.cube_digits_job: exploration_sql.CUBE_DIGITS,
    clustering.assign_nearest: clustering_sql.ASSIGN_NEAREST,
    clustering.update_centroids: clustering_sql.UPDATE_CENTROIDS,
    clustering.lloyd_kmeans: clustering_sql.LLOYD_KMEANS,
    clustering.kmeans_cost_by_round: clustering_sql.KMEANS_COST_BY_ROUND,
    clustering.align_clusters: clustering_sql.ALIGN_CLUSTERS,
    clustering.cluster_confusion: clustering_sql.CLUSTER_CONFUSION,
    evaluation.classifier_metrics: evaluation_sql.CLASSIFIER_METRICS,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLD,
    evaluation.compare_models: evaluation_sql.COMPARE_MODELS,
    evaluation.blend_predictions: evaluation_sql.BLEND_PREDICTIONS,
    evaluation.blend_sweep: evaluation_sql.BLEND_SWEEP,
    streams.stream_ingest_ratings: streams_sql.DISTINCT_DELIVERED_RATINGS,
    streams.stream_movie_scores: streams_sql.SCORES_WITH_LAST_RATING,
    streams.stream_monthly_top_movies: streams_sql.MONTHLY_TOP_MOVIES,
    streams.stream_recommendations: recommendations_sql.HISTORY_PARTNERS,
    streams.stream_classifier_quality: evaluation_sql.CLASSIFIER_METRICS,
    streams.stream_cluster_drift: clustering_sql.CLUSTER_DRIFT,
}


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])


@pytest.mark.parametrize(
    "query",
    [
        recommendations.user_recommendations,
        recommendations.approx_frequent_pairs,
        recommendations.refresh_co_like_counts,
        recommendations.rating_delivery_job,
        rankings.ranked_titles,
        evaluation.roc_curve,
        streams.stream_monthly_top_movies,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql_without_broadcast_joins(
    spark, small_tables, as_if_large, query
):
    assert_matches_sql(query(spark, small_tables), small_tables, SQL_BY_QUERY[query])
