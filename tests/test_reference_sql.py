"""Batch jobs equal their reference SQL, on the sample tables and on the odd-rows tables."""

import os

import pytest

from tastekit.plans import books, examples, messages, movies, points, purchases, survey
from sqlcheck import assert_same

CASES = [
    ("load_purchases", purchases.purchase_rows, purchases.VALID_PURCHASES_SQL),
    ("product_counts", purchases.product_counts, purchases.PRODUCT_COUNTS_SQL),
    ("top_products", purchases.top_products, purchases.TOP_PRODUCT_SQL),
    ("purchase_statistics", purchases.purchase_statistics, purchases.PURCHASE_STATISTICS_SQL),
    ("purchase_statistics_star", purchases.purchase_statistics_star, purchases.STAR_PURCHASE_STATISTICS_SQL),
    ("customer_purchase_statistics", purchases.customer_purchase_statistics, purchases.CUSTOMER_STATISTICS_SQL),
    ("products_bought_together", purchases.products_bought_together, purchases.BASKET_RULES_SQL),
    ("load_movie_ratings", movies.movie_ratings, movies.MOVIE_RATINGS_SQL),
    ("invalid_movie_rating_lines", movies.invalid_movie_rating_lines, movies.INVALID_MOVIE_LINES_SQL),
    ("movie_load_audit", movies.movie_load_audit_job, movies.MOVIE_LOAD_AUDIT_SQL),
    ("merge_movie_ratings", movies.merge_movie_ratings, movies.CURRENT_MOVIE_RATINGS_SQL),
    ("movie_rating_histogram", movies.movie_rating_histogram, movies.SCORE_HISTOGRAM_SQL),
    ("fixed_predictor_metrics", movies.fixed_predictor_metrics, movies.PREDICTOR_METRICS_SQL),
    ("match_predictions", movies.match_predictions, movies.MATCHED_PREDICTIONS_SQL),
    ("similar_movies", movies.similar_movies, movies.SIMILAR_MOVIES_SQL),
    ("pick_ids", movies.pick_ids, movies.SMALLEST_IDS_SQL),
    ("validate_answers", survey.validate_answers, survey.VALIDATED_ANSWERS_SQL),
    ("answer_counts", survey.answer_counts, survey.ANSWER_COUNTS_SQL),
    ("personal_ratings", survey.personal_ratings, survey.PERSONAL_RATINGS_SQL),
    ("clean_book_ratings", books.clean_book_ratings, books.CLEAN_BOOK_RATINGS_SQL),
    ("load_book_catalog", books.load_book_catalog, books.BOOK_CATALOG_SQL),
    ("catalog_duplicate_isbns", books.catalog_duplicate_isbns, books.CATALOG_DUPLICATES_SQL),
    ("load_shortlist", books.load_shortlist, books.SHORTLIST_SQL),
    ("rating_profile", books.rating_profile, books.RATING_PROFILE_SQL),
    ("top_rated_per_reader", books.top_rated_per_reader, books.TOP_RATED_PER_READER_SQL),
    ("ratings_without_catalog", books.ratings_without_catalog_job, books.RATINGS_WITHOUT_CATALOG_SQL),
    ("rating_buckets", books.rating_buckets, books.RATING_BUCKETS_SQL),
    ("titled_top_scored", books.titled_top_scored, books.TITLED_TOP_SQL),
    ("unify_book_isbns", books.unify_book_isbns, books.UNIFIED_ISBNS_SQL),
    ("mean_baseline", books.mean_baseline, books.MEAN_BASELINE_SQL),
    ("split_sizes", books.split_sizes, books.SPLIT_SIZES_SQL),
    ("cold_start_coverage", books.cold_start_coverage, books.COLD_START_COVERAGE_SQL),
    ("unrated_candidates", books.unrated_candidates_job, books.UNRATED_CANDIDATES_SQL),
    ("load_points", points.load_points, points.POINTS_SQL),
    ("point_vectors", points.point_vectors, points.POINT_VECTORS_SQL),
    ("assign_clusters", points.assign_clusters, points.ASSIGNED_POINTS_SQL),
    ("cluster_quality", points.cluster_quality, points.CLUSTER_QUALITY_SQL),
    ("load_messages", messages.load_messages, messages.LABELLED_MESSAGES_SQL),
    ("tokenize_messages", messages.tokenize_messages, messages.MESSAGE_TERMS_SQL),
    ("labeled_examples", examples.labeled_examples, examples.USABLE_EXAMPLES_SQL),
]


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, sample, name, job, sql):
    data_dir = os.path.join(data_root, sample)
    assert_same(job(spark, data_dir), data_dir, sql) >= 0
