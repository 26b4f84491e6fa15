"""Registry of the DuckDB SQL that states query results (used by tests)."""

from __future__ import annotations

from ferrule.plans import evergreen_sql, headlines_sql, rental_sql


def oracle_queries() -> dict[str, str]:
    return {
        "news_preview": headlines_sql.NEWS_PREVIEW_SQL,
        "news_line_fields": headlines_sql.NEWS_LINE_FIELDS_SQL,
        "news_title_tokens": headlines_sql.NEWS_TITLE_TOKENS_SQL,
        "title_dash_trim": headlines_sql.TITLE_DASH_TRIM_SQL,
        "news_train_test_split": headlines_sql.NEWS_TRAIN_TEST_SPLIT_SQL,
        "news_term_counts": headlines_sql.NEWS_TERM_COUNTS_SQL,
        "news_idf_weights": headlines_sql.NEWS_IDF_WEIGHTS_SQL,
        "news_tfidf_vectors": headlines_sql.NEWS_TFIDF_VECTORS_SQL,
        "news_bayes_model": headlines_sql.NEWS_BAYES_MODEL_SQL,
        "news_bayes_class_scores": headlines_sql.NEWS_BAYES_CLASS_SCORES_SQL,
        "news_bayes_predictions": headlines_sql.NEWS_BAYES_PREDICTIONS_SQL,
        "news_class_match_counts": headlines_sql.NEWS_CLASS_MATCH_COUNTS_SQL,
        "news_bayes_job": headlines_sql.NEWS_BAYES_JOB_SQL,
        "news_smoothing_sweep": headlines_sql.NEWS_SMOOTHING_SWEEP_SQL,
        "headline_classification": headlines_sql.HEADLINE_CLASSIFICATION_SQL,
        "headline_scoring_stream": headlines_sql.HEADLINE_SCORING_STREAM_SQL,
        "news_ingest_stream": headlines_sql.NEWS_INGEST_STREAM_SQL,
        "page_preview": evergreen_sql.PAGE_PREVIEW_SQL,
        "page_line_validation": evergreen_sql.PAGE_LINE_VALIDATION_SQL,
        "page_fields": evergreen_sql.PAGE_FIELDS_SQL,
        "page_labeled_points": evergreen_sql.PAGE_LABELED_POINTS_SQL,
        "page_feature_stats": evergreen_sql.PAGE_FEATURE_STATS_SQL,
        "page_scaler_model": evergreen_sql.PAGE_SCALER_MODEL_SQL,
        "page_scaled_points": evergreen_sql.PAGE_SCALED_POINTS_SQL,
        "page_train_test_split": evergreen_sql.PAGE_TRAIN_TEST_SPLIT_SQL,
        "page_logistic_weights": evergreen_sql.PAGE_LOGISTIC_WEIGHTS_SQL,
        "page_svm_weights": evergreen_sql.PAGE_SVM_WEIGHTS_SQL,
        "page_binary_predictions": evergreen_sql.PAGE_BINARY_PREDICTIONS_SQL,
        "evergreen_logistic_job": evergreen_sql.EVERGREEN_LOGISTIC_JOB_SQL,
        "evergreen_svm_job": evergreen_sql.EVERGREEN_SVM_JOB_SQL,
        "evergreen_scaling_comparison": evergreen_sql.EVERGREEN_SCALING_COMPARISON_SQL,
        "evergreen_iteration_sweep": evergreen_sql.EVERGREEN_ITERATION_SWEEP_SQL,
        "evergreen_step_sweep": evergreen_sql.EVERGREEN_STEP_SWEEP_SQL,
        "evergreen_job": evergreen_sql.EVERGREEN_JOB_SQL,
        "rental_valid_rows": rental_sql.RENTAL_VALID_ROWS_SQL,
        "rental_preview": rental_sql.RENTAL_PREVIEW_SQL,
        "rental_category_dictionary": rental_sql.RENTAL_CATEGORY_DICTIONARY_SQL,
        "rental_category_offsets": rental_sql.RENTAL_CATEGORY_OFFSETS_SQL,
        "rental_one_hot_vectors": rental_sql.RENTAL_ONE_HOT_VECTORS_SQL,
        "rental_ordinal_vectors": rental_sql.RENTAL_ORDINAL_VECTORS_SQL,
        "rental_train_test_split": rental_sql.RENTAL_TRAIN_TEST_SPLIT_SQL,
        "rental_linear_weights": rental_sql.RENTAL_LINEAR_WEIGHTS_SQL,
        "rental_linear_predictions": rental_sql.RENTAL_LINEAR_PREDICTIONS_SQL,
        "rental_model_roundtrip": rental_sql.RENTAL_MODEL_ROUNDTRIP_SQL,
        "rental_linear_job": rental_sql.RENTAL_LINEAR_JOB_SQL,
        "rental_record_scoring": rental_sql.RENTAL_RECORD_SCORING_SQL,
        "rental_record_scoring_stream": rental_sql.RENTAL_RECORD_SCORING_STREAM_SQL,
    }
