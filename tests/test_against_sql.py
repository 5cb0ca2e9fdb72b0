"""Test query results against equivalent SQL run in DuckDB."""

import pytest

from foldfit.queries import csv_input, exploration, features, streams, upkeep

SQL_BY_QUERY = {
    exploration.table_shape: exploration.TABLE_SHAPE_SQL,
    exploration.first_articles: exploration.FIRST_ARTICLES_SQL,
    exploration.describe_columns: exploration.COLUMN_DESCRIPTION_SQL,
    exploration.column_quality_profile: exploration.COLUMN_QUALITY_SQL,
    exploration.covariance_matrix: exploration.COVARIANCE_MATRIX_SQL,
    exploration.min_abs_covariance: exploration.WEAKEST_COVARIANCE_SQL,
    exploration.label_correlations: exploration.LABEL_CORRELATIONS_SQL,
    exploration.site_share_profile: exploration.SITE_SHARE_PROFILE_SQL,
    csv_input.csv_header_check: csv_input.HEADER_FINDINGS_SQL,
    csv_input.csv_inferred_schema: csv_input.INFERRED_TYPES_SQL,
    csv_input.csv_load_with_quarantine: csv_input.LINE_STATUS_COUNTS_SQL,
    csv_input.log_label_export: csv_input.EXPORTED_LABELS_SQL,
    csv_input.exploration_job: csv_input.RAW_COLUMN_STATISTICS_SQL,
    features.model_table_prepare: features.MODEL_TABLE_SQL,
    features.assemble_features: features.FEATURE_VECTORS_SQL,
    features.holdout_split_rows: features.FOLD_MEMBERSHIP_SQL,
    features.scaler_statistics: features.TRAINING_STATISTICS_SQL,
    features.standardize_features: features.STANDARDIZED_VECTORS_SQL,
    upkeep.incoming_feature_drift: upkeep.FEATURE_DRIFT_SQL,
    upkeep.merge_share_readings: upkeep.CURRENT_LABELS_SQL,
    streams.stream_csv_ingest: streams.INGESTED_FILES_SQL,
    streams.stream_monthly_describe: streams.MONTHLY_STATISTICS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(tables, query):
    tables.check_sql(query, SQL_BY_QUERY[query])
