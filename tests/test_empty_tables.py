"""Tests for empty input: counts are 0, statistics are null, and jobs that need a model raise."""

import pyarrow.parquet as pq
import pytest

from foldfit.queries import (
    csv_input,
    exploration,
    features,
    models,
    streams,
    upkeep,
    validation,
)
from tests.compare import TABLE_NAMES, Tables

EXPECTED_ROW_COUNTS = {
    exploration.table_shape: 1,
    exploration.describe_columns: 60,
    exploration.approx_describe: 60,
    exploration.column_quality_profile: 60,
    exploration.covariance_matrix: 3600,
    exploration.min_abs_covariance: 0,
    exploration.label_correlations: 59,
    exploration.site_share_profile: 0,
    csv_input.exploration_job: 60,
    csv_input.log_label_export: 0,
    csv_input.csv_load_with_quarantine: 0,
    features.scaler_statistics: 550,
    features.standardize_features: 0,
    models.ols_coefficients: 560,
    validation.leave_one_out_error: 1,
    validation.learning_curve: 8,
    validation.approx_error_quantiles: 10,
    validation.kfold_cross_validation: 0,
    validation.site_holdout_models: 0,
    upkeep.incoming_feature_drift: 55,
    upkeep.incremental_refit: 0,
    streams.stream_holdout_errors: 10,
}


@pytest.fixture(scope="module")
def empty(spark, odd_folder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLE_NAMES:
        empty_table = pq.read_table(f"{odd_folder}/{name}.parquet").slice(0, 0)
        pq.write_table(empty_table, folder / f"{name}.parquet")
    return Tables(spark, str(folder))


@pytest.mark.parametrize("query", EXPECTED_ROW_COUNTS, ids=lambda query: query.__name__)
def test_counts_are_zero_and_statistics_null(empty, query):
    result_df = query(empty.spark, empty.folder)
    rows = result_df.collect()
    assert len(rows) == EXPECTED_ROW_COUNTS[query]
    for name, data_type in result_df.dtypes:
        if data_type in ("bigint", "double"):
            assert {row[name] for row in rows} <= {
                0 if data_type == "bigint" else None
            }, name


@pytest.mark.parametrize(
    "query", [validation.holdout_predictions, models.gamma_glm_coefficients]
)
def test_model_fit_raises_on_empty_input(empty, query):
    with pytest.raises(ValueError, match="no usable rows"):
        empty.run(query)
