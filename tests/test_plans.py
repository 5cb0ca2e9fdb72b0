"""Scalability tests for the operators: scan counts, column pruning and shuffle sizes."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, expr, lit, size

from foldfit.columns import FEATURES, LABEL, UNUSED_MEASURES
from foldfit.functions.dates import utc_month
from foldfit.jobs import exploration as exploration_job
from foldfit.jobs.forecast import train
from foldfit.jobs.model_table import prepare_vector_table
from foldfit.operators import errors, influence, regression, selection, validation
from foldfit.operators.correlation import compute_label_correlations
from foldfit.operators.covariance import covariance_matrix
from foldfit.operators.csv_lines import (
    infer_schemas,
    is_loaded,
    parse_lines,
    select_typed_columns,
)
from foldfit.operators.describe import describe, describe_target
from foldfit.operators.prepare import build_log_examples
from foldfit.operators.scoring import with_prediction
from foldfit.operators.summaries import compute_partial_fold_moments
from foldfit.plans.splits import holdouts
from foldfit.queries import exploration, features, models
from foldfit.streaming.runner import StreamOptions
from foldfit.streaming.scores import start_scoring
from tests import made_up
from tests.compare import explain_plan

SCAN_COUNT_CASES = {
    "coefficients": (1, lambda examples: regression.coefficients(examples, holdouts())),
    "ablation": (
        1,
        lambda examples: selection.run_feature_ablation(examples, holdouts()),
    ),
    "site models": (
        1,
        lambda examples: validation.evaluate_group_models(
            examples, holdouts([0]), "site_id"
        ),
    ),
    "backtest": (
        1,
        lambda examples: validation.backtest(examples, utc_month("published_at")),
    ),
    "covariances": (1, lambda examples: covariance_matrix(examples.rows, FEATURES)),
    "site profile": (
        1,
        lambda examples: describe_target(examples.rows, "shares", "site_id"),
    ),
    "quartiles": (2, lambda examples: describe(examples.rows, FEATURES)),
    "correlations": (
        2,
        lambda examples: compute_label_correlations(examples.rows, FEATURES[:3], LABEL),
    ),
    "metrics": (2, lambda examples: errors.compute_fold_metrics(examples, holdouts())),
    "leave one out": (2, influence.leave_one_out),
}


def _with_read_counter(df):
    """Return an instrumented DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@pytest.mark.parametrize("operator", SCAN_COUNT_CASES)
def test_number_of_scans(odd, monkeypatch, operator):
    monkeypatch.setattr("foldfit.operators.ranks._WINDOW_ROWS", 0)
    expected_scans, run_operator = SCAN_COUNT_CASES[operator]
    articles, rows_read = _with_read_counter(odd.frame("articles"))
    run_operator(build_log_examples(articles)).collect()
    assert rows_read.value == expected_scans * odd.frame("articles").count()


def test_vectors_are_assembled_and_counted_in_one_scan(odd, tmp_path):
    articles, rows_read = _with_read_counter(odd.frame("articles"))
    prepare_vector_table(articles, f"{tmp_path}/out").collect()
    assert rows_read.value == odd.frame("articles").count()


def test_exploration_scans_typed_table_twice(spark, tmp_path, monkeypatch):
    original_explore = exploration_job._explore
    read_counters = []

    def explore_with_counter(df, *args):
        instrumented_df, rows_read = _with_read_counter(df)
        read_counters.append(rows_read)
        return original_explore(instrumented_df, *args)

    monkeypatch.setattr(exploration_job, "_explore", explore_with_counter)
    files = made_up.write_csv_files(tmp_path / "in", "shares")
    report = exploration_job.explore_files(spark, files, f"{tmp_path}/out")
    assert read_counters[0].value == 2 * report["rows"]


def test_min_abs_covariance_uses_single_native_aggregation(spark, odd_folder):
    plan = explain_plan(exploration.min_abs_covariance(spark, odd_folder))
    assert (
        "MapInArrow" not in plan
        and "Window" not in plan
        and plan.count(") Exchange") == 1
    )


def _get_scan_detail(df, prefix):
    (line,) = (
        line for line in explain_plan(df).splitlines() if line.startswith(prefix)
    )
    return line


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_folder):
    coefficients_df = models.ols_coefficients(spark, odd_folder)
    assert "GreaterThan(shares,0)" in _get_scan_detail(coefficients_df, "PushedFilters")
    read_schema = _get_scan_detail(coefficients_df, "ReadSchema")
    assert not [
        name
        for name in (*UNUSED_MEASURES, "site_id", "loaded_at")
        if name in read_schema
    ]
    split_df = features.holdout_split_rows(spark, odd_folder)
    assert _get_scan_detail(split_df, "ReadSchema").endswith(
        "<article_id:bigint,url:string>"
    )


def test_each_csv_line_is_parsed_once(odd):
    lines = odd.frame("labelled_csv_lines")
    assert (
        explain_plan(
            select_typed_columns(parse_lines(lines).where(is_loaded()), LABEL)
        ).count("from_json")
        == 1
    )
    # Once for the headers and once for the data lines.
    assert explain_plan(infer_schemas(lines)).count("split(") == 2


def test_partial_moments_of_small_groups_do_not_exceed_input_size(odd):
    examples = build_log_examples(
        odd.frame("articles").withColumn("team", expr("article_id div 3"))
    )
    partials = compute_partial_fold_moments(
        examples.rows, examples.columns, holdouts([0]), "team"
    )
    n_values = partials.agg(
        F.sum(size("train.scatter") + size("test.scatter"))
    ).first()[0]
    assert n_values <= len(odd.usable) * len(examples.columns)


def test_deliveries_are_deduplicated_before_shuffle(spark, odd, tmp_path):
    model_path = f"{tmp_path}/model.json"
    input_dir = f"{tmp_path}/in"
    train(odd.frame("articles"), model_path)
    duplicates = explode(array_repeat(lit(0), 20_000))
    odd.frame("incoming_articles").limit(1).withColumn(
        "copy", duplicates
    ).write.parquet(input_dir)
    query = start_scoring(
        spark,
        input_dir,
        model_path,
        f"{tmp_path}/out",
        StreamOptions(state_partitions=2),
    )
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (
        state.numRowsTotal == 1 and state.customMetrics["numDroppedDuplicateRows"] < 100
    )


def test_fits_and_scores_hundreds_of_features(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(600, 400))).add_prefix("x")
    feature_names = list(pdf)
    weights = rng.normal(size=400) / 20
    pdf["shares"] = np.exp(pdf.to_numpy() @ weights + 3)
    examples = build_log_examples(spark.createDataFrame(pdf), feature_names)
    model = regression.fit(examples)
    assert model.coefficients == pytest.approx(weights)
    max_abs_error = F.max(F.abs(col("prediction") - col(LABEL)))
    assert with_prediction(examples.rows, model).agg(max_abs_error).first()[0] < 1e-9
