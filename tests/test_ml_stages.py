"""Tests that the single-pass models match the equivalent ``pyspark.ml`` pipelines."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator

from foldfit.columns import FEATURES, LABEL
from foldfit.jobs.saved_models import save_variant_models
from foldfit.operators.ml_stages import (
    build_pipeline,
    random_split_errors,
    with_train_flags,
)
from foldfit.operators.prepare import build_log_examples
from foldfit.operators.regression import fit_gaussian_glm
from foldfit.operators.summaries import collect_fold_moments
from foldfit.plans.recipes import VARIANTS, Recipe
from foldfit.plans.splits import holdouts, is_train
from foldfit.queries import holdout_jobs, validation
from tests import brute_force
from tests.compare import assert_rows_equal, new_work_folders, collect_rows

# Dropping these makes the features linearly independent, so all solvers share a unique solution.
_REDUNDANT_FEATURES = ("day_sun", "is_weekend", "topic_4")


@pytest.fixture(scope="module")
def examples(typical):
    independent_features = [
        name for name in FEATURES if name not in _REDUNDANT_FEATURES
    ]
    return build_log_examples(typical.frame("articles"), independent_features)


@pytest.mark.parametrize("variant", VARIANTS)
def test_rmse_and_coefficients_match_ml_pipeline(examples, variant):
    recipe = VARIANTS[variant]
    pipeline = build_pipeline(examples.features, LABEL, recipe).fit(
        examples.rows.where(is_train())
    )
    regression = pipeline.stages[-1]
    predictions_df = pipeline.transform(examples.rows.where(~is_train()))

    ((train_moments, test_moments),) = collect_fold_moments(
        examples.rows, examples.columns, holdouts([0])
    )
    model = recipe.fit(examples.features, train_moments)
    assert model.linear.rmse(train_moments) == pytest.approx(
        regression.summary.rootMeanSquaredError
    )
    evaluator = RegressionEvaluator(labelCol=LABEL)
    assert model.linear.rmse(test_moments) == pytest.approx(
        evaluator.evaluate(predictions_df)
    )
    assert model.intercept == pytest.approx(regression.intercept)
    # Compare absolute values because the pipeline's principal components have arbitrary signs.
    assert np.abs(model.coefficients) == pytest.approx(
        np.abs(regression.coefficients.toArray())
    )


def test_standard_errors_match_spark_glm(examples):
    train_examples = examples.where(is_train())
    pipeline = build_pipeline(examples.features, LABEL, family="gaussian").fit(
        train_examples.rows
    )
    summary = pipeline.stages[-1].summary
    terms = [*examples.features, "intercept"]
    expected = zip(terms, summary.coefficientStandardErrors, summary.tValues)
    assert_rows_equal(
        collect_rows(
            fit_gaussian_glm(train_examples).select("term", "std_error", "t_value")
        ),
        expected,
    )


def test_random_split_rmse_is_close_to_full_dataset_rmse(typical):
    full_rmse = brute_force.fit(typical.usable, components=3).rmse(typical.usable)
    train_rmses, test_rmses, times_ms, seeds = zip(
        *typical.run(validation.ml_stage_holdout)
    )
    assert (
        seeds == tuple(range(10)) and len(set(train_rmses)) == 10 and min(times_ms) >= 0
    )
    assert train_rmses == pytest.approx([full_rmse] * 10, rel=0.03)
    assert np.median(test_rmses) == pytest.approx(full_rmse, rel=0.05)


def test_recovers_log_linear_model_despite_invalid_and_duplicate_rows(spark):
    valid_rows = [
        (float(a), float(a % 7), 1.0, math.exp(2 + a / 100 - a % 7 / 10))
        for a in range(200)
    ]
    edge_case_rows = [
        (None, 1.0, 1.0, 5.0),
        (math.nan, 1.0, 1.0, 5.0),
        (1.0, 1.0, 1.0, -1.0),
        *[valid_rows[3]] * 100,
    ]
    input_df = spark.createDataFrame(
        valid_rows + edge_case_rows,
        "a double, b double, constant double, shares double",
    )
    examples = build_log_examples(input_df, ["a", "b", "constant"])
    for recipe in (VARIANTS["plain"], Recipe(components=2)):
        errors_df = random_split_errors(examples, recipe, seeds=[5, 6])
        actual = collect_rows(errors_df.select("seed", "train_rmse", "test_rmse"))
        assert_rows_equal(actual, [(5, 0, 0), (6, 0, 0)], absolute=1e-5)


@pytest.mark.parametrize("variant", VARIANTS)
def test_saved_pipeline_reproduces_reported_rmse(examples, tmp_path, variant):
    reported = random_split_errors(
        examples, VARIANTS[variant], [4], f"{tmp_path}/out"
    ).first()
    test_df = with_train_flags(examples.rows, [4]).where("not trains[0]")
    predictions_df = PipelineModel.load(f"{tmp_path}/out/seed-4").transform(test_df)
    rmse = RegressionEvaluator(labelCol=LABEL).evaluate(predictions_df)
    assert rmse == pytest.approx(reported.test_rmse)


def test_single_pass_saves_native_spark_pipeline_per_variant_and_seed(spark, odd):
    with new_work_folders(spark) as folders:
        result = odd.run(holdout_jobs.saved_variant_models)
    expected = [
        (
            variant,
            seed,
            len(train),
            len(test),
            *brute_force.holdout_errors(train, test, components),
        )
        for variant, components in (("def", None), ("std", None), ("pca", 3))
        for seed, train, test, _ in odd.holdouts
    ]
    assert_rows_equal([(*row[:2], *row[4:]) for row in result], expected)

    valid_examples = build_log_examples(odd.frame("articles"))
    model = odd.holdouts[2][-1]
    row_by_variant = {row[0]: row for row in result if row[1] == 2}
    expected_terms = [
        (model.intercept, model.coefficients),
        (model.level, model.effects),
    ]
    assert_rows_equal(
        [row_by_variant["def"][2:4], row_by_variant["std"][2:4]], expected_terms
    )
    for variant, row in row_by_variant.items():
        pipeline = PipelineModel.load(f"{folders[0]}/{variant}/seed-2")
        predictions_df = pipeline.transform(valid_examples.rows.where(~is_train(2)))
        assert RegressionEvaluator(labelCol=LABEL).evaluate(
            predictions_df
        ) == pytest.approx(row[-1])
    with pytest.raises(FileExistsError):
        save_variant_models(valid_examples, str(folders[0]))
