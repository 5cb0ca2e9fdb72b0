"""Compute training and test errors under different validation strategies.

Squared errors are derived from a fold's moments, so each operator scans the examples once,
regardless of how many models it fits and evaluates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from foldfit.operators.prepare import Examples
from foldfit.operators.summaries import (
    compute_fold_moments,
    compute_moments,
    roll_up_moments,
    solve_each,
    with_preceding_moments,
)
from foldfit.plans.splits import Splits
from foldfit.solvers.linear import LinearModel, holdout_errors, least_squares

# A model with about 50 features is unreliable when trained on fewer rows than this.
MIN_TRAINING_ROWS = 100

ERRORS_SCHEMA = "n_train bigint, n_test bigint, train_rmse double, test_rmse double"


def compute_fold_errors(
    folds_df: DataFrame, min_train: int = 1, min_test: int = 0
) -> DataFrame:
    """Replace the ``train`` and ``test`` moments with each fold's row count and least-squares RMSE.

    Both errors are null if either fold has fewer rows than its minimum.
    """

    def evaluate(train, test):
        has_enough_rows = train.n >= min_train and test.n >= min_test
        yield (
            train.n,
            test.n,
            *(holdout_errors(train, test) if has_enough_rows else (None, None)),
        )

    return solve_each(folds_df, evaluate, ERRORS_SCHEMA)


def compute_split_errors(
    examples: Examples, splits: Splits, min_train: int = 1
) -> DataFrame:
    """Compute the training and test row counts and RMSE for each split."""
    return compute_fold_errors(
        compute_fold_moments(examples.rows, examples.columns, splits), min_train
    )


def compute_split_and_full_errors(examples: Examples, splits: Splits) -> DataFrame:
    """Like ``compute_split_errors``, plus the in-sample ``full_rmse`` of a fit on all ``n`` rows."""

    def evaluate(train, test):
        combined = train + test
        full_rmse = least_squares(combined).rmse(combined)
        yield (combined.n, train.n, test.n, *holdout_errors(train, test), full_rmse)

    folds_df = compute_fold_moments(examples.rows, examples.columns, splits)
    return solve_each(
        folds_df, evaluate, f"n bigint, {ERRORS_SCHEMA}, full_rmse double"
    )


def backtest(
    examples: Examples, period: Column, min_train: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Test each ``period`` with a model trained on all earlier ones, excluding null periods."""
    df = examples.rows.withColumn("period", period).where(col("period").isNotNull())
    periods_df = with_preceding_moments(
        compute_moments(df, examples.columns, by="period"), "period"
    )
    folds_df = periods_df.withColumnsRenamed({"earlier": "train", "moments": "test"})
    return compute_fold_errors(folds_df, min_train)


def evaluate_group_models(
    examples: Examples, splits: Splits, by: str, min_train: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Compute the test RMSE of the per-group and global models for each split and group.

    ``group_rmse`` is null for a group with fewer than ``min_train`` training rows.
    """
    group_folds_df = compute_fold_moments(examples.rows, examples.columns, splits, by)

    def fit_global_model(train, test):
        model = least_squares(train)
        yield model.coefficients, model.intercept

    def compare_models(train, test, coefficients, intercept):
        group_rmse = least_squares(train).rmse(test) if train.n >= min_train else None
        global_rmse = (
            None
            if intercept is None
            else LinearModel(coefficients, intercept).rmse(test)
        )
        yield train.n, test.n, group_rmse, global_rmse

    # One model per split, so the result is small enough to broadcast.
    global_models_df = solve_each(
        roll_up_moments(group_folds_df, by),
        fit_global_model,
        "coefficients array<double>, intercept double",
    )
    return solve_each(
        group_folds_df.join(broadcast(global_models_df), splits.name),
        compare_models,
        "n_train bigint, n_test bigint, group_rmse double, global_rmse double",
        keep=[by, splits.name],
    )
