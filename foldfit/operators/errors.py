"""Error metrics that require row-level predictions: one scan to fit, a second to predict."""

from dataclasses import replace

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    percentile,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from foldfit.functions.aggregates import (
    root_mean_square,
    has_multiple_values,
    weighted_mean,
)
from foldfit.operators.blocks import map_blocks
from foldfit.operators.prepare import Examples
from foldfit.operators.ranks import count_values, with_ranks
from foldfit.operators.scoring import predict_splits
from foldfit.operators.summaries import collect_fold_moments
from foldfit.plans.splits import Splits
from foldfit.solvers.linear import LinearModel, least_squares
from foldfit.sources.tables import create_small_dataframe
from foldfit.sources.folders import scratch_tables
from foldfit.sources.tables import materialize_locally

ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def _error(prediction_col: str = "prediction"):
    return col(prediction_col) - col("label")


def _predict_test_folds(examples: Examples, splits: Splits, *keep: str) -> DataFrame:
    folds = collect_fold_moments(examples.rows, examples.columns, splits)
    models = [least_squares(train) for train, _ in folds]
    return predict_splits(examples, splits, {"prediction": models}, keep)


def compute_fold_metrics(examples: Examples, splits: Splits) -> DataFrame:
    """Compute ``n``, ``rmse``, ``mae``, ``r2`` and ``baseline_rmse`` per split and ``fold``. The
    baseline always predicts the mean training label."""
    train_moments = [
        train
        for train, _ in collect_fold_moments(examples.rows, examples.columns, splits)
    ]
    models = {
        "prediction": list(map(least_squares, train_moments)),
        "baseline": list(map(LinearModel.constant, train_moments)),
    }
    unexplained_ratio = try_divide(avg(_error() * _error()), var_pop("label"))
    return (
        predict_splits(examples, splits, models, with_training=True)
        .groupBy(splits.name, "is_train")
        .agg(
            count("*").alias("n"),
            root_mean_square(_error()).alias("rmse"),
            avg(F.abs(_error())).alias("mae"),
            when(has_multiple_values("label"), 1 - unexplained_ratio).alias("r2"),
            root_mean_square(_error("baseline")).alias("baseline_rmse"),
        )
        .withColumn("is_train", when(col("is_train"), "train").otherwise("test"))
        .withColumnRenamed("is_train", "fold")
    )


def compute_group_errors(
    examples: Examples, splits: Splits, group_col: str
) -> DataFrame:
    """Compute ``n_tests``, ``bias`` and ``rmse`` per group over the test rows of all splits."""
    return (
        _predict_test_folds(examples, splits, group_col)
        .groupBy(group_col)
        .agg(
            count("*").alias("n_tests"),
            avg(_error()).alias("bias"),
            root_mean_square(_error()).alias("rmse"),
        )
    )


def compute_error_quantiles(examples: Examples, splits: Splits) -> DataFrame:
    """Compute ``n_test`` and approximate quantiles of the absolute test error per split."""
    levels = list(ERROR_QUANTILES.values())
    quantiles_df = (
        _predict_test_folds(examples, splits)
        .groupBy(splits.name)
        .agg(
            count("*").alias("n_test"),
            percentile_approx(F.abs(_error()), levels, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    all_splits_df = create_small_dataframe(
        quantiles_df.sparkSession, zip(splits.ids), f"{splits.name} int"
    )
    return all_splits_df.join(quantiles_df, splits.name, "left").select(
        splits.name,
        coalesce("n_test", lit(0)).alias("n_test"),
        *(col("quantiles")[i].alias(name) for i, name in enumerate(ERROR_QUANTILES)),
    )


def compare_label_transforms(
    examples: Examples, splits: Splits, target: str
) -> DataFrame:
    """Compare per-split test errors of models fit on the target ('raw') and its logarithm ('log').

    The examples' label must be the log target. Both models are evaluated on the original scale.
    """
    feature_indices = range(len(examples.features))
    folds = collect_fold_moments(examples.rows, [*examples.columns, target], splits)
    models = {
        transform: [
            least_squares(train.select([*feature_indices, label_index]))
            for train, _ in folds
        ]
        for transform, label_index in (("raw", -1), ("log", -2))
    }
    predictions_df = predict_splits(replace(examples, label=target), splits, models)
    metric_structs = [
        struct(
            lit(transform).alias("label_form"),
            root_mean_square(_error(transform)).alias("test_rmse"),
            avg(F.abs(_error(transform))).alias("test_mae"),
        )
        for transform in models
    ]
    return (
        predictions_df.withColumn("log", exp("log"))
        .groupBy(splits.name)
        .agg(array(metric_structs).alias("forms"))
        .select(splits.name, inline("forms"))
    )


def compute_calibration(predictions_df: DataFrame, key: str, bins: int) -> DataFrame:
    """Group rows into equal-frequency bins by ascending ``prediction``, breaking ties by key.

    Return ``n``, ``mean_prediction``, ``mean_label`` and ``rmse`` per 1-based ``bin``. Duplicate
    rows are ranked together and then distributed across the bins they span.
    """
    sort_cols = ["prediction", key, "label"]
    with scratch_tables(predictions_df.sparkSession) as store:
        ranked_df = with_ranks(
            count_values(predictions_df, *sort_cols), [], sort_cols, store=store
        )
        return materialize_locally(_errors_by_bin(ranked_df, bins))


def _errors_by_bin(ranked_df: DataFrame, bins: int) -> DataFrame:
    spanned_bins = expr(
        f"sequence(before * {bins} div total, (before + n - 1) * {bins} div total)"
    )
    bin_start = expr(f"(bin * total + {bins - 1}) div {bins}")
    bin_end = expr(f"((bin + 1) * total + {bins - 1}) div {bins}")
    overlap = least(col("before") + col("n"), bin_end) - greatest("before", bin_start)
    weight = col("inside")
    return (
        ranked_df.withColumn("bin", explode(spanned_bins))
        .withColumn("inside", overlap)
        .where(weight > 0)
        .groupBy((col("bin") + 1).cast("int").alias("bin"))
        .agg(
            F.sum(weight).alias("n"),
            weighted_mean(col("prediction"), weight).alias("mean_prediction"),
            weighted_mean(col("label"), weight).alias("mean_label"),
            sqrt(weighted_mean(_error() * _error(), weight)).alias("rmse"),
        )
    )


def bootstrap_rmse(
    predictions_df: DataFrame,
    confidence_level: float = 0.9,
    n_resamples: int = 400,
    seed: int = 0,
) -> DataFrame:
    """Return one row: ``n_test``, ``test_rmse`` and confidence bounds ``rmse_low``, ``rmse_high``.

    Uses the Poisson bootstrap: each row appears in a resample a Poisson(1) number of times, so each
    task samples its own rows and emits only a count and a sum per resample.
    """

    def resample_partition(blocks):
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        counts = np.zeros(n_resamples + 1, dtype=np.int64)
        sums = np.zeros(n_resamples + 1)
        for block, _ in blocks:
            # Sort so that sampling does not depend on row order within the block.
            squared_errors = np.sort((block[:, 0] - block[:, 1]) ** 2)
            sizes = rng.poisson(len(squared_errors), n_resamples)
            counts += [len(squared_errors), *sizes]
            sums += [
                squared_errors.sum(),
                *(rng.choice(squared_errors, size).sum() for size in sizes),
            ]
        yield np.arange(n_resamples + 1), counts, sums

    # Resample 0 is the original sample.
    schema = "resample int, n bigint, squares double"
    rmse = col("rmse")
    is_original = col("resample") == 0
    tail_probability = (1 - confidence_level) / 2
    return (
        map_blocks(predictions_df, ["prediction", "label"], resample_partition, schema)
        .groupBy("resample")
        .agg(F.sum("n").alias("n"), F.sum("squares").alias("squares"))
        .withColumn("rmse", sqrt(try_divide("squares", "n")))
        .agg(
            coalesce(F.max(when(is_original, col("n"))), lit(0)).alias("n_test"),
            F.max(when(is_original, rmse)).alias("test_rmse"),
            percentile(when(~is_original, rmse), tail_probability).alias("rmse_low"),
            percentile(when(~is_original, rmse), 1 - tail_probability).alias(
                "rmse_high"
            ),
        )
    )
