"""Influence diagnostics: the effect of individual rows on a model and its errors.

Rows with the same key are assumed to be duplicates. Rankings first take the top k of each block,
which together must include the global top k, so only a small fraction of the table is shuffled.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, row_number, try_divide, when

from foldfit.functions.aggregates import root_mean_square
from foldfit.functions.numeric import quoted
from foldfit.operators.blocks import map_blocks
from foldfit.operators.prepare import Examples
from foldfit.operators.summaries import collect_fold_moments, collect_total_moments
from foldfit.plans.splits import TEST, Splits
from foldfit.solvers.linear import least_squares, predict_each, whitening_matrix
from foldfit.solvers.moments import Moments

# Above this leverage a row determines a coefficient by itself, so the other rows cannot predict it.
MAX_LEVERAGE = 1 - 1e-9


def _make_residual_leverage_fn(moments: Moments) -> Callable:
    """Return a function that computes a training block's residuals and hat-matrix diagonal."""
    model = least_squares(moments)
    basis = whitening_matrix(moments.without_label())

    def compute_diagnostics(block):
        deviations = block - moments.mean
        scores = deviations[:, :-1] @ basis
        leverage = 1 / moments.n + np.einsum("ij,ij->i", scores, scores) / max(
            moments.n - 1, 1
        )
        return block[:, -1] - predict_each([model], block[:, :-1])[:, 0], leverage

    return compute_diagnostics


def _top_distinct_keys(
    keys: np.ndarray, scores: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index and row count of each of the ``count`` highest-scoring keys."""
    _, first_indices, key_counts = np.unique(
        keys, return_index=True, return_counts=True
    )
    top_k = np.argsort(-scores[first_indices], kind="stable")[:count]
    return first_indices[top_k], key_counts[top_k]


def _key_field_ddl(examples: Examples, key: str) -> str:
    return f"{quoted(key)} {dict(examples.rows.dtypes)[key]}"


def leave_one_out(examples: Examples) -> DataFrame:
    """Return a single row of leave-one-out cross-validation metrics.

    A row's leave-one-out error is ``residual / (1 - leverage)``, so no refitting is needed.
    """
    compute_diagnostics = _make_residual_leverage_fn(
        collect_total_moments(examples.rows, examples.columns)
    )
    diagnostics_df = map_blocks(
        examples.rows,
        examples.columns,
        lambda blocks: (compute_diagnostics(block) for block, _ in blocks),
        "residual double, leverage double",
    )
    residual = col("residual")
    leverage = col("leverage")
    loo_error = when(leverage <= MAX_LEVERAGE, residual / (1 - leverage))
    return diagnostics_df.agg(
        F.count("*").alias("n"),
        F.count(loo_error).alias("n_scored"),
        root_mean_square(residual).alias("train_rmse"),
        root_mean_square(loo_error).alias("loo_rmse"),
        avg(F.abs(loo_error)).alias("loo_mae"),
    )


def find_most_influential(examples: Examples, key: str, count: int) -> DataFrame:
    """Return the top keys by ``cooks_distance``, with their ``residual`` and ``leverage``."""
    moments = collect_total_moments(examples.rows, examples.columns)
    compute_diagnostics = _make_residual_leverage_fn(moments)
    rank = whitening_matrix(moments.without_label()).shape[1] + 1
    variance = least_squares(moments).squared_error(moments) / max(moments.n - rank, 1)

    def select_candidates(blocks):
        for block, batch in blocks:
            residual, leverage = compute_diagnostics(block)
            eligible = np.flatnonzero(leverage <= MAX_LEVERAGE)
            keys = batch[key].take(eligible)
            residual = residual[eligible]
            leverage = leverage[eligible]
            influence = (residual / (1 - leverage)) ** 2 * leverage
            top_k, _ = _top_distinct_keys(
                keys.to_numpy(zero_copy_only=False), influence, count
            )
            yield keys.take(top_k), residual[top_k], leverage[top_k], influence[top_k]

    schema = f"{_key_field_ddl(examples, key)}, residual double, leverage double, shift double"
    return (
        map_blocks(examples.rows, examples.columns, select_candidates, schema, [key])
        .groupBy(key)
        .agg(
            F.max("residual").alias("residual"),
            F.max("leverage").alias("leverage"),
            try_divide(F.max("shift"), lit(rank * variance)).alias("cooks_distance"),
        )
        .orderBy(desc("cooks_distance"), key)
        .limit(count)
    )


def find_worst_test_errors(
    examples: Examples, splits: Splits, key: str, count: int
) -> DataFrame:
    """Return each split's top test keys by absolute ``residual``, with their ``error_rank``.

    ``error_share`` is the key's fraction of the split's squared test error, including duplicates.
    """
    folds = collect_fold_moments(examples.rows, examples.columns, splits)
    models = [least_squares(train) for train, _ in folds]
    test_sses = [model.squared_error(test) for model, (_, test) in zip(models, folds)]
    split_ids, assign_roles = splits.ids, splits.roles

    def select_candidates(blocks):
        for block, batch in blocks:
            keys = batch[key].to_numpy(zero_copy_only=False)
            residuals = block[:, -1:] - predict_each(models, block[:, :-1])
            test_masks = assign_roles(batch["draws"]) == TEST
            for split_id, sse, residual, is_test in zip(
                split_ids, test_sses, residuals.T, test_masks.T
            ):
                indices = np.flatnonzero(is_test)
                top_k, key_counts = _top_distinct_keys(
                    keys[indices], np.abs(residual[indices]), count
                )
                indices = indices[top_k]
                split_columns = [split_id] * len(indices), [sse] * len(indices)
                yield (
                    *split_columns,
                    batch[key].take(indices),
                    residual[indices],
                    key_counts,
                )

    schema = (
        f"{splits.name} int, total double, {_key_field_ddl(examples, key)}, "
        "residual double, copies bigint"
    )
    key_sse = F.sum(col("copies") * col("residual") ** 2)
    rank_window = Window.partitionBy(splits.name).orderBy(F.abs("residual").desc(), key)
    return (
        map_blocks(
            examples.rows, examples.columns, select_candidates, schema, [key], splits
        )
        .groupBy(splits.name, key)
        .agg(
            F.max("residual").alias("residual"),
            try_divide(key_sse, F.max("total")).alias("error_share"),
        )
        .withColumn("error_rank", row_number().over(rank_window))
        .where(col("error_rank") <= count)
        .select(splits.name, "error_rank", key, "residual", "error_share")
    )
