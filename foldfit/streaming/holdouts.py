"""Incrementally update repeated holdout models and errors as labelled articles arrive."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foldfit.columns import ARTICLE_SCHEMA
from foldfit.operators.prepare import build_log_examples
from foldfit.operators.records import MOMENTS_TYPE
from foldfit.operators.summaries import (
    merge_partial_moments,
    solve_each,
    compute_partial_fold_moments,
)
from foldfit.operators.validation import ERRORS_SCHEMA
from foldfit.plans.splits import SEEDS, holdouts
from foldfit.solvers.linear import least_squares
from foldfit.sources.versions import VersionedTable
from foldfit.streaming.runner import StreamOptions, start, read_parquet_stream

_RESULT_SCHEMA = f"{ERRORS_SCHEMA}, intercept double, coefficients array<double>, train {MOMENTS_TYPE}, test {MOMENTS_TYPE}"


def _holdouts_table(spark: SparkSession, output_folder: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output_folder}/holdouts", f"seed int, {_RESULT_SCHEMA}"
    )


def _refit(train, test):
    model = least_squares(train)
    errors = (model.rmse(train), model.rmse(test)) if test.n else (None, None)
    yield (train.n, test.n, *errors, model.intercept, model.coefficients, train, test)


def start_holdouts(
    spark: SparkSession,
    inbox: str,
    output_folder: str,
    options: StreamOptions = StreamOptions(),
    seeds: Iterable[int] = SEEDS,
) -> StreamingQuery:
    """Start a query that merges each micro-batch into the stored fold moments and refits.

    The errors cover all rows received so far without rereading any of them. The batch ID is used
    as the table version, so replaying a batch after a restart is idempotent.
    """
    splits = holdouts(seeds)
    table = _holdouts_table(spark, output_folder)
    stored_seeds = sorted(row.seed for row in table.read().select("seed").collect())
    if stored_seeds and stored_seeds != sorted(splits.ids):
        raise ValueError(
            f"{output_folder} holds the folds of other seeds: {stored_seeds}"
        )

    examples = build_log_examples(
        read_parquet_stream(spark, inbox, ARTICLE_SCHEMA, options)
    )
    partial_moments_df = compute_partial_fold_moments(
        examples.rows, examples.columns, splits
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        fold_moments_df = merge_partial_moments(
            batch_df.unionByName(table.read().select(batch_df.columns))
        )
        table.commit(solve_each(fold_moments_df, _refit, _RESULT_SCHEMA), batch_id)
        table.prune()

    return start(
        spark,
        partial_moments_df.writeStream.foreachBatch(merge_batch),
        output_folder,
        options,
    )


def read_holdouts(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the latest fold sizes, errors and model parameters for each seed."""
    return _holdouts_table(spark, output_folder).read().drop("train", "test")
