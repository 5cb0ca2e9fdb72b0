"""Aggregate a table into moments and fit models from them.

A single scan summarizes the training and test folds of every split. Tasks shuffle only their
summaries, about 13 kB each for 56 columns, so hot keys do not cause skew. A summary table is an
ordinary DataFrame with columns of type ``MOMENTS_TYPE``; it can be stored, joined and merged.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id
from pyspark.sql.types import StructType

from foldfit.operators.blocks import Blocks, read_blocks, prepare_block_input
from foldfit.operators.records import (
    MOMENTS_TYPE,
    Records,
    collect_records,
    map_batches,
    map_records,
    records_to_dataframe,
)
from foldfit.plans.splits import TEST, TRAIN, Splits
from foldfit.solvers.moments import Moments
from foldfit.sources.tables import source_bytes

_LARGE_SCAN_BYTES = 2**30
_TASKS_PER_MERGE = 1024
_SPLITS_PER_PASS = 5


def compute_moments(
    df: DataFrame, columns: Sequence[str], by: str | None = None
) -> DataFrame:
    """Aggregate the columns into ``moments``: one row overall, or one per value of ``by``."""
    num_columns = len(columns)

    def summarize(blocks):
        yield (
            sum((Moments.of(block) for block, _ in blocks), Moments.empty(num_columns)),
        )

    return merge_partial_moments(
        _summarize_partitions(
            df, columns, by, None, summarize, f"moments {MOMENTS_TYPE}"
        )
    )


def compute_fold_moments(
    df: DataFrame, columns: Sequence[str], splits: Splits, by: str | None = None
) -> DataFrame:
    """Compute the ``train`` and ``test`` moments of each split, optionally grouped by ``by``."""
    return merge_partial_moments(compute_partial_fold_moments(df, columns, splits, by))


def compute_partial_fold_moments(
    df: DataFrame, columns: Sequence[str], splits: Splits, by: str | None = None
) -> DataFrame:
    """Compute the per-partition partial aggregates for ``compute_fold_moments``.

    Streaming input is supported when ``by`` is not set.
    """
    num_columns = len(columns)
    split_ids = splits.ids
    assign_roles = splits.roles

    def summarize(blocks):
        folds = _accumulate_fold_moments(
            ((block, assign_roles(batch["draws"])) for block, batch in blocks),
            num_columns,
        )
        for split_index, split_id in enumerate(split_ids):
            yield split_id, folds[split_index, TRAIN], folds[split_index, TEST]

    schema = f"{splits.name} int, train {MOMENTS_TYPE}, test {MOMENTS_TYPE}"
    return _summarize_partitions(df, columns, by, splits, summarize, schema)


def merge_partial_moments(partials_df: DataFrame) -> DataFrame:
    """Merge partial moments, in two stages for large scans so that no task fetches all of them."""
    if source_bytes(partials_df) < _LARGE_SCAN_BYTES:
        return merge_moments(partials_df)
    merge_bucket = floor(spark_partition_id() / _TASKS_PER_MERGE)
    return merge_moments(
        merge_moments(partials_df.withColumn("lane", merge_bucket)).drop("lane")
    )


def merge_moments(summaries_df: DataFrame) -> DataFrame:
    """Sum the moments, grouped by all other columns. Assumes few rows per key."""
    key_columns = _key_columns(summaries_df)
    return _merge_within_partitions(
        summaries_df.repartition(*key_columns)
        if key_columns
        else summaries_df.repartition(1)
    )


def roll_up_moments(summaries_df: DataFrame, by: str) -> DataFrame:
    """Sum the moments across all values of ``by``, which may have high cardinality."""
    return merge_moments(_merge_within_partitions(summaries_df.drop(by)))


def with_preceding_moments(periods_df: DataFrame, order_by: str) -> DataFrame:
    """Add ``earlier``, the cumulative sum of the ``moments`` of all preceding periods.

    The summaries, one per calendar period, are processed sequentially in a single task.
    """

    def accumulate(records):
        running_total = None
        for period, period_moments in records:
            running_total = running_total or Moments.empty(len(period_moments.mean))
            yield period, period_moments, running_total
            running_total += period_moments

    sorted_df = (
        periods_df.select(order_by, "moments")
        .repartition(1)
        .sortWithinPartitions(order_by)
    )
    return map_records(
        sorted_df, accumulate, _extend_schema(sorted_df, f"earlier {MOMENTS_TYPE}")
    )


def solve_each(
    summaries_df: DataFrame,
    solve: Callable[..., Records],
    schema: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Flat-map ``solve`` over the rows, prepending the ``keep`` columns to each output record.

    ``solve`` runs on the executors and receives the remaining columns as keyword arguments.
    ``keep`` defaults to all non-moment columns.
    """
    keep = _key_columns(summaries_df) if keep is None else list(keep)
    arg_columns = [name for name in summaries_df.columns if name not in keep]
    num_passthrough = len(keep)

    def solve_partition(records):
        for record in records:
            for result in solve(**dict(zip(arg_columns, record[num_passthrough:]))):
                yield (*record[:num_passthrough], *result)

    result_schema = _extend_schema(summaries_df.select(*keep), schema)
    return map_records(
        summaries_df.select(*keep, *arg_columns), solve_partition, result_schema
    )


def collect_total_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Run ``compute_moments`` and collect its single summary to the driver."""
    ((total,),) = collect_records(compute_moments(df, columns))
    return total


def collect_fold_moments(
    df: DataFrame, columns: Sequence[str], splits: Splits
) -> list[tuple[Moments, Moments]]:
    """Run ``compute_fold_moments`` and collect the (train, test) moments in split order."""
    records = collect_records(compute_fold_moments(df, columns, splits))
    folds_by_split = {split_id: (train, test) for split_id, train, test in records}
    return [folds_by_split[split_id] for split_id in splits.ids]


def _accumulate_fold_moments(
    blocks: Iterable[tuple[np.ndarray, np.ndarray]], num_columns: int
) -> dict[tuple[int, int], Moments]:
    """Aggregate (block, roles) pairs into moments keyed by (split index, role).

    Splits are processed five at a time, grouping rows that have the same roles in all five. Each
    row's cross-products are computed once per five splits, and a fold is the sum of its groups.
    """
    empty_moments = Moments.empty(num_columns)
    moments_by_pattern = defaultdict(lambda: empty_moments)
    for block, roles in blocks:
        for split_offset in range(0, roles.shape[1], _SPLITS_PER_PASS):
            patterns = roles[:, split_offset : split_offset + _SPLITS_PER_PASS]
            codes = patterns @ 3 ** np.arange(patterns.shape[1])
            for code, row_index in zip(*np.unique(codes, return_index=True)):
                moments_by_pattern[
                    split_offset, tuple(patterns[row_index])
                ] += Moments.of(block[codes == code])

    folds = defaultdict(lambda: empty_moments)
    for (split_offset, pattern), pattern_moments in moments_by_pattern.items():
        for split_index, role in enumerate(pattern, split_offset):
            folds[split_index, role] += pattern_moments
    return folds


def _summarize_partitions(
    df: DataFrame,
    columns: Sequence[str],
    by: str | None,
    splits: Splits | None,
    summarize: Callable[[Blocks], Records],
    schema: str,
) -> DataFrame:
    """Apply ``summarize`` to the blocks of each partition, or of each group within a partition."""

    def summarize_groups(batches):
        for key, runs in groupby(_split_batches_by_key(batches, by), itemgetter(0)):
            for record in summarize(read_blocks(run for _, run in runs)):
                yield (key, *record)

    if by is not None:
        sorted_df = prepare_block_input(df, columns, [by], splits).sortWithinPartitions(
            by
        )
        return map_batches(
            sorted_df, summarize_groups, _extend_schema(df.select(by), schema)
        )

    input_df = prepare_block_input(df, columns, [], splits)
    result_schema = StructType.fromDDL(schema)
    partials_df = map_batches(
        input_df, lambda batches: summarize(read_blocks(batches)), result_schema
    )
    if df.isStreaming:
        return partials_df
    # An empty table may have no partitions, but must still produce a zero-count summary.
    empty_summary_df = records_to_dataframe(
        df.sparkSession, summarize(iter(())), schema
    )
    return partials_df.union(empty_summary_df.coalesce(1))


def _merge_within_partitions(summaries_df: DataFrame) -> DataFrame:
    key_columns = _key_columns(summaries_df)
    ordered_df = summaries_df.select(
        *key_columns,
        *(name for name in summaries_df.columns if name not in key_columns),
    )
    num_keys = len(key_columns)

    def merge_partition(records):
        for key, group in groupby(records, lambda record: record[:num_keys]):
            totals = next(group)[num_keys:]
            for record in group:
                totals = [
                    total + partial for total, partial in zip(totals, record[num_keys:])
                ]
            yield (*key, *totals)

    if key_columns:
        ordered_df = ordered_df.sortWithinPartitions(*key_columns)
    return map_records(ordered_df, merge_partition, ordered_df.schema)


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch], by: str
) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Slice batches into runs of consecutive rows with the same value of ``by``."""
    for batch in batches:
        runs = pc.run_end_encode(batch[by])
        run_ends = runs.run_ends.to_pylist()
        for key, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
            yield key, batch.slice(start, end - start)


def _key_columns(summaries_df: DataFrame) -> list[str]:
    return [
        name for name, data_type in summaries_df.dtypes if data_type != MOMENTS_TYPE
    ]


def _extend_schema(df: DataFrame, schema: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(schema)])
