"""Exact ranks and quantiles for groups of any size.

Window functions and Spark's ``percentile`` process each group in a single task. This module counts
duplicate values first, then range-partitions the distinct values and ranks the partitions in
parallel. Only the per-partition totals are combined in one task.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from foldfit.sources.folders import Store, materialize

# One task sorts this many rows in about a second.
_WINDOW_ROWS = 2**20


def count_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return each distinct combination of ``columns`` with its row count ``n``."""
    return df.groupBy(*columns).agg(count("*").alias("n"))


def _running_count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the per-partition cumulative sum of ``n``, avoiding a window's shuffle and sort."""
    running_total = 0
    for batch in batches:
        yield batch.append_column(
            "so_far", pc.cumulative_sum(batch["n"], start=running_total)
        )
        running_total += pc.sum(batch["n"], min_count=0).as_py()


def with_ranks(
    counts_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sum_exprs: Mapping[str, Column] | None = None,
    largest_group: float = math.inf,
    store: Store = materialize,
) -> DataFrame:
    """Rank distinct rows within each group, weighting each row by its count ``n``.

    Adds ``before`` (the number of preceding rows in the group), ``total`` (the group's row count)
    and the group sum of each expression in ``sum_exprs``. ``largest_group`` is an optional upper
    bound on the distinct rows per group; if it is small, a plain window is used. Otherwise an
    intermediate table is materialized with ``store``, and the result reads from it.
    """
    sum_exprs = {"total": col("n"), **(sum_exprs or {})}
    if largest_group <= _WINDOW_ROWS:
        return _rank_in_windows(counts_df, group_by, order_by, sum_exprs)
    return _rank_in_range_partitions(counts_df, group_by, order_by, sum_exprs, store)


def _rank_in_windows(
    counts_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {name: F.sum(expr).over(full_window) for name, expr in sum_exprs.items()}
    return counts_df.withColumns(
        {**totals, "before": F.sum("n").over(running_window) - col("n")}
    )


def _rank_in_range_partitions(
    counts_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sum_exprs: Mapping[str, Column],
    store: Store,
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both reads below the same partitions.
    partitioned_df = store(
        counts_df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .mapInArrow(
            _running_count, StructType(list(counts_df.schema)).add("so_far", "long")
        )
        .withColumn("slice", spark_partition_id())
    )
    local_rank = col("so_far") - col("n")
    # Wrapping the keys in a struct makes the join null-safe.
    join_key = struct(*group_by, "slice").alias("piece")

    window = Window.partitionBy(*group_by).orderBy("slice")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy(*group_by, "slice")
        .agg(
            F.min(local_rank).alias("start"),
            *(F.sum(expr).alias(name) for name, expr in sum_exprs.items()),
        )
        .select(
            join_key,
            (F.sum("total").over(window) - col("total") - col("start")).alias("offset"),
            *(F.sum(name).over(full_window).alias(name) for name in sum_exprs),
        )
    )
    return (
        partitioned_df.select("*", join_key)
        .join(offsets_df, "piece", "left")
        .withColumn("before", col("offset") + local_rank)
        .drop("piece", "slice", "so_far", "offset")
    )


def centered_rank() -> Column:
    """Return the rank minus the group's mean rank, for use on the output of ``with_ranks``.

    Tied rows get their average rank.
    """
    return col("before") + (col("n") - col("total")) / 2


def _quantile_rank(level: float) -> Column:
    return level * (col("total") - 1)


def holds_quantile(level: float) -> Column:
    """Return a predicate for the one or two ranked rows that a quantile is interpolated from."""
    n_preceding = col("before")
    rank = _quantile_rank(level)
    return (n_preceding <= ceil(rank)) & (n_preceding + col("n") > floor(rank))


def quantile(value: Column, level: float) -> Column:
    """Aggregate ranked rows to the value at rank ``level * (total - 1)``.

    Ranks are zero-based, and values between two ranks are interpolated linearly.
    """
    rank = _quantile_rank(level)
    lower = F.max(when(col("before") <= floor(rank), value))
    upper = F.max(when(col("before") <= ceil(rank), value))
    return lower + F.max(rank - floor(rank)) * (upper - lower)
