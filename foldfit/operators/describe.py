"""Count, mean, sample standard deviation, min, max and exact quartiles, per column or per group.

Null, NaN and infinite values are treated as missing.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, greatest, log, when

from foldfit.functions.aggregates import stddev_from_scatter, has_multiple_values
from foldfit.functions.numeric import is_finite, quoted
from foldfit.operators.blocks import map_blocks
from foldfit.operators.cells import reindex_by_column_name
from foldfit.operators.ranks import count_values, holds_quantile, quantile, with_ranks
from foldfit.sources.folders import Store, materialize, scratch_tables
from foldfit.sources.tables import materialize_locally

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# One row per column ``position`` and bin ``value``, covering ``n`` values from ``low`` to ``high``.
# ``excess`` and ``squares`` sum the deviations and squared deviations from the column's ``center``.
BINS_SCHEMA = (
    "position int, value double, n bigint, low double, high double, "
    "center double, excess double, squares double"
)

# Sign, exponent and eight mantissa bits: at most a million bins, each of 0.4% relative width.
_BIN_BITS = 20


def describe(
    df: DataFrame, columns: Sequence[str], histogram_df: DataFrame | None = None
) -> DataFrame:
    """Compute summary statistics for each column in two scans.

    The first scan builds a coarse histogram to locate the bins containing the quartiles. The
    second counts individual values in those bins and all others in bulk. Only about 1% of the
    values are shuffled and sorted, and the quartiles remain exact. To skip the first scan, pass
    already merged ``coarse_bins`` as ``histogram_df``.
    """
    histogram_df = (
        _build_histogram(df, columns, coarse_bins)
        if histogram_df is None
        else histogram_df
    )
    with scratch_tables(df.sparkSession) as store:
        means, ranges, max_distinct = _locate_quartiles(
            histogram_df, len(columns), store
        )

        def clip_to_ranges(position, values):
            """Clip each value to the next (or last) range, preserving ranks within each range."""
            lows, highs = ranges[position].T
            range_indices = np.searchsorted(highs[:-1], values)
            return np.clip(values, lows[range_indices], highs[range_indices])

        counts_df = _build_histogram(
            df, columns, lambda block: _compute_block_bins(block, clip_to_ranges, means)
        )
        ranked_df = with_ranks(
            counts_df, ["position"], ["value"], largest_group=max_distinct, store=store
        )
        return materialize_locally(
            reindex_by_column_name(_aggregate_statistics(ranked_df), columns)
        )


def _aggregate_statistics(ranked_df: DataFrame) -> DataFrame:
    n, deviation_sum = F.sum("n"), F.sum("excess")
    scatter = F.sum("squares") - deviation_sum * deviation_sum / n
    return ranked_df.groupBy("position").agg(
        n.alias("n"),
        (F.max("center") + deviation_sum / n).alias("mean"),
        stddev_from_scatter(scatter, n, F.min("low") < F.max("high")).alias("stddev"),
        F.min("low").alias("min_value"),
        *_quartile_aggregates(col("value")),
        F.max("high").alias("max_value"),
    )


def describe_target(df: DataFrame, target: str, group_col: str) -> DataFrame:
    """Compute per-group statistics of the positive target values, on the raw and log scales.

    All statistics are derived from per-group value counts, which take a single scan.
    """
    values_df = df.select(group_col, col(quoted(target)).alias("value"))
    value = col("value").cast("double")
    n = col("n")
    counts_df = count_values(
        values_df.where((col("value") > 0) & is_finite(value)), group_col, "value"
    )
    value_exprs = {"": value, "log_": log(value)}
    sums = {f"{prefix}sum": expr * n for prefix, expr in value_exprs.items()}

    def mean_and_stddev(prefix):
        mean = col(f"{prefix}sum") / col("total")
        scatter = F.sum(n * (value_exprs[prefix] - mean) ** 2)
        stddev = stddev_from_scatter(scatter, F.sum(n), has_multiple_values("value"))
        return F.max(mean).alias(f"{prefix}mean"), stddev.alias(f"{prefix}stddev")

    aggregates = (
        F.sum(n).alias("n"),
        *mean_and_stddev(""),
        F.min("value").alias("min_value"),
        *_quartile_aggregates(value),
        F.max("value").alias("max_value"),
        *mean_and_stddev("log_"),
    )
    with scratch_tables(df.sparkSession) as store:
        ranked_df = with_ranks(counts_df, [group_col], ["value"], sums, store=store)
        return materialize(ranked_df.groupBy(group_col).agg(*aggregates))


def _quartile_aggregates(value: Column) -> list[Column]:
    return [quantile(value, level).alias(name) for name, level in QUARTILES.items()]


def _locate_quartiles(
    bins_df: DataFrame, n_columns: int, store: Store
) -> tuple[np.ndarray, list[np.ndarray], int]:
    """Return each column's mean and the min and max of each bin that contains a quartile.

    The third result is an upper bound on any column's distinct value count within those bins.
    """
    means = np.zeros(n_columns)
    ranges = [np.zeros((1, 2))] * n_columns
    # True for at most two bins per quartile.
    has_quartile = greatest(*map(holds_quantile, QUARTILES.values()))
    max_distinct = when(col("low") < col("high"), col("n")).otherwise(1)
    column_stats = (
        with_ranks(
            bins_df, ["position"], ["value"], largest_group=2**_BIN_BITS, store=store
        )
        .groupBy("position")
        .agg(
            (F.sum("excess") / F.sum("n")).alias("mean"),
            collect_list(when(has_quartile, array("low", "high"))).alias("ranges"),
            F.sum(when(has_quartile, max_distinct)).alias("distinct"),
        )
        .collect()
    )
    for row in column_stats:
        means[row.position], ranges[row.position] = row.mean, np.sort(row.ranges, 0)
    return means, ranges, max((row.distinct for row in column_stats), default=0)


def coarse_bins(block: np.ndarray) -> list[np.ndarray]:
    """Bin values by their leading bits for the first scan, returning ``BINS_SCHEMA`` arrays."""

    def truncate_mantissa(_, values):
        return (values.view(np.int64) & (-1 << (64 - _BIN_BITS))).view(np.float64)

    return _compute_block_bins(block, truncate_mantissa, np.zeros(block.shape[1]))


def merge_bins(bins_df: DataFrame, *keys: str) -> DataFrame:
    """Merge the ``BINS_SCHEMA`` rows of all blocks."""
    return bins_df.groupBy("position", "value", *keys).agg(
        F.min("low").alias("low"),
        *(F.max(name).alias(name) for name in ("high", "center")),
        *(F.sum(name).alias(name) for name in ("n", "excess", "squares")),
    )


def _build_histogram(
    df: DataFrame,
    columns: Sequence[str],
    histogram_fn: Callable[[np.ndarray], list[np.ndarray]],
) -> DataFrame:
    def bin_blocks(blocks):
        return (histogram_fn(block) for block, _ in blocks)

    return merge_bins(map_blocks(df, columns, bin_blocks, BINS_SCHEMA))


def _compute_block_bins(
    block: np.ndarray,
    bin_fn: Callable[[int, np.ndarray], np.ndarray],
    centers: np.ndarray,
) -> list[np.ndarray]:
    """Return a block's ``BINS_SCHEMA`` arrays. ``bin_fn`` bins values and must preserve order."""

    def bin_column(position, values):
        bins = bin_fn(position, values)
        starts = np.flatnonzero(np.diff(bins, prepend=-np.inf))
        n = np.diff(starts, append=len(values))
        deviations = values - centers[position]
        return (
            np.full(len(n), position, np.int32),
            bins[starts],
            n,
            values[starts],
            values[starts + n - 1],
            np.full(len(n), centers[position]),
            np.add.reduceat(deviations, starts),
            np.add.reduceat(deviations * deviations, starts),
        )

    finite_values = (np.sort(column[np.isfinite(column)]) for column in block.T.copy())
    return list(
        map(np.concatenate, zip(*map(bin_column, range(len(centers)), finite_values)))
    )
