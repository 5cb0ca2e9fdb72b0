"""Sample covariances with pairwise deletion: each pair uses the rows where both are finite."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    explode,
    lit,
    max_by,
    sequence,
    when,
)

from foldfit.functions.aggregates import covariance
from foldfit.functions.numeric import finite_or_null
from foldfit.operators.blocks import map_blocks
from foldfit.operators.cells import column_name_at, melt_finite
from foldfit.solvers.moments import PairMoments

PAIR_MOMENTS_SCHEMA = (
    "a int, b int, n bigint, mean_a double, mean_b double, scatter double"
)


def empty_pair_moments(n_columns: int) -> PairMoments:
    return PairMoments.of(np.full((1, n_columns), np.nan))


def pair_moments_to_arrays(moments: PairMoments) -> tuple[np.ndarray, ...]:
    """Return arrays matching ``PAIR_MOMENTS_SCHEMA``, with one entry per unordered column pair."""
    a, b = np.triu_indices(len(moments.n))
    n = moments.n[a, b].astype(np.int64)
    return a, b, n, moments.mean[a, b], moments.mean[b, a], moments.scatter[a, b]


def covariance_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n`` and the sample ``covariance`` for each ordered pair ``column_a``, ``column_b``.

    Each task computes all pairs with three matrix products per block, whereas SQL would need one
    aggregate per pair. Spark then merges the partial results by pair.
    """
    columns = tuple(columns)

    def aggregate_partition(blocks):
        block_moments = (PairMoments.of(block) for block, _ in blocks)
        yield pair_moments_to_arrays(
            sum(block_moments, empty_pair_moments(len(columns)))
        )

    return merge_pair_moments(
        map_blocks(df, columns, aggregate_partition, PAIR_MOMENTS_SCHEMA), columns
    )


def merge_pair_moments(task_moments_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Merge per-task ``PAIR_MOMENTS_SCHEMA`` rows into the ``covariance_matrix`` result."""
    index_a = col("id").cast("int")
    all_pairs_df = task_moments_df.sparkSession.range(
        len(columns), numPartitions=1
    ).select(
        index_a.alias("a"),
        explode(sequence(index_a, lit(len(columns) - 1))).alias("b"),
        lit(0).alias("n"),
    )
    partials_df = task_moments_df.unionByName(all_pairs_df, allowMissingColumns=True)

    # Center the means on those of the partial with the most rows to avoid catastrophic cancellation.
    pair_window = Window.partitionBy("a", "b")
    n = col("n")
    mean_deltas = {
        f"gap_{side}": col(f"mean_{side}") - max_by(f"mean_{side}", n).over(pair_window)
        for side in "ab"
    }
    delta_a, delta_b = map(col, mean_deltas)
    shifted_scatter = F.sum(col("scatter") + n * delta_a * delta_b)
    scatter = shifted_scatter - F.sum(n * delta_a) * F.sum(n * delta_b) / F.sum(n)
    merged_df = (
        partials_df.withColumns(mean_deltas)
        .groupBy("a", "b")
        .agg(
            F.sum(n).alias("n"),
            when(F.sum(n) > 1, scatter / (F.sum(n) - 1)).alias("covariance"),
        )
    )
    return (
        merged_df.withColumn("left", explode(array_distinct(array("a", "b"))))
        .withColumn("right", col("a") + col("b") - col("left"))
        .select(
            column_name_at(columns, "left").alias("column_a"),
            column_name_at(columns, "right").alias("column_b"),
            "n",
            "covariance",
        )
    )


def select_target_covariances(matrix_df: DataFrame, target: str) -> DataFrame:
    """Select each ``column_name`` and its target ``covariance`` from a ``covariance_matrix``."""
    target_df = matrix_df.where(col("column_b") == target)
    return target_df.select(col("column_a").alias("column_name"), "covariance")


def compute_target_covariances(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Compute the ``select_target_covariances`` result in one aggregation, without the matrix."""
    melted_df = melt_finite(df, columns, finite_or_null(target).alias("target"))
    target_covariance = covariance(col("value"), col("target")).alias("covariance")
    covariances_df = melted_df.groupBy("position").agg(target_covariance)
    return covariances_df.select(
        column_name_at(columns).alias("column_name"), "covariance"
    )


def find_weakest_covariance(
    covariances_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the ``column_name`` with the smallest ``abs_covariance``; column order breaks ties."""
    return (
        covariances_df.where(col("covariance").isNotNull())
        .select("column_name", F.abs("covariance").alias("abs_covariance"))
        .orderBy(
            "abs_covariance", array_position(lit(list(columns)), col("column_name"))
        )
        .limit(1)
    )
