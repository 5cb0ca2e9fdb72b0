"""Compute a table's row count, covariance matrix and exact summary statistics in two scans."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, zeroifnull

from foldfit.operators.blocks import map_blocks
from foldfit.operators.covariance import (
    PAIR_MOMENTS_SCHEMA,
    merge_pair_moments,
    empty_pair_moments,
    pair_moments_to_arrays,
)
from foldfit.operators.describe import BINS_SCHEMA, coarse_bins, describe, merge_bins
from foldfit.session import run_in_threads
from foldfit.solvers.moments import PairMoments
from foldfit.sources.folders import scratch_tables
from foldfit.sources.tables import materialize_locally


class Overview(NamedTuple):
    n_rows: int
    covariances: DataFrame
    description: DataFrame


def compute_overview(df: DataFrame, columns: Sequence[str]) -> Overview:
    """Compute ``count``, ``covariance_matrix`` and ``describe`` with a shared first scan.

    Each task emits the bins for its blocks, then one row with its row count and pairwise moments.
    """
    columns = tuple(columns)

    def summarize_partition(blocks):
        n_rows, pair_moments, bins = 0, empty_pair_moments(len(columns)), ()
        for block, _ in blocks:
            n_rows += len(block)
            pair_moments += PairMoments.of(block)
            bins = coarse_bins(block)
            yield *bins, pa.nulls(len(bins[0]))
        if n_rows:
            records = list(
                zip(
                    *(
                        values.tolist()
                        for values in pair_moments_to_arrays(pair_moments)
                    )
                )
            )
            yield *([None] for _ in bins), [
                (TaskContext.get().partitionId(), n_rows, records)
            ]

    schema = f"{BINS_SCHEMA}, task struct<id int, n_rows bigint, pairs array<struct<{PAIR_MOMENTS_SCHEMA}>>>"
    with scratch_tables(df.sparkSession) as store:
        partials_df = store(
            merge_bins(map_blocks(df, columns, summarize_partition, schema), "task")
        )
        coarse_bins_df = partials_df.where(col("position").isNotNull()).drop("task")
        jobs = (
            lambda: partials_df.agg(zeroifnull(F.sum("task.n_rows"))).first()[0],
            lambda: materialize_locally(
                merge_pair_moments(partials_df.select(inline("task.pairs")), columns)
            ),
            lambda: describe(df, columns, coarse_bins_df),
        )
        return Overview(*run_in_threads(df.sparkSession, jobs))
