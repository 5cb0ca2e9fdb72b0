"""Profile the numeric columns of a table. Null, NaN and infinite values count as missing."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnan,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    try_divide,
    xxhash64,
)

from foldfit.functions.aggregates import covariance, stddev, has_multiple_values
from foldfit.functions.numeric import finite_or_null
from foldfit.operators.cells import (
    reindex_by_column_name,
    melt,
    column_name_at,
    melt_finite,
)
from foldfit.operators.describe import QUARTILES
from foldfit.sources.tables import repartition_small_scan

PROFILE_QUANTILES = {"p01": 0.01, **QUARTILES, "p99": 0.99}

# At 99% confidence, these sizes keep rank error below 0.04% and distinct count error below 2%.
_QUANTILE_SKETCH_K = 8192
_DISTINCT_SKETCH_BITS = 14


def shape(df: DataFrame, key: str, is_usable: Column) -> DataFrame:
    """Return one row with ``n_rows``, ``n_columns``, ``n_keys`` (distinct) and ``n_usable``."""
    return df.select(key, is_usable.alias("usable")).agg(
        count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        count_distinct(key).alias("n_keys"),
        count_if("usable").alias("n_usable"),
    )


def first_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, whose last column must be a non-null key.

    Scans only the sort columns to find the keys, then filters on those keys so that full rows are
    read only where a match is possible.
    """
    keys = df.orderBy(*order_by).limit(n).select(order_by[-1]).collect()
    return (
        df.where(col(order_by[-1]).isin([key for key, in keys]))
        .orderBy(*order_by)
        .limit(n)
    )


def running_statistics(
    df: DataFrame, columns: Sequence[str], target: str, group_by: str
) -> DataFrame:
    """Compute statistics per group and column with constant-size state, so ``df`` may be streaming.

    ``cov_<target>`` is the sample covariance with the target over rows where both are present.
    """
    value = finite_or_null("value")
    return (
        melt(df, columns, group_by, finite_or_null(target).alias("target"))
        .groupBy(group_by, "position")
        .agg(
            count(value).alias("n"),
            avg(value).alias("mean"),
            stddev(value).alias("stddev"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            covariance(value, col("target")).alias(f"cov_{target}"),
        )
        .withColumn("position", column_name_at(columns))
        .withColumnRenamed("position", "column_name")
    )


def compute_approx_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact count, approximate distinct count and approximate quantiles.

    The approximations use fixed-size sketches.
    """
    # Adding 0 normalizes -0.0 to 0.0; otherwise they would hash as distinct values.
    value = col("value") + 0.0
    sketches_df = (
        melt_finite(repartition_small_scan(df), columns)
        .groupBy("position")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg(xxhash64(value), _DISTINCT_SKETCH_BITS).alias("distinct"),
            kll_sketch_agg_double(value, _QUANTILE_SKETCH_K).alias("ranks"),
        )
    )
    estimates_df = sketches_df.select(
        "position",
        "n",
        hll_sketch_estimate("distinct").alias("n_distinct"),
        *(
            kll_sketch_get_quantile_double("ranks", lit(level)).alias(name)
            for name, level in PROFILE_QUANTILES.items()
        ),
    )
    return reindex_by_column_name(estimates_df, columns, ("n", "n_distinct"))


def compute_quality_metrics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's values by category and flag columns whose finite values are constant."""
    value = col("value")
    finite_value = finite_or_null("value")
    conditions = {
        "n_null": value.isNull(),
        "n_nan": isnan(value),
        "n_infinite": F.abs(value) == math.inf,
        "n_negative": finite_value < 0,
        "n_zero": finite_value == 0,
        "n_positive": finite_value > 0,
    }
    metrics_df = (
        melt(df, columns)
        .groupBy("position")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            (~has_multiple_values(finite_value)).alias("is_constant"),
        )
    )
    return reindex_by_column_name(metrics_df, columns, list(conditions)).fillna(
        True, "is_constant"
    )


def compute_drift(
    baseline_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure each column's drift in ``new_df`` relative to ``baseline_df``.

    ``mean_shift`` and ``stddev_ratio`` are in units of the baseline standard deviation.
    ``n_outside`` counts new values outside the baseline range.
    """
    value = col("value")
    baseline_stats_df = (
        melt_finite(baseline_df, columns)
        .groupBy("position")
        .agg(
            avg(value).alias("mean"),
            stddev(value).alias("stddev"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )
    # The baseline statistics have one row per column, so they are safe to broadcast.
    drift_df = (
        melt_finite(new_df, columns)
        .join(broadcast(baseline_stats_df), "position", "left")
        .groupBy("position")
        .agg(
            count("*").alias("n"),
            try_divide(avg(value - col("mean")), F.max("stddev")).alias("mean_shift"),
            try_divide(stddev(value), F.max("stddev")).alias("stddev_ratio"),
            count_if(~value.between(col("low"), col("high"))).alias("n_outside"),
        )
    )
    return reindex_by_column_name(drift_df, columns, ("n", "n_outside"))
