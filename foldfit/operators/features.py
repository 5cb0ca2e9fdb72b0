"""Standardization and PCA, fitted on training rows and applicable to any dataset."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from foldfit.functions.numeric import linear_combination, standardize
from foldfit.operators.blocks import pack_columns
from foldfit.operators.prepare import Examples
from foldfit.operators.summaries import (
    compute_fold_moments,
    compute_moments,
    solve_each,
    collect_total_moments,
)
from foldfit.plans.splits import Splits
from foldfit.solvers.linear import EMPTY_COMPONENT_VARIANCE_RATIO, Components


def compute_scaler_statistics(examples: Examples, splits: Splits) -> DataFrame:
    """Compute ``n_train`` and the training ``mean`` and ``stddev`` per split and ``feature``."""
    features = examples.features

    def extract_statistics(train, test):
        for feature, mean, stddev in zip(features, train.mean, train.stddev):
            yield feature, train.n, mean, stddev

    schema = "feature string, n_train bigint, mean double, stddev double"
    return solve_each(
        compute_fold_moments(examples.rows, features, splits),
        extract_statistics,
        schema,
    )


def with_scaled_features(df: DataFrame, training: Examples) -> DataFrame:
    """Add ``scaled``, the features standardized by training statistics; constants become 0."""
    moments = collect_total_moments(training.rows, training.features)
    scaled = standardize(col("block"), moments.mean, moments.stddev)
    return (
        pack_columns(df, training.features).withColumn("scaled", scaled).drop("block")
    )


def _validate_component_count(examples: Examples, n_components: int) -> None:
    if not 1 <= n_components <= len(examples.features):
        raise ValueError(
            f"{len(examples.features)} features cannot give {n_components} components"
        )


def fit_components(training: Examples, n_components: int) -> list[Column]:
    """Fit PCA and return score expressions ``pc1``, ``pc2``, ... for the leading components."""
    _validate_component_count(training, n_components)
    moments = collect_total_moments(training.rows, training.features)
    projection = Components.of(moments).loadings[:, :n_components].T * moments.scale
    return [
        linear_combination(training.features, weights, -moments.mean @ weights).alias(
            f"pc{component}"
        )
        for component, weights in enumerate(projection, 1)
    ]


def loadings(training: Examples, n_components: int) -> DataFrame:
    """Return the ``loading`` of each ``feature`` on each leading ``component``."""
    _validate_component_count(training, n_components)
    features = training.features

    def extract_loadings(moments):
        for component, vector in enumerate(
            Components.of(moments).loadings.T[:n_components], 1
        ):
            for feature, loading in zip(features, vector):
                yield component, feature, loading

    schema = "component int, feature string, loading double"
    return solve_each(
        compute_moments(training.rows, features), extract_loadings, schema
    )


def explained_variance(examples: Examples, splits: Splits) -> DataFrame:
    """Return individual and cumulative training variance ratios per split and ``component``."""

    def compute_ratios(train, test):
        components = Components.of(train)
        total_variance = components.variances.sum() or np.nan
        ratios = (
            components.variances_above(EMPTY_COMPONENT_VARIANCE_RATIO) / total_variance
        )
        return zip(range(1, len(ratios) + 1), ratios, ratios.cumsum())

    schema = "component int, variance_share double, cumulative_share double"
    return solve_each(
        compute_fold_moments(examples.rows, examples.features, splits),
        compute_ratios,
        schema,
    )
