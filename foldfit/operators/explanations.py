"""Explain a linear model's forecasts by their top feature contributions."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, sort_array, struct, transform, when

from foldfit.functions.numeric import all_finite, literal_array
from foldfit.operators.blocks import pack_columns
from foldfit.operators.cells import column_name_at
from foldfit.operators.latest import get_latest_records, version_struct
from foldfit.operators.prepare import Examples, require_numeric
from foldfit.operators.regression import collect_training_moments
from foldfit.solvers.linear import least_squares


def explain_forecasts(
    training: Examples, deliveries_df: DataFrame, count: int = 3
) -> DataFrame:
    """Rank the top ``count`` features by absolute contribution for each article's latest version.

    A contribution is the feature's coefficient times its deviation from the training mean. Articles
    whose latest version has a missing value are excluded. Contributions are computed before
    deduplicating versions, so only the top features are shuffled.
    """
    features = training.features
    require_numeric(deliveries_df, features)
    moments = collect_training_moments(training)
    coefficients = least_squares(moments).coefficients
    explained_df = _with_top_contributions(
        deliveries_df, features, coefficients, moments.mean[:-1], count
    )
    ranked_df = get_latest_records(explained_df, version_struct("strongest")).select(
        "article_id", posexplode("strongest").alias("rank", "entry")
    )
    return ranked_df.select(
        "article_id",
        (col("rank") + 1).alias("feature_rank"),
        column_name_at(features, "entry.position").alias("feature"),
        "entry.feature_value",
        "entry.contribution",
    )


def _with_top_contributions(
    df: DataFrame,
    features: Sequence[str],
    coefficients: np.ndarray,
    means: np.ndarray,
    count: int,
) -> DataFrame:
    def build_contribution_struct(value, position):
        contribution = literal_array(coefficients)[position] * (
            value - literal_array(means)[position]
        )
        return struct(
            (-F.abs(contribution)).alias("weakness"),
            position.alias("position"),
            value.alias("feature_value"),
            contribution.alias("contribution"),
        )

    top_features = F.slice(
        sort_array(transform("block", build_contribution_struct)), 1, count
    )
    return pack_columns(df, features).withColumn(
        "strongest", when(all_finite(features), top_features)
    )
