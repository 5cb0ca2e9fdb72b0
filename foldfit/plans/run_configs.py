"""Normalize and validate user-supplied run configurations.

A config has ``config_id``, ``do_scale``, ``do_pca``, ``pca_k`` and ``drop_columns``. All fields
except the ID are nullable. Column names are matched ignoring case and surrounding spaces.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    explode,
    format_string,
    lit,
    lower,
    size,
    transform,
    trim,
    when,
)

from foldfit.plans.recipes import COMPONENTS


def _normalize_name(name: Column) -> Column:
    return lower(trim(name))


def _normalize_names(names: Sequence[str]) -> list[str]:
    return [name.strip(" ").lower() for name in names]


def validate_configs(
    configs_df: DataFrame, candidate_features: Sequence[str]
) -> DataFrame:
    """Resolve and validate each config against the candidate features.

    Returns ``config_id``, the ``positions`` of the selected features, ``standardize``,
    ``components`` (null without PCA) and ``rejection`` (the validation error, or null if valid).
    """
    feature_names = lit(_normalize_names(candidate_features))
    drop_names = transform(
        coalesce(array_compact("drop_columns"), array()), _normalize_name
    )
    selected_positions = transform(
        feature_names,
        lambda name, index: when(~array_contains(drop_names, name), index),
    )
    resolved_df = configs_df.select(
        "config_id",
        array_compact(selected_positions).alias("positions"),
        coalesce(col("do_scale") | col("do_pca"), lit(False)).alias("standardize"),
        when(col("do_pca"), coalesce("pca_k", lit(COMPONENTS))).alias("components"),
    )
    num_features = size("positions")
    pca_k_error = format_string(
        "pca_k is %d, outside 1 to %d", "components", num_features
    )
    return resolved_df.withColumn(
        "rejection",
        when(num_features == 0, "no feature is left").when(
            ~col("components").between(1, num_features), pca_k_error
        ),
    )


def find_unknown_drop_names(configs_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``config_id`` and ``name`` of ``drop_columns`` entries that match no column."""
    entries_df = configs_df.select(
        "config_id", explode(array_distinct("drop_columns")).alias("name")
    )
    name = col("name")
    return entries_df.where(
        name.isNull() | ~_normalize_name(name).isin(_normalize_names(columns))
    )
