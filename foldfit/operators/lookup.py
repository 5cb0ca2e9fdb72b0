"""Lookup joins with size-checked broadcasts and key skew handling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct

from foldfit.operators.ranks import count_values
from foldfit.sources.folders import Store, materialize

BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_if_small(
    df: DataFrame, row_bytes: int | Column, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized table if its size is at most ``broadcast_bytes``."""
    total_bytes = df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(df) if total_bytes <= broadcast_bytes else df


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    row_bytes: int,
    broadcast_bytes: int = BROADCAST_BYTES,
    store: Store = materialize,
) -> DataFrame:
    """Left-join a lookup table that has one row per key, each of at most ``row_bytes``.

    The lookup table is materialized and counted. If it fits in ``broadcast_bytes``, it is broadcast
    to avoid shuffling ``df``. Otherwise, hot keys use a broadcast join and the remaining,
    low-frequency keys use a shuffle join. A null key never matches, but it can still be a hot
    key.
    """
    join_keys = list(join_keys)
    max_broadcast_rows = max(broadcast_bytes // row_bytes, 1)
    lookup_df = store(lookup_df)
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(broadcast(lookup_df), join_keys, "left")

    repeated_keys_df = store(count_values(df, *join_keys).where(col("n") > 1))
    total = repeated_keys_df.agg(F.sum("n")).first()[0] or 0
    # Fewer than ``max_broadcast_rows`` keys can each exceed 1 / max_broadcast_rows of the total.
    hot_keys_df = repeated_keys_df.where(col("n") > total // max_broadcast_rows)
    hot_keys_df = broadcast(
        hot_keys_df.select(struct(*join_keys).alias("frequent_key"))
    )
    is_hot_key = [
        col(key).eqNullSafe(hot_keys_df["frequent_key"][key]) for key in join_keys
    ]
    hot_lookup_df = broadcast(lookup_df.join(hot_keys_df, is_hot_key, "left_semi"))
    broadcast_joined_df = df.join(hot_keys_df, is_hot_key, "left_semi").join(
        hot_lookup_df, join_keys, "left"
    )
    shuffle_joined_df = df.join(hot_keys_df, is_hot_key, "left_anti").join(
        lookup_df, join_keys, "left"
    )
    return broadcast_joined_df.unionByName(shuffle_joined_df)
