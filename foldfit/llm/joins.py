"""Document join keys and helpers for anti joins, lookup joins and broadcasting."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    md5,
    pmod,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from foldfit.operators.lookup import (
    BROADCAST_BYTES,
    broadcast_if_small,
    join_lookup_table,
)
from foldfit.sources.folders import Store, materialize

# Tables that grow with the corpus are broadcast up to this measured size and shuffled above it.
SMALL_BYTES = 8 * 1024 * 1024
KEY_BYTES = 40
KEY_TYPE = "struct<doc_id: long, digest: long>"

_GROUP_ENTRY_BYTES = 96


def document_key(*content_cols: Column | str) -> Column:
    """Build a join key: a struct of ``doc_id`` and a ``digest`` of the text or the given columns.

    Duplicate rows share a key, while different texts with the same id do not. The key is never
    null, so rows with a null id still match in joins.
    """
    digest = xxhash64(*(content_cols or [col("text").cast("string")]))
    return struct(col("doc_id").cast("long").alias("doc_id"), digest.alias("digest"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def exclude_documents(
    docs_df: DataFrame, excluded_df: DataFrame, drop_repeats: bool = False
) -> DataFrame:
    """Remove documents whose ``document_key`` appears in the ``key`` column of ``excluded_df``."""
    key_col = unique_column_name(docs_df, "key")
    excluded_keys_df = materialize(excluded_df.select(col("key").alias(key_col)))
    keyed_df = docs_df.withColumn(key_col, document_key())
    if drop_repeats:
        keyed_df = keyed_df.dropDuplicates([key_col])
    return keyed_df.join(
        broadcast_if_small(excluded_keys_df, KEY_BYTES, SMALL_BYTES),
        key_col,
        "left_anti",
    ).drop(key_col)


def join_group_lookup(
    rows: DataFrame, group_key: Column, lookup_df: DataFrame, store: Store = materialize
) -> tuple[DataFrame, Column]:
    """Left join a per-group lookup table and return the result and the added struct column.

    The first column of ``lookup_df`` is the group key. The remaining few numeric columns form the
    struct, which is null for unmatched rows. Keys are hashed for the join so that lookup entries
    have a known size. Rows in large groups are never shuffled.
    """

    def hash_key(key: Column) -> Column:
        return unhex(md5(to_json(array(key))))

    digest_col = unique_column_name(rows, "digest")
    entry_col = unique_column_name(rows, "entry")
    lookup_key, *values = map(col, lookup_df.columns)
    entries_df = lookup_df.select(
        hash_key(lookup_key).alias(digest_col), struct(*values).alias(entry_col)
    )
    keyed_df = rows.withColumn(digest_col, hash_key(group_key))
    joined_df = join_lookup_table(
        keyed_df, entries_df, [digest_col], _GROUP_ENTRY_BYTES, SMALL_BYTES, store
    )
    return joined_df.drop(digest_col), col(entry_col)


def split_for_broadcast(
    df: DataFrame, row_bytes: Column, block_bytes: int = BROADCAST_BYTES
) -> list[DataFrame]:
    """Measure a DataFrame and hash-partition it into blocks small enough to broadcast."""
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    n_blocks = math.ceil(total_bytes / block_bytes)
    if n_blocks <= 1:
        return [df]
    block_id = pmod(xxhash64(*df.columns), lit(n_blocks))
    return [df.where(block_id == i) for i in range(n_blocks)]
