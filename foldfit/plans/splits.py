"""Strategies for splitting rows into training and test folds.

Fold assignment is a deterministic function of the row. It does not depend on partitioning, cluster
size or task retries, and rows with the same key never leak between the training and test folds of
a split.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    concat_ws,
    conv,
    lit,
    md5,
    pmod,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from foldfit.columns import URL
from foldfit.functions.numeric import quoted

SEEDS = tuple(range(10))
TRAIN_PERCENT = 70
LEARNING_CURVE_PERCENTS = (1, 2, 5, 10, 20, 35, 50, 70)

ROW_ADDRESS = "row_address"

# A row's role in one split.
TEST, TRAIN, UNUSED = 0, 1, 2


def _flags_to_roles(flags: pa.ListArray) -> np.ndarray:
    roles = flags.flatten().cast(pa.int8()).fill_null(UNUSED)
    return roles.to_numpy().reshape(len(flags), -1)


@dataclass(frozen=True)
class Splits:
    """Multiple splits of one dataset. Results store the split ``ids`` in the column set by ``name``.

    Spark evaluates ``draws`` for each row, and ``roles`` converts a batch of draws to a
    rows-by-splits matrix of TRAIN, TEST and UNUSED. By default, ``draws`` is an array with one flag
    per split: true for train, false for test, null for unused. ``slow`` marks draws that are more
    expensive to compute than reading the row.
    """

    name: str
    ids: tuple[int, ...]
    draws: Column
    roles: Callable[[pa.Array], np.ndarray] = _flags_to_roles
    slow: bool = False

    def __post_init__(self) -> None:
        if not self.ids or len(set(self.ids)) < len(self.ids):
            raise ValueError(
                f"expected at least one {self.name} and none twice, got {self.ids}"
            )


def _hash_hex_prefix(key: str, seed: Column) -> Column:
    return substring(md5(concat_ws(":", quoted(key), seed)), 1, 8)


def key_hash(key: str, seed: Column | int) -> Column:
    """Return the first 32 bits of the MD5 of ``<key>:<seed>``, reproducible in any SQL engine."""
    return conv(_hash_hex_prefix(key, lit(seed)), 16, 10).cast("bigint")


def is_train(
    seed: Column | int = 0, key: str = URL, train_percent: int = TRAIN_PERCENT
) -> Column:
    """Return whether the row is in the training fold of the given seed's holdout split."""
    return key_hash(key, seed) % 100 < train_percent


def holdouts(
    seeds: Iterable[int] = SEEDS, key: str = URL, train_percent: int = TRAIN_PERCENT
) -> Splits:
    """Build one holdout split per seed, with the same fold assignment as ``is_train``.

    The hashes are passed to Python as bytes because Spark's ``conv`` is as slow as the hashing.
    """
    seeds = tuple(seeds)
    hex_prefixes = transform(
        lit(list(map(str, seeds))), lambda seed: _hash_hex_prefix(key, seed)
    )

    def assign_roles(draws):
        hashes = np.frombuffer(b"".join(draws.to_numpy(zero_copy_only=False)), ">u4")
        return np.where(hashes % 100 < train_percent, TRAIN, TEST).reshape(
            len(draws), -1
        )

    return Splits(
        "seed",
        seeds,
        unhex(array_join(hex_prefixes, "")),
        assign_roles,
        slow=len(seeds) > 5,
    )


def cross_validation_splits(
    num_folds: int = 10, seed: int = 0, key: str = URL
) -> Splits:
    """Build k-fold splits, using each row for testing in one split and for training in the rest."""
    test_folds = array_repeat(key_hash(key, seed) % num_folds, num_folds)
    return Splits(
        "fold",
        tuple(range(num_folds)),
        transform(test_folds, lambda test_fold, fold: test_fold != fold),
    )


def learning_curve_splits(
    train_percents: Iterable[int] = LEARNING_CURVE_PERCENTS,
    seed: int = 0,
    key: str = URL,
) -> Splits:
    """Build nested training sets that share a test set: the rows outside the largest of them."""
    train_percents = tuple(train_percents)
    train_flags = zip_with(
        array_repeat(key_hash(key, seed) % 100, len(train_percents)),
        lit(list(train_percents)),
        lambda bucket, percent: when(bucket < percent, True).when(
            bucket >= max(train_percents), False
        ),
    )
    return Splits("train_percent", train_percents, train_flags)


def with_row_address(df: DataFrame) -> DataFrame:
    """Add ``row_address``, a hash of each row's source Parquet file name, file size and row index."""
    metadata_columns = (
        "_metadata.file_name",
        "_metadata.file_size",
        "_metadata.row_index",
    )
    return df.withColumn(ROW_ADDRESS, xxhash64(*metadata_columns))


def random_holdouts(
    seeds: Iterable[int] = SEEDS, train_percent: int = TRAIN_PERCENT
) -> Splits:
    """Build one holdout split per seed by sampling individual rows; see ``with_row_address``.

    No key is needed, and duplicate rows are assigned independently. Unlike ``randomSplit``, this
    requires no sort, and the same files produce the same folds regardless of partitioning.
    """
    seeds = tuple(seeds)
    train_flags = transform(
        lit(list(seeds)),
        lambda seed: pmod(xxhash64(ROW_ADDRESS, seed), 100) < train_percent,
    )
    return Splits("seed", seeds, train_flags)
