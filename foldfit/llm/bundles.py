"""Shuffle very many narrow records in bundles, as a shuffle costs far more by row than by byte.

Keys are hashed into *buckets*, and a batch of records becomes one row for each bucket. Grouping
these rows by ``bucket`` brings all records of a key together. Buckets grow in number with the data
and not in size, provided that the records of a frequent key are combined or dealt out beforehand.
"""

from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

PACKED_RECORDS_SCHEMA = "bucket long, records binary"

_BUCKET_RECORDS = 256 * 1024
_PRIME, _MULTIPLIER = 2**31 - 1, 742_938_285

Keys = TypeVar("Keys", Column, np.ndarray)


def choose_bucket_count(n_records: int) -> int:
    """Enough buckets to keep each one small, and no more, as that would thin the bundles out."""
    return n_records // _BUCKET_RECORDS + 1


def assign_buckets(keys: Keys, n_buckets: int) -> Keys:
    """The buckets of signed 64-bit keys, which are the same for a column as for an array."""
    return (keys % _PRIME + _PRIME) * _MULTIPLIER % _PRIME % n_buckets


def pack_records(
    records: np.ndarray, keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """A row of ``BUNDLES`` for each bucket that any of the records' keys fall into."""
    buckets = assign_buckets(keys, n_buckets)
    order = buckets.astype(np.min_scalar_type(n_buckets)).argsort(kind="stable")
    sizes = np.bincount(buckets)
    used = np.flatnonzero(sizes)
    parts = to_binary_array(records.take(order), np.append(0, sizes[used].cumsum()))
    return pa.record_batch([used, parts], ["bucket", "records"])


def unpack_records(bundles: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(
        bytearray().join(bundles["records"].to_numpy(zero_copy_only=False)), dtype
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of the values from each bound up to the next."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, offsets, pa.py_buffer(values.view(np.uint8))],
    )
