"""Limit the size of Arrow text batches to keep per-task memory usage low."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from foldfit.llm.expressions import null_to_empty
from foldfit.session import with_default_settings
from foldfit.sources.folders import Store, scratch_tables

SLICE_BYTES = 4 * 1024 * 1024


@contextmanager
def text_tables(spark: SparkSession) -> Iterator[Store]:
    """Wrap ``scratch_tables`` for Python text processing, limiting Arrow batches to two slices."""
    arrow_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_BYTES)}
    with with_default_settings(spark, arrow_conf), scratch_tables(spark) as store:
        yield store


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to bytes, whose ``lower`` and ``split`` are ASCII-only. Null becomes empty."""
    return null_to_empty(text).cast("binary")


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield all rows in slices with at most ``slice_bytes`` of ``column``, plus one extra value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
        _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)
