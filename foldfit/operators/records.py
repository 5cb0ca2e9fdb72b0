"""Serialize ``Moments`` to and from DataFrame columns.

A record is a row as a tuple, with each ``MOMENTS_TYPE`` column decoded to a ``Moments``. Each record
summarizes a whole fold or group, so the record count stays small regardless of table size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldfit.solvers.moments import Moments
from foldfit.sources.tables import to_record_batch, create_small_dataframe

# ``scatter`` holds the lower triangle of the symmetric scatter matrix, or the row deviations if they
# take less space. With many tiny groups, this keeps the shuffle size close to that of the raw rows.
MOMENTS_TYPE = "struct<n:bigint,mean:array<double>,scatter:array<double>>"

Records = Iterable[Sequence]

_RECORDS_PER_BATCH = 512


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Records],
    schema: StructType,
) -> DataFrame:
    """Map each partition's Arrow batches to records using ``func``."""
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches):
        records = map(_encode_record, func(batches))
        while chunk := list(islice(records, _RECORDS_PER_BATCH)):
            yield to_record_batch(chunk, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_records(
    df: DataFrame, func: Callable[[Records], Records], schema: StructType
) -> DataFrame:
    """Transform each partition's records using ``func``."""
    return map_batches(df, lambda batches: func(_decode_batches(batches)), schema)


def records_to_dataframe(
    spark: SparkSession, records: Records, schema: str
) -> DataFrame:
    return create_small_dataframe(spark, map(_encode_record, records), schema)


def collect_records(df: DataFrame) -> list[tuple]:
    return list(_decode_batches(df.toArrow().to_batches()))


def _encode_record(record: Sequence) -> list:
    return [
        _pack_moments(value) if isinstance(value, Moments) else value
        for value in record
    ]


def _decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        columns = (
            (
                _unpack_moments(column)
                if pa.types.is_struct(column.type)
                else column.to_pylist()
            )
            for column in batch.columns
        )
        yield from zip(*columns)


def _pack_moments(moments: Moments) -> dict:
    if moments.deviations is None:
        scatter = moments.scatter[np.tri(len(moments.mean), dtype=bool)]
    else:
        scatter = moments.deviations.ravel()
    return {"n": moments.n, "mean": moments.mean, "scatter": scatter}


def _unpack_moments(column: pa.StructArray) -> Iterator[Moments]:
    fields = (
        field.to_numpy(zero_copy_only=False).tolist() for field in column.flatten()
    )
    for n, mean, values in zip(*fields):
        n_columns = len(mean)
        if 2 * len(values) < n_columns * (n_columns + 1):
            yield Moments.around(mean, values.reshape(n, n_columns))
        else:
            scatter = np.empty((n_columns, n_columns))
            lower_mask = np.tri(n_columns, dtype=bool)
            scatter[lower_mask] = scatter.T[lower_mask] = values
            yield Moments(n, mean, scatter)
